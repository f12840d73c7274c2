"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its weight.  A document's
number of copies is read off the Poisson distribution of that mean at a hash of its
id, so it is the same on every run, and the copies are put in one random order.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.common import free_prefix, materialise, read_table

SEED = 1_701
#: Without given weights, a source's weight is its share of bytes to this power: small sources gain.
SMOOTHING = 0.7
#: Most sources whose rates are sent to every executor; with more, Spark joins by shuffle.
BROADCAST_SOURCES = 10_000


def poisson_steps(mean: float) -> list[float]:
    """P(count <= k) for each k up to where it rounds to 1, leading zeros included.

    The number of steps at or below a uniform value is the count at that value.
    """
    if not mean > 0:
        return [1.0]
    k = np.arange(int(mean + 12 * mean**0.5 + 30))
    log_p = k * np.log(mean) - mean - np.array([lgamma(i + 1.0) for i in k])
    steps = np.minimum(np.cumsum(np.exp(log_p)), 1.0)
    return steps[: int(np.searchsorted(steps, 1.0 - 1e-15)) + 1].tolist()


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, total_bytes: float | None) -> DataFrame:
    """(source, rate, steps) per source of ``docs``; a source without a weight has rate 0."""

    @F.pandas_udf("array<double>")
    def steps(rates: pd.Series) -> pd.Series:
        return rates.map(poisson_steps)

    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(SMOOTHING))
    else:
        given = [part for source, w in weights.items() for part in (F.lit(source), F.lit(float(w)))]
        weight = F.coalesce(F.try_element_at(F.create_map(*given), F.col("source")), F.lit(0.0)) if given else F.lit(0.0)
    sizes = materialise(sizes.withColumn("weight", weight), "source-sizes")
    sums = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    if not sums[0] or not sums[1]:
        return sizes.select("source", F.lit(0.0).alias("rate"), F.array(F.lit(1.0)).alias("steps"))
    target = F.col("weight") / sums[1] * float(total_bytes or sums[0])
    return sizes.select("source", (target / F.col("bytes")).alias("rate")).withColumn("steps", steps("rate"))


def mix(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    total_bytes: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """The documents, each repeated by its count, in a random order; columns as in ``docs``.

    Sources reach their share of ``weights`` in bytes of text, of ``total_bytes``
    in all (default: as many as came in).  Rows that repeat a ``doc_id`` and
    source get the same count; documents without an id are told apart by their
    texts.  A null source is a source of its own, which
    ``weights`` cannot name.  Null and empty texts count as one byte.  An empty
    table, or weights that name none of its sources, gives no rows.
    """
    columns, own = docs.columns, free_prefix(docs)
    key = [F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text"))]
    rates = materialise(source_rates(docs, weights, total_bytes), "source-rates")
    few = rates.count() <= BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias(f"{own}source"), F.col("steps").alias(f"{own}steps"))
    rates = F.broadcast(rates) if few else rates
    at = F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    count = F.size(F.filter(f"{own}steps", lambda step: step <= at))
    return (
        docs.join(rates, docs["source"].eqNullSafe(F.col(f"{own}source")))
        .withColumn(f"{own}copies", count)
        .where(F.col(f"{own}copies") > 0)
        .withColumn(f"{own}copy", F.explode(F.sequence(F.lit(1), f"{own}copies")))
        .select(*columns, F.xxhash64(*key, f"{own}copy", F.lit(seed + 1)).alias(f"{own}order"))
        .orderBy(f"{own}order")
        .select(*columns)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All sources brought to smoothed weights, as one shuffled training mixture."""
    return mix(read_table(spark, folder, "documents"))
