"""Sharding by proportional stratified interleaving.

Rows are ranked in a seeded random order within their source.  Sorted by their
fractional rank, rows of every source are spread evenly, so any contiguous cut
has the mixture of the whole.  Ranks come from counts of hash ranges plus a
rank inside each range: no source, however large, is ordered by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.llm.common import read_table

SHARDS = 8
SEED = 20_240


def _unit(*parts: Column | int) -> Column:
    """A hash of the parts, uniform in [0, 1)."""
    hashed = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def _ranked(rows: DataFrame, stratum: str, place: str, ties: list[str], ranges: int, into: str, size: str) -> DataFrame:
    """Add the rank from 0 of each row within its stratum by ``place`` (in [0, 1)), and the stratum's size.

    ``ranges`` equal ranges of ``place`` are counted; a row's rank is the count
    of the ranges before its own plus its rank inside it.
    """
    rows = rows.withColumn("_range", F.floor(F.col(place) * ranges))
    whole = Window.partitionBy(stratum)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(stratum, "_range").agg(F.count("*").alias("_n"))
    counts = counts.select(
        stratum, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(size)
    )
    inside = F.row_number().over(Window.partitionBy(stratum, "_range").orderBy(place, *ties))
    return rows.join(counts, [stratum, "_range"]).withColumn(into, F.col("_before") + inside - 1).drop("_range", "_before")


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row.

    Shard sizes differ by at most one row and slots count from 0 without gaps.
    ``size`` is the text's UTF-8 bytes (none for null) plus 1.  A null source is
    a source of its own; repeated rows each get a slot; an empty table gives an
    empty result.  Columns beside ``doc_id``, ``source`` and ``text`` are ignored.
    """
    n = docs.count()
    ranges = max(1, math.isqrt(n))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("u", _unit(F.col("doc_id"), seed))
    ties = ["doc_id", "text_crc32", "size"]
    ranked = _ranked(rows, "stratum", "u", ties, ranges, "rank", "n_source")
    # A phase per source keeps sources of one or two rows from sharing one place.
    spread = ranked.select(
        "doc_id", "size", "text_crc32", "stratum",
        F.lit(0).alias("all"),
        ((F.col("rank") + _unit(F.col("stratum"), seed)) / F.col("n_source")).alias("place"),
    )
    ordered = _ranked(spread, "all", "place", ["stratum", *ties], ranges, "position", "n_rows")
    return (
        ordered.withColumn("shard", F.expr(f"int(position * {int(shards)} div n_rows)"))
        .withColumn("slot", F.expr(f"position - (shard * n_rows + {int(shards) - 1}) div {int(shards)}"))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts and equal source mixture."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
