"""Tables that grow batch by batch, and the newest row per key in them.

Each batch is a partition of its own.  Writing a batch again replaces what it wrote
before, so a job that is stopped and run again neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.sources.lake import file_system

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Let ``rows`` be the batch of that name in the table at ``path``; names sort in the order of batches."""
    (
        rows.withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches' rows with their ``batch``; a table that was never written is empty."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    fs, root = file_system(spark, path)
    return spark.read.schema(stored).parquet(path) if fs.exists(root) else spark.createDataFrame([], stored)


def latest_versions(df: DataFrame, keys: Sequence[str], version: str, together: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (null ranks lowest).

    ``max`` over a struct led by the version picks the row, so the choice is
    deterministic (ties fall to the greatest remaining columns) and independent of
    input order.  Rows are shuffled by key as they are and sorted once, after it: few
    keys have several versions, so sorting whole input splits to combine them first
    would only spill.  ``together`` names the keys to shuffle by, where a later step
    needs the rows of several keys in one place.
    """
    others = [c for c in df.columns if c not in (*keys, version)]
    best = F.max(F.struct(F.col(version).isNotNull().alias("__has"), F.col(version), *[F.col(c) for c in others]))
    grouped = df.repartition(*(together or keys)).groupBy(*keys).agg(best.alias("__best"))
    return grouped.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])
