"""Distinct admissions to date, from one small sketch per port and file month.

Sketches of any months and ports combine without reading a record again, and a month
that is loaded twice replaces its own sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.plans.inputs import StarInputs
from arrivalake.session import scratch_path
from arrivalake.sources.raw import RawSource

#: Logarithm of a sketch's buckets: a relative error of about 0.8%, in up to 16 KB.
SKETCH_BITS = 14
SKETCHES = "i94port string, rows long, sketch binary, file_month string"


def load_admissions(records: DataFrame, table: str) -> None:
    """Summarise raw arrival records per port and file month; ``records`` must hold the whole of each month."""
    month = F.substring("dtadfile", 1, 6).alias("file_month")
    sketch = F.hll_sketch_agg(F.col("admnum").cast("string"), F.lit(SKETCH_BITS))
    (
        records.groupBy("i94port", month)
        .agg(F.count(F.lit(1)).alias("rows"), sketch.alias("sketch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_month")
        .parquet(table)
    )


def estimate(sketch: Column) -> Column:
    """Distinct values in a sketch.

    United with itself, a sketch forgets the order in which its values came, which would
    else shift the estimate a little.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def read_admissions(spark: SparkSession, table: str) -> DataFrame:
    """Rows and distinct admissions in each file month and up to it, per port and over all ports."""
    stored = spark.read.schema(SKETCHES).parquet(table)
    ports = stored.select(F.lit("port").alias("level"), "i94port", "file_month", "rows", "sketch")
    everywhere = stored.groupBy("file_month").agg(F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch"))
    everywhere = everywhere.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("i94port"), "file_month", "rows", "sketch")
    so_far = Window.partitionBy("level", "i94port").orderBy(F.col("file_month").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ports.union(everywhere).select(
        "level", "i94port", "file_month", "rows", estimate(F.col("sketch")).alias("approx_month"),
        estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_to_date"),
    )


def admissions_to_date(spark: SparkSession, source: str | RawSource, table: str | None = None) -> DataFrame:
    """Load all raw arrival records' summaries and estimate admissions from them."""
    path = table or scratch_path(spark, "admission_sketches")
    load_admissions(StarInputs(spark, source).raw("i94_arrivals"), path)
    return read_admissions(spark, path)
