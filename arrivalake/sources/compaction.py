"""Merging the small files that frequent loads leave in a partitioned lake table.

Spark replaces a partition by deleting its folder and moving the new one there, so
a stop in between would lose rows.  Before that, the rows are therefore copied
beside the tables, with a list of the files that they come from.  The next run
restores any partition that a stopped one left without its files.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arrivalake.sources.lake import LAKE_TABLES, file_system, scan_path, scan_table, table_path

TARGET_BYTES = 128 << 20
COPIES_FOLDER = "_compaction"


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(partition columns, file, length) of every data file of a table; contents are not read."""
    table = LAKE_TABLES[name]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_path(root, name))
    # A table without files shows no partition columns.
    keys = [(F.col(c) if c in files.columns else F.lit(None)).cast(table.schema[c].dataType).alias(c) for c in table.partition_by]
    return files.select(*keys, F.substring_index("path", "/", -1).alias("file"), "length")


def _sizes(files: DataFrame, by: tuple[str, ...], target_bytes: int) -> DataFrame:
    """Per partition its number of files, and of how many files of the target size it needs."""
    parts = F.greatest(F.ceil(F.sum("length") / target_bytes), F.lit(1)).alias("parts")
    return files.groupBy(*by).agg(F.count("*").alias("files"), parts)


def _is(partition: Row, by: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(partition[c])) for c in by])


def _any_of(partitions: list[Row], by: tuple[str, ...]) -> Column:
    return reduce(Column.__or__, [_is(p, by) for p in partitions])


def _replace(rows: DataFrame, partitions: list[Row], path: str, by: tuple[str, ...]) -> None:
    """Write ``rows`` in place of ``partitions``, each in at most as many files as it needs."""
    large = [F.when(_is(p, by), F.lit(p["parts"])) for p in partitions if p["parts"] > 1]
    piece = F.pmod(F.xxhash64(*rows.columns), F.coalesce(*large, F.lit(1)))
    writer = rows.repartition(*by, piece).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def restore_partitions(spark: SparkSession, root: str, name: str, target_bytes: int = TARGET_BYTES) -> None:
    """Bring back the partitions that a stopped compaction deleted but did not replace.

    Run it after a stop, before anything else is loaded.  Copies of earlier runs are
    marked as finished and left in place.
    """
    table, path = LAKE_TABLES[name], table_path(root, name)
    by = table.partition_by
    fs, folder = file_system(spark, f"{root.rstrip('/')}/{COPIES_FOLDER}/{name}")
    exists = lambda place: fs.exists(file_system(spark, place)[1])
    for copy in [status.getPath().toString() for status in fs.listStatus(folder)] if fs.exists(folder) else []:
        if not exists(f"{copy}/rows/_SUCCESS") or exists(f"{copy}/_finished"):
            continue
        before, now = spark.read.parquet(f"{copy}/files"), table_files(spark, root, name)
        files = before.withColumn("old", F.lit(1)).withColumn("new", F.lit(0)).union(
            now.withColumn("old", F.lit(0)).withColumn("new", F.lit(1))
        )
        files = files.groupBy(*by, "file").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        # Files that are not on the list mean that the partition was replaced.
        state = files.groupBy(*by).agg(F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("gone"), F.min("old").alias("known"))
        lost = state.where("gone > 0 and known = 1").collect()
        if lost:
            sizes = _sizes(before.where(_any_of(lost, by)), by, target_bytes).collect()
            _replace(scan_path(spark, f"{copy}/rows", table.schema).where(_any_of(lost, by)), sizes, path, by)
        fs.create(file_system(spark, f"{copy}/_finished")[1]).close()


def compact_table(spark: SparkSession, root: str, name: str = "immigration", target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files of each partition; (partition columns, rows, files_before, files_after) per partition.

    A partition smaller than ``target_bytes`` ends as one file.  Larger ones are
    rewritten when they have more than twice the files that they need.  The rows
    stay the same, repeats included, and a second run changes nothing.  Nothing
    else may write to the table meanwhile.  What a stopped run left open is
    restored first.  The driver holds one row per partition.
    """
    table, path = LAKE_TABLES[name], table_path(root, name)
    by = table.partition_by
    if not by:
        raise ValueError(f"{name} has no partitions")
    restore_partitions(spark, root, name, target_bytes)
    before = _sizes(table_files(spark, root, name), by, target_bytes).collect()
    sizes = before
    while due := [p for p in sizes if p["files"] > (1 if p["parts"] == 1 else 2 * p["parts"])]:
        copy = f"{root.rstrip('/')}/{COPIES_FOLDER}/{name}/{uuid.uuid4().hex[:12]}"
        table_files(spark, root, name).where(_any_of(due, by)).write.parquet(f"{copy}/files")
        scan_table(spark, root, name).where(_any_of(due, by)).write.partitionBy(*by).parquet(f"{copy}/rows")
        _replace(scan_path(spark, f"{copy}/rows", table.schema), due, path, by)
        fs, made_here = file_system(spark, copy)
        fs.create(file_system(spark, f"{copy}/_finished")[1]).close()
        fs.delete(made_here, True)
        # Merged files compress better, so a partition may now need fewer.
        sizes = _sizes(table_files(spark, root, name), by, target_bytes).collect()

    def counts(partitions: list[Row], column: str) -> DataFrame:
        schema = ", ".join([*(f"{c} {table.schema[c].dataType.simpleString()}" for c in by), f"{column} bigint"])
        return spark.createDataFrame([(*(p[c] for c in by), p["files"]) for p in partitions], schema)

    rows = scan_table(spark, root, name).groupBy(*by).agg(F.count("*").alias("rows"))
    told = rows.unionByName(counts(before, "files_before"), True).unionByName(counts(sizes, "files_after"), True)
    return told.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")])
