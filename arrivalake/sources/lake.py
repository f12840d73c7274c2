"""Reading and writing the Parquet lake.

The lake is a root folder with one sub-folder per table.  Tables are read back
with their declared schema, so partition columns keep their declared place and
type and an empty table still has its columns.  Writes use Spark's save modes:
by default a write refuses to replace an existing table, and replacing one must
be asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrivalake import schemas


@dataclass(frozen=True)
class LakeTable:
    """A lake table: its folder, declared schema, partition columns and key column."""

    name: str
    folder: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    key_column: str | None = None


LAKE_TABLES: dict[str, LakeTable] = {
    t.name: t
    for t in (
        LakeTable("immigration", "immigration", schemas.IMMIGRATION, ("entry_year", "entry_month"), "entry_port_code"),
        LakeTable("temperature", "us_city_temp", schemas.TEMPERATURE, (), "city"),
        LakeTable("airport", "us_city_airport_summary", schemas.AIRPORT, (), "city"),
        LakeTable("demographics", "us_city_demographics", schemas.DEMOGRAPHICS, (), "city"),
        LakeTable("port", "port", schemas.PORT, (), "port_code"),
        LakeTable("countries", "countries", schemas.COUNTRIES, (), "country_code"),
        LakeTable("city_features", "city_features", schemas.CITY_FEATURES, (), "city"),
    )
}


def table_path(root: str, name: str) -> str:
    """Folder of lake table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{LAKE_TABLES[name].folder}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] | list[str] = (),
    rebalance: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``mode`` is a Spark save mode; the default fails when the table exists, and
    ``"overwrite"`` replaces it.  With ``partition_by`` rows land in one folder
    per value (``entry_year=2016/entry_month=4``).  ``rebalance`` asks adaptive
    execution to even out file sizes per partition value, at the cost of one
    shuffle; without it each task writes one file per value it holds.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite":
        # A plain overwrite replaces the whole table; partition refreshes use
        # refresh_partitions instead.
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and ``path`` in its form."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return fs.exists(target)


def stream_written(spark: SparkSession, path: str) -> bool | None:
    """Whether a stream keeps the list of the table's files; null where there is no table.

    Readers of such a table see only the files on its list, so batch jobs must not
    write to it, nor a new stream to a table that batch jobs have written.
    """
    if not _exists(spark, path):
        return None
    return _exists(spark, f"{path.rstrip('/')}/_spark_metadata")


def write_lake_table(
    df: DataFrame, root: str, name: str, mode: str = "errorifexists", rebalance: bool = True
) -> str:
    """Write ``df`` as lake table ``name`` in its declared form; returns its path.

    Rows of a partitioned table are gathered by partition first, so that each
    partition gets few files of a good size (a large one is spread over tasks).
    ``rebalance=False`` saves that shuffle for input already in partition order.
    """
    table = LAKE_TABLES[name]
    path = table_path(root, name)
    rebalance = rebalance and bool(table.partition_by)
    write_table(conform(df, table.schema), path, mode=mode, partition_by=table.partition_by, rebalance=rebalance)
    return path


def scan_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table folder with a declared schema.

    Partition folders are discovered and typed by the schema, columns come back
    in declared order (Spark would put partition columns last), and a folder
    that holds no data files gives an empty table with the declared columns.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read lake table ``name`` under ``root`` with its declared schema."""
    return scan_path(spark, table_path(root, name), LAKE_TABLES[name].schema)


def refresh_partitions(
    batch: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = ("entry_year", "entry_month"),
) -> None:
    """Replace the partitions present in ``batch`` and keep every other one.

    Uses dynamic partition overwrite: only the (year, month) folders that occur
    in the batch are swapped at commit, so a rerun of the same batch leaves the
    same content.  A batch must therefore hold the whole of each month it
    touches.  Rows are gathered by partition first, so each gets few files.
    """
    (
        batch.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
