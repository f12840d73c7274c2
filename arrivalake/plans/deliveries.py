"""Text deliveries taken into the lake without losing what does not parse.

A value that is not of its column's type becomes null, so that its row still loads; its
original text stays with the row, and the load reports how many there are per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake import schemas
from arrivalake.session import scratch_path
from arrivalake.sources.lake import scan_path, write_table
from arrivalake.sources.raw import RawSource, scan_csv

#: Column of a loaded table that holds the text of values that did not parse, by column name.
UNPARSED = "unparsed_values"
TEXT_DELIVERIES = ("city_temperature", "airport_codes", "city_demographics")


def load_csv(
    spark: SparkSession, path: str, table: str, schema: T.StructType, sep: str = ",",
    renames: dict[str, str] | None = None, mode: str = "errorifexists", multiline: bool = True,
) -> DataFrame:
    """Write a CSV file's rows as the Parquet table at ``table`` and read it back.

    Empty fields are null.  Columns are found by header name, in any order.
    """
    rows = scan_csv(spark, path, schema=schema, sep=sep, renames=renames, unparsed=UNPARSED, multiline=multiline)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})
    write_table(rows, table, mode=mode)
    kept = T.StructField(UNPARSED, T.MapType(T.StringType(), T.StringType()))
    return scan_path(spark, table, T.StructType([*schema.fields, kept]))


def parse_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a loaded table: its rows, empty fields and values that did not parse.

    All columns are counted in one scan that is combined on the executors.
    """
    columns = [c for c in table.columns if c != UNPARSED]
    counts = []
    for c in columns:
        lost = F.map_contains_key(UNPARSED, F.lit(c))
        counts.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(c).isNull() & ~lost).alias("nulls"), F.count_if(lost).alias("unparsed"),
        ))
    return table.agg(F.array(*counts).alias("report")).select(F.inline("report"))


def csv_files_to_lake(
    spark: SparkSession, source: RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Load the temperature, airport and demographics files and report on every column.

    The tables land as ``raw/<name>`` under the lake's root.  Demographics may have
    their long headers or the short column names.
    """
    root = lake_root or scratch_path(spark, "lake")
    reports = []
    for name in TEXT_DELIVERIES:
        sep = ";" if source.formats.get(name, source.fmt) == "delimited" else ","
        renames = schemas.DEMOGRAPHICS_HEADERS if name == "city_demographics" else None
        table = load_csv(
            spark, source.path(name), f"{root.rstrip('/')}/raw/{name}", schemas.RAW_SCHEMAS[name], sep, renames, mode
        )
        reports.append(parse_report(table, name))
    first, *others = reports
    for other in others:
        first = first.union(other)
    return first
