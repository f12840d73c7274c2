"""Readers for the raw inputs of the lake.

Every raw input is read with its declared schema (``arrivalake.schemas``), so
Spark never runs a type-inference pass and a column that is renamed or
retyped upstream is noticed at once.  Parquet binds the schema by column name
and pushes filters and column pruning into the scan.  CSV deliveries are read
as text with their header and cast by header name, because an explicit CSV
schema binds by position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake import schemas

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "delimited": "csv", "sas": "sas7bdat"}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    renames: dict[str, str] | None = None,
    unparsed: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file (or folder) that has a header row.

    With ``schema``, columns are looked up by header name (after ``renames``
    maps header names to schema names) and cast to the declared types; values
    that do not parse become null instead of failing the job, and a column that
    the file lacks fails it.  ``unparsed`` names an added column that keeps the
    original text of such values by column name.  Headers may hold spaces and hyphens.
    Without ``schema`` the types are inferred, which costs an extra pass and is meant
    for exploration only.  ``multiline`` allows line breaks inside quoted values; each
    file is then read by one task.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", multiline)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    text = reader.csv(path)
    by_target = {target: source for source, target in (renames or {}).items()}
    present = set(text.columns)
    columns, lost = [], []
    for fld in schema.fields:
        source = by_target.get(fld.name)
        if source not in present:
            source = fld.name
        if source in present:
            value = given = text[source]
            if not isinstance(fld.dataType, T.StringType):
                value = given.try_cast(fld.dataType)
                lost.append(F.when(given.isNotNull() & value.isNull(), F.struct(F.lit(fld.name).alias("column"), given.alias("text"))))
            columns.append(value.alias(fld.name))
        else:
            raise ValueError(f"{path} has no column {source!r}")
    if unparsed:
        columns.append(F.map_from_entries(F.array_compact(F.array(*lost)) if lost else F.array().cast("array<struct<column:string,text:string>>")).alias(unparsed))
    return text.select(*columns)


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    schema: T.StructType | None = None,
    renames: dict[str, str] | None = None,
) -> DataFrame:
    """Read a delimited text file with a header, such as the ``;`` demographics file."""
    return scan_csv(spark, path, schema=schema, sep=sep, renames=renames)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, binding ``schema`` by column name when given; a column it lacks fails the job."""
    stored = spark.read.parquet(path)
    if schema is None:
        return stored
    present = {c.lower() for c in stored.columns}
    missing = [c for c in schema.fieldNames() if c.lower() not in present]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
    return spark.read.schema(schema).parquet(path)


@dataclass
class RawSource:
    """Where the raw inputs live and in which format.

    ``root`` holds one file or folder per input named ``<name>.<ext>`` unless
    ``paths`` names it explicitly.  ``formats`` overrides the format per input,
    for example ``{"city_demographics": "delimited"}`` for a ``;`` file or
    ``{"i94_arrivals": "sas"}`` for a folder of SAS7BDAT files.
    """

    root: str
    fmt: str = "parquet"
    paths: dict[str, str] = field(default_factory=dict)
    formats: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        fmt = self.formats.get(name, self.fmt)
        return f"{self.root.rstrip('/')}/{name}.{_EXTENSIONS[fmt]}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read raw input ``name`` with its declared schema."""
        schema = schemas.RAW_SCHEMAS[name]
        fmt = self.formats.get(name, self.fmt)
        path = self.path(name)
        if fmt == "parquet":
            return read_parquet(spark, path, schema)
        if fmt == "csv":
            return scan_csv(spark, path, schema=schema)
        if fmt == "delimited":
            renames = schemas.DEMOGRAPHICS_HEADERS if name == "city_demographics" else None
            return scan_delimited(spark, path, sep=";", schema=schema, renames=renames)
        if fmt == "sas":
            from arrivalake.sources.sas import ingest_sas

            return ingest_sas(spark, path, schema)
        raise ValueError(f"unknown raw format {fmt!r}")

    def read_stored(self, spark: SparkSession, name: str) -> DataFrame:
        """Read raw input ``name`` with the columns it really has, for profiling.

        SAS files, which have no common schema, come with the declared one.
        """
        fmt = self.formats.get(name, self.fmt)
        if fmt == "parquet":
            return read_parquet(spark, self.path(name))
        if fmt in ("csv", "delimited"):
            return scan_csv(spark, self.path(name), sep=";" if fmt == "delimited" else ",")
        return self.read(spark, name)


def raw_source(source: str | RawSource) -> RawSource:
    """Accept either a root folder of Parquet inputs or a configured RawSource."""
    return source if isinstance(source, RawSource) else RawSource(source)


def read_raw(spark: SparkSession, source: str | RawSource, name: str) -> DataFrame:
    """Read one raw input by name from a root folder or a RawSource."""
    return raw_source(source).read(spark, name)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``sql``.

    Views are session-scoped; the plan is the same Catalyst plan the DataFrame
    API would build.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
