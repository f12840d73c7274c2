"""Record-level jobs over raw arrival records: versions, repeats and validation.

A record id (``cicid``) can arrive several times: exact repeats, and later
versions filed on a later date (for example once the departure is known).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.functions.codes import fingerprint, int_code, is_whole_int
from arrivalake.operators.dimensions import broadcast_if_small
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.star import with_port
from arrivalake.plans.tables import immigration_rows
from arrivalake.schemas import ARRIVALS_RAW
from arrivalake.session import scratch_path
from arrivalake.sources.batches import latest_versions
from arrivalake.sources.lake import scan_path, scan_table, write_lake_table, write_table
from arrivalake.sources.raw import RawSource


def upsert_latest(incoming: DataFrame, path: str) -> None:
    """Take ``incoming`` records into the current-records table at ``path``.

    Only the batch's own rows are written; readers pick each record's latest filed
    version, so merging a batch again, or batches in another order, changes nothing.
    """
    incoming.write.mode("append").parquet(path)


def read_current(spark: SparkSession, path: str, schema: T.StructType = ARRIVALS_RAW) -> DataFrame:
    """One row per record id, its latest filed version."""
    return latest_versions(scan_path(spark, path, schema), ["cicid"], "dtadfile")


def arrivals_latest_version(spark: SparkSession, source: str | RawSource, table: str | None = None) -> DataFrame:
    """Upsert the raw arrival records into a current-records table and return it."""
    path = table or scratch_path(spark, "current_arrivals")
    upsert_latest(StarInputs(spark, source).raw("i94_arrivals"), path)
    return read_current(spark, path)


def read_history(spark: SparkSession, path: str, schema: T.StructType = ARRIVALS_RAW) -> DataFrame:
    """All filed versions with their number, the date each was replaced, and whether it is current.

    On any day at most one version of a record holds: from its file date up to, but
    not including, ``valid_to``.  ``schema`` may name fewer columns, ``cicid`` and
    ``dtadfile`` among them; only those are read.
    """
    # Shuffled once, by a hash of the record id, which serves both steps.
    in_order = Window.partitionBy("__at", "cicid").orderBy(F.col("dtadfile").asc_nulls_first())
    following = F.lead("dtadfile").over(in_order)
    filed = scan_path(spark, path, schema).withColumn("__at", F.xxhash64("cicid"))
    return latest_versions(filed, ["__at", "cicid", "dtadfile"], "dtadfile", together=["__at"]).select(
        *schema.fieldNames(), F.row_number().over(in_order).alias("version"), following.alias("valid_to"), following.isNull().alias("is_current")
    )


def arrivals_history(spark: SparkSession, source: str | RawSource, table: str | None = None) -> DataFrame:
    """Add the raw arrival records to the history table and return it with validity dates."""
    path = table or scratch_path(spark, "arrivals_history")
    upsert_latest(StarInputs(spark, source).raw("i94_arrivals"), path)
    return read_history(spark, path)


def month_ends(first: date, months: int) -> list[date]:
    """The last day of each of so many months."""
    starts = [date(first.year + (first.month + k) // 12, (first.month + k) % 12 + 1, 1) for k in range(months)]
    return [start - timedelta(days=1) for start in starts]


#: Days of the report on past states: the last day of each month from January 2016 to June 2017.
REPORT_DAYS = month_ends(date(2016, 1, 1), 18)


def arrivals_as_of(
    spark: SparkSession, source: str | RawSource, days: Sequence[date] = REPORT_DAYS, table: str | None = None
) -> DataFrame:
    """The monthly arrivals report per port city as it stood on each of ``days``.

    Versions are counted by the stretch of report days on which they hold, and only
    these counts are laid out day by day.  ``table`` is a history table; without one
    it is written from the raw records first.
    """
    s = StarInputs(spark, source)
    if table is None:
        table = scratch_path(spark, "arrivals_history")
        upsert_latest(s.raw("i94_arrivals"), table)
    needed = ["cicid", "dtadfile", "i94yr", "i94mon", "i94port", "depdate"]
    versions = read_history(spark, table, T.StructType([ARRIVALS_RAW[c] for c in needed]))
    asked = sorted(set(days))
    dates = F.array(*[F.lit(day.strftime("%Y%m%d")) for day in asked]).cast("array<string>")
    before = lambda c: F.size(F.filter(dates, lambda day: day < F.col(c)))
    counts = (
        versions.select(
            int_code("i94yr").alias("entry_year"), int_code("i94mon").alias("entry_month"), F.col("i94port").alias("entry_port_code"),
            F.coalesce(before("dtadfile"), F.lit(0)).alias("first"),
            F.when(F.col("valid_to").isNull(), len(asked)).otherwise(before("valid_to")).alias("end"),
            F.col("depdate").isNotNull().cast("int").alias("left"),
        )
        .where("first < end")
        .groupBy("entry_year", "entry_month", "entry_port_code", "first", "end")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("left").alias("departed"))
    )
    by_day = counts.withColumn("day", F.explode(F.sequence("first", F.col("end") - 1)))
    report_day = F.get(F.array(*[F.lit(day) for day in asked]).cast("array<date>"), F.col("day")).alias("report_day")
    return with_port(by_day, s.ports).groupBy(report_day, "entry_year", "entry_month", "state", "city").agg(
        F.sum("arrivals").cast("long").alias("arrivals"), F.sum("departed").cast("long").alias("departed")
    )


def duplicate_records(raw: DataFrame, key: str = "cicid", version: str = "dtadfile") -> DataFrame:
    """Keys occurring in two or more rows: rows, versions and exact repeats.

    Only the key, the version and a 128-bit fingerprint of each row are shuffled, once,
    by key.  There rows are counted as (row, copies), then per (key, version) (a null
    version is a group of its own), then per key.
    """
    first, second = fingerprint(raw.columns)
    rows = raw.select(key, version, first.alias("__first"), second.alias("__second")).repartition(key)
    copies = rows.groupBy(key, version, "__first", "__second").agg(F.count(F.lit(1)).alias("__copies"))
    per_version = copies.groupBy(key, version).agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    per_key = per_version.groupBy(key).agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("__distinct").alias("__distinct_rows"),
    ).where("rows > 1")
    return per_key.select(
        key, "rows", "versions", (F.col("rows") - F.col("__distinct_rows")).alias("exact_repeats")
    )


def duplicate_arrival_records(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrival record ids that occur more than once, with copies and versions."""
    return duplicate_records(StarInputs(spark, source).raw("i94_arrivals"))


QUARANTINE_REASONS = ("missing_port", "bad_code", "bad_month", "unknown_port", "unknown_country")


def classify_records(raw: DataFrame, port_codes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Raw arrival rows plus ``reason``: the first rule broken, or null when clean.

    Rules in order: missing_port (null or blank port), bad_code (cicid, year,
    month or residence not a whole 32-bit number), bad_month (month not 1 to
    12), unknown_port (no such port code), unknown_country (no such country
    code).  Code lists are measured and broadcast, so the fact is not shuffled.
    """
    ports = broadcast_if_small(
        port_codes.select(F.col("port_code").alias("__port_code")).distinct().withColumn("__port_known", F.lit(True))
    )
    countries = broadcast_if_small(
        country_codes.select(F.col("country_code").cast("long").alias("__country_code"))
        .distinct()
        .withColumn("__country_known", F.lit(True))
    )
    residence = F.when(is_whole_int("i94res"), F.col("i94res").cast("long"))
    joined = raw.join(ports, raw["i94port"] == ports["__port_code"], "left").join(
        countries, residence == countries["__country_code"], "left"
    )
    whole = is_whole_int("cicid") & is_whole_int("i94yr") & is_whole_int("i94mon") & is_whole_int("i94res")
    reason = (
        F.when(F.col("i94port").isNull() | (F.trim(F.col("i94port")) == F.lit("")), F.lit("missing_port"))
        .when(~whole, F.lit("bad_code"))
        .when((F.col("i94mon") < 1) | (F.col("i94mon") > 12), F.lit("bad_month"))
        .when(F.col("__port_known").isNull(), F.lit("unknown_port"))
        .when(F.col("__country_known").isNull(), F.lit("unknown_country"))
    )
    return joined.select(*raw.columns, reason.alias("reason"))


def immigration_quarantine(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Load clean arrival records as the immigration table and set aside the rest.

    Clean rows are written as lake table ``immigration``; every other row is
    written, with all its source columns and its reason, to
    ``immigration_quarantine``.  Returns (cicid, reason) of the quarantined
    rows, read back from the lake.  Fails when the rows of both tables do not add up
    to the input's.
    """
    s = StarInputs(spark, source)
    root = lake_root or scratch_path(spark, "lake")
    raw = s.raw("i94_arrivals")
    classified = classify_records(raw, s.raw("port_codes"), s.raw("country_codes"))
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    write_lake_table(immigration_rows(clean), root, "immigration", mode)
    quarantine_path = f"{root.rstrip('/')}/immigration_quarantine"
    write_table(classified.where(F.col("reason").isNotNull()), quarantine_path, mode=mode)
    quarantine_schema = T.StructType(ARRIVALS_RAW.fields + [T.StructField("reason", T.StringType(), True)])
    quarantined = scan_path(spark, quarantine_path, quarantine_schema)
    given, loaded, held = raw.count(), scan_table(spark, root, "immigration").count(), quarantined.count()
    if loaded + held != given:
        raise RuntimeError(f"{given} records came in, but {loaded} were loaded and {held} quarantined")
    return quarantined.select("cicid", "reason")


# Result SQL (DuckDB) for the record jobs, over the raw inputs as views.

ARRIVALS_LATEST_VERSION_SQL = """
SELECT DISTINCT a.* FROM i94_arrivals a
JOIN (SELECT cicid, max(dtadfile) AS latest FROM i94_arrivals GROUP BY cicid) m
  ON a.cicid = m.cicid AND a.dtadfile IS NOT DISTINCT FROM m.latest"""

ARRIVALS_HISTORY_SQL = """
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(dtadfile) OVER w AS valid_to,
       lead(dtadfile) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM i94_arrivals) WINDOW w AS (PARTITION BY cicid ORDER BY dtadfile NULLS FIRST)"""

ARRIVALS_AS_OF_SQL = f"""WITH {_sql.PORT_DIMENSION_SQL},
history AS ({ARRIVALS_HISTORY_SQL}),
days AS (SELECT CAST(unnest({[day.isoformat() for day in REPORT_DAYS]}) AS DATE) AS report_day)
SELECT report_day, {_sql.int_code_sql('i94yr')} AS entry_year, {_sql.int_code_sql('i94mon')} AS entry_month, p.state, p.city,
       count(*) AS arrivals, count(depdate) AS departed
FROM days JOIN history ON coalesce(dtadfile, '') <= strftime(report_day, '%Y%m%d')
                      AND (valid_to IS NULL OR valid_to > strftime(report_day, '%Y%m%d'))
LEFT JOIN port p ON i94port = p.port_code
GROUP BY ALL"""

DUPLICATE_ARRIVAL_RECORDS_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM i94_arrivals GROUP BY ALL)
SELECT cicid, CAST(sum(copies) AS BIGINT) AS rows,
       count(DISTINCT dtadfile) + max(CASE WHEN dtadfile IS NULL THEN 1 ELSE 0 END) AS versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats
FROM copies GROUP BY cicid HAVING sum(copies) >= 2"""


def _whole_sql(c: str) -> str:
    return f"coalesce({c} IS NOT NULL AND NOT isnan({c}) AND {c} >= -2147483648 AND {c} <= 2147483647 AND {c} = floor({c}), false)"


IMMIGRATION_QUARANTINE_SQL = f"""
SELECT cicid, reason FROM (
  SELECT cicid, CASE
    WHEN i94port IS NULL OR trim(i94port) = '' THEN 'missing_port'
    WHEN NOT ({' AND '.join(_whole_sql(c) for c in ('cicid', 'i94yr', 'i94mon', 'i94res'))}) THEN 'bad_code'
    WHEN i94mon < 1 OR i94mon > 12 THEN 'bad_month'
    WHEN i94port NOT IN (SELECT port_code FROM port_codes WHERE port_code IS NOT NULL) THEN 'unknown_port'
    WHEN CAST(i94res AS BIGINT) NOT IN (SELECT country_code FROM country_codes WHERE country_code IS NOT NULL)
      THEN 'unknown_country'
  END AS reason
  FROM i94_arrivals)
WHERE reason IS NOT NULL"""
