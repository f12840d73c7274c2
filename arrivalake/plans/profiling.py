"""Profiling and exploration jobs over the raw inputs and the built tables.

These answer the questions asked before and while designing the lake: how
sparse each column is, what values a filter must match, how keys repeat, and
fast approximate figures for inputs too large to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.operators import profile
from arrivalake.operators.dimensions import key_report
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.schemas import ARRIVALS_RAW
from arrivalake.session import scratch_path
from arrivalake.sources.lake import write_table
from arrivalake.sources.raw import RawSource, raw_source

RAW_TABLES = (
    "i94_arrivals",
    "city_temperature",
    "airport_codes",
    "city_demographics",
    "port_codes",
    "country_codes",
    "visa_types",
    "us_states",
)
DEMOGRAPHIC_NUMBERS = (
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
    "count",
)
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most count / accuracy,
# a tenth of the 1% of the count these summaries allow.
QUANTILE_ACCURACY = 1_000


def null_profile(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Share of nulls in every column of the raw arrival records (one scan)."""
    return profile.null_profile(raw_source(source).read_stored(spark, "i94_arrivals"))


def drop_sparse_columns(
    spark: SparkSession, source: str | RawSource, threshold: float = 0.9, table: str | None = None
) -> DataFrame:
    """Write the arrivals without columns more than ``threshold`` null; returns which are kept.

    The reduced table goes to ``table``, or to a new folder under the checkpoint folder.
    """
    report, reduced = profile.drop_sparse_columns(raw_source(source).read_stored(spark, "i94_arrivals"), threshold)
    write_table(reduced, table or scratch_path(spark, "arrivals_without_sparse_columns"))
    return report


def numeric_summary(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """count, mean, std, min, quartiles, max of each numeric demographics column."""
    raw = StarInputs(spark, source).raw("city_demographics")
    return profile.numeric_summary(raw, list(DEMOGRAPHIC_NUMBERS))


def approx_numeric_summary(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Numeric summary of every double arrival column with approximate quartiles."""
    raw = StarInputs(spark, source).raw("i94_arrivals")
    doubles = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "double"]
    return profile.numeric_summary(raw, doubles, approx_accuracy=QUANTILE_ACCURACY)


def table_profile(spark: SparkSession, source: str | RawSource, names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Row count, column count and each column's position, name and type, per raw input."""
    raw = raw_source(source)
    frames = [profile.table_profile(raw.read_stored(spark, n), n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_multiplicity(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """How many US airport rows share each region and municipality."""
    raw = StarInputs(spark, source).raw("airport_codes").where(F.col("iso_country") == F.lit("US"))
    return profile.key_multiplicity(raw, ["iso_region", "municipality"])


def distinct_values(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Distinct country values of the temperature file (null included)."""
    return profile.distinct_values(StarInputs(spark, source).raw("city_temperature"), "Country", "country")


def drill_down(
    spark: SparkSession, source: str | RawSource, region: str = "US-TX", municipality: str = "Austin"
) -> DataFrame:
    """Every airport row of one region and municipality (exact match)."""
    raw = StarInputs(spark, source).raw("airport_codes")
    return raw.where((F.col("iso_region") == F.lit(region)) & (F.col("municipality") == F.lit(municipality)))


def preview_rows(spark: SparkSession, source: str | RawSource, n: int = 5) -> DataFrame:
    """The ``n`` airport rows with the smallest ident."""
    return profile.preview_rows(StarInputs(spark, source).raw("airport_codes"), n, ["ident"])


def approx_distinct_travellers_by_port(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Exact rows and approximate distinct admission numbers per entry port.

    The HyperLogLog++ sketch has fixed size per port and merges across
    executors, so repeated records and later versions count once without a
    shuffle of admission numbers.
    """
    raw = StarInputs(spark, source).raw("i94_arrivals")
    return raw.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("admnum", DISTINCT_RSD).alias("approx_admissions"),
    )


def approx_age_quantiles_by_visa(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Approximate age quartiles per visa type, from fixed-size quantile sketches."""
    raw = StarInputs(spark, source).raw("i94_arrivals")
    age = F.when(~F.isnan("i94bir"), F.col("i94bir"))
    grouped = raw.groupBy("visatype").agg(
        F.count(age).alias("ages"),
        F.percentile_approx(age, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("__q"),
    )
    return grouped.select(
        "visatype",
        "ages",
        *[F.when(F.col("ages") > 0, F.col("__q")[i]).alias(n) for i, n in enumerate(("q25", "q50", "q75"))],
    )


def approx_top_ports(spark: SparkSession, source: str | RawSource, k: int = 10) -> DataFrame:
    """The k busiest entry ports by arrival rows.

    Per-port counts are exact: partial aggregation shrinks each task's rows to
    one per port before the shuffle, which is as cheap as a sketch here, and
    only the k largest are kept (top-k, no global sort).
    """
    raw = StarInputs(spark, source).raw("i94_arrivals").where(F.col("i94port").isNotNull())
    counts = raw.groupBy("i94port").agg(F.count(F.lit(1)).alias("approx_arrivals"))
    return counts.orderBy(F.col("approx_arrivals").desc(), F.col("i94port")).limit(k)


def airports_by_state(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Cities and small, medium and large airports per state, over the airport table."""
    airports = StarInputs(spark, source).airports
    return airports.groupBy("state").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("small_airport").cast("long").alias("small_airport"),
        F.sum("medium_airport").cast("long").alias("medium_airport"),
        F.sum("large_airport").cast("long").alias("large_airport"),
    )


def city_match_audit(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """For each port city, whether demographics, airports and temperature know its spelling."""
    s = StarInputs(spark, source)
    cities = s.ports.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select("city", "state").distinct()
    demo = s.demographics.select("city", "state").distinct().withColumn("in_demographics", F.lit(True))
    air = s.airports.select("city", "state").distinct().withColumn("in_airports", F.lit(True))
    temp = s.temperature.select("city").distinct().withColumn("in_temperature", F.lit(True))
    joined = (
        cities.join(demo, ["city", "state"], "left")
        .join(air, ["city", "state"], "left")
        .join(temp, ["city"], "left")
    )
    return joined.select(
        "city",
        "state",
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_demographics", "in_airports", "in_temperature")],
    )


def dimension_key_report(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Rows, distinct keys and conflicting keys of each dimension input."""
    s = StarInputs(spark, source)
    parts = [
        key_report(s.raw("port_codes"), ["port_code"], "port"),
        key_report(s.raw("country_codes"), ["country_code"], "countries"),
        key_report(s.raw("visa_types"), ["visatype"], "visa_types"),
        key_report(s.demographics, ["city", "state"], "demographics"),
        key_report(s.airports, ["state", "city"], "airport"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Result SQL (DuckDB) for the profiling jobs, over the raw inputs as views.

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE "{f.name}" IS NULL) AS nulls, count(*) AS rows,
       CAST(count(*) FILTER (WHERE "{f.name}" IS NULL) AS DOUBLE) / NULLIF(count(*), 0) AS fraction
FROM i94_arrivals"""
    for f in ARRIVALS_RAW.fields
)

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, fraction AS null_fraction, coalesce(fraction <= 0.9, true) AS kept
FROM ({NULL_PROFILE_SQL})"""

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}") AS mean,
       stddev_samp("{c}") AS std, CAST(min("{c}") AS DOUBLE) AS min,
       CAST(quantile_cont("{c}", 0.25) AS DOUBLE) AS q25, CAST(quantile_cont("{c}", 0.5) AS DOUBLE) AS q50,
       CAST(quantile_cont("{c}", 0.75) AS DOUBLE) AS q75, CAST(max("{c}") AS DOUBLE) AS max
FROM city_demographics"""
    for c in DEMOGRAPHIC_NUMBERS
)

TABLE_PROFILE_SQL = (
    """WITH counts AS ("""
    + "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLES)
    + """),
cols AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
         CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ("""
    + ", ".join(f"'{t}'" for t in RAW_TABLES)
    + """))
SELECT c.table_name, c.position, c.column_name, c.data_type, n.rows,
       CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS columns
FROM cols c JOIN counts n USING (table_name)"""
)

KEY_MULTIPLICITY_SQL = """
SELECT iso_region, municipality, count(*) AS rows FROM airport_codes
WHERE iso_country = 'US' GROUP BY iso_region, municipality"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT Country AS country FROM city_temperature"

DRILL_DOWN_SQL = "SELECT * FROM airport_codes WHERE iso_region = 'US-TX' AND municipality = 'Austin'"

PREVIEW_ROWS_SQL = "SELECT * FROM airport_codes ORDER BY ident LIMIT 5"

AIRPORTS_BY_STATE_SQL = f"""WITH {_sql.AIRPORT_SUMMARY_SQL}
SELECT state, count(*) AS cities, CAST(sum(small_airport) AS BIGINT) AS small_airport,
       CAST(sum(medium_airport) AS BIGINT) AS medium_airport, CAST(sum(large_airport) AS BIGINT) AS large_airport
FROM airport GROUP BY state"""

CITY_MATCH_AUDIT_SQL = f"""WITH {_sql.PORT_DIMENSION_SQL},{_sql.DEMOGRAPHIC_PROFILES_SQL},{_sql.AIRPORT_SUMMARY_SQL},
{_sql.US_TEMPERATURE_SQL.strip()}
SELECT DISTINCT p.city, p.state,
       EXISTS (SELECT 1 FROM demographics d WHERE d.city = p.city AND d.state = p.state) AS in_demographics,
       EXISTS (SELECT 1 FROM airport a WHERE a.city = p.city AND a.state = p.state) AS in_airports,
       EXISTS (SELECT 1 FROM temperature t WHERE t.city = p.city) AS in_temperature
FROM port p WHERE p.city IS NOT NULL AND p.state IS NOT NULL"""


def _key_report_sql(name: str, source: str, keys: str) -> str:
    return f"""SELECT '{name}' AS dimension, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM (SELECT {keys}, count(*) AS versions, sum(copies) AS copies
      FROM (SELECT *, count(*) AS copies FROM {source} GROUP BY ALL) GROUP BY {keys})"""


DIMENSION_KEY_REPORT_SQL = (
    f"WITH {_sql.DEMOGRAPHIC_PROFILES_SQL},{_sql.AIRPORT_SUMMARY_SQL}\n"
    + "\nUNION ALL\n".join(
        [
            _key_report_sql("port", "port_codes", "port_code"),
            _key_report_sql("countries", "country_codes", "country_code"),
            _key_report_sql("visa_types", "visa_types", "visatype"),
            _key_report_sql("demographics", "demographics", "city, state"),
            _key_report_sql("airport", "airport", "state, city"),
        ]
    )
)
