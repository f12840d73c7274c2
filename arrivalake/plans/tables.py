"""The six lake tables: arrivals fact and its five dimensions.

Each ``*_rows`` function is a pure DataFrame transform from a raw input to the
table's declared form; each job function (named after the table) reads the raw
input, writes the table to the lake and returns it as read back from there.

Plan shapes: the fact and temperature tables are scan, filter and project
with no shuffle; the airport summary is one partially aggregated group-by;
demographics is one distinct plus a broadcast lookup of state codes; ports and
countries are a distinct plus a key check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.functions.codes import count_equal, int_code, ratio, region_suffix
from arrivalake.functions.states import UnknownStateError, abbreviate_with_table
from arrivalake.operators.dimensions import DimensionKeyError, unique_dimension
from arrivalake.plans import sql_blocks as _sql
from arrivalake.session import scratch_path
from arrivalake.sources.lake import scan_table, write_lake_table
from arrivalake.sources.raw import RawSource, read_raw

US_COUNTRY_NAME = "United States"
AIRPORT_SIZES = ("small_airport", "medium_airport", "large_airport")


#: The raw columns that ``immigration_rows`` reads.
IMMIGRATION_INPUTS = ("cicid", "i94yr", "i94mon", "i94res", "i94port", "i94mode", "i94bir", "gender", "visatype")


def immigration_rows(raw: DataFrame) -> DataFrame:
    """Raw arrival records to the arrivals fact form, one row per input row.

    Codes become 32-bit ints by truncation toward zero (bad values give null);
    the port code, age, gender and visa type pass through unchanged.
    """
    return raw.select(
        int_code("cicid").alias("cicid"),
        int_code("i94yr").alias("entry_year"),
        int_code("i94mon").alias("entry_month"),
        int_code("i94res").alias("origin_country_code"),
        F.col("i94port").alias("entry_port_code"),
        int_code("i94mode").alias("i94mode"),
        F.col("i94bir").cast("double").alias("age"),
        F.col("gender"),
        F.col("visatype"),
    )


def temperature_rows(raw: DataFrame) -> DataFrame:
    """US rows of the monthly city temperature series, renamed; nothing averaged.

    The country must equal 'United States' exactly; the filter is pushed into
    the Parquet scan.
    """
    return raw.where(F.col("Country") == F.lit(US_COUNTRY_NAME)).select(
        F.col("dt").cast("date").alias("date"),
        F.col("AverageTemperature").alias("avg_temp"),
        F.col("AverageTemperatureUncertainty").alias("temp_std"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
    )


def airport_rows(raw: DataFrame) -> DataFrame:
    """Small, medium and large US airports with an IATA code, per region and city.

    Groups by the full region and municipality (a null municipality is its own
    group) and only then shortens the region to its last two characters.
    """
    us = raw.where((F.col("iso_country") == F.lit("US")) & F.col("iata_code").isNotNull())
    grouped = us.groupBy("iso_country", "iso_region", "municipality").agg(
        *[count_equal("type", size).alias(size) for size in AIRPORT_SIZES]
    )
    return grouped.select(
        F.col("iso_country"),
        region_suffix("iso_region").alias("state"),
        F.col("municipality").alias("city"),
        *AIRPORT_SIZES,
    )


def demographics_rows(raw: DataFrame, states: DataFrame, strict: bool = True) -> DataFrame:
    """One row per distinct city profile with population ratios and a state code.

    Ratios are unrounded fractions of the total population (null for a zero or
    null total).  Race rows of a city collapse in the distinct; rows that
    disagree stay separate.  The state name is then replaced by its code from
    ``states``; with ``strict`` an unknown name fails the job.
    """
    profiles = raw.select(
        F.col("city"),
        F.col("state"),
        F.col("median_age").cast("double").alias("median_age"),
        ratio("male_population", "total_population").alias("male_pct"),
        ratio("female_population", "total_population").alias("female_pct"),
        ratio("number_of_veterans", "total_population").alias("veteran_pct"),
        ratio("foreign_born", "total_population").alias("foreigner_pct"),
    ).distinct()
    return abbreviate_with_table(profiles, "state", states, strict=strict)


def check_state_names(raw: DataFrame, states: DataFrame) -> None:
    """Fail before any write when a demographics state has no code, or a name two codes.

    One small job finds both: names missing from the states list, and names
    the list maps to more than one code (which would make the lookup
    arbitrary).  At most five of each are named in the error.
    """
    names = raw.select("state").distinct()
    known = states.select(F.col("state_name").alias("state")).distinct()
    missing = names.join(known, "state", "left_anti").select(F.lit("missing").alias("kind"), "state").limit(5)
    conflicts = (
        states.groupBy("state_name")
        .agg(F.count_distinct("state_code").alias("codes"))
        .where(F.col("codes") > 1)
        .select(F.lit("conflict").alias("kind"), F.col("state_name").alias("state"))
        .limit(5)
    )
    found = missing.unionByName(conflicts).collect()
    conflicting = [repr(r["state"]) for r in found if r["kind"] == "conflict"]
    if conflicting:
        raise DimensionKeyError(f"us_states: state name(s) with several codes: {', '.join(conflicting)}")
    unknown = [repr(r["state"]) for r in found if r["kind"] == "missing"]
    if unknown:
        raise UnknownStateError(f"no state code for state name(s): {', '.join(unknown)}")


def port_input(raw: DataFrame) -> DataFrame:
    return raw.select("port_code", "city", "state")


def countries_input(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("country_code").cast("long").alias("country_code"), "country_name")


def visa_input(raw: DataFrame) -> DataFrame:
    return raw.select("visatype", "visa_category")


# Each code-list dimension: its columns, its key and its name in error messages.
DIMENSION_KEYS = {
    "port": (port_input, ["port_code"]),
    "countries": (countries_input, ["country_code"]),
    "visa_types": (visa_input, ["visatype"]),
}


def port_rows(raw: DataFrame) -> DataFrame:
    """Port dimension: one row per port code; conflicting rows for a code fail."""
    return unique_dimension(port_input(raw), ["port_code"], "port")


def countries_rows(raw: DataFrame) -> DataFrame:
    """Country dimension: one row per code; conflicting names for a code fail."""
    return unique_dimension(countries_input(raw), ["country_code"], "countries")


def visa_category_rows(raw: DataFrame) -> DataFrame:
    """Visa type to category lookup; a type with two categories fails."""
    return unique_dimension(visa_input(raw), ["visatype"], "visa_types")


def _lake_root(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root or scratch_path(spark, "lake")


def immigration_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Load raw arrival records into the fact table, partitioned by entry year and month."""
    root = _lake_root(spark, lake_root)
    write_lake_table(immigration_rows(read_raw(spark, source, "i94_arrivals")), root, "immigration", mode)
    return scan_table(spark, root, "immigration")


def temperature_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the US monthly temperature table ``us_city_temp``."""
    root = _lake_root(spark, lake_root)
    write_lake_table(temperature_rows(read_raw(spark, source, "city_temperature")), root, "temperature", mode)
    return scan_table(spark, root, "temperature")


def airport_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the per-city airport summary ``us_city_airport_summary``."""
    root = _lake_root(spark, lake_root)
    write_lake_table(airport_rows(read_raw(spark, source, "airport_codes")), root, "airport", mode)
    return scan_table(spark, root, "airport")


def demographics_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the city demographics table ``us_city_demographics``."""
    root = _lake_root(spark, lake_root)
    raw = read_raw(spark, source, "city_demographics")
    states = read_raw(spark, source, "us_states")
    check_state_names(raw, states)
    write_lake_table(demographics_rows(raw, states), root, "demographics", mode)
    return scan_table(spark, root, "demographics")


def port_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the port dimension ``port`` after checking its key."""
    root = _lake_root(spark, lake_root)
    write_lake_table(port_rows(read_raw(spark, source, "port_codes")), root, "port", mode)
    return scan_table(spark, root, "port")


def countries_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the country dimension ``countries`` after checking its key."""
    root = _lake_root(spark, lake_root)
    write_lake_table(countries_rows(read_raw(spark, source, "country_codes")), root, "countries", mode)
    return scan_table(spark, root, "countries")


# Result SQL (DuckDB) for each table, over the raw inputs as views.

IMMIGRATION_TABLE_SQL = f"WITH {_sql.ARRIVALS_FACT_SQL} SELECT * FROM arrivals"
TEMPERATURE_TABLE_SQL = f"WITH {_sql.US_TEMPERATURE_SQL} SELECT * FROM temperature"
AIRPORT_TABLE_SQL = f"WITH {_sql.AIRPORT_SUMMARY_SQL} SELECT * FROM airport"
DEMOGRAPHICS_TABLE_SQL = f"WITH {_sql.DEMOGRAPHIC_PROFILES_SQL} SELECT * FROM demographics"
PORT_TABLE_SQL = f"WITH {_sql.PORT_DIMENSION_SQL} SELECT * FROM port"
COUNTRIES_TABLE_SQL = f"WITH {_sql.COUNTRY_DIMENSION_SQL} SELECT * FROM countries"
