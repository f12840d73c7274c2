"""Reports over the US monthly temperature table.

City names are used exactly as recorded: same-named stations pool together,
and a name with a trailing space is a different city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.tables import US_COUNTRY_NAME
from arrivalake.sources.raw import RawSource


def monthly_normals(temperature: DataFrame) -> DataFrame:
    """city, month, readings, avg_temp: mean of each calendar month over all years."""
    return temperature.groupBy("city", F.month("date").alias("month")).agg(
        F.count("avg_temp").alias("readings"), F.avg("avg_temp").alias("avg_temp")
    )


def annual_means(temperature: DataFrame) -> DataFrame:
    """city, year, readings, months, avg_temp over non-null readings of each year."""
    t = temperature.select("city", F.year("date").alias("year"), "date", "avg_temp")
    reading = F.col("avg_temp").isNotNull()
    return t.groupBy("city", "year").agg(
        F.count("avg_temp").alias("readings"),
        F.count_distinct(F.when(reading, F.month("date"))).alias("months"),
        F.avg("avg_temp").alias("avg_temp"),
    )


def city_coverage(raw_temperature: DataFrame) -> DataFrame:
    """city, first_date, last_date, rows, readings, stations for US cities.

    Stations are distinct (Latitude, Longitude) pairs, which the temperature
    table drops, so this reads the raw series with the same US filter.
    """
    us = raw_temperature.where(F.col("Country") == F.lit(US_COUNTRY_NAME))
    return us.groupBy(F.col("City").alias("city")).agg(
        F.min("dt").alias("first_date"),
        F.max("dt").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count("AverageTemperature").alias("readings"),
        F.count_distinct("Latitude", "Longitude").alias("stations"),
    )


def temperature_monthly_normals(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Mean temperature of each US city for each calendar month, over all years."""
    return monthly_normals(StarInputs(spark, source).temperature)


def temperature_annual_means(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Yearly mean temperature of each US city."""
    return annual_means(StarInputs(spark, source).temperature)


def temperature_city_coverage(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """How long and how complete each US city's temperature record is."""
    return city_coverage(StarInputs(spark, source).raw("city_temperature"))


# Result SQL (DuckDB) for the temperature reports, over the raw inputs as views.

TEMPERATURE_MONTHLY_NORMALS_SQL = f"""WITH {_sql.US_TEMPERATURE_SQL}
SELECT city, CAST(month(date) AS INTEGER) AS month, count(avg_temp) AS readings, avg(avg_temp) AS avg_temp
FROM temperature GROUP BY city, month(date)"""

TEMPERATURE_ANNUAL_MEANS_SQL = f"""WITH {_sql.US_TEMPERATURE_SQL}
SELECT city, CAST(year(date) AS INTEGER) AS year, count(avg_temp) AS readings,
       count(DISTINCT CASE WHEN avg_temp IS NOT NULL THEN month(date) END) AS months,
       avg(avg_temp) AS avg_temp
FROM temperature GROUP BY city, year(date)"""

TEMPERATURE_CITY_COVERAGE_SQL = """
SELECT City AS city, min(dt) AS first_date, max(dt) AS last_date, count(*) AS rows,
       count(AverageTemperature) AS readings,
       count(DISTINCT (Latitude, Longitude)) FILTER (WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL) AS stations
FROM city_temperature WHERE Country = 'United States' GROUP BY City"""
