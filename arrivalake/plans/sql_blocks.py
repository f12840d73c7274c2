"""Shared building blocks of the result SQL (DuckDB dialect).

Each query module states what its query returns as SQL over the raw inputs
registered as views under their own names (``i94_arrivals``, ``port_codes``,
...).  Tests run that SQL in DuckDB and compare it with the Spark job.  These
blocks are the common table expressions those statements share.
"""

from __future__ import annotations


def int_code_sql(column: str) -> str:
    """A double code truncated to a 32-bit int; NaN and out-of-range give null."""
    return (
        f"CASE WHEN isnan({column}) OR {column} >= 2147483648 OR {column} <= -2147483649 "
        f"THEN NULL ELSE CAST(trunc({column}) AS INTEGER) END"
    )


ARRIVALS_FACT_SQL = f"""
arrivals AS (
  SELECT {int_code_sql('cicid')} AS cicid,
         {int_code_sql('i94yr')} AS entry_year,
         {int_code_sql('i94mon')} AS entry_month,
         {int_code_sql('i94res')} AS origin_country_code,
         i94port AS entry_port_code,
         {int_code_sql('i94mode')} AS i94mode,
         i94bir AS age, gender, visatype
  FROM i94_arrivals)"""

PORT_DIMENSION_SQL = """
port AS (SELECT DISTINCT port_code, city, state FROM port_codes)"""

COUNTRY_DIMENSION_SQL = """
countries AS (SELECT DISTINCT CAST(country_code AS BIGINT) AS country_code, country_name FROM country_codes)"""

VISA_CATEGORY_SQL = """
visa AS (SELECT DISTINCT visatype AS v_visatype, visa_category AS v_category FROM visa_types)"""

ARRIVALS_AT_PORT_SQL = f"""{ARRIVALS_FACT_SQL},{PORT_DIMENSION_SQL},
arrivals_at_port AS (
  SELECT a.*, p.city, p.state FROM arrivals a LEFT JOIN port p ON a.entry_port_code = p.port_code)"""

CATEGORIZED_ARRIVALS_SQL = f"""{ARRIVALS_AT_PORT_SQL},{VISA_CATEGORY_SQL},
categorized AS (
  SELECT a.*, coalesce(v.v_category, 'other') AS visa_category
  FROM arrivals_at_port a LEFT JOIN visa v ON a.visatype = v.v_visatype)"""

US_TEMPERATURE_SQL = """
temperature AS (
  SELECT dt AS date, AverageTemperature AS avg_temp, AverageTemperatureUncertainty AS temp_std,
         City AS city, Country AS country
  FROM city_temperature WHERE Country = 'United States')"""

AIRPORT_SUMMARY_SQL = """
airport AS (
  SELECT iso_country, right(iso_region, 2) AS state, municipality AS city,
         count(*) FILTER (WHERE type = 'small_airport') AS small_airport,
         count(*) FILTER (WHERE type = 'medium_airport') AS medium_airport,
         count(*) FILTER (WHERE type = 'large_airport') AS large_airport
  FROM airport_codes
  WHERE iso_country = 'US' AND iata_code IS NOT NULL
  GROUP BY iso_country, iso_region, municipality)"""

DEMOGRAPHIC_PROFILES_SQL = """
demographics AS (
  SELECT d.city, s.state_code AS state, d.median_age, d.male_pct, d.female_pct, d.veteran_pct, d.foreigner_pct
  FROM (SELECT DISTINCT city, state, CAST(median_age AS DOUBLE) AS median_age,
               CAST(male_population AS DOUBLE) / NULLIF(total_population, 0) AS male_pct,
               CAST(female_population AS DOUBLE) / NULLIF(total_population, 0) AS female_pct,
               CAST(number_of_veterans AS DOUBLE) / NULLIF(total_population, 0) AS veteran_pct,
               CAST(foreign_born AS DOUBLE) / NULLIF(total_population, 0) AS foreigner_pct
        FROM city_demographics) d
  JOIN us_states s ON d.state = s.state_name)"""

ARRIVALS_PER_CITY_SQL = f"""{ARRIVALS_AT_PORT_SQL},
per_city AS (
  SELECT city, state, count(*) AS arrivals FROM arrivals_at_port WHERE city IS NOT NULL GROUP BY city, state)"""

CITY_FEATURES_SQL = f"""{ARRIVALS_PER_CITY_SQL},{DEMOGRAPHIC_PROFILES_SQL},{AIRPORT_SUMMARY_SQL},{US_TEMPERATURE_SQL},
demo_city AS (
  SELECT city, state, count(*) AS demographics_rows,
         CASE WHEN count(*) = 1 THEN min(median_age) END AS median_age,
         CASE WHEN count(*) = 1 THEN min(male_pct) END AS male_pct,
         CASE WHEN count(*) = 1 THEN min(female_pct) END AS female_pct,
         CASE WHEN count(*) = 1 THEN min(veteran_pct) END AS veteran_pct,
         CASE WHEN count(*) = 1 THEN min(foreigner_pct) END AS foreigner_pct
  FROM demographics GROUP BY city, state),
air_city AS (
  SELECT city, state, count(*) AS airport_rows,
         CASE WHEN count(*) = 1 THEN min(small_airport) END AS small_airport,
         CASE WHEN count(*) = 1 THEN min(medium_airport) END AS medium_airport,
         CASE WHEN count(*) = 1 THEN min(large_airport) END AS large_airport
  FROM airport GROUP BY city, state),
temp_city AS (
  SELECT city, count(*) AS readings, avg(avg_temp) AS avg_temp
  FROM temperature WHERE avg_temp IS NOT NULL GROUP BY city),
features AS (
  SELECT c.city, c.state, c.arrivals,
         d.median_age, d.male_pct, d.female_pct, d.veteran_pct, d.foreigner_pct,
         CAST(a.small_airport AS BIGINT) AS small_airport,
         CAST(a.medium_airport AS BIGINT) AS medium_airport,
         CAST(a.large_airport AS BIGINT) AS large_airport,
         t.avg_temp
  FROM per_city c
  LEFT JOIN demo_city d ON c.city = d.city AND c.state = d.state
  LEFT JOIN air_city a ON c.city = a.city AND c.state = a.state
  LEFT JOIN temp_city t ON c.city = t.city)"""


def pearson_sql(y: str, x: str) -> str:
    """Guarded Pearson correlation: null below two pairs or with zero variance."""
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )
