"""Arrival reports: counts, mixes, trends and rankings over the arrivals fact.

All are one partially aggregated group-by over the fact (joined to broadcast
dimensions where a city, country name or visa category is needed); any window
runs after the aggregation, over one row per group, never over arrival rows.
Grouping keys with a null value form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.functions.codes import int_code, year_month_text
from arrivalake.operators.dimensions import broadcast_if_small
from arrivalake.operators.ranking import keep_group_max, share_of_group, top_k_by_rank
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.star import with_port, with_visa_category
from arrivalake.sources.batches import latest_versions
from arrivalake.sources.raw import RawSource


def _count():
    return F.count(F.lit(1))


def count_by(df: DataFrame, keys: list[str], name: str = "arrivals") -> DataFrame:
    """Rows per distinct key (nulls form groups), as a bigint column ``name``."""
    return df.groupBy(*keys).agg(_count().alias(name))


def arrivals_by_port_month(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per entry port code and entry month."""
    s = StarInputs(spark, source)
    return count_by(s.arrivals, ["entry_port_code", "entry_year", "entry_month"])


def arrivals_by_mode_month(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per travel mode code (never decoded) and entry month."""
    s = StarInputs(spark, source)
    return count_by(s.arrivals, ["i94mode", "entry_year", "entry_month"])


def arrivals_by_origin_country(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per origin country code, with the country's name.

    The fact is reduced to one row per code before the dimension is attached.
    """
    s = StarInputs(spark, source)
    counts = count_by(s.arrivals, ["origin_country_code"])
    c = s.countries.select(F.col("country_code").alias("__code"), "country_name")
    joined = counts.join(c, counts["origin_country_code"].cast("long") == c["__code"], "left")
    return joined.select("origin_country_code", "country_name", "arrivals")


def arrivals_by_state_visa(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port state and visa category; unknown ports form a null state."""
    s = StarInputs(spark, source)
    arrivals = with_visa_category(with_port(s.arrivals, s.ports), s.visa_types)
    return count_by(arrivals, ["state", "visa_category"])


def visa_category_monthly_counts(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per visa category and entry month, with the category's share of the month."""
    s = StarInputs(spark, source)
    counts = count_by(with_visa_category(s.arrivals, s.visa_types), ["visa_category", "entry_year", "entry_month"])
    return share_of_group(counts, ["entry_year", "entry_month"], "arrivals")


def city_monthly_trend(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city and entry month beside the city's previous calendar month.

    The row before in the city's order of months counts only if it is the month
    directly before (December precedes the next January), so a gap gives 0.
    Records keep their raw month; one outside 1 to 12 has no neighbours.
    """
    s = StarInputs(spark, source)
    arrivals = with_port(s.arrivals, s.ports).where(
        F.col("city").isNotNull() & F.col("entry_year").isNotNull() & F.col("entry_month").isNotNull()
    )
    counts = count_by(arrivals, ["city", "state", "entry_year", "entry_month"]).withColumn(
        "__month", F.when(F.col("entry_month").between(1, 12), F.col("entry_year") * 12 + F.col("entry_month"))
    )
    months = Window.partitionBy("city", "state").orderBy(F.col("__month").asc_nulls_first())
    follows = F.col("__month") == F.lag("__month").over(months) + 1
    prev = F.when(follows, F.lag("arrivals").over(months)).otherwise(0).cast("long")
    return counts.withColumn("prev_arrivals", prev).select(
        "city", "state", "entry_year", "entry_month", "arrivals", "prev_arrivals",
        (F.col("arrivals") - F.col("prev_arrivals")).alias("change"),
    )


def top_cities_by_visa_month(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """The leading port city (ties kept) per visa category and entry month."""
    s = StarInputs(spark, source)
    arrivals = with_visa_category(with_port(s.arrivals, s.ports), s.visa_types).where(F.col("city").isNotNull())
    counts = count_by(arrivals, ["entry_year", "entry_month", "visa_category", "state", "city"])
    return keep_group_max(counts, ["entry_year", "entry_month", "visa_category"], "arrivals")


def top_origin_countries_per_city(spark: SparkSession, source: str | RawSource, k: int = 3) -> DataFrame:
    """The k origin countries sending the most arrivals to each port city (ties kept)."""
    s = StarInputs(spark, source)
    arrivals = with_port(s.arrivals, s.ports).where(
        F.col("city").isNotNull() & F.col("origin_country_code").isNotNull()
    )
    counts = count_by(arrivals, ["city", "state", "origin_country_code"])
    top = top_k_by_rank(counts, ["city", "state"], "arrivals", k)
    c = s.countries.select(F.col("country_code").alias("__code"), "country_name")
    named = top.join(c, top["origin_country_code"].cast("long") == c["__code"], "left")
    return named.select("city", "state", "origin_country_code", "country_name", "arrivals", "rank")


def visa_mix_by_city(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Each visa category's share of a port city's arrivals."""
    s = StarInputs(spark, source)
    arrivals = with_visa_category(with_port(s.arrivals, s.ports), s.visa_types).where(F.col("city").isNotNull())
    counts = count_by(arrivals, ["city", "state", "visa_category"])
    return share_of_group(counts, ["city", "state"], "arrivals")


def age_summary_by_visa_category(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals, age count, mean, min, median (interpolated) and max per visa category.

    The exact median keeps one counter per distinct age in each group's state,
    which is small however many arrivals there are.
    """
    s = StarInputs(spark, source)
    arrivals = with_visa_category(s.arrivals, s.visa_types)
    return arrivals.groupBy("visa_category").agg(
        _count().alias("arrivals"),
        F.count("age").alias("ages"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.percentile(F.col("age"), F.lit(0.5)).cast("double").alias("median_age"),
        F.max("age").alias("max_age"),
    )


def gender_mix_by_city(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city split into female, male, other and unknown gender."""
    s = StarInputs(spark, source)
    arrivals = with_port(s.arrivals, s.ports).where(F.col("city").isNotNull())
    g = F.col("gender")
    return arrivals.groupBy("city", "state").agg(
        _count().alias("arrivals"),
        F.count_if(g == F.lit("F")).cast("long").alias("female"),
        F.count_if(g == F.lit("M")).cast("long").alias("male"),
        F.count_if(g.isNotNull() & (g != F.lit("F")) & (g != F.lit("M"))).cast("long").alias("other"),
        F.count_if(g.isNull()).cast("long").alias("unknown"),
    )


def orphan_arrivals(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals whose port or origin country code has no row in its dimension.

    The fact is first reduced to one row per code; only those counts meet the
    dimension code lists, in anti-joins.  Null codes are unmatched.
    """
    s = StarInputs(spark, source)
    pairs = count_by(s.arrivals, ["entry_port_code", "origin_country_code"])
    port = F.struct(F.lit("port").alias("dimension"), F.col("entry_port_code").alias("code"))
    country = F.struct(F.lit("country").alias("dimension"), F.col("origin_country_code").cast("string").alias("code"))
    counts = (
        pairs.select(F.inline(F.array(port, country)), "arrivals")
        .groupBy("dimension", "code")
        .agg(F.sum("arrivals").cast("long").alias("arrivals"))
    )
    known = s.raw("port_codes").select(F.lit("port").alias("dimension"), F.col("port_code").alias("code")).union(
        s.raw("country_codes").select(F.lit("country"), F.col("country_code").cast("long").cast("string"))
    )
    return counts.join(known, ["dimension", "code"], "left_anti")


def late_records_report(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Raw records per entry month and filing month ('yyyymm'), to size late data."""
    raw = StarInputs(spark, source).raw("i94_arrivals")
    keyed = raw.select(
        int_code("i94yr").alias("entry_year"),
        int_code("i94mon").alias("entry_month"),
        year_month_text("dtadfile").alias("file_month"),
    )
    return count_by(keyed, ["entry_year", "entry_month", "file_month"], "rows")


def arrivals_vs_entry_month_temperature(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city and entry month beside the city's normal temperature that month."""
    from arrivalake.plans.temperature import monthly_normals

    s = StarInputs(spark, source)
    arrivals = with_port(s.arrivals, s.ports).where(F.col("city").isNotNull() & F.col("entry_month").isNotNull())
    counts = count_by(arrivals, ["city", "state", "entry_month"])
    normals = monthly_normals(s.temperature).select(
        F.col("city").alias("__city"), F.col("month").alias("__month"), F.col("avg_temp")
    )
    joined = counts.join(
        normals, (counts["city"] == normals["__city"]) & (counts["entry_month"] == normals["__month"]), "left"
    )
    return joined.select("city", "state", "entry_month", "arrivals", "avg_temp")


def arrivals_by_port_visa_month(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per entry port, visa category and entry month (the fact's main rollup)."""
    s = StarInputs(spark, source)
    arrivals = with_visa_category(s.arrivals, s.visa_types)
    return count_by(arrivals, ["entry_port_code", "visa_category", "entry_year", "entry_month"])


def stay_length_by_visa_category(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Length of stay (departure day minus arrival day) per visa category.

    Over the latest version of each record with both dates: stays counts those with departure on or
    after arrival, and their mean, median (exact, interpolated; one counter
    per distinct day count) and longest stay; negative_stays counts records
    whose departure precedes arrival, which are left out of the statistics.
    """
    s = StarInputs(spark, source)
    raw = latest_versions(
        s.raw("i94_arrivals").select("cicid", "dtadfile", "visatype", "arrdate", "depdate"), ["cicid"], "dtadfile"
    )
    v = s.visa_types.select(F.col("visatype").alias("__visatype"), F.col("visa_category").alias("__category"))
    joined = raw.join(v, raw["visatype"] == v["__visatype"], "left")
    days = F.col("depdate") - F.col("arrdate")
    stay = F.when(days >= 0, days)
    categorized = joined.select(
        F.coalesce(F.col("__category"), F.lit("other")).alias("visa_category"),
        stay.alias("stay"),
        (days < 0).alias("negative"),
    )
    return categorized.groupBy("visa_category").agg(
        F.count("stay").alias("stays"),
        F.avg("stay").alias("mean_days"),
        F.percentile(F.col("stay"), F.lit(0.5)).cast("double").alias("median_days"),
        F.max("stay").alias("max_days"),
        F.count_if(F.col("negative")).cast("long").alias("negative_stays"),
    )


def arrivals_by_citizenship_and_residence(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals whose citizenship and residence countries differ, per country pair.

    Pairs are counted on the raw codes first; only the (small) pair counts are
    then given the two country names from the country dimension.
    """
    s = StarInputs(spark, source)
    raw = s.raw("i94_arrivals").select(
        int_code("i94cit").alias("citizenship_code"), int_code("i94res").alias("residence_code")
    )
    pairs = raw.where(
        F.col("citizenship_code").isNotNull()
        & F.col("residence_code").isNotNull()
        & (F.col("citizenship_code") != F.col("residence_code"))
    )
    counts = count_by(pairs, ["citizenship_code", "residence_code"])
    cit = s.countries.select(F.col("country_code").alias("__cit"), F.col("country_name").alias("citizenship_name"))
    res = s.countries.select(F.col("country_code").alias("__res"), F.col("country_name").alias("residence_name"))
    named = counts.join(cit, counts["citizenship_code"].cast("long") == cit["__cit"], "left").join(
        res, counts["residence_code"].cast("long") == res["__res"], "left"
    )
    return named.select("citizenship_code", "citizenship_name", "residence_code", "residence_name", "arrivals")


def _text_date(column: str, pattern: str, digits: int) -> Column:
    """A text date in ``pattern`` with exactly ``digits`` digits, else null."""
    c = F.col(column)
    return F.when(
        c.rlike(f"^[0-9]{{{digits}}}$"), F.try_to_timestamp(c, F.lit(pattern)).cast("date")
    )


def overstay_report(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Per visa type: records whose stay went past the admitted-until date, by their latest version.

    The admitted-until date (``dtaddto``, 'mmddyyyy') is either a date, 'D/S'
    (duration of status: no fixed limit) or unreadable.  departed_after_limit
    counts departures after the date; open_after_limit counts records with no
    departure whose file date is already past it.
    """
    raw = StarInputs(spark, source).raw("i94_arrivals")
    raw = latest_versions(raw.select("cicid", "dtadfile", "visatype", "dtaddto", "depdate"), ["cicid"], "dtadfile")
    limit = _text_date("dtaddto", "MMddyyyy", 8)
    filed = _text_date("dtadfile", "yyyyMMdd", 8)
    limit_day = F.datediff(limit, F.lit("1960-01-01").cast("date"))
    return raw.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(limit).alias("with_limit"),
        F.count_if(F.col("dtaddto") == F.lit("D/S")).cast("long").alias("duration_of_status"),
        F.count_if(F.col("depdate") > limit_day).cast("long").alias("departed_after_limit"),
        F.count_if(F.col("depdate").isNull() & (filed > limit)).cast("long").alias("open_after_limit"),
    )


def arrivals_by_airline_port(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per airline, entry port and entry month (a null airline is a group).

    Shows which carriers feed which ports; the hot port's rows are combined on
    each executor before the shuffle.
    """
    raw = StarInputs(spark, source).raw("i94_arrivals")
    keyed = raw.select(
        F.col("airline"),
        F.col("i94port").alias("entry_port_code"),
        int_code("i94yr").alias("entry_year"),
        int_code("i94mon").alias("entry_month"),
    )
    return count_by(keyed, ["airline", "entry_port_code", "entry_year", "entry_month"])


# Age bands of the age mix: lower bound (inclusive) and name, in order.
AGE_BANDS = ((0, "under_18"), (18, "18_34"), (35, "35_64"), (65, "65_plus"))


def age_band(age: Column) -> Column:
    """Band name of an age in years; null or negative ages have no band."""
    bands = sorted(AGE_BANDS, reverse=True)
    low, name = bands[0]
    band = F.when(age >= F.lit(low), F.lit(name))
    for low, name in bands[1:]:
        band = band.when(age >= F.lit(low), F.lit(name))
    return band


def age_band_mix_by_city(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city and age band, with the band's share of the city.

    Ages are taken as given; a null or negative age falls in band 'unknown'.
    """
    s = StarInputs(spark, source)
    arrivals = with_port(s.arrivals, s.ports).where(F.col("city").isNotNull())
    banded = arrivals.select(
        "city", "state", F.coalesce(age_band(F.col("age")), F.lit("unknown")).alias("age_band")
    )
    counts = count_by(banded, ["city", "state", "age_band"])
    return share_of_group(counts, ["city", "state"], "arrivals")


def arrivals_by_address_state(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per address code (``i94addr``) and port state, flagging unknown codes.

    address_code is the code exactly as recorded; known_state tells whether it
    is a US state, district or territory code of the states list (null codes
    are not known).  Codes are counted first; only the counts meet the small,
    measured lists of states and ports.
    """
    s = StarInputs(spark, source)
    raw = s.raw("i94_arrivals").select(F.col("i94addr").alias("address_code"), F.col("i94port"))
    counts = count_by(raw, ["address_code", "i94port"])
    ports = s.ports.select(F.col("port_code").alias("__port"), F.col("state").alias("port_state"))
    states = broadcast_if_small(
        s.raw("us_states").select(F.col("state_code").alias("__code")).distinct().withColumn("__known", F.lit(True))
    )
    joined = counts.join(ports, counts["i94port"] == ports["__port"], "left").join(
        states, counts["address_code"] == states["__code"], "left"
    )
    flagged = joined.select(
        "address_code",
        F.coalesce(F.col("__known"), F.lit(False)).alias("known_state"),
        "port_state",
        "arrivals",
    )
    return flagged.groupBy("address_code", "known_state", "port_state").agg(
        F.sum("arrivals").cast("long").alias("arrivals")
    )


# Result SQL (DuckDB) for the reports, over the raw inputs as views.

ARRIVALS_BY_PORT_MONTH_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL}
SELECT entry_port_code, entry_year, entry_month, count(*) AS arrivals
FROM arrivals GROUP BY entry_port_code, entry_year, entry_month"""

ARRIVALS_BY_MODE_MONTH_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL}
SELECT i94mode, entry_year, entry_month, count(*) AS arrivals
FROM arrivals GROUP BY i94mode, entry_year, entry_month"""

ARRIVALS_BY_ORIGIN_COUNTRY_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL},{_sql.COUNTRY_DIMENSION_SQL},
counts AS (SELECT origin_country_code, count(*) AS arrivals FROM arrivals GROUP BY origin_country_code)
SELECT k.origin_country_code, c.country_name, k.arrivals
FROM counts k LEFT JOIN countries c ON CAST(k.origin_country_code AS BIGINT) = c.country_code"""

ARRIVALS_BY_STATE_VISA_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL}
SELECT state, visa_category, count(*) AS arrivals FROM categorized GROUP BY state, visa_category"""

VISA_CATEGORY_MONTHLY_COUNTS_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL},
counts AS (
  SELECT visa_category, entry_year, entry_month, count(*) AS arrivals
  FROM categorized GROUP BY visa_category, entry_year, entry_month)
SELECT *, CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY entry_year, entry_month) AS share
FROM counts"""

CITY_MONTHLY_TREND_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL},
counts AS (
  SELECT city, state, entry_year, entry_month, count(*) AS arrivals
  FROM arrivals_at_port
  WHERE city IS NOT NULL AND entry_year IS NOT NULL AND entry_month IS NOT NULL
  GROUP BY city, state, entry_year, entry_month)
SELECT c.city, c.state, c.entry_year, c.entry_month, c.arrivals,
       coalesce(p.arrivals, 0) AS prev_arrivals, c.arrivals - coalesce(p.arrivals, 0) AS change
FROM counts c LEFT JOIN counts p
  ON p.city = c.city AND p.state IS NOT DISTINCT FROM c.state
 AND p.entry_year * 12 + p.entry_month = c.entry_year * 12 + c.entry_month - 1"""

TOP_CITIES_BY_VISA_MONTH_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL},
counts AS (
  SELECT entry_year, entry_month, visa_category, state, city, count(*) AS arrivals
  FROM categorized WHERE city IS NOT NULL
  GROUP BY entry_year, entry_month, visa_category, state, city)
SELECT entry_year, entry_month, visa_category, state, city, arrivals FROM (
  SELECT *, max(arrivals) OVER (PARTITION BY entry_year, entry_month, visa_category) AS top FROM counts)
WHERE arrivals = top"""

TOP_ORIGIN_COUNTRIES_PER_CITY_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL},{_sql.COUNTRY_DIMENSION_SQL},
counts AS (
  SELECT city, state, origin_country_code, count(*) AS arrivals FROM arrivals_at_port
  WHERE city IS NOT NULL AND origin_country_code IS NOT NULL
  GROUP BY city, state, origin_country_code),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY city, state ORDER BY arrivals DESC) AS INTEGER) AS rank FROM counts)
SELECT r.city, r.state, r.origin_country_code, c.country_name, r.arrivals, r.rank
FROM ranked r LEFT JOIN countries c ON CAST(r.origin_country_code AS BIGINT) = c.country_code
WHERE r.rank <= 3"""

VISA_MIX_BY_CITY_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL},
counts AS (
  SELECT city, state, visa_category, count(*) AS arrivals FROM categorized
  WHERE city IS NOT NULL GROUP BY city, state, visa_category)
SELECT *, CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY city, state) AS share FROM counts"""

AGE_SUMMARY_BY_VISA_CATEGORY_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL},{_sql.VISA_CATEGORY_SQL},
categorized AS (
  SELECT a.*, coalesce(v.v_category, 'other') AS visa_category
  FROM arrivals a LEFT JOIN visa v ON a.visatype = v.v_visatype)
SELECT visa_category, count(*) AS arrivals, count(age) AS ages, avg(age) AS mean_age, min(age) AS min_age,
       quantile_cont(age, 0.5) AS median_age, max(age) AS max_age
FROM categorized GROUP BY visa_category"""

GENDER_MIX_BY_CITY_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL}
SELECT city, state, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender <> 'F' AND gender <> 'M') AS other,
       count(*) FILTER (WHERE gender IS NULL) AS unknown
FROM arrivals_at_port WHERE city IS NOT NULL GROUP BY city, state"""

ORPHAN_ARRIVALS_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL}
SELECT 'port' AS dimension, entry_port_code AS code, count(*) AS arrivals FROM arrivals
WHERE entry_port_code IS NULL OR entry_port_code NOT IN (SELECT port_code FROM port_codes WHERE port_code IS NOT NULL)
GROUP BY entry_port_code
UNION ALL
SELECT 'country', CAST(origin_country_code AS VARCHAR), count(*) FROM arrivals
WHERE origin_country_code IS NULL
   OR CAST(origin_country_code AS BIGINT) NOT IN (SELECT country_code FROM country_codes WHERE country_code IS NOT NULL)
GROUP BY origin_country_code"""

LATE_RECORDS_REPORT_SQL = f"""
SELECT {_sql.int_code_sql('i94yr')} AS entry_year, {_sql.int_code_sql('i94mon')} AS entry_month,
       substr(dtadfile, 1, 6) AS file_month, count(*) AS rows
FROM i94_arrivals GROUP BY ALL"""

ARRIVALS_VS_ENTRY_MONTH_TEMPERATURE_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL},{_sql.US_TEMPERATURE_SQL},
normals AS (SELECT city, CAST(month(date) AS INTEGER) AS month, avg(avg_temp) AS avg_temp
            FROM temperature GROUP BY city, month(date)),
counts AS (SELECT city, state, entry_month, count(*) AS arrivals FROM arrivals_at_port
           WHERE city IS NOT NULL AND entry_month IS NOT NULL GROUP BY city, state, entry_month)
SELECT c.city, c.state, c.entry_month, c.arrivals, n.avg_temp
FROM counts c LEFT JOIN normals n ON c.city = n.city AND c.entry_month = n.month"""

ARRIVALS_BY_PORT_VISA_MONTH_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL},{_sql.VISA_CATEGORY_SQL},
categorized AS (
  SELECT a.*, coalesce(v.v_category, 'other') AS visa_category
  FROM arrivals a LEFT JOIN visa v ON a.visatype = v.v_visatype)
SELECT entry_port_code, visa_category, entry_year, entry_month, count(*) AS arrivals
FROM categorized GROUP BY entry_port_code, visa_category, entry_year, entry_month"""

STAY_LENGTH_BY_VISA_CATEGORY_SQL = f"""WITH {_sql.VISA_CATEGORY_SQL},
stays AS (
  SELECT coalesce(v.v_category, 'other') AS visa_category,
         CASE WHEN r.depdate - r.arrdate >= 0 THEN r.depdate - r.arrdate END AS stay,
         r.depdate - r.arrdate < 0 AS negative
  FROM (
    SELECT DISTINCT ON (cicid) * FROM i94_arrivals ORDER BY cicid, dtadfile DESC NULLS LAST) r LEFT JOIN visa v ON r.visatype = v.v_visatype)
SELECT visa_category, count(stay) AS stays, avg(stay) AS mean_days, quantile_cont(stay, 0.5) AS median_days,
       max(stay) AS max_days, count(*) FILTER (WHERE negative) AS negative_stays
FROM stays GROUP BY visa_category"""

ARRIVALS_BY_CITIZENSHIP_AND_RESIDENCE_SQL = f"""WITH {_sql.COUNTRY_DIMENSION_SQL},
pairs AS (
  SELECT {_sql.int_code_sql('i94cit')} AS citizenship_code, {_sql.int_code_sql('i94res')} AS residence_code
  FROM i94_arrivals),
counts AS (
  SELECT citizenship_code, residence_code, count(*) AS arrivals FROM pairs
  WHERE citizenship_code IS NOT NULL AND residence_code IS NOT NULL AND citizenship_code <> residence_code
  GROUP BY citizenship_code, residence_code)
SELECT k.citizenship_code, c.country_name AS citizenship_name, k.residence_code, r.country_name AS residence_name,
       k.arrivals
FROM counts k
LEFT JOIN countries c ON CAST(k.citizenship_code AS BIGINT) = c.country_code
LEFT JOIN countries r ON CAST(k.residence_code AS BIGINT) = r.country_code"""

OVERSTAY_REPORT_SQL = """
WITH dated AS (
  SELECT visatype, dtaddto, depdate,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS limit_date,
         CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS filed
  FROM (
    SELECT DISTINCT ON (cicid) * FROM i94_arrivals ORDER BY cicid, dtadfile DESC NULLS LAST))
SELECT visatype, count(*) AS records, count(limit_date) AS with_limit,
       count(*) FILTER (WHERE dtaddto = 'D/S') AS duration_of_status,
       count(*) FILTER (WHERE depdate > limit_date - DATE '1960-01-01') AS departed_after_limit,
       count(*) FILTER (WHERE depdate IS NULL AND filed > limit_date) AS open_after_limit
FROM dated GROUP BY visatype"""

ARRIVALS_BY_AIRLINE_PORT_SQL = f"""
SELECT airline, i94port AS entry_port_code, {_sql.int_code_sql('i94yr')} AS entry_year,
       {_sql.int_code_sql('i94mon')} AS entry_month, count(*) AS arrivals
FROM i94_arrivals GROUP BY ALL"""

AGE_BAND_MIX_BY_CITY_SQL = f"""WITH {_sql.ARRIVALS_AT_PORT_SQL},
banded AS (
  SELECT city, state,
         CASE WHEN age >= 65 THEN '65_plus' WHEN age >= 35 THEN '35_64' WHEN age >= 18 THEN '18_34'
              WHEN age >= 0 THEN 'under_18' ELSE 'unknown' END AS age_band
  FROM arrivals_at_port WHERE city IS NOT NULL),
counts AS (SELECT city, state, age_band, count(*) AS arrivals FROM banded GROUP BY city, state, age_band)
SELECT *, CAST(arrivals AS DOUBLE) / sum(arrivals) OVER (PARTITION BY city, state) AS share FROM counts"""

ARRIVALS_BY_ADDRESS_STATE_SQL = f"""WITH {_sql.PORT_DIMENSION_SQL}
SELECT r.i94addr AS address_code,
       coalesce(r.i94addr IN (SELECT state_code FROM us_states WHERE state_code IS NOT NULL), false) AS known_state,
       p.state AS port_state, count(*) AS arrivals
FROM i94_arrivals r LEFT JOIN port p ON r.i94port = p.port_code
GROUP BY ALL"""
