"""Star-schema analytics: arrivals joined to their port city and city features.

Every city in these results is the city of the entry port: the arrivals fact
carries the port code, and the port dimension gives its city and state.

Plan shape: the fact is scanned once and joined to the port, country and visa
dimensions by broadcast hash joins (their sizes are measured first), so the
fact itself is never shuffled.  Counts are partially aggregated on each
executor before the one shuffle on the grouping keys; the feature tables
(demographics, airports, temperature) are reduced to one row per city before
they meet the per-city counts, so no join multiplies arrival rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.functions.stats import pair_count, pearson
from arrivalake.operators.ranking import top_k_by_rank
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.inputs import StarInputs
from arrivalake.session import scratch_path
from arrivalake.sources.lake import scan_table, write_lake_table
from arrivalake.sources.raw import RawSource

OTHER_CATEGORY = "other"
DEMOGRAPHIC_FEATURES = ("median_age", "male_pct", "female_pct", "veteran_pct", "foreigner_pct")
AIRPORT_FEATURES = ("small_airport", "medium_airport", "large_airport")
TEMPERATURE_FEATURES = ("avg_temp",)
CITY_FEATURES = DEMOGRAPHIC_FEATURES + AIRPORT_FEATURES + TEMPERATURE_FEATURES
REGRESSION_FEATURES = ("median_age", "foreigner_pct", "veteran_pct", "large_airport", "medium_airport", "avg_temp")


# ---------------------------------------------------------------- fact joins


def with_port(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the entry port's ``city`` and ``state`` (null when the code is unknown)."""
    p = ports.select(F.col("port_code").alias("__port_code"), "city", "state")
    joined = arrivals.join(p, arrivals["entry_port_code"] == p["__port_code"], "left")
    return joined.select(*arrivals.columns, "city", "state")


def with_country(arrivals: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the origin country's ``country_name`` (null when unknown or null)."""
    c = countries.select(F.col("country_code").alias("__country_code"), "country_name")
    joined = arrivals.join(
        c, arrivals["origin_country_code"].cast("long") == c["__country_code"], "left"
    )
    return joined.select(*arrivals.columns, "country_name")


def with_visa_category(arrivals: DataFrame, visa_types: DataFrame) -> DataFrame:
    """Add ``visa_category``; unmapped or null visa types are 'other'."""
    v = visa_types.select(F.col("visatype").alias("__visatype"), F.col("visa_category").alias("__category"))
    joined = arrivals.join(v, arrivals["visatype"] == v["__visatype"], "left")
    return joined.select(
        *arrivals.columns, F.coalesce(F.col("__category"), F.lit(OTHER_CATEGORY)).alias("visa_category")
    )


def arrivals_per_city(arrivals_at_port: DataFrame) -> DataFrame:
    """city, state, arrivals over arrivals whose port city is known."""
    return (
        arrivals_at_port.where(F.col("city").isNotNull())
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


# ------------------------------------------------------- per-city features


def demographics_per_city(demographics: DataFrame) -> DataFrame:
    """One row per (city, state): how many profiles it has and, when exactly one, its values."""
    one = F.count(F.lit(1)) == 1
    return demographics.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("demographics_rows"),
        *[F.when(one, F.min(c)).alias(c) for c in DEMOGRAPHIC_FEATURES],
    )


def airports_per_city(airports: DataFrame) -> DataFrame:
    """One row per (city, state): how many summary rows it has and, when one, its counts."""
    one = F.count(F.lit(1)) == 1
    return airports.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("airport_rows"),
        *[F.when(one, F.min(c)).alias(c) for c in AIRPORT_FEATURES],
    )


def temperature_per_city(temperature: DataFrame, first_date=None, last_date=None) -> DataFrame:
    """city, readings, avg_temp over non-null readings in the date range (inclusive)."""
    t = temperature.where(F.col("avg_temp").isNotNull())
    if first_date is not None:
        t = t.where(F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        t = t.where(F.col("date") <= F.lit(last_date).cast("date"))
    return t.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), F.avg("avg_temp").alias("avg_temp"))


def vs_demographics(per_city: DataFrame, demographics: DataFrame) -> DataFrame:
    joined = per_city.join(demographics_per_city(demographics), ["city", "state"], "left")
    return joined.select(
        "city",
        "state",
        "arrivals",
        F.coalesce(F.col("demographics_rows"), F.lit(0)).cast("long").alias("demographics_rows"),
        *DEMOGRAPHIC_FEATURES,
    )


def vs_airports(per_city: DataFrame, airports: DataFrame) -> DataFrame:
    joined = per_city.join(airports_per_city(airports), ["city", "state"], "left")
    return joined.select(
        "city",
        "state",
        "arrivals",
        F.coalesce(F.col("airport_rows"), F.lit(0)).cast("long").alias("airport_rows"),
        *AIRPORT_FEATURES,
    )


def vs_temperature(per_city: DataFrame, temperature: DataFrame, first_date=None, last_date=None) -> DataFrame:
    joined = per_city.join(temperature_per_city(temperature, first_date, last_date), ["city"], "left")
    return joined.select(
        "city",
        "state",
        "arrivals",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "avg_temp",
    )


def city_features(per_city: DataFrame, demographics: DataFrame, airports: DataFrame, temperature: DataFrame) -> DataFrame:
    """Arrivals per port city beside its demographics, airport counts and mean temperature."""
    t = temperature_per_city(temperature).select("city", "avg_temp")
    out = (
        per_city.join(demographics_per_city(demographics), ["city", "state"], "left")
        .join(airports_per_city(airports), ["city", "state"], "left")
        .join(t, ["city"], "left")
    )
    return out.select(
        "city",
        "state",
        "arrivals",
        *DEMOGRAPHIC_FEATURES,
        *AIRPORT_FEATURES,
        "avg_temp",
    )


def feature_correlations(features: DataFrame, target: str = "arrivals") -> DataFrame:
    """feature, cities, r: Pearson correlation of ``target`` with each city feature.

    One aggregation computes all features at once; cities counts cities where
    both sides are non-null, and r is null below two cities or with zero
    variance on either side.
    """
    aggs = []
    for i, f in enumerate(CITY_FEATURES):
        aggs += [pair_count(target, f).alias(f"__n{i}"), pearson(target, f).alias(f"__r{i}")]
    one = features.agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col(f"__n{i}").alias("cities"), F.col(f"__r{i}").alias("r"))
        for i, f in enumerate(CITY_FEATURES)
    ]
    return one.select(F.inline(F.array(*structs)))


def correlations_by_category(features: DataFrame, by_city_visa: DataFrame, categories: list[str]) -> DataFrame:
    """visa_category, feature, cities, r for every category seen among arrivals.

    Each category's per-city count is pivoted into a column (0 where a city
    has none), so one aggregation over the city table gives every
    (category, feature) pair without a cross join.  ``categories`` are the
    possible categories (the visa dimension's, plus 'other'); those with no
    arrivals at all, null-city arrivals included, are left out in the same
    aggregation, so no extra pass over the arrivals is needed.
    """
    counts = by_city_visa.groupBy("city", "state").pivot("visa_category", categories).agg(F.sum("arrivals"))
    renamed = counts.select(
        F.col("city").alias("__city"),
        F.col("state").alias("__state"),
        *[F.col(f"`{c}`").alias(f"__cat{j}") for j, c in enumerate(categories)],
    )
    # The outer join keeps the unknown-port row (null city) for the category
    # totals; having no features, it takes no part in any correlation.
    joined = features.join(
        renamed,
        (features["city"] == renamed["__city"]) & features["state"].eqNullSafe(renamed["__state"]),
        "full_outer",
    )
    aggs, structs = [], []
    for j, cat in enumerate(categories):
        y = F.coalesce(F.col(f"__cat{j}"), F.lit(0)).cast("double")
        aggs.append(F.sum(y).alias(f"__total{j}"))
        for i, f in enumerate(CITY_FEATURES):
            aggs += [
                F.count(F.col(f)).alias(f"__n{j}_{i}"),
                pearson(y, f).alias(f"__r{j}_{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(cat).alias("visa_category"),
                    F.lit(f).alias("feature"),
                    F.col(f"__n{j}_{i}").cast("long").alias("cities"),
                    F.col(f"__r{j}_{i}").alias("r"),
                    (F.col(f"__total{j}") > 0).alias("__seen"),
                )
            )
    if not structs:
        return features.sparkSession.createDataFrame([], "visa_category string, feature string, cities bigint, r double")
    rows = joined.agg(*aggs).select(F.inline(F.array(*structs)))
    return rows.where(F.col("__seen")).drop("__seen")


def ols_fit(features: DataFrame, target: str = "arrivals", terms: tuple[str, ...] = REGRESSION_FEATURES) -> tuple[int, list[float | None]]:
    """Ordinary least squares of ``target`` on ``terms`` with an intercept.

    Spark computes the means and every centered co-moment in one aggregation
    (numerically stable, merged across executors); only that small
    (terms+1)^2 summary reaches the driver, where the normal equations are
    solved.  Returns (rows used, [intercept, coefficients...]); coefficients
    are None when rows < number of terms + 1 or the features are linearly
    dependent.
    """
    cols = [target, *terms]
    rows = features.where(F.greatest(*[F.col(c).isNull() for c in cols]) == F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    summary = rows.agg(*aggs).first()
    n = int(summary["n"])
    p = len(terms)
    if n < p + 1:
        return n, [None] * (p + 1)
    cov = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            cov[i, j] = cov[j, i] = summary[f"c{i}_{j}"]
    means = np.array([summary[f"m{i}"] for i in range(p + 1)])
    sxx, sxy = cov[1:, 1:], cov[1:, 0]
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale == 0):
        return n, [None] * (p + 1)
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < p:
        return n, [None] * (p + 1)
    beta = np.linalg.solve(sxx, sxy)
    intercept = means[0] - float(beta @ means[1:])
    return n, [float(intercept), *[float(b) for b in beta]]


# ------------------------------------------------------------------- jobs


def arrivals_with_port(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Each arrival with the city and state of its entry port."""
    s = StarInputs(spark, source)
    return with_port(s.arrivals, s.ports)


def arrivals_with_country(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Each arrival with the name of its origin country."""
    s = StarInputs(spark, source)
    return with_country(s.arrivals, s.countries)


def arrivals_vs_demographics(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city beside the city's demographic profile."""
    s = StarInputs(spark, source)
    return vs_demographics(arrivals_per_city(with_port(s.arrivals, s.ports)), s.demographics)


def arrivals_vs_airports(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per port city beside its small, medium and large airport counts."""
    s = StarInputs(spark, source)
    return vs_airports(arrivals_per_city(with_port(s.arrivals, s.ports)), s.airports)


def arrivals_vs_temperature(
    spark: SparkSession, source: str | RawSource, first_date: str | None = None, last_date: str | None = None
) -> DataFrame:
    """Arrivals per port city beside the mean monthly temperature of cities of that name.

    The temperature series has no state, so same-named cities share a value.
    """
    s = StarInputs(spark, source)
    return vs_temperature(arrivals_per_city(with_port(s.arrivals, s.ports)), s.temperature, first_date, last_date)


def by_city_visa(s: StarInputs) -> DataFrame:
    arrivals = with_visa_category(with_port(s.arrivals, s.ports), s.visa_types)
    return arrivals.groupBy("visa_category", "state", "city").agg(F.count(F.lit(1)).alias("arrivals"))


def arrivals_by_city_visa(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Arrivals per visa category and port city (unknown ports form a null city)."""
    return by_city_visa(StarInputs(spark, source))


def top_cities_by_visa(spark: SparkSession, source: str | RawSource, k: int = 1) -> DataFrame:
    """The port cities attracting the most holders of each visa category (ties kept)."""
    counts = by_city_visa(StarInputs(spark, source)).where(F.col("city").isNotNull())
    return top_k_by_rank(counts, ["visa_category"], "arrivals", k).select(
        "visa_category", "state", "city", "arrivals", "rank"
    )


def star_city_features(s: StarInputs) -> DataFrame:
    per_city = arrivals_per_city(with_port(s.arrivals, s.ports))
    return city_features(per_city, s.demographics, s.airports, s.temperature)


def feature_correlation(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Pearson correlation of arrivals per city with each city feature."""
    return feature_correlations(star_city_features(StarInputs(spark, source)))


def feature_correlation_by_visa_category(spark: SparkSession, source: str | RawSource) -> DataFrame:
    """Per visa category, correlation of the category's arrivals per city with each feature.

    The arrivals are scanned once: per-city totals are summed from the
    per-category counts.  The category list comes from the (small, checked)
    visa dimension.
    """
    s = StarInputs(spark, source)
    counts = by_city_visa(s)
    per_city = (
        counts.where(F.col("city").isNotNull())
        .groupBy("city", "state")
        .agg(F.sum("arrivals").cast("long").alias("arrivals"))
    )
    features = city_features(per_city, s.demographics, s.airports, s.temperature)
    categories = sorted({r[0] for r in s.visa_types.select("visa_category").distinct().collect()} | {OTHER_CATEGORY})
    return correlations_by_category(features, counts, categories)


def city_features_table(
    spark: SparkSession, source: str | RawSource, lake_root: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write the analytics table ``city_features`` and return it from the lake."""
    root = lake_root or scratch_path(spark, "lake")
    write_lake_table(star_city_features(StarInputs(spark, source)), root, "city_features", mode)
    return scan_table(spark, root, "city_features")


def arrivals_feature_regression(
    spark: SparkSession, source: str | RawSource, terms: tuple[str, ...] = REGRESSION_FEATURES
) -> DataFrame:
    """Least-squares fit of arrivals per city on city features: one row per term."""
    n, coefficients = ols_fit(star_city_features(StarInputs(spark, source)), "arrivals", terms)
    names = ["intercept", *terms]
    return spark.createDataFrame(
        [(name, coef, n) for name, coef in zip(names, coefficients)],
        "term string, coefficient double, cities bigint",
    )


# Result SQL (DuckDB) for the star-schema jobs, over the raw inputs as views.

ARRIVALS_WITH_PORT_SQL = f"WITH {_sql.ARRIVALS_AT_PORT_SQL} SELECT * FROM arrivals_at_port"

ARRIVALS_WITH_COUNTRY_SQL = f"""WITH {_sql.ARRIVALS_FACT_SQL},{_sql.COUNTRY_DIMENSION_SQL}
SELECT a.*, c.country_name
FROM arrivals a LEFT JOIN countries c ON CAST(a.origin_country_code AS BIGINT) = c.country_code"""

ARRIVALS_VS_DEMOGRAPHICS_SQL = f"""WITH {_sql.CITY_FEATURES_SQL}
SELECT c.city, c.state, c.arrivals, coalesce(d.demographics_rows, 0) AS demographics_rows,
       d.median_age, d.male_pct, d.female_pct, d.veteran_pct, d.foreigner_pct
FROM per_city c LEFT JOIN demo_city d ON c.city = d.city AND c.state = d.state"""

ARRIVALS_VS_AIRPORTS_SQL = f"""WITH {_sql.CITY_FEATURES_SQL}
SELECT c.city, c.state, c.arrivals, coalesce(a.airport_rows, 0) AS airport_rows,
       CAST(a.small_airport AS BIGINT) AS small_airport,
       CAST(a.medium_airport AS BIGINT) AS medium_airport,
       CAST(a.large_airport AS BIGINT) AS large_airport
FROM per_city c LEFT JOIN air_city a ON c.city = a.city AND c.state = a.state"""

ARRIVALS_VS_TEMPERATURE_SQL = f"""WITH {_sql.CITY_FEATURES_SQL}
SELECT c.city, c.state, c.arrivals, coalesce(t.readings, 0) AS readings, t.avg_temp
FROM per_city c LEFT JOIN temp_city t ON c.city = t.city"""

ARRIVALS_BY_CITY_VISA_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL}
SELECT visa_category, state, city, count(*) AS arrivals
FROM categorized GROUP BY visa_category, state, city"""

TOP_CITIES_BY_VISA_SQL = f"""WITH {_sql.CATEGORIZED_ARRIVALS_SQL},
counts AS (
  SELECT visa_category, state, city, count(*) AS arrivals
  FROM categorized WHERE city IS NOT NULL GROUP BY visa_category, state, city),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY visa_category ORDER BY arrivals DESC) AS INTEGER) AS rank FROM counts)
SELECT visa_category, state, city, arrivals, rank FROM ranked WHERE rank <= 1"""

CITY_FEATURES_TABLE_SQL = f"WITH {_sql.CITY_FEATURES_SQL} SELECT * FROM features"

FEATURE_CORRELATION_SQL = f"""WITH {_sql.CITY_FEATURES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, count({f}) FILTER (WHERE arrivals IS NOT NULL) AS cities, "
    f"{_sql.pearson_sql('CAST(arrivals AS DOUBLE)', f'CAST({f} AS DOUBLE)')} AS r FROM features"
    for f in CITY_FEATURES
)

FEATURE_CORRELATION_BY_VISA_CATEGORY_SQL = f"""WITH {_sql.CITY_FEATURES_SQL},{_sql.VISA_CATEGORY_SQL},
categorized AS (
  SELECT a.*, coalesce(v.v_category, 'other') AS visa_category
  FROM arrivals_at_port a LEFT JOIN visa v ON a.visatype = v.v_visatype),
categories AS (SELECT DISTINCT visa_category FROM categorized),
category_city AS (
  SELECT visa_category, city, state, count(*) AS n FROM categorized WHERE city IS NOT NULL
  GROUP BY visa_category, city, state),
grid AS (
  SELECT k.visa_category, f.*, CAST(coalesce(cc.n, 0) AS DOUBLE) AS y
  FROM categories k CROSS JOIN features f
  LEFT JOIN category_city cc
    ON cc.visa_category = k.visa_category AND cc.city = f.city AND cc.state IS NOT DISTINCT FROM f.state)
""" + "\nUNION ALL\n".join(
    f"SELECT visa_category, '{f}' AS feature, count({f}) AS cities, "
    f"{_sql.pearson_sql('y', f'CAST({f} AS DOUBLE)')} AS r FROM grid GROUP BY visa_category"
    for f in CITY_FEATURES
)
