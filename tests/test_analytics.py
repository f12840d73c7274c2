"""Edge cases of the star-schema analytics, on small rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrivalake.operators.ranking import keep_group_max, top_k_by_rank
from arrivalake.plans import star
from arrivalake.plans.star import CITY_FEATURES


def test_ties_share_a_rank_and_are_kept(spark):
    df = spark.createDataFrame(
        [("student", "TX", "A", 5), ("student", "NY", "B", 5), ("student", "OR", "C", 3), ("business", "TX", "A", 1)],
        "visa_category string, state string, city string, arrivals bigint",
    )
    out = sorted(tuple(r) for r in top_k_by_rank(df, ["visa_category"], "arrivals", 1).collect())
    assert out == [("business", "TX", "A", 1, 1), ("student", "NY", "B", 5, 1), ("student", "TX", "A", 5, 1)]
    two = top_k_by_rank(df, ["visa_category"], "arrivals", 2).where("visa_category = 'student'")
    assert sorted(r.rank for r in two.collect()) == [1, 1]
    three = top_k_by_rank(df, ["visa_category"], "arrivals", 3).where("city = 'C'").first()
    assert three.rank == 3
    assert keep_group_max(df, ["visa_category"], "arrivals").count() == 3


def features_frame(spark, rows):
    cols = ", ".join(
        ["city string", "state string", "arrivals bigint"]
        + [f"{c} {'bigint' if c.endswith('airport') else 'double'}" for c in CITY_FEATURES]
    )
    return spark.createDataFrame(rows, cols)


def test_constant_feature_gives_null_correlation(spark):
    rows = [
        ("A", "TX", 10, 30.0, 0.5, 0.5, 0.1, 0.1, 1, 0, 0, 10.0),
        ("B", "TX", 20, 40.0, 0.5, 0.5, 0.1, 0.2, 2, 0, 0, 12.0),
        ("C", None, 30, 50.0, 0.5, 0.5, 0.1, None, 3, 0, 0, None),
    ]
    out = {r.feature: (r.cities, r.r) for r in star.feature_correlations(features_frame(spark, rows)).collect()}
    assert out["male_pct"] == (3, None)
    assert out["median_age"][0] == 3 and out["median_age"][1] == pytest.approx(1.0)
    assert out["foreigner_pct"][0] == 2 and out["foreigner_pct"][1] == pytest.approx(1.0)
    assert out["avg_temp"][0] == 2
    assert out["large_airport"] == (3, None)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 40
    x = rng.normal(size=(n, len(star.REGRESSION_FEATURES)))
    y = 3 + x @ np.arange(1, len(star.REGRESSION_FEATURES) + 1) + rng.normal(scale=0.1, size=n)
    names = ["arrivals", *star.REGRESSION_FEATURES]
    rows = [tuple(float(v) for v in (y[i], *x[i])) for i in range(n)]
    rows.append((None, *[1.0] * len(star.REGRESSION_FEATURES)))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    used, coef = star.ols_fit(df, "arrivals", star.REGRESSION_FEATURES)
    design = np.column_stack([np.ones(n), x])
    expected, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert used == n
    assert coef == pytest.approx(list(expected), rel=1e-6, abs=1e-8)


def test_least_squares_dependent_or_too_few_rows_gives_nulls(spark):
    names = ["arrivals", *star.REGRESSION_FEATURES]
    rows = [(float(i), float(i), 2.0 * i, float(i * i), 1.0 + i % 3, float(i % 5), float(i % 7)) for i in range(20)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names))
    used, coef = star.ols_fit(df, "arrivals", star.REGRESSION_FEATURES)
    assert used == 20 and coef == [None] * 7
    few = spark.createDataFrame(rows[:5], ", ".join(f"{c} double" for c in names))
    assert star.ols_fit(few, "arrivals", star.REGRESSION_FEATURES) == (5, [None] * 7)


def test_per_city_features_need_exactly_one_profile(spark):
    per_city = spark.createDataFrame(
        [("A", "TX", 3), ("B", "TX", 2), ("C", None, 1)], "city string, state string, arrivals bigint"
    )
    demo = spark.createDataFrame(
        [("A", "TX", 30.0, 0.5, 0.5, 0.1, 0.1), ("B", "TX", 30.0, 0.5, 0.5, 0.1, 0.1),
         ("B", "TX", 31.0, 0.5, 0.5, 0.1, 0.1), ("C", None, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "city string, state string, median_age double, male_pct double, female_pct double, "
        "veteran_pct double, foreigner_pct double",
    )
    out = {r.city: (r.demographics_rows, r.median_age) for r in star.vs_demographics(per_city, demo).collect()}
    assert out == {"A": (1, 30.0), "B": (2, None), "C": (0, None)}


def test_regression_job_matches_numpy_on_the_city_table(spark, sf001):
    fit = {r.term: (r.coefficient, r.cities) for r in star.arrivals_feature_regression(spark, sf001).collect()}
    features = star.city_features_table(spark, sf001).toPandas()
    used = features.dropna(subset=["arrivals", *star.REGRESSION_FEATURES])
    design = np.column_stack([np.ones(len(used)), used[list(star.REGRESSION_FEATURES)].to_numpy(dtype=float)])
    expected, *_ = np.linalg.lstsq(design, used["arrivals"].to_numpy(dtype=float), rcond=None)
    assert {c for _, c in fit.values()} == {len(used)}
    got = [fit["intercept"][0], *[fit[t][0] for t in star.REGRESSION_FEATURES]]
    assert got == pytest.approx(list(expected), rel=1e-6, abs=1e-6)


def _raw_folder(spark, folder, arrivals_rows, ports):
    from arrivalake import schemas

    names = [f.name for f in schemas.ARRIVALS_RAW.fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in arrivals_rows], schemas.ARRIVALS_RAW).write.parquet(
        f"{folder}/i94_arrivals.parquet"
    )
    spark.createDataFrame(ports, schemas.PORTS_RAW).write.parquet(f"{folder}/port_codes.parquet")
    spark.createDataFrame([("B2", "business")], schemas.VISA_TYPES_RAW).write.parquet(f"{folder}/visa_types.parquet")
    spark.createDataFrame([(100, "A")], schemas.COUNTRIES_RAW).write.parquet(f"{folder}/country_codes.parquet")


def test_month_over_month_trend_crosses_years_and_gaps(spark, scratch):
    from arrivalake.plans import reports

    def rec(i, year, month, port="AAA"):
        return {"cicid": float(i), "i94yr": float(year), "i94mon": float(month), "i94port": port, "visatype": "B2"}

    rows = [rec(1, 2015, 12), rec(2, 2015, 12), rec(3, 2016, 1), rec(4, 2016, 3), rec(5, 2016, 3),
            rec(6, 2016, 3, "ZZZ"), rec(7, 2016, 4, "BBB")]
    _raw_folder(spark, scratch, rows, [("AAA", "Austin", "TX"), ("BBB", "Austin", None)])
    got = {(r.city, r.state, r.entry_year, r.entry_month): (r.arrivals, r.prev_arrivals, r.change)
           for r in reports.city_monthly_trend(spark, scratch).collect()}
    assert got == {
        ("Austin", "TX", 2015, 12): (2, 0, 2),
        ("Austin", "TX", 2016, 1): (1, 2, -1),
        ("Austin", "TX", 2016, 3): (2, 0, 2),
        ("Austin", None, 2016, 4): (1, 0, 1),
    }
    shares = {(r.city, r.state, r.visa_category): r.share for r in reports.visa_mix_by_city(spark, scratch).collect()}
    assert shares == {("Austin", "TX", "business"): 1.0, ("Austin", None, "business"): 1.0}


def test_temperature_range_includes_both_its_ends(spark):
    """Made-up readings, one a month: the first and last date asked for count, the days beside them do not."""
    months = ["2001-01-01", "2001-02-01", "2001-03-01", "2001-04-01"]
    readings = spark.createDataFrame([(m, "Austin", float(10**k)) for k, m in enumerate(months)], "date string, city string, avg_temp double")
    readings = readings.withColumn("date", F.col("date").cast("date"))
    cities = spark.createDataFrame([("Austin", "TX", 3)], "city string, state string, arrivals long")
    mean = lambda *dates: star.vs_temperature(cities, readings, *dates).first()["avg_temp"]
    assert mean() == 1111 / 4
    assert mean("2001-02-01", "2001-03-01") == 55 and mean("2001-02-02", "2001-03-31") == 100
    assert mean("2001-02-01", None) == 370 and mean(None, "2001-02-28") == 5.5
    assert mean("2001-05-01", None) is None
