"""Profiling operators and the approximate jobs against exact answers."""

from __future__ import annotations

import duckdb
import pytest

from arrivalake.operators import profile
from arrivalake.plans import profiling


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    row = profile.numeric_summary(df, ["x"]).first()
    assert (row["count"], row.q25, row.q50, row.q75, row["min"], row["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    single = profile.numeric_summary(spark.createDataFrame([(5,)], "x int"), ["x"]).first()
    assert single.std is None and single.mean == 5.0
    empty = profile.numeric_summary(spark.createDataFrame([(None,)], "x int"), ["x"]).first()
    assert empty["count"] == 0 and empty.mean is None and empty.q50 is None


def test_sparse_columns_strictly_over_threshold_are_dropped(spark):
    rows = [(i, None if i < 18 else 1, None if i < 19 else 1) for i in range(20)]
    df = spark.createDataFrame(rows, "a int, ninety int, ninety_five int")
    report, reduced = profile.drop_sparse_columns(df, 0.9)
    kept = {r.column_name: (r.null_fraction, r.kept) for r in report.collect()}
    assert kept["ninety"] == (pytest.approx(0.9), True)
    assert kept["ninety_five"] == (pytest.approx(0.95), False)
    assert reduced.columns == ["a", "ninety"] and reduced.count() == 20


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", float("nan")), (None, None), ("x", 1.0)], "s string, d double")
    out = {r.column_name: (r.nulls, r.rows, r.fraction) for r in profile.null_profile(df).collect()}
    assert out["s"] == (1, 3, pytest.approx(1 / 3)) and out["d"] == (1, 3, pytest.approx(1 / 3))
    empty = profile.null_profile(spark.createDataFrame([], "s string")).first()
    assert (empty.nulls, empty.rows, empty.fraction) == (0, 0, None)


def test_table_profile_lists_columns_in_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`Median Age` int, b string, c double")
    out = [tuple(r) for r in profile.table_profile(df, "t").collect()]
    assert out == [("t", 1, "Median Age", "int", 1, 3), ("t", 2, "b", "string", 1, 3), ("t", 3, "c", "double", 1, 3)]


@pytest.fixture(scope="module")
def raw_arrivals(sf001):
    return duckdb.connect().sql(f"SELECT * FROM read_parquet('{sf001}/i94_arrivals.parquet')").df()


def test_distinct_admissions_within_tolerance(spark, sf001, raw_arrivals):
    exact = raw_arrivals.groupby("i94port", dropna=False)["admnum"].nunique()
    rows = profiling.approx_distinct_travellers_by_port(spark, sf001).collect()
    counts = raw_arrivals.groupby("i94port", dropna=False).size()
    assert len(rows) == len(counts)
    for r in rows:
        assert r.exact_rows == counts[r.i94port]
        assert abs(r.approx_admissions - exact[r.i94port]) <= max(0.05 * exact[r.i94port], 2)


def _rank_ok(values, q, p):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == q]
    return any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_age_quantiles_within_rank_tolerance(spark, sf001, raw_arrivals):
    rows = profiling.approx_age_quantiles_by_visa(spark, sf001).collect()
    for r in rows:
        ages = raw_arrivals.loc[raw_arrivals.visatype == r.visatype, "i94bir"].dropna().tolist()
        assert r.ages == len(ages)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(ages, q, p)


def test_top_ports_meet_the_bounds(spark, sf001, raw_arrivals):
    counts = raw_arrivals.dropna(subset=["i94port"]).groupby("i94port").size().sort_values(ascending=False)
    kth = counts.iloc[9]
    rows = profiling.approx_top_ports(spark, sf001).collect()
    listed = {r.i94port: r.approx_arrivals for r in rows}
    assert len(rows) == 10
    for port, approx in listed.items():
        assert abs(approx - counts[port]) <= 0.01 * counts[port]
        assert counts[port] >= 0.98 * kth
    for port, exact in counts.items():
        if exact > 1.02 * kth:
            assert port in listed


def test_approx_numeric_summary_quartiles_are_column_values(spark, sf001, raw_arrivals):
    rows = profiling.approx_numeric_summary(spark, sf001).collect()
    for r in rows:
        values = raw_arrivals[r.column_name].dropna().tolist()
        assert r["count"] == len(values)
        if values:
            assert r["min"] == min(values) and r["max"] == max(values)
            for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                assert _rank_ok(values, q, p)


def test_approximate_quartiles_rank_nan_above_every_number(spark):
    nan = float("nan")
    values = [1.0, 2.0, 3.0, nan, nan, nan, nan, nan, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = profile.numeric_summary(df, ["x"], approx_accuracy=1000).first()
    ordered = [1.0, 2.0, 3.0] + [nan] * 5
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = [i + 1 for i, v in enumerate(ordered) if (v == q) or (v != v and q != q)]
        assert any(abs(r - p * 8) <= 0.01 * 8 + 1 for r in ranks)
    assert row["count"] == 8 and row["min"] == 1.0 and row["max"] != row["max"]
    no_nan = profile.numeric_summary(spark.createDataFrame([(float(i),) for i in range(1, 101)], "x double"),
                                     ["x"], approx_accuracy=1000).first()
    assert abs(no_nan.q50 - 50) <= 2 and abs(no_nan.q25 - 25) <= 2 and abs(no_nan.q75 - 75) <= 2
    only_nan = profile.numeric_summary(spark.createDataFrame([(nan,), (nan,)], "x double"), ["x"], 1000).first()
    assert only_nan.q50 != only_nan.q50


def test_profile_covers_stored_columns_and_sparse_ones_are_left_out(spark, scratch):
    rows = [(1.0, None, "x")] * 20 + [(2.0, "F", None)]
    spark.createDataFrame(rows, "cicid double, gender string, added string").write.parquet(f"{scratch}/i94_arrivals.parquet")
    nulls = {r.column_name: r.nulls for r in profiling.null_profile(spark, scratch).collect()}
    assert nulls == {"cicid": 0, "gender": 20, "added": 1}
    report = profiling.drop_sparse_columns(spark, scratch, table=f"{scratch}/reduced")
    assert {r.column_name: r.kept for r in report.collect()} == {"cicid": True, "gender": False, "added": True}
    reduced = spark.read.parquet(f"{scratch}/reduced")
    assert reduced.columns == ["cicid", "added"] and reduced.count() == 21
