"""Plan shape: pruning, pushdown, broadcast joins, no Python in the hot path, invariants."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrivalake.plans import reports, star
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.tables import immigration_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [star.top_cities_by_visa, star.feature_correlation, reports.city_monthly_trend, reports.visa_mix_by_city,
     reports.orphan_arrivals, reports.age_summary_by_visa_category],
)
def test_no_python_evaluation_in_analytics(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_dimensions_are_broadcast_and_fact_columns_pruned(spark, sf001):
    text = formatted(star.top_cities_by_visa(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    fact_scans = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<i94port")]
    assert fact_scans == ["ReadSchema: struct<i94port:string,visatype:string>"]


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    s = StarInputs(spark, sf001)
    arrivals = s.arrivals

    def counts(fact):
        joined = star.with_visa_category(star.with_port(fact, s.ports), s.visa_types)
        return Counter(map(tuple, joined.groupBy("visa_category", "state", "city").count().collect()))

    assert counts(arrivals) == counts(arrivals.repartition(3)) == counts(arrivals.repartition(17, "cicid"))


def test_joins_keep_every_arrival_and_counts_add_up(spark, sf001):
    s = StarInputs(spark, sf001)
    n = s.raw("i94_arrivals").count()
    assert star.arrivals_with_port(spark, sf001).count() == n
    assert star.arrivals_with_country(spark, sf001).count() == n
    total = star.arrivals_by_city_visa(spark, sf001).agg(F.sum("arrivals")).first()[0]
    assert total == n
    assert reports.arrivals_by_state_visa(spark, sf001).agg(F.sum("arrivals")).first()[0] == n
    assert immigration_rows(s.raw("i94_arrivals")).count() == n


def _rows(df) -> Counter:
    """Rows as a multiset, doubles to 10 significant digits (summation order varies)."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in df.collect()
    )


@pytest.fixture(scope="module")
def sf0001():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_table_transforms_shuffle_at_most_once(spark, sf001):
    from arrivalake.plans import tables

    s = StarInputs(spark, sf001)

    def exchanges(df):
        text = formatted(df).split("\n\n")[0]
        return text.count("Exchange")

    assert exchanges(tables.immigration_rows(s.raw("i94_arrivals"))) == 0
    assert exchanges(tables.temperature_rows(s.raw("city_temperature"))) == 0
    assert exchanges(tables.airport_rows(s.raw("airport_codes"))) == 1
    fact_plan = formatted(tables.immigration_rows(s.raw("i94_arrivals")))
    assert "ReadSchema: struct<cicid:double,i94yr:double,i94mon:double,i94res:double,i94port:string," in fact_plan
