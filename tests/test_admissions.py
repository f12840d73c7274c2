"""Estimated admissions to date stay near exact counts, however months are loaded."""

from __future__ import annotations

import duckdb
import pytest

from arrivalake.plans import admissions

EXACT_SQL = """
WITH a AS (SELECT i94port, dtadfile[1:6] AS m, admnum FROM read_parquet('{folder}/i94_arrivals.parquet')),
levels AS (SELECT 'port' AS level, i94port, m, admnum FROM a UNION ALL SELECT 'all', NULL, m, admnum FROM a),
months AS (SELECT level, i94port, m, count(*) AS n, count(DISTINCT admnum) AS here FROM levels GROUP BY ALL)
SELECT o.level, o.i94port, o.m, any_value(o.n), any_value(o.here), count(DISTINCT l.admnum)
FROM months o JOIN levels l ON l.level = o.level AND l.i94port IS NOT DISTINCT FROM o.i94port AND coalesce(l.m, '') <= coalesce(o.m, '')
GROUP BY ALL"""


def near(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimates_are_near_the_exact_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = {row[:3]: row[3:] for row in duckdb.sql(EXACT_SQL.format(folder=folder)).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in admissions.admissions_to_date(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, (rows, month, to_date) in exact.items():
        assert found[key][0] == rows and near(found[key][1], month) and near(found[key][2], to_date), key


def test_loading_months_again_or_in_another_order_changes_nothing(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/i94_arrivals.parquet").where("dtadfile < '20160601'")
    admissions.load_admissions(raw, f"{scratch}/once")
    for month in ("201605", "201601", "201603", "201601", "201602", "201604"):
        admissions.load_admissions(raw.where(f"dtadfile LIKE '{month}%'"), f"{scratch}/months")
    once, months = (sorted(map(str, admissions.read_admissions(spark, f"{scratch}/{t}").collect())) for t in ("once", "months"))
    assert once == months
