"""Lake writes, refreshes, upserts, the quality gate and resumed builds."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.plans import cities, daily, records
from arrivalake.plans.inputs import StarInputs
from arrivalake.schemas import PORTS_RAW, VISA_TYPES_RAW
from arrivalake.sources.batches import BATCH, latest_versions, read_batches, write_batch
from arrivalake.sources.lake import scan_table


def raw_rows(spark, rows):
    names = [f.name for f in schemas.ARRIVALS_RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVALS_RAW)


def test_upsert_keeps_latest_version_and_is_repeatable(spark, scratch):
    path = f"{scratch}/current"
    first = raw_rows(spark, [
        {"cicid": 1.0, "dtadfile": "20160101", "depdate": None},
        {"cicid": 1.0, "dtadfile": "20160101", "depdate": None},
        {"cicid": 2.0, "dtadfile": None, "gender": "F"},
        {"cicid": 2.0, "dtadfile": "20160102", "gender": "M"},
    ])
    records.upsert_latest(first, path)
    later = raw_rows(spark, [{"cicid": 1.0, "dtadfile": "20160301", "depdate": 20500.0}])
    records.upsert_latest(later, path)
    records.upsert_latest(later, path)
    records.upsert_latest(first, path)
    got = sorted((r.cicid, r.dtadfile, r.depdate, r.gender) for r in records.read_current(spark, path).collect())
    assert got == [(1.0, "20160301", 20500.0, None), (2.0, "20160102", None, "M")]


def test_duplicates_count_rows_versions_and_exact_repeats(spark):
    raw = raw_rows(spark, [
        {"cicid": 1.0, "dtadfile": "a"}, {"cicid": 1.0, "dtadfile": "a"}, {"cicid": 1.0, "dtadfile": "b"},
        {"cicid": 2.0, "dtadfile": None}, {"cicid": 2.0, "dtadfile": "a"}, {"cicid": 3.0},
    ])
    got = sorted(tuple(r) for r in records.duplicate_records(raw).collect())
    assert got == [(1.0, 3, 2, 1), (2.0, 2, 2, 0)]


def test_quarantine_first_broken_rule_wins(spark):
    ports = spark.createDataFrame([("NYC", "New York", "NY")], schemas.PORTS_RAW)
    countries = spark.createDataFrame([(100, "A")], schemas.COUNTRIES_RAW)
    good = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94res": 100.0, "i94port": "NYC"}
    raw = raw_rows(spark, [
        good,
        {**good, "cicid": 2.0, "i94port": "  "},
        {**good, "cicid": 3.0, "i94port": None, "i94mon": 13.0},
        {**good, "cicid": 4.5},
        {**good, "cicid": 5.0, "i94res": float("nan")},
        {**good, "cicid": 6.0, "i94mon": 13.0},
        {**good, "cicid": 7.0, "i94port": "XXX"},
        {**good, "cicid": 8.0, "i94res": 101.0},
        {**good, "cicid": 9.0, "i94yr": 3e10},
    ])
    got = {r.cicid: r.reason for r in records.classify_records(raw, ports, countries).collect()}
    assert got == {1.0: None, 2.0: "missing_port", 3.0: "missing_port", 4.5: "bad_code", 5.0: "bad_code",
                   6.0: "bad_month", 7.0: "unknown_port", 8.0: "unknown_country", 9.0: "bad_code"}



def test_quarantine_and_clean_rows_add_up_to_the_input(spark, sf001, scratch):
    quarantined = records.immigration_quarantine(spark, sf001, scratch)
    clean = scan_table(spark, scratch, "immigration")
    raw = spark.read.parquet(f"{sf001}/i94_arrivals.parquet")
    assert quarantined.count() + clean.count() == raw.count()
    kept = spark.read.parquet(f"{scratch}/immigration_quarantine")
    assert set(kept.columns) == set(raw.columns) | {"reason"}


def test_command_line_build_and_quality(spark, sf001, scratch, capsys):
    from arrivalake import cli

    assert cli.main(["build", "--raw", sf001, "--lake", scratch]) == 0
    assert cli.main(["quality", "--lake", scratch]) == 0
    out = capsys.readouterr().out
    assert '"immigration"' in out and "not_null" in out
    assert cli.main(["resume", "--raw", sf001, "--lake", scratch]) == 0


def test_overstay_rules(spark, scratch):
    from arrivalake.plans import reports

    # 20454 days after 1960-01-01 is 2016-01-01.
    rows = [
        {"cicid": 1.0, "visatype": "B2", "dtaddto": "01052016", "depdate": 20460.0, "dtadfile": "20160101"},
        {"cicid": 2.0, "visatype": "B2", "dtaddto": "01052016", "depdate": 20455.0, "dtadfile": "20160101"},
        {"cicid": 3.0, "visatype": "B2", "dtaddto": "01052016", "depdate": None, "dtadfile": "20160201"},
        {"cicid": 4.0, "visatype": "B2", "dtaddto": "D/S", "depdate": None, "dtadfile": "20160201"},
        {"cicid": 5.0, "visatype": "B2", "dtaddto": "0", "depdate": 30000.0, "dtadfile": "2016"},
        {"cicid": 6.0, "visatype": None, "dtaddto": "02302016", "depdate": None, "dtadfile": None},
    ]
    raw_rows(spark, rows).write.parquet(f"{scratch}/i94_arrivals.parquet")
    got = {r.visatype: tuple(r)[1:] for r in reports.overstay_report(spark, scratch).collect()}
    assert got == {"B2": (5, 3, 1, 1, 1), None: (1, 0, 0, 0, 0)}


COUNTS = "port string, month int, n bigint"


def test_batches_replace_their_own_rows_and_the_newest_row_of_a_key_counts(spark, scratch):
    path, schema = f"{scratch}/counts", spark.createDataFrame([], COUNTS).schema
    latest = lambda: Counter(map(tuple, latest_versions(read_batches(spark, path, schema), ["port", "month"], BATCH).drop(BATCH).collect()))
    assert latest() == Counter()
    write_batch(spark.createDataFrame([("A", 1, 1), (None, 1, 2), ("A", None, 3)], COUNTS), path, "01")
    # Made up: the first try of the second batch wrote other rows before it was stopped.
    write_batch(spark.createDataFrame([("A", 1, 99), ("B", 9, 9)], COUNTS), path, "02")
    for _ in range(2):
        write_batch(spark.createDataFrame([("A", 1, 5), (None, 1, 7)], COUNTS), path, "02")
    assert latest() == Counter([("A", 1, 5), (None, 1, 7), ("A", None, 3)])


def cube_inputs(spark, scratch):
    """Made-up records: three first filings, then corrections that change port, visa type and departure."""
    spark.createDataFrame([("NYC", "New York", "NY"), ("LAX", "Los Angeles", "CA")], PORTS_RAW).write.parquet(f"{scratch}/port_codes.parquet")
    spark.createDataFrame([("F1", "student")], VISA_TYPES_RAW).write.parquet(f"{scratch}/visa_types.parquet")
    record = lambda cicid, filed, port, visa, left=None: {
        "cicid": float(cicid), "i94yr": 2016.0, "i94mon": 4.0, "dtadfile": filed, "i94port": port, "visatype": visa, "depdate": left}
    first = [record(1, "20160401", "NYC", "F1"), record(2, None, "NYC", "B2"), record(3, "20160402", "XXX", "B2")] * 2
    second = [record(1, "20160501", "LAX", "F1", 20600.0), record(2, "20160501", "NYC", "B2"), record(3, "20160401", "LAX", "F1"), record(4, "20160502", "LAX", None)]
    return raw_rows(spark, first), raw_rows(spark, second)


def test_a_batch_changes_only_the_cells_its_records_leave_or_enter(spark, scratch):
    first, second = cube_inputs(spark, scratch)
    s, root = StarInputs(spark, scratch), f"{scratch}/lake"
    summary = lambda: Counter(tuple(r)[2:] for r in daily.read_summary(spark, root).collect())
    daily.apply_batch(spark, first, "1", root, s)
    assert summary() == Counter([("NY", "New York", "student", 1, 0), ("NY", "New York", "other", 1, 0), (None, None, "other", 1, 0)])
    expected = Counter([("CA", "Los Angeles", "student", 1, 1), ("NY", "New York", "other", 1, 0), (None, None, "other", 1, 0), ("CA", "Los Angeles", "other", 1, 0)])
    # A run that stops after the records are written is simply run again, as is a batch that was finished.
    write_batch(second, f"{root}/current_arrivals", "2")
    for _ in range(2):
        daily.apply_batch(spark, second, "2", root, s)
        assert summary() == expected
    daily.apply_batch(spark, first, "1", root, s)
    assert summary() == expected and daily.read_current_arrivals(spark, root).count() == 4
    changes = daily.cube_changes(spark, root).where("batch = '2' AND visa_level = 'all' AND time_level = 'all'").collect()
    assert {(r.place_level, r.state, r.city): tuple(r)[-4:] for r in changes} == {
        ("all", None, None): (3, 4, 0, 1), ("state", "NY", None): (2, 1, 0, 0), ("state", "CA", None): (0, 2, 0, 1),
        ("city", "NY", "New York"): (2, 1, 0, 0), ("city", "CA", "Los Angeles"): (0, 2, 0, 1),
    }


def exchanges(df) -> list[str]:
    """The shuffles in the plan of ``df``, broadcasts left out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and "BroadcastExchange" not in line]


def test_a_batch_meets_earlier_records_in_one_shuffle(spark, scratch):
    first, second = cube_inputs(spark, scratch)
    moved = daily._moved(second, first)
    # By record, then by cell.
    assert len(exchanges(moved)) == 2
    assert moved.agg(F.sum("arrivals"), F.sum("departed")).first() == (1, 1)


def test_a_large_batch_leaves_other_earlier_records_where_they_are(spark, scratch, monkeypatch):
    first, second = cube_inputs(spark, scratch)
    # Made up: records that the second batch does not touch, and one without an id that it does.
    record = lambda cicid: {"cicid": cicid, "i94yr": 2016.0, "i94mon": 4.0, "dtadfile": "20160401", "i94port": "NYC", "visatype": "F1"}
    first = first.union(raw_rows(spark, [record(float(k)) for k in range(100, 1100)] + [record(None)]))
    second = second.union(raw_rows(spark, [{**record(None), "dtadfile": "20160503", "i94port": "LAX"}]))
    s, met, moved = StarInputs(spark, scratch), [], daily._moved
    monkeypatch.setattr(daily, "_moved", lambda batch, earlier: met.append(earlier.select("cicid").collect()) or moved(batch, earlier))
    changes = []
    for limit in (daily.BROADCAST_IDS, 0):
        monkeypatch.setattr(daily, "BROADCAST_IDS", limit)
        for name, batch in (("1", first), ("2", second)):
            daily.apply_batch(spark, batch, name, f"{scratch}/lake{limit}", s)
        changes.append(Counter(daily.cube_changes(spark, f"{scratch}/lake{limit}").collect()))
    assert changes[0] == changes[1]
    assert {r.cicid for r in met[-1]} >= {1.0, 2.0, 3.0, None} and len(met[-1]) < 100


def test_cube_carries_only_ids_of_records_in_several_groups(spark, scratch):
    first, second = cube_inputs(spark, scratch)
    many = raw_rows(spark, [{"cicid": float(k), "i94yr": 2016.0, "i94mon": 4.0, "i94port": "NYC", "visatype": "F1"} for k in range(100, 400)])
    first.union(second).union(many).write.parquet(f"{scratch}/i94_arrivals.parquet")
    groups = cities.finest_groups(StarInputs(spark, scratch)).collect()
    # Records 1 and 3 lie in two groups each.
    assert sorted(r.id for r in groups if r.id is not None) == [1, 1, 3, 3]
    assert sum(r.alone for r in groups) == 302 and sum(r.n for r in groups) == 310
    cube = cities.arrivals_cube(spark, scratch, f"{scratch}/cube").where("time_level = 'all' AND visa_level = 'all'")
    assert {(r.place_level, r.state): (r.arrivals, r.records) for r in cube.where("place_level != 'city'").collect()} == {
        ("all", None): (310, 304), ("state", "NY"): (305, 302), ("state", "CA"): (3, 3), ("state", None): (2, 1)}


def test_record_jobs_shuffle_rows_once(spark, scratch):
    raw = raw_rows(spark, [
        {"cicid": 1.0, "dtadfile": "a", "gender": "F"}, {"cicid": 1.0, "dtadfile": "a", "insum": "F"},
        {"cicid": -0.0, "dtadfile": "a"}, {"cicid": 0.0, "dtadfile": "a"},
    ])
    repeats = records.duplicate_records(raw)
    assert len(exchanges(repeats)) == 1
    # A value in another column makes another row; both zeros are one number.
    assert sorted(map(tuple, repeats.collect())) == [(0.0, 2, 1, 1), (1.0, 2, 1, 0)]
    records.upsert_latest(raw, f"{scratch}/history")
    history = records.read_history(spark, f"{scratch}/history")
    assert len(exchanges(history)) == 1 and history.count() == 2
    plan = records.read_current(spark, f"{scratch}/history")._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.split("Exchange ")[1]
