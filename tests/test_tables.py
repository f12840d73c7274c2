"""Edge cases of the six lake tables, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from arrivalake import schemas
from arrivalake.functions.states import UnknownStateError, abbreviate_state
from arrivalake.operators.dimensions import DimensionKeyError
from arrivalake.plans import tables
from arrivalake.sources.lake import scan_table, write_lake_table


def arrivals(spark, rows):
    """Raw arrival rows from dicts; unspecified columns are null."""
    names = [f.name for f in schemas.ARRIVALS_RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVALS_RAW)


def test_codes_truncate_toward_zero_and_bad_values_become_null(spark):
    raw = arrivals(
        spark,
        [
            {"cicid": 1.0, "i94mode": 2.7},
            {"cicid": 2.0, "i94mode": -2.7},
            {"cicid": 3.0, "i94mode": None},
            {"cicid": float("nan"), "i94mode": 1.0},
            {"cicid": 3e10, "i94mode": 1.0},
            {"cicid": 2147483647.9, "i94mode": float("inf")},
        ],
    )
    got = [(r.cicid, r.i94mode) for r in tables.immigration_rows(raw).collect()]
    assert got == [(1, 2), (2, -2), (3, None), (None, 1), (None, 1), (2147483647, None)]


def test_fact_keeps_age_double_and_repeated_rows(spark):
    row = {"cicid": 5.0, "i94bir": 37.0, "i94port": "NYC", "gender": "F ", "visatype": "B2"}
    out = tables.immigration_rows(arrivals(spark, [row, row])).collect()
    assert len(out) == 2
    assert out[0].age == 37.0 and isinstance(out[0].age, float)
    assert out[0].gender == "F " and out[0].entry_port_code == "NYC"


def test_temperature_keeps_exact_us_rows_only(spark):
    rows = [
        (dt.date(1750, 1, 1), None, None, "Austin", "United States", "1N", "1W"),
        (dt.date(2000, 1, 1), 5.0, 0.1, "Austin", "united states", "1N", "1W"),
        (dt.date(2000, 1, 1), 5.0, 0.1, "Toronto", "Canada", "1N", "1W"),
        (dt.date(2000, 1, 1), 5.0, 0.1, "Nowhere", None, "1N", "1W"),
    ]
    out = tables.temperature_rows(spark.createDataFrame(rows, schemas.TEMPERATURE_RAW)).collect()
    assert [(r.date, r.avg_temp, r.city) for r in out] == [(dt.date(1750, 1, 1), None, "Austin")]


def airports(spark, rows):
    names = [f.name for f in schemas.AIRPORTS_RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.AIRPORTS_RAW)


def test_airport_counts_per_region_and_city(spark):
    base = {"iso_country": "US", "iso_region": "US-TX", "municipality": "Austin", "iata_code": "X"}
    rows = [
        {**base, "ident": "1", "type": "small_airport"},
        {**base, "ident": "2", "type": "small_airport"},
        {**base, "ident": "3", "type": "large_airport"},
        {**base, "ident": "4", "type": "small_airport", "iata_code": None},
        {**base, "ident": "5", "type": "heliport", "municipality": "Waco"},
        {**base, "ident": "6", "type": None, "municipality": "Waco"},
        {**base, "ident": "7", "type": "small_airport", "municipality": "Hidden", "iata_code": None},
        {**base, "ident": "8", "type": "medium_airport", "municipality": None},
        {**base, "ident": "9", "type": "small_airport", "iso_region": "US-U-A"},
        {**base, "ident": "10", "type": "small_airport", "iso_country": "CA"},
    ]
    out = {(r.state, r.city): (r.small_airport, r.medium_airport, r.large_airport)
           for r in tables.airport_rows(airports(spark, rows)).collect()}
    assert out == {
        ("TX", "Austin"): (2, 0, 1),
        ("TX", "Waco"): (0, 0, 0),
        ("TX", None): (0, 1, 0),
        ("-A", "Austin"): (1, 0, 0),
    }


def demographics(spark, rows):
    names = [f.name for f in schemas.DEMOGRAPHICS_RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.DEMOGRAPHICS_RAW)


def states(spark):
    return spark.createDataFrame(
        [("Texas", "TX"), ("Palau", "PW"), ("District of Columbia", "DC")], schemas.US_STATES_RAW
    )


def test_demographics_ratios_distinct_and_state_codes(spark):
    base = {"city": "Austin", "state": "Texas", "median_age": 30.0, "male_population": 40,
            "female_population": 60, "total_population": 100, "number_of_veterans": 5, "foreign_born": 10}
    rows = [
        {**base, "race": "A", "count": 1},
        {**base, "race": "B", "count": 2},
        {**base, "median_age": 31.0, "race": "C"},
        {**base, "city": "Koror", "state": "Palau", "total_population": 0},
        {**base, "city": "Washington", "state": "District of Columbia", "total_population": None},
    ]
    out = sorted(tables.demographics_rows(demographics(spark, rows), states(spark)).collect(),
                 key=lambda r: (r.city, r.median_age))
    assert [(r.city, r.state, r.median_age) for r in out] == [
        ("Austin", "TX", 30.0), ("Austin", "TX", 31.0), ("Koror", "PW", 30.0), ("Washington", "DC", 30.0)]
    assert out[0].male_pct == pytest.approx(0.4) and out[0].foreigner_pct == pytest.approx(0.1)
    assert all(getattr(out[i], c) is None for i in (2, 3)
               for c in ("male_pct", "female_pct", "veteran_pct", "foreigner_pct"))


@pytest.mark.parametrize("bad", ["texas", "TX", None])
def test_unknown_state_fails(spark, bad):
    raw = demographics(spark, [{"city": "Austin", "state": bad, "total_population": 1}])
    with pytest.raises(UnknownStateError):
        tables.check_state_names(raw, states(spark))
    with pytest.raises(Exception, match="no state code"):
        tables.demographics_rows(raw, states(spark)).collect()


def test_literal_state_lookup(spark):
    df = spark.createDataFrame([("Palau",), ("District of Columbia",)], "s string")
    assert [r[0] for r in df.select(abbreviate_state("s")).collect()] == ["PW", "DC"]
    bad = spark.createDataFrame([("texas",)], "s string")
    with pytest.raises(Exception, match="no state code"):
        bad.select(abbreviate_state("s")).collect()
    assert bad.select(abbreviate_state("s", strict=False)).first()[0] is None


def test_port_dimension_collapses_repeats_and_rejects_conflicts(spark):
    ok = spark.createDataFrame([("NYC", "New York", "NY"), ("NYC", "New York", "NY"), ("XYZ", "Abroad", None)],
                               schemas.PORTS_RAW)
    assert sorted(tuple(r) for r in tables.port_rows(ok).collect()) == [
        ("NYC", "New York", "NY"), ("XYZ", "Abroad", None)]
    bad = spark.createDataFrame([("NYC", "New York", "NY"), ("NYC", "NEW YORK", "NY")], schemas.PORTS_RAW)
    with pytest.raises(DimensionKeyError):
        tables.port_rows(bad)


def test_countries_dimension_rejects_two_names(spark):
    bad = spark.createDataFrame([(1, "A"), (1, "B")], schemas.COUNTRIES_RAW)
    with pytest.raises(DimensionKeyError):
        tables.countries_rows(bad)


def test_write_refuses_existing_table_unless_overwrite(spark, scratch):
    df = tables.immigration_rows(arrivals(spark, [{"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94port": "A"}]))
    write_lake_table(df, scratch, "immigration")
    with pytest.raises(AnalysisException):
        write_lake_table(df, scratch, "immigration")
    write_lake_table(df, scratch, "immigration", mode="overwrite")
    back = scan_table(spark, scratch, "immigration")
    assert back.columns == [f.name for f in schemas.IMMIGRATION.fields]
    assert back.count() == 1


def test_empty_partitioned_table_reads_back_empty(spark, scratch):
    empty = tables.immigration_rows(arrivals(spark, []))
    write_lake_table(empty, scratch, "immigration")
    back = scan_table(spark, scratch, "immigration")
    assert back.count() == 0
    assert back.schema == schemas.IMMIGRATION



def test_rebalanced_write_keeps_rows_and_groups_files_per_month(spark, scratch):
    rows = [{"cicid": float(i), "i94yr": 2016.0, "i94mon": float(1 + i % 3), "i94port": "A"} for i in range(300)]
    df = tables.immigration_rows(arrivals(spark, rows)).repartition(6)
    write_lake_table(df, scratch, "immigration", rebalance=True)
    back = scan_table(spark, scratch, "immigration")
    assert back.count() == 300
    files = spark.read.parquet(f"{scratch}/immigration").inputFiles()
    assert len(files) <= 6


def test_state_name_with_two_codes_fails(spark):
    conflicting = spark.createDataFrame([("Texas", "TX"), ("Texas", "TE")], schemas.US_STATES_RAW)
    raw = demographics(spark, [{"city": "Austin", "state": "Texas", "total_population": 1}])
    with pytest.raises(DimensionKeyError, match="Texas"):
        tables.check_state_names(raw, conflicting)
    tables.check_state_names(raw, states(spark))
