"""Raw inputs in CSV, semicolon-delimited and SAS form give the same tables as Parquet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrivalake.operators.profile import row_count
from arrivalake.plans import deliveries, tables
from arrivalake.schemas import AIRPORTS_RAW, TEMPERATURE_RAW
from arrivalake.schemas import DEMOGRAPHICS_HEADERS
from arrivalake.sources.raw import RawSource, read_raw, scan_csv
from sql_check import compare, duck_connection
from sas_fixture import write_sas7bdat


def _csv_writer(df, sep=","):
    # Spark's CSV writer trims surrounding blanks unless told not to.
    return (
        df.write.option("header", True).option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def test_csv_and_delimited_inputs_build_the_same_tables(spark, sf001, scratch):
    _csv_writer(read_raw(spark, sf001, "airport_codes")).csv(f"{scratch}/airport_codes.csv")
    _csv_writer(read_raw(spark, sf001, "city_temperature")).csv(f"{scratch}/city_temperature.csv")
    demo = read_raw(spark, sf001, "city_demographics")
    headers = {v: k for k, v in DEMOGRAPHICS_HEADERS.items()}
    _csv_writer(demo.select(*[F.col(c).alias(headers[c]) for c in demo.columns]), ";").csv(
        f"{scratch}/city_demographics.csv"
    )
    source = RawSource(
        scratch,
        fmt="csv",
        formats={"city_demographics": "delimited", "us_states": "parquet"},
        paths={"us_states": f"{sf001}/us_states.parquet"},
    )
    con = duck_connection(sf001)
    assert compare(tables.airport_table(spark, source, f"{scratch}/lake"), con, tables.AIRPORT_TABLE_SQL) == []
    assert compare(tables.temperature_table(spark, source, f"{scratch}/lake"), con, tables.TEMPERATURE_TABLE_SQL) == []
    assert compare(tables.demographics_table(spark, source, f"{scratch}/lake"), con, tables.DEMOGRAPHICS_TABLE_SQL) == []


def test_csv_values_that_do_not_parse_become_null(spark, scratch):
    path = f"{scratch}/t.csv"
    with open(path, "w") as f:
        f.write("dt,AverageTemperature,City,Country,Extra Column,AverageTemperatureUncertainty,Latitude,Longitude\n"
                "2001-02-01,x,Austin,United States,1,,,\n2001-03-01,4.5,Austin,United States,2,,,\n")
    df = scan_csv(spark, path, schema=TEMPERATURE_RAW)
    rows = [(str(r.dt), r.AverageTemperature, r.Latitude) for r in df.orderBy("dt").collect()]
    assert rows == [("2001-02-01", None, None), ("2001-03-01", 4.5, None)]


def test_sas_source_feeds_the_fact_table(spark, sf001, scratch):
    raw = read_raw(spark, sf001, "i94_arrivals").where("i94mon <= 2").toPandas()
    write_sas7bdat(f"{scratch}/i94_jan_feb.sas7bdat", raw)
    source = RawSource(sf001, formats={"i94_arrivals": "sas"}, paths={"i94_arrivals": scratch})
    fact = tables.immigration_table(spark, source, f"{scratch}/lake")
    expected = tables.immigration_rows(read_raw(spark, sf001, "i94_arrivals").where("i94mon <= 2"))
    assert sorted(tuple(r) for r in fact.collect()) == sorted(tuple(r) for r in expected.collect())


def test_parquet_input_without_a_declared_column_fails(spark, scratch):
    spark.createDataFrame([("NYC", "New York")], "port_code string, town string").write.parquet(f"{scratch}/port_codes.parquet")
    with pytest.raises(ValueError, match="has no column"):
        RawSource(scratch).read(spark, "port_codes")
    assert RawSource(scratch).read_stored(spark, "port_codes").columns == ["port_code", "town"]


def test_text_deliveries_keep_what_does_not_parse(spark, scratch):
    """Made-up airports: odd text loads unchanged in any column order; values of a wrong type stay beside their row."""
    names = ["NA", ' " quoted, twice ""', "line\nbreak", "  outer  ", "back\\slash", None]
    heights = ["12", "12 ft", "", "1e3", "9999999999999999999", "-7"]
    columns = [c for c in AIRPORTS_RAW.fieldNames() if c not in ("name", "elevation_ft", "ident")]
    rows = [(h, k, *[None] * len(columns), n) for k, (n, h) in enumerate(zip(names, heights))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["elevation_ft", "ident", *columns, "name"]).replace("ident string", "ident int"))
    _csv_writer(df).option("quoteAll", True).option("escape", '"').option("emptyValue", "").csv(f"{scratch}/airports")
    table = deliveries.load_csv(spark, f"{scratch}/airports", f"{scratch}/table", AIRPORTS_RAW)
    got = {int(r.ident): (r.name, r.elevation_ft, r[deliveries.UNPARSED]) for r in table.select("*").collect()}
    lost = lambda text: {"elevation_ft": text}
    expected = [12, None, None, None, None, -7]
    kept = [{}, lost("12 ft"), {}, lost("1e3"), lost("9999999999999999999"), {}]
    assert {k: (v[0], v[1], v[2]) for k, v in got.items()} == {k: (names[k], expected[k], kept[k]) for k in range(6)}
    report = {r.column_name: tuple(r)[2:] for r in deliveries.parse_report(table, "airports").collect()}
    assert report["elevation_ft"] == (6, 1, 3) and report["name"] == (6, 1, 0) and report["iso_region"] == (6, 6, 0)
    assert len(report) == len(AIRPORTS_RAW)
