"""Jobs that must not hide or lose rows, and inputs read as they are written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arrivalake.plans import reports, star
from arrivalake.schemas import ARRIVALS_RAW
from arrivalake.sources.raw import scan_csv
from arrivalake.streaming.arrivals import start_ingest


def test_jobs_read_only_the_lists_they_use(spark, sf001, scratch):
    for name in ("i94_arrivals", "port_codes"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert star.arrivals_with_port(spark, scratch).count() > 0


def test_trend_of_months_outside_the_calendar(spark, scratch):
    months = [(2015, 12, 3), (2015, 13, 2), (2016, 0, 1), (2016, 1, 4), (2016, 2, 5), (2016, 4, 1)]
    rows = [(float(y), float(m)) for y, m, n in months for _ in range(n)]
    given = spark.createDataFrame(rows, "i94yr double, i94mon double").withColumn("i94port", F.lit("AAA"))
    columns = [F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVALS_RAW.fields]
    given.select(columns).write.parquet(f"{scratch}/i94_arrivals.parquet")
    spark.createDataFrame([("AAA", "Town", "TX")], "port_code string, city string, state string").write.parquet(f"{scratch}/port_codes.parquet")
    found = {(r["entry_year"], r["entry_month"]): r["prev_arrivals"] for r in reports.city_monthly_trend(spark, scratch).collect()}
    assert found == {(2015, 12): 0, (2015, 13): 0, (2016, 0): 0, (2016, 1): 3, (2016, 2): 4, (2016, 4): 0}


def test_csv_keeps_doubled_quotes_and_names_a_missing_column(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as out:
        out.write('port_code,city,state\nAAA,"Big ""B"", Field",TX\n')
    schema = "port_code string, city string, state string"
    declared = spark.createDataFrame([], schema).schema
    assert scan_csv(spark, f"{scratch}/a.csv", declared).first()["city"] == 'Big "B", Field'
    with pytest.raises(ValueError, match="'country'"):
        scan_csv(spark, f"{scratch}/a.csv", declared.add("country", "string"))
