"""Merging small files of a partitioned table, also after a stop midway."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.sources import compaction
from arrivalake.sources.compaction import compact_table, restore_partitions
from arrivalake.sources.lake import scan_table, table_path, write_lake_table


@pytest.fixture()
def lake(spark, scratch):
    """Three loads into two months and into rows without a month; some rows are repeated."""
    for load in range(3):
        rows = spark.range(60).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.IMMIGRATION if f.name not in ("cicid", "entry_year", "entry_month")],
            (F.col("id") % 50).cast("int").alias("cicid"),
            F.lit(2016).alias("entry_year"),
            F.when(F.col("id") % 3 < 2, F.col("id") % 3 + 4).cast("int").alias("entry_month"),
        )
        write_lake_table(rows, scratch, "immigration", "append")
    return scratch


def content(spark, root) -> Counter:
    return Counter(map(tuple, scan_table(spark, root, "immigration").collect()))


def report(rows) -> list[tuple]:
    return sorted((r["entry_month"] or 0, r["rows"], r["files_before"], r["files_after"]) for r in rows.collect())


def test_compaction_keeps_rows_and_settles(spark, lake):
    before = content(spark, lake)
    assert report(compact_table(spark, lake)) == [(0, 60, 3, 1), (4, 60, 3, 1), (5, 60, 3, 1)]
    assert content(spark, lake) == before
    files = sorted(Path(table_path(lake, "immigration")).rglob("*.parquet"))
    assert report(compact_table(spark, lake)) == [(0, 60, 1, 1), (4, 60, 1, 1), (5, 60, 1, 1)]
    assert sorted(Path(table_path(lake, "immigration")).rglob("*.parquet")) == files


def test_large_partitions_get_files_near_the_target(spark, lake):
    before = content(spark, lake)
    target = sum(f.stat().st_size for f in Path(table_path(lake, "immigration"), "entry_year=2016", "entry_month=4").glob("*.parquet")) - 1
    found = compact_table(spark, lake, target_bytes=target)
    assert all(after <= files for _, _, files, after in report(found)) and content(spark, lake) == before


@pytest.mark.parametrize("replaced", [[], ["4"], ["4", "5", "__HIVE_DEFAULT_PARTITION__"]])
def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, lake, monkeypatch, replaced):
    before, year = content(spark, lake), Path(table_path(lake, "immigration"), "entry_year=2016")
    replace = compaction._replace

    def stop(rows, partitions, path, by):
        """Some partitions are replaced, of the next one all or some files are gone."""
        done = [p for p in partitions if str(p["entry_month"] or "__HIVE_DEFAULT_PARTITION__") in replaced]
        if done:
            replace(rows.where(compaction._any_of(done, by)), done, path, by)
        if "5" not in replaced:
            shutil.rmtree(year / "entry_month=5")
            next((year / "entry_month=__HIVE_DEFAULT_PARTITION__").glob("*.parquet")).unlink()
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "_replace", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compact_table(spark, lake)
    monkeypatch.setattr(compaction, "_replace", replace)
    restore_partitions(spark, lake, "immigration")
    assert content(spark, lake) == before
    compact_table(spark, lake)
    assert content(spark, lake) == before


def test_compaction_of_an_empty_table(spark, scratch):
    write_lake_table(spark.createDataFrame([], schemas.IMMIGRATION), scratch, "immigration")
    assert compact_table(spark, scratch).collect() == []
