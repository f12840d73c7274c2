"""SAS7BDAT files decoded in parallel round-trip to the rows written."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from arrivalake.plans.tables import immigration_rows
from arrivalake.schemas import ARRIVALS_RAW
from arrivalake.sources.sas import ingest_sas, sas_schema
from sas_fixture import LAYOUTS, write_sas7bdat


def test_small_files_share_tasks():
    from arrivalake.sources.sas import _tasks

    mb = 1024 * 1024
    assert _tasks(60_000, 60_000 * mb, 128 * mb, 8) == 469
    assert _tasks(3, 3 * mb, 128 * mb, 8) == 3 and _tasks(0, 0, 128 * mb, 8) == 1 and _tasks(500, mb, 0, 8) == 500


def test_files_decode_in_parallel_with_declared_schema(spark, scratch):
    expected = []
    for i in range(4):
        frame = pd.DataFrame(
            {
                "cicid": [float(i * 1000 + k) for k in range(2500)],
                "i94yr": [2016.0] * 2500,
                "i94mon": [float(1 + k % 12) for k in range(2500)],
                "i94port": [["NYC", "", None, "LAX"][k % 4] for k in range(2500)],
                "i94bir": [None if k % 7 == 0 else float(k % 90) for k in range(2500)],
                "gender": [["F", "M", None, "X", "F"][k % 5] for k in range(2500)],
                "extra": ["ignored"] * 2500,
            }
        )
        write_sas7bdat(f"{scratch}/part-{i}.sas7bdat", frame)
        for r in frame.itertuples(index=False):
            port = r.i94port if r.i94port else None
            age = None if pd.isna(r.i94bir) else r.i94bir
            expected.append((r.cicid, r.i94yr, r.i94mon, port, age, r.gender))
    (spark.createDataFrame([("not sas",)], "x string").write.text(f"{scratch}/notes"))

    assert [f.name for f in sas_schema(f"{scratch}/part-0.sas7bdat").fields][:3] == ["cicid", "i94yr", "i94mon"]
    decoded = ingest_sas(spark, scratch)
    assert decoded.schema == ARRIVALS_RAW
    got = sorted(tuple(r) for r in decoded.select("cicid", "i94yr", "i94mon", "i94port", "i94bir", "gender").collect())
    assert got == sorted(expected)
    assert decoded.where("i94addr IS NOT NULL").count() == 0
    facts = immigration_rows(decoded)
    assert facts.count() == 10000
    assert facts.where("entry_month IS NULL").count() == 0


@pytest.mark.parametrize("layout", ["data", "compressed"])
def test_large_file_is_decoded_in_page_runs_by_several_tasks(spark, scratch, layout):
    from arrivalake.sources.sas import SPLIT_SCHEMA, list_sas_files, plan_splits

    n = 30000
    frame = pd.DataFrame(
        {
            "cicid": [float(k) for k in range(n)],
            "i94port": [["NYC", "LAX", None][k % 3] for k in range(n)],
            "gender": [["F", "M"][k % 2] for k in range(n)],
            "occup": ["a long text of its own" if k % 9 == 0 else None for k in range(n)],
        }
    )
    write_sas7bdat(f"{scratch}/big.sas7bdat", frame, layout)
    runs = list_sas_files(spark, scratch).mapInPandas(lambda it: plan_splits(it, 65536), SPLIT_SCHEMA).collect()
    assert len(runs) > 3 and all(r.start >= 0 for r in runs)
    whole = ingest_sas(spark, scratch, split_bytes=1 << 40).select("cicid", "i94port", "gender")
    split = ingest_sas(spark, scratch, split_bytes=65536).select("cicid", "i94port", "gender")
    assert split.rdd.getNumPartitions() == len(runs)
    expected = sorted((float(k), ["NYC", "LAX", None][k % 3], ["F", "M"][k % 2]) for k in range(n))
    assert sorted(tuple(r) for r in split.collect()) == expected
    assert sorted(tuple(r) for r in whole.collect()) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n", [3, 30000])
def test_page_layout_and_cuts_do_not_change_the_rows(spark, scratch, layout, n):
    frame = pd.DataFrame({"cicid": [float(k) for k in range(n)], "i94port": [["NYC", "LAX", None][k % 3] for k in range(n)]})
    write_sas7bdat(f"{scratch}/one.sas7bdat", frame, layout)
    expected = [(float(k), ["NYC", "LAX", None][k % 3]) for k in range(n)]
    for split_bytes in (0, 65536, 200000, 1 << 30):
        rows = ingest_sas(spark, scratch, split_bytes=split_bytes).select("cicid", "i94port").collect()
        assert sorted(map(tuple, rows)) == expected, split_bytes


def test_only_declared_columns_are_decoded(spark, scratch):
    # Made up: a column that is not declared holds bytes that are no UTF-8, and a number is stored as text.
    frame = pd.DataFrame({"cicid": [1.0, 2.0, 3.0], "i94port": ["NYC", None, "Zürich"], "i94bir": ["41", "x", None], "extra": ["a§", "b", None]})
    write_sas7bdat(f"{scratch}/one.sas7bdat", frame)
    with open(f"{scratch}/one.sas7bdat", "rb") as f:
        content = f.read().replace("a§".encode(), b"a\xff\xfe")
    with open(f"{scratch}/one.sas7bdat", "wb") as f:
        f.write(content)
    needed = StructType([ARRIVALS_RAW[c] for c in ("cicid", "i94port", "i94bir")])
    for split_bytes in (0, 65536):
        rows = ingest_sas(spark, scratch, needed, split_bytes=split_bytes).collect()
        assert sorted(map(tuple, rows)) == [(1.0, "NYC", 41.0), (2.0, None, None), (3.0, "Zürich", None)]
