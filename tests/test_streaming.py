"""Streaming jobs over files landed in two waves, with a restart in between."""

from __future__ import annotations

from collections import Counter

from arrivalake import schemas
from arrivalake.plans.tables import immigration_rows
from arrivalake.streaming import arrivals as streams


def raw_rows(spark, rows):
    names = [f.name for f in schemas.ARRIVALS_RAW.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ARRIVALS_RAW)


def wave(i, n, port="NYC", month=4.0, dtadfile=None, gender="F"):
    return [
        {"cicid": float(i * 100 + k), "i94yr": 2016.0, "i94mon": month, "i94port": port,
         "dtadfile": dtadfile or f"2016040{i}", "gender": gender}
        for k in range(n)
    ]


def landed_waves(spark):
    first = wave(1, 3) + wave(1, 1, port=None) + wave(1, 1, month=None)
    # A late record: filed in June for an April arrival, with a repeated copy.
    second = wave(2, 2, port="LAX", gender=None) + wave(3, 1, dtadfile="20160601") * 2
    return raw_rows(spark, first), raw_rows(spark, second)


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_ingest_survives_restart_without_loss_or_duplicates(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    first, second = landed_waves(spark)
    _land(first, landing)
    streams.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(second, landing)
    streams.start_ingest(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    streams.start_ingest(spark, landing, table, ckpt).awaitTermination()
    got = Counter(tuple(r) for r in streams.read_ingested(spark, table).collect())
    expected = Counter(tuple(r) for r in immigration_rows(first.unionByName(second)).collect())
    assert got == expected


def test_port_month_counts_resume_from_state(spark, scratch):
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    first, second = landed_waves(spark)
    _land(first, landing)
    streams.start_port_month_counts(spark, landing, result, ckpt).awaitTermination()
    _land(second, landing)
    streams.start_port_month_counts(spark, landing, result, ckpt).awaitTermination()
    got = {(r.entry_port_code, r.entry_month): r.arrivals for r in streams.read_port_month_counts(spark, result).collect()}
    assert got == {("NYC", 4): 5, (None, 4): 1, ("NYC", None): 1, ("LAX", 4): 2}


def test_quality_monitor_counts_per_file_date(spark, scratch):
    landing, result, ckpt = f"{scratch}/landing", f"{scratch}/result", f"{scratch}/ckpt"
    first, second = landed_waves(spark)
    ports = spark.createDataFrame([("NYC", "New York", "NY")], schemas.PORTS_RAW)
    _land(first, landing)
    streams.start_quality_monitor(spark, landing, ports, result, ckpt).awaitTermination()
    _land(second, landing)
    streams.start_quality_monitor(spark, landing, ports, result, ckpt).awaitTermination()
    got = {r.dtadfile: (r.rows, r.null_port, r.unknown_port, r.null_gender)
           for r in streams.read_quality_monitor(spark, result).collect()}
    assert got == {"20160401": (5, 1, 0, 0), "20160402": (2, 0, 2, 2), "20160601": (2, 0, 0, 0)}
