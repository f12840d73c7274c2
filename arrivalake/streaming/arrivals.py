"""Structured Streaming jobs over arrival files as they land.

Arrival files land in a folder; each job reads new files with the declared raw
schema (no inference), and keeps its progress in a checkpoint folder, so a job
that stops (or loses executors) resumes where it left off without losing or
repeating rows.

* ``start_ingest`` appends each record, in fact-table form, to the Parquet
  arrivals table partitioned by entry year and month.  Spark's file sink
  commits each micro-batch in its metadata log, so readers only see committed
  files and a replayed batch is not written twice.
* ``start_port_month_counts`` keeps running counts per entry port and month in
  Spark's state store (no watermark: late rows are never dropped; the state
  holds one row per port and month).  Each micro-batch writes its changed counts
  as a batch of the result table, and readers take each group's newest; a
  replayed batch replaces its own rows.
* ``start_quality_monitor`` counts rows, missing and unknown ports and missing
  gender per file date in each micro-batch and keeps them by batch; the totals per file date are the sums over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from arrivalake.operators.dimensions import broadcast_if_small
from arrivalake.plans.tables import immigration_rows
from arrivalake.schemas import ARRIVALS_RAW, IMMIGRATION
from arrivalake.sources.batches import BATCH, latest_versions, read_batches, write_batch
from arrivalake.sources.lake import conform, scan_path, stream_written

PORT_MONTH_KEYS = ("entry_port_code", "entry_year", "entry_month")
PORT_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("entry_port_code", T.StringType(), True),
        T.StructField("entry_year", T.IntegerType(), True),
        T.StructField("entry_month", T.IntegerType(), True),
        T.StructField("arrivals", T.LongType(), True),
    ]
)
QUALITY_COUNTS = ("rows", "null_port", "unknown_port", "null_gender")
QUALITY_SCHEMA = T.StructType(
    [T.StructField("dtadfile", T.StringType())]
    + [T.StructField(name, T.LongType()) for name in QUALITY_COUNTS]
)


def arrival_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw arrival records from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(ARRIVALS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def batch_name(batch_id: int) -> str:
    """Micro-batches in the order of their numbers."""
    return f"{batch_id:012d}"


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append landing arrival files to the partitioned arrivals table at ``table``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up files as they land.  A table that batch
    jobs have loaded is refused: its rows would be hidden behind the stream's.
    """
    if stream_written(spark, table) is False:
        raise ValueError(f"{table} was loaded by a batch job; let the stream write a table of its own")
    facts = conform(immigration_rows(arrival_stream(spark, landing, max_files_per_trigger)), IMMIGRATION)
    writer = (
        facts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("entry_year", "entry_month")
        .outputMode("append")
    )
    return _run(writer.option("path", table), available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The arrivals table written by ``start_ingest``, committed files only."""
    return scan_path(spark, table, IMMIGRATION)


def port_month_counts(arrivals: DataFrame) -> DataFrame:
    """Running arrivals per (entry_port_code, entry_year, entry_month)."""
    return arrivals.groupBy("entry_port_code", "entry_year", "entry_month").agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def start_port_month_counts(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running counts per entry port and month as arrival files land."""
    counts = port_month_counts(immigration_rows(arrival_stream(spark, landing, max_files_per_trigger)))

    def apply(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, result, batch_name(batch_id))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


def read_port_month_counts(spark: SparkSession, result: str) -> DataFrame:
    """Current count per (entry_port_code, entry_year, entry_month)."""
    return latest_versions(read_batches(spark, result, PORT_MONTH_SCHEMA), PORT_MONTH_KEYS, BATCH).drop(BATCH)


def file_date_quality(raw: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Per file date: rows, null ports, ports with no port code, null genders."""
    known = broadcast_if_small(
        port_codes.select(F.col("port_code").alias("__code")).distinct().withColumn("__known", F.lit(True))
    )
    joined = raw.join(known, raw["i94port"] == known["__code"], "left")
    return joined.groupBy("dtadfile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("i94port").isNull()).cast("long").alias("null_port"),
        F.count_if(F.col("i94port").isNotNull() & F.col("__known").isNull()).cast("long").alias("unknown_port"),
        F.count_if(F.col("gender").isNull()).cast("long").alias("null_gender"),
    )


def start_quality_monitor(
    spark: SparkSession,
    landing: str,
    port_codes: DataFrame,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Emit, per micro-batch, each file date's row and missing-value counts.

    Each batch is aggregated on its own (no state across batches), joined to
    the broadcast port code list.
    """
    stream = arrival_stream(spark, landing, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(file_date_quality(batch, port_codes), result, batch_name(batch_id))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return _run(writer, available_now)


def read_quality_monitor(spark: SparkSession, result: str) -> DataFrame:
    """Totals per file date over all processed batches."""
    batches = read_batches(spark, result, QUALITY_SCHEMA)
    return batches.groupBy("dtadfile").agg(
        *[F.sum(c).cast("long").alias(c) for c in QUALITY_COUNTS]
    )
