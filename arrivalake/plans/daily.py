"""The daily run: newly filed records enter the current-records table and change the cube that analysts read.

A batch changes only the cells that its records leave or enter: each record's earlier
version is taken out of the counts and its new one put in.  No count is ever rebuilt
from all records.  Both tables keep one partition per batch, so a batch that was stopped
part way, or is applied again, replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.functions.codes import int_code
from arrivalake.operators.dimensions import rows_with_keys
from arrivalake.plans import sql_blocks as _sql
from arrivalake.plans.cities import CUBE_COLUMNS, CUBE_LEVELS, subtotals
from arrivalake.plans.inputs import StarInputs
from arrivalake.plans.quality import QualityGateError
from arrivalake.plans.star import with_port, with_visa_category
from arrivalake.schemas import ARRIVALS_RAW
from arrivalake.sources.batches import BATCH, latest_versions, read_batches, write_batch

CELL = [*CUBE_LEVELS, *CUBE_COLUMNS]
COUNTS = ["arrivals_before", "arrivals_after", "departed_before", "departed_after"]
CHANGES_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c.startswith("entry_") else T.StringType()) for c in CELL]
    + [T.StructField(c, T.LongType()) for c in COUNTS]
)
#: The ids of a batch of at most so many rows are sent to every executor, those of a larger one as a map of bits.
BROADCAST_IDS = 1_000_000
#: What the counts depend on.
_COUNTED = ["cicid", "dtadfile", "i94yr", "i94mon", "i94port", "visatype", "depdate"]


def _tables(lake_root: str) -> tuple[str, str]:
    root = lake_root.rstrip("/")
    return f"{root}/current_arrivals", f"{root}/arrivals_cube"


def read_current_arrivals(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per record id, its latest filed version."""
    return latest_versions(read_batches(spark, _tables(lake_root)[0], ARRIVALS_RAW).drop(BATCH), ["cicid"], "dtadfile")


def _moved(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Finest cells that the batch changes, with how many arrivals and departures they gain or lose."""
    version = F.struct(F.col("dtadfile").isNotNull().alias("filed"), *[F.col(c) for c in _COUNTED if c != "cicid"])
    # Earlier and new versions of a record meet in one shuffle; records without a new one are passed over there.
    both = earlier.select(*_COUNTED, F.lit(True).alias("held")).union(batch.select(*_COUNTED, F.lit(False)))
    turned = (
        both.repartition("cicid")
        .groupBy("cicid")
        .agg(F.max(F.when(F.col("held"), version)).alias("old"), F.max(version).alias("now"), F.every("held").alias("untouched"))
        .where("NOT untouched AND NOT (old <=> now)")
    )
    signed = turned.select(F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.col("old").alias("v")), F.struct(F.lit(1).alias("n"), F.col("now").alias("v")))).alias("m"))
    return signed.where("m.v IS NOT NULL").select(
        int_code("m.v.i94yr").alias("entry_year"), int_code("m.v.i94mon").alias("entry_month"),
        F.col("m.v.i94port").alias("entry_port_code"), F.col("m.v.visatype").alias("visatype"),
        F.col("m.n").alias("arrivals"), F.when(F.col("m.v.depdate").isNull(), 0).otherwise(F.col("m.n")).alias("departed"),
    ).groupBy("entry_year", "entry_month", "entry_port_code", "visatype").agg(F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed"))


def apply_batch(spark: SparkSession, batch: DataFrame, name: str, lake_root: str, s: StarInputs) -> None:
    """Take one batch of raw records into the lake at ``lake_root``.

    Batches are applied in the order of their names.  Fails before anything is written
    when an entry port is null, or when there would be no current record at all.
    """
    records, cube = _tables(lake_root)
    earlier = read_batches(spark, records, ARRIVALS_RAW).where(F.col(BATCH) < name)
    rows, without_port = batch.agg(F.count(F.lit(1)), F.count_if(F.col("i94port").isNull())).first()
    if without_port:  # perhaps only in versions that later ones replace
        current = latest_versions(batch.select("cicid", "dtadfile", "i94port"), ["cicid"], "dtadfile")
        without_port = current.where("i94port IS NULL").count()
    if without_port or not (rows or earlier.limit(1).count()):
        raise QualityGateError(f"current arrivals: {rows} new rows, {without_port} without an entry port")
    write_batch(batch.select(ARRIVALS_RAW.fieldNames()), records, name)

    taken = read_batches(spark, records, ARRIVALS_RAW).where(F.col(BATCH) == name)
    # Earlier records that the batch leaves alone are not shuffled.
    if rows <= BROADCAST_IDS:
        ids = F.broadcast(taken.select(F.col("cicid").alias("id")))
        earlier = earlier.join(ids, F.col("cicid").eqNullSafe(F.col("id")), "left_semi")
    elif not earlier.isEmpty():
        earlier = rows_with_keys(earlier, "cicid", taken, rows)
    cells = with_visa_category(with_port(_moved(taken, earlier), s.ports), s.visa_types)
    moved = subtotals(cells, F.sum("arrivals").alias("arrivals"), F.sum("departed").alias("departed"))
    known = read_batches(spark, cube, CHANGES_SCHEMA).where(F.col(BATCH) < name)
    nothing = F.lit(0).cast("long")
    both = known.select(*CELL, F.struct(BATCH, "arrivals_after", "departed_after").alias("last"), nothing.alias("a"), nothing.alias("d"))
    both = both.union(moved.select(*CELL, F.lit(None).cast(both.schema["last"].dataType), "arrivals", "departed"))
    changed = both.groupBy(*CELL).agg(F.max("last").alias("last"), F.sum("a").alias("a"), F.sum("d").alias("d")).where("a != 0 OR d != 0")
    before = {c: F.coalesce(F.col(f"last.{c}_after"), nothing) for c in ("arrivals", "departed")}
    write_batch(
        changed.select(
            *CELL, before["arrivals"].alias(COUNTS[0]), (before["arrivals"] + F.col("a")).alias(COUNTS[1]),
            before["departed"].alias(COUNTS[2]), (before["departed"] + F.col("d")).alias(COUNTS[3]),
        ),
        cube, name,
    )


def cube_changes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every cell that a batch changed, with its counts before and after."""
    return read_batches(spark, _tables(lake_root)[1], CHANGES_SCHEMA).select(BATCH, *CELL, *COUNTS)


def read_cube(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current records and departures of every cell that has any."""
    newest = latest_versions(cube_changes(spark, lake_root), CELL, BATCH).where("arrivals_after > 0")
    return newest.select(*CELL, F.col("arrivals_after").alias("arrivals"), F.col("departed_after").alias("departed"))


def read_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current records and departures per entry month, port city and visa category."""
    finest = " AND ".join(f"{level} = '{list(labels)[-1]}'" for level, labels in CUBE_LEVELS.items())
    return read_cube(spark, lake_root).where(finest).drop(*CUBE_LEVELS)


# Result SQL (DuckDB) for the summary after every record was taken in.

DAILY_SUMMARY_SQL = f"""WITH {_sql.PORT_DIMENSION_SQL},{_sql.VISA_CATEGORY_SQL},
latest AS (SELECT DISTINCT ON (cicid) * FROM i94_arrivals ORDER BY cicid, dtadfile DESC NULLS LAST)
SELECT {_sql.int_code_sql('i94yr')} AS entry_year, {_sql.int_code_sql('i94mon')} AS entry_month, p.state, p.city,
       coalesce(v_category, 'other') AS visa_category, count(*) AS arrivals, count(depdate) AS departed
FROM latest LEFT JOIN port p ON i94port = p.port_code LEFT JOIN visa ON visatype = v_visatype
GROUP BY ALL"""
