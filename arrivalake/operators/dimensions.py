"""Dimension tables: key checks and size-checked broadcasting.

Dimension inputs (ports, countries, visa types, states) are short lists that
join against the arrivals fact.  Before a join their key is checked: exact
repeated rows collapse, and a key that still carries two different rows is an
error, because it would silently multiply fact rows.  A dimension is broadcast
only after its row count has been measured against a limit; beyond the limit
the join is left to Spark's shuffle join (with adaptive skew handling).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.  Dimensions
# here are code lists of hundreds to thousands of rows.
BROADCAST_MAX_ROWS = 200_000


class DimensionKeyError(ValueError):
    """A dimension key carries two or more different rows."""


@dataclass(frozen=True)
class KeyCheck:
    rows: int
    distinct_keys: int
    conflicting_keys: int


def key_check(df: DataFrame, keys: list[str]) -> KeyCheck:
    """Count rows, distinct keys (null is a value) and keys with conflicting rows.

    One pass: rows are deduplicated per key and row, then counted per key; a
    key is conflicting when two or more distinct rows remain.  Partial
    aggregation keeps the shuffle to one row per distinct input row.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
    )
    row = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("__versions") > 1).alias("conflicting_keys"),
    ).first()
    return KeyCheck(int(row["rows"]), int(row["distinct_keys"]), int(row["conflicting_keys"]))


def key_report(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One-row report: dimension, rows, distinct_keys, conflicting_keys (lazy)."""
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__versions"), F.sum("__copies").alias("__rows")
    )
    return per_key.agg(
        F.lit(name).alias("dimension"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("__versions") > 1).cast("long").alias("conflicting_keys"),
    )


def keyed_dimension(
    df: DataFrame, check: KeyCheck, keys: list[str], name: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """The deduplicated dimension, given its key check; conflicting keys fail.

    The check's distinct-key count bounds the dimension's size: with at most
    ``max_broadcast_rows`` keys it is marked for broadcast.
    """
    if check.conflicting_keys:
        raise DimensionKeyError(f"{name}: {check.conflicting_keys} key(s) of {keys} carry conflicting rows")
    out = df.dropDuplicates()
    return F.broadcast(out) if check.distinct_keys <= max_broadcast_rows else out


def unique_dimension(
    df: DataFrame, keys: list[str], name: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Collapse exact repeats and fail when a key still has several rows.

    Returns the deduplicated dimension.  The check is one small aggregation
    over the dimension (an action), run before any fact row is touched, so a
    failing job writes nothing.
    """
    return keyed_dimension(df, key_check(df, keys), keys, name, max_broadcast_rows)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is measured (one cheap job over the small side), so the broadcast
    size is bounded; a larger side is returned unmarked and joined by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: Bits of the largest map of keys, 64 MB; each row of a map holds so many words of 64 bits.
MAP_BITS, MAP_WORDS = 2**29, 512


def rows_with_keys(df: DataFrame, key: str, others: DataFrame, rows: int) -> DataFrame:
    """The rows of ``df`` whose ``key`` is also among the ``rows`` rows of ``others``, and a few that are not.

    ``others`` may be too large to broadcast: each executor gets a map with one bit set
    per key, at its hash.  So ``df`` is cut down before a shuffle, and a row is only
    ever kept for nothing, never lost.  Null keys match each other.
    """
    bits = min(MAP_BITS, max(64 * MAP_WORDS, 1 << (16 * rows).bit_length()))
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word = F.floor(place / 64)
    held = others.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("__bits"))
    words = held.union(df.sparkSession.range(bits // 64).select("id", F.lit(0).cast("long"))).groupBy("__word").agg(F.bit_or("__bits").alias("__bits"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("__word", "__bits"))), lambda w: w["__bits"])
    found = words.groupBy(F.floor(F.col("__word") / MAP_WORDS).alias("__row")).agg(in_order.alias("__map"))
    bit = F.getbit(F.get("__map", (word % MAP_WORDS).cast("int")), (place % 64).cast("int"))
    return df.join(F.broadcast(found), (F.floor(word / MAP_WORDS) == F.col("__row")) & (bit == 1), "left_semi")
