"""Helpers shared by the training-text operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.session import scratch_path

#: One or more ASCII white-space characters: what separates words.
SEPARATORS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The table survives lost executors and cuts the lineage, so a later job
    neither recomputes nor depends on shuffle files of an earlier one.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """A prefix for helper columns that no column of ``df`` has."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    """Words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


#: Most rows of narrow columns that are sent to every executor.
BROADCAST_ROWS = 500_000


def measured(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and counted: sent to every executor if it is small, else left to a shuffle join."""
    df = materialise(df, name)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def worker_memory(owner: str) -> dict:
    """A dict that stays with the Python worker process, so that its later tasks find it again.

    A process keeps that of one owner: the next one's tasks would otherwise find it full of what they do not need.
    """
    held = sys.modules.setdefault("_training_text_memory", types.ModuleType("_training_text_memory"))
    if getattr(held, "owner", None) != owner:
        held.owner, held.memory = owner, {}
    return held.memory
