"""Ranking within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_by_rank(df: DataFrame, group_by: list[str], order_col: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``, largest first.

    rank = 1 + the number of rows of the group with a strictly larger value, so
    ties share a rank and every row tied at the cut is kept.  Spark runs this
    as a window with a per-group limit pushed below the shuffle
    (``WindowGroupLimit``), so only candidate rows are exchanged.
    """
    w = Window.partitionBy(*group_by).orderBy(F.col(order_col).desc())
    ranked = df.withColumn(rank_col, F.rank().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def keep_group_max(df: DataFrame, group_by: list[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` equals the maximum of their group (ties kept)."""
    w = Window.partitionBy(*group_by)
    return (
        df.withColumn("__group_max", F.max(value_col).over(w))
        .where(F.col(value_col) == F.col("__group_max"))
        .drop("__group_max")
    )


def share_of_group(df: DataFrame, group_by: list[str], value_col: str, share_col: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` over each group; null groups are groups too."""
    w = Window.partitionBy(*group_by)
    return df.withColumn(share_col, F.col(value_col).cast("double") / F.sum(value_col).over(w))
