"""Aggregate expressions for statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null (never an error or NaN) when fewer than two pairs remain or either
    side has zero variance.  Built from ``regr_sxy``/``regr_sxx``/``regr_syy``,
    which are partially aggregated on each executor before the shuffle.
    """
    xs, ys = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(ys, xs)
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    denominator = F.sqrt(sxx * syy)
    return F.when(denominator > 0, sxy / denominator)


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Number of rows where both sides are non-null."""
    return F.regr_count(_col(y).cast("double"), _col(x).cast("double")).cast("long")
