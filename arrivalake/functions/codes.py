"""Column expressions for codes, ratios and flags.

All are built-in Spark expressions, so they run inside whole-stage code
generation, and all give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_code(c: str | Column) -> Column:
    """Double code to 32-bit int, truncating toward zero (2.7 -> 2, -2.7 -> -2).

    Null, NaN, infinite and out-of-range values give null instead of a false
    code or an error.
    """
    x = _col(c)
    in_range = (x > F.lit(INT_MIN - 1.0)) & (x < F.lit(INT_MAX + 1.0)) & ~F.isnan(x)
    return F.when(in_range, x.cast("int"))


def is_whole_int(c: str | Column) -> Column:
    """True when a double holds a whole number inside the 32-bit int range.

    False for null, NaN, infinity, fractions and out-of-range values.
    """
    x = _col(c)
    ok = (
        x.isNotNull()
        & ~F.isnan(x)
        & (x >= F.lit(float(INT_MIN)))
        & (x <= F.lit(float(INT_MAX)))
    )
    return F.coalesce(ok & (F.floor(F.when(ok, x)) == F.when(ok, x)), F.lit(False))


def fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that together stand for the values of ``columns``, nulls and their places included."""
    told = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*told), F.xxhash64(F.lit(1), *told)]


def region_suffix(c: str | Column) -> Column:
    """Last two characters of a region code: 'US-TX' -> 'TX', 'US-U-A' -> '-A'."""
    return F.right(_col(c), F.lit(2))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null for a zero or null denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def count_equal(c: str | Column, value: str) -> Column:
    """Aggregate: rows whose column equals ``value`` exactly, as a bigint (0 if none)."""
    return F.count_if(_col(c) == F.lit(value)).cast("long")


def year_month_text(c: str | Column) -> Column:
    """First six characters ('yyyymm') of a 'yyyymmdd' text date; null stays null."""
    return F.substring(_col(c), 1, 6)
