"""Profiling operators: null shares, numeric summaries, table shapes, previews.

Every profile is one aggregation over the table (one scan, however many
columns), turned into one row per column afterwards with ``inline``.  Nothing
is copied to the driver except where a decision needs the (one-row-per-column)
profile, as in ``drop_sparse_columns``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def row_count(df: DataFrame) -> int:
    """Number of rows (one aggregate job)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def category_counts(df: DataFrame, keys: list[str], column: str, values: list[str]) -> DataFrame:
    """One bigint count column per listed value of ``column``, per key; 0 when absent.

    Unlike ``pivot().count()``, a value with no rows in a group gives 0, not null.
    """
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(column) == F.lit(v)).cast("long").alias(v) for v in values]
    )


def _rows_from_one(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    return agg_row.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, nulls, rows, fraction for every column, in one scan.

    Only null counts (NaN and empty strings are values).  fraction is null for
    an empty table.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(df[c].isNull()).cast("long").alias(f"__n{i}") for i, c in enumerate(cols)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").alias("nulls"),
            F.col("__rows").alias("rows"),
            F.try_divide(F.col(f"__n{i}").cast("double"), F.col("__rows").cast("double")).alias("fraction"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_from_one(one, structs)


def sparse_column_report(profile: DataFrame, threshold: float = 0.9) -> DataFrame:
    """column_name, null_fraction, kept: a column is dropped when strictly above ``threshold``."""
    return profile.select(
        "column_name",
        F.col("fraction").alias("null_fraction"),
        F.coalesce(F.col("fraction") <= F.lit(threshold), F.lit(True)).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, threshold: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Return (report, reduced table) where columns over ``threshold`` null are left out.

    The report has one row per column (bounded by the schema), so it is
    collected to decide the projection; the reduced table is lazy.
    """
    report = sparse_column_report(null_profile(df), threshold)
    decided = report.collect()
    dropped = [r["column_name"] for r in decided if not r["kept"]]
    spark = df.sparkSession
    report_df = spark.createDataFrame(
        [(r["column_name"], r["null_fraction"], r["kept"]) for r in decided],
        "column_name string, null_fraction double, kept boolean",
    )
    return report_df, df.drop(*dropped)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


# Probability grid of the approximate quartiles: the sketch is read at every
# 1/100, so any target rank can be looked up once the counts are known.  The
# grid adds at most half a step (0.5% of the rows) to the sketch's rank error.
_GRID_STEPS = 100


def _approx_quartile(values: Column, nans: Column, count: Column, p: float) -> Column:
    """The value at rank p * count, NaN ranking above every number.

    ``values`` is the sketch's grid over the non-NaN values and ``nans`` their
    number; a target rank beyond the non-NaN values falls among the NaNs.
    """
    numbers = count - nans
    target = F.lit(p) * count
    step = F.round(F.try_divide(target, numbers) * F.lit(_GRID_STEPS)).cast("int")
    return F.when(target > numbers, F.lit(float("nan"))).otherwise(F.element_at(values, step + 1))


def numeric_summary(df: DataFrame, columns: list[str] | None = None, approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, std, min, q25, q50, q75, max per numeric column, in one scan.

    std is the sample deviation (null below two values).  Quartiles interpolate
    linearly between closest ranks (1, 2, 3, 10 give 1.75, 2.5, 4.75); Spark's
    exact ``percentile`` keeps one counter per distinct value, so it suits
    bounded domains.  With ``approx_accuracy`` the quartiles come from
    ``percentile_approx`` instead (a rank error of about 1/accuracy, memory
    independent of the data), for columns too large to hold exactly; those
    quartiles are values of the column, and NaN ranks above every number.
    """
    columns = columns or numeric_columns(df)
    grid = [i / _GRID_STEPS for i in range(_GRID_STEPS + 1)]
    aggs = []
    for i, c in enumerate(columns):
        x = df[c].cast("double")
        if approx_accuracy:
            q = F.percentile_approx(F.when(~F.isnan(x), x), grid, approx_accuracy)
        else:
            q = F.percentile(x, list(QUARTILES))
        aggs += [
            F.count(x).alias(f"__c{i}"),
            F.count_if(F.isnan(x)).alias(f"__nan{i}"),
            F.avg(x).alias(f"__m{i}"),
            F.stddev_samp(x).alias(f"__s{i}"),
            F.min(x).alias(f"__lo{i}"),
            q.alias(f"__q{i}"),
            F.max(x).alias(f"__hi{i}"),
        ]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        count = F.col(f"__c{i}")
        has = count > 0
        if approx_accuracy:
            quartiles = [_approx_quartile(F.col(f"__q{i}"), F.col(f"__nan{i}"), count, p) for p in QUARTILES]
        else:
            quartiles = [F.col(f"__q{i}")[k] for k in range(len(QUARTILES))]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                count.cast("long").alias("count"),
                F.when(has, F.col(f"__m{i}")).alias("mean"),
                F.when(count > 1, F.col(f"__s{i}")).alias("std"),
                F.when(has, F.col(f"__lo{i}")).alias("min"),
                *[F.when(has, q).cast("double").alias(n) for q, n in zip(quartiles, ("q25", "q50", "q75"))],
                F.when(has, F.col(f"__hi{i}")).alias("max"),
            )
        )
    return _rows_from_one(one, structs)


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """table_name, position, column_name, data_type, rows, columns for one table.

    The column list comes from the schema (no scan); the row count is one
    aggregate.  Type names are Spark SQL's lower-case names ('int', 'bigint').
    """
    fields = df.schema.fields
    specs = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        F.lit(name).alias("table_name"),
        F.inline(specs),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(fields)).alias("columns"),
    ).select("table_name", "position", "column_name", "data_type", "rows", "columns")


def key_multiplicity(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Rows per composite key; a null in a key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The distinct values of a column, null included."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (top-n, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
