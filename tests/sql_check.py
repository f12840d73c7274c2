"""Compare a Spark result with result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

RAW_TABLES = (
    "i94_arrivals",
    "city_temperature",
    "airport_codes",
    "city_demographics",
    "port_codes",
    "country_codes",
    "visa_types",
    "us_states",
)

_SPARK_TO_DUCK = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    return value


def _rows(rows, digits):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 10) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when equal).

    Column names and types must match; rows are compared as multisets with
    doubles rounded to ``digits`` significant digits and NaN read as null.
    """
    problems = []
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    spark_cols = spark_df.columns
    spark_types = [_SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    if spark_cols != duck_cols:
        problems.append(f"columns differ: spark {spark_cols} vs sql {duck_cols}")
    if spark_types != duck_types:
        problems.append(f"types differ: spark {spark_types} vs sql {duck_types}")
    left = _rows([tuple(r) for r in spark_df.collect()], digits)
    right = _rows(rel.fetchall(), digits)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        problems.append(
            f"rows differ: {sum(left.values())} spark vs {sum(right.values())} sql; "
            f"only in spark {only_spark}; only in sql {only_sql}"
        )
    return problems
