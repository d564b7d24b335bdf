"""Compare a Spark result with a DuckDB statement of the same result over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')"
            )
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df: DataFrame, sql: str, data_dir: str) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert not only_s and not only_d, f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    return len(s_rows)
