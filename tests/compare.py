"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same source tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (2, str(v.normalize()))
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v).hex())
    return (5, str(v))


def rows_of(values) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in values)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Columns equal in name and order; rows equal as a multiset. Returns the row count."""
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = rows_of(res.fetchall())
    assert list(spark_df.columns) == cols
    got = rows_of(tuple(r) for r in spark_df.collect())
    if got != expected:
        extra = [r for r in got if r not in expected][:3]
        missing = [r for r in expected if r not in got][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; extra {extra}; missing {missing}")
    return len(got)
