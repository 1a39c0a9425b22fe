"""Comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "topic_records", "load_batches", "dw_dim_product", "dw_dim_referrer", "dw_dim_user_agent",
    "dw_dim_time", "dw_fact_views", "ua_rules",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if (Path(folder) / f"{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _spark_norm(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if isinstance(t, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(t, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, T.BinaryType):
            c = F.lower(F.hex(c))
        elif isinstance(t, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c, {"ignoreNullFields": "false"})
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _duck_norm(con, sql: str):
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        ts = str(typ)
        if ts.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif ts == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        elif ts == "BLOB":
            exprs.append(f"lower(hex({q})) AS {q}")
        elif ts.endswith("[]") or ts.startswith("STRUCT") or ts.startswith("MAP"):
            exprs.append(f"CAST(to_json({q}) AS VARCHAR) AS {q}")
        elif ts == "HUGEINT":
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    return con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall(), rel.columns


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{round(v, 9):.9f}")
    if isinstance(v, bool):
        return (1, str(v).lower())
    return (1, str(v))


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_key(v) for v in r) for r in _spark_norm(df).collect()]


def assert_same(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that the Spark result and the DuckDB query hold the same rows
    (as multisets, columns by position); returns the row count."""
    con = duck(folder)
    expected_rows, expected_cols = _duck_norm(con, sql)
    assert list(df.columns) == list(expected_cols), (df.columns, expected_cols)
    got = sorted(rows_of(df))
    want = sorted(tuple(_key(v) for v in r) for r in expected_rows)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
    return len(got)
