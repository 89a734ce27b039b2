"""Order-insensitive comparison of a Spark result with a DuckDB query stating the expected result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "channels", "text_lines", "event_lines", "keyed_readings", "call_logs", "order_events",
    "user_actions", "corpus_docs", "documents",
)


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((_norm(k), _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return normalized_rows(df.collect())


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalized_rows(rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    columns, expected = duckdb_rows(con, sql)
    if list(spark_df.columns) != list(columns):
        return f"columns differ: spark {spark_df.columns} vs sql {columns}"
    got = spark_rows(spark_df)
    if got == expected:
        return None
    got_set, exp_set = set(got), set(expected)
    only_spark = [r for r in got if r not in exp_set][:limit]
    only_sql = [r for r in expected if r not in got_set][:limit]
    return f"rows spark={len(got)} sql={len(expected)}; only spark: {only_spark}; only sql: {only_sql}"
