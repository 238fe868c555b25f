"""Compare a Spark result with a DuckDB reference query as unordered multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "match_docs", "match_responses", "match_history", "ladder_snapshots",
    "summoner_accounts", "asset_catalog", "version_feed",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    """Collected rows of a (small, test-sized) Spark result, normalised."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    """Rows of a DuckDB query, normalised."""
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """``None`` when equal, else a short description of the first differences."""
    cols_s = spark_df.columns
    got = spark_rows(spark_df)
    rel = con.execute(sql)
    cols_d = [d[0] for d in rel.description]
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if cols_s != cols_d:
        return f"columns differ: spark {cols_s} vs sql {cols_d}"
    if got == want:
        return None
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows spark={len(got)} sql={len(want)}; only in spark: {extra}; only in sql: {missing}"
