"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark results."""

from __future__ import annotations

import decimal
import os

import duckdb

TABLES = ["reading_lines", "line_files", "topic_messages", "cells", "count_updates", "scan_ranges",
          "feed_lines"]


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, sql: str, folder: str) -> None:
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(duck_rows(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
