"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["emission_lines", "message_records", "name_records", "word_records",
          "flag_values", "console_lines"]


def duck_rows(data_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        # Spark hands back naive local times, DuckDB aware ones; both map to epoch.
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_cols, spark_rows, duck_cols, duck_rows_):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a, b = normalized(spark_rows), normalized(duck_rows_)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
