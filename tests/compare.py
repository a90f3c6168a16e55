"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("candle_store", "comment_store", "comment_feed", "topic_messages", "kline_polls", "trades",
          "lexicon")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "%.6e" % v if math.isfinite(v) else str(v)))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Multiset equality with float tolerance; returns (ok, message)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, ""


def compare(df, sql: str, data_dir: str, rel=1e-9, abs_=1e-9):
    con = duck(data_dir)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert list(df.columns) == ref_cols, f"columns differ: {df.columns} vs {ref_cols}"
    spark_rows = [tuple(r) for r in df.collect()]
    return rows_equal(spark_rows, ref_rows, rel, abs_)
