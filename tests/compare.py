"""Order-free comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "serving_endpoints", "gateway_requests", "agent_traces", "trace_spans", "eval_records", "eval_runs",
    "eval_assessments", "chat_messages", "response_deltas", "kb_revisions", "load_samples", "region", "nation",
    "customer", "supplier", "part", "orders", "lineitem", "events", "documents", "embeddings", "pages",
    "benchmark", "labels", "conversations", "reasoning_responses", "text_vectors",
]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df, places=6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], places) for c in cols) for r in df.collect()]


def duck_rows(con, sql, places=6):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for row in rel.fetchall():
        out.append(tuple(_norm(v, places) for v in row))
    return cols, out


def _sort_key(row, places):
    """Rows ordered by their values with floats rounded, so near-equal floats pair up."""
    def r(v):
        if isinstance(v, float):
            return f"{v:.{places}g}"
        if isinstance(v, tuple):
            return tuple(r(x) for x in v)
        return v
    return repr(tuple(r(v) for v in row))


def _close(a, b, places) -> bool:
    """Equal values, with floats equal to a relative tolerance of 10**-places."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -places, abs_tol=10.0 ** -(places + 6))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, places) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql, places=6):
    scols, srows = spark_rows(spark_df, places)
    dcols, drows = duck_rows(con, sql, places)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    srows.sort(key=lambda r: _sort_key(r, places))
    drows.sort(key=lambda r: _sort_key(r, places))
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    for a, b in zip(srows, drows):
        if not _close(a, b, places):
            diffs = [(c, x, y) for c, x, y in zip(scols, a, b) if not _close(x, y, places)]
            raise AssertionError(f"first differing row, key {a[0]!r}: " + "; ".join(
                f"{c}: spark {str(x)[:300]} / sql {str(y)[:300]}" for c, x, y in diffs))
