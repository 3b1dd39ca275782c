"""Comparing a Spark result with a DuckDB query over the same Parquet tables.

Both sides are turned into lists of plain Python tuples: timestamps become naive UTC
datetimes, records become tuples, maps become sorted item tuples, NaN becomes a marker
that equals itself.  Rows are sorted on values rounded to a few digits and then compared
pairwise with a relative tolerance, so values that differ only in the last bits of a
double still match.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("models", "eval_runs", "epoch_scores", "metric_text", "score_grid", "run_checkpoints", "example_results")

NAN = ("NaN",)


def plain(v):
    """A comparable Python value for one cell."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return NAN if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted(((plain(k), plain(x)) for k, x in v.items()), key=_rounded))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, plain(x)) for k, x in v.asDict(recursive=False).items()), key=_rounded))
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    return v


def _rounded(v):
    if isinstance(v, float):
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", round(v, 6))
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    if v is None:
        return ("",)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b or a == b and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each evaluation table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(plain(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(plain(v) for v in row) for row in df.collect()]


def differences(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows (empty when they match)."""
    if len(left) != len(right):
        return [f"row counts differ: {len(left)} vs {len(right)}"]
    a = sorted(left, key=_rounded)
    b = sorted(right, key=_rounded)
    out = []
    for x, y in zip(a, b):
        if not _close(x, y):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out


def compare(df, data_dir: str, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB SQL (column names, then rows)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    return differences(s_rows, d_rows)
