"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLES = [
    "sightings",
    "listing_store",
    "captured_pages",
    "sitemap_docs",
    "fetch_log",
    "geocache",
    "geocoder_replies",
    "scrape_jobs",
    "task_runs",
    "log_lines",
]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(norm(v) for v in r) for r in s_rows]
    d = [tuple(norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=repr), sorted(d, key=repr)
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    for i, (a, b) in enumerate(zip(s, d)):
        assert close(a, b), f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return len(s)


def close(a, b) -> bool:
    """Equal, allowing a one-cent gap where a value sits on a half-cent rounding tie."""
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
            return abs(a[1] - b[1]) <= 0.0100001 and round(a[1], 2) == a[1] and round(b[1], 2) == b[1]
        return all(close(x, y) for x, y in zip(a, b))
    return False
