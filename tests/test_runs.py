"""Per-route latency quantiles against exact ranks over the same rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from estatelens.operators.runs import route_latency_quantiles
from estatelens.sources.tables import read_table


def rank_ok(values, q, p, slack):
    """``q`` is a value whose rank sits at quantile ``p`` (within ``slack`` of the count)."""
    n = len(values)
    below = sum(v < q for v in values)
    at_most = sum(v <= q for v in values)
    return q in values and below <= p * n + slack and at_most >= p * n - slack


def check(df, fetch_rows):
    got = {(r["job_id"], r["route"]): r for r in route_latency_quantiles(df).collect()}
    groups = {}
    for seq, job, route, latency in {r[0]: r for r in fetch_rows}.values():
        if latency is not None:
            groups.setdefault((job, route), []).append(round(latency * 1000.0, 2))
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        assert r["responses"] == len(values)
        assert math.isclose(r["max_ms"], max(values), abs_tol=0.011)
        slack = 1 + len(values) / 10_000
        values_2 = sorted(values)
        assert rank_ok(values_2, r["p50_ms"], 0.5, slack), key
        assert rank_ok(values_2, r["p95_ms"], 0.95, slack), key


def test_latency_quantiles_on_built_rows(spark):
    rng = random.Random(3)
    rows, seq = [], 0
    for job in ["run-a", "run-b"]:
        # One route carries most requests; another has a single response; copies and failed requests are mixed in.
        for route, n in [("proxy-1", 3000), ("direct", 40), ("proxy-2", 1)]:
            for _ in range(n):
                seq += 1
                latency = None if rng.random() < 0.05 else round(rng.lognormvariate(-1, 0.8), 3)
                rows.append((seq, job, route, latency))
                if rng.random() < 0.03:
                    rows.append((seq, job, route, latency))
    t0 = datetime(2026, 6, 1)
    df = spark.createDataFrame(
        [(job, t0 + timedelta(seconds=s), s, "u", route, 200 if lat is not None else None, lat, None)
         for s, job, route, lat in rows],
        "job_id string, ts timestamp, seq bigint, url string, route string, http_status int, latency_s double, "
        "error_type string",
    )
    check(df, rows)


def test_latency_quantiles_on_tables(spark, sf_dir):
    fetches = read_table(spark, sf_dir, "fetch_log")
    rows = [(r["seq"], r["job_id"], r["route"], r["latency_s"])
            for r in fetches.select("seq", "job_id", "route", "latency_s").collect()]
    check(fetches, rows)
