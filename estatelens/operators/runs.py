"""Crawl-run analytics: per-run measures from sightings and the request log, route health, logs.

Per-run measures aggregate each input by ``job_id`` first (partial plus final
aggregation) and only then join the small per-run results to the run table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import round2
from estatelens.operators.sequence import drop_copies
from estatelens.operators.topk import top_k_per_group
from estatelens.operators.validate import REQUIRED

# Price bands on RON price: (label, lower bound inclusive, upper bound exclusive).
PRICE_BANDS = [
    ("0-1000", 0.0, 1000.0),
    ("1000-2000", 1000.0, 2000.0),
    ("2000-3000", 2000.0, 3000.0),
    ("3000-5000", 3000.0, 5000.0),
    ("5000+", 5000.0, None),
]
COUNTED_STATUSES = ["ad_active", "non_active", "rented", "blocked"]
# Server errors that count neither as a success nor as a failure of a route.
NEUTRAL_STATUSES = [500, 502, 503, 504]


def _band_condition(low: float, high: float | None) -> Column:
    price = F.col("price_ron")
    cond = (price > 0) & (price >= low)
    return cond if high is None else cond & (price < high)


def price_bands(sightings: DataFrame) -> DataFrame:
    """Positive RON prices per run in five bands; every run shows all five bands."""
    rows = drop_copies(sightings.select("seq", "job_id", "price_ron"))
    counts = rows.groupBy("job_id").agg(
        *[F.count_if(_band_condition(lo, hi)).alias(label) for label, lo, hi in PRICE_BANDS]
    )
    return counts.unpivot("job_id", [label for label, _, _ in PRICE_BANDS], "band", "listings")


def status_distribution(sightings: DataFrame) -> DataFrame:
    """Per run, sightings in each of four statuses and the active share among them."""
    rows = drop_copies(sightings.select("seq", "job_id", "status"))
    counts = rows.groupBy("job_id").agg(*[F.count_if(F.col("status") == s).alias(s) for s in COUNTED_STATUSES])
    total = sum((F.col(s) for s in COUNTED_STATUSES), F.lit(0))
    return counts.withColumn(
        "active_percentage", F.coalesce(round2(F.try_divide(F.col("ad_active") * 100.0, total)), F.lit(0.0))
    )


def fetch_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Requests per run by HTTP status, and by error type (``Unknown`` when missing) for raised errors."""
    status = F.col("http_status")
    return (
        fetch_log.select(
            "job_id",
            F.when(status.isNotNull(), "status").otherwise("error").alias("kind"),
            F.when(status.isNotNull(), status.cast("string"))
            .otherwise(F.coalesce(F.col("error_type"), F.lit("Unknown")))
            .alias("value"),
        )
        .groupBy("job_id", "kind", "value")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def request_totals(fetch_log: DataFrame) -> DataFrame:
    """Per run: requests, responses, errors, total and mean latency of responses."""
    responded = F.col("http_status").isNotNull()
    return fetch_log.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(responded).alias("responses"),
        F.count_if(~responded).alias("errors"),
        F.sum(F.when(responded, F.col("latency_s"))).alias("latency_total_s"),
        F.avg(F.when(responded, F.col("latency_s"))).alias("avg_latency_s"),
    )


def item_totals(sightings: DataFrame) -> DataFrame:
    """Per run: distinct sightings, those dropped for a missing required field, and status counts."""
    rows = drop_copies(sightings)
    missing = F.lit(False)
    for column, _ in REQUIRED:
        missing = missing | F.col(column).isNull()
    return rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(missing).alias("drops"),
        F.count_if(F.col("status") == "ad_active").alias("_active"),
        F.count_if(F.col("status").isin(COUNTED_STATUSES)).alias("_counted"),
    )


def _elapsed_seconds() -> Column:
    return (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)


def run_summary(jobs: DataFrame, fetch_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per run: requests, responses, errors, items, drops, throughput, success rate and mean latency."""
    joined = _runs_with_totals(jobs, fetch_log, sightings)
    seconds = F.coalesce(_elapsed_seconds(), F.lit(0.0))
    return joined.select(
        "job_id",
        "requests",
        "responses",
        "errors",
        "items",
        "drops",
        round2(F.col("items") / F.greatest(seconds, F.lit(1.0))).alias("items_per_second"),
        round2(F.col("items") * 100.0 / F.greatest(F.col("responses"), F.lit(1))).alias("success_rate"),
        round2(F.coalesce(F.col("avg_latency_s") * 1000.0, F.lit(0.0))).alias("avg_latency_ms"),
    )


def _runs_with_totals(jobs: DataFrame, fetch_log: DataFrame, sightings: DataFrame) -> DataFrame:
    joined = (
        jobs.join(request_totals(fetch_log), "job_id", "left")
        .join(item_totals(sightings), "job_id", "left")
    )
    zeros = {c: 0 for c in ["requests", "responses", "errors", "items", "drops", "_active", "_counted"]}
    return joined.fillna(zeros)


def run_metrics(jobs: DataFrame, fetch_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """One metrics row per run, with the whole summary also kept as a JSON object."""
    joined = _runs_with_totals(jobs, fetch_log, sightings)
    elapsed = _elapsed_seconds()
    measures = joined.select(
        "job_id",
        F.col("scraper_name").alias("spider_name"),
        F.col("started_at").alias("run_date"),
        "requests",
        "responses",
        F.col("errors").alias("total_errors"),
        F.col("items").alias("items_scraped"),
        elapsed.alias("elapsed_seconds"),
        round2(F.col("items") / F.greatest(F.coalesce(elapsed, F.lit(0.0)), F.lit(1.0))).alias("items_per_second"),
        round2(F.col("items") * 100.0 / F.greatest(F.col("responses"), F.lit(1))).alias("success_rate"),
        round2(F.coalesce(F.col("avg_latency_s") * 1000.0, F.lit(0.0))).alias("avg_response_ms"),
        F.coalesce(round2(F.try_divide(F.col("_active") * 100.0, F.col("_counted"))), F.lit(0.0)).alias(
            "active_percentage"
        ),
    )
    summary = F.to_json(F.struct(*[F.col(c) for c in measures.columns]))
    return measures.withColumn("metrics_json", summary)


def job_ledger(jobs: DataFrame, sightings: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Per run (runs without sightings included): saved sightings, failed ones and logged price changes."""
    rows = drop_copies(sightings)
    ok = F.lit(True)
    for column, _ in REQUIRED:
        ok = ok & F.col(column).isNotNull()
    constraint_ok = (
        F.coalesce(F.col("price_ron") >= 0, F.lit(True))
        & F.coalesce(F.col("square_meters") > 0, F.lit(True))
        & F.coalesce(F.col("latitude").between(-90, 90), F.lit(True))
        & F.coalesce(F.col("longitude").between(-180, 180), F.lit(True))
    )
    saved = ok & constraint_ok
    per_run = rows.groupBy("job_id").agg(F.count_if(saved).alias("saved"), F.count_if(~saved).alias("errors"))
    changes = price_changes.groupBy("job_id").agg(F.count(F.lit(1)).alias("price_changes"))
    return (
        jobs.select("job_id", "scraper_name", "started_at", "ended_at")
        .join(per_run, "job_id", "left")
        .join(changes, "job_id", "left")
        .fillna({"saved": 0, "errors": 0, "price_changes": 0})
    )


def route_health(fetch_log: DataFrame, k: int = 5) -> DataFrame:
    """Per route: uses, 2xx successes, failures, last of each and the success rate; the k most used."""
    status = F.col("http_status")
    success = status.between(200, 299)
    failure = status.isNull() | (~success & ~status.isin(NEUTRAL_STATUSES))
    return (
        fetch_log.groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("uses"),
            F.count_if(success).alias("successes"),
            F.count_if(failure).alias("failures"),
            F.max(F.when(success, F.col("ts"))).alias("last_success"),
            F.max(F.when(failure, F.col("ts"))).alias("last_failure"),
        )
        .withColumn("success_rate", round2(F.col("successes") * 100.0 / F.col("uses")))
        .orderBy(F.col("uses").desc(), F.col("route").asc())
        .limit(k)
    )


def recent_latencies(fetch_log: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` response times of each route (salted top-k, safe for a dominant route)."""
    rows = fetch_log.filter(F.col("latency_s").isNotNull()).select("route", "ts", "seq", "latency_s")
    return top_k_per_group(
        rows, ["route"], [F.col("ts").desc(), F.col("seq").desc()], n, unique_col="seq", rank_col="recency"
    ).select("route", "ts", "seq", "latency_s", F.col("recency").cast("int"))


def recent_runs(task_runs: DataFrame, k: int = 20, status: str | None = None) -> DataFrame:
    """The latest container tasks with their id (last path segment of the reference), status and resources."""
    rows = task_runs if status is None else task_runs.filter(F.col("status") == status)
    return (
        rows.select(
            F.substring_index("task_ref", "/", -1).alias("task_id"),
            "status",
            "started_at",
            "stopped_at",
            "stopped_reason",
            "cpu",
            "memory",
        )
        .orderBy(F.col("started_at").desc_nulls_last(), F.col("task_id").asc())
        .limit(k)
    )


def recent_logs(logs: DataFrame, streams: int = 2, k: int = 20, task_id: str | None = None) -> DataFrame:
    """Latest lines of the most recently active streams, newest first; or up to 500 lines of one task."""
    if task_id is not None:
        return (
            logs.filter(F.substring_index("stream", "/", -1) == task_id)
            .orderBy(F.col("ts").desc(), F.col("seq").desc())
            .limit(500)
        )
    active = (
        logs.groupBy("stream")
        .agg(F.max("ts").alias("_last"))
        .orderBy(F.col("_last").desc(), F.col("stream").asc())
        .limit(streams)
        .select("stream")
    )
    # The active-stream list is bounded by ``streams`` rows, so broadcasting it is safe.
    kept = logs.join(F.broadcast(active), "stream", "left_semi")
    per_stream = max(k // max(streams, 1), 0)
    latest = top_k_per_group(
        kept, ["stream"], [F.col("ts").desc(), F.col("seq").desc()], per_stream, unique_col="seq"
    )
    return latest.select("stream", "ts", "seq", "message").orderBy(F.col("ts").desc(), F.col("seq").desc())


def route_latency_quantiles(fetch_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per run and route: responses, approximate median and 95th-percentile response time, and the slowest (ms).

    Copies of a request (equal ``seq``) count once.  The quantiles are
    mergeable sketches built map-side, so a route that carries most of the
    traffic is summarised in parallel, not in one task.
    """
    rows = drop_copies(fetch_log.filter(F.col("latency_s").isNotNull()).select("seq", "job_id", "route", "latency_s"))
    ms = F.col("latency_s") * 1000.0
    return rows.groupBy("job_id", "route").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx(ms, [0.5, 0.95], accuracy).alias("_q"),
        F.max(ms).alias("max_ms"),
    ).select(
        "job_id",
        "route",
        "responses",
        round2(F.col("_q")[0]).alias("p50_ms"),
        round2(F.col("_q")[1]).alias("p95_ms"),
        round2("max_ms").alias("max_ms"),
    )
