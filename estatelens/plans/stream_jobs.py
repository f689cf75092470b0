"""Streaming jobs run over a table folder: each drains the arrived input and returns its current result.

State and outputs live under the session's checkpoint folder, keyed by job
and input path, so calling a job again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.plans.price_tracking import TRACK_PRICES_SQL
from estatelens.sources import store
from estatelens.sources.tables import table_path
from estatelens.streaming import jobs

STREAM_PRICE_ALERTS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (seq) fingerprint, observed_at, seq, price_ron FROM sightings WHERE fingerprint IS NOT NULL
), a AS (
  SELECT *, (epoch_us(observed_at), seq) >= coalesce(
      max((epoch_us(observed_at), seq)) OVER (PARTITION BY fingerprint ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
      (epoch_us(observed_at), seq)) AS accepted
  FROM s
), p AS (
  SELECT *, last_value(CASE WHEN accepted THEN price_ron END IGNORE NULLS) OVER (
      PARTITION BY fingerprint ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_price
  FROM a
)
SELECT seq, fingerprint, old_price, price_ron AS new_price,
  round((price_ron - old_price) / old_price * 100, 2) AS percent, observed_at
FROM p
WHERE accepted AND coalesce(price_ron, 0) <> 0 AND coalesce(old_price, 0) <> 0
  AND (price_ron - old_price) / old_price * 100 <= -5
"""

STREAM_NEW_LISTING_COUNTS_SQL = """
WITH f AS (
  SELECT fingerprint, min(observed_at) AS first_seen FROM sightings WHERE fingerprint IS NOT NULL GROUP BY 1
)
SELECT date_trunc('day', first_seen) AS window_start, 1 AS window_days, count(*) AS new_listings FROM f GROUP BY 1
UNION ALL
SELECT CAST(d AS TIMESTAMPTZ) AS window_start, 7 AS window_days, count(*) AS new_listings
FROM f, unnest(range(CAST(date_trunc('day', first_seen) AS TIMESTAMP) - INTERVAL 6 DAY,
                     CAST(date_trunc('day', first_seen) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY)) t(d)
GROUP BY 1
"""

STREAM_RUN_METRICS_SQL = """
SELECT job_id, count(*) AS requests, count(http_status) AS responses, count(*) - count(http_status) AS errors,
  coalesce(sum(latency_s), 0) AS latency_total_s,
  coalesce(1000 * sum(latency_s) / nullif(count(http_status), 0), 0) AS avg_latency_ms
FROM fetch_log GROUP BY job_id
"""

STREAM_UPSERT_LISTINGS_SQL = TRACK_PRICES_SQL


def _source(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the sightings as a stream and return every price-drop alert event so far."""
    source = _source(tables_dir, "sightings")
    return jobs.stream_price_alerts(spark, source, store.state_dir(spark, "stream_price_alerts", source))


def stream_new_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the sightings as a stream and return new-listing counts per UTC day and per 7-day window."""
    source = _source(tables_dir, "sightings")
    return jobs.stream_new_listing_counts(spark, source, store.state_dir(spark, "stream_new_listing_counts", source))


def stream_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the request log as a stream and return running request, response and latency totals per run."""
    source = _source(tables_dir, "fetch_log")
    return jobs.stream_run_metrics(spark, source, store.state_dir(spark, "stream_run_metrics", source))


def stream_upsert_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the sightings as a stream, keeping the price-tracking snapshot current; return the newest one."""
    source = _source(tables_dir, "sightings")
    return jobs.stream_upsert_listings(spark, source, store.state_dir(spark, "stream_upsert_listings", source))
