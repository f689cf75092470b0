"""Crawl-run jobs: per-run measures, fetch outcomes, route health, recent tasks and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import run_diagnosis, runs, tracking
from estatelens.sources.store import saved
from estatelens.sources.tables import read_sightings, read_table

_ONE_PER_SEQ = "(SELECT DISTINCT ON (seq) * FROM sightings)"

PRICE_BANDS_SQL = f"""
WITH c AS (
  SELECT job_id,
    count(*) FILTER (WHERE price_ron > 0 AND price_ron < 1000) AS "0-1000",
    count(*) FILTER (WHERE price_ron >= 1000 AND price_ron < 2000) AS "1000-2000",
    count(*) FILTER (WHERE price_ron >= 2000 AND price_ron < 3000) AS "2000-3000",
    count(*) FILTER (WHERE price_ron >= 3000 AND price_ron < 5000) AS "3000-5000",
    count(*) FILTER (WHERE price_ron >= 5000) AS "5000+"
  FROM {_ONE_PER_SEQ} GROUP BY job_id
)
UNPIVOT c ON "0-1000", "1000-2000", "2000-3000", "3000-5000", "5000+" INTO NAME band VALUE listings
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH c AS (
  SELECT job_id, count(*) FILTER (WHERE status = 'ad_active') AS ad_active,
    count(*) FILTER (WHERE status = 'non_active') AS non_active,
    count(*) FILTER (WHERE status = 'rented') AS rented, count(*) FILTER (WHERE status = 'blocked') AS blocked
  FROM {_ONE_PER_SEQ} GROUP BY job_id
)
SELECT *, coalesce(round(100.0 * ad_active / nullif(ad_active + non_active + rented + blocked, 0), 2), 0)
  AS active_percentage
FROM c
"""

FETCH_OUTCOMES_SQL = """
SELECT job_id, CASE WHEN http_status IS NOT NULL THEN 'status' ELSE 'error' END AS kind,
  CASE WHEN http_status IS NOT NULL THEN CAST(http_status AS VARCHAR) ELSE coalesce(error_type, 'Unknown') END AS value,
  count(*) AS requests
FROM fetch_log GROUP BY ALL
"""

RUN_SUMMARY_SQL = f"""
WITH f AS (
  SELECT job_id, count(*) AS requests, count(http_status) AS responses, count(*) - count(http_status) AS errors,
    avg(latency_s) FILTER (WHERE http_status IS NOT NULL) AS lat
  FROM fetch_log GROUP BY job_id
), s AS (
  SELECT job_id, count(*) AS items,
    count(*) FILTER (WHERE external_source IS NULL OR external_url IS NULL OR fingerprint IS NULL) AS drops
  FROM {_ONE_PER_SEQ} GROUP BY job_id
)
SELECT j.job_id, coalesce(requests, 0) AS requests, coalesce(responses, 0) AS responses,
  coalesce(errors, 0) AS errors, coalesce(items, 0) AS items, coalesce(drops, 0) AS drops,
  round(coalesce(items, 0) / greatest(coalesce(epoch(ended_at - started_at), 0), 1), 2) AS items_per_second,
  round(100.0 * coalesce(items, 0) / greatest(coalesce(responses, 0), 1), 2) AS success_rate,
  round(coalesce(lat * 1000, 0), 2) AS avg_latency_ms
FROM scrape_jobs j LEFT JOIN f USING (job_id) LEFT JOIN s USING (job_id)
"""

ROUTE_HEALTH_SQL = """
SELECT route, count(*) AS uses,
  count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS successes,
  count(*) FILTER (WHERE http_status IS NULL OR (http_status NOT BETWEEN 200 AND 299
                   AND http_status NOT IN (500, 502, 503, 504))) AS failures,
  max(ts) FILTER (WHERE http_status BETWEEN 200 AND 299) AS last_success,
  max(ts) FILTER (WHERE http_status IS NULL OR (http_status NOT BETWEEN 200 AND 299
                  AND http_status NOT IN (500, 502, 503, 504))) AS last_failure,
  round(100.0 * count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) / count(*), 2) AS success_rate
FROM fetch_log GROUP BY route
ORDER BY uses DESC, route
LIMIT 5
"""

RECENT_LATENCIES_SQL = """
SELECT route, ts, seq, latency_s, CAST(recency AS INTEGER) AS recency FROM (
  SELECT *, row_number() OVER (PARTITION BY route ORDER BY ts DESC, seq DESC) AS recency
  FROM fetch_log WHERE latency_s IS NOT NULL
) WHERE recency <= 100
"""

RECENT_RUNS_SQL = """
SELECT regexp_extract(task_ref, '[^/]*$') AS task_id, status, started_at, stopped_at, stopped_reason, cpu, memory
FROM task_runs
ORDER BY started_at DESC NULLS LAST, task_id
LIMIT 20
"""

RECENT_LOGS_SQL = """
WITH a AS (
  SELECT stream FROM log_lines GROUP BY stream ORDER BY max(ts) DESC, stream LIMIT 2
)
SELECT stream, ts, seq, message FROM (
  SELECT l.*, row_number() OVER (PARTITION BY l.stream ORDER BY ts DESC, seq DESC) AS r
  FROM log_lines l JOIN a USING (stream)
) WHERE r <= 10
ORDER BY ts DESC, seq DESC
"""


def price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive RON prices per run in five bands; every run shows all five bands."""
    return runs.price_bands(read_sightings(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, sightings in each of four statuses and the active share among them."""
    return runs.status_distribution(read_sightings(spark, tables_dir))


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per run by HTTP status, and by error type (``Unknown`` when missing) for raised errors."""
    return runs.fetch_outcomes(read_table(spark, tables_dir, "fetch_log"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: requests, responses, errors, items, drops, throughput, success rate and mean latency."""
    return runs.run_summary(
        read_table(spark, tables_dir, "scrape_jobs"),
        read_table(spark, tables_dir, "fetch_log"),
        read_sightings(spark, tables_dir),
    )


def write_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One metrics row per run, kept in the run-metrics store."""
    metrics = runs.run_metrics(
        read_table(spark, tables_dir, "scrape_jobs"),
        read_table(spark, tables_dir, "fetch_log"),
        read_sightings(spark, tables_dir),
    )
    return saved(metrics, "run_metrics", tables_dir)


def job_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run (runs without sightings included): saved sightings, failed ones and logged price changes."""
    sightings = read_sightings(spark, tables_dir)
    return runs.job_ledger(
        read_table(spark, tables_dir, "scrape_jobs"), sightings, tracking.price_change_log(sightings)
    )


def route_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: uses, 2xx successes, failures, last of each and the success rate; the k most used."""
    return runs.route_health(read_table(spark, tables_dir, "fetch_log"))


def recent_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last ``n`` response times of each route (salted top-k, safe for a dominant route)."""
    return runs.recent_latencies(read_table(spark, tables_dir, "fetch_log"))


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest container tasks with their id (last path segment of the reference), status and resources."""
    return runs.recent_runs(read_table(spark, tables_dir, "task_runs"))


def recent_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lines of the most recently active streams, newest first; or up to 500 lines of one task."""
    return runs.recent_logs(read_table(spark, tables_dir, "log_lines"))


def route_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and route: responses, approximate median and 95th-percentile response time, and the slowest (ms)."""
    return runs.route_latency_quantiles(read_table(spark, tables_dir, "fetch_log"))


DETECT_EXTRACTION_DRIFT_SQL = f"""
WITH texts AS (
  SELECT seq, job_id AS run, COLUMNS(* EXCLUDE (seq, job_id, external_id, observed_at))::VARCHAR FROM {_ONE_PER_SEQ}
),
cells AS (
  SELECT run, column_name, value FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (seq, run)))
),
shares AS (
  SELECT j.job_id, j.scraper_name, j.started_at, column_name, count(*) AS n, count(*) FILTER (WHERE regexp_matches(value, '[^\\s\\p{{Z}}]')) AS held
  FROM cells JOIN scrape_jobs j ON j.job_id = run GROUP BY ALL
),
both_shares AS (
  SELECT *, held / n AS filled, sum(held) OVER earlier / sum(n) OVER earlier AS usual FROM shares
  WINDOW earlier AS (PARTITION BY scraper_name, column_name ORDER BY started_at, job_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT job_id, column_name, n AS sightings, filled, usual, coalesce(n >= 30 AND filled < usual / 2, false) AS broken FROM both_shares
"""


def detect_extraction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and sightings column, how often it is filled, now and before; ``broken`` hints at a changed page layout."""
    return run_diagnosis.extraction_drift(read_table(spark, tables_dir, "scrape_jobs"), read_sightings(spark, tables_dir))


DIAGNOSE_CRAWL_TASKS_SQL = r"""
WITH lines AS (
  SELECT regexp_extract(stream, '[^/]*$') AS task_id, ts, seq, message, regexp_extract(message, '^\S*') AS level,
         regexp_replace(regexp_replace(regexp_extract(message, '^[^\r\n]*'), 'https?://\S*', '<url>', 'g'), '[0-9]+', '<n>', 'g') AS pattern
  FROM log_lines
),
ranked AS (
  SELECT task_id, pattern, count(*) AS n, row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, pattern) AS place
  FROM lines WHERE level IN ('WARN', 'WARNING', 'ERROR', 'CRITICAL') GROUP BY task_id, pattern
),
totals AS (
  SELECT task_id, count(*) AS lines, count(*) FILTER (WHERE level IN ('WARN', 'WARNING')) AS warnings,
         count(*) FILTER (WHERE level IN ('ERROR', 'CRITICAL')) AS errors
  FROM lines GROUP BY task_id
),
latest AS (SELECT DISTINCT ON (task_id) task_id, message FROM lines ORDER BY task_id, ts DESC, seq DESC)
SELECT t.task_ref, t.task_id, t.status, t.stopped_reason, coalesce(lines, 0) AS lines, coalesce(warnings, 0) AS warnings,
       coalesce(errors, 0) AS errors, pattern AS top_problem, coalesce(n, 0) AS top_problem_lines, message AS last_message
FROM (SELECT *, regexp_extract(task_ref, '[^/]*$') AS task_id FROM task_runs) t
LEFT JOIN totals USING (task_id) LEFT JOIN latest USING (task_id)
LEFT JOIN ranked ON ranked.task_id = t.task_id AND place = 1
"""


def diagnose_crawl_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per crawl task: how it ended, warnings, errors, the most frequent problem and the last message."""
    return run_diagnosis.crawl_task_diagnosis(read_table(spark, tables_dir, "task_runs"), read_table(spark, tables_dir, "log_lines"))
