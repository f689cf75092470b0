"""Price-tracking and change-capture jobs over all sightings, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import report_archive, tracking
from estatelens.sources.store import saved
from estatelens.sources.tables import read_sightings

_ORDERED_STEPS = """
WITH s AS (
  SELECT DISTINCT ON (seq) fingerprint, observed_at, seq, price_ron, price_eur, job_id
  FROM sightings WHERE fingerprint IS NOT NULL
),
p AS (
  SELECT *,
    last_value(price_ron IGNORE NULLS) OVER w AS old_ron,
    last_value(price_eur IGNORE NULLS) OVER w AS old_eur,
    row_number() OVER (PARTITION BY fingerprint ORDER BY observed_at, seq) AS rn
  FROM s
  WINDOW w AS (PARTITION BY fingerprint ORDER BY observed_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
c AS (
  SELECT *, coalesce(old_ron, 0) <> 0 AND coalesce(price_ron, 0) <> 0 AND old_ron <> price_ron AS rc FROM p
),
c2 AS (
  SELECT *, NOT rc AND coalesce(old_eur, 0) <> 0 AND coalesce(price_eur, 0) <> 0 AND old_eur <> price_eur AS ec
  FROM c
),
steps AS (
  SELECT *, rc OR ec AS chg,
    CASE WHEN rc THEN (price_ron - old_ron) / old_ron * 100
         WHEN ec THEN (price_eur - old_eur) / old_eur * 100 END AS pct
  FROM c2
)
"""

TRACK_PRICES_SQL = (
    _ORDERED_STEPS
    + """
SELECT fingerprint,
  CAST(count(*) FILTER (WHERE chg) AS INTEGER) AS price_change_count,
  round(max_by(pct, (epoch_us(observed_at), seq)) FILTER (WHERE chg), 2) AS price_change_percentage,
  round(max_by(old_ron, (epoch_us(observed_at), seq)) FILTER (WHERE rc), 2) AS previous_price_ron,
  round(max_by(old_eur, (epoch_us(observed_at), seq)) FILTER (WHERE chg), 2) AS previous_price_eur,
  round(max_by(price_ron - old_ron, (epoch_us(observed_at), seq)) FILTER (WHERE rc), 2) AS price_change_ron,
  round(max_by(price_eur - old_eur, (epoch_us(observed_at), seq)) FILTER (WHERE ec), 2) AS price_change_eur,
  round(greatest(max(price_ron) FILTER (WHERE rn = 1), max(price_ron) FILTER (WHERE rc)), 2) AS highest_price_ron,
  round(least(max(price_ron) FILTER (WHERE rn = 1), min(price_ron) FILTER (WHERE rc)), 2) AS lowest_price_ron,
  max(observed_at) FILTER (WHERE chg) AS price_last_changed,
  coalesce(max_by(pct, (epoch_us(observed_at), seq)) FILTER (WHERE chg) <= -5, false) AS price_drop_alert,
  coalesce(list({'date': observed_at, 'ron': nullif(old_ron, 0), 'eur': nullif(old_eur, 0)}
                ORDER BY observed_at, seq) FILTER (WHERE chg), []) AS price_history
FROM steps GROUP BY fingerprint
"""
)

PRICE_CHANGE_LOG_SQL = (
    _ORDERED_STEPS
    + """
, d AS (
  SELECT *,
    CASE WHEN coalesce(price_ron, 0) <> 0 AND coalesce(old_ron, 0) <> 0 THEN price_ron - old_ron END AS dr,
    CASE WHEN coalesce(price_eur, 0) <> 0 AND coalesce(old_eur, 0) <> 0 THEN price_eur - old_eur END AS de
  FROM steps
  WHERE rn > 1 AND ((price_ron IS NOT NULL AND (old_ron IS NULL OR price_ron <> old_ron))
                 OR (price_eur IS NOT NULL AND (old_eur IS NULL OR price_eur <> old_eur)))
)
SELECT seq, fingerprint, old_ron AS old_price_ron, price_ron AS new_price_ron, old_eur AS old_price_eur,
  price_eur AS new_price_eur, round(dr, 2) AS price_change_ron, round(de, 2) AS price_change_eur,
  round(coalesce(dr / old_ron * 100, de / old_eur * 100), 2) AS change_percentage,
  observed_at AS changed_at, job_id
FROM d
"""
)

PRICE_DELTAS_SQL = """
WITH s AS (
  SELECT DISTINCT ON (seq) fingerprint, observed_at, seq, price_ron FROM sightings WHERE fingerprint IS NOT NULL
),
p AS (
  SELECT seq, price_ron AS new_price,
    lag(price_ron) OVER (PARTITION BY fingerprint ORDER BY observed_at, seq) AS old_price
  FROM s
)
SELECT seq, old_price, new_price,
  CASE WHEN coalesce(old_price, 0) <> 0 AND coalesce(new_price, 0) <> 0
       THEN round(new_price - old_price, 2) ELSE 0 END AS change,
  CASE WHEN coalesce(old_price, 0) <> 0 AND coalesce(new_price, 0) <> 0
       THEN round((new_price - old_price) / old_price * 100, 2) ELSE 0 END AS percent,
  coalesce(old_price, 0) <> 0 AND coalesce(new_price, 0) <> 0
       AND (new_price - old_price) / old_price * 100 <= -5 AS notify
FROM p
"""


def track_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven price-tracking columns of every listing after all its sightings."""
    return tracking.track_prices(read_sightings(spark, tables_dir))


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sighting where a listing's RON or EUR price takes a new non-null value; kept in the price-change log."""
    return saved(tracking.price_change_log(read_sightings(spark, tables_dir)), "price_changes", tables_dir)


def field_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changing sighting, a map of field to ``{old, new}`` (as text) and the change count; kept in the field-change log."""
    return saved(tracking.field_change_log(read_sightings(spark, tables_dir)), "field_changes", tables_dir)


def price_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each sighting's RON price against the previous sighting of its listing."""
    return tracking.price_deltas(read_sightings(spark, tables_dir))


BACKFILL_PRICE_REPORTS_SQL = (
    _ORDERED_STEPS
    + """
, reports AS (
  SELECT unnest(generate_series(min(date_trunc('week', observed_at)), max(date_trunc('week', observed_at)), INTERVAL 7 DAY)) + INTERVAL 7 DAY AS report
  FROM sightings
),
known AS (
  SELECT report, fingerprint,
    arg_max(price_ron, (epoch_us(observed_at), seq)) FILTER (WHERE price_ron IS NOT NULL) AS current_price,
    round(arg_max(pct, (epoch_us(observed_at), seq)) FILTER (WHERE chg), 2) AS price_change_percentage,
    max(observed_at) FILTER (WHERE chg) AS price_last_changed,
    arg_max(coalesce(nullif(status, ''), 'ad_active'), (epoch_us(observed_at), seq)) AS status
  FROM steps JOIN (SELECT DISTINCT seq, status FROM sightings) USING (seq) JOIN reports ON observed_at < report
  GROUP BY report, fingerprint
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report ORDER BY price_change_percentage, fingerprint) AS position
  FROM known
  WHERE status = 'ad_active' AND price_change_percentage < 0 AND price_last_changed > report - INTERVAL 30 DAY
)
SELECT report::DATE AS report_date, position, fingerprint, current_price, price_change_percentage, price_last_changed
FROM ranked WHERE position <= 100
"""
)


def backfill_price_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-drop report of every past Monday, each written to the report archive under its date."""
    reports = report_archive.weekly_price_drops(read_sightings(spark, tables_dir))
    return saved(reports, "price_report_archive", tables_dir, "report_date").select(*reports.columns)
