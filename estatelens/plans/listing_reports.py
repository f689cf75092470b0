"""Report jobs over the exported listing table, each with reference SQL.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns the report DataFrame.  ``STORE_AS_OF`` is the
instant the listing table was exported; reports measure "recent" from it, so
they are reproducible rather than tied to the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import asking_prices, removals, rental_yields, reports
from estatelens.operators.listings import evolve_schema
from estatelens.sources.export import export_records
from estatelens.sources.store import saved
from estatelens.sources.tables import read_listing_store, read_table, table_path

STORE_AS_OF = "2026-06-16 00:00:00"

PRICE_DECREASES_SQL = """
SELECT fingerprint, external_id, title, city, address, external_url, property_type, square_meters, room_count,
       price_ron AS current_price, previous_price_ron AS original_price, price_change_ron AS price_decrease,
       price_change_percentage AS decrease_percentage, currency, price_last_changed AS latest_date,
       price_change_count, price_drop_alert
FROM listing_store
WHERE status = 'ad_active' AND price_change_percentage < 0
  AND price_last_changed > TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 30 DAY
ORDER BY price_change_percentage, fingerprint
LIMIT 100
"""

RECENT_PRICE_DROPS_SQL = """
SELECT fingerprint, external_url, title, city, property_type, room_count, square_meters,
       price_ron AS current_price_ron, price_eur AS current_price_eur, previous_price_ron, previous_price_eur,
       price_change_ron, price_change_percentage, price_last_changed, price_history
FROM listing_store
WHERE status = 'ad_active' AND price_change_percentage < -5
  AND price_last_changed > TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 7 DAY
ORDER BY price_change_percentage, fingerprint
"""

PRICE_ALERTS_SQL = """
SELECT fingerprint, external_id, title, city, external_url, property_type, room_count, square_meters,
       price_ron, previous_price_ron, price_change_percentage, price_last_changed
FROM listing_store
WHERE price_drop_alert AND status = 'ad_active'
ORDER BY price_last_changed DESC NULLS FIRST, fingerprint
LIMIT 50
"""

RECENT_LISTINGS_SQL = """
SELECT fingerprint, external_id, title, city, address, external_url, property_type, square_meters, room_count,
       coalesce(price_ron, price_eur * 5) AS price, currency, created_at
FROM listing_store
ORDER BY created_at DESC NULLS FIRST, fingerprint
LIMIT 50
"""

FREQUENT_REPRICERS_SQL = """
SELECT fingerprint, title, city, price_ron, price_change_count, highest_price_ron, lowest_price_ron,
       price_last_changed
FROM listing_store
WHERE price_change_count > 2
ORDER BY price_change_count DESC, fingerprint
"""

PRICE_TRENDS_SQL = """
SELECT fingerprint, price_ron AS current_price, previous_price_ron AS previous_price,
       highest_price_ron AS highest_price, lowest_price_ron AS lowest_price, price_change_count AS total_changes,
       price_last_changed AS last_change_date, price_change_percentage AS change_percentage,
       CASE WHEN price_change_percentage < -10 THEN 'MAJOR_DROP'
            WHEN price_change_percentage < -5 THEN 'PRICE_DROP'
            WHEN price_change_percentage < 0 THEN 'MINOR_DROP'
            WHEN price_change_percentage > 10 THEN 'MAJOR_INCREASE'
            WHEN price_change_percentage > 5 THEN 'PRICE_INCREASE'
            WHEN price_change_percentage > 0 THEN 'MINOR_INCREASE'
            ELSE 'STABLE' END AS trend
FROM listing_store
"""

PRICE_STATS_BY_CITY_SQL = """
SELECT city, property_type, count(*) AS total_properties,
       count(*) FILTER (WHERE price_change_percentage < 0) AS properties_with_drops,
       count(*) FILTER (WHERE price_change_percentage > 0) AS properties_with_increases,
       avg(price_change_percentage) AS avg_price_change, min(price_change_percentage) AS biggest_drop,
       max(price_change_percentage) AS biggest_increase
FROM listing_store
WHERE status = 'ad_active' AND price_change_percentage IS NOT NULL
GROUP BY city, property_type
"""

INVENTORY_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 24 HOUR) AS last_24h,
       count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 7 DAY) AS last_7d
FROM listing_store
"""

DAILY_NEW_LISTINGS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, count(*) AS count
FROM listing_store
WHERE created_at > TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

TOP_CITIES_SQL = """
SELECT coalesce(city, 'Unknown') AS city, count(*) AS count
FROM listing_store GROUP BY city
ORDER BY count DESC, coalesce(city, 'Unknown')
LIMIT 10
"""

DISTINCT_TRACKED_SQL = """
SELECT count(DISTINCT external_id) AS tracked
FROM listing_store
WHERE created_at > TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 2 MONTH
"""

HEADLINE_METRICS_SQL = """
SELECT (SELECT count(*) FROM listing_store) AS total,
       (SELECT count(*) FROM listing_store
         WHERE created_at >= TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 24 HOUR
           AND created_at <= TIMESTAMPTZ '2026-06-16 00:00:00+00') AS new_today,
       (SELECT least(count(*), 100) FROM listing_store
         WHERE status = 'ad_active' AND price_change_percentage < 0
           AND price_last_changed > TIMESTAMPTZ '2026-06-16 00:00:00+00' - INTERVAL 30 DAY) AS price_drop_rows,
       (SELECT CAST(floor(epoch(TIMESTAMPTZ '2026-06-16 00:00:00+00' - max(started_at)) / 3600) AS BIGINT)
          FROM task_runs WHERE started_at <= TIMESTAMPTZ '2026-06-16 00:00:00+00') AS hours_since_last_run
"""

LISTINGS_BY_JOB_SQL = """
SELECT l.id, l.fingerprint, l.job_id, j.scraper_name, j.started_at
FROM listing_store l LEFT JOIN scrape_jobs j ON l.job_id = j.job_id
"""


def price_decreases(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Flagship: active listings whose last change was a cut in the last 30 days, steepest first."""
    return reports.price_decreases(read_listing_store(spark, tables_dir), as_of)


def recent_price_drops(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """All active listings whose last change fell strictly below ``below`` percent in the last ``days``."""
    return reports.recent_price_drops(read_listing_store(spark, tables_dir), as_of)


def price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with the drop alert set, latest change first."""
    return reports.price_alerts(read_listing_store(spark, tables_dir))


def recent_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest listings with their RON-equivalent price."""
    return reports.recent_listings(read_listing_store(spark, tables_dir))


def frequent_repricers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose price changed more than ``min_changes`` times, most changes first."""
    return reports.frequent_repricers(read_listing_store(spark, tables_dir))


def price_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prices of each listing with its decoded price history."""
    return reports.price_profiles(read_listing_store(spark, tables_dir))


def price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price summary of each listing with a trend label from its last change percent."""
    return reports.price_trends(read_listing_store(spark, tables_dir))


def explode_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object entry of each stored history: position, date text, RON and EUR."""
    return reports.explode_price_history(read_listing_store(spark, tables_dir))


def price_stats_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and type, over active listings with a recorded change: drops, rises, mean, min, max percent."""
    return reports.price_stats_by_city(read_listing_store(spark, tables_dir))


def inventory_counts(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Total listings and those created within the last 24 hours and 7 days (one pass)."""
    return reports.inventory_counts(read_listing_store(spark, tables_dir), as_of)


def daily_new_listings(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Listings created per UTC day after ``as_of - days``, newest day first."""
    return reports.daily_new_listings(read_listing_store(spark, tables_dir), as_of)


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities by listing count; the null city is one group shown as ``Unknown``."""
    return reports.top_cities(read_listing_store(spark, tables_dir))


def distinct_tracked(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Distinct portal ids among listings created after ``as_of - months``."""
    return reports.distinct_tracked(read_listing_store(spark, tables_dir), as_of)


def headline_metrics(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """One dashboard row: total, new in the last day, flagship report size, hours since the last run."""
    return reports.headline_metrics(
        read_listing_store(spark, tables_dir), read_table(spark, tables_dir, "task_runs"), as_of
    )


def listings_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored listing with the crawl run that last touched it (null when no run matches)."""
    return reports.listings_by_job(read_listing_store(spark, tables_dir), read_table(spark, tables_dir, "scrape_jobs"))


def evolve_listing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table with every tracking column present (missing ones added with defaults), written anew."""
    # The file's own columns tell which are missing.
    return saved(evolve_schema(spark.read.parquet(table_path(tables_dir, "listing_store"))), "evolved_listings", tables_dir)


def export_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table as export records: text columns except id, run id and the two timestamps."""
    return export_records(read_listing_store(spark, tables_dir))


STALE_ACTIVE_LISTINGS_SQL = """
WITH recent AS (
  SELECT job_id FROM scrape_jobs ORDER BY started_at DESC, job_id DESC LIMIT 3
),
per_listing AS (
  SELECT fingerprint, max(observed_at) AS last_seen,
         bool_or(job_id IN (SELECT job_id FROM recent)) AS seen_recently
  FROM sightings WHERE fingerprint IS NOT NULL GROUP BY fingerprint
)
SELECT l.fingerprint, l.external_id, l.external_url, l.city, l.price_ron, l.created_at, p.last_seen
FROM listing_store l LEFT JOIN per_listing p USING (fingerprint)
WHERE l.status = 'ad_active' AND NOT coalesce(p.seen_recently, false)
"""


def stale_active_listings(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Active listings that none of the last three crawl runs sighted, with their last sighting: recheck candidates."""
    return reports.stale_active_listings(
        read_listing_store(spark, tables_dir),
        read_table(spark, tables_dir, "sightings"),
        read_table(spark, tables_dir, "scrape_jobs"),
        runs,
    )


def appraise_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priced listing with the price that comparable listings suggest, and its distance from it in percent."""
    return asking_prices.appraise_listings(read_listing_store(spark, tables_dir))


def mark_removed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active listings whose latest pages show that they are gone; the listing table is written with them set to non-active."""
    listings = read_listing_store(spark, tables_dir)
    # Written first: the pages are searched once, and only the verdicts are joined.
    verdicts = saved(removals.page_verdicts(read_table(spark, tables_dir, "captured_pages")), "page_verdicts", tables_dir)
    removed = saved(removals.removed_listings(listings, verdicts), "removed_listings", tables_dir)
    saved(removals.with_removals(listings, removed), "listings_after_removals", tables_dir)
    return removed


ESTIMATE_RENTAL_YIELDS_SQL = """
WITH homes AS (
  SELECT id, deal_type, property_type, square_meters AS m2, coalesce(price_ron, price_eur * 5) AS price,
         nullif(lower(trim(city)), '') AS town, radians(latitude) AS lat, radians(longitude) AS lon,
         latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS placed
  FROM listing_store WHERE status = 'ad_active' AND square_meters > 0
),
sales AS (SELECT * FROM homes WHERE deal_type = 'buy' AND price > 0),
lets AS (SELECT *, price / m2 AS rent FROM homes WHERE deal_type = 'rent' AND price > 0),
nearby AS (
  SELECT s.id, count(*) AS n, median(l.rent) AS rent
  FROM sales s JOIN lets l ON s.property_type = l.property_type AND s.placed AND l.placed
   AND 6371 * 2 * asin(sqrt(sin((s.lat - l.lat) / 2) ** 2 + cos(s.lat) * cos(l.lat) * sin((s.lon - l.lon) / 2) ** 2)) <= 2
  GROUP BY s.id
),
in_town AS (SELECT property_type, town, count(*) AS n, median(rent) AS rent FROM lets GROUP BY property_type, town)
SELECT s.id, s.price, CASE WHEN a.n > 0 THEN 'nearby' WHEN t.n > 0 THEN 'city' END AS basis,
       coalesce(a.n, t.n, 0) AS comparables, coalesce(a.rent, t.rent) AS rent_per_m2,
       100 * 12 * coalesce(a.rent, t.rent) * s.m2 / s.price AS yield_pct
FROM sales s LEFT JOIN nearby a ON a.id = s.id LEFT JOIN in_town t ON t.property_type = s.property_type AND t.town = s.town
"""


def estimate_rental_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each home for sale with the yearly rent that comparable homes nearby suggest, as a percentage of its price."""
    return rental_yields.estimate_rental_yields(read_listing_store(spark, tables_dir))
