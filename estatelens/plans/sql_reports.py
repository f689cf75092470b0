"""The price reports as SQL objects: two views and two table functions of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import reports
from estatelens.plans.listing_reports import STORE_AS_OF
from estatelens.sources.tables import read_listing_store

PRICE_TREND_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_price_trend(listing STRING)
RETURNS TABLE (current_price DOUBLE, previous_price DOUBLE, highest_price DOUBLE, lowest_price DOUBLE, total_changes INT,
               last_change_date TIMESTAMP, change_percentage DOUBLE, trend STRING)
RETURN SELECT current_price, previous_price, highest_price, lowest_price, total_changes, last_change_date, change_percentage, trend
       FROM listing_price_trends WHERE fingerprint = listing
"""

PRICE_HISTORY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_detailed_price_history(listing STRING)
RETURNS TABLE (history_date STRING, price_ron DOUBLE, price_eur DOUBLE)
RETURN SELECT history_date, price_ron, price_eur FROM listing_price_history WHERE fingerprint = listing
"""

PRICE_DROP_SHEET = """
SELECT d.fingerprint, d.price_change_percentage, t.trend, h.earlier_prices, c.avg_price_change AS city_avg_change
FROM recent_price_drops d
JOIN LATERAL get_price_trend(d.fingerprint) t
JOIN LATERAL (SELECT count(*) AS earlier_prices FROM get_detailed_price_history(d.fingerprint)) h
LEFT JOIN price_stats_by_city c ON c.city <=> d.city AND c.property_type <=> d.property_type
"""


def register_reports(spark: SparkSession, listings: DataFrame, as_of: str) -> None:
    """Offer the reports over ``listings`` to SQL for as long as the session lasts.

    Views: ``recent_price_drops`` and ``price_stats_by_city``. Table functions: ``get_price_trend(fingerprint)`` and
    ``get_detailed_price_history(fingerprint)``; a null or unknown fingerprint gives no rows.
    """
    reports.recent_price_drops(listings, as_of).createOrReplaceTempView("recent_price_drops")
    reports.price_stats_by_city(listings).createOrReplaceTempView("price_stats_by_city")
    reports.price_trends(listings).createOrReplaceTempView("listing_price_trends")
    reports.explode_price_history(listings).createOrReplaceTempView("listing_price_history")
    spark.sql(PRICE_TREND_FUNCTION)
    spark.sql(PRICE_HISTORY_FUNCTION)


def publish_sql_reports(spark: SparkSession, tables_dir: str, as_of: str = STORE_AS_OF) -> DataFrame:
    """Register the reports for SQL and return the price-drop sheet, which reads them through these names only."""
    register_reports(spark, read_listing_store(spark, tables_dir), as_of)
    return spark.sql(PRICE_DROP_SHEET)
