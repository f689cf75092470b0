"""Geocoding jobs: cache lookups, the uncached backlog and folding stored replies into the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import geo
from estatelens.sources.store import saved
from estatelens.sources.tables import read_sightings, read_table

_KEY = """nullif(concat_ws('|', nullif(lower(trim(address)), ''), nullif(lower(trim(city)), ''),
  nullif(lower(trim(zip_code)), ''), nullif(lower(trim(country)), '')), '')"""

_REPLIES = """
WITH p AS (
  SELECT cache_key, fetched_at, body, TRY_CAST(body AS JSON) AS j FROM geocoder_replies
), c AS (
  SELECT *, j->'$.results[0].geometry.lat' AS la, j->'$.results[0].geometry.lng' AS lo FROM p
  WHERE TRY_CAST(j->>'$.status.code' AS INTEGER) = 200
), r AS (
  SELECT cache_key, arg_max({'lat': CASE WHEN json_type(la) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                          AND json_type(lo) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                     THEN CAST(la AS DOUBLE) END,
                             'lng': CASE WHEN json_type(la) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                          AND json_type(lo) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                                     THEN CAST(lo AS DOUBLE) END}, (fetched_at, body)) AS v
  FROM c GROUP BY cache_key
), m AS (
  SELECT coalesce(g.cache_key, r.cache_key) AS cache_key,
    CASE WHEN r.cache_key IS NOT NULL THEN r.v.lat ELSE g.latitude END AS latitude,
    CASE WHEN r.cache_key IS NOT NULL THEN r.v.lng ELSE g.longitude END AS longitude
  FROM geocache g FULL OUTER JOIN r ON g.cache_key = r.cache_key
)
"""

MERGE_GEOCACHE_SQL = _REPLIES + "SELECT cache_key, latitude, longitude FROM m"

GEOCODE_LISTINGS_SQL = (
    _REPLIES
    + f"""
, k AS (SELECT DISTINCT {_KEY} AS cache_key FROM sightings)
SELECT k.cache_key, m.latitude, m.longitude,
  CASE WHEN m.cache_key IS NULL THEN 'backlog' WHEN m.latitude IS NOT NULL AND m.longitude IS NOT NULL THEN 'hit'
       ELSE 'miss' END AS outcome
FROM k LEFT JOIN m ON k.cache_key = m.cache_key
WHERE k.cache_key IS NOT NULL
"""
)

GEOCODE_FROM_CACHE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (seq) seq, {_KEY} AS cache_key FROM sightings)
SELECT s.seq, s.cache_key, g.latitude, g.longitude, g.cache_key IS NOT NULL AS cached
FROM s LEFT JOIN geocache g ON s.cache_key = g.cache_key
"""

GEOCODE_BACKLOG_SQL = f"""
WITH s AS (
  SELECT {_KEY} AS cache_key,
    concat_ws(', ', nullif(trim(address), ''), nullif(trim(zip_code), ''), nullif(trim(city), ''),
              nullif(trim(country), '')) AS q
  FROM sightings
)
SELECT cache_key, min(q) AS query FROM s
WHERE cache_key IS NOT NULL AND cache_key NOT IN (SELECT cache_key FROM geocache)
GROUP BY cache_key ORDER BY cache_key LIMIT 2500
"""


def geocode_from_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sighting: its key, cached coordinates (null for a known miss) and whether the key is cached."""
    return geo.geocode_from_cache(read_sightings(spark, tables_dir), read_table(spark, tables_dir, "geocache"))


def geocode_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct uncached sighting addresses, first by key, cut to the day's remaining quota."""
    return geo.geocode_backlog(read_sightings(spark, tables_dir), read_table(spark, tables_dir, "geocache"))


def merge_geocache(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cache after folding in replies: a counting reply replaces or adds its key; others keep theirs. Kept as the new cache."""
    cache = geo.merge_geocache(read_table(spark, tables_dir, "geocache"), read_table(spark, tables_dir, "geocoder_replies"))
    return saved(cache, "geocache", tables_dir)


def geocode_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct sighting key: coordinates from the refreshed cache, and hit, miss or backlog.

    The refreshed cache and the keys that it lacks are kept for the next geocoding run.
    """
    found = geo.geocode_listings(read_sightings(spark, tables_dir), merge_geocache(spark, tables_dir))
    found = saved(found, "geocoded_keys", tables_dir)
    saved(found.where("outcome = 'backlog'").select("cache_key"), "geocode_backlog", tables_dir)
    return found


def select_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All and first values at ``results[*].geometry.lat`` and the status code (default -1)."""
    return geo.select_json_paths(read_table(spark, tables_dir, "geocoder_replies"))


def patch_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply body with ``status.reviewed`` set to true (other members unchanged)."""
    return geo.patch_json_fields(read_table(spark, tables_dir, "geocoder_replies"))
