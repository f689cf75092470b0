"""Geocoding from a cache: address keys, cache lookups, the uncached backlog and folding replies in.

No geocoder is called here.  Stored replies are parsed natively as variants;
the cache is a dimension table joined by key.  The join from sightings to the
cache is a plain equi-join: the planner broadcasts the cache while it is small
and otherwise sort-merges, splitting a hot address's partition when adaptive
skew handling is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import strip_unicode
from estatelens.operators.sequence import drop_copies

KEY_PARTS = ["address", "city", "zip_code", "country"]
QUERY_PARTS = ["address", "zip_code", "city", "country"]
DAILY_LIMIT = 2500
NUMERIC_VARIANTS = ("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL")


def cache_key(parts: list[str] | None = None) -> Column:
    """Lower-cased, trimmed, non-empty address parts joined by '|'; null when every part is empty."""
    cleaned = [F.nullif(F.lower(strip_unicode(F.col(p))), F.lit("")) for p in (parts or KEY_PARTS)]
    return F.nullif(F.concat_ws("|", *cleaned), F.lit(""))


def geocode_query(parts: list[str] | None = None) -> Column:
    """The geocoder query text: non-empty trimmed parts joined by ', ' (case kept)."""
    cleaned = [F.nullif(strip_unicode(F.col(p)), F.lit("")) for p in (parts or QUERY_PARTS)]
    return F.concat_ws(", ", *cleaned)


def _is_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    cond = F.lit(False)
    for k in NUMERIC_VARIANTS:
        cond = cond | kind.startswith(k)
    return F.coalesce(cond & ~F.is_variant_null(v), F.lit(False))


def parse_reply(body: Column) -> Column:
    """``struct(counts, latitude, longitude)``: a reply counts when its status code is 200.

    A counting reply gives coordinates when its first result has numeric
    latitude and longitude, else it is a known miss (both null).
    """
    doc = F.try_parse_json(body)
    counts = F.coalesce(F.try_variant_get(doc, "$.status.code", "int") == 200, F.lit(False))
    lat = F.try_variant_get(doc, "$.results[0].geometry.lat", "variant")
    lng = F.try_variant_get(doc, "$.results[0].geometry.lng", "variant")
    both = _is_number(lat) & _is_number(lng)
    return F.struct(
        counts.alias("counts"),
        F.when(both, F.try_variant_get(lat, "$", "double")).alias("latitude"),
        F.when(both, F.try_variant_get(lng, "$", "double")).alias("longitude"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """Per key, the newest counting reply (ties: greatest body), as cache rows."""
    parsed = replies.select("cache_key", "fetched_at", "body", parse_reply(F.col("body")).alias("r")).filter("r.counts")
    return parsed.groupBy("cache_key").agg(
        F.max_by(F.struct("r.latitude", "r.longitude"), F.struct("fetched_at", "body")).alias("c")
    ).select("cache_key", F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"))


def merge_geocache(geocache: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache after folding in replies: a counting reply replaces or adds its key; others keep theirs."""
    fresh = latest_replies(replies).withColumn("_fresh", F.lit(True))
    old = geocache.select("cache_key", F.col("latitude").alias("_old_lat"), F.col("longitude").alias("_old_lng"))
    merged = old.join(fresh, "cache_key", "full_outer")
    replaced = F.coalesce(F.col("_fresh"), F.lit(False))
    return merged.select(
        "cache_key",
        F.when(replaced, F.col("latitude")).otherwise(F.col("_old_lat")).alias("latitude"),
        F.when(replaced, F.col("longitude")).otherwise(F.col("_old_lng")).alias("longitude"),
    )


def geocode_from_cache(sightings: DataFrame, geocache: DataFrame) -> DataFrame:
    """Per sighting: its key, cached coordinates (null for a known miss) and whether the key is cached."""
    keyed = drop_copies(sightings.select("seq", *KEY_PARTS)).select("seq", cache_key().alias("cache_key"))
    cache = geocache.select("cache_key", "latitude", "longitude", F.lit(True).alias("_cached"))
    return keyed.join(cache, "cache_key", "left").select(
        "seq", "cache_key", "latitude", "longitude", F.coalesce(F.col("_cached"), F.lit(False)).alias("cached")
    )


def geocode_backlog(
    sightings: DataFrame, geocache: DataFrame, used: int = 0, daily_limit: int = DAILY_LIMIT
) -> DataFrame:
    """Distinct uncached sighting addresses, first by key, cut to the day's remaining quota."""
    keys = (
        sightings.select(cache_key().alias("cache_key"), geocode_query().alias("q"))
        .filter(F.col("cache_key").isNotNull())
        .groupBy("cache_key")
        .agg(F.min("q").alias("query"))
    )
    missing = keys.join(geocache.select("cache_key"), "cache_key", "left_anti")
    return missing.orderBy("cache_key").limit(max(0, daily_limit - used))


def geocode_listings(sightings: DataFrame, geocache: DataFrame) -> DataFrame:
    """Per distinct sighting key: coordinates from the cache, and hit, miss or backlog."""
    cache = geocache.withColumn("_cached", F.lit(True))
    keys = sightings.select(cache_key().alias("cache_key")).filter(F.col("cache_key").isNotNull()).distinct()
    joined = keys.join(cache, "cache_key", "left")
    outcome = (
        F.when(F.col("_cached").isNull(), F.lit("backlog"))
        .when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.lit("hit"))
        .otherwise(F.lit("miss"))
    )
    return joined.select("cache_key", "latitude", "longitude", outcome.alias("outcome"))


def select_json_paths(replies: DataFrame) -> DataFrame:
    """All and first values at ``results[*].geometry.lat`` and the status code (default -1)."""
    doc = F.try_parse_json(F.col("body"))
    results = F.coalesce(F.try_variant_get(doc, "$.results", "array<variant>"), F.array().cast("array<variant>"))
    reached = F.filter(
        F.transform(results, lambda e: F.try_variant_get(e, "$.geometry.lat", "variant")), lambda v: v.isNotNull()
    )
    as_text = F.transform(reached, lambda v: F.to_json(v))
    return replies.select(
        "cache_key",
        "fetched_at",
        as_text.alias("all_lat"),
        F.try_variant_get(F.get(reached, 0), "$", "double").alias("first_lat"),
        F.coalesce(F.try_variant_get(doc, "$.status.code", "int"), F.lit(-1)).alias("status_code"),
    )


def _members(value: Column) -> Column:
    """The members of a JSON object by name; null for any other value."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value.cast("map<string,variant>"))


def _with_member(members: Column, name: str, value: Column) -> Column:
    """A JSON object with one member set and all others as they were."""
    others = F.map_filter(members, lambda key, _: key != name)
    return F.to_variant_object(F.map_concat(others, F.create_map(F.lit(name), value)))


def patch_json_fields(replies: DataFrame) -> DataFrame:
    """Every reply body with ``status.reviewed`` set to true (other members unchanged).

    A ``status`` that is missing or no object is replaced by one.  A body that is no JSON object, or names a member
    twice, stays as it is.
    """
    body = _members(F.try_parse_json("body"))
    status = F.coalesce(_members(F.try_element_at(body, F.lit("status"))), F.create_map().cast("map<string,variant>"))
    reviewed = _with_member(status, "reviewed", F.parse_json(F.lit("true")))
    patched = F.when(body.isNotNull(), F.to_json(_with_member(body, "status", reviewed)))
    return replies.select("cache_key", "fetched_at", F.coalesce(patched, F.col("body")).alias("body_out"))
