"""Reports over the current listing table: price drops, alerts, trends, inventory.

Every top-k ends with a unique tie-breaker so results are deterministic; Spark
plans ``orderBy(...).limit(k)`` as a per-partition top-k with one small merge.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import REPORT_RATE, ron_equivalent
from estatelens.functions.time import days_before, hours_before, months_before, ts

ACTIVE = "ad_active"

# Trend labels by last change percent, tested in this order; otherwise STABLE.
TREND_RULES = [
    ("<", -10.0, "MAJOR_DROP"),
    ("<", -5.0, "PRICE_DROP"),
    ("<", 0.0, "MINOR_DROP"),
    (">", 10.0, "MAJOR_INCREASE"),
    (">", 5.0, "PRICE_INCREASE"),
    (">", 0.0, "MINOR_INCREASE"),
]


def _active(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("status") == ACTIVE)


def price_decreases(listings: DataFrame, as_of: str | datetime, days: int = 30, k: int = 100) -> DataFrame:
    """Active listings whose last change was a cut after ``as_of - days``; steepest first.

    Amount and percent stay negative.  Rows with null tracking columns never qualify.
    """
    kept = _active(listings).filter(
        (F.col("price_change_percentage") < 0) & (F.col("price_last_changed") > days_before(as_of, days))
    )
    return (
        kept.select(
            "fingerprint",
            "external_id",
            "title",
            "city",
            "address",
            "external_url",
            "property_type",
            "square_meters",
            "room_count",
            F.col("price_ron").alias("current_price"),
            F.col("previous_price_ron").alias("original_price"),
            F.col("price_change_ron").alias("price_decrease"),
            F.col("price_change_percentage").alias("decrease_percentage"),
            "currency",
            F.col("price_last_changed").alias("latest_date"),
            "price_change_count",
            "price_drop_alert",
        )
        .orderBy(F.col("decrease_percentage").asc(), F.col("fingerprint").asc())
        .limit(k)
    )


def recent_price_drops(listings: DataFrame, as_of: str | datetime, days: int = 7, below: float = -5.0) -> DataFrame:
    """All active listings whose last change fell strictly below ``below`` percent in the last ``days``."""
    kept = _active(listings).filter(
        (F.col("price_change_percentage") < below) & (F.col("price_last_changed") > days_before(as_of, days))
    )
    return kept.select(
        "fingerprint",
        "external_url",
        "title",
        "city",
        "property_type",
        "room_count",
        "square_meters",
        F.col("price_ron").alias("current_price_ron"),
        F.col("price_eur").alias("current_price_eur"),
        "previous_price_ron",
        "previous_price_eur",
        "price_change_ron",
        "price_change_percentage",
        "price_last_changed",
        "price_history",
    ).orderBy(F.col("price_change_percentage").asc(), F.col("fingerprint").asc())


def price_alerts(listings: DataFrame, k: int = 50, since: str | datetime | None = None) -> DataFrame:
    """Listings with the drop alert set, latest change first.

    Without ``since``: active listings, top ``k``.  With ``since`` (the
    notification variant): any status, changed after ``since``.
    """
    kept = listings.filter(F.col("price_drop_alert"))
    if since is None:
        kept = _active(kept)
    else:
        kept = kept.filter(F.col("price_last_changed") > ts(since))
    out = kept.select(
        "fingerprint",
        "external_id",
        "title",
        "city",
        "external_url",
        "property_type",
        "room_count",
        "square_meters",
        "price_ron",
        "previous_price_ron",
        "price_change_percentage",
        "price_last_changed",
    ).orderBy(F.col("price_last_changed").desc_nulls_first(), F.col("fingerprint").asc())
    return out.limit(k) if since is None else out


def recent_listings(listings: DataFrame, k: int = 50, since: str | datetime | None = None) -> DataFrame:
    """Newest listings with their RON-equivalent price."""
    kept = listings if since is None else listings.filter(F.col("created_at") > ts(since))
    return (
        kept.select(
            "fingerprint",
            "external_id",
            "title",
            "city",
            "address",
            "external_url",
            "property_type",
            "square_meters",
            "room_count",
            ron_equivalent("price_ron", "price_eur", REPORT_RATE).alias("price"),
            "currency",
            "created_at",
        )
        .orderBy(F.col("created_at").desc_nulls_first(), F.col("fingerprint").asc())
        .limit(k)
    )


def frequent_repricers(listings: DataFrame, min_changes: int = 2) -> DataFrame:
    """Listings whose price changed more than ``min_changes`` times, most changes first."""
    return (
        listings.filter(F.col("price_change_count") > min_changes)
        .select(
            "fingerprint",
            "title",
            "city",
            "price_ron",
            "price_change_count",
            "highest_price_ron",
            "lowest_price_ron",
            "price_last_changed",
        )
        .orderBy(F.col("price_change_count").desc(), F.col("fingerprint").asc())
    )


def _history_objects(text: Column) -> Column:
    """The object elements of a JSON array stored as text; empty for anything unreadable."""
    items = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    objects = F.filter(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return F.coalesce(objects, F.array().cast("array<variant>"))


def _number_at(element: Column, path: str) -> Column:
    """The number at a path; null if it is missing or of another JSON type."""
    kind = F.schema_of_variant(F.try_variant_get(element, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(element, path, "double"))


def decode_price_history(text: Column) -> Column:
    """Stored history text to ``array<struct<date, ron, eur>>``, never null."""
    return F.transform(
        _history_objects(text),
        lambda e: F.struct(
            F.try_variant_get(e, "$.date", "string").try_cast("timestamp").alias("date"),
            _number_at(e, "$.ron").alias("ron"),
            _number_at(e, "$.eur").alias("eur"),
        ),
    )


def price_profiles(listings: DataFrame, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """Stored prices of each listing with its decoded price history.

    ``keys`` (a list or a one-column DataFrame of fingerprints) keeps only those
    listings through a semi join.
    """
    kept = _restrict(listings, keys)
    return kept.select(
        "fingerprint",
        "price_ron",
        "price_eur",
        "previous_price_ron",
        "highest_price_ron",
        "lowest_price_ron",
        "price_change_count",
        "price_last_changed",
        decode_price_history(F.col("price_history")).alias("history"),
    )


def _restrict(listings: DataFrame, keys: DataFrame | list[str] | None) -> DataFrame:
    if keys is None:
        return listings
    if isinstance(keys, DataFrame):
        return listings.join(keys.select(F.col(keys.columns[0]).alias("fingerprint")), "fingerprint", "left_semi")
    return listings.filter(F.col("fingerprint").isin(list(keys)))


def trend_label(pct: Column) -> Column:
    expr = None
    for op, bound, label in TREND_RULES:
        cond = pct < bound if op == "<" else pct > bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("STABLE")


def price_trends(listings: DataFrame, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """Price summary of each listing with a trend label from its last change percent."""
    return _restrict(listings, keys).select(
        "fingerprint",
        F.col("price_ron").alias("current_price"),
        F.col("previous_price_ron").alias("previous_price"),
        F.col("highest_price_ron").alias("highest_price"),
        F.col("lowest_price_ron").alias("lowest_price"),
        F.col("price_change_count").alias("total_changes"),
        F.col("price_last_changed").alias("last_change_date"),
        F.col("price_change_percentage").alias("change_percentage"),
        trend_label(F.col("price_change_percentage")).alias("trend"),
    )


def explode_price_history(listings: DataFrame, keys: DataFrame | list[str] | None = None) -> DataFrame:
    """One row per object entry of each stored history: position, date text, RON and EUR."""
    items = F.try_variant_get(F.try_parse_json(F.col("price_history")), "$", "array<variant>")
    rows = _restrict(listings, keys).select("fingerprint", F.posexplode(items))
    return rows.where(F.schema_of_variant("col").startswith("OBJECT")).select(
        "fingerprint",
        F.col("pos").cast("int").alias("position"),
        F.try_variant_get("col", "$.date", "string").alias("history_date"),
        _number_at(F.col("col"), "$.ron").alias("price_ron"),
        _number_at(F.col("col"), "$.eur").alias("price_eur"),
    )


def price_stats_by_city(listings: DataFrame) -> DataFrame:
    """Per city and type, over active listings with a recorded change: drops, rises, mean, min, max percent."""
    pct = F.col("price_change_percentage")
    return (
        _active(listings)
        .filter(pct.isNotNull())
        .groupBy("city", "property_type")
        .agg(
            F.count(F.lit(1)).alias("total_properties"),
            F.count_if(pct < 0).alias("properties_with_drops"),
            F.count_if(pct > 0).alias("properties_with_increases"),
            F.avg(pct).alias("avg_price_change"),
            F.min(pct).alias("biggest_drop"),
            F.max(pct).alias("biggest_increase"),
        )
    )


def inventory_counts(listings: DataFrame, as_of: str | datetime) -> DataFrame:
    """Total listings and those created within the last 24 hours and 7 days (one pass)."""
    created = F.col("created_at")
    return listings.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(created >= hours_before(as_of, 24)).alias("last_24h"),
        F.count_if(created >= days_before(as_of, 7)).alias("last_7d"),
    )


def daily_new_listings(listings: DataFrame, as_of: str | datetime, days: int = 7) -> DataFrame:
    """Listings created per UTC day after ``as_of - days``, newest day first."""
    return (
        listings.filter(F.col("created_at") > days_before(as_of, days))
        .groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("date").desc())
    )


def top_cities(listings: DataFrame, k: int = 10) -> DataFrame:
    """Cities by listing count; the null city is one group shown as ``Unknown``."""
    return (
        listings.groupBy("city")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.coalesce("city", F.lit("Unknown")).alias("city"), "count")
        .orderBy(F.col("count").desc(), F.col("city").asc())
        .limit(k)
    )


def distinct_tracked(listings: DataFrame, as_of: str | datetime, months: int = 2) -> DataFrame:
    """Distinct portal ids among listings created after ``as_of - months``."""
    return listings.filter(F.col("created_at") > months_before(as_of, months)).agg(
        F.count_distinct("external_id").alias("tracked")
    )


def headline_metrics(
    listings: DataFrame, task_runs: DataFrame, as_of: str | datetime, days: int = 30, k: int = 100
) -> DataFrame:
    """One dashboard row: total, new in the last day, flagship report size, hours since the last run.

    Both inputs are tagged and unioned so a single aggregation yields the row.
    """
    created = F.col("created_at")
    flagship = (
        (F.col("status") == ACTIVE)
        & (F.col("price_change_percentage") < 0)
        & (F.col("price_last_changed") > days_before(as_of, days))
    )
    listing_rows = listings.select(
        F.lit(True).alias("_listing"),
        ((created >= hours_before(as_of, 24)) & (created <= ts(as_of))).alias("_new"),
        F.coalesce(flagship, F.lit(False)).alias("_flagship"),
        F.lit(None).cast("timestamp").alias("_started"),
    )
    run_rows = task_runs.filter(F.col("started_at") <= ts(as_of)).select(
        F.lit(False).alias("_listing"),
        F.lit(False).alias("_new"),
        F.lit(False).alias("_flagship"),
        F.col("started_at").alias("_started"),
    )
    agg = listing_rows.unionByName(run_rows).agg(
        F.count_if("_listing").alias("total"),
        F.count_if("_new").alias("new_today"),
        F.least(F.count_if("_flagship"), F.lit(k).cast("bigint")).alias("price_drop_rows"),
        F.max("_started").alias("_last"),
    )
    hours = F.floor((F.unix_micros(ts(as_of)) - F.unix_micros(F.col("_last"))) / F.lit(3_600_000_000)).cast("bigint")
    return agg.select("total", "new_today", "price_drop_rows", hours.alias("hours_since_last_run"))


def listings_by_job(listings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each stored listing with the crawl run that last touched it (null when no run matches).

    No broadcast hint: the planner broadcasts the run table only while its
    measured size stays under the broadcast threshold and falls back to a
    sort-merge join beyond it.
    """
    runs = jobs.select("job_id", "scraper_name", "started_at")
    return listings.select("id", "fingerprint", "job_id").join(runs, "job_id", "left").select(
        "id", "fingerprint", "job_id", "scraper_name", "started_at"
    )


def stale_active_listings(listings: DataFrame, sightings: DataFrame, jobs: DataFrame, runs: int = 3) -> DataFrame:
    """Active listings that none of the last ``runs`` crawl runs sighted: candidates for a recheck.

    Runs are ordered by start (ties by id).  One partially aggregated pass over
    the sightings gives each listing's last sighting and whether a recent run
    saw it; the recent-run list has at most ``runs`` rows, so it is broadcast.
    """
    recent = (
        jobs.orderBy(F.col("started_at").desc(), F.col("job_id").desc())
        .limit(runs)
        .select("job_id", F.lit(True).alias("_recent"))
    )
    per_listing = (
        sightings.filter(F.col("fingerprint").isNotNull())
        .join(F.broadcast(recent), "job_id", "left")
        .groupBy("fingerprint")
        .agg(
            F.max("observed_at").alias("last_seen"),
            F.bool_or(F.coalesce(F.col("_recent"), F.lit(False))).alias("_seen_recently"),
        )
    )
    return (
        _active(listings)
        .join(per_listing, "fingerprint", "left")
        .filter(~F.coalesce(F.col("_seen_recently"), F.lit(False)))
        .select("fingerprint", "external_id", "external_url", "city", "price_ron", "created_at", "last_seen")
    )
