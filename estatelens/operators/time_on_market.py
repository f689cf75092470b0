"""How long listings stay on offer, with those still on offer counted for as long as they were followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.sequence import CHUNK_SECONDS, Prior, with_prior

ON_OFFER = ["ad_active", "pending_viewing"]
GONE = ["rented", "non_active"]
DAY_MICROS = 86_400_000_000


def listing_spells(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per portal listing that was ever on offer: ``city``, ``deal_type``, whole ``days`` on offer, and whether it ``ended``.

    A listing ends at the first sighting that shows it gone after its last one on offer, which is its latest step
    from on offer to gone. Without such a step it is followed up to its last sighting on offer. Sightings without a
    portal or portal id belong to no listing; other statuses say nothing. Place and deal type are the last filled ones.
    """
    keys = ["external_source", "external_id"]
    state = F.when(F.col("status").isin(ON_OFFER), True).when(F.col("status").isin(GONE), False)
    seen = sightings.dropna(subset=keys).select(*keys, "observed_at", "seq", "city", "deal_type", state.alias("offered"))
    steps = with_prior(seen, keys, {"before": Prior("offered")}, chunk_seconds=chunk_seconds, dedupe=False)

    order = F.struct("observed_at", "seq")
    ending = ~F.col("offered") & F.col("before")

    def last_filled(value: Column) -> Column:
        return F.max_by(value, F.when(F.trim(value) != "", order))

    listings = steps.groupBy(*keys).agg(
        last_filled(F.lower(F.trim("city"))).alias("city"),
        last_filled(F.col("deal_type")).alias("deal_type"),
        F.min(F.when(F.col("offered"), F.col("observed_at"))).alias("start"),
        F.max(F.when(F.col("offered"), order)).alias("last_offer"),
        F.max(F.when(ending, order)).alias("end"),
    )
    ended = F.coalesce(F.col("end") > F.col("last_offer"), F.lit(False))
    until = F.when(ended, F.col("end.observed_at")).otherwise(F.col("last_offer.observed_at"))
    days = F.floor((F.unix_micros(until) - F.unix_micros("start")) / DAY_MICROS).cast("int")
    return listings.where(F.col("start").isNotNull()).select(*keys, "city", "deal_type", days.alias("days"), ended.alias("ended"))


def time_on_market(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Per city, deal type and number of days at which listings ended: the share of listings still on offer after them.

    This is the product-limit estimate: ``still_listed`` shrinks at each such day by the share of those ``at_risk``, the
    listings followed for at least that long, that ``ended`` there. The windows run over one row per group and day.
    """
    group = ["city", "deal_type"]
    per_day = listing_spells(sightings, chunk_seconds).groupBy(*group, "days").agg(F.count("*").alias("listings"), F.count_if("ended").alias("ended"))
    longest_first = Window.partitionBy(*group).orderBy(F.desc("days"))
    shortest_first = Window.partitionBy(*group).orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("listings").over(longest_first)).where("ended > 0")
    still_listed = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return at_risk.select(*group, "days", "at_risk", "ended", still_listed.alias("still_listed"))
