"""Stored listings whose pages show that they are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.status import NON_ACTIVE, gate_reason, status_from_response

ACTIVE = "ad_active"


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Pages that prove something about their listing: its ``page_url``, ``fetched_at``, ``seq`` and whether it is ``gone``.

    Blocks, challenges and server errors prove nothing and give no row.
    """
    response = status_from_response()
    gone = F.when(response == NON_ACTIVE, True).when(response.isNull() & gate_reason().isNull(), False)
    page_url = F.regexp_extract("request_url", r"^[^?#]*", 0)
    return pages.select(page_url.alias("page_url"), "fetched_at", "seq", gone.alias("gone")).where("gone is not null")


def removed_listings(listings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Active listings whose last verdict is 'gone', with the pages that say so since they were last seen live."""
    at = F.struct("fetched_at", "seq")
    live = verdicts.where("not gone").groupBy("page_url").agg(F.max(at).alias("last_live"))
    since = (
        verdicts.where("gone")
        .join(live, "page_url", "left")
        .where(F.col("last_live").isNull() | (at > F.col("last_live")))
        .groupBy("page_url")
        .agg(
            F.count(F.lit(1)).alias("gone_pages"),
            F.min("fetched_at").alias("gone_since"),
            F.max("fetched_at").alias("last_checked"),
        )
    )
    active = listings.where(F.col("status") == ACTIVE).select("id", "fingerprint", F.col("external_url").alias("page_url"))
    return active.join(since, "page_url").drop("page_url")


def with_removals(listings: DataFrame, removed: DataFrame) -> DataFrame:
    """The listing table with the removed listings set to non-active and all else unchanged."""
    marked = listings.join(removed.select("id", F.lit(True).alias("_removed")), "id", "left")
    status = F.when(F.col("_removed"), F.lit(NON_ACTIVE)).otherwise(F.col("status"))
    return marked.withColumn("status", status).select(*listings.columns)
