"""Step reports over recent sightings: falling prices between consecutive sightings.

The time filter runs before the step comparison (it changes the answer), and
the previous-row lookup uses the chunked scan, so a heavily re-sighted listing
does not become one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import REPORT_RATE, ron_equivalent, round2
from estatelens.functions.time import months_before
from estatelens.operators.sequence import Prior, drop_copies, with_prior


def _recent(sightings: DataFrame, as_of: str | datetime, key: str, months: int) -> DataFrame:
    return sightings.filter((F.col("observed_at") > months_before(as_of, months)) & F.col(key).isNotNull())


def count_price_decreases(sightings: DataFrame, as_of: str | datetime, months: int = 2) -> DataFrame:
    """Steps within the window where a listing's RON-equivalent price fell (a null is not skipped)."""
    rows = _recent(sightings, as_of, "external_id", months).select(
        "external_id", "observed_at", "seq", ron_equivalent("price_ron", "price_eur", REPORT_RATE).alias("p")
    )
    steps = with_prior(rows, ["external_id"], {"prev_p": Prior("p", skip_nulls=False)})
    return steps.agg(F.count_if(F.col("p") < F.col("prev_p")).alias("decreases"))


def top_step_drops(sightings: DataFrame, as_of: str | datetime, k: int = 100, months: int = 2) -> DataFrame:
    """Per URL with a falling RON step: highest earlier price against lowest later price; top k by percent."""
    rows = _recent(sightings, as_of, "external_url", months).select(
        "external_url", "observed_at", "seq", "price_ron", "title", "address"
    )
    steps = with_prior(rows, ["external_url"], {"prev": Prior("price_ron", skip_nulls=False)})
    falling = F.col("price_ron") < F.col("prev")
    per_url = steps.groupBy("external_url").agg(
        F.max(F.when(falling, F.col("prev"))).alias("old_price"),
        F.min(F.when(falling, F.col("price_ron"))).alias("new_price"),
        F.max("title").alias("title"),
        F.max("address").alias("address"),
    )
    drop = F.col("old_price") - F.col("new_price")
    return (
        per_url.filter(F.col("old_price").isNotNull())
        .select(
            "external_url",
            "title",
            "address",
            "old_price",
            "new_price",
            drop.alias("drop_amount"),
            round2(F.try_divide(drop, F.col("old_price")) * 100.0).alias("drop_percentage"),
        )
        .orderBy(F.col("drop_percentage").desc_nulls_last(), F.col("external_url").asc())
        .limit(k)
    )


def first_vs_latest_drops(sightings: DataFrame, as_of: str | datetime, k: int = 100, months: int = 2) -> DataFrame:
    """Per id, the latest sighting against the earliest strictly older one; falls only, top k by amount.

    Pure aggregation (``min_by``/``max_by`` on the sighting order), so it runs as
    partial plus final aggregates with no self-join and no per-key window.
    """
    rows = drop_copies(_recent(sightings, as_of, "external_id", months)).select(
        "external_id",
        "observed_at",
        "seq",
        "title",
        "city",
        ron_equivalent("price_ron", "price_eur", REPORT_RATE).alias("p"),
    )
    order = F.struct("observed_at", "seq")
    per_id = rows.groupBy("external_id").agg(
        F.max_by(F.struct("p", "observed_at", "title", "city"), order).alias("latest"),
        F.min_by(F.struct("p", "observed_at"), order).alias("earliest"),
    )
    old, new = F.col("earliest.p"), F.col("latest.p")
    kept = per_id.filter(
        (F.col("earliest.observed_at") < F.col("latest.observed_at")) & old.isNotNull() & new.isNotNull() & (old > new)
    )
    return (
        kept.select(
            "external_id",
            F.col("latest.title").alias("title"),
            F.col("latest.city").alias("city"),
            old.alias("old_price"),
            new.alias("new_price"),
            (old - new).alias("drop_amount"),
            round2(F.try_divide(old - new, old) * 100.0).alias("drop_percentage"),
            F.col("earliest.observed_at").alias("first_seen"),
            F.col("latest.observed_at").alias("last_seen"),
        )
        .orderBy(F.col("drop_amount").desc(), F.col("external_id").asc())
        .limit(k)
    )
