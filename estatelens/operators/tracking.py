"""Price tracking and change capture over the append-only sightings.

Each job orders a listing's sightings by ``(observed_at, seq)`` and compares
every row with earlier ones through :func:`with_prior`; results are then
reduced per listing with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import is_set, percent_change, round2
from estatelens.operators.sequence import CHUNK_SECONDS, Prior, with_prior

ALERT_THRESHOLD = 5.0

# Fields whose changes the field-change log records, in log order.
TRACKED_FIELDS = [
    "price_ron",
    "price_eur",
    "status",
    "title",
    "description",
    "square_meters",
    "room_count",
    "floor",
    "available_date",
]


def _keyed(sightings: DataFrame, *cols: str) -> DataFrame:
    base = ["fingerprint", "observed_at", "seq"]
    extra = [c for c in cols if c not in base]
    return sightings.filter(F.col("fingerprint").isNotNull()).select(*base, *extra)


def price_steps(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS, *keep: str) -> DataFrame:
    """Every sighting with the listing's last known RON and EUR prices and its change kind.

    Adds ``old_ron``, ``old_eur`` (last non-null earlier values), ``ron_change``,
    ``eur_change`` (a RON change wins; an EUR change needs no RON change) and the
    unrounded ``pct`` of the change.  ``keep`` names further columns to carry along.
    """
    rows = with_prior(
        _keyed(sightings, "price_ron", "price_eur", "job_id", *keep),
        ["fingerprint"],
        {"old_ron": Prior("price_ron"), "old_eur": Prior("price_eur")},
        chunk_seconds=chunk_seconds,
    )
    ron_change = is_set("old_ron") & is_set("price_ron") & (F.col("old_ron") != F.col("price_ron"))
    eur_change = ~ron_change & is_set("old_eur") & is_set("price_eur") & (F.col("old_eur") != F.col("price_eur"))
    return rows.select(
        "*",
        ron_change.alias("ron_change"),
        eur_change.alias("eur_change"),
        F.when(ron_change, percent_change("price_ron", "old_ron"))
        .when(eur_change, percent_change("price_eur", "old_eur"))
        .alias("pct"),
    )


def track_prices(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The eleven price-tracking columns of every listing after all its sightings.

    The first sighting sets both extremes to its RON price; each later change
    (RON first, else EUR) counts, moves the percent and the alert, and appends
    the old prices to the history.  One scan, one aggregation per listing.
    """
    steps = price_steps(sightings, chunk_seconds)
    order = F.struct("observed_at", "seq")
    change = F.col("ron_change") | F.col("eur_change")
    when_change = F.when(change, order)
    when_ron = F.when(F.col("ron_change"), order)
    when_eur = F.when(F.col("eur_change"), order)
    history_entry = F.when(
        change,
        F.struct(
            F.col("observed_at").alias("date"),
            F.col("seq"),
            F.nullif(F.col("old_ron"), F.lit(0.0)).alias("ron"),
            F.nullif(F.col("old_eur"), F.lit(0.0)).alias("eur"),
        ),
    )
    agg = steps.groupBy("fingerprint").agg(
        F.count_if(change).cast("int").alias("price_change_count"),
        F.max_by(F.struct("pct", "observed_at", "old_eur"), when_change).alias("_last"),
        F.max_by(F.struct("old_ron", (F.col("price_ron") - F.col("old_ron")).alias("delta")), when_ron).alias(
            "_last_ron"
        ),
        F.max_by(F.col("price_eur") - F.col("old_eur"), when_eur).alias("_eur_delta"),
        F.min_by("price_ron", order).alias("_first_ron"),
        F.max(F.when(F.col("ron_change"), F.col("price_ron"))).alias("_max_new"),
        F.min(F.when(F.col("ron_change"), F.col("price_ron"))).alias("_min_new"),
        F.collect_list(history_entry).alias("_history"),
    )
    return agg.select(
        "fingerprint",
        "price_change_count",
        round2("_last.pct").alias("price_change_percentage"),
        round2("_last_ron.old_ron").alias("previous_price_ron"),
        round2("_last.old_eur").alias("previous_price_eur"),
        round2("_last_ron.delta").alias("price_change_ron"),
        round2("_eur_delta").alias("price_change_eur"),
        round2(F.greatest("_first_ron", "_max_new")).alias("highest_price_ron"),
        round2(F.least("_first_ron", "_min_new")).alias("lowest_price_ron"),
        F.col("_last.observed_at").alias("price_last_changed"),
        F.coalesce(F.col("_last.pct") <= F.lit(-ALERT_THRESHOLD), F.lit(False)).alias("price_drop_alert"),
        F.transform(
            F.array_sort("_history"),
            lambda e: F.struct(e["date"].alias("date"), e["ron"].alias("ron"), e["eur"].alias("eur")),
        ).alias("price_history"),
    )


def price_change_log(sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per sighting where a listing's RON or EUR price takes a new non-null value.

    Each listing's first sighting is never logged.  Deltas exist only when old
    and new are both set; the percent uses the RON delta, else the EUR one.
    """
    rows = with_prior(
        _keyed(sightings, "price_ron", "price_eur", "job_id"),
        ["fingerprint"],
        {"old_ron": Prior("price_ron"), "old_eur": Prior("price_eur")},
        chunk_seconds=chunk_seconds,
        first_flag="_first",
    )

    def moved(new: str, old: str):
        return F.col(new).isNotNull() & (F.col(old).isNull() | (F.col(new) != F.col(old)))

    def delta(new: str, old: str):
        return F.when(is_set(new) & is_set(old), F.col(new) - F.col(old))

    logged = rows.filter(~F.col("_first") & (moved("price_ron", "old_ron") | moved("price_eur", "old_eur")))
    ron_delta = delta("price_ron", "old_ron")
    eur_delta = delta("price_eur", "old_eur")
    return logged.select(
        "seq",
        "fingerprint",
        F.col("old_ron").alias("old_price_ron"),
        F.col("price_ron").alias("new_price_ron"),
        F.col("old_eur").alias("old_price_eur"),
        F.col("price_eur").alias("new_price_eur"),
        round2(ron_delta).alias("price_change_ron"),
        round2(eur_delta).alias("price_change_eur"),
        round2(
            F.coalesce(
                F.try_divide(ron_delta, F.col("old_ron")) * 100.0,
                F.try_divide(eur_delta, F.col("old_eur")) * 100.0,
            )
        ).alias("change_percentage"),
        F.col("observed_at").alias("changed_at"),
        "job_id",
    )


def field_change_log(
    sightings: DataFrame, fields: list[str] | None = None, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Per changing sighting, a map of field to ``{old, new}`` (as text) and the change count.

    Old is the last non-null earlier value; a new null is no change; a null old
    with a non-null new is a change.  First sightings give nothing.
    """
    fields = fields or TRACKED_FIELDS
    rows = with_prior(
        _keyed(sightings, *fields, "job_id"),
        ["fingerprint"],
        {f"_old_{f}": Prior(f) for f in fields},
        chunk_seconds=chunk_seconds,
        first_flag="_first",
    )
    entries = [
        F.when(
            F.col(f).isNotNull() & (F.col(f"_old_{f}").isNull() | (F.col(f) != F.col(f"_old_{f}"))),
            F.struct(
                F.lit(f).alias("key"),
                F.struct(
                    F.col(f"_old_{f}").cast("string").alias("old"),
                    F.col(f).cast("string").alias("new"),
                ).alias("value"),
            ),
        )
        for f in fields
    ]
    changed = rows.filter(~F.col("_first")).select(
        "seq", "fingerprint", "observed_at", "job_id", F.array_compact(F.array(*entries)).alias("_entries")
    )
    return changed.filter(F.size("_entries") > 0).select(
        "seq",
        "fingerprint",
        F.map_from_entries("_entries").alias("changes"),
        F.size("_entries").cast("int").alias("change_count"),
        F.col("observed_at").alias("changed_at"),
        "job_id",
    )


def price_deltas(sightings: DataFrame, threshold: float = ALERT_THRESHOLD, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Change of each sighting's RON price against the previous sighting of its listing.

    Both change and percent are 0 when either price is null or 0; ``notify`` is
    set when the unrounded percent reaches ``-threshold``.
    """
    rows = with_prior(
        _keyed(sightings, "price_ron"),
        ["fingerprint"],
        {"old_price": Prior("price_ron", skip_nulls=False)},
        chunk_seconds=chunk_seconds,
    )
    both = is_set("old_price") & is_set("price_ron")
    pct = percent_change("price_ron", "old_price")
    return rows.select(
        "seq",
        "old_price",
        F.col("price_ron").alias("new_price"),
        F.when(both, round2(F.col("price_ron") - F.col("old_price"))).otherwise(F.lit(0.0)).alias("change"),
        F.when(both, round2(pct)).otherwise(F.lit(0.0)).alias("percent"),
        (both & (pct <= F.lit(-threshold))).alias("notify"),
    )
