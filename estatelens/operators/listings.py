"""The listing table: schema evolution and merging sightings into current listings.

``upsert_listings`` folds sightings into the stored rows under per-column
rules.  The stored row acts as the earliest observation of its key.  Every rule
is a per-key aggregate (``max_by``/``min_by`` on the sighting order), so Spark
combines partial results map-side and a heavily re-sighted listing is reduced
before the shuffle.

A merged row no longer says when each of its values was seen, so a late
sighting can't be placed by looking at it.  ``merge_batch`` therefore merges the
listings that a batch touches again from their own sightings.  Any split into
batches gives the same table as one merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions.numeric import round2
from estatelens.operators import tracking
from estatelens.operators.sequence import CHUNK_SECONDS
from estatelens.operators.validate import with_defaults

# The eleven tracking columns and the value a listing gets when the column is missing.
TRACKING_DEFAULTS = {
    "price_history": "[]",
    "previous_price_ron": None,
    "previous_price_eur": None,
    "price_change_ron": None,
    "price_change_eur": None,
    "price_change_percentage": None,
    "highest_price_ron": None,
    "lowest_price_ron": None,
    "price_last_changed": None,
    "price_change_count": 0,
    "price_drop_alert": False,
}

# Columns kept from the first sighting only (even when null).
FIRST_ONLY = [
    "external_source", "external_id", "external_url", "country", "state", "county", "city", "neighborhood",
    "address", "zip_code", "cadastral_number",
]
# Columns set on insert with a default and then updated like the mutable ones.
BOOLEANS = [
    "has_balcony", "has_terrace", "has_garden", "has_garage", "has_basement", "has_attic",
    "has_air_conditioning", "has_elevator", "kitchen_equipped",
]
CORE_COLUMNS = [f.name for f in schemas.SIGHTINGS.fields if f.name not in ("job_id", "observed_at", "seq", "photo_count", "agency")]
MUTABLE = [
    c for c in CORE_COLUMNS if c not in FIRST_ONLY and c not in ("fingerprint", "latitude", "longitude")
]


def evolve_schema(listings: DataFrame) -> DataFrame:
    """Add whichever tracking columns are missing, with their defaults; present ones are untouched."""
    missing = {
        c: F.lit(v).cast(schemas.LISTING_STORE[c].dataType)
        for c, v in TRACKING_DEFAULTS.items()
        if c not in listings.columns
    }
    evolved = listings.withColumns(missing)
    types = {f.name: f.dataType for f in schemas.LISTING_STORE.fields}
    return evolved.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in evolved.columns])


def upsert_listings(
    listings: DataFrame, sightings: DataFrame, chunk_seconds: int = CHUNK_SECONDS, only: DataFrame | None = None
) -> DataFrame:
    """The listing table after merging ``sightings`` (validated and defaulted) into ``listings``.

    * mutable columns: the last non-null value wins (0, false and '' do overwrite);
    * identity and location text, cadastral number, ``created_at``: first sighting only;
    * coordinates: the first pair, replaced once by the first later pair with both set
      while a stored value is missing;
    * on insert: currency defaults to RON, flags to false, state to county;
    * ``updated_at`` and ``job_id``: the latest sighting (``updated_at`` stays null until a second);
    * price tracking continues from the stored state (:func:`tracking.track_prices`).

    With ``only``, a table of distinct fingerprints, the result holds just those listings.
    """
    listings = evolve_schema(listings)
    obs = with_defaults(sightings.filter(F.col("fingerprint").isNotNull()))
    # The stored row is the earliest observation of its key.
    stored = listings.select(
        *CORE_COLUMNS,
        "job_id",
        F.col("created_at").alias("observed_at"),
        F.lit(-1).cast("bigint").alias("seq"),
        F.lit(True).alias("_stored"),
        "id",
        "owner_id",
        "created_at",
        "updated_at",
    )
    fresh = obs.select(
        *CORE_COLUMNS,
        "job_id",
        "observed_at",
        "seq",
        F.lit(False).alias("_stored"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("int").alias("owner_id"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    # Copies of a sighting come whole with the same seq, so every rule below
    # gives the same result with or without them; no separate de-duplication
    # shuffle is needed.
    rows = stored.unionByName(fresh)
    # Stored rows sort first: give them the smallest order key.
    order = F.struct((1 - F.col("_stored").cast("int")).alias("s"), "observed_at", "seq")
    both_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    aggs = [
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in MUTABLE],
        *[F.min_by(F.col(c), order).alias(c) for c in FIRST_ONLY],
        F.min_by(F.struct("latitude", "longitude"), order).alias("_first_pair"),
        F.min_by(F.struct("latitude", "longitude"), F.when(both_coords, order)).alias("_full_pair"),
        F.max_by(F.struct("observed_at", "job_id"), order).alias("_latest"),
        F.max(F.when(~F.col("_stored"), F.lit(1))).alias("_fresh"),
        F.min(F.when(~F.col("_stored"), F.col("seq"))).alias("_lo_seq"),
        F.max(F.when(~F.col("_stored"), F.col("seq"))).alias("_hi_seq"),
        F.max(F.when(~F.col("_stored"), F.col("seq").isNull().cast("int"))).alias("_null_seq"),
        F.max("id").alias("id"),
        F.max("owner_id").alias("owner_id"),
        F.coalesce(F.max("created_at"), F.min("observed_at")).alias("created_at"),
        F.max("updated_at").alias("_stored_updated"),
        F.max(F.col("_stored").cast("int")).alias("_was_stored"),
    ]
    merged = rows.groupBy("fingerprint").agg(*aggs)
    if only is not None:
        # Chosen after the merge, when a listing is one row: a join before it would bring all
        # sightings of a listing, whole rows, into one task. Spark moves it up front for a small ``only``.
        merged = merged.join(only, "fingerprint", "left_semi")
        listings, obs = (df.join(only, "fingerprint", "left_semi") for df in (listings, obs))
    first_pair_full = F.col("_first_pair.latitude").isNotNull() & F.col("_first_pair.longitude").isNotNull()
    pair = F.when(first_pair_full, F.col("_first_pair")).otherwise(F.coalesce(F.col("_full_pair"), F.col("_first_pair")))
    was_stored = F.col("_was_stored") == 1
    has_fresh = F.col("_fresh").isNotNull()
    # Two or more distinct new sightings (a null seq counts as one of them).
    several_fresh = (F.col("_lo_seq") < F.col("_hi_seq")) | (
        (F.col("_null_seq") == 1) & F.col("_hi_seq").isNotNull()
    )
    updated_at = (
        F.when(was_stored & has_fresh, F.greatest("_stored_updated", "_latest.observed_at"))
        .when(was_stored, F.col("_stored_updated"))
        .when(several_fresh, F.col("_latest.observed_at"))
    )
    base = merged.select(
        "fingerprint",
        *MUTABLE,
        *FIRST_ONLY,
        pair["latitude"].alias("latitude"),
        pair["longitude"].alias("longitude"),
        "id",
        "owner_id",
        "created_at",
        updated_at.alias("updated_at"),
        F.col("_latest.job_id").alias("job_id"),
    ).withColumns(
        {
            "currency": F.coalesce("currency", F.lit("RON")),
            "state": F.coalesce("state", "county"),
            **{b: F.coalesce(b, F.lit(False)) for b in BOOLEANS},
        }
    )
    prices = _continue_tracking(listings, obs, chunk_seconds)
    joined = base.join(prices, "fingerprint", "left")
    out_cols = []
    for f in schemas.LISTING_STORE.fields:
        if f.name in TRACKING_DEFAULTS:
            out_cols.append(F.col(f"_new_{f.name}").cast(f.dataType).alias(f.name))
        else:
            out_cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return joined.select(*out_cols)


def merge_batch(merged: DataFrame, listings: DataFrame, sightings: DataFrame, batch: DataFrame) -> DataFrame:
    """``merged`` after a further ``batch`` of sightings.

    ``listings`` is the table as it was before any sighting, ``sightings`` all sightings so far, the batch
    included.  Only fingerprints in the batch are merged again; all other rows are taken over as they are.
    """
    touched = batch.select("fingerprint").distinct()
    again = upsert_listings(listings, sightings, only=touched)
    return merged.join(touched, "fingerprint", "left_anti").select(*again.columns).unionByName(again)


SEED_TIME = "1970-01-01 00:00:00"


def _continue_tracking(listings: DataFrame, obs: DataFrame, chunk_seconds: int) -> DataFrame:
    """Tracking columns after the new sightings, continuing each stored listing's state.

    The stored current prices seed the comparison as the earliest row; counts
    add, extremes widen, the history appends, and the latest change (if any)
    replaces the change columns.
    """
    # The seed sorts before every sighting: the export predates the sightings it is merged with.
    seed = listings.select(
        "fingerprint",
        F.lit(SEED_TIME).cast("timestamp").alias("observed_at"),
        F.lit(-1).cast("bigint").alias("seq"),
        "price_ron",
        "price_eur",
        "job_id",
    )
    steps = tracking.track_prices(
        seed.unionByName(obs.select("fingerprint", "observed_at", "seq", "price_ron", "price_eur", "job_id")),
        chunk_seconds,
    )
    stored = listings.select(
        "fingerprint", *[F.col(c).alias(f"_s_{c}") for c in TRACKING_DEFAULTS], F.lit(True).alias("_known")
    )
    j = steps.join(stored, "fingerprint", "left")
    changed = F.col("price_change_count") > 0
    known = F.coalesce(F.col("_known"), F.lit(False))
    stored_history = F.coalesce(
        F.from_json(F.col("_s_price_history"), "array<struct<date:string,ron:double,eur:double>>"),
        F.array().cast("array<struct<date:string,ron:double,eur:double>>"),
    )
    new_history = F.transform(
        F.col("price_history"),
        lambda e: F.struct(
            F.date_format(e["date"], "yyyy-MM-dd'T'HH:mm:ssxxx").alias("date"), e["ron"].alias("ron"), e["eur"].alias("eur")
        ),
    )
    history = F.to_json(F.when(known, F.concat(stored_history, new_history)).otherwise(new_history))

    def pick(column: str) -> Column:
        return F.when(changed | ~known, F.col(column)).otherwise(F.col(f"_s_{column}"))

    def pick_or_stored(column: str) -> Column:
        """A change in one currency leaves what is stored for the other."""
        return F.coalesce(pick(column), F.col(f"_s_{column}"))

    return j.select(
        "fingerprint",
        history.alias("_new_price_history"),
        pick_or_stored("previous_price_ron").alias("_new_previous_price_ron"),
        pick_or_stored("previous_price_eur").alias("_new_previous_price_eur"),
        pick_or_stored("price_change_ron").alias("_new_price_change_ron"),
        pick_or_stored("price_change_eur").alias("_new_price_change_eur"),
        pick("price_change_percentage").alias("_new_price_change_percentage"),
        round2(F.greatest(F.col("_s_highest_price_ron"), F.col("highest_price_ron"))).alias("_new_highest_price_ron"),
        round2(F.least(F.col("_s_lowest_price_ron"), F.col("lowest_price_ron"))).alias("_new_lowest_price_ron"),
        pick("price_last_changed").alias("_new_price_last_changed"),
        (F.coalesce(F.col("_s_price_change_count"), F.lit(0)) + F.col("price_change_count")).alias(
            "_new_price_change_count"
        ),
        pick("price_drop_alert").alias("_new_price_drop_alert"),
    )
