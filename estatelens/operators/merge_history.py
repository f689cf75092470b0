"""When each column of a listing last changed, run by run.

Each crawl run is one version of the listing table, numbered by start time; the
stored listing is version 0.  A listing's sightings are first reduced to one row
per version, so the windows below see at most one row per listing and run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numeric import is_set
from estatelens.operators.tracking import TRACKED_FIELDS

# Columns that keep the value of a listing's first row, even a null.
FIRST_FIELDS = ["city", "address"]
PAIR = ["latitude", "longitude"]


def last_changes(listings: DataFrame, sightings: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per fingerprint and run with sightings: ``version`` and ``last_changed``, a map of column to version.

    A column's value after a version is what a merge of all sightings up to that version gives: the latest
    non-null value; the first row's city and address; the first complete pair of coordinates, else the first row's.
    Columns that were null all along are left out of the map.  Sightings of unknown runs are ignored.
    """
    versions = jobs.select("job_id", F.row_number().over(Window.orderBy("started_at", "job_id")).alias("version"))
    fields = [*TRACKED_FIELDS, *FIRST_FIELDS, *PAIR]
    seen = sightings.join(versions, "job_id").select("fingerprint", "job_id", "version", "observed_at", "seq", *fields)
    stored = listings.select(
        "fingerprint",
        F.lit(None).cast("string").alias("job_id"),
        F.lit(0).alias("version"),
        F.lit(None).cast("timestamp").alias("observed_at"),
        F.lit(None).cast("bigint").alias("seq"),
        *fields,
    )
    # Version 0 has no time: nulls sort first in a struct, so the stored row precedes all sightings.
    order = [F.col("observed_at"), F.col("seq")]
    pair = [F.col(c) for c in PAIR]
    complete = is_set("latitude") & is_set("longitude")
    per_version = (
        stored.unionByName(seen)
        .groupBy("fingerprint", "version")
        .agg(
            F.max("job_id").alias("job_id"),
            *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(c) for c in TRACKED_FIELDS],
            F.min(F.struct(*order, *FIRST_FIELDS, *pair)).alias("_first"),
            F.min(F.when(complete, F.struct(*order, *pair))).alias("_pair"),
        )
    )
    by_version = Window.partitionBy("fingerprint").orderBy("version")
    so_far = by_version.rowsBetween(Window.unboundedPreceding, 0)
    first, full = F.min("_first").over(so_far), F.min("_pair").over(so_far)
    values: dict[str, Column] = {
        **{c: F.max(c).over(so_far)["v"] for c in TRACKED_FIELDS},
        **{c: first[c] for c in FIRST_FIELDS},
        **{c: F.when(full.isNotNull(), full[c]).otherwise(first[c]) for c in PAIR},
    }
    merged = per_version.select("fingerprint", "job_id", "version", *[v.alias(c) for c, v in values.items()])
    changed = merged.select(
        "fingerprint",
        "job_id",
        "version",
        *[F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_version)), F.col("version")).alias(c) for c in fields],
    )
    latest = changed.select("fingerprint", "job_id", "version", *[F.max(c).over(so_far).alias(c) for c in fields])
    entries = F.map_from_arrays(F.array(*map(F.lit, fields)), F.array(*fields))
    return latest.where("version > 0").select(
        "fingerprint", "job_id", "version", F.map_filter(entries, lambda _, v: v.isNotNull()).alias("last_changed")
    )
