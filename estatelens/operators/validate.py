"""Validation of sightings: required fields, defaults, table constraints, age and price filters.

All checks are column expressions evaluated in one narrow stage; a null value
passes its check, as a SQL CHECK constraint does.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.time import as_of_text

# Required fields in the order they are checked, with the reason each gives.
REQUIRED = [
    ("external_source", "missing_external_source"),
    ("external_url", "missing_external_url"),
    ("fingerprint", "missing_fingerprint"),
]

# Defaults for a null or empty value.
DEFAULTS = {
    "property_type": "apartment",
    "deal_type": "rent",
    "status": "ad_active",
    "country": "Romania",
}

DEAL_TYPES = ["rent", "buy"]
STATUSES = ["ad_active", "non_active", "rented", "blocked", "pending_viewing"]

# Maximum text lengths of the listing table; other text columns (but the
# description) allow 100 characters.
TEXT_LIMITS = {
    "fingerprint": 64,
    "title": 255,
    "address": 255,
    "external_url": 1000,
    "zip_code": 10,
    "currency": 10,
    "comfort_level": 50,
    "partitioning": 50,
    "orientation": 50,
    "energy_certificate": 50,
    "furnished": 50,
}
DEFAULT_TEXT_LIMIT = 100
UNLIMITED_TEXT = {"description"}


def reject_reason() -> Column:
    expr = None
    for column, reason in REQUIRED:
        cond = F.col(column).isNull()
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def validate_required(sightings: DataFrame) -> DataFrame:
    """Name the first missing required field of each sighting; empty strings pass."""
    return sightings.select("seq", reject_reason().alias("reject_reason")).withColumn(
        "accepted", F.col("reject_reason").isNull()
    )


def with_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    defaults = defaults or DEFAULTS
    return df.withColumns(
        {c: F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(v)) for c, v in defaults.items()}
    )


def apply_defaults(sightings: DataFrame) -> DataFrame:
    """Default type, deal, status and country when null or empty; other values are kept."""
    return with_defaults(sightings).select("seq", *DEFAULTS.keys())


def constraint_checks() -> list[tuple[str, Column]]:
    """(name, failing condition) pairs of the table constraints, in report order."""
    return [
        ("price_ron", F.col("price_ron") < 0),
        ("square_meters", F.col("square_meters") <= 0),
        ("latitude", ~F.col("latitude").between(-90, 90)),
        ("longitude", ~F.col("longitude").between(-180, 180)),
        ("deal_type", ~F.col("deal_type").isin(DEAL_TYPES)),
        ("status", ~F.col("status").isin(STATUSES)),
    ]


def length_check(df: DataFrame) -> Column:
    text_cols = [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in UNLIMITED_TEXT
    ]
    conds = [F.length(c) > F.lit(TEXT_LIMITS.get(c, DEFAULT_TEXT_LIMIT)) for c in text_cols]
    return F.coalesce(*[F.when(c, F.lit(True)) for c in conds], F.lit(False))


def violations(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def check_constraints(sightings: DataFrame) -> DataFrame:
    """The constraints each sighting breaks, in a fixed order; empty when none."""
    return sightings.select("seq", violations(constraint_checks()).alias("violations"))


def broken_constraints(sightings: DataFrame) -> Column:
    """The names of the constraints and length limits that each sighting breaks, in a fixed order."""
    return violations(constraint_checks() + [("length", length_check(sightings))])


def validate_sightings(sightings: DataFrame) -> DataFrame:
    """Required fields, then defaults, then constraints and text lengths on every sighting.

    Keeps every input column (with defaults applied) and adds ``reject_reason``,
    ``violations`` and ``accepted``.
    """
    checked = with_defaults(sightings.withColumn("reject_reason", reject_reason()))
    checked = checked.withColumn("violations", broken_constraints(sightings))
    return checked.withColumn(
        "accepted", F.col("reject_reason").isNull() & (F.size("violations") == 0)
    )


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted sightings (input columns only) and quarantined rows with their reasons."""
    accepted = validated.filter(F.col("accepted")).drop("reject_reason", "violations", "accepted")
    quarantined = validated.filter(~F.col("accepted")).drop("accepted")
    return accepted, quarantined


def filter_age_price(
    sightings: DataFrame,
    as_of: str | datetime,
    max_age_days: int = 90,
    min_price: float | None = 0,
    max_price: float | None = None,
) -> DataFrame:
    """Drop sightings listed before ``as_of`` minus the age limit or priced outside the range.

    Bounds are inclusive; a missing date or price passes.
    """
    day = F.to_date(F.lit(as_of_text(as_of)))
    too_old = F.col("listing_date") < F.date_sub(day, max_age_days)
    out_of_range = F.lit(False)
    if min_price is not None:
        out_of_range = out_of_range | (F.col("price_ron") < F.lit(min_price))
    if max_price is not None:
        out_of_range = out_of_range | (F.col("price_ron") > F.lit(max_price))
    drop = F.coalesce(too_old, F.lit(False)) | F.coalesce(out_of_range, F.lit(False))
    return sightings.filter(~drop)
