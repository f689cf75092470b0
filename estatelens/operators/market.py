"""Market-level statistics over all sightings: price quantiles and distinct listings per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.sequence import drop_copies

# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(sightings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th-percentile RON asking price per city and deal type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial on the map side and exact-enough (rank error
    ``n / accuracy``) without sorting any group.
    """
    rows = drop_copies(sightings.select("seq", "city", "deal_type", "price_ron")).filter(
        (F.col("price_ron") > 0) & F.col("deal_type").isNotNull()
    )
    return (
        rows.groupBy("city", "deal_type")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.percentile_approx("price_ron", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("city", "deal_type", "listings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_listings(sightings: DataFrame) -> DataFrame:
    """Distinct non-null fingerprints per city (null city is a group; a city without any has 0).

    Two-level distinct: (city, fingerprint) pairs are reduced map-side and
    shuffled once by pair, then counted per city.  A listing seen millions of
    times collapses to one pair before the shuffle.  The count is exact, which
    small cities need, and costs one row per (city, listing).
    """
    pairs = sightings.select("city", "fingerprint").distinct()
    return pairs.groupBy("city").agg(F.count("fingerprint").alias("distinct_listings"))
