"""Asking prices compared like for like: a weekly index, and an estimate for each stored listing."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numeric import ron_equivalent
from estatelens.functions.text import strip_unicode

LISTING = ["external_source", "external_id"]
MARKET = ["city", "deal_type"]


def _filled(text: str) -> Column:
    return F.nullif(strip_unicode(F.col(text)), F.lit("")).isNotNull()


def asking_price_index(sightings: DataFrame) -> DataFrame:
    """Per city, deal type and week: listings on offer, their mean price change since the week before, and the index.

    A listing's price holds until it is seen at another one, so a week without a new price adds nothing to the
    change. Only weeks in which a listing has a price are kept as rows; the weeks between are filled per market.
    RON prices count; a listing without any is followed by its EUR prices.
    """
    order = F.struct("observed_at", "seq")
    last = lambda value, holds: F.max_by(value, F.when(holds, order))
    week = F.date_trunc("week", "observed_at").cast("date")
    known = sightings.where(F.col("external_source").isNotNull() & F.col("external_id").isNotNull())
    weekly = known.groupBy(*LISTING, week.alias("week_start")).agg(
        last(F.col("price_ron"), F.col("price_ron") > 0).alias("ron"),
        last(F.col("price_eur"), F.col("price_eur") > 0).alias("eur"),
        last(F.lower(strip_unicode(F.col("city"))), _filled("city")).alias("city"),
        last(F.col("deal_type"), _filled("deal_type")).alias("deal_type"),
    )
    # One row per listing and week from here on.
    by_week = Window.partitionBy(*LISTING).orderBy("week_start")
    whole = by_week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    priced = weekly.select(
        *LISTING,
        "week_start",
        *[F.last(c, ignorenulls=True).over(whole).alias(c) for c in MARKET],
        F.when(F.max("ron").over(whole).isNotNull(), F.col("ron")).otherwise(F.col("eur")).alias("price"),
    ).where("price is not null")
    before = F.lag("price").over(by_week)
    moves = priced.select(
        *MARKET,
        "week_start",
        before.isNull().cast("bigint").alias("new"),
        F.coalesce(F.ln(F.col("price") / before), F.lit(0.0)).alias("move"),
    )
    sums = moves.groupBy(*MARKET, "week_start").agg(F.sum("new").alias("new"), F.sum("move").alias("move"))
    last_week = sightings.agg(F.max(week)).scalar()
    all_weeks = sums.groupBy(*MARKET).agg(F.min("week_start").alias("first_week")).select(
        *MARKET,
        F.explode(F.sequence("first_week", last_week, F.expr("interval 7 days"))).alias("week_start"),
        F.lit(0).cast("bigint").alias("new"),
        F.lit(0.0).alias("move"),
    )
    filled = sums.unionByName(all_weeks).groupBy(*MARKET, "week_start").agg(F.sum("new").alias("new"), F.sum("move").alias("move"))
    so_far = Window.partitionBy(*MARKET).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    counted = filled.withColumn("listings", F.sum("new").over(so_far))
    log_change = F.coalesce(F.try_divide(F.col("move"), F.col("listings") - F.col("new")), F.lit(0.0))
    return counted.withColumn("_log", log_change).select(
        *MARKET,
        "week_start",
        "listings",
        F.exp("_log").alias("change"),
        (100 * F.exp(F.sum("_log").over(so_far))).alias("index_value"),
    )


# What a listing's price is estimated from. Categories are hashed, so new and missing ones need no special case.
CATEGORIES = ["deal_type", "property_type", "city", "deal_city", "furnished", "construction_type"]
AMOUNTS = ["log_area", "no_area", "room_count", "bathrooms", "year_built"]
HASHED_FEATURES = 1024
FOLDS = 5
# The estimate, in RON, for listings that have no others to learn from.
UNKNOWN_PRICE = 2000.0


def appraise_listings(listings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each priced listing with the price expected of its attributes and how far, in percent, its own price is from that.

    A linear model of the log price is fitted ``folds`` times, each time without one part of the listings, and then
    estimates that part. So no listing's price has a say in its own estimate. Where there are no other listings to
    learn from, the estimate is :data:`UNKNOWN_PRICE`.
    """
    area = F.col("square_meters") > 0
    rows = listings.withColumn("price", ron_equivalent()).where("price > 0").select(
        "id",
        "fingerprint",
        "price",
        F.ln("price").alias("_label"),
        F.pmod(F.crc32(F.col("id").cast("string")), F.lit(folds)).alias("_fold"),
        *[F.coalesce(F.lower(c), F.lit("")).alias(c) for c in CATEGORIES if c != "deal_city"],
        F.lower(F.concat_ws("|", "deal_type", "city")).alias("deal_city"),
        F.when(area, F.ln("square_meters")).otherwise(0.0).alias("log_area"),
        (~F.coalesce(area, F.lit(False))).cast("double").alias("no_area"),
        F.least(F.coalesce("room_count", F.lit(0)), F.lit(20)).cast("double").alias("room_count"),
        F.least(F.coalesce("bathrooms", F.lit(0)), F.lit(10)).cast("double").alias("bathrooms"),
        (F.when(F.col("year_built").between(1800, 2100), F.col("year_built") - 1980).otherwise(0) / 100).alias("year_built"),
    )
    hashed = FeatureHasher(inputCols=[*CATEGORIES, *AMOUNTS], outputCol="_features", numFeatures=HASHED_FEATURES).transform(rows)
    hashed = hashed.select("id", "fingerprint", "price", "_label", "_fold", "_features")
    model = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_log", regParam=0.001, solver="normal")
    parts = []
    for fold in range(folds):
        part, others = hashed.where(F.col("_fold") == fold), hashed.where(F.col("_fold") != fold)
        parts.append(part.withColumn("_log", F.ln(F.lit(UNKNOWN_PRICE))) if others.isEmpty() else model.fit(others).transform(part))
    estimated = reduce(DataFrame.unionByName, parts)
    return estimated.withColumn("estimate", F.exp("_log")).select(
        "id", "fingerprint", "price", "estimate", (100 * (F.col("price") - F.col("estimate")) / F.col("estimate")).alias("deviation_pct")
    )
