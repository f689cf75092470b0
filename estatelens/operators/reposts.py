"""The same home advertised again with another price and a shortened text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What an advert and its repost have in common, where both state it.
SAME = ["property_type", "deal_type", "city", "room_count", "square_meters", "floor"]
PRICES = ["price_ron", "price_eur"]
RUN_WORDS = 3
#: A run is a key alone and with the runs that start so many words later. Where adverts draw on few words, every run
#: comes back in more and more of them, but two together hardly do. The larger gaps reach over a word left out.
GAPS = (0, 1, 4, 5)
#: Under how many of its rarest keys a repost is looked up.
PROBES = 8
#: Share of a repost's word runs that the other advert must hold. Leaving out every fifth word keeps half of them.
LEAST_SHARED = 0.35
PRICE_MOVE = 0.15


def with_runs(adverts: DataFrame, words: int = RUN_WORDS) -> DataFrame:
    """``id``, ``facts`` and ``runs`` of adverts: hashes of the runs of ``words`` words in their order, case ignored; short and null texts have none."""
    # In steps of their own, so that a text is split once and not for each of its runs.
    split = F.filter(F.split(F.lower("description"), r"(?U)\s+"), lambda w: w != "")
    found = adverts.select("id", F.struct(*SAME, *PRICES).alias("facts"), split.alias("split"))
    starts = F.when(F.size("split") >= words, F.sequence(F.lit(1), F.size("split") - words + 1)).otherwise(F.array().cast("array<int>"))
    return found.select("id", "facts", F.transform(starts, lambda i: F.xxhash64(F.slice("split", i, words))).alias("runs"))


def lookup_keys(runs: str) -> Column:
    """The distinct keys that a text with these runs is found under (:data:`GAPS`)."""
    pairs = [F.zip_with(runs, F.slice(runs, gap + 1, F.greatest(F.size(runs), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))) for gap in GAPS]
    return F.array_distinct(F.array_compact(F.concat(*pairs)))


def _agree(a: str, b: str, price_move: float) -> Column:
    """Whether nothing that both adverts state rules out that they are for the same home."""
    same = [F.coalesce(F.col(f"{a}.{c}") == F.col(f"{b}.{c}"), F.lit(True)) for c in SAME]
    moved = [F.abs(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) <= price_move * F.col(f"{b}.{c}") for c in PRICES]
    return reduce(Column.__and__, [*same, *(F.coalesce(m, F.lit(True)) for m in moved)])


def match_reposts(reposts: DataFrame, listings: DataFrame, probes: int = PROBES, least_shared: float = LEAST_SHARED, price_move: float = PRICE_MOVE) -> DataFrame:
    """Per repost for which a listing is found: ``repost_id`` and ``listing_id``, the listing that shares most of its text.

    Both tables have ``id``, ``description`` and the columns in ``SAME`` and ``PRICES``. A listing is found through the
    repost's rarest runs of words and pairs of runs, so stock phrases that many adverts use make no candidates unless a
    text has nothing else. Ties go to the smallest id. Adverts of fewer than three words are never matched.
    """
    new, old = with_runs(reposts), with_runs(listings)
    # The planner takes arrays for short and would send these tables whole to every executor, so the joins say to merge.
    held = old.select("id", F.explode_outer(lookup_keys("runs")).alias("key"))
    uses = held.groupBy("key").agg(F.count("*").alias("uses")).hint("merge")
    rarest = (
        new.select("id", F.explode_outer(lookup_keys("runs")).alias("key"))
        .join(uses, "key")
        .groupBy("id")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct("uses", "key"))), 1, probes).alias("rarest"))
        .select(F.col("id").alias("repost_id"), F.explode("rarest.key").alias("key"))
    )
    pairs = rarest.join(held.withColumnRenamed("id", "listing_id").hint("merge"), "key").select("repost_id", "listing_id").distinct()
    distinct_runs = F.array_distinct("runs")
    a = new.select(F.col("id").alias("repost_id"), F.col("facts").alias("a"), distinct_runs.alias("a_runs")).hint("merge")
    b = old.select(F.col("id").alias("listing_id"), F.col("facts").alias("b"), distinct_runs.alias("b_runs")).hint("merge")
    shared = F.size(F.array_intersect("a_runs", "b_runs")) / F.size("a_runs")
    alike = pairs.join(a, "repost_id").join(b, "listing_id").where(_agree("a", "b", price_move)).withColumn("shared", shared)
    best = F.max_by("listing_id", F.struct("shared", -F.col("listing_id")))
    return alike.where(F.col("shared") >= least_shared).groupBy("repost_id").agg(best.alias("listing_id"))
