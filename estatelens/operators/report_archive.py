"""Past price-drop reports, rebuilt from what was known at their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numeric import round2
from estatelens.operators.reports import ACTIVE
from estatelens.operators.sequence import CHUNK_SECONDS
from estatelens.operators.topk import top_k_per_group
from estatelens.operators.tracking import price_steps


def weekly_price_drops(sightings: DataFrame, days: int = 30, k: int = 100, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The ``k`` steepest price drops of active listings as each Monday's report would have shown them.

    A report knows the sightings before its date (00:00 UTC) and takes drops of the last ``days`` days. All reports come
    from one pass: a listing's sightings are summed up per week, and what a week leaves known holds for the
    reports up to the listing's next sighting or until its last price change is too old.
    """
    order = F.struct("observed_at", "seq")
    changed = F.col("ron_change") | F.col("eur_change")
    report = F.date_add(F.to_date(F.date_trunc("week", "observed_at")), 7)
    weeks = (
        price_steps(sightings, chunk_seconds, "status")
        .groupBy("fingerprint", report.alias("report"))
        .agg(
            F.max_by(F.struct(round2("pct").alias("pct"), "observed_at"), F.when(changed, order)).alias("change"),
            F.max_by("price_ron", F.when(F.col("price_ron").isNotNull(), order)).alias("price"),
            F.max_by(F.coalesce(F.nullif("status", F.lit("")), F.lit(ACTIVE)), order).alias("status"),
        )
    )
    by_listing = Window.partitionBy("fingerprint").orderBy("report")
    last_report = sightings.agg(F.date_add(F.to_date(F.date_trunc("week", F.max("observed_at"))), 7)).scalar()
    known = weeks.select(
        "fingerprint",
        "report",
        "status",
        F.last("change", ignorenulls=True).over(by_listing).alias("change"),
        F.last("price", ignorenulls=True).over(by_listing).alias("current_price"),
        F.lead("report").over(by_listing).alias("next_report"),
    ).where((F.col("status") == ACTIVE) & (F.col("change.pct") < 0))
    until = F.least(F.date_sub("next_report", 7), last_report, F.date_add(F.to_date("change.observed_at"), days))
    held = known.withColumn("until", until).where("until >= report")
    rows = held.select(
        F.explode(F.expr("sequence(report, until, interval 7 days)")).alias("report_date"),
        "fingerprint",
        "current_price",
        F.col("change.pct").alias("price_change_percentage"),
        F.col("change.observed_at").alias("price_last_changed"),
    ).where(F.col("price_last_changed") > F.date_sub("report_date", days).cast("timestamp"))
    steepest = [F.asc("price_change_percentage"), F.asc("fingerprint")]
    top = top_k_per_group(rows, ["report_date"], steepest, k, "fingerprint", rank_col="position")
    return top.select("report_date", "position", "fingerprint", "current_price", "price_change_percentage", "price_last_changed")
