"""Structured Streaming jobs over arriving sightings and request logs.

Every job reads its input with an explicit schema, keeps its progress in a
checkpoint under the cluster's checkpoint folder and writes idempotently, so a
stopped job resumes without losing or repeating a batch.  ``trigger`` defaults
to ``availableNow`` (drain what has arrived, then stop); pass a processing-time
trigger to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from estatelens import schemas
from estatelens.functions.numeric import is_set, percent_change, round2
from estatelens.operators import tracking
from estatelens.operators.sequence import Prior, with_prior
from estatelens.sources import store
from estatelens.sources.buckets import BucketedTable
from estatelens.session import use_utc

ALERT_EVENTS = StructType(
    [
        StructField("seq", LongType()),
        StructField("fingerprint", StringType()),
        StructField("old_price", DoubleType()),
        StructField("new_price", DoubleType()),
        StructField("percent", DoubleType()),
        StructField("observed_at", TimestampType()),
    ]
)
ALERT_STATE = StructType(
    [
        StructField("fingerprint", StringType()),
        StructField("observed_at", TimestampType()),
        StructField("seq", LongType()),
        StructField("price_ron", DoubleType()),
        StructField("batch_id", LongType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema (no inference).

    ``path`` is a folder that receives files, or one file: then its folder is
    watched for files of that name only.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not store.is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, trigger: dict | None) -> None:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()


# --- price-drop alerts: the last sighting and price of each listing ---------------

#: Sightings whose ``seq`` lie in one span of this length are put in order together.
ARRIVALS = 1 << 16


def _alert_state(spark: SparkSession, work_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{work_dir}/last_seen", ALERT_STATE)


def _accepted(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The ``rows`` that are, in order of arrival, no older than any sighting of their listing before them."""
    place, span = F.struct("observed_at", "seq"), ["fingerprint", "_span"]
    rows = rows.withColumn("_span", F.floor(F.col("seq") / ARRIVALS)).repartition(*span).dropDuplicates([*span, "seq"])
    newest = rows.groupBy(*span).agg(F.max(place).alias("_newest"))
    # What is known from earlier batches comes before every span.
    known = state.select("fingerprint", F.lit(None).cast("long").alias("_span"), place.alias("_newest"))
    earlier = Window.partitionBy("fingerprint").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = known.unionByName(newest).select(*span, F.max("_newest").over(earlier).alias("_carried"))
    before = Window.partitionBy(*span).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ordered = rows.withColumn("_within", F.max(place).over(before)).join(carried, span)
    return ordered.where(F.coalesce(place >= F.greatest("_within", "_carried"), F.lit(True))).select(*rows.columns[:-1])


def _alert_batch(spark: SparkSession, work_dir: str, threshold: float):
    table = _alert_state(spark, work_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        price = F.nanvl("price_ron", F.lit(None).cast("double")).alias("price_ron")
        rows = batch.filter(F.col("fingerprint").isNotNull()).select("fingerprint", "observed_at", "seq", price)
        buckets = table.touched(rows)
        state = table.read(buckets)
        # The state is published last: a replayed batch that is in it has written its events.
        if not buckets or not state.where(F.col("batch_id") == batch_id).isEmpty():
            return
        state = state.drop("batch_id")
        seen = state.withColumn("_new", F.lit(False)).unionByName(_accepted(rows, state).withColumn("_new", F.lit(True)))
        steps = with_prior(seen, ["fingerprint"], {"old_price": Prior("price_ron")}, dedupe=False).where("_new")
        events = steps.withColumn("percent", percent_change("price_ron", "old_price")).where(
            is_set("old_price") & is_set("price_ron") & (F.col("percent") <= -threshold)
        )
        events = events.withColumnRenamed("price_ron", "new_price").select(*ALERT_EVENTS.fieldNames())
        store.write_batch(events, f"{work_dir}/alerts", batch_id)
        place = F.struct("observed_at", "seq")
        last = seen.groupBy("fingerprint").agg(
            F.max(place).alias("last"), F.max_by("price_ron", F.when(F.col("price_ron").isNotNull(), place)).alias("price_ron")
        )
        table.replace(last.select("fingerprint", "last.*", "price_ron", F.lit(batch_id).cast("long").alias("batch_id")), buckets)

    return write


def stream_price_alerts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
    threshold: float = tracking.ALERT_THRESHOLD,
) -> DataFrame:
    """An event for each accepted sighting whose RON price falls by ``threshold`` percent or more; returns all events so far.

    The state of a listing is its last accepted sighting's (observed_at, seq) and its last non-null price. Sightings older
    than the state are ignored.
    """
    stream = read_stream(spark, source, schemas.SIGHTINGS, files_per_batch)
    writer = stream.writeStream.foreachBatch(_alert_batch(spark, work_dir, threshold)).option(
        "checkpointLocation", f"{work_dir}/alerts_checkpoint"
    )
    _run(writer, trigger)
    logged = StructType([*ALERT_EVENTS.fields, StructField("batch_id", LongType())])
    return store.read_batches(spark, f"{work_dir}/alerts", logged).drop("batch_id").withColumn("percent", round2("percent"))


# --- first sightings per day and per seven days -----------------------------------

FIRST_SEEN = StructType(
    [
        StructField("fingerprint", StringType()),
        StructField("first_seen", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)


def _first_seen_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        mins = batch.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(
            F.min("observed_at").alias("first_seen")
        )
        store.write_batch(mins, log_dir, batch_id)

    return write


def new_listing_counts(first_seen: DataFrame) -> DataFrame:
    """Listings whose first sighting falls in each UTC day and each 7-day window starting at a midnight."""
    firsts = first_seen.groupBy("fingerprint").agg(F.min("first_seen").alias("first_seen"))
    day = F.date_trunc("day", F.col("first_seen"))
    daily = firsts.groupBy(day.alias("window_start")).agg(F.count(F.lit(1)).alias("new_listings"))
    weekly = (
        firsts.select(
            F.explode(F.sequence(F.date_sub(F.to_date("first_seen"), 6), F.to_date("first_seen"))).alias("start")
        )
        .groupBy(F.col("start").cast("timestamp").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("new_listings"))
    )
    return daily.select("window_start", F.lit(1).alias("window_days"), "new_listings").unionByName(
        weekly.select("window_start", F.lit(7).alias("window_days"), "new_listings")
    )


def stream_new_listing_counts(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Fold arriving sightings into per-batch first-sighting minima, then count new listings.

    No row is dropped as late: a late first sighting lowers its listing's
    minimum whenever it arrives, and the counts are recomputed from the minima.
    """
    log_dir = f"{work_dir}/first_seen"
    stream = read_stream(spark, source, schemas.SIGHTINGS, files_per_batch).select("fingerprint", "observed_at")
    writer = stream.writeStream.foreachBatch(_first_seen_batch(log_dir)).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    _run(writer, trigger)
    return new_listing_counts(store.read_batches(spark, log_dir, FIRST_SEEN))


# --- running request totals per run -------------------------------------------------

RUN_TOTALS = StructType(
    [
        StructField("job_id", StringType()),
        StructField("requests", LongType()),
        StructField("responses", LongType()),
        StructField("errors", LongType()),
        StructField("latency_total_s", DoubleType()),
        StructField("batch_id", LongType()),
    ]
)


def _totals_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, log_dir, batch_id)

    return write


def stream_run_metrics(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running totals per run: a streaming aggregation in update mode, each batch's updates logged.

    The state holds one row per run; the current totals of a run are its row
    from the latest batch that updated it.
    """
    log_dir = f"{work_dir}/totals"
    stream = read_stream(spark, source, schemas.FETCH_LOG, files_per_batch)
    responded = F.col("http_status").isNotNull()
    totals = stream.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(responded).alias("responses"),
        F.count_if(~responded).alias("errors"),
        F.coalesce(F.sum("latency_s"), F.lit(0.0)).alias("latency_total_s"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_totals_batch(log_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    _run(writer, trigger)
    logged = store.read_batches(spark, log_dir, RUN_TOTALS)
    latest = logged.groupBy("job_id").agg(F.max_by(F.struct(*RUN_TOTALS.fieldNames()[1:5]), "batch_id").alias("t"))
    return latest.select(
        "job_id",
        "t.requests",
        "t.responses",
        "t.errors",
        "t.latency_total_s",
        F.coalesce(
            F.try_divide(F.col("t.latency_total_s") * 1000.0, F.col("t.responses")), F.lit(0.0)
        ).alias("avg_latency_ms"),
    )


# --- listing upkeep ------------------------------------------------------------------


def _tracked_table(spark: SparkSession, work_dir: str) -> BucketedTable:
    tracked = tracking.track_prices(spark.createDataFrame([], schemas.SIGHTINGS)).schema
    return BucketedTable(spark, f"{work_dir}/listings", tracked)


def _upsert_batch(spark: SparkSession, work_dir: str):
    observations = f"{work_dir}/observations"
    table = _tracked_table(spark, work_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        # 1. Append the batch to the observation log (idempotent by batch id), in the buckets of the listing table.
        known = batch.filter(F.col("fingerprint").isNotNull())
        store.write_batch(known.withColumn("bucket", table.bucket()), observations, batch_id, "bucket")
        logged = store.read_batches(spark, observations, _OBS_SCHEMA)
        touched = known.select("fingerprint").distinct()
        buckets = table.touched(touched)
        if not buckets:
            return
        # 2. Track the touched listings again over all their sightings (late rows fall into place by observed_at, seq).
        #    Only their buckets are read.  A replayed batch gives the same rows again.
        seen = logged.filter(F.col("bucket").isin(buckets)).join(touched, "fingerprint", "left_semi").drop("batch_id", "bucket")
        others = table.read(buckets).join(touched, "fingerprint", "left_anti")
        # 3. Publish the new content of these buckets.
        table.replace(others.unionByName(tracking.track_prices(seen)), buckets)

    return write


_OBS_SCHEMA = StructType([*schemas.SIGHTINGS.fields, StructField("batch_id", LongType()), StructField("bucket", IntegerType())])


def stream_upsert_listings(
    spark: SparkSession, source: str, work_dir: str, trigger: dict | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the price-tracking snapshot current as sightings arrive; returns its newest content."""
    stream = read_stream(spark, source, schemas.SIGHTINGS, files_per_batch)
    writer = stream.writeStream.foreachBatch(_upsert_batch(spark, work_dir)).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    _run(writer, trigger)
    return _tracked_table(spark, work_dir).read()
