"""Streams against batch: input split into arrival-ordered files, processed in small batches, stopped and resumed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from estatelens.operators import tracking
from estatelens.plans import stream_jobs
from estatelens.sources.tables import read_sightings, read_table
from estatelens.streaming import jobs
from tests.compare import assert_same

PARTS = 6


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in arrival order, one write per file."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"arrival_{i:03d}")
        df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, inbox):
    """Move written files into the watched folder (one file per arrival)."""
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(inbox, f"{os.path.basename(path)}.parquet"))


@pytest.fixture()
def arrivals(spark, sf_dir, scratch_dir):
    staged = _split(read_sightings(spark, sf_dir), os.path.join(scratch_dir, "staged"), PARTS, "seq")
    return staged, os.path.join(scratch_dir, "inbox"), scratch_dir


def _two_runs(spark, runner, staged, inbox, work):
    _feed(spark, staged[: PARTS // 2], inbox)
    runner(spark, inbox, work, files_per_batch=1)
    _feed(spark, staged[PARTS // 2 :], inbox)
    return runner(spark, inbox, work, files_per_batch=1)


def test_upsert_stream_equals_batch_tracking(spark, sf_dir, arrivals):
    staged, inbox, scratch = arrivals
    streamed = _two_runs(spark, jobs.stream_upsert_listings, staged, inbox, os.path.join(scratch, "upsert"))
    batch = tracking.track_prices(read_sightings(spark, sf_dir))
    a = sorted(tuple(r) for r in streamed.select(*batch.columns).collect())
    b = sorted(tuple(r) for r in batch.collect())
    assert a == b


def test_alert_stream_equals_reference(spark, sf_dir, arrivals):
    staged, inbox, scratch = arrivals
    events = _two_runs(spark, jobs.stream_price_alerts, staged, inbox, os.path.join(scratch, "alerts"))
    assert_same(events, sf_dir, stream_jobs.STREAM_PRICE_ALERTS_SQL)


def test_new_listing_counts_stream_equals_reference(spark, sf_dir, arrivals):
    staged, inbox, scratch = arrivals
    counts = _two_runs(spark, jobs.stream_new_listing_counts, staged, inbox, os.path.join(scratch, "counts"))
    assert_same(counts, sf_dir, stream_jobs.STREAM_NEW_LISTING_COUNTS_SQL)


def test_run_metrics_stream_equals_reference(spark, sf_dir, scratch_dir):
    staged = _split(read_table(spark, sf_dir, "fetch_log"), os.path.join(scratch_dir, "staged"), PARTS, "seq")
    inbox = os.path.join(scratch_dir, "inbox")
    totals = _two_runs(spark, jobs.stream_run_metrics, staged, inbox, os.path.join(scratch_dir, "totals"))
    assert_same(totals, sf_dir, stream_jobs.STREAM_RUN_METRICS_SQL)


def test_alerts_of_one_listing_that_spans_many_tasks(spark, scratch_dir, monkeypatch):
    """One listing's sightings are put in order in small spans; late ones and copies give no alert, in the same batch or later."""
    monkeypatch.setattr(jobs, "ARRIVALS", 2)
    first = [(1, 1, 100.0), (2, 5, 90.0), (3, 3, 10.0), (4, 6, None), (5, 7, 80.0), (5, 7, 80.0), (6, 2, 1.0), (7, 8, 79.0)]
    second = [(7, 8, 79.0), (8, 4, 1.0), (9, 9, 0.0), (10, 10, 50.0), (11, 11, 40.0)]
    inbox, work = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "work")
    for rows in (first, second):
        sightings = spark.createDataFrame(rows, "seq long, minute int, price_ron double")
        at = F.timestamp_seconds(F.col("minute") * 60)
        sightings.select("seq", "price_ron", F.lit("a").alias("fingerprint"), at.alias("observed_at")).coalesce(1).write.mode("append").parquet(inbox)
        events = jobs.stream_price_alerts(spark, inbox, work)
    found = [(e.seq, e.old_price, e.new_price, e.percent) for e in events.orderBy("seq").collect()]
    assert found == [(2, 100.0, 90.0, -10.0), (5, 90.0, 80.0, -11.11), (11, 50.0, 40.0, -20.0)]
