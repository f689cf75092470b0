"""Only pages that pass the gate and sightings that pass validation may change a listing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from estatelens.operators.reports import decode_price_history
from estatelens.plans import ingest


@pytest.fixture(scope="module")
def tables_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_gated_pages_are_not_accepted(spark, tables_dir):
    rows = ingest.pages_to_sightings(spark, tables_dir).groupBy(F.col("stage").eqNullSafe("gate").alias("gated"), "accepted").count().collect()
    counts = {(r.gated, r.accepted): r["count"] for r in rows}
    assert counts.get((True, True), 0) == 0 and counts[False, True] > 0


def test_refreshed_listings_keep_the_table_constraints(spark, tables_dir):
    listings = ingest.refresh_listings(spark, tables_dir)
    statuses = ["ad_active", "non_active", "rented", "blocked", "pending_viewing"]
    broken = ~F.col("status").isin(statuses) | (F.col("square_meters") <= 0) | (F.abs("latitude") > 90) | F.col("external_url").isNull()
    assert listings.where(broken).count() == 0 and listings.count() > 0


def test_history_prices_must_be_numbers(spark):
    text = '[{"date": "2026-01-01", "ron": true, "eur": "12"}, {"ron": 5, "eur": 2.5}]'
    found = spark.createDataFrame([(text,)], "h string").select(decode_price_history(F.col("h")).alias("h")).first().h
    assert [(e.ron, e.eur) for e in found] == [(None, None), (5.0, 2.5)]
