"""Pipeline stages and their reject channel, the ingest funnel, record export and snapshot versions."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators.pipeline import Stage, run_pipeline, stage_counts
from estatelens.plans import ingest, listing_reports
from estatelens.sources import store
from estatelens.sources.export import export_records, write_records
from estatelens.sources.tables import read_listing_store, write_listing_snapshot


def test_stages_change_and_stop_rows(spark):
    df = spark.createDataFrame([(i, None if i % 7 == 0 else i * 1.5) for i in range(100)], "id int, price double")
    stages = [
        Stage("priced", F.when(F.col("price").isNull(), "no_price")),
        Stage("cheap", F.when(F.col("price") > 60, "dear"), lambda d: d.withColumn("price", F.col("price") * 2)),
        Stage("even", F.when(F.col("id") % 2 == 1, "odd")),
    ]
    rows = run_pipeline(df, stages).collect()
    want = {i: "no_price" if i % 7 == 0 else "dear" if i * 3.0 > 60 else "odd" if i % 2 else None for i in range(100)}
    assert {r.id: r.reason for r in rows} == want
    assert all(r.price == r.id * 3.0 for r in rows if r.reason != "no_price")


def test_funnel_and_stage_counts_agree(spark, odd_dir):
    traced = ingest.pages_to_sightings(spark, odd_dir)
    got = {r["job_id"]: r.asDict() for r in ingest.ingest_funnel(spark, odd_dir).collect()}
    counts = {(r.job_id, r.stage): r.rows for r in stage_counts(traced, "job_id").collect()}
    names = {"gated": "gate", "unreadable": "parse", "missing_required": "required", "constraint_failures": "constraints", "accepted": None}
    assert set(got) == {job for job, _ in counts}
    for job, row in got.items():
        assert {k: row[k] for k in names} == {k: counts.get((job, stage), 0) for k, stage in names.items()}
        assert row["pages"] == row["accepted"] + row["quarantined"]


def test_accepted_pages_are_stored_and_stopped_ones_quarantined(spark, odd_dir):
    traced = ingest.pages_to_sightings(spark, odd_dir)
    work = store.state_dir(spark, "pages_to_sightings", odd_dir)
    seen = spark.read.schema(schemas.SIGHTINGS).parquet(store.latest_version(spark, f"{work}/observations/all"))
    held = spark.read.parquet(store.latest_version(spark, f"{work}/quarantine/all"))
    assert seen.count() == traced.where("accepted").count() > 0
    assert held.count() == traced.where("not accepted").count() == held.where("stage is not null and reason is not null").count() > 0


def test_export_round_trips_and_keeps_nulls(spark, odd_dir, scratch_dir):
    listings = read_listing_store(spark, odd_dir)
    exported = export_records(listings)
    assert exported.columns == listings.columns
    types = dict(exported.dtypes)
    assert types["id"] == "bigint" or types["id"] == "int"
    assert types["created_at"] == "timestamp" and types["price_ron"] == "string"
    original = {r["id"]: r for r in listings.collect()}
    for r in exported.collect():
        o = original[r["id"]]
        if o["price_ron"] is None:
            assert r["price_ron"] is None
        else:
            assert float(r["price_ron"]) == o["price_ron"]
        assert (r["title"] is None) == (o["title"] is None)
    path = os.path.join(scratch_dir, "export")
    write_records(listings, path)
    lines = [json.loads(line) for f in sorted(os.listdir(path)) if f.endswith(".json")
             for line in open(os.path.join(path, f))]
    assert len(lines) == listings.count()
    assert all(v != "None" for row in lines for v in row.values())


def test_snapshot_versions_advance(spark, odd_dir, scratch_dir):
    table = os.path.join(scratch_dir, "listings")
    listings = read_listing_store(spark, odd_dir)
    first = write_listing_snapshot(listings, table)
    second = write_listing_snapshot(listings.limit(3), table)
    assert first.endswith("v=0") and second.endswith("v=1")
    latest = store.latest_version(spark, table)
    assert latest == second
    assert spark.read.schema(schemas.LISTING_STORE).parquet(latest).count() == 3


def test_export_listings_job(spark, odd_dir):
    df = listing_reports.export_listings(spark, odd_dir)
    assert df.count() == read_listing_store(spark, odd_dir).count()
