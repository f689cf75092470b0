"""The bucketed listing table: a small batch leaves the files of all other buckets as they are."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import listings as lst
from estatelens.plans import ingest
from estatelens.sources import store
from estatelens.sources.buckets import BucketedTable
from estatelens.sources.tables import read_listing_store


def files(folder: str) -> dict[str, tuple[int, float]]:
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: (os.path.getsize(path), os.path.getmtime(path)) for path in found}


def test_one_listing_rewrites_one_bucket(spark, sf_dir, scratch_dir):
    table = BucketedTable(spark, scratch_dir, schemas.LISTING_STORE)
    stored = lst.evolve_schema(read_listing_store(spark, sf_dir))
    base = table.replace(stored)
    before, folders = files(f"{scratch_dir}/data"), table.manifest()
    sightings = ingest.accepted_sightings(spark, sf_dir)
    one = sightings.join(stored.select("fingerprint"), "fingerprint", "left_semi").orderBy("fingerprint").first().fingerprint
    batch = sightings.where(F.col("fingerprint") == one)
    ingest.merge_into(table, base, sightings, batch)
    after = files(f"{scratch_dir}/data")
    changed = {b for b, folder in table.manifest().items() if folders[b] != folder}
    assert {p: after[p] for p in before} == before and len(after) == len(before) + 1 and len(changed) == 1
    got, was = {r.fingerprint: r for r in table.read().collect()}, {r.fingerprint: r for r in stored.collect()}
    assert got.keys() == was.keys() and {f for f in got if got[f] != was[f]} == {one}


def test_empty_table_and_new_keys(spark, scratch_dir):
    table = BucketedTable(spark, scratch_dir, schemas.LISTING_STORE.__class__(schemas.LISTING_STORE.fields[:3]))
    names = table.schema.fieldNames()
    assert table.read().count() == 0 and "fingerprint" in names
    rows = spark.range(50).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in table.schema.fields])
    table.replace(rows.where("id < 20"))
    more = rows.where("id >= 20")
    buckets = table.touched(more)
    table.replace(table.read(buckets).unionByName(more), buckets)
    assert sorted(int(r.fingerprint) for r in table.read().collect()) == list(range(50))


def test_runs_taken_in_one_by_one_equal_one_merge(spark, tmp_path, sf_dir):
    """Two crawl runs in a row, the later one first, and one of them twice."""
    for name in ["captured_pages", "scrape_jobs", "listing_store", "fetch_log"]:
        os.symlink(f"{sf_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    pages = spark.read.parquet(f"{folder}/captured_pages.parquet").where("http_status = 200")
    runs = [r.job_id for r in pages.groupBy("job_id").count().orderBy(F.desc("count"), "job_id").limit(2).collect()]
    for run in [*runs, runs[0]]:
        assert ingest.crawl_run_ingest(spark, folder, run).first().saved > 0
    work = store.state_dir(spark, "crawl_run_ingest", folder)
    seen = spark.read.schema(schemas.SIGHTINGS).parquet(*[store.latest_version(spark, f"{work}/observations/job_id={r}") for r in runs])
    once, _, _ = ingest.refresh(read_listing_store(spark, folder), seen)
    table = BucketedTable(spark, f"{work}/listing_table", schemas.LISTING_STORE)
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, once.select(*table.schema.fieldNames()).collect()))
