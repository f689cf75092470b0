"""Merging in batches, the merge history, removals and appraisals, on the tables and on small rows made up for the tests."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import asking_prices, merge_history, removals
from estatelens.plans import ingest, sql_reports
from estatelens.sources.tables import read_listing_store, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_batches_equal_one_merge(spark, sf_dir):
    """The tables hold late sightings, so a merge that goes by arrival would differ."""
    once, _, _ = ingest.refresh(read_listing_store(spark, sf_dir), ingest.accepted_sightings(spark, sf_dir))
    in_batches, at_once = _rows(ingest.upsert_listings(spark, sf_dir, batches=3)), _rows(once)
    assert len(in_batches) == len(at_once)
    assert [(a, b) for a, b in zip(in_batches, at_once) if a != b] == []


def test_merge_history_follows_the_merge(spark, sf_dir):
    """After its last run, a listing's columns last changed where merging run by run last changes them."""
    store, seen = read_listing_store(spark, sf_dir), ingest.accepted_sightings(spark, sf_dir)
    jobs = read_table(spark, sf_dir, "scrape_jobs")
    got = {(r.fingerprint, r.version): r.last_changed for r in merge_history.last_changes(store, seen, jobs).collect()}
    ranks = {r.job_id: i for i, r in enumerate(jobs.orderBy("started_at", "job_id").collect(), 1)}
    latest = merge_history.TRACKED_FIELDS
    fields = [*latest, *merge_history.FIRST_FIELDS, *merge_history.PAIR]
    by_listing = {}
    for r in store.select("fingerprint", *fields).collect():
        by_listing.setdefault(r.fingerprint, []).append((0, (0, None, 0), r))
    for r in seen.dropDuplicates(["seq"]).select("fingerprint", "job_id", "observed_at", "seq", *fields).collect():
        if r.job_id in ranks:
            by_listing.setdefault(r.fingerprint, []).append((ranks[r.job_id], (1, r.observed_at, r.seq), r))
    expected = {}
    for fingerprint, rows in by_listing.items():
        if len(rows) > 200:
            continue
        before, changed = dict.fromkeys(fields), {}
        for version in sorted({v for v, _, _ in rows}):
            known = [r for v, _, r in sorted((x for x in rows if x[0] <= version), key=lambda x: x[1])]
            now = {c: next((r[c] for r in reversed(known) if r[c] is not None), None) for c in latest}
            now |= {c: known[0][c] for c in merge_history.FIRST_FIELDS}
            pair = next((r for r in known if r.latitude and r.longitude), known[0])
            now |= {c: pair[c] for c in merge_history.PAIR}
            changed |= {c: version for c in fields if now[c] != before[c]}
            before = now
            if version:
                expected[fingerprint, version] = dict(changed)
    assert expected and all(got[k] == v for k, v in expected.items())


def test_listing_that_came_back_is_not_removed(spark):
    page = "<html><title>Apartament</title>" + "text " * 3000
    visits = [("a", 200, 1), ("a", 404, 2), ("a", 410, 3), ("b", 404, 1), ("b", 200, 2), ("c", 404, 1), ("c", 503, 2), ("d", 500, 1)]
    pages = spark.createDataFrame(
        [(f"http://x/{u}?p=1", f"http://x/{u}?p=1", s, [], page, t) for u, s, t in visits],
        "url string, request_url string, http_status int, redirect_urls array<string>, html string, seq long",
    ).withColumn("fetched_at", F.timestamp_seconds("seq"))
    store = spark.createDataFrame(
        [(i, u, f"http://x/{u}", "rented" if u == "e" else "ad_active") for i, u in enumerate("abcde")],
        "id long, fingerprint string, external_url string, status string",
    )
    removed = removals.removed_listings(store, removals.page_verdicts(pages))
    assert {r.fingerprint: r.gone_pages for r in removed.collect()} == {"a": 2, "c": 1}
    marked = {r.fingerprint: r.status for r in removals.with_removals(store, removed).collect()}
    assert marked == {"a": "non_active", "b": "ad_active", "c": "non_active", "d": "ad_active", "e": "rented"}


def test_estimates_beat_the_median_and_ignore_the_own_price(spark, sf_dir):
    store = read_listing_store(spark, sf_dir)
    got = {r.id: r for r in asking_prices.appraise_listings(store).collect()}
    deals = {r.id: r.deal_type for r in store.select("id", "deal_type").collect()}
    medians = {d: median(r.price for r in got.values() if deals[r.id] == d) for d in set(deals[i] for i in got)}
    off = median(abs(r.price - r.estimate) / r.price for r in got.values())
    assert all(r.estimate > 0 for r in got.values())
    assert off <= 0.8 * median(abs(r.price - medians[deals[r.id]]) / r.price for r in got.values())
    one = next(iter(got))
    dearer = store.withColumn("price_ron", F.when(F.col("id") == one, 9e6).otherwise(F.col("price_ron")))
    again = {r.id: r.estimate for r in asking_prices.appraise_listings(dearer).where(F.col("id") == one).collect()}
    assert abs(again[one] / got[one].estimate - 1) < 1e-6
    assert asking_prices.appraise_listings(spark.createDataFrame([], schemas.LISTING_STORE)).count() == 0


def test_few_listings_still_get_estimates(spark, sf_dir):
    store = read_listing_store(spark, sf_dir).where("price_ron > 0").orderBy("id")
    for count in [1, 2, 3]:
        rows = asking_prices.appraise_listings(store.limit(count)).collect()
        assert len(rows) == count and all(r.estimate > 0 for r in rows)


def test_sql_reports_can_be_called(spark, sf_dir):
    sheet = sql_reports.publish_sql_reports(spark, sf_dir).collect()
    assert len(sheet) == spark.table("recent_price_drops").count() > 0
    one = max(sheet, key=lambda r: r.earlier_prices)
    assert spark.sql("SELECT * FROM get_detailed_price_history(:f)", {"f": one.fingerprint}).count() == one.earlier_prices
    assert spark.sql("SELECT * FROM get_price_trend(:f)", {"f": one.fingerprint}).first().trend == one.trend
    assert spark.sql("SELECT * FROM get_price_trend(NULL)").count() == 0
