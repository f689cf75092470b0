"""Jobs that keep what they find: the store holds the result, and a rerun adds no duplicates."""

from __future__ import annotations

import pytest

from estatelens.plans import geo_jobs, listing_reports, price_tracking, run_jobs, sighting_jobs
from estatelens.sources import store


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (price_tracking.price_change_log, "price_changes"),
        (price_tracking.field_change_log, "field_changes"),
        (geo_jobs.merge_geocache, "geocache"),
        (geo_jobs.geocode_listings, "geocoded_keys"),
        (run_jobs.write_run_metrics, "run_metrics"),
        (sighting_jobs.validate_sightings, "validated_sightings"),
        (listing_reports.evolve_listing_schema, "evolved_listings"),
    ],
)
def test_store_holds_one_copy_of_the_result(spark, odd_dir, job, name):
    job(spark, odd_dir)
    result = job(spark, odd_dir)
    kept = spark.read.parquet(store.latest_version(spark, store.state_dir(spark, name, odd_dir)))
    assert kept.count() == result.count() > 0


def test_missing_tracking_columns_get_their_defaults(spark, odd_dir, tmp_path):
    listings = spark.read.parquet(f"{odd_dir}/listing_store.parquet")
    listings.drop("price_history", "price_change_count", "price_drop_alert", "lowest_price_ron").write.parquet(f"{tmp_path}/listing_store.parquet")
    row = listing_reports.evolve_listing_schema(spark, str(tmp_path)).first()
    assert (row["price_history"], row["price_change_count"], row["price_drop_alert"], row["lowest_price_ron"]) == ("[]", 0, False, None)
