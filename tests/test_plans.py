"""Plan shape: filters reach the scan, Python runs only where it must, no window without a partition key."""

from __future__ import annotations

from estatelens.plans import listing_reports, page_jobs, price_tracking, run_jobs, sighting_jobs


def plan_text(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_pushes_filters_and_prunes_columns(spark, sf_dir):
    text = plan_text(listing_reports.price_decreases(spark, sf_dir))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "EqualTo(status,ad_active)" in pushed and "LessThan(price_change_percentage,0.0)" in pushed
    assert "GreaterThan(price_last_changed" in pushed
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "description" not in schema and "price_history" not in schema
    assert "TakeOrderedAndProject" in text and "Exchange" not in text


def test_no_python_outside_page_parsing(spark, sf_dir):
    for df in [
        price_tracking.track_prices(spark, sf_dir),
        sighting_jobs.validate_sightings(spark, sf_dir),
        run_jobs.run_summary(spark, sf_dir),
        listing_reports.price_profiles(spark, sf_dir),
        page_jobs.extract_json_ld(spark, sf_dir),
    ]:
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text and "MapInArrow" not in text


def test_windows_are_partitioned(spark, sf_dir):
    for df in [price_tracking.track_prices(spark, sf_dir), run_jobs.recent_latencies(spark, sf_dir)]:
        text = plan_text(df)
        assert "SinglePartition" not in text


def test_page_parsing_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(page_jobs.extract_links(spark, sf_dir))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "html" in schema and "redirect_urls" not in schema and "fetched_at" not in schema
