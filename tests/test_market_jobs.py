"""Time on the market, archived reports, rental yields and reposts, on small rows made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from estatelens.operators import rental_yields, report_archive, reposts, time_on_market

START = datetime(2026, 6, 1)
SEEN = "external_source string, external_id string, observed_at timestamp, seq long, city string, deal_type string, status string"
PRICED = "fingerprint string, observed_at timestamp, seq long, price_ron double, price_eur double, job_id string, status string"
HOME = "id long, deal_type string, property_type string, status string, square_meters int, price_ron double, price_eur double, city string, latitude double, longitude double"
ADVERT = "id long, description string, property_type string, deal_type string, city string, room_count int, square_meters int, floor int, price_ron double, price_eur double"


def _sightings(spark, listings):
    """Rows from ``{external_id: [(day, status), ...]}``."""
    rows = [("p", i, START + timedelta(days=d), 100 * n + d, " Iasi ", "rent", s) for n, (i, seen) in enumerate(listings.items()) for d, s in seen]
    return spark.createDataFrame(rows, SEEN)


def test_time_on_market_counts_listings_still_on_offer(spark):
    seen = _sightings(
        spark,
        {
            "let": [(0, "ad_active"), (3, "rented"), (5, "non_active")],
            "back again": [(0, "ad_active"), (1, "non_active"), (4, "pending_viewing"), (6, "rented")],
            "still there": [(0, "non_active"), (1, "ad_active"), (5, "ad_active"), (9, "blocked")],
            "never on offer": [(0, "rented"), (1, None)],
        },
    )
    rows = time_on_market.time_on_market(seen.unionByName(seen)).orderBy("days").collect()
    assert [tuple(r) for r in rows] == [("iasi", "rent", 3, 3, 1, pytest.approx(2 / 3)), ("iasi", "rent", 6, 1, 1, 0.0)]
    assert time_on_market.time_on_market(seen.limit(0)).count() == 0


def test_past_reports_know_nothing_of_later_sightings(spark):
    """A drop shows for four Mondays, unless the listing is gone or dearer by then."""
    rows = [("a", 0, 100.0, None), ("a", 1, 80.0, ""), ("b", 0, 100.0, None), ("b", 2, 50.0, None), ("b", 8, None, "rented"), ("c", 0, 10.0, None), ("c", 1, 9.0, None), ("c", 15, 11.0, None), ("z", 60, 1.0, None)]
    seen = spark.createDataFrame([(f, START + timedelta(days=d), n, p, None, "j", s) for n, (f, d, p, s) in enumerate(rows)], PRICED)
    got = [(r.report_date, r.position, r.fingerprint, r.price_change_percentage) for r in report_archive.weekly_price_drops(seen).orderBy("report_date", "position").collect()]
    first, second, third, fourth = (date(2026, 6, 8) + timedelta(days=7 * n) for n in range(4))
    assert got == [(first, 1, "b", -50.0), (first, 2, "a", -20.0), (first, 3, "c", -10.0), (second, 1, "a", -20.0), (second, 2, "c", -10.0), (third, 1, "a", -20.0), (fourth, 1, "a", -20.0)]


def test_rental_yields_search_across_the_date_line_and_fall_back_to_the_town(spark):
    def home(i, deal, price, lat, lon, city=None, kind="house", eur=None):
        return (i, deal, kind, "ad_active", 100, price, eur, city, lat, lon)

    homes = [
        home(1, "buy", 120_000.0, 0.0, 179.995),
        home(2, "rent", 1_000.0, 0.0, -179.995),
        home(3, "rent", None, 0.0, 179.99, eur=400.0),
        home(4, "rent", 9_000.0, 0.1, 179.995),
        home(5, "buy", 120_000.0, 95.0, 0.0, " Iasi"),
        home(6, "rent", 500.0, None, None, "IASI"),
        home(7, "buy", 120_000.0, 0.0, 179.995, kind=None),
        home(8, "buy", 120_000.0, 50.0, 20.0, " "),
        home(9, "rent", 500.0, None, None, " "),
    ]
    got = {r.id: (r.basis, r.comparables, r.rent_per_m2, r.yield_pct) for r in rental_yields.estimate_rental_yields(spark.createDataFrame(homes, HOME)).collect()}
    assert got == {1: ("nearby", 2, 15.0, 15.0), 5: ("city", 1, 5.0, 5.0), 7: (None, 0, None, None), 8: (None, 0, None, None)}


def test_reposts_are_found_by_text_unless_a_stated_fact_differs(spark):
    words = [f"word{n}" for n in range(30)]
    text, stock = " ".join(words), " ".join(["stock phrase of the agency"] * 3)
    shortened = " ".join(w for n, w in enumerate(words) if n % 5 != 4).upper()
    facts = ("flat", "buy", "Iasi", 2, 60, 3, 100.0)
    listings = [(1, f"{stock} {text}", *facts, None), (2, f"{stock} {text}", "flat", "rent", "Iasi", 2, 60, 3, 100.0, None), (3, stock, *facts, None), (4, None, *facts, None)]
    new = [(10, shortened, "flat", "buy", None, 2, 60, None, 109.0, 21.0), (11, shortened, "flat", "buy", "Iasi", 3, 60, 3, 100.0, None), (12, None, *facts, None), (13, "too short", *facts, None)]
    found = reposts.match_reposts(spark.createDataFrame(new, ADVERT), spark.createDataFrame(listings, ADVERT))
    assert [tuple(r) for r in found.collect()] == [(10, 1)]


def test_runs_of_words_are_never_sent_whole_to_every_executor(spark):
    """Many runs come from each text, more than the planner reckons with."""
    columns = [F.lit("unu doi trei patru cinci sase sapte opt").alias("description"), *(F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in ADVERT.split(", ")[2:]))]
    adverts = spark.range(9).select("id", *columns)
    plan = reposts.match_reposts(adverts, adverts)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
