"""Hand-worked cases for the column rules: lenient casts, prices, types, URLs, dates, validation, status."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from estatelens.operators import extract as ex
from estatelens.operators import page_items, reports, validate
from estatelens.operators.runs import price_bands


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_price_text_modes(spark):
    texts = ["450 €", "85.000 EUR", "1.250,50 lei", "la cerere", "85 000 €"]
    df = one_column(spark, texts)
    for mode, want in {
        "digits": [450, 85000, 125050, None, 85000],
        "decimal": [450, 85, None, None, 85000],
        "locale": [450, 85000, 1250.5, None, 85000],
    }.items():
        got = [r[0] for r in df.select(ex.parse_price_text(F.col("v"), mode)).collect()]
        assert got == want, mode
    currencies = [r[0] for r in df.select(ex.price_currency(F.col("v"), ex.parse_price_text(F.col("v")))).collect()]
    assert currencies == ["EUR", "EUR", "RON", None, "EUR"]


def test_url_rules(spark):
    url = "https://example.org/oferta/apartament-de-inchiriat-cluj-napoca-1234"
    df = spark.createDataFrame([(1, url)], "seq bigint, url string")
    row = ex.extract_url_attributes(df, source="demo").first()
    assert (row["city"], row["deal_type"], row["fingerprint"]) == ("Cluj", "rent", "demo_1234")
    stop = spark.createDataFrame([(2, "https://e.x/oferta/apartament-de-inchiriat-mobilat-iasi-99")], "seq bigint, url string")
    assert ex.extract_url_attributes(stop).first()["city"] is None


def test_numeric_and_named_dates(spark):
    df = one_column(spark, ["5.9.2024", "31.02.2024", "x"])
    assert [r[0] for r in df.select(ex.parse_numeric_date(F.col("v"))).collect()] == [date(2024, 9, 5), None, None]
    named = spark.createDataFrame(
        [(1, ["Actualizat la 15 Septembrie 2024"]), (2, ["Actualizat la 31 iunie 2026"]), (3, ["25 Sept. 2026"]), (4, [])],
        "seq bigint, update_text array<string>",
    )
    got = {r["seq"]: r for r in ex.extract_dates(named).collect()}
    assert got[1]["listing_date"] == date(2024, 9, 15) and got[1]["month_name"] == "septembrie"
    assert got[2]["listing_date"] is None and got[2]["day"] == 31
    assert got[3]["day"] is None and got[4]["listing_date"] is None


def test_validation_cases(spark):
    rows = [
        (1, "s", "u", "", 44.0, None, None, 10),
        (2, "s", "u", None, 95.0, None, None, 10),
        (3, "s", "u", "f", None, None, None, 0),
        (4, "s", "u", "f", None, None, 0.0, 10),
    ]
    df = spark.createDataFrame(
        rows, "seq bigint, external_source string, external_url string, fingerprint string, latitude double, "
        "longitude double, price_ron double, square_meters int",
    ).withColumns({"deal_type": F.lit("rent"), "status": F.lit("ad_active")})
    required = {r["seq"]: r["reject_reason"] for r in validate.validate_required(df).collect()}
    assert required == {1: None, 2: "missing_fingerprint", 3: None, 4: None}
    violations = {r["seq"]: r["violations"] for r in validate.check_constraints(df).collect()}
    assert violations == {1: [], 2: ["latitude"], 3: ["square_meters"], 4: []}


@pytest.mark.parametrize(
    ("body", "status"),
    [
        ('<h1>Apartament</h1><span class="badge status">Închiriat</span>', "rented"),
        ('<h1>Apartament</h1><span class="badge">De închiriat</span>', "ad_active"),
        ('<h1>Apartament</h1><div class="alert alert-warning">Anunțul nu mai este disponibil</div>', "non_active"),
        ('<h1>Apartament</h1><div class="alert">Anunț șters de proprietar</div>', "non_active"),
        ('<h1>Apartament</h1><div class="badge">This flat is already rented</div>', "rented"),
        ("<h1>Apartament</h1><p>Proprietarul a vândut mașina; locul de parcare nu mai este ocupat.</p>", "ad_active"),
        ('<meta property="og:title" content="Apartament"><p>Două camere</p>', "ad_active"),
        ("<p>Două camere</p>", "non_active"),
    ],
)
def test_status_from_page_text(spark, body, status):
    # Pages made up for the test.
    page = [(1, "https://e.x/oferta/a-12345", body, "classic", "a-12345", None)]
    pages = spark.createDataFrame(page, "seq bigint, url string, html string, profile string, external_id string, response_status string")
    parsed = ex.extract_fields(pages, page_items.STATUS_FIELDS, keep=["profile", "external_id", "response_status"])
    assert page_items.classify_status(parsed).first()["status"] == status


def test_only_the_first_feature_list_counts(spark):
    html = '<ul class="features"><li> Balcon </li><li></li><li>Lift</li></ul><ul class="features"><li>Similar</li></ul>'
    pages = spark.createDataFrame([(1, "https://e.x/a", html)], "seq bigint, url string, html string")
    row = ex.clean_text_fields(ex.extract_fields(pages, ["first_features"])).first()
    assert (row["features"], row["first_feature"]) == ("Balcon, Lift", "balcon")


@pytest.mark.parametrize(
    ("price", "want"),
    [("450", 450.0), ('"450.5"', 450.5), ('"450d"', None), ("true", None), ("null", None), ('"1e3"', 1000.0), ("[1]", None)],
)
def test_json_ld_price_is_a_number_or_numeric_text(spark, price, want):
    html = '<script type="application/ld+json">{"offers": {"price": %s}}</script>' % price
    pages = spark.createDataFrame([(1, html)], "seq bigint, html string")
    assert ex.extract_json_ld(pages).first()["price"] == want


def test_history_positions_count_every_element(spark):
    text = '["x", {"date": "d1", "ron": 5, "eur": "7"}, null, {"date": "d2", "ron": true}]'
    rows = reports.explode_price_history(spark.createDataFrame([("f", text), ("g", "no json"), ("h", None)], "fingerprint string, price_history string"))
    assert [tuple(r) for r in rows.collect()] == [("f", 1, "d1", 5.0, None), ("f", 3, "d2", None, None)]


def test_price_band_edges(spark):
    df = spark.createDataFrame(
        [(i, "j", p) for i, p in enumerate([0.0, 999.99, 1000.0, 5000.0, None, -5.0])],
        "seq bigint, job_id string, price_ron double",
    )
    got = {r["band"]: r["listings"] for r in price_bands(df).collect()}
    assert got == {"0-1000": 1, "1000-2000": 1, "2000-3000": 0, "3000-5000": 0, "5000+": 1}
