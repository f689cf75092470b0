"""Each page layout read by its own rules. The pages are made up for the tests; on each, another layout's order would read something else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.operators import extract as ex
from estatelens.operators import page_items as items
from estatelens.operators.price_sources import price_source_usage
from estatelens.plans import ingest

LD = '<script type="application/ld+json">{"name": "Din date", "description": "Text din date", "offers": {"price": 700, "priceCurrency": "EUR"}, "address": {"addressLocality": "Brasov"}}</script>'
LAYER = '<script>window.dataLayer.push({"listing_price":"800","listing_currency":"RON"});</script>'
PAGES = {
    "sitemap": f"""<head><title>Fila | portal</title><meta property="og:description" content="Din og">
        <meta name="description" content="Din meta"><meta property="og:locality" content="Arad">{LAYER}</head>
        <body><b class="card-title"> </b><i class="cardTitle">Titlu din clasa</i><p class="description">Text</p><b class="price">900 lei</b></body>""",
    "structured": f"""<head>{LAYER}{LD}</head><body><h1>Antet</h1><p class="description">Text din pagina</p>
        <span class="city">Arad</span><b class="price">900 lei</b></body>""",
    "rendered": f"""<head>{LD}</head><body><h1>Antet</h1><b class="price">900 lei</b><b class="info__price">1.200 €</b>
        <div class="collapsible__content">Text ascuns</div><p class="description">Text</p><a class="location__text">Iasi</a></body>""",
    "classic": f"""<head>{LD}</head><body><h1>Portal</h1><h1 class="titlu">Titlu</h1><b class="price">900 lei</b>
        <div class="pret"><span class="numero">1.300</span> <span class="moneda">€</span></div>
        <div id="b_detalii_text">Detalii</div><span class="localitate">Cluj</span><span class="city">Arad</span></body>""",
}
WANT = {
    "sitemap": ("Titlu din clasa", "Din og", (800.0, "RON", "data_layer"), "Arad"),
    "structured": ("Antet", "Text din pagina", (700.0, "EUR", "json_ld"), "Brasov"),
    "rendered": ("Antet", "Text ascuns", (1200.0, "EUR", "markup"), "Iasi"),
    "classic": ("Titlu", "Detalii", (1300.0, "EUR", "markup"), "Cluj"),
}


def read(spark, pages: dict[str, str]):
    rows = [(i, "https://e.x/oferta/casa-7", html, profile) for i, (profile, html) in enumerate(pages.items())]
    html = F.col("html")
    frame = spark.createDataFrame(rows, "seq bigint, url string, html string, profile string").withColumns(
        {"external_id": F.lit("casa-7"), "ld": ex.json_ld(html), "embedded": ex.embedded_price(html)}
    )
    return ex.extract_fields(frame, items.PAGE_ITEM_FIELDS, keep=["profile", "external_id", "ld", "embedded"])


def test_each_layout_by_its_own_rules(spark):
    columns = [items.page_title(), items.page_description(), items.resolve_price(), items.location_columns()["city"]]
    got = {r[0]: (r[1], r[2], tuple(r[3]), r[4]) for r in read(spark, PAGES).select("profile", *columns).collect()}
    assert got == WANT


def test_pages_without_any_source(spark):
    row = read(spark, {"classic": "<p>x</p>"}).select(items.page_title(), items.page_description(), items.resolve_price()).first()
    assert tuple(row) == ("Property casa-7", None, None)


@pytest.mark.parametrize(("banner", "status"), [("De inchiriat", "ad_active"), ("Închiriat", "rented"), ("Anunț indisponibil", "non_active")])
def test_banner_of_the_sitemap_layout(spark, banner, status):
    fields = read(spark, {"sitemap": f'<h1>Casa</h1><div class="status-anunt">{banner}</div>'})
    got = fields.withColumn("response_status", F.lit(None).cast("string")).select(items.status_columns()["status"]).first()[0]
    assert got == status


def test_amenities_are_whole_words_of_features(spark):
    features = ["Podea laminată", "Fără lift", "Terasă", "balcoane: 2", "Bucătărie utilată", "2 locuri de parcare"]
    html = f'<ul class="features">{"".join(f"<li>{f}" for f in features)}</ul><p class="description">Aproape de un garaj</p>'
    row = items.flag_amenities(read(spark, {"sitemap": html})).first().asDict()
    assert {k for k, v in row.items() if v is True} == {"has_terrace", "has_balcony", "kitchen_equipped"}
    assert (row["balcony_count"], row["parking_spaces"]) == (2, 2)


def test_specification_and_labelled_features(spark):
    table = "<dl><dt>Nr. camere:</dt><dd>3</dd><dt>Etaj:</dt><dd>Parter / 4</dd><dt>Suprafata utila</dt><dd>71,5 mp<dt>Nr. camere:<dd>4</dl>"
    row = items.extract_spec_table(read(spark, {"classic": table})).first()
    assert (row.room_count, row.floor, row.total_floors, row.square_meters) == (4, 0, 4, 71)
    pairs = [("Suprafață utilă", "49.7 m²"), ("Camere", "2 camere"), ("Etaj", "Etaj 3 / 9"), ("An construcție", "1958")]
    html = "".join(f'<li><span class="label">{k}</span><span class="value">{v}</span>' for k, v in pairs)
    row = items.extract_labelled_features(read(spark, {"sitemap": f'<ul class="features">{html}</ul>'})).first()
    assert (row.square_meters, row.room_count, row.floor, row.year_built) == (49, 2, 3, 1958)


def test_every_stopped_page_says_where_and_why(spark):
    filler = "<p>" + "text " * 300 + "</p>"
    bodies = {
        1: (200, f"<h1>Casa</h1><b class='price'>900 lei</b>{filler}"),
        2: (404, f"<h1>Casa</h1><b class='price'>900 lei</b>{filler}"),
        3: (200, "<h1>Scurt</h1>"),
        4: (200, f"<h1>Casa</h1><![stricat[ x ]]><b class='price'>900 lei</b>{filler}"),
        5: (200, f"<h1>Casa</h1><i id='map' data-lat='95' data-lng='24'></i>{filler}"),
        6: (200, f"<h1>{'a' * 300}</h1>{filler}"),
        7: (200, f"<h1>Casa</h1><ul><li>Neinchis{filler}<script>var x = '<b>"),
    }
    rows = [(i, "https://e.x/oferta/casa-7", "https://e.x/oferta/casa-7", code, [], html, "run") for i, (code, html) in bodies.items()]
    pages = spark.createDataFrame(
        rows, "seq bigint, url string, request_url string, http_status int, redirect_urls array<string>, html string, job_id string"
    ).withColumn("fetched_at", F.timestamp_seconds("seq"))
    jobs = spark.createDataFrame([("run", "ro_sitemap")], "job_id string, scraper_name string")
    got = {r.seq: r for r in ingest.sightings_from_pages(pages, jobs).collect()}
    assert {i: (r.stage, r.reason) for i, r in got.items() if i != 4} == {
        1: (None, None), 2: ("gate", "status"), 3: ("gate", "minimal"), 5: ("constraints", "latitude"), 6: ("constraints", "length"), 7: (None, None),
    }
    assert got[4].stage == "parse" and "stricat" in got[4].reason
    assert [got[i].price_ron for i in (1, 2, 4)] == [900.0, None, None] and got[5].latitude == 95.0
    assert {r.fingerprint for r in got.values()} == {"casalist_7"}


def test_price_sources_by_run(spark):
    filler = "<p>" + "text " * 300 + "</p>"
    zero = LD.replace("700", "0")
    cases = [
        ("s", LD + LAYER), ("s", zero + LAYER), ("s", '<b class="price"> </b><b class="Price">9 lei</b>'), ("s", '<b class="price">la cerere</b><b class="cost">9</b>'),
        ("s", '<meta property="og:price:amount" content="12">'), ("c", LD + '<b class="price">9</b>'), ("c", '<div class="pret"><span class="numero">9</span></div>'),
        ("unknown run", LD),
    ]
    rows = [(i, "https://e.x/a", run, 200, html + filler) for i, (run, html) in enumerate(cases)]
    pages = spark.createDataFrame([*rows, (99, "https://e.x/a", "s", 404, LD + filler)], "seq bigint, url string, job_id string, http_status int, html string")
    jobs = spark.createDataFrame([("s", "ro_sitemap"), ("c", "ro_classic")], "job_id string, scraper_name string")
    got = {(r.job_id, r.source): (r.pages, r.share) for r in price_source_usage(pages, jobs).collect()}
    assert got == {
        ("s", "json_ld"): (1, 0.2), ("s", "data_layer"): (1, 0.2), ("s", "markup"): (2, 0.4), ("s", "none"): (1, 0.2),
        ("c", "markup"): (1, 0.5), ("c", "none"): (1, 0.5),
    }
