"""The page parser and selectors on made-up, partly broken pages, and extraction against a direct reading."""

from __future__ import annotations

import gc

from estatelens.functions.html import FieldSpec, Node, compile_selector, extract_page, parse, select
from estatelens.operators import extract as ex

# A made-up listing page with unclosed items, markup inside a script and entities.
PAGE = """<html><head><title>T &amp; co | casalist</title>
<script>var s = "<li>not a feature</li>"; window.dataLayer.push({"listing_price":"1.5","listing_currency":"EUR"});</script>
<script type="application/ld+json">[{"name": "array, not object"}]</script></head>
<body><ul class="features extra"><li> <span class="label">Camere</span><span class="value">3</span>
<li>Balcon <b>mare</b><li>  </ul>
<div class="galerie"><img src="/a.jpg"><img><div class="galerie"><img src="/b.jpg"></div></div>
<div class="contact-agentie"><h3>
  Agentia X \n</h3></div><a href="/oferta/x-1">x</a><a href="https://o.example/oferta/y-2">y</a><a href="/blog">b</a>
<span class="price">1.250,50 lei</span><span class="data-actualizare">Actualizat la 3 martie 2026</span>
"""


def test_unclosed_items_and_script_text():
    root = parse(PAGE)
    items = [n.text() for n in select(root, compile_selector(".features li"))]
    assert [i.strip() for i in items] == ["Camere3", "Balcon mare", ""]
    scripts = select(root, compile_selector("script"))
    assert "<li>not a feature</li>" in scripts[0].text()


def test_nested_gallery_counts_each_image_once():
    spec = {"photos": FieldSpec(("div.galerie img[src]",), "attr:src", first_hit=False)}
    compiled = {k: [compile_selector(s) for s in v.selectors] for k, v in spec.items()}
    assert extract_page(PAGE, "https://e.x/p", spec, compiled)[0]["photos"] == ["/a.jpg", "/b.jpg"]


def test_page_extractions(spark):
    pages = spark.createDataFrame([(1, "https://e.x/oferta/p-9", PAGE)], "seq bigint, url string, html string")
    fields = ex.extract_fields(pages, ["features", "first_features", "photos", "agency", "links", "price_text", "update_text"])
    cleaned = ex.clean_text_fields(fields).first()
    assert cleaned["features"] == "Camere3, Balcon mare" and cleaned["first_feature"] == "camere3"
    media = ex.extract_media_agency(fields).first()
    assert media["photo_count"] == 2 and media["agency"] == "Agentia X"
    links = [r["link"] for r in ex.extract_links(fields).orderBy("position").collect()]
    assert links == ["https://e.x/oferta/x-1", "https://o.example/oferta/y-2"]
    price = ex.parse_prices(fields).first()
    assert (price["amount"], price["currency"]) == (1250.5, "RON")
    assert str(ex.extract_dates(fields).first()["listing_date"]) == "2026-03-03"
    embedded = ex.extract_embedded_price(pages).first()
    assert (embedded["amount"], embedded["currency"], embedded["origin"]) == (1.5, "EUR", "data_layer")
    ld = ex.extract_json_ld(pages).first()
    assert ld["name"] is None and ld["price"] is None


def test_fields_match_direct_reading_on_real_pages(spark, sf_dir):
    from estatelens.sources.tables import read_table

    pages = read_table(spark, sf_dir, "captured_pages")
    spec = {"links": ex.PAGE_FIELDS["links"], "features": ex.PAGE_FIELDS["features"]}
    compiled = {k: [compile_selector(s) for s in v.selectors] for k, v in spec.items()}
    direct = {
        r["seq"]: extract_page(r["html"], r["url"], spec, compiled)[0] for r in pages.select("seq", "url", "html").collect()
    }
    via_spark = {r["seq"]: {"links": list(r["links"]), "features": list(r["features"])}
                 for r in ex.extract_fields(pages, ["links", "features"]).collect()}
    assert via_spark == direct


def test_read_pages_leave_no_elements_in_memory():
    spec = {"items": FieldSpec((".features li",), "text", first_hit=False)}
    compiled = {"items": [compile_selector(".features li")]}
    gc.collect()
    gc.disable()
    try:
        before = sum(isinstance(o, Node) for o in gc.get_objects())
        found, error = extract_page(PAGE, "https://o.example", spec, compiled)
        assert error is None and len(found["items"]) == 3
        assert sum(isinstance(o, Node) for o in gc.get_objects()) == before
    finally:
        gc.enable()
