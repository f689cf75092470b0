"""Extraction from captured listing pages.

``extract_fields`` is the only step that runs Python on executors: one
``mapInArrow`` pass parses each page once and returns, per field, the selected
texts as ``array<string>``.  Only ``seq``, ``url`` and ``html`` cross into
Python, and the HTML is dropped right after, before any shuffle.  A page with a
``profile`` is read by the selectors of its layout.  Everything else (JSON-LD through variants, price carriers in scripts, dates, prices, URL
rules) is native Spark expressions over those arrays or over the raw HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from estatelens.functions.html import FieldSpec, compile_selector, extract_page
from estatelens.functions.text import last_path_segment, strip_unicode
from estatelens.operators.layouts import DEFAULT_LAYOUT, LAYOUTS
from estatelens.operators.normalize import numeric_suffix_key

#: Pages turned into Python text, read and handed back at once, so that a task's memory doesn't grow with its pages.
PAGES_AT_ONCE = 64

# Selections the page jobs use; each job asks only for the fields it needs.
PAGE_FIELDS: dict[str, FieldSpec] = {
    "features": FieldSpec((".features li",), "text", first_hit=False),
    "first_features": FieldSpec((".features li",), "text", first_hit=False, inside_first=True),
    "price_text": FieldSpec((".price",), "text", first_hit=False, limit=1),
    "update_text": FieldSpec(("span.data-actualizare",), "text", first_hit=False, limit=1),
    "links": FieldSpec(("a[href]",), "attr:href", first_hit=False, resolve=True, contains="/oferta/"),
    "photos": FieldSpec(("div.galerie img[src]",), "attr:src", first_hit=False),
    "agency": FieldSpec(("div.contact-agentie h3",), "text", first_hit=False, limit=1),
    "markup_price": FieldSpec((".price",), "text", limit=1),
    "price_unit": FieldSpec(("div.pret span.moneda",), "text", limit=1),
    "meta_price": FieldSpec(("meta[property=og:price:amount]", "meta[property=product:price:amount]"), "attr:content", limit=1),
    "title": FieldSpec(("h1", ".titlu-anunt", "[class*=title]"), "text", limit=1),
    "og_title": FieldSpec(("meta[property=og:title]",), "attr:content", limit=1),
    "twitter_title": FieldSpec(("meta[name=twitter:title]",), "attr:content", limit=1),
    "title_tag": FieldSpec(("title",), "text", limit=1),
    "og_description": FieldSpec(("meta[property=og:description]",), "attr:content", limit=1),
    "meta_description": FieldSpec(("meta[name=description]",), "attr:content", limit=1),
    "description": FieldSpec(("div.description p", "[class*=description]"), "text", first_hit=True),
    "og_price_currency": FieldSpec(("meta[property=og:price:currency]",), "attr:content", limit=1),
    "breadcrumb": FieldSpec(("nav.breadcrumb a",), "text", first_hit=False),
    "address": FieldSpec(("span.address", ".location .address", "span.adresa", "div.localizare"), "text", limit=1),
    "meta_address": FieldSpec(("meta[property=og:street-address]",), "attr:content", limit=1),
    "meta_city": FieldSpec(("meta[property=og:locality]", "meta[name=geo.placename]"), "attr:content", limit=1),
    "city_text": FieldSpec(("span.city",), "text", limit=1),
    "county_text": FieldSpec(("span.county", "span.judet"), "text", limit=1),
    "neighborhood_text": FieldSpec(("span.neighborhood", "span.zona", "span.cartier"), "text", limit=1),
    "zip_text": FieldSpec(("span.zip", "span.postal-code", "span.cod-postal"), "text", limit=1),
    "map_lat": FieldSpec(("#map[data-lat]", "[data-lat]"), "attr:data-lat", limit=1),
    "map_lng": FieldSpec(("#map[data-lng]", "[data-lng]"), "attr:data-lng", limit=1),
    "feature_labels": FieldSpec((".features li .label",), "text", first_hit=False),
    "feature_values": FieldSpec((".features li .value",), "text", first_hit=False),
    "spec_terms": FieldSpec(("dl dt",), "text", first_hit=False),
    "spec_values": FieldSpec(("dl dd",), "text", first_hit=False),
    "dates_text": FieldSpec(("div.dates",), "text", limit=1),
    "status_banner": FieldSpec(("div.status-anunt", "div.banner"), "text", limit=1),
    "notices": FieldSpec(("[class*=status]", "[class*=badge]", "[class*=alert]", "[class*=banner]"), "text", first_hit=False),
    "removed_marker": FieldSpec((".anunt-inactiv", ".listing-removed", ".anunt-expirat"), "text", limit=1),
    "rented_marker": FieldSpec((".anunt-inchiriat", ".listing-rented", ".badge-inchiriat"), "text", limit=1),
}


def extract_fields(
    pages: DataFrame,
    fields: list[str] | None = None,
    specs: dict[str, FieldSpec] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Parse each page once and return ``seq``, the ``keep`` columns, one text array per field and ``parse_error``.

    Columns derived natively from the raw HTML should be computed before this
    step and listed in ``keep``, so the HTML itself is dropped here.
    ``parse_error`` says why a page could not be read to its end, and is null for all others; such a page has no values.
    """
    specs = specs or PAGE_FIELDS
    fields = fields or list(specs)
    keep = [c for c in (keep or []) if c not in ("seq",)]
    by_layout = "profile" in pages.columns
    layouts = {name: layout.fields for name, layout in LAYOUTS.items()} if by_layout else {DEFAULT_LAYOUT: {}}
    chosen = {name: {f: own.get(f, specs[f]) for f in fields} for name, own in layouts.items()}
    kept_fields = [pages.schema[c] for c in keep]
    schema = StructType(
        [StructField("seq", LongType())]
        + kept_fields
        + [StructField(f, ArrayType(StringType())) for f in fields]
        + [StructField("parse_error", StringType())]
    )

    def run(batches):
        import pyarrow as pa

        compiled = {
            name: {f: [compile_selector(s) for s in spec.selectors] for f, spec in own.items()} for name, own in chosen.items()
        }
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            htmls = batch.column("html").to_pylist()
            urls = batch.column("url").to_pylist()
            profiles = batch.column("profile").to_pylist() if by_layout else [DEFAULT_LAYOUT] * len(urls)
            out: dict[str, list] = {f: [] for f in fields}
            errors = []
            for html, url, profile in zip(htmls, urls, profiles):
                name = profile if profile in chosen else DEFAULT_LAYOUT
                found, error = extract_page(html, url, chosen[name], compiled[name])
                errors.append(error)
                for f in fields:
                    out[f].append(found[f])
            arrays = [batch.column("seq")] + [batch.column(c) for c in keep]
            arrays += [pa.array(out[f], type=pa.list_(pa.string())) for f in fields] + [pa.array(errors, type=pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["seq", *keep, *fields, "parse_error"])

    needed = ["url", "html"] + ["profile"] * by_layout
    inputs = ["seq", *needed, *[c for c in keep if c not in needed]]
    return pages.select(*inputs).mapInArrow(run, schema)


def first_text(arr: Column) -> Column:
    return F.get(arr, 0)


# --- JSON-LD -----------------------------------------------------------------

_JSON_LD = r"(?is)<script[^>]*\btype\s*=\s*[\"']?application/ld\+json[\"']?[^>]*>(.*?)</script"


def json_ld_text(html: Column) -> Column:
    """Body of the first JSON-LD script block, or null."""
    return F.when(html.rlike(_JSON_LD), F.regexp_extract(html, _JSON_LD, 1))


def number_at(doc: Column, path: str) -> Column:
    """The number at a path of a JSON value, also if written as text; null for anything else, such as ``true`` or ``450d``."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    text = F.try_variant_get(doc, path, "string")
    written_out = (kind == "STRING") & text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | written_out, F.trim(text).try_cast("double"))


def json_ld(html: Column) -> Column:
    """``struct(name, description, price, currency, street, locality, country)`` of the first JSON-LD object."""
    doc = F.try_parse_json(json_ld_text(html))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))

    def get(path: str) -> Column:
        return F.when(is_object, F.try_variant_get(doc, path, "string"))

    price = F.when(is_object, number_at(doc, "$.offers.price"))
    return F.struct(
        get("$.name").alias("name"),
        get("$.description").alias("description"),
        price.alias("price"),
        F.coalesce(get("$.offers.priceCurrency"), F.when(price.isNotNull(), F.lit("RON"))).alias("currency"),
        get("$.address.streetAddress").alias("street"),
        get("$.address.addressLocality").alias("locality"),
        get("$.address.addressCountry").alias("country"),
    )


def extract_json_ld(pages: DataFrame) -> DataFrame:
    """Name, description, offer price and currency, and address of the first JSON-LD object."""
    return pages.select("seq", json_ld(F.col("html")).alias("ld")).select("seq", "ld.*")


# --- prices carried in scripts -----------------------------------------------

_DATA_LAYER = r"(?s)window\.dataLayer\.push\((.*?)\);"
_LISTING_PRICE = r"\"listing_price\"\s*:\s*\"([0-9.]+)\""
_LISTING_CURRENCY = r"\"listing_currency\"\s*:\s*\"([A-Z]+)\""
_SNAPSHOT = r"wire:snapshot=\"([^\"]+)\""
_SNAPSHOT_PRICE = r"\"price\":([0-9]+)"
_SNAPSHOT_CURRENCY = r"\"price_currency\":\"([A-Z]+)\""


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def embedded_price(html: Column) -> Column:
    """``struct(amount, currency, origin)`` from the data layer, else the snapshot attribute."""
    layer = _extract_or_null(html, _DATA_LAYER)
    layer_amount = _extract_or_null(layer, _LISTING_PRICE).try_cast("double")
    layer_currency = F.coalesce(_extract_or_null(layer, _LISTING_CURRENCY), F.lit("RON"))
    snapshot = F.replace(_extract_or_null(html, _SNAPSHOT), F.lit("&quot;"), F.lit('"'))
    snap_amount = _extract_or_null(snapshot, _SNAPSHOT_PRICE).try_cast("double")
    snap_currency = F.coalesce(_extract_or_null(snapshot, _SNAPSHOT_CURRENCY), F.lit("RON"))
    return (
        F.when(
            layer_amount.isNotNull(),
            F.struct(layer_amount.alias("amount"), layer_currency.alias("currency"), F.lit("data_layer").alias("origin")),
        )
        .when(
            snap_amount.isNotNull(),
            F.struct(snap_amount.alias("amount"), snap_currency.alias("currency"), F.lit("snapshot").alias("origin")),
        )
        .otherwise(
            F.struct(
                F.lit(None).cast("double").alias("amount"),
                F.lit(None).cast("string").alias("currency"),
                F.lit(None).cast("string").alias("origin"),
            )
        )
    )


def extract_embedded_price(pages: DataFrame) -> DataFrame:
    return pages.select("seq", embedded_price(F.col("html")).alias("p")).select("seq", "p.*")


# --- price text ----------------------------------------------------------------


def parse_price_text(text: Column, mode: str = "locale") -> Column:
    """Price text to an amount.

    ``locale``: dots group thousands, a comma marks decimals.
    ``digits``: every separator is deleted.  ``decimal``: commas become dots.
    """
    compact = F.regexp_replace(text, r"(?U)\s", "")
    run = F.regexp_extract(compact, r"[0-9.,]+", 0)
    if mode == "locale":
        number = F.replace(F.replace(run, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    elif mode == "digits":
        number = F.regexp_replace(F.regexp_extract(compact, r"[0-9][0-9.,]*", 0), r"[.,]", "")
    elif mode == "decimal":
        number = F.replace(run, F.lit(","), F.lit("."))
    else:
        raise ValueError(f"unknown price mode: {mode}")
    return F.when(run.rlike("[0-9]"), number.try_cast("double"))


def price_currency(text: Column, amount: Column) -> Column:
    return F.when(text.contains("€") | text.contains("EUR"), F.lit("EUR")).when(amount.isNotNull(), F.lit("RON"))


def parse_prices(fields: DataFrame, mode: str = "locale") -> DataFrame:
    """Amount and currency of each page's first price element."""
    text = first_text(F.col("price_text"))
    amount = parse_price_text(text, mode)
    return fields.select("seq", text.alias("price_text"), amount.alias("amount"), price_currency(text, amount).alias("currency"))


# --- dates -------------------------------------------------------------------

# Romanian month names, January to December.
RO_MONTHS = [
    "ianuarie", "februarie", "martie", "aprilie", "mai", "iunie",
    "iulie", "august", "septembrie", "octombrie", "noiembrie", "decembrie",
]
DAY_MONTH_YEAR = r"(?U)([0-9]{1,2})\s+(\p{L}+)\s+([0-9]{4})"


def month_number(name: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(RO_MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    return F.try_element_at(months, name)


def extract_dates(fields: DataFrame) -> DataFrame:
    """Update date from the 'Actualizat la' text: day, Romanian month name, year."""
    text = first_text(F.col("update_text"))
    found = F.coalesce(text.rlike(DAY_MONTH_YEAR), F.lit(False))
    day = F.when(found, F.regexp_extract(text, DAY_MONTH_YEAR, 1).cast("int"))
    month_name = F.when(found, F.lower(F.regexp_extract(text, DAY_MONTH_YEAR, 2)))
    year = F.when(found, F.regexp_extract(text, DAY_MONTH_YEAR, 3).cast("int"))
    month = month_number(month_name)
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    return fields.select(
        "seq",
        F.when(month.isNotNull(), date).alias("listing_date"),
        day.alias("day"),
        month_name.alias("month_name"),
        year.alias("year"),
    )


def parse_numeric_date(text: Column) -> Column:
    """``d.M.yyyy`` to a date; impossible dates are null."""
    m = r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"
    return F.when(
        text.rlike(m),
        F.try_to_date(
            F.format_string(
                "%s-%s-%s",
                F.regexp_extract(text, m, 3),
                F.lpad(F.regexp_extract(text, m, 2), 2, "0"),
                F.lpad(F.regexp_extract(text, m, 1), 2, "0"),
            ),
            "yyyy-MM-dd",
        ),
    )


# --- links, media, cleaned lists --------------------------------------------


def extract_links(fields: DataFrame) -> DataFrame:
    """One row per listing link of each page: position in the page and the absolute URL."""
    return fields.select("seq", F.posexplode("links").alias("position", "link")).select(
        "seq", F.col("position").cast("int"), "link"
    )


def extract_media_agency(fields: DataFrame) -> DataFrame:
    return fields.select(
        "seq",
        F.nullif(F.size("photos"), F.lit(0)).cast("int").alias("photo_count"),
        strip_unicode(first_text(F.col("agency"))).alias("agency"),
    )


def clean_values(arr: Column) -> Column:
    """Tags are already removed by the parser; trim (Unicode spaces too) and drop empties."""
    return F.filter(F.transform(arr, strip_unicode), lambda v: v != "")


def clean_text_fields(fields: DataFrame) -> DataFrame:
    cleaned = clean_values(F.col("first_features"))
    return fields.select(
        "seq",
        F.array_join(cleaned, ", ").alias("features"),
        F.lower(F.get(cleaned, 0)).alias("first_feature"),
    )


# --- URL rules -----------------------------------------------------------------

DEAL_WORDS = ["inchiriat", "vanzare", "vinde"]
CITY_STOP_WORDS = ["mobilat", "mobilata", "nemobilat", "nemobilata", "central", "ultracentral"]


def url_deal_type(url: Column) -> Column:
    return F.when(url.contains("inchiriat") | url.contains("rent"), "rent").when(
        url.contains("vanzare") | url.contains("vinde"), "buy"
    )


def slug_city(url: Column) -> Column:
    """Capitalised slug token after the first deal word that is not followed by a stop word."""
    tokens = F.split(last_path_segment(url), "-")
    positions = F.sequence(F.lit(0), F.greatest(F.size(tokens) - 2, F.lit(0)))
    hits = F.filter(
        positions,
        lambda i: F.get(tokens, i).isin(DEAL_WORDS)
        & F.get(tokens, i + 1).isNotNull()
        & ~F.get(tokens, i + 1).isin(CITY_STOP_WORDS),
    )
    token = F.get(tokens, F.get(hits, 0) + 1)
    city = F.concat(F.upper(F.substring(token, 1, 1)), F.lower(F.substring(token, 2, 1 << 20)))
    return F.when(url.contains("inchiriat") | url.contains("vanzare"), city)


def extract_url_attributes(pages: DataFrame, source: str = "casalist") -> DataFrame:
    """Portal id, fingerprint, deal type and slug city from each page's final URL."""
    url = F.col("url")
    external_id = last_path_segment(url)
    return pages.select(
        "seq",
        external_id.alias("external_id"),
        numeric_suffix_key(F.lit(source), external_id).alias("fingerprint"),
        url_deal_type(url).alias("deal_type"),
        slug_city(url).alias("city"),
    )
