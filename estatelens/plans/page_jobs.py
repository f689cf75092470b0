"""Jobs over captured listing pages: scans, gates, signals, extraction and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import last_path_segment
from estatelens.operators import extract as ex
from estatelens.operators import page_items as items
from estatelens.operators import price_sources
from estatelens.operators import status as st
from estatelens.sources.pages import scan_pages as scan_pages_at
from estatelens.sources.pages import with_profile
from estatelens.sources.tables import read_table, table_path

SCAN_PAGES_SQL = """
SELECT url, request_url, http_status, redirect_urls, html, fetched_at, seq, job_id FROM captured_pages
"""

GATE_PAGES_SQL = """
SELECT seq, CASE WHEN http_status <> 200 THEN 'status'
                 WHEN lower(html) LIKE '%datadome%' OR lower(html) LIKE '%cloudflare%' THEN 'challenge'
                 WHEN length(html) < 1000 THEN 'minimal' END AS reject_reason,
  NOT (http_status <> 200 OR lower(html) LIKE '%datadome%' OR lower(html) LIKE '%cloudflare%'
       OR length(html) < 1000) AS passed
FROM captured_pages
"""

PAGE_SIGNALS_SQL = """
SELECT seq, contains(html, '<title>') AS has_title_tag, contains(html, '<body') AS has_body_tag,
  contains(html, 'casalist') AS has_site_name,
  contains(html, 'EUR') OR contains(html, 'RON') OR contains(html, 'lei') OR contains(html, '€')
    OR contains(html, 'euro') AS has_price_text,
  contains(html, 'listing_price') AS has_listing_price, contains(html, '"price"') AS has_price_json,
  contains(html, 'wire:snapshot') AS has_wire_snapshot
FROM captured_pages
"""

STATUS_FROM_RESPONSE_SQL = """
SELECT seq, CASE
  WHEN http_status IN (404, 410) THEN 'non_active'
  WHEN http_status >= 500 THEN 'blocked'
  WHEN len(list_filter(redirect_urls, lambda u: regexp_matches(lower(u), '/search|/results|/rent/|/buy/|/home'))) > 0
    THEN 'non_active'
  WHEN url <> request_url AND regexp_matches(lower(url), '/search|/rent/|/home|/results')
       AND NOT regexp_matches(url, '/[0-9]{5,}/?$') THEN 'non_active'
  WHEN contains(html, 'Just a moment') OR contains(html, 'cf-browser-verification')
       OR contains(html, 'Checking your browser') OR contains(html, 'DDoS protection by Cloudflare')
       OR contains(html, 'ray ID') THEN 'blocked'
  END AS status
FROM captured_pages
"""

EXTRACT_URL_ATTRIBUTES_SQL = """
WITH u AS (
  SELECT seq, url, regexp_extract(regexp_replace(url, '/$', ''), '[^/]*$') AS ext FROM captured_pages
), t AS (
  SELECT *, string_split(ext, '-') AS tok FROM u
)
SELECT seq, ext AS external_id,
  left('casalist_' || CASE WHEN regexp_extract(ext, '([0-9]+)$', 1) <> '' THEN regexp_extract(ext, '([0-9]+)$', 1)
                           ELSE right(ext, 10) END, 64) AS fingerprint,
  CASE WHEN contains(url, 'inchiriat') OR contains(url, 'rent') THEN 'rent'
       WHEN contains(url, 'vanzare') OR contains(url, 'vinde') THEN 'buy' END AS deal_type,
  CASE WHEN contains(url, 'inchiriat') OR contains(url, 'vanzare') THEN (
    SELECT upper(left(tok[i + 1], 1)) || lower(substr(tok[i + 1], 2))
    FROM range(1, len(tok)) r(i)
    WHERE tok[i] IN ('inchiriat', 'vanzare', 'vinde')
      AND tok[i + 1] NOT IN ('mobilat', 'mobilata', 'nemobilat', 'nemobilata', 'central', 'ultracentral')
    ORDER BY i LIMIT 1) END AS city
FROM t
"""

EXTRACT_EMBEDDED_PRICE_SQL = """
WITH l AS (
  SELECT seq, html,
    TRY_CAST(NULLIF(regexp_extract(regexp_extract(html, 'window\\.dataLayer\\.push\\(((?s:.)*?)\\);', 1),
                                   '"listing_price"\\s*:\\s*"([0-9.]+)"', 1), '') AS DOUBLE) AS la,
    NULLIF(regexp_extract(regexp_extract(html, 'window\\.dataLayer\\.push\\(((?s:.)*?)\\);', 1),
                          '"listing_currency"\\s*:\\s*"([A-Z]+)"', 1), '') AS lc,
    replace(regexp_extract(html, 'wire:snapshot="([^"]+)"', 1), '&quot;', '"') AS snap
  FROM captured_pages
), s AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(snap, '"price":([0-9]+)', 1), '') AS DOUBLE) AS sa,
    NULLIF(regexp_extract(snap, '"price_currency":"([A-Z]+)"', 1), '') AS sc
  FROM l
)
SELECT seq, coalesce(la, sa) AS amount,
  CASE WHEN la IS NOT NULL THEN coalesce(lc, 'RON') WHEN sa IS NOT NULL THEN coalesce(sc, 'RON') END AS currency,
  CASE WHEN la IS NOT NULL THEN 'data_layer' WHEN sa IS NOT NULL THEN 'snapshot' END AS origin
FROM s
"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captured_pages")


def _fields(spark: SparkSession, tables_dir: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    return ex.extract_fields(_pages(spark, tables_dir), fields, keep=keep)


def scan_pages(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Captured pages read with their declared schema, optionally one URL only."""
    return scan_pages_at(spark, table_path(tables_dir, "captured_pages"), "parquet", url)


def gate_pages(spark: SparkSession, tables_dir: str, profile: str = "sitemap") -> DataFrame:
    """The first reason each page cannot be parsed (bad status, challenge, too short), or null."""
    return st.gate_pages(_pages(spark, tables_dir), profile)


def page_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, which structural and price markers (title, body, site name, price texts, snapshot) its HTML carries."""
    return st.page_signals(_pages(spark, tables_dir))


def status_from_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps 1-3: HTTP code, redirect chain, challenge text; null when none applies."""
    return _pages(spark, tables_dir).select("seq", st.status_from_response().alias("status"))


def extract_json_ld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, description, offer price and currency, and address of the first JSON-LD object."""
    return ex.extract_json_ld(_pages(spark, tables_dir))


def extract_embedded_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and currency carried in page scripts: the data layer first, then the snapshot attribute."""
    return ex.extract_embedded_price(_pages(spark, tables_dir))


def extract_url_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal id, fingerprint, deal type and slug city from each page's final URL."""
    return ex.extract_url_attributes(_pages(spark, tables_dir))


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and currency of each page's first price element."""
    return ex.parse_prices(_fields(spark, tables_dir, ["price_text"]))


def extract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update date from the 'Actualizat la' text: day, Romanian month name, year."""
    return ex.extract_dates(_fields(spark, tables_dir, ["update_text"]))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing link of each page: position in the page and the absolute URL."""
    return ex.extract_links(_fields(spark, tables_dir, ["links"]))


def extract_media_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gallery photo count and trimmed agency name of each page."""
    return ex.extract_media_agency(_fields(spark, tables_dir, ["photos", "agency"]))


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature texts of each page trimmed of (Unicode) whitespace, empties dropped."""
    return ex.clean_text_fields(_fields(spark, tables_dir, ["first_features"]))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page field of the listing layouts, as text arrays (one parse per page)."""
    return _fields(spark, tables_dir, list(ex.PAGE_FIELDS))


def _by_layout(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """Pages read by their own layout, with the prices and texts that their scripts carry."""
    pages = with_profile(_pages(spark, tables_dir), read_table(spark, tables_dir, "scrape_jobs"))
    html = F.col("html")
    pages = pages.withColumns(
        {"external_id": last_path_segment(F.col("url")), "ld": ex.json_ld(html), "embedded": ex.embedded_price(html)}
    )
    return ex.extract_fields(pages, fields, keep=["profile", "external_id", "ld", "embedded"])


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and description of each page, from the first of its layout's sources that has one."""
    return items.extract_text(_by_layout(spark, tables_dir, items.TITLE_FIELDS + items.DESCRIPTION_FIELDS))


def resolve_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price per page by its layout's order of sources, routed to RON or EUR."""
    fields = _by_layout(spark, tables_dir, items.PRICE_FIELDS)
    return fields.select("seq", "profile", items.resolve_price().alias("p")).select(
        "seq",
        "profile",
        F.col("p.amount").alias("amount"),
        F.col("p.currency").alias("currency"),
        F.col("p.origin").alias("origin"),
        F.when(F.col("p.currency") != "EUR", F.col("p.amount")).alias("price_ron"),
        F.when(F.col("p.currency") == "EUR", F.col("p.amount")).alias("price_eur"),
    )


def price_source_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run, which source on the page its prices came from, and the share of pages of each."""
    return price_sources.price_source_usage(_pages(spark, tables_dir), read_table(spark, tables_dir, "scrape_jobs"))


def extract_spec_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specification map, then typed rooms, baths, areas, floors, year, upkeep and text attributes."""
    fields = _fields(spark, tables_dir, ["feature_labels", "feature_values", "spec_terms", "spec_values"])
    return items.extract_spec_table(fields)


def extract_labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature values picked by substring-matched labels, typed per field."""
    return items.extract_labelled_features(_fields(spark, tables_dir, ["features", "feature_labels", "feature_values"]))


def flag_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine amenity flags, balcony count and parking spaces from each page's feature list."""
    return items.flag_amenities(_fields(spark, tables_dir, ["features"]))


def extract_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address, city, county, state, area and postcode of each page; the city by its layout's order of sources."""
    return items.extract_location(_by_layout(spark, tables_dir, items.LOCATION_FIELDS))


def status_from_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content rules per page under its own profile: site selectors and phrases, or the sitemap banner."""
    return _classified(spark, tables_dir).select(
        "seq", F.when(F.col("stage") == "content", F.col("status")).alias("status")
    )


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing status of every page by the whole cascade: response, content, completeness, default."""
    return _classified(spark, tables_dir)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = with_profile(_pages(spark, tables_dir), read_table(spark, tables_dir, "scrape_jobs"))
    pages = items.native_status_columns(pages).withColumn("external_id", last_path_segment(F.col("url")))
    fields = ex.extract_fields(pages, items.STATUS_FIELDS, keep=["profile", "external_id", "response_status"])
    return items.classify_status(fields)
