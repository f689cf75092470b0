"""Listing fields from parsed pages: text, price choice, specification tables, features, location, status.

Inputs are the text arrays of :func:`extract_fields` (plus raw HTML for the
script carriers); outputs are typed sighting columns.  All rules are native
expressions; the word lists and labels are data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import strip_unicode
from estatelens.operators import extract as ex
from estatelens.operators import status as st
from estatelens.operators.layouts import first_source

# Whole words of a feature that say a home has the amenity, lower case and without diacritics.
AMENITIES = {
    "has_balcony": r"balco(n|nul|ane|anele)|logg?ia",
    "has_terrace": r"teras(a|e|ele)",
    "has_garden": r"gradin(a|ita|i)|curte (proprie|verde)",
    "has_garage": r"garaj(ul|e)?",
    "has_basement": r"subsol|pivnit[ae]|beci",
    "has_attic": r"mansard(a|at|ata)|pod(ul)?",
    "has_air_conditioning": r"aer conditionat|climatizare",
    "has_elevator": r"(lift|ascensor)(ul|uri)?",
    "kitchen_equipped": r"bucatarie (complet )?(echipata|utilata)",
}
DIACRITICS = ("ăâîșşțţ", "aaisstt")

# Exact (lower-case, colon-free) specification labels per output column.
SPEC_LABELS = {
    "room_count": ["nr. camere", "camere"],
    "bathrooms": ["nr. bai", "bai", "băi"],
    "square_meters": ["suprafata utila", "suprafață utilă", "suprafata"],
    "floor": ["etaj"],
    "total_floors": ["nr. etaje"],
    "year_built": ["an constructie", "an construcție", "an finalizare"],
    "lot_size": ["suprafata teren", "suprafață teren"],
    "utilities_cost": ["intretinere", "întreținere"],
    "construction_type": ["tip constructie"],
    "thermal_insulation": ["izolatie termica"],
    "comfort_level": ["confort"],
    "partitioning": ["compartimentare"],
    "orientation": ["orientare"],
    "energy_certificate": ["certificat energetic"],
    "heating_type": ["tip incalzire", "incalzire"],
    "furnished": ["mobilier"],
}
SPEC_TEXT = [
    "construction_type", "thermal_insulation", "comfort_level", "partitioning", "orientation",
    "energy_certificate", "heating_type", "furnished",
]

# Substring-matched feature labels (lower case) per output, for the label/value lists.
LABEL_HINTS = {
    "square_meters": ["suprafa"],
    "room_count": ["camere"],
    "floor": ["etaj"],
    "year_built": ["an constr"],
    "bathrooms": ["bai", "băi"],
    "balcony_count": ["balcoan"],
    "parking_spaces": ["parcare", "garaj"],
    "comfort_level": ["confort"],
    "partitioning": ["compartiment"],
}

TITLE_FIELDS = ["title", "og_title", "twitter_title", "title_tag"]
DESCRIPTION_FIELDS = ["description", "og_description", "meta_description"]
PRICE_FIELDS = ["markup_price", "price_unit", "meta_price", "og_price_currency"]
LOCATION_FIELDS = [
    "address", "meta_address", "city_text", "meta_city", "county_text", "neighborhood_text", "zip_text", "breadcrumb", "map_lat", "map_lng",
]
STATUS_FIELDS = ["title", "og_title", "status_banner", "notices", "removed_marker", "rented_marker"]
PAGE_ITEM_FIELDS = [
    *TITLE_FIELDS, *DESCRIPTION_FIELDS, *PRICE_FIELDS, *LOCATION_FIELDS, *[f for f in STATUS_FIELDS if f not in TITLE_FIELDS],
    "features", "feature_labels", "feature_values", "spec_terms", "spec_values", "photos", "agency", "dates_text", "update_text",
]


def _first(c: str) -> Column:
    return strip_unicode(F.get(F.col(c), 0))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def page_title() -> Column:
    """The title by the layout's order of sources, else ``Property <id>``."""
    tag = F.regexp_replace(_first("title_tag"), r"\s*\|[^|]*$", "")
    sources = {
        "heading": _nonempty(_first("title")),
        "og_title": _nonempty(_first("og_title")),
        "twitter_title": _nonempty(_first("twitter_title")),
        "title_tag": _nonempty(tag),
        "json_ld": _nonempty(strip_unicode(F.col("ld.name"))),
    }
    return F.coalesce(first_source("title", sources, F.col("profile")), F.concat(F.lit("Property "), F.col("external_id")))


def page_description() -> Column:
    """The description by the layout's order of sources."""
    sources = {
        "json_ld": _nonempty(F.col("ld.description")),
        "og_description": _nonempty(_first("og_description")),
        "meta_description": _nonempty(_first("meta_description")),
        "body": _nonempty(F.array_join(ex.clean_values(F.col("description")), " ")),
    }
    return first_source("description", sources, F.col("profile"))


def extract_text(fields: DataFrame) -> DataFrame:
    """Title and description of each page.

    ``fields`` carries the parsed arrays plus ``profile``, ``external_id`` and
    ``ld`` computed natively before parsing.
    """
    return fields.select("seq", page_title().alias("title"), page_description().alias("description"))


def _candidate(amount: Column, currency: Column, origin: str) -> Column:
    return F.when(
        amount.isNotNull() & (amount != 0),
        F.struct(amount.alias("amount"), currency.alias("currency"), F.lit(origin).alias("origin")),
    )


def resolve_price() -> Column:
    """One price per page, ``struct(amount, currency, origin)``, by the layout's order of sources; a 0 falls through.

    Markup currency: the og:price:currency tag, else EUR when the price text or
    the unit beside it shows '€' or 'EUR', else RON.
    """
    shown = F.concat_ws(" ", _first("markup_price"), _first("price_unit"))
    tagged = _nonempty(_first("og_price_currency"))
    currency = F.coalesce(tagged, F.when(shown.contains("€") | shown.contains("EUR"), "EUR"), F.lit("RON"))
    script = F.col("embedded")
    sources = {
        "json_ld": _candidate(F.col("ld.price"), F.coalesce(F.col("ld.currency"), F.lit("RON")), "json_ld"),
        "data_layer": F.when(script["origin"] == "data_layer", _candidate(script["amount"], script["currency"], "data_layer")),
        "snapshot": F.when(script["origin"] == "snapshot", _candidate(script["amount"], script["currency"], "snapshot")),
        "markup": _candidate(ex.parse_price_text(_first("markup_price"), "locale"), currency, "markup"),
        "meta": _candidate(_first("meta_price").try_cast("double"), F.coalesce(tagged, F.lit("RON")), "meta"),
    }
    return first_source("price", sources, F.col("profile"))


def spec_map() -> Column:
    """Label/value pairs (feature list, else definition list) to a map; the last duplicate label wins."""
    labels = F.when(F.size("feature_labels") > 0, F.col("feature_labels")).otherwise(F.col("spec_terms"))
    values = F.when(F.size("feature_labels") > 0, F.col("feature_values")).otherwise(F.col("spec_values"))
    pairs = F.arrays_zip(
        F.transform(labels, lambda x: F.regexp_replace(F.lower(strip_unicode(x)), r":$", "")).alias("k"),
        F.transform(values, strip_unicode).alias("v"),
    )
    n = F.size(pairs)
    last_only = F.filter(
        pairs,
        lambda e, i: e["k"].isNotNull() & ~F.exists(F.slice(pairs, i + 2, n), lambda x: x["k"] == e["k"]),
    )
    return F.map_from_entries(F.transform(last_only, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def _spec(m: Column, column: str) -> Column:
    return F.coalesce(*[F.try_element_at(m, F.lit(label)) for label in SPEC_LABELS[column]])


def _first_int(text: Column) -> Column:
    return F.when(text.rlike("[0-9]"), F.regexp_extract(text, "([0-9]+)", 1).try_cast("int"))


def _first_number(text: Column) -> Column:
    n = F.regexp_extract(text, r"([0-9]+(?:[.,][0-9]+)?)", 1)
    return F.when(n != "", F.replace(n, F.lit(","), F.lit(".")).try_cast("double"))


def floor_number(text: Column) -> Column:
    lowered = F.lower(text)
    return (
        F.when(lowered.contains("parter"), F.lit(0))
        .when(lowered.contains("demisol") | lowered.contains("subsol"), F.lit(-1))
        .otherwise(_first_int(text))
    )


def spec_columns(m: Column | None = None) -> dict[str, Column]:
    """Typed rooms, baths, areas, floors, year, upkeep and text attributes from exact labels.

    ``m`` is the specification map; pass a column computed in an earlier
    projection so it is built once per page.
    """
    m = spec_map() if m is None else m
    floor_text = _spec(m, "floor")
    cols = {
        "room_count": _first_int(_spec(m, "room_count")),
        "bathrooms": _first_int(_spec(m, "bathrooms")),
        "square_meters": _first_number(_spec(m, "square_meters")).try_cast("int"),
        "lot_size": _first_number(_spec(m, "lot_size")),
        "floor": floor_number(floor_text),
        "total_floors": F.coalesce(
            _first_int(_spec(m, "total_floors")), _first_int(F.regexp_extract(floor_text, r"/\s*([0-9]+)", 1))
        ),
        "year_built": _first_int(_spec(m, "year_built")),
        "utilities_cost": F.regexp_replace(_spec(m, "utilities_cost"), "[^0-9]", "").try_cast("int"),
    }
    return {**cols, **{c: _spec(m, c) for c in SPEC_TEXT}}


def extract_spec_table(fields: DataFrame) -> DataFrame:
    """Specification map, then typed rooms, baths, areas, floors, year, upkeep and text attributes."""
    return fields.select("seq", spec_map().alias("spec"), *[v.alias(k) for k, v in spec_columns().items()])


def _last_matching(labels: Column, values: Column, hints: list[str]) -> Column:
    pairs = F.arrays_zip(F.transform(labels, F.lower).alias("k"), values.alias("v"))
    cond_hits = F.filter(pairs, lambda e: _contains_any(e["k"], hints))
    return F.try_element_at(F.transform(cond_hits, lambda e: e["v"]), F.lit(-1))


def _contains_any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def labelled_columns(items: Column | None = None) -> dict[str, Column]:
    """Feature values picked by substring-matched labels; a later match overwrites an earlier one.

    Plain feature items (no label) count as their own label, so ``Loc de
    parcare 2`` or ``balcoane: 1`` give a number too.
    """
    items = ex.clean_values(F.col("features")) if items is None else items
    labels = F.concat(F.col("feature_labels"), items)
    values = F.concat(F.col("feature_values"), items)
    out = {k: _last_matching(labels, values, hints) for k, hints in LABEL_HINTS.items()}
    return {
        "square_meters": _first_number(out["square_meters"]).try_cast("int"),
        "room_count": _first_int(out["room_count"]),
        "floor": floor_number(out["floor"]),
        "year_built": _first_int(out["year_built"]),
        "bathrooms": _first_int(out["bathrooms"]),
        "balcony_count": _first_int(out["balcony_count"]),
        "parking_spaces": F.coalesce(
            _first_int(out["parking_spaces"]), F.when(out["parking_spaces"].isNotNull(), F.lit(1))
        ),
        "comfort_level": out["comfort_level"],
        "partitioning": out["partitioning"],
    }


def extract_labelled_features(fields: DataFrame) -> DataFrame:
    return fields.select("seq", *[v.alias(k) for k, v in labelled_columns().items()])


def amenity_columns(items: Column | None = None) -> dict[str, Column]:
    """Nine amenity flags from the feature list; balcony count; parking spaces.

    A feature that a home is said to lack ("fara lift") sets no flag.  Parking is
    the number stated on a parking item, else 1 if parking is mentioned, else 0.
    """
    items = ex.clean_values(F.col("features")) if items is None else items
    text = F.translate(F.lower(F.array_join(items, "\n")), *DIACRITICS)
    balcony_item = F.try_element_at(F.filter(items, lambda x: F.lower(x).contains("balcoane")), F.lit(1))
    parking_item = F.try_element_at(F.filter(items, lambda x: F.lower(x).contains("parcare")), F.lit(1))
    flags = {name: F.coalesce(text.rlike(rf"(?<!\bfara )\b({words})\b"), F.lit(False)) for name, words in AMENITIES.items()}
    return {
        **flags,
        "balcony_count": _first_int(balcony_item),
        "parking_spaces": F.when(parking_item.isNotNull(), F.coalesce(_first_int(parking_item), F.lit(1))).otherwise(F.lit(0)),
    }


def flag_amenities(fields: DataFrame) -> DataFrame:
    return fields.select("seq", *[v.alias(k) for k, v in amenity_columns().items()])


def location_columns() -> dict[str, Column]:
    """Address, city by the layout's order of sources, county (else city), state, area, postcode.

    Coordinates are kept only as a pair.
    """
    crumbs = F.filter(ex.clean_values(F.col("breadcrumb")), lambda c: F.lower(c) != "acasa")
    sources = {
        "element": _nonempty(_first("city_text")),
        "breadcrumb": F.try_element_at(crumbs, F.lit(-1)),
        "meta": _nonempty(_first("meta_city")),
        "json_ld": _nonempty(strip_unicode(F.col("ld.locality"))),
    }
    city = first_source("city", sources, F.col("profile"))
    county = F.coalesce(_nonempty(_first("county_text")), city)
    lat = _first("map_lat").try_cast("double")
    lng = _first("map_lng").try_cast("double")
    pair = lat.isNotNull() & lng.isNotNull()
    return {
        "address": F.coalesce(_nonempty(_first("address")), _nonempty(_first("meta_address")), _nonempty(strip_unicode(F.col("ld.street")))),
        "city": city,
        "county": county,
        "state": county,
        "neighborhood": _nonempty(_first("neighborhood_text")),
        "zip_code": _nonempty(_first("zip_text")),
        "latitude": F.when(pair, lat),
        "longitude": F.when(pair, lng),
    }


def extract_location(fields: DataFrame) -> DataFrame:
    return fields.select("seq", *[v.alias(k) for k, v in location_columns().items()])


def native_status_columns(pages: DataFrame) -> DataFrame:
    """Status rules that read the raw page, evaluated before parsing so the HTML need not travel further."""
    return pages.withColumn("response_status", st.status_from_response())


def status_columns() -> dict[str, Column]:
    """Whole cascade: response rules, content rules, record completeness, default active; plus a label.

    Reads the parsed arrays plus ``profile``, ``external_id`` and ``response_status``.
    """
    selector_status = F.when(F.get(F.col("removed_marker"), 0).isNotNull(), F.lit(st.NON_ACTIVE)).when(
        F.get(F.col("rented_marker"), 0).isNotNull(), F.lit(st.RENTED)
    )
    # Pages of the sitemap layout say it in their banner only.
    content = F.when(F.col("profile") == "sitemap", st.status_from_notices(F.col("status_banner"))).otherwise(
        F.coalesce(selector_status, st.status_from_notices(F.col("notices")))
    )
    title = F.coalesce(_nonempty(_first("title")), _nonempty(_first("og_title")))
    incomplete = (F.coalesce(F.col("external_id"), F.lit("")) == "") | title.isNull()
    record = F.when(incomplete, F.lit(st.NON_ACTIVE))
    status = F.coalesce(F.col("response_status"), content, record, F.lit(st.ACTIVE))
    stage = (
        F.when(F.col("response_status").isNotNull(), "response")
        .when(content.isNotNull(), "content")
        .when(record.isNotNull(), "record")
        .otherwise("default")
    )
    return {"status": status, "stage": stage, "label": st.status_label(status)}


def classify_status(fields: DataFrame) -> DataFrame:
    return fields.select("seq", *[v.alias(k) for k, v in status_columns().items()])
