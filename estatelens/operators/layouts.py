"""What differs between the page layouts: where each one shows its fields, and which source of a field counts first.

A layout is the page form that one spider's runs capture.  Its selectors replace
those of :data:`extract.PAGE_FIELDS` for its pages, in the same single parse.
Its source lists name the candidates of a field in their order; the first that
gives a value wins.  A page of an unknown spider is read by the sitemap layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.html import FieldSpec

DEFAULT_LAYOUT = "sitemap"


@dataclass(frozen=True)
class Layout:
    title: tuple[str, ...]
    description: tuple[str, ...]
    price: tuple[str, ...]
    city: tuple[str, ...]
    fields: dict[str, FieldSpec]


def _text(*selectors: str) -> FieldSpec:
    return FieldSpec(selectors, "text", limit=1)


LAYOUTS = {
    "sitemap": Layout(
        title=("heading", "og_title", "twitter_title", "title_tag", "json_ld"),
        description=("json_ld", "og_description", "meta_description", "body"),
        price=("json_ld", "data_layer", "snapshot", "markup", "meta"),
        city=("element", "breadcrumb", "meta", "json_ld"),
        fields={
            "title": _text("h1", "[class*=title]", "[class*=Title]", "[data-testid*=title]"),
            "markup_price": _text("[class*=price]", "[class*=Price]", "[class*=pret]", "[class*=Pret]", "[data-testid*=price]", "[class*=cost]"),
        },
    ),
    "structured": Layout(
        title=("heading", "json_ld", "og_title", "title_tag"),
        description=("body", "json_ld", "meta_description"),
        price=("json_ld", "markup"),
        city=("json_ld", "element", "breadcrumb", "meta"),
        fields={"markup_price": _text("[class*=price]")},
    ),
    "rendered": Layout(
        title=("heading", "og_title", "title_tag"),
        description=("body", "meta_description"),
        price=("markup",),
        city=("element", "breadcrumb", "meta"),
        fields={
            "title": _text("h1"),
            "description": FieldSpec((".collapsible__content", "div.description p", "[class*=description]")),
            "markup_price": _text(".info__price", ".price"),
            "city_text": _text(".location__text", "span.city"),
        },
    ),
    "classic": Layout(
        title=("heading", "og_title", "title_tag"),
        description=("body", "meta_description"),
        price=("markup",),
        city=("element", "breadcrumb", "meta"),
        fields={
            "title": _text("h1.titlu", "h1", ".titlu-anunt"),
            "description": FieldSpec(("div.descriere div.collapsible_content", "div#b_detalii_text", "div.description p", "[class*=description]")),
            "markup_price": _text("div.pret span.numero", "div.pret-zona-info div.pret", ".price"),
            "city_text": _text("span.localitate", "span.city"),
        },
    ),
}


def first_source(field: str, candidates: dict[str, Column], profile: Column) -> Column:
    """The first candidate that has a value, in the order in which the page's layout lists the sources of ``field``."""
    chosen = {name: F.coalesce(*[candidates[s] for s in getattr(layout, field)]) for name, layout in LAYOUTS.items()}
    default = chosen.pop(DEFAULT_LAYOUT)
    for name, value in chosen.items():
        default = F.when(profile == name, value).otherwise(default)
    return default
