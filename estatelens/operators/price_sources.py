"""Which source on the page gave each price, so that a broken main source shows while fallbacks still hide it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.html import FieldSpec
from estatelens.operators import extract as ex
from estatelens.operators.status import gate_reason

# Where each spider looks for a price in the markup, in this order.
MARKUP = {
    "ro_sitemap": FieldSpec(
        ("[class*=price]", "[class*=Price]", "[class*=pret]", "[class*=Pret]", "[data-testid*=price]", "[class*=cost]",
         "span[class*=price] *", "div[class*=price] *"),
        "own",
        limit=1,
    ),
    "ro_http": FieldSpec(("[class*=price]",), "own", limit=1),
    "ro_classic": FieldSpec(("div.pret span.numero", "div.pret-zona-info div.pret"), "own", limit=1),
    "ro_browser": FieldSpec((".info__price",), "own", limit=1),
}
META = FieldSpec(("meta[property=og:price:amount]", "meta[property=product:price:amount]"), "attr:content", limit=1)


def price_source_usage(pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per run and price source, the pages whose price came from it and their share of the run's pages.

    Counts the pages that pass the gate.  A page's source is the first that its spider reads with an amount above 0, else ``none``.
    """
    html = F.col("html")
    passed = pages.where(gate_reason().isNull()).withColumns({"ld": ex.json_ld(html)["price"], "script": ex.embedded_price(html)})
    read = ex.extract_fields(passed, specs={**MARKUP, "meta": META}, keep=["job_id", "ld", "script"])
    read = read.join(jobs.select("job_id", "scraper_name"), "job_id")
    spider = F.col("scraper_name")
    text = F.coalesce(*[F.when(spider == name, F.get(name, 0)) for name in MARKUP], F.when(spider == "ro_sitemap", F.get("meta", 0)))
    source = (
        F.when(spider.isin("ro_sitemap", "ro_http") & (F.col("ld") > 0), "json_ld")
        .when((spider == "ro_sitemap") & (F.col("script.amount") > 0), F.col("script.origin"))
        .when(F.regexp_extract(text, "[0-9][0-9.,]*", 0).rlike("[1-9]"), "markup")
        .otherwise("none")
    )
    counts = read.groupBy("job_id", source.alias("source")).agg(F.count(F.lit(1)).alias("pages"))
    totals = counts.groupBy("job_id").agg(F.sum("pages").alias("total"))
    return counts.join(totals, "job_id").select("job_id", "source", "pages", (F.col("pages") / F.col("total")).alias("share"))
