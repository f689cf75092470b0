"""Captured listing pages as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.session import use_utc

# Spider names and the page layout (profile) their pages follow.
SPIDER_PROFILES = {
    "ro_classic": "classic",
    "ro_sitemap": "sitemap",
    "ro_http": "structured",
    "ro_browser": "rendered",
}


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet", url: str | None = None) -> DataFrame:
    """Read captured pages with the declared ``pages`` schema, optionally for one exact URL.

    ``fmt`` is any file source Spark reads with a schema (parquet, json, orc).
    The URL filter is pushed into the Parquet scan.
    """
    use_utc(spark)
    pages = spark.read.schema(schemas.CAPTURED_PAGES).format(fmt).load(path)
    return pages if url is None else pages.filter(F.col("url") == url)


def with_profile(pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tag each page with the layout profile of the spider whose run fetched it.

    The run table holds one row per crawl run, far smaller than the pages; the
    planner broadcasts it while its measured size stays under the threshold.
    """
    mapping = F.create_map(*[x for k, v in SPIDER_PROFILES.items() for x in (F.lit(k), F.lit(v))])
    runs = jobs.select("job_id", F.coalesce(F.try_element_at(mapping, F.col("scraper_name")), F.lit("sitemap")).alias("profile"))
    return pages.join(runs, "job_id", "left").withColumn("profile", F.coalesce("profile", F.lit("sitemap")))
