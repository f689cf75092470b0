"""Typed scans of the crawler's tables.

Every table lives as ``<tables_dir>/<name>.parquet`` and is read with its
declared schema so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens import schemas
from estatelens.sources import store
from estatelens.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (no inference)."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sightings")


def read_listing_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_store")


def write_listing_snapshot(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a listing snapshot table and return its path.

    Readers take the newest complete version (:func:`store.latest_version`), so a
    half-written version is never read.
    """
    return store.write_next(df.select(*schemas.LISTING_STORE.fieldNames()), table_dir)
