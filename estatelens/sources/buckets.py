"""A keyed table on plain Parquet of which a batch rewrites only the buckets it touches.

Rows lie in buckets by a hash of their key.  A manifest names the folder that
holds each bucket's current rows.  A batch writes new folders for its buckets
and then a new manifest, so readers see all of a batch or nothing of it, and the
files of every other bucket stay as they are.  A manifest has one row per bucket,
whatever the table's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens.sources import store

#: A bucket should fit a task: for tables of more than some 20 GB, take more.
BUCKETS = 64


@dataclass(frozen=True)
class BucketedTable:
    spark: SparkSession
    path: str
    schema: StructType
    key: str = "fingerprint"
    count: int = BUCKETS

    def bucket(self) -> Column:
        """The bucket of a row, by its key; the same for every table with as many buckets."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most :attr:`count` numbers."""
        return sorted(r.b for r in rows.select(self.bucket().alias("b")).distinct().collect())

    def manifest(self, version: str | None = None) -> dict[int, str]:
        """The folder of each bucket that has rows, in the newest version of the table or the given one."""
        newest = version or store.latest_version(self.spark, f"{self.path}/manifest")
        return {} if newest is None else {r.bucket: r.folder for r in self.spark.read.parquet(newest).collect()}

    def read(self, buckets: list[int] | None = None, version: str | None = None) -> DataFrame:
        """The rows of some buckets, or of all."""
        folders = [f for b, f in sorted(self.manifest(version).items()) if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    def replace(self, rows: DataFrame, buckets: list[int] | None = None) -> str:
        """Make ``rows`` the whole content of their buckets (``buckets``, or all) and return the new version."""
        kept = {} if buckets is None else {b: f for b, f in self.manifest().items() if b not in buckets}
        placed = rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).repartition(self.count, "bucket")
        data = store.write_next(placed, f"{self.path}/data", "bucket")
        written = [name for name in store.list_children(self.spark, data) if name.startswith("bucket=")]
        current = kept | {int(name.removeprefix("bucket=")): f"{data.rsplit('/', 1)[1]}/{name}" for name in written}
        manifest = self.spark.createDataFrame(sorted(current.items()), "bucket int, folder string")
        return store.write_next(manifest.coalesce(1), f"{self.path}/manifest")
