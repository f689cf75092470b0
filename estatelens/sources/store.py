"""Versioned snapshot and batch-log storage on plain Parquet.

There is no MERGE on plain Parquet, so a table that changes is written as a
new version directory and readers take the newest complete one (a version is
complete once its ``_SUCCESS`` marker exists).  Streaming sinks write one
directory per micro-batch id, overwriting it on replay, which makes every
batch write idempotent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from estatelens.session import checkpoint_root


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, under the cluster's checkpoint folder."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/estatelens/{job}/{tag}"


def versions(spark: SparkSession, table_dir: str) -> Iterator[str]:
    """Paths of the complete ``v=<n>`` versions of a table, newest first."""
    numbers = [int(name[2:]) for name in list_children(spark, table_dir) if name.startswith("v=") and name[2:].isdigit()]
    for number in sorted(numbers, reverse=True):
        path = f"{table_dir}/v={number}"
        if complete(spark, path):
            yield path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a snapshot table, or None."""
    return next(versions(spark, table_dir), None)


def write_next(df: DataFrame, table_dir: str, *partition_by: str) -> str:
    """Write ``df`` as a new version and return its path; earlier versions stay for those who read them."""
    numbers = [int(n[2:]) for n in list_children(df.sparkSession, table_dir) if n.startswith("v=") and n[2:].isdigit()]
    path = f"{table_dir}/v={max(numbers, default=-1) + 1}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def saved(df: DataFrame, name: str, source: str, *partition_by: str) -> DataFrame:
    """``df`` added to the store ``name`` as the newest version of what ``source`` gives, and read back.

    Each source has its own part of a store. Readers take the newest version of each part
    (:func:`latest_version`), so a job that runs again adds no duplicates.
    """
    path = write_next(df, state_dir(df.sparkSession, name, source), *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, log_dir: str, batch_id: int, *partition_by: str) -> None:
    """Idempotent write of one micro-batch: a replay of the same id overwrites its own folder."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{log_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, log_dir: str, schema) -> DataFrame:
    """All complete batches of a batch log (with their ``batch_id``), or an empty frame."""
    if not list_children(spark, log_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", log_dir).parquet(f"{log_dir}/batch_id=*")
