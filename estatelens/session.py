"""Session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Rows for each shuffle partition of :func:`even_tasks`: a merged row with the times of all its values takes some 4 KB.
ROWS_A_PARTITION = 50_000


def use_utc(spark: SparkSession) -> None:
    """All stored timestamps are UTC; calendar rules (days, months) follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and lineage cuts.

    Jobs never invent a machine-local folder: the setting comes from the
    session (tests set it to a scratch folder before calling).
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        # Unset: fall back to the warehouse folder, which a cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        value = f"{warehouse.rstrip('/')}/_checkpoints"
    return value


@contextmanager
def even_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside get more tasks for more ``rows``, not larger ones, so a task's sorts need the same memory at any size.

    Only for jobs that also end inside, such as writes: Spark reads these settings when a job starts.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {
        partitions: str(max(int(spark.conf.get(partitions)), rows // ROWS_A_PARTITION)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.files.maxPartitionBytes": "16m",
        # A file's row groups aren't divided among tasks.
        "spark.sql.files.maxRecordsPerFile": str(2 * ROWS_A_PARTITION),
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def local_session(app: str = "estatelens", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster profile, for tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Pages run to ~40 KB: 512 rows keep an Arrow batch of them near 20 MB.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "512")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_KEY, None):
        spark.conf.set(CHECKPOINT_KEY, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
