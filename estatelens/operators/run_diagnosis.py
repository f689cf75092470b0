"""What went wrong in a crawl: fields that stopped being filled, and the problems each task logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KEYS = ["external_id", "job_id", "observed_at", "seq"]


def extraction_drift(jobs: DataFrame, sightings: DataFrame, earlier_runs: int = 7, least: int = 30) -> DataFrame:
    """Per run and sightings column, the share of sightings that fill it, now and in the spider's runs before.

    ``broken`` marks a column that fell below half of its usual share in a run of at least ``least`` sightings.
    Blank text counts as not filled; 0 and false are values.
    """
    columns = [f for f in sightings.schema.fields if f.name not in KEYS]
    holds = lambda f: F.col(f.name).rlike(r"(?U)\S") if isinstance(f.dataType, StringType) else F.col(f.name).isNotNull()
    # Copies of a sighting are dropped as rows of flags, not as whole sightings.
    flags = sightings.select("job_id", "seq", *[F.coalesce(holds(f), F.lit(False)).alias(f.name) for f in columns])
    per_run = flags.dropDuplicates(["seq"]).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.count_if(F.col(f.name)).alias("n")) for f in columns]).alias("_columns"),
    )
    runs = jobs.select("job_id", "scraper_name", "started_at").join(per_run, "job_id")
    rows = runs.select("job_id", "scraper_name", "started_at", "sightings", F.inline("_columns"))
    before = Window.partitionBy("scraper_name", "column_name").orderBy("started_at", "job_id").rowsBetween(-earlier_runs, -1)
    filled = F.col("n") / F.col("sightings")
    usual = F.sum("n").over(before) / F.sum("sightings").over(before)
    shares = rows.select("job_id", "column_name", "sightings", filled.alias("filled"), usual.alias("usual"))
    broken = (F.col("sightings") >= least) & (F.col("filled") < F.col("usual") / 2)
    return shares.withColumn("broken", F.coalesce(broken, F.lit(False)))


def crawl_task_diagnosis(tasks: DataFrame, logs: DataFrame) -> DataFrame:
    """Per crawl task, how it ended, its warnings and errors, its most frequent problem and its last message.

    Problems that differ only in URLs and numbers count as one. Lines are first counted per task and problem, so a
    task that logs a great deal is reduced before any row of it is moved.
    """
    level = F.regexp_extract("message", r"^\S*", 0)
    warning, error = level.isin("WARN", "WARNING"), level.isin("ERROR", "CRITICAL")
    line = F.regexp_extract("message", r"^[^\r\n]*", 0)
    pattern = F.regexp_replace(F.regexp_replace(line, r"https?://\S*", "<url>"), "[0-9]+", "<n>")
    lines = logs.select(
        F.substring_index("stream", "/", -1).alias("task_id"),
        F.when(warning | error, pattern).alias("pattern"),
        warning.alias("warning"),
        error.alias("error"),
        F.struct("ts", "seq", "message").alias("line"),
    )
    problems = lines.groupBy("task_id", "pattern").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("warning").alias("warnings"),
        F.count_if("error").alias("errors"),
        F.max("line").alias("last"),
    )
    per_task = problems.groupBy("task_id").agg(
        F.sum("n").alias("lines"),
        F.sum("warnings").alias("warnings"),
        F.sum("errors").alias("errors"),
        F.min(F.when(F.col("pattern").isNotNull(), F.struct((-F.col("n")).alias("n"), "pattern"))).alias("top"),
        F.max("last").alias("last"),
    )
    named = tasks.withColumn("task_id", F.substring_index("task_ref", "/", -1))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return named.join(per_task, "task_id", "left").select(
        "task_ref",
        "task_id",
        "status",
        "stopped_reason",
        *[count(F.col(c)).alias(c) for c in ("lines", "warnings", "errors")],
        F.col("top.pattern").alias("top_problem"),
        count(-F.col("top.n")).alias("top_problem_lines"),
        F.col("last.message").alias("last_message"),
    )
