"""Ordered ingest stages with a reject channel.

A pipeline is a list of named stages over one DataFrame.  A stage may change
rows, and it names a reason for each row that it stops.  A stopped row isn't
dropped: it stays in the output with the ``stage`` and ``reason`` that stopped
it, so no input disappears unexplained, and the whole run is one plan that reads
its input once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stage:
    """``apply`` changes the rows and keeps the columns ``stage`` and ``reason``; ``stops`` is the reason to stop a row of its output, or null."""

    name: str
    stops: Column
    apply: Callable[[DataFrame], DataFrame] = lambda df: df


def run_pipeline(df: DataFrame, stages: list[Stage]) -> DataFrame:
    """All rows of ``df`` after every stage, with the first ``stage`` that stopped each and why; both null for the rest."""
    current = df.withColumns({"stage": F.lit(None).cast("string"), "reason": F.lit(None).cast("string")})
    for stage in stages:
        current = stage.apply(current)
        stopped_here = F.col("stage").isNull() & stage.stops.isNotNull()
        current = current.withColumns(
            {
                "stage": F.when(stopped_here, F.lit(stage.name)).otherwise(F.col("stage")),
                "reason": F.when(stopped_here, stage.stops).otherwise(F.col("reason")),
            }
        )
    return current


def stage_counts(traced: DataFrame, *group: str) -> DataFrame:
    """Rows that each stage stopped, per group and stage; a null ``stage`` counts the rows that passed all."""
    return traced.groupBy(*group, "stage").agg(F.count(F.lit(1)).alias("rows"))


def funnel(traced: DataFrame, group: str = "job_id") -> DataFrame:
    """Per group, how many pages came in, how many each ingest stage stopped, and how many were accepted.

    ``traced`` is the page-to-sighting output, one row per page.  One partially aggregated pass.
    """
    stage = F.col("stage")
    return traced.groupBy(group).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(stage == "gate").alias("gated"),
        F.count_if(stage == "parse").alias("unreadable"),
        F.count_if(stage == "required").alias("missing_required"),
        F.count_if(stage == "constraints").alias("constraint_failures"),
        F.count_if(stage.isNull()).alias("accepted"),
        F.count_if(stage.isNotNull()).alias("quarantined"),
        F.count_if(stage.isNull() & (F.col("status") != F.lit("ad_active"))).alias("accepted_not_active"),
    )
