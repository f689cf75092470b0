"""Top-k rows per group that stays balanced when one group is huge.

A plain ``row_number() over (partition by group)`` sends every row of a group to
one task.  Here each group is first split into ``salt_buckets`` slices by a hash
of a unique column; every slice keeps its own top k, and only those survivors
(at most ``salt_buckets * k`` per group) meet in the final per-group window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    unique_col: str,
    rank_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` (which must be total).

    ``rank_col`` optionally names a 1-based rank column to add.
    """
    salt = F.pmod(F.xxhash64(F.col(unique_col)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = salted.withColumn("_rk", F.row_number().over(local)).filter(F.col("_rk") <= k).drop("_rk", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn("_rank", F.row_number().over(final)).filter(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")
