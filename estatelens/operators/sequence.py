"""Per-key sequence scans that stay balanced when one key is huge.

Many jobs need, for every sighting, a value from the rows of the same listing
that came before it: the last known price, or simply the previous row's price.
A window partitioned by the listing key would put every row of a listing into
one task, and one listing can hold a large share of all sightings.

``with_prior`` splits each key's rows into time chunks (one hour by default)
and runs the window per ``(key, chunk)``.  A small per-chunk summary (the last
value of each chunk) is carried forward across chunks with a second window over
the summaries only, then joined back.  The result equals the plain window over
the whole key, but no task ever holds more than one key-chunk of rows.  The rule
is the same for every key and every input size; ``chunk_seconds`` sets it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Time span of one chunk: an hour of one listing's sightings stays small, however often it is seen.
CHUNK_SECONDS = 3_600
CHUNK = "_chunk"


@dataclass(frozen=True)
class Prior:
    """A value to look up from earlier rows of the same key.

    ``skip_nulls=True``: the last non-null earlier value.
    ``skip_nulls=False``: the value of the row just before (may be null).
    """

    source: str
    skip_nulls: bool = True


def chunk_of(ts_col: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(chunk_seconds * 1_000_000)).cast("bigint")


def group_columns(df: DataFrame, keys: list[str]) -> tuple[list[Column], list[str]]:
    """Non-null stand-ins for ``keys``: the value with nulls filled, and a null flag.

    Grouping on them equals grouping on ``keys`` with null as one group, while
    joins on them stay plain equi-joins that keep the rows' partitioning.
    """
    cols, names = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        filler = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
        cols += [F.coalesce(F.col(k), filler).alias(f"_key{i}"), F.col(k).isNull().alias(f"_key{i}_null")]
        names += [f"_key{i}", f"_key{i}_null"]
    return cols, names


def drop_copies(df: DataFrame, unique: str = "seq") -> DataFrame:
    """Rows equal in ``unique`` are copies of one event; keep one."""
    return df.dropDuplicates([unique])


def with_prior(
    df: DataFrame,
    keys: list[str],
    priors: dict[str, Prior],
    ts_col: str = "observed_at",
    tie_col: str = "seq",
    chunk_seconds: int = CHUNK_SECONDS,
    dedupe: bool = True,
    first_flag: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``priors`` holding the value from earlier rows.

    Rows are ordered per key by ``(ts_col, tie_col)``.  With ``dedupe`` the copies
    of one row (same key and ``tie_col``) are dropped inside the same exchange.
    ``first_flag`` names an optional boolean column: true on each key's first row.
    """
    key_cols, group = group_columns(df, keys)
    part = [*group, CHUNK]
    chunked = df.select("*", *key_cols, chunk_of(ts_col, chunk_seconds).alias(CHUNK))
    # One exchange on (key, chunk) serves the de-duplication and the window; the
    # hot key is spread over its chunks.
    rows = chunked.repartition(*part)
    if dedupe:
        rows = rows.dropDuplicates([*part, *keys, tie_col])

    order = F.struct(F.col(ts_col), F.col(tie_col))
    w = Window.partitionBy(*part).orderBy(ts_col, tie_col)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    summary_aggs = []
    for name, p in priors.items():
        if p.skip_nulls:
            summary_aggs.append(
                F.max_by(F.col(p.source), F.when(F.col(p.source).isNotNull(), order)).alias(f"_last_{name}")
            )
        else:
            summary_aggs.append(F.max_by(F.struct(F.col(p.source).alias("v")), order).alias(f"_last_{name}"))
    # The chunk summary aggregates straight from the scan, partially before its
    # exchange; copies of a row carry equal values, so they need no dedupe here.
    summary = chunked.groupBy(*part).agg(*summary_aggs)

    ws = Window.partitionBy(*group).orderBy(CHUNK)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.lag(F.lit(True)).over(ws).alias("_earlier_chunk")]
    for name, p in priors.items():
        if p.skip_nulls:
            carry_cols.append(F.last(f"_last_{name}", ignorenulls=True).over(ws_before).alias(f"_carry_{name}"))
        else:
            carry_cols.append(F.lag(f"_last_{name}").over(ws).alias(f"_carry_{name}"))
    carry = summary.select(*part, *carry_cols)

    rn = F.row_number().over(w)
    within_cols = [rn.alias("_rn")]
    for name, p in priors.items():
        if p.skip_nulls:
            within_cols.append(F.last(p.source, ignorenulls=True).over(before).alias(f"_within_{name}"))
        else:
            within_cols.append(F.lag(p.source).over(w).alias(f"_within_{name}"))
    windowed = rows.select("*", *within_cols)

    joined = windowed.join(carry, on=part, how="left")
    out_cols = []
    for name, p in priors.items():
        if p.skip_nulls:
            out_cols.append(F.coalesce(F.col(f"_within_{name}"), F.col(f"_carry_{name}")).alias(name))
        else:
            out_cols.append(
                F.when(F.col("_rn") > 1, F.col(f"_within_{name}")).otherwise(F.col(f"_carry_{name}.v")).alias(name)
            )
    if first_flag:
        out_cols.append(((F.col("_rn") == 1) & F.col("_earlier_chunk").isNull()).alias(first_flag))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out_cols)
