"""Helpers shared by the text operators: table scans and written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens.session import checkpoint_root

#: Maximal runs of these characters are the words of a text: all but blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a map of keys (8 MB).
MAP_BITS = 1 << 26


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of this run alone, in the storage that driver and executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/estatelens-llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table and read again, so that lost executors never cause earlier steps to run anew."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of ``doc_id`` as text, modulo ``divisor``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def whole_text(name: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def text_slices(texts, most_bytes: int = 1_000_000) -> Iterable[tuple[int, list[bytes]]]:
    """An Arrow column of texts as lists of UTF-8 texts (null: empty) of bounded size, each with its first row."""
    import pyarrow as pa

    binary = texts.cast(pa.binary())
    at, size, held = 0, 0, []
    for i, text in enumerate(binary):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= most_bytes:
            yield at, held
            at, size, held = i + 1, 0, []
    if held:
        yield at, held


def map_texts(docs: DataFrame, keep: list[str], fields: str, open_worker: Callable[[], Callable[[list[bytes]], list]], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``fields`` worked out from the texts, one row per row.

    ``open_worker`` runs once per task and gives the function from a list of UTF-8 texts (null: empty) to one
    sequence of values per field. A field takes the place of a kept column of the same name.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([*(docs.schema[c] for c in keep), *new])
    kinds = [f.dataType.simpleString() for f in new]

    def run(batches):
        import pyarrow as pa

        arrow = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "array<double>": pa.list_(pa.float64()), "array<bigint>": pa.list_(pa.int64())}
        work = None
        for batch in batches:
            work = work or open_worker()
            for at, texts in text_slices(batch.column(len(keep))):
                found = [pa.array(v, arrow[k]) for v, k in zip(work(texts), kinds)]
                kept = [c.slice(at, len(texts)) for c in batch.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays([*kept, *found], schema.names)

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def member_map(keys: DataFrame) -> np.ndarray:
    """A bit map of fixed size that holds every ``node`` (64-bit hashes); others may seem to be in it."""
    bit = F.pmod("node", F.lit(MAP_BITS))
    words = keys.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {MAP_BITS}) % 64 as int))")).alias("bits")).toArrow()
    held = np.zeros(MAP_BITS // 64, np.int64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    return held.view(np.uint64)


def in_map(held: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Which of the ``nodes`` may be in a :func:`member_map`; all that are, and few others while the map is sparse."""
    bit = (nodes % MAP_BITS).astype(np.uint64)
    return (held[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
