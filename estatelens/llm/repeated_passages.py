"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

Each string of :data:`MATCH_BYTES` bytes is filed under its anchor: the run of
:data:`ANCHOR_BYTES` bytes in it whose hash is smallest. Equal strings have equal
anchors, so only strings under repeated anchors need comparing. Neighbouring
strings mostly share their anchor and travel as one row, a stretch. If a whole
stretch occurs again, all its strings do. Where stretches under one anchor
differ, at the ends of a repeated passage, they are cut into blocks of
:data:`BLOCK` neighbouring strings. All strings of a block share its core, so a
block whose core occurs once is settled, and the strings of the others differ
only in the few bytes before and after the core.

Sorting all suffixes of a corpus, with ranks to settle long ties, finds the
same strings, but moves a row for every byte of text between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import table, text_slices, whole_text, written

MATCH_BYTES = 200
ANCHOR_BYTES = 64
#: Longer texts are looked through in pieces that overlap.
PIECE_BYTES = 2_000_000
#: Neighbouring strings that are compared together before they are compared alone.
BLOCK = 16

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
STRETCH = "row long, anchor long, content long, lead int, first int, n int"
STRETCH_BLOCK = "row long, anchor long, core long, first int, n int, before binary, after binary"


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


def _run_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` bytes."""
    n = len(text)
    powers, inverse = _powers(1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[text] * powers[:n], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * inverse[: n - width + 1]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each ``width`` neighbouring values, the first of several."""
    n, bits = len(values), np.uint64(24)
    packed = (values >> bits << bits) | np.arange(n, dtype=np.uint64)
    rows = np.concatenate([packed, np.full(-n % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[: n - width + 1], onward[width - 1 : n]) & np.uint64((1 << 24) - 1)).astype(np.int64)


def _pieces(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Text number, position and bytes of the pieces of all texts that can hold a string, in lists of bounded size."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - MATCH_BYTES + 1, PIECE_BYTES):
            held.append((i, at, text[at : at + PIECE_BYTES + MATCH_BYTES - 1]))
            size += len(held[-1][2])
            if size >= PIECE_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def stretches(texts: list[bytes]) -> list[np.ndarray]:
    """Of each stretch in ``texts``: text number, anchor hash, content hash, bytes from its first string to the anchor, first string, number of strings."""
    found = [_stretches(pieces) for pieces in _pieces(texts)]
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 6


def _stretches(pieces: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    from xxhash import xxh3_64_intdigest

    joined = b"".join(p for _, _, p in pieces)
    sizes = np.array([len(p) for _, _, p in pieces])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    hashes = _run_hashes(np.frombuffer(joined, dtype=np.uint8), ANCHOR_BYTES)
    anchors = _smallest(hashes, MATCH_BYTES - ANCHOR_BYTES + 1)
    # A stretch ends where the anchor changes, where a piece begins, and where strings would reach into the next piece.
    new = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    new[begins[begins < len(anchors)]] = True
    ends = begins + sizes - MATCH_BYTES + 1
    new[ends] = True
    cuts = np.flatnonzero(new)
    first, last = cuts[:-1], cuts[1:]
    own = np.searchsorted(begins, first, side="right") - 1
    inside = first < ends[own]
    first, last, own = first[inside], last[inside], own[inside]
    content = np.array([xxh3_64_intdigest(joined[a : b + MATCH_BYTES - 1]) for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64)
    text, at = np.array([[i, at] for i, at, _ in pieces]).T
    anchor = anchors[first]
    return [text[own], hashes[anchor].view(np.int64), content.view(np.int64), anchor - first, first - begins[own] + at[own], last - first]


def _all_stretches(docs: DataFrame) -> DataFrame:
    def find(batches):
        import pyarrow as pa

        for batch in batches:
            for at, texts in text_slices(batch.column(1), 2_000_000):
                text, *rest = stretches(texts)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                columns = [batch.column(0).take(pa.array(text + at)), *(pa.array(c, k) for c, k in zip(rest, kinds))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "anchor", "content", "lead", "first", "n"])

    return docs.select("row", "text").mapInArrow(find, STRETCH)


def _packed(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs``, all long, with compressed texts, which take less room on their way to other machines."""

    def pack(batches):
        import pyarrow as pa
        import zstandard

        packer = zstandard.ZstdCompressor()
        for batch in batches:
            for at, texts in text_slices(batch.column(len(keep))):
                kept = [c.slice(at, len(texts)) for c in batch.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array([packer.compress(t) for t in texts], pa.binary())], [*keep, "packed"])

    return docs.select(*keep, "text").mapInArrow(pack, ", ".join([f"{c} long" for c in keep] + ["packed binary"]))


def blocks(text: bytes, lead: int, first: int, n: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """The blocks of one stretch: hash of the core, first string, number of strings, bytes before and after the core."""
    from xxhash import xxh3_64_intdigest

    anchor = first + lead
    for number in range((lead - n + 1) // BLOCK, lead // BLOCK + 1):
        core = anchor - number * BLOCK
        end = core + MATCH_BYTES - BLOCK + 1
        low, high = max(first, core - BLOCK + 1), min(first + n - 1, core)
        yield xxh3_64_intdigest(text[core:end], seed=number), low, high - low + 1, text[low:core], text[end : high + MATCH_BYTES]


def _blocks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The blocks of all ``wanted`` stretches."""

    def cut(batches):
        import pyarrow as pa
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        schema = pa.schema([("row", pa.int64()), ("anchor", pa.int64()), ("core", pa.int64()), ("first", pa.int32()), ("n", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])

        def batch_of(rows):
            row, anchor, core, *rest = zip(*rows)
            columns = [row, anchor, np.array(core, np.uint64).view(np.int64), *rest]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        rows = []
        for batch in batches:
            for row, packed, wanted in zip(*batch.columns):
                text, row = unpacker.decompress(packed.as_py()), row.as_py()
                for s in wanted.as_py():
                    rows += [(row, s["anchor"], *block) for block in blocks(text, s["lead"], s["first"], s["n"])]
                    if len(rows) >= 20_000:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    lists = wanted.groupBy("row").agg(F.collect_set(F.struct("anchor", "lead", "first", "n")).alias("wanted"))
    return _packed(docs, "row").join(lists, "row").select("row", "packed", "wanted").mapInArrow(cut, STRETCH_BLOCK)


def _compared(rows: DataFrame, place: list[str], content: list[str], purpose: str) -> tuple[DataFrame, DataFrame]:
    """Rows that occur again whole, and one row for each content where a place has several."""
    own = [c for c in rows.columns if c not in place + content]
    contents = written(rows.groupBy(*place, *content).agg(F.count("*").alias("times"), F.min(F.struct(*own)).alias("one")), purpose)
    whole = rows.join(contents.where("times > 1").select(*place, *content), [*place, *content], "left_semi").select("row", "first", "n")
    several = contents.groupBy(*place).agg(F.count("*").alias("contents")).where("contents > 1")
    return whole, contents.join(several, place, "left_semi").select(*place, *content, "one.*")


def _strings(wanted: DataFrame) -> DataFrame:
    """``row``, ``anchor``, ``first`` and ``content`` of every single string in the ``wanted`` blocks."""
    each = wanted.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    reach = F.length("before") - F.col("i")  # bytes of the string that lie before the core
    before = F.substring("before", F.col("i") + 1, F.lit(BLOCK))
    after = F.substring("after", F.lit(1), BLOCK - 1 - reach)
    return each.select("row", "anchor", (F.col("first") + F.col("i")).alias("first"), F.xxhash64("core", reach, before, after).alias("content"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``row``, ``first`` and ``n``: runs of string starts of which each string also starts somewhere else."""
    often = written(_all_stretches(docs).groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchors")
    found = written(_all_stretches(docs).join(often, "anchor", "left_semi"), "stretches")
    whole, differing = _compared(found, ["anchor"], ["content"], "stretch-contents")
    parts = written(_blocks(docs, differing), "blocks")
    whole_parts, differing = _compared(parts, ["anchor", "core"], ["before", "after"], "block-contents")
    strings = written(_strings(differing), "strings")
    again = strings.groupBy("anchor", "content").agg(F.count("*").alias("times")).where("times > 1")
    single = strings.join(again, ["anchor", "content"], "left_semi").select("row", "first", F.lit(1).alias("n"))
    return whole.unionByName(whole_parts).unionByName(single)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``kept`` (bytes left, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    A byte goes if a string of :data:`MATCH_BYTES` bytes over it also starts anywhere else, in the same text or another.
    Texts are UTF-8 bytes, null as none; shorter texts stay whole. Rows are told apart by a 64-bit hash of id and text,
    so ids may be missing or shared; of a row that is there twice, every string is repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def cut(batches):
        import pyarrow as pa
        import zstandard

        unpacker = zstandard.ZstdDecompressor()
        names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 1 else pa.int64()) for i, c in enumerate(zip(*rows))], names)
        rows, size = [], 0
        for batch in batches:
            for doc_id, packed, runs in zip(*batch.columns):
                text, parts, end, n = unpacker.decompress(packed.as_py()), [], 0, 0
                for first, strings in sorted((r["first"], r["n"]) for r in runs.as_py() or ()):
                    if first > end or not n:
                        parts.append(text[end:first])
                        n += 1
                    end = max(end, first + strings + MATCH_BYTES - 1)
                kept = b"".join([*parts, text[end:]])
                rows.append((doc_id.as_py(), kept, len(text), len(text) - len(kept), n))
                size += len(kept)
                if size >= 1_000_000 or len(rows) >= 10_000:
                    yield batch_of(rows)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows)

    runs = repeated_strings(docs).groupBy("row").agg(F.collect_set(F.struct("first", "n")).alias("runs"))
    return _packed(docs, "row", "doc_id").join(runs, "row", "left").select("doc_id", "packed", "runs").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that the corpus repeats."""
    found = without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
