"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into six blocks. Two of them that differ in at most four
bits agree in at least two blocks, so each pair of blocks is a key under which
they meet. All fingerprints of one key form a shard: a small BK-tree, built and
searched where the shard lies. Shards report one link per fingerprint, not all
pairs, and the links are joined to groups in Spark.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import in_map, map_texts, member_map, table, written
from estatelens.llm.groups import connected

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: (lowest bit, bits) of the six blocks of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed integer: each bit is set if it is in over half the shingle hashes.

    Words are lower-cased (A-Z) and joined by single blanks; a text of fewer words is one shingle, one without words gives 0.
    """
    from itertools import accumulate

    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = starts[min(shingle_words, len(words)) :]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip(starts, last)], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``fingerprint`` (long) of each whole text; null counts as empty."""
    return map_texts(docs, keep, "fingerprint long", lambda: lambda texts: [[simhash(t, shingle_words) for t in texts]], text_col)


class BKTree:
    """Fingerprints (unsigned) under a root; each child hangs at its distance in bits from the parent."""

    def __init__(self, root: int):
        self.nodes: list[tuple[int, dict[int, int]]] = [(root, {})]

    def add(self, value: int) -> None:
        at = 0
        while True:
            node, children = self.nodes[at]
            distance = (node ^ value).bit_count()
            if distance not in children:
                children[distance] = len(self.nodes)
                self.nodes.append((value, {}))
                return
            at = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, by order of adding, of all values at most ``radius`` bits away."""
        found, todo = [], [0]
        while todo:
            at = todo.pop()
            node, children = self.nodes[at]
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            # By the triangle inequality nothing near hangs on another edge.
            todo += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the values within ``radius`` bits of each other: at most one for each value."""
    tree, parent, links = BKTree(values[0]), [0], []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, value in enumerate(values[1:], 1):
        parent.append(i)
        for near in tree.within(value, radius):
            a, b = top(near), top(i)
            if a != b:
                parent[b] = a
                links.append((values[near], value))
        tree.add(value)
    return links


def link_fingerprints(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs in ``fingerprint``, enough to join all that are within ``radius`` bits."""
    if radius > len(BLOCKS) - 2:
        raise ValueError(f"at most {len(BLOCKS) - 2} bits: beyond, near fingerprints may share no pair of blocks")

    def block(i: int):
        low, bits = BLOCKS[i]
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << bits) - 1)), bits

    keys = []
    for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
        (a, _), (b, bits) = block(i), block(j)
        keys.append(F.lit(k << 32) + F.shiftleft(a, bits) + b)
    shards = values.select(F.explode(F.array(*keys)).alias("shard"), "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")

    def search(batches):
        import pyarrow as pa

        def links(shard, values):
            edges = np.flatnonzero(np.diff(shard)) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(shard)]])
            found = [x for a, b in zip(starts, ends) if b - a > 1 for x in shard_links(values[a:b].view(np.uint64).tolist(), radius)]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"])

        shard = value = np.zeros(0, np.int64)
        for batch in batches:
            shard = np.concatenate([shard, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy()])
            if len(shard) and shard[0] != shard[-1]:
                whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on in the next batch
                yield links(shard[:whole], value[:whole])
                shard, value = shard[whole:], value[whole:]
        if len(shard):
            yield links(shard, value)

    return shards.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row of ``docs``: the columns ``keep``, ``doc_id`` among them, ``fingerprint`` (long), ``group`` and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the document's own included, and null in a group without ids. ``group`` is one of the
    group's fingerprints. Texts without words share fingerprint 0 and a group.
    """
    marked = written(fingerprints(docs, list(keep), shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected(link_fingerprints(distinct, radius))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    joined = joined.withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "group").select("fingerprint", "group", "component_id")
    return marked.join(written(named, "fingerprint-groups"), "fingerprint").select(*keep, "fingerprint", "group", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the smallest id, rows without one last, then by the text's hash.

    Rows are told apart by id and text, so ids may be missing or shared. Of rows that agree in both, any one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    grouped = written(near_duplicates(docs.select("doc_id", "text", row.alias("_row")), keep=("doc_id", "_row")).select("_row", "group"), "grouped")
    first = grouped.groupBy("group").agg(F.min("_row").alias("first"))
    judged = grouped.join(first, "group").groupBy("_row").agg(F.first(F.col("_row") == F.col("first")).alias("_stays"), F.count("*").alias("n"))
    judged = written(judged.where("not _stays or n > 1").select("_row", "_stays"), "judged-rows")
    held = docs.sparkSession.sparkContext.broadcast(member_map(judged.select(F.xxhash64("_row").alias("node"))))

    @F.pandas_udf("boolean")
    def may_be_judged(keys: pd.Series) -> pd.Series:
        return pd.Series(in_map(held.value, keys.to_numpy()))

    # Most rows are alone in their group. Their texts stay where they are; only the others are joined with what was decided.
    rows = docs.withColumn("_row", row).withColumn("_judged", may_be_judged(F.xxhash64("_row")))
    left = rows.where("_judged").join(judged, "_row", "left").where("_stays is null or _stays").dropDuplicates(["_row"])
    return rows.where("not _judged").select(*docs.columns).unionByName(left.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and its group of near-duplicates."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
