"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function orders the shingles of all texts; the smallest ``SKETCH`` hashes of a text are its sketch. Texts that
are similar enough share most of their sketches, so they meet in the inverted list of a value that both hold. Which
values a text is listed under follows from one order of all values, rare ones first: texts that share enough values also
share one among their first few. Thus passages that many documents quote make no long lists.

In each list, the text that needs the fewest rarer values to get there is the centre, and all others are compared with it.
For a group of copies of one text, that is the text itself. Texts are listed under a few more values than that takes, so
similar ones meet several times. Those that meet texts of other groups as often as that get larger sketches, which tell how
many values they can share at most, and those that can share enough meet in pairs. Every comparison estimates the similarity from the union of two sketches and, if that is near
enough, works it out from the full sets.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import in_map, map_texts, member_map, table, written
from estatelens.llm.groups import connected

SHINGLE_WORDS = 4
#: Texts are linked from this share of common shingles on, in percent.
PERCENT = 80
SKETCH = 256
#: The same for texts whose list holds several groups; it covers most texts whole.
LARGE_SKETCH = 4096
#: So many values of both sketches are compared before the texts themselves are moved.
HEAD = 64
SEED = 42
#: Standard deviations by which an estimate may fall short; a linked pair fails it about once in a million.
DOUBT = 5
#: Values are counted in so many classes to find out which ones are rare. The fewer values share a class, the better
#: do passages stand out that some dozens of texts have in common, and the fewer texts meet because of them.
CLASSES = 1 << 21
#: Classes that travel in one row.
BLOCK = 1 << 12
#: So many times more than once do similar texts meet in the lists, if they have that many values in common. A quoted
#: passage makes fewer meetings, so the texts that only quote the same one are told from those that are similar.
SPARE = 16
#: Texts compared with one copy of their centre.
MEMBERS = 512


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> set[bytes]:
    """The distinct shingles of a text: words lower-cased (A-Z) and joined by blanks. Fewer words are one shingle; none give none."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))


def sketch(found: set[bytes], size: int = SKETCH) -> np.ndarray:
    """The smallest hashes of a set of shingles, ascending."""
    from xxhash import xxh64_intdigest

    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in found), np.uint64, len(found))
    if len(hashes) > size:
        hashes = np.partition(hashes, size - 1)[:size]
    return np.sort(hashes)


def estimate(a: str, b: str, size: int = SKETCH) -> Column:
    """The Jaccard similarity of two sets by their sketches: the share of common values in the smallest ``size`` of both together."""
    # Hashes are unsigned: with the top bit turned over, they sort as signed numbers do.
    top_bit = F.lit(-(1 << 63))
    both = F.slice(F.array_sort(F.transform(F.array_union(a, b), lambda v: v.bitwiseXOR(top_bit))), 1, size)
    common = F.array_intersect(F.transform(both, lambda v: v.bitwiseXOR(top_bit)), F.array_intersect(a, b))
    return F.coalesce(F.try_divide(F.size(common), F.size(both)), F.lit(0.0))


def _sampled_share(percent: int, size: int) -> int:
    """Common values that the union's sketch of two similar sets holds at least, if the union is larger than a sketch."""
    share = percent / 100
    return max(1, math.floor(size * share - DOUBT * math.sqrt(size * share * (1 - share))))


def _listed(n: int, percent: int, size: int, spare: int = 0) -> int:
    """Under how many of its values a text of ``n`` shingles is listed, so that it meets every similar one ``spare`` times more than once."""
    common = -(-n * percent // 100)
    if n * 100 > size * percent:
        common = min(common, _sampled_share(percent, size))
    return min(n, size) - common + 1 + min(spare, common - 1)


def _meetings(n: Column, percent: int, size: int, spare: int) -> Column:
    """How often a text of ``n`` shingles meets every similar one at least, if all are listed with ``spare``."""
    return F.least(F.lit(spare + 1), F.ceil(n * percent / 100), F.lit(_sampled_share(percent, size)))


def _may_link(a: str, b: str, percent: int, size: int) -> Column:
    """Whether texts that first meet at places ``a_place`` and ``b_place`` of their values can still share enough of them."""
    n_a, n_b = F.col(f"{a}_n"), F.col(f"{b}_n")
    near_size = (n_a * 100 >= n_b * percent) & (n_b * 100 >= n_a * percent)
    left = F.least(F.least(n_a, F.lit(size)) - F.col(f"{a}_place"), F.least(n_b, F.lit(size)) - F.col(f"{b}_place"))
    whole = (n_a + n_b) * 100 <= size * (100 + percent)
    needed = F.when(whole, F.ceil((n_a + n_b) * percent / (100 + percent))).otherwise(_sampled_share(percent, size))
    return near_size & (left >= needed)


def value_counts(marked: DataFrame) -> np.ndarray:
    """How often the sketches' values fall into each of :data:`CLASSES` classes: an array of fixed size."""

    def count(batches):
        import pyarrow as pa

        total = np.zeros(CLASSES, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() & (CLASSES - 1), minlength=CLASSES)
        # All low bytes come first, then the next ones: most counts are small, so the rest is zeros, which shuffle as nothing.
        blocks = total.astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def merge(batches):
        import pyarrow as pa

        total = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.ascontiguousarray(np.frombuffer(counts.as_buffer(), np.uint8).reshape(4, BLOCK).T).view("<u4")[:, 0]
                total[block] = total.get(block, 0) + found.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "counts"])

    kind = "block long, counts binary"
    merged = marked.select("sketch").mapInArrow(count, kind).repartition("block").mapInArrow(merge, kind).toArrow()
    total = np.zeros((CLASSES // BLOCK, BLOCK), np.float32)
    for block, counts in zip(merged["block"].to_pylist(), merged["counts"]):
        total[block] = np.frombuffer(counts.as_buffer(), np.float32)
    return total.ravel()


def value_lists(marked: DataFrame, percent: int, size: int, spare: int = 0) -> DataFrame:
    """The inverted lists: ``value``, ``node``, ``n`` and ``place``, the value's place among those of the text, rare ones first."""
    shared = marked.sparkSession.sparkContext.broadcast(value_counts(marked))

    def places(batches):
        import pyarrow as pa

        counts, seen = shared.value, set()
        for batch in batches:
            # Copies of a text are listed once by each task, so that a large group of copies doesn't gather under its values.
            batch = batch.filter(pa.array([not (n in seen or seen.add(n)) for n in batch.column(0).to_pylist()], pa.bool_()))
            nodes, sizes, sketches = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            values, ends = sketches.flatten().to_numpy(), sketches.offsets.to_numpy() - sketches.offsets[0].as_py()
            row = np.repeat(np.arange(len(nodes)), np.diff(ends))
            order = np.lexsort((values, counts[values & (CLASSES - 1)], row))
            place = np.arange(len(values)) - ends[row]
            kept = place < np.array([_listed(n, percent, size, spare) for n in sizes.tolist()], np.int64)[row]
            row = row[kept]
            columns = [values[order][kept], nodes[row], sizes[row], place[kept].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "node", "n", "place"])

    listed = marked.where("n > 0").select("node", "n", "sketch").mapInArrow(places, "value long, node long, n int, place int")
    # Dealt by value for the duplicates too: those who go through the lists need no second shuffle.
    return listed.repartition("value").distinct()


def _sketches(texts: DataFrame, keep: list[str], shingle_words: int, size: int) -> DataFrame:
    """The columns ``keep`` of ``texts``, with the number of shingles ``n`` and the ``sketch`` of each text."""

    def sketched():
        def measure(texts):
            sets = [shingles(t, shingle_words) for t in texts]
            return [[len(s) for s in sets], [sketch(s, size).view(np.int64) for s in sets]]

        return measure

    return map_texts(texts, keep, "n int, sketch array<bigint>", sketched)


def _among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows``, ``node`` first, of the texts in ``nodes``, and few others; no row is moved for it."""
    shared = rows.sparkSession.sparkContext.broadcast(member_map(nodes))

    def pick(batches):
        import pyarrow as pa

        for batch in batches:
            yield batch.filter(pa.array(in_map(shared.value, batch.column(0).to_numpy())))

    return rows.mapInArrow(pick, rows.schema)


def _texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the texts in ``nodes``, each once; the others are left where they are."""
    found = _among(docs.select(F.xxhash64("text").alias("node"), "text"), nodes)
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _least_estimate(percent: int, size: int) -> float:
    """The estimate that sketches of ``size`` give at least for similar texts."""
    share = percent / 100
    return share - DOUBT * math.sqrt(share * (1 - share) / size)


def likely(pairs: DataFrame, marked: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` that the first values of both sketches don't rule out."""
    pairs = written(pairs, "met-pairs")
    nodes = pairs.select(F.explode(F.array("centre", "node")).alias("node"))
    heads = _among(marked.select("node", F.slice("sketch", 1, HEAD).alias("head")), nodes).dropDuplicates(["node"])
    both = pairs.join(heads, "node").join(heads.toDF("centre", "centre_head"), "centre")
    return both.where(estimate("head", "centre_head", HEAD) >= _least_estimate(percent, HEAD)).select("centre", "node")


def links(docs: DataFrame, marked: DataFrame, pairs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Those of the ``pairs`` (``centre``, ``node``) of texts that are similar enough, as ``a`` and ``b``.

    A centre's texts are split over as many copies of it as they need, so that none gathers in one task.
    """
    pairs = written(likely(pairs, marked, percent), "pairs")
    texts = written(_texts(docs, pairs.select(F.explode(F.array("centre", "node")).alias("node")).distinct()), "texts")
    copies = pairs.groupBy("centre").agg(F.ceil(F.count("*") / MEMBERS).alias("copies"))
    members = pairs.join(copies, "centre").select("centre", F.pmod(F.xxhash64("node"), "copies").alias("copy"), F.col("node"), F.lit(1).alias("role"))
    centres = copies.select("centre", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.col("centre").alias("node"), F.lit(0).alias("role"))
    rows = members.unionByName(centres).join(texts, "node").select("centre", "copy", "role", "node", "text")

    def compare(batches):
        import pyarrow as pa

        centre = full = None
        for batch in batches:
            found = []
            for role, node, text in zip(*(batch.column(i) for i in (2, 3, 4))):
                own = shingles(text.as_py().encode(), shingle_words)
                if role.as_py() == 0:
                    centre, full = node.as_py(), own
                    continue
                common = len(full & own)
                if 100 * common >= percent * (len(full) + len(own) - common):
                    found.append((centre, node.as_py()))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    grouped = rows.repartition("centre", "copy").sortWithinPartitions("centre", "copy", "role")
    return written(grouped.mapInArrow(compare, "a long, b long"), "near-pairs")


def shared_lists(marked: DataFrame, percent: int, size: int) -> DataFrame:
    """The inverted lists that hold several texts, with the ``centre`` of each: its ``node``, ``n`` and ``place``."""
    by_value = Window.partitionBy("value")
    central = F.first(F.struct("node", "n", "place")).over(by_value.orderBy("place", "node").rowsBetween(Window.unboundedPreceding, 0))
    # A value that one text alone holds lists nothing.
    lists = value_lists(marked, percent, size, SPARE).withColumn("centre", central)
    lists = lists.withColumn("next", F.lead("node").over(by_value.orderBy("place", "node")))
    return lists.where("centre.node != node or next is not null").drop("next")


def undecided(shared: DataFrame, groups: DataFrame, percent: int, size: int) -> DataFrame:
    """``node`` and ``group`` of the texts that may be similar to one of another group that they were not compared with.

    A list's centre has met all others. Similar texts have sizes of the same class or of neighbouring ones, and they share
    several lists, whoever is the centre there.
    """
    size_class = F.floor(F.log(F.col("n")) / -math.log(percent / 100))
    member = F.col("centre.node") != F.col("node")
    grouped = shared.select("value", "node", "n", member.alias("member"), size_class.alias("class")).join(groups, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "node"))
    around = grouped.withColumn("class", F.explode(F.array(*(F.col("class") + d for d in (-1, 0, 1))))).groupBy("value", "class")
    members = F.when(F.col("member"), F.col("group"))
    mixed = around.agg(F.min("group").alias("low"), F.max("group").alias("high"), (F.min(members) != F.max(members)).alias("untried"))
    met = grouped.join(mixed.where("low != high").select("value", "class", "untried"), ["value", "class"])
    often = met.groupBy("node", "group", "n").agg(F.count("*").alias("times"), F.max(F.col("member") & F.col("untried")).alias("untried"))
    return often.where(F.col("untried") & (F.col("times") >= _meetings(F.col("n"), percent, size, SPARE))).select("node", "group")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH, large_size: int = LARGE_SKETCH) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Rows are linked if they have at least ``percent`` of their distinct shingles in common; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included. Texts without words are linked with nothing, not even each other.
    Rows that share an id or have none are judged by their texts like all others; a null id is never a group's smallest
    unless the group has no other. Equal texts are known by a 64-bit hash.
    """

    keyed = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    marked = written(_sketches(keyed, ["doc_id", "node"], shingle_words, size), "sketches")
    shared = written(shared_lists(marked, percent, size), "value-lists")
    near = shared.where("centre.node != node").select("node", F.col("n").alias("b_n"), F.col("place").alias("b_place"), F.col("centre.node").alias("centre"), F.col("centre.n").alias("a_n"), F.col("centre.place").alias("a_place"))
    first = near.where(_may_link("a", "b", percent, size)).select("centre", "node").distinct()
    found = links(docs, marked, first, percent, shingle_words)
    groups = connected(found)

    unsure = written(undecided(shared, groups, percent, size), "unsure-texts")
    marked_again = written(_sketches(_texts(docs, unsure.select("node")), ["node"], shingle_words, large_size), "large-sketches")
    open_lists = written(value_lists(marked_again, percent, large_size).join(unsure, "node"), "open-lists")
    a, b = (open_lists.select("value", *(F.col(c).alias(f"{s}_{c}") for c in ("node", "n", "place", "group"))) for s in "ab")
    apart = (F.col("a_group") != F.col("b_group")) & (F.struct("a_n", "a_node") < F.struct("b_n", "b_node"))
    met = a.join(b, "value").where(apart & _may_link("a", "b", percent, large_size))
    rest = met.select(F.col("a_node").alias("centre"), F.col("b_node").alias("node")).distinct()
    tried = first.unionByName(first.select(F.col("node").alias("centre"), F.col("centre").alias("node")))
    more = links(docs, marked, rest.join(tried, ["centre", "node"], "left_anti"), percent, shingle_words)
    groups = connected(found.unionByName(more))

    rows = marked.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "node").join(groups, "node", "left")
    rows = rows.withColumn("group", F.coalesce("group", "node"))
    smallest = rows.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    named = rows.join(smallest, "group", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_sketch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles, its group of near-duplicates, and whether it is the one to keep."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
