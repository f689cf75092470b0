"""Sketch-based near-duplicates against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

from estatelens.llm import bottom_sketches


def _plain_set(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))}


def _plain_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: _plain_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def _copies(rng: random.Random) -> list[str]:
    """Texts of several lengths, each with copies that differ in a few words, and all with one common opening."""
    texts = []
    opening = [f"o{i}" for i in range(12)]
    for length in (6, 40, 150, 700):
        for _ in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            texts += [" ".join(opening + base)] * 2
            for i in range(14):
                words = list(base)
                for _ in range(1 + i * length // 250):
                    words[rng.randrange(length)] = f"C{rng.randrange(10**6)}"
                texts.append(" \n".join(opening + words))
    return texts


def test_documents_group_as_by_all_pairs(spark, odd_documents):
    texts = [r.text for r in odd_documents.collect()] + _copies(random.Random(4)) + ["One two", "one  TWO", "one two three"]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, node string, n long").repartition(4)
    want = _plain_groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in bottom_sketches.near_duplicates(docs).collect()}
    assert got == want
    sizes = [list(c for _, c in want.values()).count(i) for i in want]
    assert max(sizes) > 5 and sizes.count(1) > 10


def test_texts_linked_only_through_a_third_one_share_its_group(spark):
    base = [f"w{i}" for i in range(103)]
    left, right = ["X", "Y", *base[2:]], [*base[:-9], *(f"z{i}" for i in range(9))]
    rows = [(9, " ".join(left)), (5, " ".join(base)), (7, " ".join(right))]
    want = _plain_groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in bottom_sketches.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want and {c for _, c in want.values()} == {5}


def test_texts_that_only_quote_the_same_passage_are_not_compared_further(spark):
    rng = random.Random(7)
    passage = " ".join(f"q{i}" for i in range(12))
    quoting = [" ".join([passage, *(f"w{rng.randrange(10**9)}" for _ in range(200))]) for _ in range(12)]
    base = [f"b{i}" for i in range(200)]
    similar = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (20, 90, 160)]
    docs = spark.createDataFrame([(t,) for t in quoting + similar], "text string").selectExpr("xxhash64(text) node", "text")
    marked = bottom_sketches._sketches(docs, ["node"], 4, 256).localCheckpoint()
    nodes = {r.text: r.node for r in docs.collect()}
    shared = bottom_sketches.shared_lists(marked, 80, 256)
    found = {r.node for r in bottom_sketches.undecided(shared, spark.createDataFrame([], "node long, group long"), 80, 256).collect()}
    assert len(found) >= 2 and found <= {nodes[t] for t in similar}


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_texts(spark):
    rows = [(None, "a b c d e"), (4, "A b c d e"), (4, "other words than those"), (None, "alone in the world"), (2, None)]
    found = bottom_sketches.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str)
    assert got == sorted([(None, 2, 4), (4, 2, 4), (4, 1, 4), (None, 1, None), (2, 0, 2)], key=str)


def test_no_documents(spark, no_documents):
    assert bottom_sketches.near_duplicates(no_documents).count() == 0


def test_sketches_estimate_the_similarity_of_small_sets_exactly(spark):
    small, shifted = {b"%d" % i for i in range(100)}, {b"%d" % i for i in range(20, 120)}
    big, near = {b"%d" % i for i in range(9000)}, {b"%d" % i for i in range(900, 9900)}
    rows = [[bottom_sketches.sketch(x).view("int64").tolist() for x in pair] for pair in ((small, shifted), (big, near), (set(), set()))]
    pairs = spark.createDataFrame(rows, "a array<long>, b array<long>").coalesce(1)
    exact, estimated, empty = (r[0] for r in pairs.select(bottom_sketches.estimate("a", "b")).collect())
    assert (exact, empty) == (80 / 120, 0.0)
    assert abs(estimated - 8100 / 9900) < 0.15


def test_values_are_counted_by_class(spark):
    held = [[1, 2, -1], [1, bottom_sketches.CLASSES + 1], []]
    counts = bottom_sketches.value_counts(spark.createDataFrame([(s,) for s in held], "sketch array<long>").repartition(3))
    assert (counts[1], counts[2], counts[-1], counts.sum()) == (3, 1, 1, 5)
