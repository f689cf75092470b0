"""Order MinHash fingerprints and the edits they are compared with."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from estatelens.llm import order_minhash


def test_edits_and_next_documents(odd_documents, no_documents):
    docs = sorted(((r.doc_id, r.text or "") for r in odd_documents.collect()))
    got = {r.doc_id: r for r in order_minhash.edited_fingerprints(odd_documents).collect()}
    assert len(got) == len(docs)
    for i, (doc_id, text) in enumerate(docs):
        half, following = len(text) // 2, docs[(i + 1) % len(docs)][1]
        edited = text[: len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert row.near_edited == 1 or edited != text
    assert got[docs[3][0]].fingerprint == got[docs[11][0]].fingerprint != ""
    assert order_minhash.edited_fingerprints(no_documents).count() == 0


def test_likeness_falls_with_edits_and_sees_order(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(400)}" for _ in range(600)]
    few, many = list(words), list(words)
    for _ in range(6):
        few[rng.randrange(600)] = "new"
    for _ in range(120):
        many[rng.randrange(600)] = "new"
    blocks = [words[i : i + 20] for i in range(0, 600, 20)]
    moved = [w for b in reversed(blocks) for w in b]
    rows = [(n, " ".join(words), " ".join(x)) for n, x in (("few", few), ("many", many), ("moved", moved), ("same", words), ("other", [f"v{w}" for w in words]))]
    frame = spark.createDataFrame(rows, "name string, a string, b string")
    near = order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b")))
    got = {r.name: r.near for r in frame.select("name", near.alias("near")).collect()}
    assert got["same"] == 1 and got["other"] == 0
    assert got["few"] > 0.6 > got["many"] and got["few"] > got["moved"] + 0.1


def _likenesses(spark, pairs: list[tuple[list[str], list[str]]]) -> list[float]:
    frame = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string").repartition(8)
    near = order_minhash.likeness(order_minhash.signature(F.col("a")), order_minhash.signature(F.col("b")))
    return [r.near for r in frame.select(near.alias("near")).collect()]


def test_half_equal_long_texts_are_never_unlike(spark):
    rng = random.Random(21)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    pairs = [(half + text(700), half + text(700)) for half in (text(700) for _ in range(400))]
    assert min(_likenesses(spark, pairs)) > 0


def test_moved_passages_show_in_short_texts_too(spark):
    rng = random.Random(22)
    pairs = []
    for _ in range(100):
        blocks = [[f"w{rng.randrange(10**6)}" for _ in range(20)] for _ in range(8)]
        pairs.append((sum(blocks, []), sum(reversed(blocks), [])))
    found = _likenesses(spark, pairs)
    assert sum(found) / len(found) < 0.25
