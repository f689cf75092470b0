"""The source mix against a plain working-out of the targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estatelens.llm import source_mix


def _plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return target | share
        for s in above:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
            open_.discard(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        source = rng.choice(["a"] * 30 + ["b", "c", "d", None, "é", "z"])
        rows.append((i * 5, " \n".join(["w"] * int(rng.paretovariate(0.7) * 9 % 9000)), source))
    return spark.createDataFrame([*rows, (1, None, "a"), (2, "one", "tiny"), (3, "", "empty")], "doc_id long, text string, source string").repartition(5)


def test_sources_reach_their_targets(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = source_mix.mixed_words(docs).collect()
    assert len(rows) == len(source) == len({r.doc_id for r in rows})
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = _plain_targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(source_mix.mixed_words(docs.repartition(2)).collect()) == sorted(rows)


def test_every_stretch_of_the_mix_keeps_the_shares(spark):
    shares = {0: 500, 1: 300, 2: 200}
    sources = spark.createDataFrame(list(shares.items()), "source_no int, n_slots long")
    found = source_mix.slots(sources, 1000).collect()
    assert {s: sorted(r.rank for r in found if r.source_no == s) for s in shares} == {s: list(range(n)) for s, n in shares.items()}
    for begin in range(0, 900, 100):
        stretch = [r.source_no for r in found if begin <= r.at < begin + 100]
        assert all(abs(stretch.count(s) - n / 10) <= 5 for s, n in shares.items())


def test_whole_documents_repeat_by_the_mix(docs):
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    sized = source_mix.written(source_mix.with_size(source_mix.numbered(docs)), "sizes")
    pieces = source_mix.mix(sized, source_mix.source_targets(sized)).where("first_word = 0").join(sized, "row")
    want = {r.doc_id: r["count"] for r in pieces.groupBy("doc_id").count().collect()}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want
    assert set(want.values()) == {1, 3} and len(want) < docs.count() - 10


def test_rows_without_an_id_or_with_a_shared_one_count_alone(spark):
    rows = [(None, "one", "a"), (None, "one two", "a"), (7, "one two three", "a"), (7, "four", "a"), (8, "same", "a"), (8, "same", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    # A single source is its own target, so the mix takes every row once.
    assert sorted(map(str, source_mix.mixed_documents(docs).collect())) == sorted(map(str, docs.collect()))
    found = source_mix.mixed_words(docs).collect()
    assert len(found) == len(rows) and all(r.taken == r["size"] for r in found)


def test_no_documents_and_no_words(spark, no_documents):
    assert source_mix.mixed_words(no_documents).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r["size"], r.target, r.taken) for r in source_mix.mixed_words(blank).collect()] == [(0, 0.0, 0)] * 2
