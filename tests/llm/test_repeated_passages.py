"""Repeated passages against counting every string of the corpus."""

from __future__ import annotations

import random
from collections import Counter

from estatelens.llm import repeated_passages


def _plain(texts: list[bytes]) -> list[tuple[bytes, int, int]]:
    size = repeated_passages.MATCH_BYTES
    times = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if times[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), spans))
    return result


def test_removes_what_counting_finds(spark, odd_documents):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgé ") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [r.text for r in odd_documents.collect()]
    for _ in range(60):
        parts = [text(rng.randrange(300))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(40)
            parts += [p[a : len(p) - rng.randrange(40)], text(rng.choice([0, 1, 50, 300]))]
        texts.append("".join(parts))
    texts += ["ab" * 400, text(2500), texts[20], texts[20]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    for i, want in enumerate(_plain([(t or "").encode() for t in texts])):
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == want, i


def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefg ") for _ in range(n))
    passage = text(300)
    rows = [(None, text(50) + passage), (None, text(400)), (4, passage + text(90)), (4, text(500)), (5, text(450)), (6, text(260)), (6, None)]
    rows += [rows[5]] * 2
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    want = _plain([(t or "").encode() for _, t in rows])
    assert sorted(((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found), key=str) == sorted(((i, *w) for (i, _), w in zip(rows, want)), key=str)


def test_long_texts_are_cut_into_pieces_without_loss(monkeypatch):
    rng = random.Random(7)
    text = bytes(rng.choice(b"abcdef") for _ in range(5000))
    covered = lambda: sorted(s for a, n in zip(*(x.tolist() for x in repeated_passages.stretches([b"x", text])[-2:])) for s in range(a, a + n))
    whole = covered()
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 700)
    assert covered() == whole == list(range(4801))


def test_no_documents(no_documents):
    assert repeated_passages.without_repeats(no_documents).count() == 0
