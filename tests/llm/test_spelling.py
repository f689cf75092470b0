"""Spelling groups against comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from estatelens.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _plain_forms(words: dict[str, int]) -> dict[str, tuple]:
    forms, near = {}, {w: [v for v in words if _one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
    result = {}
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        result[w] = (forms[w], root, words[w], len(near[w]), words[forms[w]] if forms[w] else None)
    return result


def test_forms_equal_those_by_all_pairs(spark):
    rng = random.Random(6)
    words: dict[str, int] = {}
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(6, 12)))
        for _ in range(12):
            words.setdefault(word, rng.choice([5, 6, 25, 26, 125, 700, 4000]))
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abcé") + word[at + rng.randrange(2) :], word[:at] + word[at + 1 :] if len(word) > 6 else word])
    found = spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}
    assert got == _plain_forms(words)
    assert any(root not in (w, form) for w, (form, root, *_) in got.items())


def test_vocabulary_of_odd_documents(spark, odd_documents):
    # Made up for the test: a letter that only looks like a capital, a sign inside the letter range, and a word cut by a digit.
    extra = [(1000 + i, "Étrange ÉTRANGE étrange weiß×mann straßen STRASSEN ab1cdefgh wordy wordies") for i in range(900)]
    docs = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame([*extra, (None, "wordies " * 3)], "doc_id long, text string"))
    want: Counter = Counter()
    for doc_id, text in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1 :]
            want[run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == want
    assert "étrange" in want and "Étrange" in want


@pytest.mark.parametrize("step", ["forms", "vocabulary"])
def test_nothing_to_group(spark, no_documents, step):
    if step == "vocabulary":
        assert spelling.vocabulary(no_documents).count() == 0
    else:
        assert spelling.spelling_forms(spelling.vocabulary(no_documents)).count() == 0
