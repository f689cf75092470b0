"""Benchmark items in documents against trying every window."""

from __future__ import annotations

import random
import re
from collections import Counter

from estatelens.llm import decontamination


def _shingles(words):
    k = min(5, len(words))
    return Counter(tuple(words[i : i + k]) for i in range(len(words) - k + 1))


def _plain(docs, items):
    found = set()
    for doc_id, text in docs:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for item_id, item in items:
            want = re.findall(r"[a-z0-9]+", (item or "").lower())
            if not want or not words:
                continue
            b, n = _shingles(want), min(len(want), len(words))
            for s in range(len(words) - n + 1):
                a = _shingles(words[s : s + n])
                shared = (a & b).total()
                if shared / (a.total() + b.total() - shared) >= 0.8:
                    found.add((doc_id, item_id))
    return found


def test_finds_what_all_windows_find(spark, odd_documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(text(rng.randrange(12, 50)))) for i in range(40)] + [(100, "only three words"), (101, None), (102, "?!"), (103, "a b " * 9)]
    docs = [(r.doc_id, r.text) for r in odd_documents.collect()]
    for i in range(250):
        item = rng.choice(items)[1] or ""
        planted = item.split()
        for _ in range(rng.randrange(4)):  # changed, dropped and added words
            at = rng.randrange(len(planted) + 1)
            planted[at : at + rng.randrange(2)] = ["new"] * rng.randrange(2)
        docs.append((1000 + i, " ".join(text(rng.randrange(80))) + ", " + "\n".join(planted).upper() + "! " + " ".join(text(rng.randrange(80)))))
    docs.append((5000, " ".join(items[3][1].split()[:-1])))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = decontamination.find_items(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = _plain(docs, items)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got})
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 50


def test_keeps_clean_documents(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "42 o'clock; they'll don't")], "item_id long, text string")
    kept = decontamination.without_items(odd_documents, items)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count() - 2
    assert decontamination.without_items(no_documents, items).count() == 0
    assert decontamination.without_items(odd_documents, items.limit(0)).count() == odd_documents.count()
