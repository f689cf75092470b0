"""The sample by likeness to a target against a plain version of the same rule."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from estatelens.llm import target_sample


def _plain_features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def _plain_sample(docs, target):
    found = [(i, *_plain_features(t)) for i, t in docs]
    all_counts = Counter(b for _, _, f in found for b in f)
    target_counts = Counter(b for _, t in target for b in _plain_features(t)[1])
    s, t = all_counts.total() + 10000, target_counts.total() + 10000
    rows = []
    for i, n_words, features in found:
        weight = sum(math.floor(1000 * math.log((target_counts[b] + 1) * s / ((all_counts[b] + 1) * t))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(enough[: 5 * len(enough) // 100], 1)}
    return sorted((i, n, w, s, ranks.get(i)) for i, _, n, w, s in rows)


def test_sample_equals_the_plain_rule(spark, odd_documents):
    rng = random.Random(8)
    texts = [r.text for r in odd_documents.collect()]
    texts += [" ".join(f"w{rng.randrange(60 + i)}" for _ in range(rng.randrange(5, 60))) for i in range(700)]
    docs = [(i * 2, t) for i, t in enumerate(texts)]
    target = [(1, " ".join(f"W{i}" for i in range(40))), (2, None), (3, "w1 w2, w3"), (3, "w1 w2, w3")]
    rows = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, weight long").repartition(5)
    found = target_sample.target_sample(rows, spark.createDataFrame(target, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()), key=lambda r: r[0])
    assert got == _plain_sample(docs, target)
    assert sum(r[4] is not None for r in got) > 20


def test_ranks_over_ties_nulls_and_few_segments(spark, scratch_dir):
    rng = random.Random(2)
    values = [(rng.randrange(5), rng.choice([None, *range(40)])) for _ in range(900)]
    path = f"{scratch_dir}/rows"
    spark.createDataFrame(values, "score long, doc_id long").repartition(7).write.parquet(path)
    got = target_sample.ranked(spark.read.parquet(path), ["score", "doc_id"], 900, 333, segments=6, samples=3).collect()
    assert len(got) == 900 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 334))
    ordered = sorted(values, key=lambda v: (v[0], v[1] is None, v[1] or 0))
    assert [(r.score, r.doc_id) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == ordered[:333]


def test_rows_without_an_id_and_repeated_rows_are_kept(spark):
    rows = [(None, "a b"), (None, None), (3, "a b"), (3, "a b")]
    found = target_sample.target_sample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_features) for r in found.collect()), key=str) == [(3, 3), (3, 3), (None, 0), (None, 3)]


def test_no_documents(spark, no_documents):
    assert target_sample.target_sample(no_documents, no_documents).count() == 0
