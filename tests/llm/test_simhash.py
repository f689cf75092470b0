"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from estatelens.llm import simhash
from estatelens.llm.groups import connected


def _plain_fingerprint(text: str | None) -> int:
    import re

    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(values: dict[int, int], radius: int = 4) -> dict[int, int]:
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            low = min(group[j] for j in values if ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= radius)
            changed |= low < group[i]
            group[i] = low
    return group


def test_documents_group_as_by_all_pairs(spark, odd_documents):
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(300)]
    texts = [r.text for r in odd_documents.collect()]
    for i in range(60):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = "Changed"
        texts.append(" \n".join(words))
    texts += [" ".join(f"v{rng.randrange(999)}" for _ in range(20)) for _ in range(30)]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = {i * 3: _plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == want
    groups = _plain_groups(want)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups) - 30


def test_links_join_random_fingerprints_within_the_radius(spark):
    rng = np.random.default_rng(5)
    values = set()
    for center in rng.integers(-(2**63), 2**63, 40):
        for _ in range(8):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            values.add(int(center) ^ int(np.bitwise_xor.reduce(np.left_shift(np.int64(1), flips.astype(np.int64)), initial=np.int64(0))))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.node: r.group for r in connected(simhash.link_fingerprints(frame)).collect()}
    want = _plain_groups({v: v for v in values})
    assert {v: got.get(v, v) for v in values} == want


def test_a_long_chain_is_one_group(spark):
    chain = spark.range(40).selectExpr("(id * 17) % 41 a", "((id + 1) * 17) % 41 b")
    assert {r.group for r in connected(chain).collect()} == {0}


def test_no_documents(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0
