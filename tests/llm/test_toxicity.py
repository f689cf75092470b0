"""Toxicity scores on invented texts with invented insults."""

from __future__ import annotations

import random
import zlib

import pytest

from estatelens.llm import toxicity

#: Made up for the test: beginnings of abusive words, with free endings.
INSULTS = ["grobn", "zwaxt"]


def _text(rng: random.Random, toxic: bool) -> str:
    words = ["".join(rng.choices(["la", "mo", "ri", "tek", "us"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 80))]
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["a", "o", "ik", "um", "esto"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, i % 6 == 0), int(i % 6 == 0)) for i in range(900)] + [(-1, None, 0), (-2, "unlabelled", None)]
    return toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def test_unseen_texts_are_told_apart(spark, model):
    rng = random.Random(5)
    rows = [(i, _text(rng, i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(1000, "Zwaxtel! You GROBNest", 1)]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, label int"), model, ["label"]).collect()
    assert len(found) == 301 and all(r.predicted == r.label and 0 <= r.score <= 1 for r in found)


def test_odd_texts(odd_documents, no_documents, model):
    found = toxicity.score(odd_documents, model, ["doc_id"]).collect()
    assert len(found) == odd_documents.count() and all(r.predicted == 0 for r in found)
    assert toxicity.score(no_documents, model, ["doc_id"]).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([0], 0.0), ([1] * 40, 1.0), ([None], 0.0)])
def test_all_texts_get_one_score_if_labels_tell_nothing_apart(spark, labels, score):
    labelled = spark.createDataFrame([(i, "a", v) for i, v in enumerate(labels)], "doc_id long, text string, toxic int")
    found = toxicity.score(spark.createDataFrame([(1, "b"), (None, None)], "doc_id long, text string"), toxicity.fit(labelled), ["doc_id"]).collect()
    assert [(r.score, r.predicted) for r in found] == [(score, int(score))] * 2


def test_registered_job_holds_out_a_third_and_never_learns_from_it(spark, tmp_path):
    rows = [(i, "zwaxto zwaxti" if i % 2 else "la la mo") for i in range(600)] + [(None, "la")]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 3 == 1 for i, _ in rows}
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    # Made up for the test: the labels of the held-out third are wrong, and would turn the scores round.
    labels = [(i, i % 2 ^ held[i], 1) for i, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in found} == held
    assert all(r.predicted == (r.doc_id or 0) % 2 for r in found)
