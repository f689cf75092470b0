"""Language identification on made-up languages with their own letters' habits."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from estatelens.llm import language_id

#: Syllables of two invented languages.
SYLLABLES = {"aa": ["ka", "ti", "mu", "ré"], "bb": ["sch", "ung", "ei", "ör"]}


def _text(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(_text(lang, 60, i), lang) for lang in SYLLABLES for i in range(20)] + [("12 34", None), (None, "aa")]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts_get_their_language(spark, model):
    rows = [(i, lang, _text(lang, 8, 1000 + i)) for i in range(25) for lang in SYLLABLES]
    found = language_id.identify(spark.createDataFrame(rows, "id int, lang string, text string"), model, ["id", "lang"]).collect()
    assert len(found) == 50 and all(r.lang == r.lang_pred and r.score > 0.9 for r in found)


def test_odd_texts(odd_documents, no_documents, model):
    found = {r.doc_id: r for r in language_id.identify(odd_documents, model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (-3, 4, 11)] == ["und"] * 3
    assert all(r.lang_pred in ("aa", "bb") and 0 <= r.score <= 1 for i, r in found.items() if i > 11)
    assert language_id.identify(no_documents, model, ["doc_id"]).count() == 0
    untaught = language_id.identify(odd_documents, language_id.fit(no_documents), ["doc_id"]).collect()
    assert {r.lang_pred for r in untaught} == {"und", "mis"}


def test_a_text_is_judged_alone(spark, model):
    text = _text("aa", 2, 7)
    alone = language_id.identify(spark.createDataFrame([(text,)], "text string"), model, []).first().score
    amid = spark.createDataFrame([(_text("bb", 50, 1),), (text,), (_text("bb", 50, 2),)], "text string").coalesce(1)
    assert language_id.identify(amid, model, []).collect()[1].score == pytest.approx(alone, abs=1e-9)


def test_ngrams_stay_within_their_text():
    texts = [b"abc", b"", "\u00e9t".encode(), b"zz"]
    joined, starts = language_id.ngram_buckets(texts)
    alone = [language_id.ngram_buckets([t])[0] for t in texts]
    assert starts.tolist() == [0, 4, 5, 8]
    assert joined.tolist() == [sum((a[order].tolist() for a in alone), []) for order in range(language_id.ORDERS)]


def test_registered_job_holds_out_a_fifth_and_never_learns_from_it(spark, tmp_path):
    rows = [(i, _text("aa" if i % 2 else "bb", 20, i)) for i in range(300)] + [(None, _text("aa", 20, 1))]
    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 5 == 0 for i, _ in rows}
    # Made up for the test: held-out rows carry a language that nothing else has.
    docs = [(i, t, "zz" if held[i] else "aa" if i % 2 else "bb") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = language_id.document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in found} == held
    assert all(r.lang_pred == ("aa" if r.doc_id is None or r.doc_id % 2 else "bb") for r in found)


def test_scores_equal_a_plain_naive_bayes(spark):
    """One character n-gram at a time, with counts in a dictionary instead of arrays."""
    rows = [(_text(lang, 30, i), lang) for lang in SYLLABLES for i in range(6 if lang == "aa" else 3)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    counts: dict[str, Counter] = {lang: Counter() for lang in SYLLABLES}
    for text, lang in rows:
        counts[lang].update(language_id.ngram_buckets([text.encode()])[0].ravel().tolist())
    size = 1 << language_id.BUCKET_BITS
    text = "katisch tiung 12"
    likely = {}
    for lang, own in counts.items():
        total = sum(own.values()) + size * language_id.SMOOTHING
        grams = language_id.ngram_buckets([text.encode()])[0].ravel().tolist()
        likely[lang] = math.log(sum(x == lang for _, x in rows) / len(rows))
        likely[lang] += sum(math.log((own[g] + language_id.SMOOTHING) / total) for g in grams) / language_id.ORDERS
    found = language_id.identify(spark.createDataFrame([(text,)], "text string"), model, []).first()
    best = max(likely, key=likely.get)
    assert found.lang_pred == best
    assert found.score == pytest.approx(1 / sum(math.exp(v - likely[best]) for v in likely.values()), rel=1e-3)
