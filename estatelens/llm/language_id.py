"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in the tasks and sums the counts in
Spark. The model is a matrix of log-probabilities, one row per language, and
is broadcast; its size is fixed by the number of languages and of buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import id_remainder, map_texts, table, text_slices

BUCKET_BITS = 15
#: N-grams of one, two and three characters.
ORDERS = 3
#: Added to each count, so that an n-gram unseen in a language doesn't rule it out.
SMOOTHING = 0.5
#: Odd multipliers that spread characters over the buckets.
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
UNDETERMINED = "und"
#: For texts with letters when no language was learned.
UNKNOWN = "mis"

#: ASCII letters in lower case; every other ASCII character as a blank, since it says nothing about the language.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    #: (languages, 2 ** BUCKET_BITS)
    log_probability: np.ndarray
    log_prior: np.ndarray


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(orders, starts) buckets of the n-grams that start at each character and at the end of each text, and where each text starts.

    Texts are followed by blanks, so that no n-gram reaches into the next one.
    """
    folded = [t.translate(_FOLD).decode("utf-8", "replace").lower() for t in texts]
    lengths = np.array([len(t) for t in folded])
    characters = np.frombuffer((" " * ORDERS).join([*folded, " "]).encode("utf-32-le", "replace"), dtype=np.uint32)
    n = len(characters) - 1
    characters = np.append(characters, np.full(ORDERS, 32, dtype=np.uint32))
    buckets = np.empty((ORDERS, n), dtype=np.uint16)
    mixed = np.zeros(n, dtype=np.uint32)
    for order, multiplier in enumerate(MULTIPLIERS[:ORDERS]):
        mixed = (mixed ^ characters[order : order + n]) * np.uint32(multiplier)
        buckets[order] = mixed >> np.uint32(32 - BUCKET_BITS)
    # Of the blanks behind a text, only the first starts n-grams that end before the next text.
    others = np.cumsum(lengths + ORDERS)[:, None] - np.arange(1, ORDERS)
    return np.delete(buckets, others.ravel(), axis=1), np.cumsum(lengths + 1) - lengths - 1


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a language. Without any, the model knows no language.

    Only the counts per language and bucket reach the driver.
    """

    def count(batches):
        import pyarrow as pa

        counts: dict[str, np.ndarray] = {}
        seen: dict[str, int] = {}
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                by_language: dict[str, list[bytes]] = {}
                for lang, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts):
                    by_language.setdefault(lang, []).append(text)
                for lang, own in by_language.items():
                    found = np.bincount(ngram_buckets(own)[0].ravel(), minlength=1 << BUCKET_BITS)
                    counts[lang] = counts[lang] + found if lang in counts else found
                    seen[lang] = seen.get(lang, 0) + len(own)
        for lang, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1)), pa.array([-1, *used], pa.int32()), pa.array([seen[lang], *found[used]], pa.int64())],
                ["lang", "bucket", "n"],
            )

    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col), F.col(text_col))
    rows = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    documents = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        documents[i] = own.loc[own["bucket"] < 0, "n"].sum()
        own = own[own["bucket"] >= 0]
        counts[i, own["bucket"]] += own["n"]
    log_probability = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, log_probability, np.log(documents / documents.sum()))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, a language of the model, and ``score``, its share of the probability.

    A text that is null or has no letter gets ``und`` and score 0; if the model knows no language,
    others get ``mis`` and score 0. Equally likely languages: the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def open_worker():
        learned = shared.value

        def predict(texts):
            letters = [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in texts]
            if not learned.languages:
                return [UNKNOWN if known else UNDETERMINED for known in letters], [0.0] * len(texts)
            buckets, starts = ngram_buckets(texts)
            totals = np.empty((len(texts), len(learned.languages)))
            for i, row in enumerate(learned.log_probability):
                per_character = row[buckets[0]]
                for order in buckets[1:]:
                    per_character += row[order]
                totals[:, i] = np.add.reduceat(per_character, starts, dtype=np.float64)
            totals = totals / ORDERS + learned.log_prior  # the orders repeat each other's evidence
            share = np.exp(totals - totals.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            names = [learned.languages[b] if known else UNDETERMINED for b, known in zip(best, letters)]
            return names, np.where(letters, share.max(axis=1), 0.0)

        return predict

    return map_texts(docs, keep, "lang_pred string, score double", open_worker, text_col)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never sees the fifth of the documents that is held out (rows without an id are)."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", id_remainder(5) == 0)
    return identify(docs, fit(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
