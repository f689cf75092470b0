"""Toxicity: gradient-boosted trees over a few dense features of a text, with calibrated scores.

The lexicon of abusive words is learned too, as word beginnings, so that
inflected forms count and every language in the labels is covered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import id_remainder, map_texts, table, written

#: The model is fitted on at most about this many labelled rows, drawn by a hash of their id.
MOST_LABELLED = 20_000
#: Entries of the lexicon at most, those with the clearest labels first.
LEXICON_SIZE = 5_000
#: Toxic texts in which an entry occurs at least, and how much likelier it is in a toxic text than in another.
LEXICON_TEXTS = 5
LEXICON_RATIO = 20
#: Letters of a word's beginning that can be an entry; whole words can be, too.
BEGINNINGS = (4, 5, 6)
TOXIC_FROM = 0.7
#: Words around an abusive one in which a second person counts as addressed.
NEAR_WORDS = 5
FEATURES = ("density", "hits", "addressed", "capitals", "shouted", "punctuation", "exclaimed", "obfuscated", "words")

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself ya du dich dir dein deine deinen ihr euch euer eure tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro vuestra".encode().split()
)
#: Digits and signs that stand in for letters in disguised words.
DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_SIGNS = bytes(b for b in range(33, 127) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in _SIGNS else b for b in range(256))


def entries(word: bytes) -> set[str]:
    """The beginnings and the whole of a lower-case word, as the lexicon may hold them. A beginning ends in ``-``."""
    text = word.decode("utf-8", "replace")
    return {text} | {text[:n] + "-" for n in BEGINNINGS if len(text) >= n}


class _Hits(dict):
    """Remembers for each word whether the lexicon covers it, up to a bounded number of words."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> bool:
        hit = not self.lexicon.isdisjoint(entries(word))
        if len(self) < 400_000 and len(word) < 50:
            self[word] = hit
        return hit


def text_features(text: bytes, hits: _Hits) -> list[float]:
    """The :data:`FEATURES` of one text; all 0 for an empty one."""
    from math import log1p

    words = text.translate(_FOLD).split()
    n = max(1, len(words))
    found = [i for i, hit in enumerate(map(hits.__getitem__, words)) if hit]
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in found)
    size = max(1, len(text))
    letters = max(1, size - len(text.translate(None, _LETTERS)))
    raw = text.split()
    # Signs or digits between letters: the word behind the disguise may be in the lexicon.
    mixed = [w for w in raw if not w.isalpha() and w.isascii() and not w[1:-1].isalpha() and len(w) > 3]
    disguised = sum(hits[u] for w in mixed if (u := w.translate(DISGUISES).lower().strip(b".,;:?\"'()")) != w.lower() and u.isalpha())
    return [
        len(found) / n,
        log1p(len(found)),
        addressed / n,
        (len(text) - len(text.translate(None, _CAPITALS))) / letters,
        sum(map(bytes.isupper, raw)) / n,
        (len(text) - len(text.translate(None, _SIGNS))) / size,
        text.count(b"!") / n,
        disguised / n,
        log1p(len(words)),
    ]


def with_features(docs: DataFrame, keep: list[str], lexicon: frozenset[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def open_worker():
        hits = _Hits(shared.value)
        return lambda texts: [[text_features(t, hits) for t in texts]]

    return map_texts(docs, keep, "values array<double>", open_worker).withColumn("features", array_to_vector("values")).drop("values")


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Entries much likelier in texts with ``toxic`` 1 than with 0."""

    def count(batches):
        from collections import Counter

        import pyarrow as pa

        counts = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set((text or "").encode().translate(_FOLD).split())
                counts[toxic].update(set().union(*map(entries, words)))
        names = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["entry", "clean", "toxic"])

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    counted = labelled.select("toxic", "text").mapInArrow(count, "entry string, clean long, toxic long")
    ratio = (F.col("toxic") / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean)
    summed = counted.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn("ratio", ratio)
    clear = summed.where((F.col("toxic") >= LEXICON_TEXTS) & (F.col("ratio") >= LEXICON_RATIO))
    return frozenset(r.entry for r in clear.orderBy(F.desc("toxic"), "entry").limit(LEXICON_SIZE).collect())


@dataclass
class ToxicityModel:
    """Either a lexicon with trees and their calibration, or the one score that all texts get."""

    lexicon: frozenset[str] = frozenset()
    trees: Model | None = None
    calibration: Model | None = None
    constant: float = 0.0


def fit(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    A fifth of the rows learns nothing but the calibration. Unless the others have both labels and that fifth has rows, there
    is nothing to tell texts apart by, and all get the share of toxic rows as their score, 0 if there are no rows.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = most_labelled / max(1, labelled.count())
    rows = written(labelled.where(draw < share * 1_000_000), "labelled")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    labels = F.count_distinct(F.when(~calibrates, F.col("toxic")))
    seen = rows.agg(F.avg("toxic").alias("share"), labels.alias("labels"), F.count_if(calibrates).alias("calibrating")).first()
    if seen.labels < 2 or not seen.calibrating:
        return ToxicityModel(constant=seen.share or 0.0)
    lexicon = learn_lexicon(rows.where(~calibrates))
    known = written(with_features(rows, ["doc_id", "toxic"], lexicon), "toxicity-features").withColumn("toxic", F.col("toxic").cast("double"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=4, stepSize=0.3, seed=7, cacheNodeIds=False).fit(known.where(~calibrates).coalesce(4))
    judged = trees.transform(known.where(calibrates).coalesce(4))
    calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="toxic", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1) and ``predicted`` (1 from :data:`TOXIC_FROM`). Null counts as the empty text."""
    if model.trees is None:
        return docs.select(*keep, F.lit(model.constant).alias("score"), F.lit(int(model.constant >= TOXIC_FROM)).alias("predicted"))
    judged = model.calibration.transform(model.trees.transform(with_features(docs, keep, model.lexicon)))
    return judged.select(*keep, F.col("score"), (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of the third that is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", id_remainder(3) == 1)
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic").where(id_remainder(3) != 1)
    return score(docs, fit(docs.join(labels, "doc_id")), ["doc_id", "held_out"])
