"""Grouping spelling variants: words one edit apart, each led to its most common form.

Candidates come from an asymmetric join. Every word is cut into two halves, which don't overlap, and is listed under both
(its chunks). The other word of a pair contributes all its parts of that length (its grams). One edit changes at most one
half and moves the other by at most one place, so two words that differ by one edit agree in a chunk and a gram at most
one place apart. The edit distance then decides.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import table, text_slices, written

#: Code points of the shortest word, and how often a word must occur.
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word's form is at least so many times as common as the word.
FORM_RATIO = 5
#: One in so many different words of a document loses a letter, by a checksum of the document's id and the word.
SLIP_EVERY = 199
RUN = "[A-Za-zÀ-ÿ]+"
#: Different words that a task holds before it passes their counts on.
HELD_WORDS = 200_000


def words_of(doc_id: int | None, text: bytes, least_length: int = LEAST_LENGTH, slip_every: int = SLIP_EVERY) -> Counter:
    """The words of a text with their counts: runs of letters, A-Z in lower case, some of them with a letter left out.

    Which ones lose a letter, and where, depends on the document and the word alone. A null id counts as an empty one.
    """
    import re
    from zlib import crc32

    start = crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    found: Counter = Counter()
    for run, n in Counter(re.findall(RUN, text.lower().decode())).items():
        if len(run) < least_length:
            continue
        slip = crc32(run.encode(), start)
        if slip % slip_every == 0:
            at = slip % len(run)
            run = run[:at] + run[at + 1 :]
        found[run] += n
    return found


def vocabulary(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words that are long and common enough. A null text has none."""

    def count(batches):
        import pyarrow as pa

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                for doc_id, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts):
                    held.update(words_of(doc_id, text, least_length))
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held = Counter()
        yield rows()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least_count) & (F.char_length("word") >= least_length))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct strings in ``word`` that differ by one inserted, deleted or replaced code point.

    Words have two code points or more.
    """
    sized = words.select("word", F.char_length("word").alias("length"))
    half = F.expr("length div 2")
    places = sized.withColumn("half", half).withColumn("place", F.explode(F.array(F.lit(0), F.col("length") - half)))
    chunks = places.select(F.col("word").alias("a"), "length", "place", F.expr("substring(word, place + 1, half)").alias("part"))

    # Grams as long as the halves of words that have this length, one less or one more, wherever such a half can have come to lie.
    other = sized.withColumn("own", F.col("length")).withColumn("length", F.explode(F.array(*(F.col("length") + d for d in (-1, 0, 1)))))
    other = other.withColumn("half", half).withColumn("at", F.explode(F.expr("sequence(0, own - half)")))
    other = other.where("at <= 1 or abs(at - (length - half)) <= 1")
    grams = other.select(F.col("word").alias("b"), "length", "at", F.expr("substring(word, at + 1, half)").alias("part"))

    one_edit = (F.col("a") < F.col("b")) & (F.abs(F.col("at") - F.col("place")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return chunks.join(grams, ["length", "part"]).where(one_edit).select("a", "b").distinct()


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per row of ``words`` (``word``, distinct, and ``n``): ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most common of the ``n_near`` words one edit away, the first in code-point order of several, if it is at
    least ``ratio`` times as common as the word; else null. The root is where the forms lead to, the word itself without one.
    """
    words = written(words.select("word", "n"), "words")
    pairs = written(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("other")))
    common = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = common.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    led = F.col("form_n") >= ratio * F.col("n")
    forms = found.select("word", "n", F.when(led, F.col("best.other")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("form_n")).alias("form_n"))
    forms = written(forms, "forms")

    # A form is more common than its word, so the ways end. Each round doubles the steps taken.
    steps = written(forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not steps.where("moved").isEmpty():
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = written(steps, "roots")
    return forms.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common words of all documents, each with the spelling that it is a variant of."""
    found = spelling_forms(vocabulary(table(spark, tables_dir, "documents")))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
