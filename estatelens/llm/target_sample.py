"""Drawing the documents that look most like a target set.

Word runs are counted in a fixed number of buckets, once over all documents and once over the target texts. A bucket's
gain is the logarithm of how much more common it is in the target; a document's weight is the sum over its runs. A fixed
random number for each document is added, and the highest sums are the sample: each document is drawn with a chance that
follows its weight, without drawing twice.

Ranks come from sorting by regular samples. Every partition sorts its rows and gives each n-th one as a sample. From all
samples come splitters, which cut the whole order into segments of about equal size. Only segments that hold drawn rows
are exchanged and sorted; the counts of the segments before give the first rank of each.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import map_texts, table, text_slices, written

BUCKETS = 10_000
LONGEST_RUN = 3
#: Of the documents with at least so many words, so many in a hundred are drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Parts of the whole order, and samples that place each splitter.
SEGMENTS = 1024
SAMPLES = 16

#: Letters A-Z in lower case; ASCII characters that are neither letters nor digits as blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text and the buckets of all its runs of 1 to 3 words: their CRC-32 by the bucket count."""
    from zlib import crc32

    words = text.translate(_FOLD).split()
    spaced = [b" " + w for w in words]
    runs = found = list(map(crc32, words))
    for more in range(1, LONGEST_RUN):
        # The checksum goes on from that of the run that is one word shorter.
        runs = list(map(crc32, spaced[more:], runs))
        found = found + runs
    return len(words), np.array(found, dtype=np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches):
        import pyarrow as pa

        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                for text in texts:
                    total += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over its share in all texts, rounded down."""
    everything, target = float(all_counts.sum() + BUCKETS), float(target_counts.sum() + BUCKETS)
    gains = [math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * target))) for s, t in zip(all_counts.tolist(), target_counts.tolist())]
    return np.array(gains, dtype=np.int64)


def scored(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``, all long. A null text has no words.

    The random part of the score depends on the id alone; a null id counts as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh():
        gains = shared.value

        def measure(texts):
            found = [feature_buckets(t) for t in texts]
            return [[n for n, _ in found], [len(b) for _, b in found], [int(gains[b].sum()) for _, b in found]]

        return measure

    rows = map_texts(docs, ["doc_id"], "n_words bigint, n_features bigint, weight bigint", weigh)
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    point = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(point))))


def ranked(rows: DataFrame, order: list[str], n_rows: int, n_ranks: int, segments: int = SEGMENTS, samples: int = SAMPLES) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... up to ``n_ranks`` by the integer columns ``order``, ascending, nulls last; null for the rows after.

    ``rows`` is a written table of ``n_rows``. Rows that are equal in all of ``order`` come in any order.
    """
    stride = n_rows // (segments * samples) + 1
    keys = [F.col(c).asc_nulls_last() for c in order]
    runs = rows.select(*order).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    sortable = [[(v is None, v or 0) for v in r] for r in runs.where(F.col("_at") % stride == 0).select(*order).collect()]
    splitters = sorted(sortable)[samples::samples]

    @F.udf("int", useArrow=True)
    def segment(*values):
        return bisect_left(splitters, [(v is None, v or 0) for v in values])

    placed = written(rows.withColumn("_segment", segment(*order)), "segments")
    counts = sorted(map(tuple, placed.groupBy("_segment").count().collect()))
    before, needed = 0, []
    for number, n in counts:
        if before >= n_ranks:
            break
        needed.append((number, before))
        before += n
    bases = F.broadcast(rows.sparkSession.createDataFrame(needed, "_segment int, _before long"))
    inside = F.row_number().over(Window.partitionBy("_segment").orderBy(*keys))
    first = placed.join(bases, "_segment").withColumn("rank", F.col("_before") + inside)
    first = first.withColumn("rank", F.when(F.col("rank") <= n_ranks, F.col("rank")))
    after = placed.join(bases, "_segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return first.select(*rows.columns, "rank").unionByName(after.select(*rows.columns, "rank"))


def target_sample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """:func:`scored` rows with ``rank``: 1, 2, 3 ... by falling ``score`` for the documents drawn, null for all others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down. Ties go to the
    smaller ``doc_id``, rows without an id last. Empty tables give no rows, and an empty target equal gains everywhere.
    """
    rows = written(scored(docs, target).withColumn("_last", -F.col("score")), "scores")
    enough = rows.where(F.col("n_words") >= least_words)
    n_rows = enough.count()
    drawn = ranked(enough, ["_last", "doc_id", "weight", "n_features"], n_rows, n_rows * percent // 100)
    short = rows.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(short).drop("_last")


def document_target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its rank in the sample drawn by it."""
    found = target_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
