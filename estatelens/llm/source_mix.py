"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, shuffled, form one stream of words that is cut into
equal blocks. The mix is a row of slots, one block each. Slot ``i`` belongs to
the source into whose share the ``i``-th golden-ratio point falls, so every
stretch of the mix holds the sources close to their weights. The slots of a
source, ranked, take its blocks in turn, from the first again when all are used.

Everything is DataFrame operations. Running totals go in two steps, over
buckets and inside them, so that no task needs a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import WORD, table, written

#: Words of a block; the last block of a source is shorter.
BLOCK_WORDS = 4096
#: A source is taken at most so many times over.
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 20
#: 2 ** 32 divided by the golden ratio, as an odd integer.
GOLDEN = 2654435769
#: Slots looked up together in the table of source shares.
CELL = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Per source: ``source_no``, ``source``, ``source_size``, ``target`` (words).

    Sources by code point, null last, get ``weights`` in turn and share the words of all. No target is above
    ``most_repeats`` times its source's size; what is cut off there goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")
    turn = turn.withColumn("weight", weight).withColumn("most", F.col("source_size").cast("double") * most_repeats)
    # In this order the sources that reach their limit come first.
    tightest = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onward = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything)
    per_weight = (words - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = turn.withColumn("words", words).withColumn("full", F.col("most") <= per_weight * F.col("weight"))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = (F.col("words") - taken) * F.col("weight") / F.nullif(open_weight, F.lit(0.0))
    return full.select("source_no", "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(share).alias("target"))


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before, by bucket and then ``order``."""
    rows = rows.withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy(group, bucket).agg(F.sum("_value").alias("_sum")).select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(bases, [group, bucket])
    return summed.withColumn(name, F.col("_base") + F.col("_inside")).drop("_value", "_base", "_inside")


def slots(sources: DataFrame, n_slots: int) -> DataFrame:
    """The schedule: ``at`` (place in the mix), ``source_no`` and ``rank`` of the slot among those of its source.

    ``sources`` has ``source_no`` and ``n_slots``, of which ``n_slots`` is the sum. The points come within a few slots of
    each source's number; surplus slots are left out and missing ones follow at the end.
    """
    ends = F.sum("n_slots").over(Window.orderBy("source_no"))
    shares = sources.where("n_slots > 0").select("source_no", "n_slots", ends.alias("to")).withColumn("from", F.col("to") - F.col("n_slots"))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / CELL), F.floor((F.col("to") - 1) / CELL))))
    point = (F.col("id") % 2**31 * F.lit(GOLDEN)) % 2**32 / float(2**32)
    points = cells.sparkSession.range(n_slots).withColumn("point", F.floor(point * n_slots)).withColumn("cell", F.floor(F.col("point") / CELL))
    drawn = points.join(cells, "cell").where("point >= from and point < to").select(F.col("id").alias("at"), "source_no", "n_slots")
    width = math.isqrt(n_slots) + 1
    ranked = running_total(drawn.withColumn("stretch", F.floor(F.col("at") / width)), "source_no", "stretch", ["at"], F.lit(1), "rank")
    counted = shares.join(drawn.groupBy("source_no").agg(F.count("*").alias("n")), "source_no", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    missing = counted.where("n < n_slots").withColumn("rank", F.explode(F.sequence("n", F.col("n_slots") - 1)))
    return ranked.where("rank < n_slots").select("at", "source_no", "rank").unionByName(missing.select((F.lit(n_slots) + F.col("rank")).alias("at"), "source_no", "rank"))


def shuffle_buckets(sized: DataFrame) -> int:
    """Buckets in which the documents are shuffled: about as many as each of them then holds."""
    return 1 << max(0, math.ceil(math.log2(math.sqrt(sized.count() + 1))))


def shuffled_turn(buckets: int, text_hash: Column) -> Column:
    """When a document's turn comes in the stream of its source. Rows without an id go by their texts, or they would share a bucket."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64(text_hash, F.lit(SEED))).otherwise(F.xxhash64("doc_id", F.lit(SEED)))
    return F.struct(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash"))


def mix(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: ``at``, ``row``, ``place``, ``first_word`` and ``n_words``, counted in the document.

    ``sized`` comes from :func:`with_size`, written, and ``targets`` from :func:`source_targets`. Pieces with the same ``at``
    follow each other by ``place``. The last slot of a source is cut so that the source's words come to its target, rounded.
    Documents without words are in no piece.
    """
    plan = targets.withColumn("words", F.round("target").cast("long")).withColumn("blocks", F.ceil(F.col("source_size") / block_words))
    plan = plan.withColumn("rounds", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(F.lit(0)))
    plan = plan.withColumn("rest", F.col("words") - F.col("rounds") * F.col("source_size"))
    plan = written(plan.withColumn("n_slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words)), "mix-plan")
    n_slots = plan.agg(F.coalesce(F.sum("n_slots"), F.lit(0)).alias("n")).first().n

    named = sized.where("size > 0").join(plan.select("source_no", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    shuffled = named.select("row", "size", "source_no", shuffled_turn(shuffle_buckets(sized), F.col("text_hash")).alias("turn")).withColumn("bucket", F.col("turn.bucket"))
    placed = running_total(shuffled, "source_no", "bucket", ["turn", "row"], F.col("size"), "place")
    first, last = F.floor(F.col("place") / block_words), F.floor((F.col("place") + F.col("size") - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))

    turns = slots(plan, n_slots).join(plan.select("source_no", "blocks", "rounds", "rest"), "source_no")
    turns = turns.withColumn("block", F.col("rank") % F.col("blocks")).withColumn("whole", F.expr("rank div blocks") < F.col("rounds"))
    start = F.col("block") * block_words
    turns = turns.select("at", "source_no", "block", F.when(F.col("whole"), start + block_words).otherwise(F.least(start + block_words, F.col("rest"))).alias("end"))
    found = pieces.join(turns, ["source_no", "block"])
    begin = F.greatest("place", F.col("block") * block_words)
    n_words = F.least(F.col("place") + F.col("size"), "end") - begin
    return found.select("at", "row", "place", (begin - F.col("place")).alias("first_word"), n_words.alias("n_words")).where("n_words > 0")


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart even if they share an id or have none. It holds only once it is written."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def with_size(rows: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``source``, ``text_hash`` and ``size``, the number of words, of :func:`numbered` rows; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return rows.select(F.col("_row").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` of its source and ``taken``, the words that the mix takes.

    Repeats count, and no document is taken more than :data:`MOST_REPEATS` times over.
    """
    sized = written(with_size(numbered(docs)), "sizes")
    targets = written(source_targets(sized), "targets")
    taken = mix(sized, targets).groupBy("row").agg(F.sum("n_words").alias("taken"))
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    result = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left")
    return result.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes their first word: whole documents, up to three times or not at all.

    The mix takes a source's stream in turn, so its documents up to a certain one come once more than the others. That
    document is all that the texts need to be told, so they stay where they are. Rows with the same id and text are taken alike.
    """
    sized = written(with_size(numbered(docs)), "sizes")
    buckets = shuffle_buckets(sized)
    taken = mix(sized, written(source_targets(sized), "targets")).where("first_word = 0").groupBy("row").agg(F.count("*").alias("copies"))
    counted = sized.where("size > 0").join(taken, "row", "left").select("source", F.coalesce("copies", F.lit(0)).alias("copies"), shuffled_turn(buckets, F.col("text_hash")).alias("turn"))
    # Per source and number of copies, of which there are two at most.
    steps = counted.groupBy("source", "copies").agg(F.max("turn").alias("last"))
    plan = steps.groupBy("source").agg(F.min("copies").alias("_least"), F.max("copies").alias("_most"), F.max_by("last", "copies").alias("_last"))
    plan = written(plan.withColumnRenamed("source", "_source"), "copies")
    known = docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("text").rlike(WORD))
    once_more = (F.col("_most") > F.col("_least")) & (shuffled_turn(buckets, F.xxhash64("text")) <= F.col("_last"))
    copies = (F.col("_least") + once_more.cast("int")).cast("int")
    return known.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixed_words(table(spark, tables_dir, "documents"))
