"""Document fingerprints that notice edits: Order MinHash.

A text is cut into k-mers of words. Each occurrence of a k-mer is numbered, so
repeats count, and hashed. Every bucket of the hash range keeps its few
smallest occurrences, puts them back in text order and hashes them together.
Two texts agree in a bucket only if they share those k-mers in the same order,
so the share of agreeing buckets follows the edit distance.

Everything is DataFrame operations on the arrays of one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import table, whole_text

#: Words of a k-mer. Longer runs without white space count as words of so many characters.
KMER_WORDS = 3
LONGEST_WORD = 16
#: The top bits of a hash name its bucket. So many buckets that long texts with half their words in common agree in some.
BUCKET_BITS = 7
#: Buckets that agree in so many top bits are neighbours. A k-mer alone in its bucket is paired with one from a neighbour,
#: since a k-mer by itself says nothing about order, and texts of a few hundred words have many such buckets.
NEIGHBOUR_BITS = 5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use).getItem(0)


def signature(text: Column) -> Column:
    """Up to 2 ** :data:`BUCKET_BITS` longs, each a bucket's number and the hash of its two smallest k-mers in text order.

    A k-mer alone in its bucket is paired with the next kept one in a neighbouring bucket, or else with the one before.
    A text of fewer than :data:`KMER_WORDS` words is one k-mer; a text without words has an empty signature.
    """

    top = lambda x: F.shiftright(x, 32)
    bucket = lambda x: F.shiftright(x, 64 - BUCKET_BITS)
    near = lambda x: F.shiftright(x, 64 - NEIGHBOUR_BITS)
    packed = lambda h, at: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(at.cast("long"))
    place = lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF))

    def kmers(words: Column) -> Column:
        """Each k-mer as one long, half hash and half place in the text, in order of the hashes."""
        last = F.greatest(F.size(words) - KMER_WORDS, F.lit(0))
        found = F.transform(F.sequence(F.lit(0), last), lambda i: packed(F.xxhash64(*(F.get(words, i + k) for k in range(KMER_WORDS))), i))
        return F.when(F.size(words) > 0, F.sort_array(found)).otherwise(F.slice(found, 1, 0))

    def smallest(found: Column) -> Column:
        return F.filter(found, lambda x, i: (i < 2) | (bucket(F.get(found, i - 2)) != bucket(x)))

    def numbered(repeats: Column) -> Column:
        """Equal k-mers lie side by side, so a repeat's number is its distance from where their run starts."""
        runs = F.filter(F.transform(repeats, lambda x, i: F.when((i == 0) | (top(x) != top(F.get(repeats, i - 1))), i)), lambda i: i.isNotNull())

        def run(begins: Column) -> Column:
            def one(begin: Column, j: Column) -> Column:
                end = F.coalesce(F.get(begins, j + 1), F.size(repeats)) - begin
                return F.transform(F.slice(repeats, begin + 1, end), lambda x, n: packed(F.xxhash64(top(x), n), place(x)))

            return F.sort_array(F.flatten(F.transform(begins, one)))

        return let(runs, run)

    def kept(sorted_: Column) -> Column:
        """The two smallest of each bucket. A k-mer's first occurrence keeps its hash; only repeats are hashed anew and sorted."""
        again = lambda x, i: (i > 0) & (top(F.get(sorted_, i - 1)) == top(x))
        firsts = F.filter(sorted_, lambda x, i: ~again(x, i))
        repeats = let(F.filter(sorted_, again), numbered)
        return let(F.sort_array(F.concat(let(firsts, smallest), let(repeats, smallest))), smallest)

    def pair(x: Column, y: Column) -> Column:
        return F.when(place(x) < place(y), F.xxhash64(top(x), top(y))).otherwise(F.xxhash64(top(y), top(x)))

    def tuples(found: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            before, after = F.get(found, i - 1), F.get(found, i + 1)
            joined = F.when(near(after) == near(x), pair(x, after)).when(near(before) == near(x), pair(before, x)).otherwise(F.xxhash64(top(x)))
            first = (i == 0) | (bucket(before) != bucket(x))
            return F.when(first, F.shiftleft(bucket(x), 32).bitwiseOR(joined.bitwiseAND(F.lit(0xFFFFFFFF))))

        return F.filter(F.transform(found, one), lambda h: h.isNotNull())

    words = F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{LONGEST_WORD}}}"), F.lit(0))
    return let(let(let(words, kmers), kept), tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of the buckets used by either signature in which both agree; 1 for two empty ones."""
    same = F.size(F.array_intersect(a, b))
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(used == 0, 1.0).otherwise(same / used)


def as_text(found: Column) -> Column:
    """A signature as hex digits, ten for each bucket."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFFFF))), 10, "0"))), "")


def stretches(docs: DataFrame) -> DataFrame:
    """The rows by stretches of ids, for :func:`with_next`: adds ``_stretch`` and ``_copy``.

    Rows are dealt to stretches of ids, as for a sort, and each stretch also gets the first row of the one after it.
    Rows with equal ids follow each other by text; rows without an id come first, but do not follow the last.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    limits = F.array(*(F.lit(int(b)) for b in sorted(set(bounds)))).cast("array<long>")
    dealt = docs.withColumn("_stretch", F.size(F.filter(limits, lambda b: b <= F.col("doc_id"))))
    heads = dealt.groupBy("_stretch").agg(F.min("doc_id").alias("_head")).where("_head is not null")
    order = Window.orderBy("_stretch")  # one row per stretch
    before = F.coalesce(F.lag("_stretch").over(order), F.max("_stretch").over(Window.partitionBy()))
    heads = heads.select("_head", before.alias("_to"))
    copies = dealt.join(F.broadcast(heads), F.col("doc_id") == F.col("_head")).withColumn("_stretch", F.col("_to")).drop("_head", "_to")
    return dealt.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True)))


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next ``doc_id``; the first row follows the last."""
    following = Window.partitionBy("_stretch").orderBy("_copy", "doc_id", "text")
    return rows.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns)).where(~F.col("_copy")).drop("_copy", "_stretch")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited text, and compare it with both the edited and the next text.

    The edit replaces the last half of the characters by as many from the start of the next document, or all it has.
    A null text counts as empty.
    """
    own = stretches(docs.select("doc_id", whole_text().alias("text")))
    # Only now, so that looking for the copies works out no signatures.
    pairs = with_next(own.withColumn("signature", signature(F.col("text"))), ["text", "signature"]).withColumn("n_chars", F.char_length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_signature", signature(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("signature")).alias("fingerprint"),
        as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with how they react to an edit of half the text."""
    return edited_fingerprints(table(spark, tables_dir, "documents"))
