"""Finding benchmark items inside training documents.

A document is compared with an item through windows as long as the item. A
window that can be similar enough must share most of its shingles with items;
the few that do get a SimHash fingerprint. Blocks of the fingerprint look up
every item within the radius, and the exact similarity of the weighted
shingles decides.

The items are a stated query set: they are broadcast, in parts of bounded
size, and each part meets all documents.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import table, text_slices, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with four fifths of their shingles in common differ in about 10 of 64 bits, and hardly ever in over 24.
RADIUS = 24
FINGERPRINT_BLOCKS = 8
#: Bytes of item texts that are broadcast at once.
PART_BYTES = 4_000_000

#: Letters in lower case; other ASCII characters but digits as blanks.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Odd multipliers, one per word of a shingle.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def _hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` word numbers."""
    n = len(ids) - width + 1
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = (total ^ ids[i : i + n]) * _MIX[i]
        total ^= total >> np.uint64(29)
    return total


def _signs(hashes: np.ndarray) -> np.ndarray:
    """(n, 64) of 1 and -1, by the bits of the hashes."""
    return np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


class Items:
    """Benchmark items, ready to be found in texts. Items without words are left out; they are in no text."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float = SIMILARITY):
        self.similarity = similarity
        split = [(item_id, (text or "").encode().translate(_FOLD).split()) for item_id, text in items]
        split = sorted(((i, w) for i, w in split if w), key=lambda x: (len(x[1]), x[0] is None, x[0]))
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.ids = [i for i, _ in split]
        self.lengths = np.array([len(w) for _, w in split], dtype=np.int64)
        self.widths = np.minimum(self.lengths, SHINGLE_WORDS)
        hashed = [_hashes(self._number(w), min(len(w), SHINGLE_WORDS)) for _, w in split]
        self.shingles = [Counter(h.tolist()) for h in hashed]
        #: By shingle width, the hashes of all items' shingles.
        self.known = {k: np.unique(np.concatenate([h for h, w in zip(hashed, self.widths) if w == k])) for k in set(self.widths.tolist())}
        bits = np.array([_signs(h).sum(axis=0) > 0 for h in hashed], dtype=bool).reshape(-1, 64)
        self.fingerprints = np.packbits(bits, axis=1)
        # Fingerprints within the radius differ by at most this many bits in one of the blocks at least.
        near = RADIUS // FINGERPRINT_BLOCKS
        values = np.arange(256, dtype=np.uint8)[:, None]
        #: By item length, the items and, for each block, whether (value, item) are near.
        self.blocks = {}
        for length in np.unique(self.lengths).tolist():
            own = np.flatnonzero(self.lengths == length)
            self.blocks[length] = own, [np.bitwise_count(self.fingerprints[own, b] ^ values) <= near for b in range(FINGERPRINT_BLOCKS)]

    def _number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))

    def _shared_at_least(self, a: int, b: int) -> int:
        """Shingles that texts with ``a`` and ``b`` of them share if they are similar enough."""
        return math.ceil((a + b) * self.similarity / (1 + self.similarity) - 1e-9)

    def find(self, text: bytes) -> list[tuple[int, float, int, int, int]]:
        """Best window per item found: position of the item, similarity, differing bits, first word, words."""
        words = text.translate(_FOLD).split()
        if not words:
            return []
        numbers = np.array(list(map(self.numbers.get, words, [0] * len(words))), dtype=np.uint64)
        best: dict[int, tuple[float, int, int, int]] = {}
        for width, known in self.known.items():
            if len(words) < width:
                continue
            full = np.convolve(numbers > 0, np.ones(width, dtype=np.int64), "valid") == width
            if not full.any():
                continue
            hashes = _hashes(numbers, width)
            hit = np.zeros(len(hashes) + 1, dtype=np.int64)
            places = np.flatnonzero(full)
            hit[places + 1] = known[np.minimum(known.searchsorted(hashes[places]), len(known) - 1)] == hashes[places]
            hits = np.cumsum(hit)
            if not hits[-1]:
                continue
            signs = None
            for length in np.unique(self.lengths[self.widths == width]).tolist():
                size = min(length, len(words)) - width + 1  # a text shorter than the item is one window
                starts = np.flatnonzero(hits[size:] - hits[:-size] >= self._shared_at_least(size, length - width + 1))
                if not len(starts):
                    continue
                if signs is None:
                    signs = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(hashes), axis=0, dtype=np.int32)])
                prints = np.packbits(signs[starts + size] - signs[starts] > 0, axis=1)
                for at, item, distance in self._near(prints, length):
                    self._verify(best, hashes[starts[at] : starts[at] + size], item, distance, int(starts[at]), size + width - 1)
        return [(i, *found) for i, found in best.items()]

    def _near(self, prints: np.ndarray, length: int) -> list[tuple[int, int, int]]:
        """(fingerprint, item, distance) of all items of one length within the radius, looked up by the blocks."""
        items, blocks = self.blocks[length]
        near = blocks[0][prints[:, 0]]
        for b in range(1, FINGERPRINT_BLOCKS):
            near = near | blocks[b][prints[:, b]]
        at, item = near.nonzero()
        item = items[item]
        distance = np.bitwise_count(self.fingerprints[item] ^ prints[at]).sum(axis=1)
        inside = distance <= RADIUS
        return list(zip(at[inside].tolist(), item[inside].tolist(), distance[inside].tolist()))

    def _verify(self, best: dict, hashes: np.ndarray, item: int, distance: int, start: int, n_words: int) -> None:
        own = Counter(hashes.tolist())
        shared = (own & self.shingles[item]).total()
        similarity = shared / (own.total() + self.shingles[item].total() - shared)
        if similarity >= self.similarity and similarity > best.get(item, (0,))[0]:
            best[item] = (similarity, distance, start, n_words)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document and item found in it: ``doc_id``, ``item_id``, ``similarity``, ``distance``, ``first_word``, ``n_words``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Words are runs of letters and digits in lower
    case, shingles five of them (an item of fewer words is one shingle). The window is the most similar one, the first of
    several. Null and empty texts match nothing; repeated documents and items are each reported.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        rows = _find_part(docs, Items([tuple(r) for r in own], similarity))
        found = rows if found is None else found.unionByName(rows)
    return found


def _find_part(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        import pyarrow as pa

        known = shared.value
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                rows = [(at + i, known.ids[item], *rest) for i, text in enumerate(texts) for item, *rest in known.find(text)]
                if rows:
                    row, item, *rest = map(list, zip(*rows))
                    kinds = [pa.float64(), pa.int32(), pa.int32(), pa.int32()]
                    columns = [batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), *map(pa.array, rest, kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "distance", "first_word", "n_words"])

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(search, "doc_id long, item_id long, similarity double, distance int, first_word int, n_words int")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item is found. Each is judged by its text, so ids may be missing or shared."""
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = written(find_items(keyed, items).select(F.col("doc_id").alias("_key")).distinct(), "contaminated")
    return docs.withColumn("_key", F.xxhash64("text")).join(found, "_key", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the window that holds it."""
    return find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
