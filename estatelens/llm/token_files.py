"""Token-id files for training: one long array of ids with Elias-Fano coded document boundaries.

The files are a Parquet table, so that writes are atomic and any storage that
Spark reaches will do. Each row is a block of whole documents:

- ``shard``, ``block``: the order of the blocks; documents ascend by id through shards and blocks.
- ``first_token``: ids in the shard before this block.
- ``n_docs``, ``doc_ids``: the documents, in order.
- ``id_bytes``, ``ids``: all their ids, little-endian, 2 or 4 bytes each as the vocabulary needs.
- ``low_width``, ``low_bits``, ``high_bits``: where each document ends, counted in ids from the block's start.

``read_documents`` looks up a document's ids through the boundaries alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import new_folder, table, text_slices

#: A block ends with the document that brings it to this many ids.
BLOCK_TOKENS = 1_000_000
END_OF_DOCUMENT = 1
BLOCK_SCHEMA = (
    "shard int, block int, first_token long, n_docs int, doc_ids array<long>, id_bytes int, ids binary, "
    "low_width int, low_bits binary, high_bits binary"
)


def _bytes_of_2(ids: list[int]) -> bytes:
    import struct

    return struct.pack(f"<{len(ids)}H", *ids)


def _bytes_of_4(ids: list[int]) -> bytes:
    import struct

    return struct.pack(f"<{len(ids)}I", *ids)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text (null: empty), append ``end_id`` to each and write them in ascending ``doc_id`` order.

    Rows with the same id are ordered by their text and all kept; rows without an id come first.
    Only ``doc_id`` (an integer) and ``text`` are read. An empty table gives files without blocks.
    """

    def encode(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        from estatelens.llm import elias_fano
        from estatelens.llm.word_pieces import word_pieces
        from tokenizers import Tokenizer

        id_bytes = 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else 4
        pack = _bytes_of_2 if id_bytes == 2 else _bytes_of_4
        pieces, end = word_pieces(tokenizer_path, pack), pack([end_id])
        shard, schema = TaskContext.get().partitionId(), None
        block = first = size = 0
        doc_ids: list = []
        parts: list[bytes] = []

        def closed():
            lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // id_bytes
            width, low, high = elias_fano.encode(np.cumsum(lengths))
            row = [shard, block, first, len(parts), doc_ids, id_bytes, b"".join(parts), width, low, high]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
            names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(at, len(texts)).to_pylist()
                for doc_id, found in zip(ids, pieces.measures([t.split() for t in texts])):
                    found.append(end)
                    doc_ids.append(doc_id)
                    parts.append(b"".join(found))
                    size += len(parts[-1]) // id_bytes
                    if size >= block_tokens:
                        yield closed()
                        block, first, size, doc_ids, parts = block + 1, first + size, 0, [], []
        if parts:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches):
        import zlib

        import numpy as np
        import pyarrow as pa

        from estatelens.llm.elias_fano import EliasFano

        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["n_docs"], row["low_width"], row["low_bits"], row["high_bits"]).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<u4", copy=False)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first_token"]), pa.array(ends - starts), pa.array(crc, pa.int64())]
                shard = pa.array(np.full(len(ends), row["shard"], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([shard, *columns], ["shard", "doc_id", "in_shard", "n_tokens", "ids_crc32"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    found = blocks.mapInArrow(decode, "shard int, doc_id long, in_shard long, n_tokens long, ids_crc32 long")
    # One row per shard, and a shard is all that one task wrote, so the running sum is over a short table.
    tokens = blocks.select("shard", (F.octet_length("ids") / F.col("id_bytes")).cast("long").alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = tokens.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return found.join(starts, "shard").select("doc_id", (F.col("base") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token-id files of all documents, then read each document's place and checksum back from them."""
    return token_files(spark, table(spark, tables_dir, "documents"), tokenizer_dir)


def token_files(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``write_token_files`` into a new shared folder, then ``read_documents`` from it."""
    path = new_folder(spark, "token-files")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, path)
