"""WARC archives of pages, written by Spark and read back in byte ranges.

A range of an archive may begin inside a record, and a page may itself hold
what looks like a record. So each task reports candidates: offsets that look
like a record's start, with the offset where the record after it must begin.
Only candidates that a chain from the start of the file reaches are records.
Chains are followed by pointer jumping, which doubles its stride each round.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.common import new_folder, table, written

#: Shorter payloads are stored each time they occur.
SHARED_FROM_BYTES = 1000
#: Bytes of an archive that one task reads.
RANGE_BYTES = 16_000_000
#: Bytes read at first to see a record's header.
HEADER_BYTES = 16_384
END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_SCHEMA = "archive string, offset long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """A record per row of ``pages`` (``page_id``, ``url``, ``html``); the payload is the html in UTF-8, null as empty.

    Of equal payloads of :data:`SHARED_FROM_BYTES` or more, the one with the largest ``page_id`` is stored as a response and
    the others as revisits of it. White space in a URL is percent-encoded; a page without one is named by its id.
    """
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    page = page.withColumn("n_bytes", F.octet_length("html").cast("long"))
    shared = page.where(F.col("n_bytes") >= SHARED_FROM_BYTES).groupBy("digest", "n_bytes").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
    # As a written table its size is known, so pages only move between machines if many payloads are shared.
    shared = written(shared.where("n > 1").drop("n"), "shared-payloads")
    page = page.join(shared, ["digest", "n_bytes"], "left").withColumn("revisit", F.coalesce(F.col("response_id") != F.col("page_id"), F.lit(False)))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    block_bytes = F.lit(len(HTTP_HEAD)) + F.when(F.col("revisit"), 0).otherwise(F.col("n_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name("page_id"),
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name("response_id"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "),
        F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page:")),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "),
        F.col("n_bytes").cast("string"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        block_bytes.cast("string"),
        F.lit(END + HTTP_HEAD),
        F.when(F.col("revisit"), "").otherwise(F.col("html")),
    )
    page.select(record.alias("value")).write.option("lineSep", END).text(path)


class Archive:
    """Random access to one archive file, in any storage that Arrow opens."""

    def __init__(self, uri: str):
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
        self.file = system.open_input_file(path)
        self.size = self.file.size()
        self.begin, self.held = 0, b""

    def hold(self, begin: int, end: int) -> bytes:
        self.begin, self.held = begin, self.file.read_at(min(end, self.size) - begin, begin)
        return self.held

    def read(self, begin: int, end: int) -> bytes:
        if self.begin <= begin and end <= self.begin + len(self.held):
            return self.held[begin - self.begin : end - self.begin]
        return self.file.read_at(max(0, min(end, self.size) - begin), begin)

    def header(self, offset: int) -> tuple[dict[bytes, bytes], int, int] | None:
        """(fields, start of the block, start of the next record) of a record, or None if there is none at ``offset``."""
        size = HEADER_BYTES
        while (end := (head := self.read(offset, min(offset + size, self.size))).find(b"\r\n\r\n")) < 0:
            if offset + size >= self.size or not _MAGIC.match(head):
                return None
            size *= 4
        if not _MAGIC.match(head):
            return None
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head[:end].split(b"\r\n")[1:])}
        length = fields.get(b"content-length", b"")
        if not length.isdigit():
            return None
        block = offset + end + 4
        return fields, block, block + int(length) + 4


def _ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("archive"), "length").where("length > 0")
    begins = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))
    return written(files.withColumn("begin", F.explode(begins)), "archive-ranges")


def record_starts(spark: SparkSession, ranges: DataFrame, range_bytes: int) -> DataFrame:
    """The first record of each range that has one: ``archive``, ``offset``. What follows damage in an archive isn't reached."""

    def candidates(batches):
        import pyarrow as pa

        for batch in batches:
            for uri, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                archive = Archive(uri)
                end = begin + range_bytes
                held = archive.hold(begin, end + HEADER_BYTES)
                offsets = [begin + m.start() for m in _MAGIC.finditer(held) if begin + m.start() < end]
                following = {o: found[2] for o in offsets if (found := archive.header(o))}
                for offset in sorted(following, reverse=True):  # follow each chain to where it leaves the range
                    following[offset] = following.get(following[offset], following[offset])
                columns = [pa.array([uri] * len(following), pa.string()), pa.array(list(following), pa.int64()), pa.array(list(following.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["archive", "offset", "next"])

    longest = ranges.groupBy("archive").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    tasks = max(1, ranges.count())
    jumps = written(ranges.repartition(tasks, "archive", "begin").select("archive", "begin").mapInArrow(candidates, "archive string, offset long, next long"), "record-candidates")
    reached = ranges.where("begin = 0").select("archive", F.col("begin").alias("offset"))
    for _ in range(max(0, longest - 1).bit_length()):
        ahead = reached.join(jumps, ["archive", "offset"]).select("archive", F.col("next").alias("offset"))
        reached = written(reached.union(ahead).distinct(), "record-starts")
        onward = jumps.select("archive", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = written(jumps.join(onward, ["archive", "next"]).select("archive", "offset", F.col("after").alias("next")), "record-jumps")
    return reached


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives under ``path``, with the digest (SHA-1, hex) and size of the whole payload.

    For responses both come from the payload itself, for revisits from their header.
    """
    ranges = _ranges(spark, path, range_bytes)
    starts = record_starts(spark, ranges, range_bytes)

    def number(name: bytes | None) -> int | None:
        found = re.fullmatch(rb"<urn:page:(-?\d+)>", name or b"")
        return int(found[1]) if found else None

    def records(batches):
        import hashlib

        import pyarrow as pa

        for batch in batches:
            for uri, offset in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                archive, rows = Archive(uri), []
                end = min(archive.size, (offset // range_bytes + 1) * range_bytes)
                archive.hold(offset, end)
                while offset < end and (found := archive.header(offset)):
                    fields, block, following = found
                    kind = fields.get(b"warc-type", b"").decode()
                    if kind == "revisit":
                        size, digest = int(fields[b"warc-payload-length"]), fields[b"warc-payload-digest"].decode().removeprefix("sha1:")
                    else:
                        payload = archive.read(block, following - 4).partition(b"\r\n\r\n")[2]
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    rows.append((uri, offset, number(fields.get(b"warc-record-id")), size, digest, kind, number(fields.get(b"warc-refers-to"))))
                    offset = following
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

    tasks = max(1, ranges.count())
    return starts.repartition(tasks, "archive", "offset").mapInArrow(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the records that the archives hold."""
    path = new_folder(spark, "archives")
    write_archives(table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
