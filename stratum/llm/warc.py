"""WARC archives written from and read into a table of payload chunks.

A payload is handled as rows of (record, chunk number, bytes), each with the digest of everything up to its end.
Writer and reader pass on one chunk at a time, so a record of any size needs the memory of one chunk.  Records with
equal payloads are stored once: the others are ``revisit`` records that point to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import utf8
from stratum.session import scratch_path
from stratum.sources.tables import read_table

CHUNK_BYTES = 1 << 20
# Rows are handed on to Spark once they hold so many bytes or are so many.
BATCH_BYTES, BATCH_ROWS = 8 << 20, 4096

CHUNKS = "page_id long, url string, payload_bytes long, payload_digest string, chunk_no int, data binary, digest_so_far string"
FILES = "path string, records long"
RECORDS = "record_id string, record_type string, page_id long, url string, refers_to long, payload_bytes long, payload_digest string, chunk_no int, data binary, digest_so_far string"


def _name(digest) -> str:
    return b32encode(digest.digest()).decode()


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches of bounded size; binary values count for the size."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    types = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes | memoryview))
        if size >= BATCH_BYTES or len(kept) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*kept), types.types)], schema=types)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*kept), types.types)], schema=types)


def payload_chunks(pages: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of ``pages`` (``page_id``, ``url``, ``html``); without data, one row per page."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            data, bounds = utf8(batch.column("html"))
            view = memoryview(data)
            for i, (page, url) in enumerate(zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist())):
                start, stop = int(bounds[i]), int(bounds[i + 1])
                digest, so_far = hashlib.sha1(), []
                cuts = range(start, max(stop, start + 1), CHUNK_BYTES)
                for at in cuts:
                    digest.update(view[at : min(at + CHUNK_BYTES, stop)])
                    so_far.append(_name(digest))
                if not with_data:
                    yield page, url, stop - start, so_far[-1], len(cuts) - 1, None, so_far[-1]
                    continue
                for k, at in enumerate(cuts):
                    yield page, url, stop - start, so_far[-1], k, view[at : min(at + CHUNK_BYTES, stop)].tobytes(), so_far[k]

    return pages.select("page_id", "url", "html").mapInArrow(lambda batches: _batches(rows(batches), CHUNKS), CHUNKS)


def _head(kind: str, record: str, row: dict, written_at: str) -> bytes:
    """The record's WARC and HTTP headers, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.UUID(record)}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": None if row["url"] is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]),
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (row["payload_bytes"] if kind == "response" else 0),
    }
    if kind == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:uuid:{uuid.UUID(row['first_record'])}>"
        fields["WARC-Refers-To-Page-ID"] = row["first_page_id"]
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", http]).encode()


def _write(rows: DataFrame, folder: str, kind: str, written_at: str) -> DataFrame:
    """Write each partition's rows as one archive; rows of a record must come together, ordered by chunk."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        path, out, packer, record, chunk, n = f"{root}/{kind}-{uuid.uuid4().hex}.warc.gz", None, None, None, -1, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["record"] != record:
                    if out is None:
                        store.create_dir(root, recursive=True)
                        out = store.open_output_stream(path)
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer, record, chunk, n = zlib.compressobj(6, wbits=31), row["record"], -1, n + 1
                    out.write(packer.compress(_head(kind, record, row, written_at)))
                if kind == "response" and row["chunk_no"] > chunk:  # a page that is stored twice sends each chunk twice
                    chunk = row["chunk_no"]
                    out.write(packer.compress(row["data"]))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield path, n

    return rows.mapInArrow(lambda batches: _batches(write(batches), FILES), FILES)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, written_at: str | None = None) -> DataFrame:
    """Archive ``pages`` under ``folder`` and return the list of archives (``path``, ``records``).

    Every row of ``pages`` becomes one record with its ``html`` in UTF-8 as payload (NULL: empty).  Of records with
    equal payloads the one with the smallest page id (NULL last, then by URL) is the ``response``; repeated rows of
    that page are revisits too.  Only listed archives are complete: a task that is lost leaves an unlisted file.
    Other columns are ignored; no pages give no archive.
    """
    written_at = written_at or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    work = scratch_path(spark, "warc")
    record = F.md5(F.concat_ws(" ", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), "payload_digest", "url"))
    payload_chunks(pages, with_data=False).withColumn("record", record).drop("chunk_no", "data", "digest_so_far").write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    best = F.min(F.struct(F.col("page_id").isNull(), "page_id", F.col("url").isNull(), "url", "record")).alias("best")
    records.groupBy("payload_digest").agg(best).select(
        "payload_digest", F.col("best.page_id").alias("first_page_id"), F.col("best.record").alias("first_record")
    ).write.parquet(f"{work}/payloads")
    payloads = spark.read.parquet(f"{work}/payloads")

    chunks = payload_chunks(pages).withColumn("record", record).repartition("record")
    responses = chunks.join(payloads.select(F.col("first_record").alias("record")), "record").sortWithinPartitions("record", "chunk_no")
    _write(responses, folder, "response", written_at).write.parquet(f"{work}/archives/kind=response")

    # Every further copy of a row is a record of its own; the first copy of a leading row is the response above.
    copies = records.groupBy(*records.columns).agg(F.count("*").cast("int").alias("copies")).join(payloads, "payload_digest")
    first = F.when(F.col("record") == F.col("first_record"), 1).otherwise(0)
    revisits = copies.where(F.col("copies") > first).withColumn("copy", F.explode(F.sequence(first, F.col("copies") - 1)))
    revisits = revisits.withColumn("record", F.md5(F.concat_ws(" ", "record", "copy", F.lit("revisit"))))
    _write(revisits, folder, "revisit", written_at).write.parquet(f"{work}/archives/kind=revisit")
    return spark.read.schema(FILES).parquet(f"{work}/archives/kind=response", f"{work}/archives/kind=revisit")


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives listed in ``archives``; without data, one row per record.

    Payloads are digested while they are read.  A payload that differs from its header's digest is an error.
    """

    def records(path: str) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_stream(name) as raw, gzip.GzipFile(fileobj=raw) as file:
            while line := file.readline():
                if line.strip() != b"WARC/1.1":
                    raise ValueError(f"{path}: a record begins with {line[:40]!r}")
                head = {}
                for part in ("warc", "http"):
                    if part == "http":
                        file.readline()  # the status line
                    while (line := file.readline().decode().rstrip("\r\n")):
                        key, _, value = line.partition(": ")
                        head[part, key] = value
                size, want = int(head["http", "Content-Length"]), head["warc", "WARC-Payload-Digest"].removeprefix("sha1:")
                kind, page, refers = head["warc", "WARC-Type"], head.get(("warc", "WARC-Page-ID")), head.get(("warc", "WARC-Refers-To-Page-ID"))
                known = (head["warc", "WARC-Record-ID"].strip("<>"), kind, page and int(page), head.get(("warc", "WARC-Target-URI")), refers and int(refers), size, want)
                chunk, so_far = 0, None
                if kind == "response":
                    digest, left = hashlib.sha1(), size
                    while left or not chunk:
                        data = file.read(min(left, CHUNK_BYTES))
                        if left and not data:
                            raise ValueError(f"{path}: the archive ends within {known[0]}")
                        digest.update(data)
                        left -= len(data)
                        so_far = _name(digest)
                        if with_data:
                            yield *known, chunk, data, so_far
                        chunk += 1
                    if so_far != want:
                        raise ValueError(f"{path}: {known[0]} has the payload digest {so_far}, not {want}")
                if kind != "response" or not with_data:
                    yield *known, max(chunk - 1, 0), None, so_far
                file.read(4)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for batch in batches for path in batch.column("path").to_pylist() for row in records(path)), RECORDS)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored pages, read the archives back, and report each record and its payload's digest."""
    archives = write_archives(spark, read_table(spark, folder, "pages"), scratch_path(spark, "archives"))
    return read_archives(archives, with_data=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id", "url")
