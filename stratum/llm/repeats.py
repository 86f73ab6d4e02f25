"""Removal of long byte strings that occur more than once in a corpus, by sorting suffixes in buckets.

Only the first ``LENGTH`` bytes of a suffix matter, so a suffix array is never built as a whole.  A sample of
positions covers the corpus: every string of ``LENGTH`` bytes has exactly one of them as its anchor, and at the same
place wherever the string occurs.  Neighbouring strings with the same anchor make up a stretch.

- The anchors' first bytes name the buckets: equal strings always meet in one bucket.
- The stretches are ranked beforehand.  Suffixes with the same anchor bytes tie for long; where their stretches have
  the same rank, that resolves the tie without looking at the text again.
- What is left are buckets with different stretches: the ends of copied passages.  Their suffixes are sorted, one
  bucket at a time.

Strings are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import Substrings, extended, slices, utf8
from stratum.session import scratch_path
from stratum.sources.tables import read_table

LENGTH, ANCHOR = 200, 40
# Buckets with more different stretches are not sorted in one task but dealt out string by string.
BUCKET = 20_000


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first string, number of strings, bucket and rank of every stretch.

    The anchor of a string is the least of its substrings of ``ANCHOR`` bytes by fingerprint, the first of equals.
    """
    part, length = Substrings(data), np.diff(offsets)
    at = np.arange(max(len(data) - ANCHOR + 1, 0))
    names = part(at, at + ANCHOR)
    bits = np.uint64(max(len(data).bit_length(), 1))
    least = names >> bits << bits | at.astype(np.uint64)  # the position decides between equals
    width, size = LENGTH - ANCHOR + 1, 1
    while size < width and len(least):
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        size += step
    room = np.maximum(length - LENGTH + 1, 0)
    row = np.repeat(np.arange(len(room)), room)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - np.cumsum(room) + room, room)
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    n = np.diff(np.append(first, len(row)))
    begin = start[first]
    rank = part(begin, begin + n - 1 + LENGTH)
    return row[first], begin - offsets[row[first]], n, names[anchor[first]].view(np.int64), rank.view(np.int64)


def _repeated(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """The strings that two of the different stretches ``pieces`` have in common, as ranges (``node``, ``start``, ``n``)."""
    _, once = np.unique(pieces.column("rank").to_numpy(), return_index=True)
    pieces = pieces.take(pa.array(once))
    row, start, string = _strings(pieces)
    _, where, times = np.unique(string, return_inverse=True, return_counts=True)
    found = np.flatnonzero((times[where] > 1) & pieces.column("single").to_numpy(zero_copy_only=False)[row])
    row, start = row[found], start[found]
    first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    n = np.diff(np.append(first, len(row)))
    return pa.RecordBatch.from_arrays([pa.array(pieces.column("node").to_numpy()[row[first]]), pa.array(start[first].astype(np.int64)), pa.array(n.astype(np.int64))], ["node", "start", "n"])


def _strings(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the text and fingerprint of every string of ``LENGTH`` bytes in ``piece``."""
    texts = pieces.column("piece").to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    length = np.array([len(text) for text in texts], np.int64)
    room = length - LENGTH + 1
    row = np.repeat(np.arange(len(room)), room)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(room) - room, room)
    at = inside + np.repeat(np.cumsum(length) - length, room)
    return row, inside + pieces.column("start").to_numpy()[row], Substrings(data)(at, at + LENGTH)


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve whole buckets; rows come ordered by bucket."""
    held = None
    for batch in batches:
        batch = pa.Table.from_batches([*([held] if held else []), batch]).combine_chunks().to_batches()[0] if held else batch
        bucket = batch.column("bucket").to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1], "left")) if len(bucket) else 0
        if last:
            yield _repeated(batch.slice(0, last))
        held = batch.slice(last) if len(bucket) else None
    if held:
        yield _repeated(held)


def repeated_ranges(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Where each distinct text of (``node``, ``text``) has strings that start elsewhere too: ``node``, ``ranges``."""
    folder = scratch_path(spark, "repeats")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, start, n, bucket, name = stretches(*utf8(batch.column("text")))
            node = batch.column("node").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, start, n, bucket, name)], ["node", "start", "n", "bucket", "rank"])

    texts.select("node", "text").mapInArrow(rank, "node long, start long, n long, bucket long, rank long").write.parquet(f"{folder}/stretches")
    found = spark.read.parquet(f"{folder}/stretches")
    place = F.struct("node", "start")
    ranks = found.groupBy("rank").agg(F.count("*").alias("times"), F.first("bucket").alias("bucket"), F.first("n").alias("n"), F.min(place).alias("place"))
    ranks.select("rank", "times", "bucket", "n", "place.*").write.parquet(f"{folder}/ranks")
    ranks = spark.read.parquet(f"{folder}/ranks")
    whole = found.join(ranks.where("times > 1").select("rank"), "rank").select("node", "start", "n")

    ranks.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").write.parquet(f"{folder}/buckets")
    open_ = ranks.join(spark.read.parquet(f"{folder}/buckets"), "bucket").withColumn("single", F.col("times") == 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "start", "bucket", "rank", "single", "piece"]
        seen = set()  # copies of a text come together
        for batch in slices(batches, "text"):
            rows = []
            for node, text, wanted in zip(*(batch.column(c) for c in ("node", "text", "wanted"))):
                if (key := node.as_py()) not in seen:
                    seen.add(key)
                    data = text.as_buffer()
                    rows += [(key, w["start"], w["bucket"], w["rank"], w["single"], data[w["start"] : w["start"] + w["n"] - 1 + LENGTH].to_pybytes()) for w in wanted.as_py()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    def pieces(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("node").agg(F.collect_list(F.struct("start", "n", "bucket", "rank", "single")).alias("wanted"))
        return texts.join(wanted, "node").mapInArrow(cut, "node long, start long, bucket long, rank long, single boolean, piece binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, string = _strings(batch)
            columns = [batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("node", "rank", "single")]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (string.view(np.int64), start, *columns)], ["string", "start", "node", "rank", "single"])

    sorted_ = pieces(open_.where(F.col("kinds") <= BUCKET)).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort_buckets, "node long, start long, n long")
    dealt = pieces(open_.where(F.col("kinds") > BUCKET)).mapInArrow(deal, "string long, start long, node long, rank long, single boolean")
    common = dealt.groupBy("string").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low <> high").select("string")
    dealt = dealt.where("single").join(common, "string").select("node", "start", F.lit(1).cast("long").alias("n"))
    return whole.union(sorted_).union(dealt).groupBy("node").agg(F.collect_set(F.struct("start", "n")).alias("ranges"))


def without_repeats(spark: SparkSession, docs: DataFrame, carry: list[str]) -> DataFrame:
    """The columns in ``carry``, with ``kept`` (the rest of ``text``, in bytes) and ``spans`` (start and end of what went).

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts at another place, in the same or another
    row; all strings are judged on the texts as given.  Repeated rows are copies of each other, so all of their
    long texts go.  NULL is an empty text.  As cuts fall between any two bytes, the rest need not be valid UTF-8.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(*carry, text.alias("text"), F.xxhash64(text).alias("node"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches, "text"):
            kept, spans = [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist()):
                data, merged = text.as_buffer().to_pybytes(), []
                for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + LENGTH) for r in ranges or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                cuts = [0, *(x for m in merged for x in (m["start"], m["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                spans.append(merged)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(kept, pa.binary()), pa.array(spans, kind)], [*carry, "kept", "spans"])

    return texts.join(repeated_ranges(spark, texts), "node", "left").mapInArrow(remove, extended(texts, carry, "kept binary, spans array<struct<start:long,end:long>>"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without its repeated passages."""
    docs = read_table(spark, folder, "documents").withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    rest = without_repeats(spark, docs, ["doc_id", "n_bytes"])
    removed = F.col("n_bytes") - F.octet_length("kept")
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
