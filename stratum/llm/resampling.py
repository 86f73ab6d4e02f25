"""Drawing the documents that look most like a target text collection.

Documents and target texts are bags of word groups, counted in hashed buckets.  A bucket's gain says how much more
frequent it is in the target than in the corpus, and a document weighs the sum of its gains.  Adding a Gumbel variate
to the weights and taking the highest sums is sampling without replacement in proportion to the importance weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.radix import radix_ranks
from stratum.llm.text import SLICE_BYTES, extended, lower_ascii, slices, utf8, word_bounds
from stratum.session import scratch_path
from stratum.sources.tables import read_table

BUCKETS, WORDS = 10_000, 3
# Documents with fewer words are never drawn; of the others, this percentage is.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
SEED = 42
# Longest word, in bytes, whose checksum is worked out together with those of others.
SHORT = 64


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """The table of CRC-32, and what any number of zero bytes up to ``SHORT`` makes of each byte of a checksum."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    shifted = np.empty((SHORT + 1, 4, 256), np.uint32)
    shifted[0] = np.arange(256, dtype=np.uint32) << np.array([0, 8, 16, 24], np.uint32)[:, None]
    for n in range(SHORT):
        shifted[n + 1] = step[shifted[n] & 255] ^ shifted[n] >> 8
    return step, shifted


_STEP, _SHIFTED = _checksum_tables()


def _add_byte(checksum: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    inner = ~checksum
    return ~(_STEP[(inner ^ np.uint32(byte) if isinstance(byte, int) else inner ^ byte) & 255] ^ inner >> 8)


def _join(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two strings in a row, from those of both and the length of the second."""
    out, left = first.copy(), length.copy()
    rows = np.arange(len(out))
    while len(rows):
        n, value = np.minimum(left[rows], SHORT), out[rows]
        out[rows] = _SHIFTED[n, 0, value & 255] ^ _SHIFTED[n, 1, value >> 8 & 255] ^ _SHIFTED[n, 2, value >> 16 & 255] ^ _SHIFTED[n, 3, value >> 24]
        left[rows] -= n
        rows = rows[left[rows] > 0]
    return out ^ second


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), np.uint32)
    rows = np.flatnonzero(lengths <= SHORT)
    for n in range(SHORT):
        rows = rows[lengths[rows] > n]
        if not len(rows):
            break
        out[rows] = _add_byte(out[rows], data[starts[rows] + n])
    for row in np.flatnonzero(lengths > SHORT):
        out[row] = zlib.crc32(data[starts[row] : starts[row] + lengths[row]])
    return out


def _windows(low: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """One long text in parts that end between words; each repeats the last words before it, whose number comes last."""
    if len(offsets) > 2 or len(low) <= SLICE_BYTES:
        yield low, offsets, 0
        return
    begin, end, repeated = 0, 0, 0
    while end < len(low):
        end = min(end + SLICE_BYTES, len(low))
        while end < len(low) and low[end] != 32:
            gap = np.flatnonzero(low[end : end + SLICE_BYTES] == 32)
            end = end + int(gap[0]) if len(gap) else min(end + SLICE_BYTES, len(low))
        yield low[begin:end], np.array([0, end - begin]), repeated
        starts, _, _ = word_bounds(low[begin:end], np.array([0, end - begin]))
        repeated = min(len(starts), WORDS - 1)
        begin = begin + int(starts[-repeated]) if repeated else end


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each text the groups of one to three consecutive words: their rows and buckets, and the rows of the words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    data, offsets = utf8(column)
    low = lower_ascii(data)
    low[~((low >= 97) & (low <= 122) | (low >= 48) & (low <= 57) | (low >= 128))] = 32
    for low, offsets, repeated in _windows(low, offsets):
        starts, ends, counts = word_bounds(low, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(counts))
        place, lengths = np.arange(len(starts)) - counts[:-1][row], ends - starts
        own = np.arange(len(starts)) >= repeated
        words = group = _word_checksums(low, starts, lengths)
        rows, found = [row[own]], [words[own]]
        for n in range(1, WORDS):
            group = np.concatenate((np.zeros(min(1, len(words)), np.uint32), _join(_add_byte(group[:-1], 32), words[1:], lengths[1:])))
            whole = own & (place >= n)
            rows.append(row[whole])
            found.append(group[whole])
        yield np.concatenate(rows), np.concatenate(found) % np.uint32(BUCKETS), rows[0]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features all ``text`` together have in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, "text"):
            for _, found, _ in features(batch.column("text")):
                total += np.bincount(found, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    ratio = (target + 1.0) * (float(corpus.sum()) + BUCKETS) / ((corpus + 1.0) * (float(target.sum()) + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gain: np.ndarray, carry: list[str]) -> DataFrame:
    """The columns in ``carry`` with the number of words and of features of ``text``, and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            total = np.zeros((3, batch.num_rows), np.int64)
            for rows, found, words in features(batch.column("_text")):
                total[0] += np.bincount(words, minlength=batch.num_rows)
                total[1] += np.bincount(rows, minlength=batch.num_rows)
                total[2] += np.bincount(rows, gain[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *map(pa.array, total)], [*carry, "n_words", "n_features", "weight"])

    kept = docs.select(*carry, F.col("text").alias("_text"))
    return kept.mapInArrow(weigh, extended(kept, carry, "n_words long, n_features long, weight long"))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame) -> DataFrame:
    """The importance of every row of (``doc_id``, ``text``), and which documents to draw to resemble the ``target`` texts.

    Columns: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, which is NULL for documents that are
    not drawn.  The luck of a document depends on its id only, so that a second run draws the same.  Of equal scores
    the smaller id comes first, and NULL ids last; repeated rows are drawn each for itself.  NULL texts have no words.
    Other columns are ignored.  No documents give no rows, and an empty target still gives every document its weight.
    """
    path = f"{scratch_path(spark, 'resampling')}/scored"
    gain = gains(bucket_counts(docs), bucket_counts(target))
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((luck + 0.5) / F.lit(4294967296.0))))
    weigh_documents(docs, gain, ["doc_id"]).select("*", score.alias("score"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    scored = spark.read.parquet(path)

    order = {"worse": -F.col("score"), "unnamed": F.col("doc_id").isNull().cast("long"), "id": F.coalesce("doc_id", F.lit(0)).cast("long")}
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS).select("row", *(key.alias(name) for name, key in order.items()))
    drawn = eligible.count() * DRAWN_PERCENT // 100
    ranks = radix_ranks(spark, eligible, list(order)).where(F.col("rank") <= drawn).select("row", "rank")
    return scored.join(ranks, "row", "left").drop("row")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every stored document resembles the benchmark texts, and the twentieth that a draw towards them takes."""
    drawn = resample(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
