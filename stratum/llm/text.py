"""Texts as arrays: word boundaries and substring fingerprints for a whole Arrow batch at once.

Operators that look at every word of a corpus run in ``mapInArrow`` tasks.  They take the UTF-8 buffer that
Arrow already holds and work on it with numpy, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of text worked on at a time; a longer single text is taken whole.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)
_letters = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def row_key(doc_id: Column, text: Column) -> Column:
    """A digest naming a document row by its id and whole text; only repeats of the same row share it."""
    return F.md5(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), F.coalesce(text, F.lit(""))))


def keep_rows(docs: DataFrame, keys: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose :func:`row_key` is in ``keys`` (``row_key``), one of each set of repeated rows."""
    keyed = docs.select(F.struct(*docs.columns).alias("document"), row_key(F.col(doc_id), F.col(text)).alias("row_key"))
    repeat = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return keyed.join(keys.select("row_key"), "row_key", "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("document.*")


def extended(rows: DataFrame, carry: list[str], added: str) -> StructType:
    """The schema of some columns of ``rows`` followed by new ones."""
    return StructType([rows.schema[c] for c in carry] + StructType.fromDDL(added).fields)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``limit`` bytes of text each (one row at least)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


class Substrings:
    """Fingerprints of any substrings of ``values`` in constant time each, from one running sum."""

    def __init__(self, values: np.ndarray):
        _grow(len(values) + 1)
        terms = _letters[values] if values.dtype == np.uint8 else mix(values)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms * _powers[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * _inverse[start])


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are one of the six ASCII white-space characters."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes, and the number of words before each row's end.

    Words never cross rows.  Row ``i`` has the words ``counts[i]`` to ``counts[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
