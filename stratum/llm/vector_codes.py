"""Vectors as short codes: product quantisation with an equal-average search for the nearest entry.

A vector is cut into parts, and each part is replaced by the number of the most similar entry in the codebook of its
position.  Codebooks start from stored vectors and move to the mean of their parts in each round.  To find the nearest
entry, entries are sorted by the sum of their components: a squared distance is never less than the squared gap
between both sums over the dimension, so the search goes outward from the part's own sum until the gap alone exceeds
the best distance.  All arithmetic is on integers, so that a lost task repeats to the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import extended
from stratum.session import scratch_path
from stratum.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
# Steps per unit of a component, and the largest component in steps: larger ones count as this.
SCALE, LARGEST = 256, 1 << 24


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``entries`` to each of the ``points``, the first of equals, and its squared distance."""
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], points.sum(1)
    best, index = np.full(len(points), np.iinfo(np.int64).max // max(points.shape[1], 1)), np.full(len(points), len(entries))
    above = np.searchsorted(sums, own)
    sides = [(np.arange(len(points)), above, 1), (np.arange(len(points)), above - 1, -1)]
    while any(len(rows) for rows, _, _ in sides):
        for side, (rows, at, step) in enumerate(sides):
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (own[rows] - sums[at]) ** 2 <= best[rows] * points.shape[1]
            rows, at = rows[near], at[near]
            entry = order[at]
            distance = ((points[rows] - entries[entry]) ** 2).sum(1)
            better = (distance < best[rows]) | (distance == best[rows]) & (entry < index[rows])
            best[rows[better]], index[rows[better]] = distance[better], entry[better]
            sides[side] = (rows, at + step, step)
    return index, best


def whole_numbers(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers, by row, part and component; vectors shorter than ``parts`` times ``width`` end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(column), parts * width), np.int64)
    first = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - first[row]] = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return out.reshape(len(column), parts, width)


def is_complete(vector: str) -> F.Column:
    """Whether a vector is present, with neither NULL nor infinite components nor NaN."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry at the mean of the parts that are nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = whole_numbers(batch.column("vector"), parts, width)
            for part in range(parts):
                index, _ = nearest(points[:, part], codebooks[part])
                n[part] += np.bincount(index, minlength=entries)
                np.add.at(total[part], index, points[:, part])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel(), "n": np.repeat(n.ravel(), width)})

    sums = vectors.select("vector").mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    out = codebooks.copy().ravel()
    for place, total, n in sums.where("n > 0").collect():
        out[place] = total // n
    return out.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of complete vectors (``vec_id``, ``vector``).

    They start from the vectors of the smallest ids, NULL ids last.  Entries that no part is nearest to stay.  With
    fewer vectors than entries there are as many entries as vectors.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    first = vectors.orderBy(F.col("vec_id").isNull(), "vec_id", "vector").limit(entries).select("vector").toArrow()
    codebooks = whole_numbers(first.column("vector").combine_chunks(), parts, -(-longest // parts)).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, carry: list[str]) -> DataFrame:
    """The columns in ``carry``, with ``code`` (a byte for each part) and ``error`` (squared distance from the coded vector)."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = whole_numbers(batch.column("_vector"), parts, width)
            found = [nearest(points[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            code = pa.Array.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), code, pa.array(sum(d for _, d in found))], [*carry, "code", "error"])

    kept = vectors.select(*carry, F.col("vector").alias("_vector"))
    return kept.mapInArrow(encode, extended(kept, carry, "code binary, error long"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between them, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of the complete vectors among rows of (``vec_id``, ``embedding``, ``label``), and the codebooks to read them by.

    Vectors that are NULL or have a NULL, infinite or NaN component are left out; shorter vectors count as ending in
    zeros, and components beyond 65,536 as that.  Repeated rows are coded each for itself, other columns are ignored,
    and no vectors give no rows.  Columns: ``vec_id``, ``label``, ``code`` (a byte for each part), ``error`` (squared distance,
    in steps of 1/256) and ``label_error``, the sum over all vectors of the same label, where NULL is a label too.
    """
    path = f"{scratch_path(spark, 'vector-codes')}/coded"
    complete = vectors.where(is_complete("embedding")).select("vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = learn_codebooks(complete)
    encode_vectors(complete, codebooks, ["vec_id", "label"]).write.parquet(path)
    coded = spark.read.parquet(path)
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, coded["label"].eqNullSafe(errors["_label"])).drop("_label"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every stored embedding, with what the compression loses."""
    coded, codebooks = compress_vectors(spark, read_table(spark, folder, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
