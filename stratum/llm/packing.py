"""Packing tokenised documents into training sequences of equal length.

Documents are cut at the sequence length, and what is left of them is packed by the histogram of lengths alone,
shortest pack first: from the longest length to the shortest, each piece goes to the sequences that hold the least so
far.  Sequences with the same content by lengths are one pattern with a count, so the work depends on the sequence
length and not on the number of documents.  There are only as many sequences as the tokens need; a piece that fits
nowhere is cut to fill the emptiest one, and the rest of it is placed as a shorter piece.  The documents then find their
places by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import SLICE_BYTES, extended, is_space, slices
from stratum.session import scratch_path
from stratum.sources.tables import read_table

SEQUENCE, END = 4096, 2


class Plan:
    """Where pieces go, by length and rank: runs of ranks that are dealt to neighbouring sequences.

    Each run has the columns ``length``, ``rank`` (its first), ``copies`` (pieces in a row for each sequence), ``sequence``
    (its first), ``offset`` (in each sequence), ``size`` (tokens placed) and ``rest`` (rank of what is left of the first piece
    among the pieces of the left length).
    """

    def __init__(self, runs: list[tuple], sequences: int):
        self.sequences = sequences
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 7)
        self.keys = self.runs[:, 0] << 48 | self.runs[:, 1]

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        """All parts of the pieces: numbers of the pieces, start in the piece, size, sequence and offset, in order."""
        piece, start, found = np.arange(len(length)), np.zeros(len(length), np.int64), []
        while len(piece):
            run = self.runs[np.searchsorted(self.keys, length << 48 | rank, "right") - 1]
            later = rank - run[:, 1]
            size = run[:, 5]
            found.append((piece, start, size, run[:, 3] + later // run[:, 2], run[:, 4] + later % run[:, 2] * size))
            cut = size < length
            piece, start, length, rank = piece[cut], (start + size)[cut], (length - size)[cut], (run[:, 6] + later)[cut]
        parts = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
        order = np.lexsort((parts[1], parts[0]))
        return tuple(column[order] for column in parts)


def shortest_pack_first(histogram: np.ndarray) -> Plan:
    """Places for ``histogram[n]`` pieces of each length ``n``, in sequences as long as the longest length."""
    most, pieces = len(histogram) - 1, [int(n) for n in histogram]
    sequences = -(-sum(length * n for length, n in enumerate(pieces)) // most)
    packs, runs = [(0, 0, sequences)], []  # tokens held, first sequence and number of sequences of each pattern
    for length in range(most, 0, -1):
        rank = 0
        while n := pieces[length] - rank:
            held, first, count = heapq.heappop(packs)
            free = most - held
            size = min(length, free)
            # More copies at once while the pack stays the shortest and there is one for each sequence.
            until = packs[0][0] if packs else most
            copies = max(1, min(free // size, (until - held) // size + 1, n // count))
            used = min(count, n // copies)
            runs.append((length, rank, copies, first, held, size, pieces[length - size]))
            if size < length:
                pieces[length - size] += used
            if used < count:
                heapq.heappush(packs, (held, first + used, count - used))
            if held + size * copies < most:
                heapq.heappush(packs, (held + size * copies, first, used))
            rank += used * copies
    return Plan(runs, sequences)


# Ids of words that this process has tokenised, for one tokenizer, and how many are kept at most.
_known: dict[str, bytes] = {}
KNOWN_WORDS = 400_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    _known.clear()
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # names of special tokens in a text are text
    return tokenizer


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _word_ids(words: list[str], definition: str) -> list[bytes]:
    """The ids of each word, as unsigned 32-bit numbers; words that the task's process has met before are looked up."""
    tokenizer = _tokenizer(definition)
    if len(_known) > KNOWN_WORDS:
        _known.clear()
    new = [word for word in words if word not in _known]
    for word, encoding in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
        _known[word] = array("I", encoding.ids).tobytes()
    return [_known[word] for word in words]


def token_ids(texts: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each with the end id after it, and the bounds of the texts.

    The tokenizer drops white space and parts words from a following mark, so every distinct word is tokenised once.
    """
    parted = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"([0-9A-Za-z])([.,;:!?])", r"\1 \2")
    words = pc.ascii_split_whitespace(parted)
    counts = pc.list_value_length(words).to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(pc.list_flatten(words))
    distinct = [*_word_ids(coded.dictionary.to_pylist(), definition), array("I", [END]).tobytes()]
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct)) // 4
    ids = np.frombuffer(b"".join(distinct), np.uint32)
    word = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(counts), len(distinct) - 1)
    bounds = np.concatenate(([0], np.cumsum(lengths[word])))
    return ids[_gather((np.cumsum(lengths) - lengths)[word], lengths[word])], bounds[np.concatenate(([0], np.cumsum(counts + 1)))]


def _long_text_ids(text: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`token_ids` for one long text, tokenised in parts that end at white space."""
    data = np.frombuffer(text.cast(pa.large_binary())[0].as_buffer(), np.uint8)
    found, begin = [], 0
    while begin < len(data):
        end = min(begin + SLICE_BYTES, len(data))
        while end < len(data) and not is_space(data[end : end + 1])[0]:
            gap = np.flatnonzero(is_space(data[end : end + SLICE_BYTES]))
            end = end + int(gap[0]) if len(gap) else min(end + SLICE_BYTES, len(data))
        part = pa.array([data[begin:end].tobytes()], pa.binary()).cast(pa.string())
        found.append(token_ids(part, definition)[0][:-1])
        begin = end
    ids = np.concatenate([*found, np.array([END], np.uint32)])
    return ids, np.array([0, len(ids)])


def tokenised_pieces(docs: DataFrame, definition: str, carry: list[str]) -> DataFrame:
    """Documents cut at the sequence length, a row for each piece.

    Adds to the columns in ``carry``: ``start`` (ids before the piece), ``doc_tokens``, ``ids`` (unsigned 32-bit numbers in a
    row, the lowest byte first), ``length``, and the ``place`` of the piece among those of its length in its ``task``.
    """
    added = ["start", "doc_tokens", "ids", "length", "task", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(SEQUENCE + 1, np.int64), TaskContext.get().partitionId()
        for batch in slices(batches, "_text"):
            texts = batch.column("_text")
            long = batch.num_rows == 1 and texts[0].is_valid and texts.nbytes > SLICE_BYTES
            ids, bounds = (_long_text_ids if long else token_ids)(texts, definition)
            tokens = np.diff(bounds)
            pieces = -(-tokens // SEQUENCE)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            start = (np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]) * SEQUENCE
            length = np.minimum(tokens[row] - start, SEQUENCE)
            order = np.argsort(length, kind="stable")
            _, first, count = np.unique(length[order], return_index=True, return_counts=True)
            place = np.empty(len(row), np.int64)
            place[order] = np.arange(len(row)) - np.repeat(first, count) + seen[length[order]]
            seen += np.bincount(length, minlength=SEQUENCE + 1)
            ends = np.concatenate(([0], np.cumsum(length * 4)))
            kept = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
            columns = [start, tokens[row], kept, length, np.full(len(row), task), place]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in carry), *(pa.array(c) for c in columns)], [*carry, *added])

    kept = docs.select(*carry, F.col("text").alias("_text"))
    return kept.mapInArrow(cut, extended(kept, carry, "start long, doc_tokens long, ids binary, length long, task long, place long"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, carry: list[str]) -> DataFrame:
    """Pieces of all documents with their places in training sequences of 4,096 ids.

    ``tokenizer`` is the path of a tokenizer file whose tokens never hold white space, nor a letter beside a mark; only the
    driver reads it.  Each
    document is the ids of its whole ``text`` and an end id, so NULL and empty texts are one id.  Every id is in exactly one
    piece, and all sequences together have fewer than 4,096 free places.  Repeated rows are packed each for itself, and no
    documents give no rows.

    Columns: those in ``carry``, ``start`` (ids of the document before the piece), ``length``, ``ids`` (unsigned 32-bit
    numbers, the lowest byte first), ``doc_tokens``, ``sequence_id`` and ``offset`` (ids of the sequence before the piece).
    """
    folder = scratch_path(spark, "packing")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    whole = docs.select(F.struct(*carry).alias("document"), "text")
    tokenised_pieces(whole, definition, ["document"]).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Ranks go on from task to task: a row for each task and length says how many pieces earlier tasks have.
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts.select("length", "task", "n", earlier.alias("earlier")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    histogram = np.zeros(SEQUENCE + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    plan = shortest_pack_first(histogram)

    @F.arrow_udf("array<struct<start:long,size:long,sequence:long,offset:long>>")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        piece, *parts = plan.places(length.to_numpy(), rank.to_numpy())
        bounds = np.searchsorted(piece, np.arange(len(length) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays([pa.array(p) for p in parts], ["start", "size", "sequence", "offset"]))

    ranked = pieces.join(counts.drop("n"), ["length", "task"]).withColumn("part", F.explode(places("length", F.col("place") + F.col("earlier"))))
    return ranked.select(
        "document.*",
        (F.col("start") + F.col("part.start")).alias("start"),
        F.col("part.size").alias("length"),
        F.substring("ids", (F.col("part.start") * 4 + 1).cast("int"), (F.col("part.size") * 4).cast("int")).alias("ids"),
        "doc_tokens",
        F.col("part.sequence").alias("sequence_id"),
        F.col("part.offset").alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where the ids of every stored document go in the training sequences.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names, unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark, read_table(spark, folder, "documents"), tokenizer, ["doc_id"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
