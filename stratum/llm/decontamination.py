"""Benchmark passages in training documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the seeds.  Seeds are joined to the longest
common passages, which are marked from the longest down so that no word is used twice.  What counts is how much of
the item the marked tiles cover together, so a passage is found even if its sentences were moved around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.text import Substrings, extended, slices, utf8, word_bounds
from stratum.sources.tables import read_table

# Words of the shortest tile, and the share of an item's words that the tiles cover in a contaminated document.
TILE, COVERAGE = 5, 0.5
# Bytes of benchmark text that documents are compared with in one pass; a larger benchmark takes several.
BLOCK_BYTES = 16 << 20

MATCHES = "array<struct<item_id:long,coverage:double,tiles:int>>"


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words (letters and digits) of lower-case texts, and the texts' bounds."""
    data, offsets = utf8(column)
    plain = np.where((data >= 97) & (data <= 122) | (data >= 48) & (data <= 57) | (data >= 128), data, np.uint8(32))
    starts, ends, counts = word_bounds(plain, offsets)
    return Substrings(plain)(starts, ends), counts


def seeds(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The running fingerprint of every five words in a row that lie in one text, and where they start."""
    first = np.arange(len(found))
    first = first[first + TILE <= np.repeat(counts[1:], np.diff(counts))]
    return Substrings(found)(first, first + TILE), first


@dataclass
class Benchmark:
    """A block of benchmark items: word bounds of each, and all seeds in order with their item and place in it."""

    items: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Benchmark:
        found, counts = words(items.column("text").combine_chunks())
        keys, first = seeds(found, counts)
        order = np.argsort(keys, kind="stable")
        item = np.searchsorted(counts, first, "right") - 1
        return cls(items.column("item_id").to_numpy(), np.diff(counts), keys[order], item[order], (first - counts[:-1][item])[order])


def tile(pairs: np.ndarray) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (place in the document, place in the item, words), the longest first.

    ``pairs`` has the places of equal seeds.  Seeds next to each other on both sides are one match.  The longest match
    is marked; what others lose to it is cut off, and they queue again with the rest.
    """
    shift = pairs[:, 0] - pairs[:, 1]
    pairs = pairs[np.lexsort((pairs[:, 0], shift))]
    shift = pairs[:, 0] - pairs[:, 1]
    breaks = np.flatnonzero((np.diff(shift) != 0) | (np.diff(pairs[:, 0]) != 1)) + 1
    starts, ends = np.concatenate(([0], breaks)), np.append(breaks, len(pairs))
    queue = [(-(e - s + TILE - 1), int(pairs[s, 0]), int(pairs[s, 1])) for s, e in zip(starts.tolist(), ends.tolist())]
    heapify(queue)
    ours, theirs, tiles = set(), set(), []
    while queue:
        length, i, j = heappop(queue)
        runs, run = [], 0
        for k in range(-length):
            if i + k in ours or j + k in theirs:
                runs.append((k - run, run))
                run = 0
            else:
                run += 1
        runs.append((-length - run, run))
        if run == -length:
            tiles.append((i, j, run))
            ours.update(range(i, i + run))
            theirs.update(range(j, j + run))
            continue
        for k, run in runs:
            if run >= TILE:
                heappush(queue, (-run, i + k, j + k))
    return tiles


def matches(column: pa.Array, benchmark: Benchmark) -> list[list[dict]]:
    """For each text, the items of which it has at least ``COVERAGE``."""
    found, counts = words(column)
    keys, first = seeds(found, counts)
    low, high = np.searchsorted(benchmark.seeds, keys, "left"), np.searchsorted(benchmark.seeds, keys, "right")
    hits = np.flatnonzero(high > low)
    times = (high - low)[hits]
    at = np.repeat(low[hits], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    place = np.repeat(first[hits], times)
    row = np.searchsorted(counts, place, "right") - 1
    item = benchmark.item[at]
    out: list[list[dict]] = [[] for _ in range(len(column))]
    order = np.lexsort((item, row))
    group = np.flatnonzero(np.diff(row[order], prepend=-1) | np.diff(item[order], prepend=-1))
    for some in np.split(order, group[1:]) if len(order) else []:
        k = item[some[0]]
        tiles = tile(np.stack([place[some], benchmark.place[at[some]]], 1))
        covered = sum(t[2] for t in tiles) / int(benchmark.lengths[k])
        if covered >= COVERAGE:
            out[row[some[0]]].append({"item_id": int(benchmark.items[k]), "coverage": covered, "tiles": len(tiles)})
    return out


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size; items without id or with fewer than five words cannot be found."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for k in range(blocks):
        yield Benchmark.of(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow())


def with_matches(docs: DataFrame, benchmark: Benchmark, carry: list[str]) -> DataFrame:
    """The columns in ``carry`` with ``matches``: the items of the block that the document's ``text`` contains."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(matches(batch.column("_text"), benchmark), kind)], [*carry, "matches"])

    kept = docs.select(*carry, F.lower("text").alias("_text"))
    return kept.mapInArrow(compare, extended(kept, carry, f"matches {MATCHES}"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The contaminated documents: a row (``doc_id``, ``item_id``, ``coverage``, ``tiles``) for each item in one.

    Documents have (``doc_id``, ``text``), the benchmark (``item_id``, ``text``).  Case, punctuation and white space
    don't matter.  NULL and short texts match nothing; repeated rows are reported each; other columns are ignored.
    """
    found = None
    for block in benchmark_blocks(benchmark):
        part = with_matches(docs, block, ["doc_id"]).select("doc_id", F.inline("matches"))
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored documents contain which items of the stored benchmark."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
