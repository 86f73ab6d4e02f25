"""Near-duplicate documents by weighted MinHash over TF-IDF word shingles.

A text is its set of five-word shingles, weighted by how often it has them and how rare they are.  Improved
consistent weighted sampling draws shingles so that two texts draw the same one with the probability of their
weighted Jaccard similarity.  Texts that agree in a band of draws are candidates, and a link counts once the
similarity of the whole texts is verified.  Each text is compared with the first text of its bands, which settles most
of them.  Texts of a band that are then still in different classes are compared with each other where they lie: only
the links that join two classes leave the task, so what is written grows with the texts and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.components import connected_components
from stratum.llm.text import Substrings, extended, lower_ascii, mix, row_key, slices, utf8, word_bounds
from stratum.session import scratch_path
from stratum.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
# Draws per text: bands of three, which miss a pair of similarity 0.8 once in 100,000 times.
BANDS, BAND = 16, 3
# Pairs are verified if at least this share of their draws agrees (0.8 of them do so for a similarity of 0.8).
AGREE = 0.5
# Bytes of a band's texts that are compared with as many others in one task, and the least that a text counts for.
# Larger bands are dealt into blocks.
BLOCK, LEAST = 2 << 20, 512
# Shingles are counted by hash cell, as in a hashed TF-IDF.  Weights fall from shingles that 1 % of all documents
# have to those that 5 % have, and no further: members of a large group of copies must still find each other.
CELLS, CELL_BLOCK = 1 << 19, 1 << 12
COMMON = (0.01, 0.05)
# Bits of the filter that finds the texts to compare: a table of 16 MB at most, in rows of 32,768 bits.
FILTER_BITS, ROW_BITS = 27, 15

# Bytes of text that a task works on at a time; arrays take some thirty times as much.
SLICE = 1 << 20

_random = np.random.default_rng(11)
_gamma = np.sort(_random.gamma(2.0, 1.0, 1 << 21).astype(np.float32))
_LOG_C = np.log(_gamma[16::32])  # 65,536 quantiles of Gamma(2, 1)
_R = _gamma[256::512]  # 4,096 quantiles
_FACTORS = _random.integers(1, 2**63, BANDS * BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, 44-bit fingerprint) in one sorted number, and their counts.

    A text with fewer than five words has one shingle of all its words; one without words has none.
    """
    data, offsets = utf8(column)
    low = lower_ascii(data)
    starts, ends, counts = word_bounds(low, offsets)
    lengths = np.diff(counts)
    part = Substrings(Substrings(low)(starts, ends))
    first = np.arange(len(starts))
    row = np.repeat(np.arange(len(lengths)), lengths)
    left = counts[1:][row] - first
    own = (left >= WORDS) | (first == counts[:-1][row])
    first, row = first[own], row[own]
    found = part(first, np.minimum(first + WORDS, counts[1:][row])) >> np.uint64(20)
    return np.unique(found | row.astype(np.uint64) << np.uint64(44), return_counts=True)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each hash cell, from the share of documents with a shingle in it (a table of fixed size)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, np.int32), 0
        for batch in slices(batches, "text", SLICE):
            found, _ = shingles(batch.column("text"))
            total += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).astype(np.int32)
            n += batch.num_rows
        blocks = [block.tobytes() for block in total.reshape(-1, CELL_BLOCK)]
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "n": np.full(len(blocks), n), "counts": blocks})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for block, n, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total = held.setdefault(block, [0, np.zeros(CELL_BLOCK, np.int64)])
                total[0] += n
                total[1] += np.frombuffer(counts, np.int32)
        for block, (n, counts) in held.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "share": [(counts / max(n, 1)).astype(np.float32).tobytes()]})

    tables = docs.select("text").mapInArrow(count, "block long, n long, counts binary").repartition("block")
    share = np.zeros(CELLS, np.float32)
    for row in tables.mapInArrow(add, "block long, share binary").collect():
        share[row["block"] * CELL_BLOCK : (row["block"] + 1) * CELL_BLOCK] = np.frombuffer(row["share"], np.float32)
    rare, common = np.log(COMMON)
    return (np.log(np.clip(share, *COMMON)) / rare).astype(np.float32)


def weigh(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text, as :func:`shingles`, with term frequency times inverse document frequency."""
    found, times = shingles(column)
    return found, times.astype(np.float32) * weights[(found % np.uint64(CELLS)).astype(np.int64)]


def draws(found: np.ndarray, weight: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts with shingles, and a row of consistent weighted draws for each.

    For every draw each shingle gets r, c ~ Gamma(2, 1) and b ~ U(0, 1) from its hash.  With t = floor(ln w / r + b),
    the shingle with the least ln c - r (t - b) - r is drawn, together with its t.
    """
    row = (found >> np.uint64(44)).astype(np.int64)
    filled, first = np.unique(row, return_index=True)
    base, log_weight = mix(found << np.uint64(20)), np.log(weight)
    out = np.empty((len(filled), len(_FACTORS)), np.int32)
    for k, factor in enumerate(_FACTORS):
        bits = base * factor
        r = _R[(bits >> np.uint64(52)).astype(np.int32)]
        b = ((bits >> np.uint64(40)).astype(np.int32) & 4095).astype(np.float32) * np.float32(1 / 4096)
        t = np.floor(log_weight / r + b)
        value = _LOG_C[(bits >> np.uint64(24)).astype(np.int32) & 65535] - r * (t - b) - r
        # The value comes first in a number that sorts like it; what is drawn follows.
        sign = value.view(np.int32)
        order = np.where(sign < 0, ~sign, sign | np.int32(-(2**31))).view(np.uint32).astype(np.uint64)
        drawn = (bits >> np.uint64(8)).astype(np.uint32) ^ (t.astype(np.int32).view(np.uint32) * np.uint32(2654435761))
        out[:, k] = np.minimum.reduceat(order << np.uint64(32) | drawn, first).astype(np.uint32).view(np.int32) if len(first) else 0
    return filled, out


def similarity(one: pa.Array, other: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at the same place."""
    (a, own), (b, others) = weigh(one, weights), weigh(other, weights)
    row = lambda keys: (keys >> np.uint64(44)).astype(np.int64)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.bincount(row(a[i]), np.minimum(own[i], others[j]), len(one))
    total = np.bincount(row(a), own, len(one)) + np.bincount(row(b), others, len(one)) - both
    return both / np.maximum(total, 1e-9)


def may_be_in(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The ``rows`` whose ``columns`` are in ``keys``, and a few others, without moving any row.

    Every key sets one bit of a table of fixed size, which is sent to all tasks.  The more keys there are, the more
    other rows pass too, so a join has to follow.
    """
    bit = F.shiftrightunsigned(F.xxhash64(*columns), 64 - FILTER_BITS)
    block, place = F.shiftright(bit, ROW_BITS).alias("_block"), bit % (1 << ROW_BITS)
    table = keys.select(block, place.alias("place")).groupBy("_block").agg(F.bitmap_construct_agg("place").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = rows.withColumn("_block", block).join(F.broadcast(table), "_block")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def open_bands(banded: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts (``node``, ``component``) of every ``band`` that has texts of several classes, dealt into tasks.

    A pair of different classes has a text outside the largest class of its band.  These texts ask, and all are at home.
    The task (``ask_block``, ``home_block``) compares one block of those that ask with one of those at home, so that
    no task gets more than two blocks.
    """
    placed = banded.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("band", "component").agg(F.sum("size").alias("size"))
    largest = F.max(F.struct("size", "component")).alias("largest")
    several = sizes.groupBy("band").agg(largest, F.sum("size").alias("total"), F.count("*").alias("classes")).where("classes > 1")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    several = several.select("band", F.col("largest.component").alias("largest"), blocks(F.col("total") - F.col("largest.size")).alias("asking"), blocks(F.col("total")).alias("homes"))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    dealt = placed.join(several, "band").withColumn("asks", F.col("component") != F.col("largest")).withColumn("_ask", own("asking")).withColumn("_home", own("homes"))
    task = lambda ask, home: F.struct(ask.alias("ask_block"), home.alias("home_block"))
    at_home = F.transform(F.sequence(F.lit(0), F.col("asking") - 1), lambda k: task(k, F.col("_home")))
    asking = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda k: task(F.col("_ask"), k))
    dealt = dealt.withColumn("task", F.explode(F.when(F.col("asks"), F.array_union(at_home, asking)).otherwise(at_home))).select("*", "task.*")
    asks, home = F.col("asks") & (F.col("_ask") == F.col("ask_block")), F.col("_home") == F.col("home_block")
    return dealt.select("band", "k", "ask_block", "home_block", "node", "component", asks.alias("asks"), home.alias("home"))


class Shingled:
    """The weighted shingles of some texts, to compare one with many."""

    def __init__(self, table: pa.Table, weights: np.ndarray):
        found, weight, counts = [], [], []
        for batch in slices(iter(table.select(["text"]).to_batches()), "text", SLICE):
            keys, own = weigh(batch.column("text"), weights)
            counts.append(np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=batch.num_rows))
            found.append(keys & np.uint64((1 << 44) - 1))
            weight.append(own)
        terms, self.terms = np.unique(np.concatenate(found), return_inverse=True)
        self.weight, self.own = np.concatenate(weight), np.zeros(len(terms), np.float32)
        self.bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        self.totals = np.add.reduceat(self.weight, self.bounds[:-1], dtype=np.float64)

    def similarity(self, one: int, others: np.ndarray) -> np.ndarray:
        """As the function :func:`similarity`; every text must have a shingle."""
        own = slice(self.bounds[one], self.bounds[one + 1])
        self.own[self.terms[own]] = self.weight[own]
        lengths = self.bounds[others + 1] - self.bounds[others]
        first = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.bounds[others] - first, lengths)
        both = np.add.reduceat(np.minimum(self.own[self.terms[at]], self.weight[at]), first, dtype=np.float64)
        self.own[self.terms[own]] = 0
        return both / (self.totals[one] + self.totals[others] - both)


def joining_links(table: pa.Table, weights: np.ndarray) -> pa.Table:
    """Links between the classes of one task of :func:`open_bands`, whose rows also have ``draws`` and ``text``.

    Every pair that could join two classes is verified, but pairs that share an earlier band are left to that one.
    There are fewer links than classes.
    """
    table = table.combine_chunks()
    band = table.column("k")[0].as_py()
    drawn = table.column("draws").combine_chunks().flatten().to_numpy().reshape(-1, BANDS, BAND)
    node, component = table.column("node").to_numpy(), table.column("component").to_numpy().copy()
    asks, home = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "home"))
    texts, links = None, []
    for some in np.array_split(asks, 1 + (len(asks) * len(home) >> 20)) if len(home) else []:
        same, met = np.zeros((len(some), len(home)), np.uint8), np.zeros((len(some), len(home)), bool)
        for k in range(BANDS):
            equal = [drawn[some, k, d][:, None] == drawn[home, k, d] for d in range(BAND)]
            same += np.sum(equal, 0, np.uint8)
            if k < band:
                met |= np.logical_and.reduce(equal)
        same[met | (same < AGREE * BANDS * BAND) | (component[some][:, None] == component[home])] = 0
        for one in np.flatnonzero(same.any(1)):
            texts = texts or Shingled(table, weights)
            # The closest come first: once a link is found, the others of that class need no comparison.
            others, number = home[np.argsort(same[one])[::-1][: np.count_nonzero(same[one])]], 8
            one = some[one]
            while len(others := others[component[others] != component[one]]):
                now, others, number = others[:number], others[number:], number * 8
                for other in now[texts.similarity(one, now) >= SIMILARITY]:
                    if component[other] != component[one]:
                        links.append((node[one], node[other]))
                        component[component == component[other]] = component[one]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of every row of (``doc_id``, ``text``).

    Texts with a similarity of 0.8 or more are linked, and linked texts are one class, named by its smallest
    ``doc_id``.  Equal texts are always one class, so are texts without words (NULL counts as empty).  Other columns
    are ignored; no documents give no rows.  Columns: ``doc_id``, ``class_id``, ``class_size`` (rows), ``kept`` (whether
    the row stands for its class: that of the smallest id, with its repeats) and ``row_key`` (see
    :func:`stratum.llm.text.row_key`).
    """
    # Equal texts are one node; all texts without words are another.
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text)).otherwise(0).alias("node"), row_key(F.col("doc_id"), text).alias("row_key"), F.greatest(F.octet_length(text), F.lit(LEAST)).alias("size"))
    weights = shingle_weights(docs)
    folder = scratch_path(spark, "near-duplicates")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            filled, drawn = draws(*weigh(batch.column("text"), weights), batch.num_rows)
            rows: list = [None] * batch.num_rows
            for i, row in zip(filled, drawn):
                rows[i] = row
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(rows, pa.list_(pa.int32()))], [*own, "draws"])

    own = ["doc_id", "node", "row_key", "size"]
    docs.mapInArrow(sign, extended(docs, own, "draws array<int>")).write.parquet(f"{folder}/documents")
    signed = spark.read.parquet(f"{folder}/documents")
    signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("draws").alias("draws"), F.first("size").alias("size")).where("draws is not null").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    # Every text meets the first text of each band, and of each two bands in a row: in a band with unrelated texts
    # the second finds the closer ones.
    bands = [F.slice("draws", 1 + k * BAND, BAND) for k in range(BANDS)]
    pairs = [F.concat(bands[k], bands[(k + 1) % BANDS]) for k in range(BANDS)]
    keys = F.array(*(F.xxhash64(F.lit(k), band) for k, band in enumerate(bands + pairs)))
    banded = texts.select("node", "size", F.posexplode(keys).alias("k", "band"))
    banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/leaders")
    banded.join(spark.read.parquet(f"{folder}/leaders"), "band").write.parquet(f"{folder}/banded")
    banded = spark.read.parquet(f"{folder}/banded")
    links = banded.where("node <> leader").select("node", "leader").distinct()

    agree = F.size(F.filter(F.zip_with("draws", "leader_draws", lambda a, b: a == b), lambda x: x)) >= AGREE * BANDS * BAND
    leaders = texts.select(F.col("node").alias("leader"), F.col("doc_id").alias("leader_id"), F.col("draws").alias("leader_draws"))
    links = links.join(texts, "node").join(leaders, "leader").where(agree).select("node", "doc_id", "leader", "leader_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text", SLICE), "leader_text", SLICE):
            good = similarity(batch.column("text"), batch.column("leader_text"), weights) >= SIMILARITY
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("leader")], ["a", "b"]).filter(pa.array(good))

    links.write.parquet(f"{folder}/candidates")
    links = spark.read.parquet(f"{folder}/candidates")
    # Only texts with a link are moved.  One row has each text: that of the smallest id.
    linked = links.select("node", "doc_id").union(links.select("leader", "leader_id"))
    may_be_in(docs.select("doc_id", "text", "node"), linked, ["node", "doc_id"]).write.parquet(f"{folder}/linked")
    whole = spark.read.parquet(f"{folder}/linked")
    leaders = whole.select(F.col("doc_id").alias("leader_id"), F.col("text").alias("leader_text"), F.col("node").alias("leader"))
    compared = links.join(whole, (links["node"] == whole["node"]) & links["doc_id"].eqNullSafe(whole["doc_id"])).select(links["node"], links["leader"], links["leader_id"], "text")
    compared = compared.join(leaders, (compared["leader"] == leaders["leader"]) & compared["leader_id"].eqNullSafe(leaders["leader_id"])).select("node", compared["leader"], "text", "leader_text")
    compared.mapInArrow(verify, "a long, b long").write.parquet(f"{folder}/links")
    classes = connected_components(spark, spark.read.parquet(f"{folder}/links"))

    # A band of two texts is settled, and texts that share two bands share each of them.
    banded = banded.where((F.col("n") > 2) & (F.col("k") < BANDS)).select("node", "size", "k", "band")
    open_bands(banded, classes).write.parquet(f"{folder}/open")
    opened = spark.read.parquet(f"{folder}/open")
    asked = opened.select("node").distinct().join(texts, "node").select("node", "doc_id", "draws")
    whole = may_be_in(docs.select("doc_id", "text", "node"), asked, ["node", "doc_id"]).dropDuplicates(["node", "doc_id"])
    asked = asked.join(whole, (asked["node"] == whole["node"]) & asked["doc_id"].eqNullSafe(whole["doc_id"])).select(asked["node"], "draws", "text")
    joining = opened.join(asked, "node").groupBy("band", "ask_block", "home_block").applyInArrow(lambda table: joining_links(table, weights), "a long, b long")
    joining.write.parquet(f"{folder}/joining")
    if not spark.read.parquet(f"{folder}/joining").isEmpty():
        classes = connected_components(spark, spark.read.parquet(f"{folder}/links", f"{folder}/joining"))

    classed = signed.select("doc_id", "node", "row_key").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classed.write.parquet(f"{folder}/classes")
    classed = spark.read.parquet(f"{folder}/classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    classed.groupBy("component").agg(first, F.count("*").alias("class_size")).write.parquet(f"{folder}/names")
    named = classed.join(spark.read.parquet(f"{folder}/names"), "component")
    return named.select("doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row_key") == F.col("first.row_key")).alias("kept"), "row_key")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every stored document."""
    return near_duplicates(spark, read_table(spark, folder, "documents")).drop("row_key")
