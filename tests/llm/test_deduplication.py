"""Exact and near duplicates, repeated strings and the components behind them, against brute force."""

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import near_dedup, repeats
from stratum.llm.components import connected_components
from stratum.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from stratum.llm.near_dedup import near_duplicates
from stratum.llm.text import keep_rows

SCHEMA = "doc_id long, text string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words, the same for each seed."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeghilmnorstuvéß") for _ in range(draw.randint(2, 9))) for _ in range(words)]


def odd_rows() -> list[tuple]:
    long = " ".join(prose(1, 3000))
    return [
        (1, None), (2, ""), (3, " \t\n"), (None, "only text"), (None, None), (4, "a b"), (5, "ab"), (6, "a  b"), (6, "a  b"),
        (7, long), (8, long.replace(" ", "\n")), (9, long + "."), (10, "über"), (10, "ÜBER"), (11, "x" * 9000), (12, "x" * 9000 + "y"),
    ]


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_exact_duplicates_match_sql(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    documents = docs.toPandas().astype({"doc_id": "Int64"})
    con = duckdb.connect()
    con.register("documents", documents)
    want = con.execute(EXACT_DUPLICATES_SQL.replace("FROM documents", "FROM (SELECT doc_id, text::VARCHAR AS text FROM documents)")).fetchall()
    got = [tuple(r)[:5] for r in exact_duplicates(spark, docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_row_of_each_group_is_kept(spark):
    docs = spark.createDataFrame([(*r, "x") for r in odd_rows()], SCHEMA + ", row_key string")
    kept = keep_rows(docs, exact_duplicates(spark, docs).where("kept"))
    assert kept.columns == docs.columns
    plain = ["".join((r.text or "").split()) for r in kept.collect()]
    assert len(plain) == len(set(plain)) == len({"".join((t or "").split()) for _, t in odd_rows()})


def near_copies() -> tuple[list[tuple], dict]:
    """Texts in families of near copies, and which family each is of."""
    rows, family = [], {}
    for f in range(12):
        base = prose(100 + f, 300)
        for k in range(4):
            words = list(base)
            if k:
                words[37 * k] = f"edit{k}"
            rows.append((len(rows), " ".join(words)))
            family[rows[-1][0]] = f
    shared = prose(5, 60)
    for k in range(10):  # a common passage makes no copies
        rows.append((len(rows), " ".join(prose(200 + k, 200) + shared)))
        family[rows[-1][0]] = 100 + k
    return rows, family


def test_near_duplicates_are_the_families(spark):
    rows, family = near_copies()
    got = {r.doc_id: r for r in near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    first = {f: min(d for d in family if family[d] == f) for f in family.values()}
    assert {d: r.class_id for d, r in got.items()} == {d: first[f] for d, f in family.items()}
    assert sum(r.kept for r in got.values()) == len(first)


def edited_copies(number: int, edits: int) -> list[str]:
    base, texts = prose(9, 200), []
    for k in range(number):
        words, draw = list(base), random.Random(k)
        for at in draw.sample(range(200), edits):
            words[at] = f"edit{k}at{at}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 100_000])
def test_differently_edited_copies_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = edited_copies(300, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    weights, want = near_dedup.shingle_weights(docs), list(range(300))
    for i in range(299):
        close = near_dedup.similarity(pa.array([texts[i]] * (299 - i)), pa.array(texts[i + 1 :]), weights) >= near_dedup.SIMILARITY
        joined = {want[i], *(want[i + 1 + j] for j in close.nonzero()[0])}
        want = [min(joined) if c in joined else c for c in want]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert [got[k] for k in range(300)] == want


@pytest.mark.parametrize("edits", [2, 4])
def test_comparing_a_group_gives_fewer_links_than_texts(edits):
    """With four edits, most of the pairs stay just under the similarity of a link."""
    texts, weights = pa.array(edited_copies(200, edits)), np.ones(near_dedup.CELLS, np.float32)
    _, drawn = near_dedup.draws(*near_dedup.weigh(texts, weights), 200)
    numbers, yes = np.arange(200), np.ones(200, bool)
    rows = pa.table({"k": np.zeros(200, np.int32), "node": numbers, "component": numbers, "asks": yes, "home": yes, "draws": [*drawn], "text": texts})
    links = near_dedup.joining_links(rows, weights).to_pylist()
    one, other = np.triu_indices(200, 1)
    close = near_dedup.similarity(texts.take(pa.array(one)), texts.take(pa.array(other)), weights) >= near_dedup.SIMILARITY
    agree = (drawn[one] == drawn[other]).sum(1) >= near_dedup.AGREE * drawn.shape[1]
    classes = list(range(200))
    for a, b in zip(one[close & agree], other[close & agree]):
        classes = [classes[a] if c == classes[b] else c for c in classes]
    assert len(links) == 200 - len(set(classes))
    assert all(classes[link["a"]] == classes[link["b"]] for link in links)


def test_near_duplicates_take_odd_rows(spark):
    got = near_duplicates(spark, spark.createDataFrame(odd_rows(), SCHEMA)).collect()
    assert len(got) == len(odd_rows())
    classes = {(r.doc_id, r.class_id) for r in got}
    assert {(1, 1), (2, 1), (3, 1), (8, 7), (9, 7)} <= classes
    assert near_duplicates(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(-5, -9), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {-5: -9, -9: -9}


def rest_by_hand(texts: list[str | None]) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    n = repeats.LENGTH
    times = Counter(b[i : i + n] for b in data for i in range(len(b) - n + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if times[b[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest(), spans))
    return out


@pytest.mark.parametrize("bucket", [repeats.BUCKET, 1])
def test_repeats_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    passage, other = " ".join(prose(7, 60)), " ".join(prose(8, 45))
    texts = [f"{' '.join(prose(300 + k, 20))} {passage[k * 7 :]} {' '.join(prose(400 + k, 20))} {other[: 180 + 5 * k]}" for k in range(12)]
    texts += [None, "", "ab " * 150, "x" * 199, "x" * 200, "x" * 201, "y" * 201, passage, passage, passage + passage]
    rows = [(i % 20, t) for i, t in enumerate(texts)]
    got = repeats.without_repeats(spark, spark.createDataFrame(rows, SCHEMA), ["doc_id"]).collect()
    assert sorted((r.doc_id, hashlib.sha256(r.kept).hexdigest(), len(r.spans)) for r in got) == sorted((d, *w) for (d, _), w in zip(rows, rest_by_hand(texts)))


def test_no_texts_have_no_repeats(spark):
    assert repeats.without_repeats(spark, spark.createDataFrame([], SCHEMA), ["doc_id"]).count() == 0


def test_rows_in_a_filter_all_pass_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    keys = rows.where("doc_id is null or doc_id % 100 = 0")
    passed = near_dedup.may_be_in(rows, keys, ["doc_id"])
    assert passed.columns == rows.columns
    found = [row["doc_id"] for row in passed.collect()]
    assert {row["doc_id"] for row in keys.collect()} <= set(found) and len(found) == len(set(found)) < 220
    assert near_dedup.may_be_in(rows, keys.limit(0), ["doc_id"]).count() == 0
