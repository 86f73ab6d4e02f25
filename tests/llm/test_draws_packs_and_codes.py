"""Importance resampling, packing into sequences and vector codes, each against a plain computation of the same."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stratum.llm import packing, resampling, vector_codes
from stratum.llm.radix import radix_ranks

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Made-up texts with odd spacing, long words, several scripts, control characters and names of special tokens.
ODD_TEXTS = [None, "", " \n\t", "One", "It's we'll 'tis 3rd  20,000\r\nİstanbul ΑΣ ﬁ é ́x", "日本語。テスト、text", "<|endoftext|> </w> don't", "x" * 300 + " " + "é" * 90 + " y", "a\x1cb\x85c d \x0b\x0ce"]


def features_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    groups = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(g.encode()) % 10000 for g in groups]


def draws_by_hand(docs, target):
    corpus, aim = Counter(), Counter()
    found = [(doc_id, *features_by_hand(text)) for doc_id, text in docs]
    for _, _, buckets in found:
        corpus.update(buckets)
    for text in target:
        aim.update(features_by_hand(text)[1])
    s, t = sum(corpus.values()), sum(aim.values())
    out = []
    for doc_id, words, buckets in found:
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    eligible = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: 5 * len(eligible) // 100], start=1):
        row[4] = rank
    return sorted(map(tuple, out))


def test_draws_equal_a_plain_computation(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{data_root}/odd/benchmark.parquet").collect()]
    got = resampling.resampled_documents(spark, f"{data_root}/odd").select("doc_id", "n_features", "weight", "score", "rank", "n_words").collect()
    assert sorted(map(tuple, got)) == draws_by_hand(docs, target)


def test_draws_from_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(100 + i, words) for i in range(40)] + [(100, words), (None, words)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, rank long, bucket string")
    got = resampling.resample(spark, docs, spark.createDataFrame([(None,), ("w1 w2",)], "text string")).collect()
    assert len(got) == len(rows) and sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert sorted((r.doc_id, r.n_features) for r in got if r.doc_id is not None and r.doc_id < 100) == [(i, len(features_by_hand(t)[1])) for i, t in enumerate(ODD_TEXTS)]
    assert resampling.resample(spark, docs.limit(0), docs.limit(0)).count() == 0


def test_features_of_a_long_text_taken_in_parts(monkeypatch):
    text = " ".join(ODD_TEXTS[3:]) * 20
    monkeypatch.setattr(resampling, "SLICE_BYTES", 50)
    parts = list(resampling.features(pa.array([text])))
    assert len(parts) > 20
    assert Counter(np.concatenate([found for _, found, _ in parts]).tolist()) == Counter(features_by_hand(text)[1])


def test_ranks_with_ties_negative_keys_and_a_common_digit(spark, monkeypatch):
    monkeypatch.setattr("stratum.llm.radix.BLOCK", 50)
    rng = np.random.default_rng(3)
    keys = [(int(a), int(b)) for a, b in zip(rng.choice([-(2**40), 7, 7, 7, 8, 2**20], 500), rng.integers(-3000, 3000, 500))]
    got = radix_ranks(spark, spark.createDataFrame(keys, "a long, b long"), ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(keys) and [r["rank"] for r in got] == list(range(1, 501))
    assert [r["rank"] for r in radix_ranks(spark, spark.createDataFrame([(5,)] * 3, "a long"), ["a"]).orderBy("rank").collect()] == [1, 2, 3]
    assert radix_ranks(spark, spark.createDataFrame([], "a long"), ["a"]).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(TOKENIZER)
    own.encode_special_tokens = True
    return own


def ids_by_hand(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def check_packs(packed, texts, tokenizer):
    """Every id of every text is in one piece, sequences have no gaps, and there are as few as the tokens allow."""
    by_doc, by_sequence = {}, {}
    for r in packed:
        assert len(r.ids) == 4 * r.length > 0
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == ids_by_hand(tokenizer, texts[doc_id]) and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist() and sum(places[-1]) <= packing.SEQUENCE
    total = sum(n for places in by_sequence.values() for _, n in places)
    assert sorted(by_sequence) == list(range(-(-total // packing.SEQUENCE)))


@pytest.mark.parametrize("long_from", [4 << 20, 2000])
def test_packs_hold_every_token_once(spark, data_root, tokenizer, monkeypatch, long_from):
    monkeypatch.setattr(packing, "SLICE_BYTES", long_from)
    monkeypatch.setattr("stratum.llm.text.slices.__defaults__", (long_from,))
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS, start=10**9)) + [(10**10, "many words " * 9000)], "doc_id long, text string")
    docs = docs.union(odd).withColumn("length", docs["doc_id"]).repartition(5, "doc_id")
    check_packs(packing.pack_documents(spark, docs, TOKENIZER, ["doc_id"]).collect(), dict(docs.select("doc_id", "text").collect()), tokenizer)


def test_no_documents_give_no_packs(spark):
    assert packing.pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, ["doc_id"]).count() == 0


@pytest.mark.parametrize("lengths", [{2049: 1000}, {1: 5}, {4096: 3, 1: 1}, {3000: 50, 7: 9000, 1: 4}, {n: 4097 - n for n in range(1, 4097)}])
def test_patterns_fill_all_sequences_but_the_last_places(lengths):
    histogram = np.zeros(4097, np.int64)
    histogram[list(lengths)] = list(lengths.values())
    plan = packing.shortest_pack_first(histogram)
    length = np.repeat(np.arange(4097), histogram)
    rank = np.concatenate([np.arange(n) for n in histogram])
    piece, start, size, sequence, offset = plan.places(length, rank)
    assert (np.bincount(piece, size) == length).all()
    order = np.lexsort((offset, sequence))
    ends = np.where(np.diff(sequence[order], prepend=-1) > 0, 0, np.roll((offset + size)[order], 1))
    assert (offset[order] == ends).all() and (offset + size <= 4096).all()
    assert plan.sequences == sequence.max() + 1 == -(-length.sum() // 4096)


def codes_by_hand(rows):
    kept = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    part = lambda v, p: v[p * width : (p + 1) * width]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, v in kept[:64]] for p in range(16)]
    assign = lambda: [[min((gap(part(v, p), e), k) for k, e in enumerate(books[p])) for p in range(16)] for _, v in kept]
    for _ in range(2):
        found = assign()
        for p in range(16):
            for k in range(len(books[p])):
                own = [part(v, p) for (_, v), codes in zip(kept, found) if codes[p][1] == k]
                if own:
                    books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    codes = {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, assign())}
    return codes, hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()


def test_vector_codes_equal_a_plain_computation(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    codes, digest = codes_by_hand([(r.vec_id, r.embedding) for r in rows])
    by_label = Counter()
    for r in rows:
        if r.vec_id in codes:
            by_label[r.label] += codes[r.vec_id][1]
    got = vector_codes.vector_codes(spark, f"{data_root}/odd").collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == codes and len(got) == len(codes)
    labels = {r.vec_id: r.label for r in rows}
    assert all(r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest for r in got)


def test_vectors_with_gaps_ties_and_huge_components(spark):
    bad = [None, [None] * 32, [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    good = [[0.5] * 32, [0.5] * 32, [1e30] * 32, [-1e30] * 32, [], [0.25] * 3]
    rows = [(i, v, i % 2 or None, b"x") for i, v in enumerate(bad + good)]
    coded, codebooks = vector_codes.compress_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code binary"))
    got = {r.vec_id: r for r in coded.collect()}
    assert sorted(got) == [4, 5, 6, 7, 8, 9] and codebooks.shape == (16, 6, 2)
    assert got[4].code == got[5].code == bytes(16) and all(r.error == 0 for r in got.values())
    empty, _ = vector_codes.compress_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert empty.count() == 0


def test_search_outward_finds_the_first_nearest_entry():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-9, 9, (2000, 3)), rng.integers(-9, 9, (40, 3))
    index, distance = vector_codes.nearest(points, entries)
    gaps = ((points[:, None] - entries) ** 2).sum(2)
    assert (index == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()
