"""Web pages, archives, benchmark leaks, source mixing and the pipeline."""

import base64
import hashlib

import pytest

import corpus_pipeline
from stratum.llm import warc
from stratum.llm.decontamination import find_contamination, tile
from stratum.llm.html_text import extract_main_text, shared_lines, text_lines
from stratum.llm.mixing import mix_sources
from stratum.session import scratch_path

PAGES = "page_id long, url string, html string"


def test_markup_decides_what_is_article():
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use
    cookies</div><article><header><h1>A &amp; B</h1></header><p>One<b> bold</b>
      word.<script>var t="</p>"</script><p>Two &lt;tags&gt;<aside>See also</aside><div class="comments"><p>First!</p></div></article>
      <footer>&copy; me</footer>"""
    assert [text for kind, text in text_lines(html) if kind == 1] == ["A & B", "One bold word.", "Two <tags>"]


def test_longest_common_lines():
    assert shared_lines([1, 2, 3, 4, 2], [2, 9, 4, 2, 1]) == {1, 3, 4}
    assert shared_lines([], [1]) == shared_lines([1], [2]) == set()


def test_pages_without_article_lose_shared_lines(spark):
    page = "<body><p>Our site</p><p>Story {0} is long.</p><p>Call us</p></body>"
    rows = [(i, f"http://h.example/a/{i}", page.format(i)) for i in range(30)]
    rows += [(40, None, None), (41, "", ""), (42, "http://x.example/1", "<p>Alone &am"), (43, "http://h.example/b", "<article>Our site</article>"), (43, "http://h.example/b", "<article>Our site</article>")]
    got = extract_main_text(spark, spark.createDataFrame([(*r, "x") for r in rows], PAGES + ", path string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == sorted([(i, f"Story {i} is long.") for i in range(30)] + [(40, ""), (41, ""), (42, "Alone &am"), (43, "Our site"), (43, "Our site")])
    assert extract_main_text(spark, spark.createDataFrame([], PAGES)).count() == 0


def test_archives_return_what_was_written(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    rows = [(3, "http://a/ü b", "é" * 2600), (1, None, "é" * 2600), (2, "u", None), (5, "u", ""), (5, "u", ""), (None, "u", "x"), (7, "v", "x"), (8, "w", "WARC/1.1\r\n\r\n")]
    archives = warc.write_archives(spark, spark.createDataFrame(rows, PAGES), scratch_path(spark, "test-archives"))
    chunks = warc.read_archives(archives).collect()
    payloads = {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        payloads[c.record_id] = payloads.get(c.record_id, b"") + (c.data or b"")
        assert c.data is None or len(c.data) <= 1000
    records = {c.record_id: c for c in chunks}
    got = sorted(((c.page_id, c.record_type, c.refers_to, c.payload_bytes) for c in records.values()), key=str)
    want = [(1, "response", None, 5200), (3, "revisit", 1, 5200), (2, "response", None, 0), (5, "revisit", 2, 0), (5, "revisit", 2, 0), (7, "response", None, 1), (None, "revisit", 7, 1), (8, "response", None, 12)]
    assert got == sorted(want, key=str)
    for key, c in records.items():
        if c.record_type == "response":
            assert base64.b32encode(hashlib.sha1(payloads[key]).digest()).decode() == c.payload_digest
    empty = warc.write_archives(spark, spark.createDataFrame([], PAGES), scratch_path(spark, "test-archives"))
    assert warc.read_archives(empty).count() == 0


def test_tiles_do_not_overlap():
    import numpy as np

    doc, item = list("abcdefgh--abcdefghijkl"), list("abcdefghijkl")
    pairs = [(i, j) for i in range(len(doc) - 4) for j in range(len(item) - 4) if doc[i : i + 5] == item[j : j + 5]]
    assert tile(np.array(pairs)) == [(10, 0, 12)]


def test_reordered_benchmark_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wise owls watch from a tall tree"
    words = item.split()
    moved = " ".join(["intro"] + words[9:] + ["and"] + words[:9])
    docs = [(1, f"Before. {item.upper()}!! After."), (2, moved), (3, " ".join(words[:7])), (4, None), (5, ""), (None, item), (6, item), (6, item)]
    benchmark = spark.createDataFrame([(10, item), (11, "one two"), (12, None), (None, item)], "item_id long, text string")
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.tiles) for r in got) == [("1", 10, 1), ("2", 10, 2), ("6", 10, 1), ("6", 10, 1), ("None", 10, 1)]


def targets_by_hand(sizes: dict) -> dict:
    """Share out by weight, cap, and share out the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return target | share
        for s in full:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", "B", None, "ü"][min(i % 7, 4)], "x") for i in range(700)] + [(None, None, "a", "x"), (3, "w", "", "x"), (3, "w", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = [r.asDict(True) for r in mix_sources(docs).collect()]
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        source = r["document"]["source"]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets_by_hand(sizes)
    for r in got:
        assert r["target"] == pytest.approx(want[r["document"]["source"]]) and r["source_size"] == sizes[r["document"]["source"]]
    assert all(abs(taken[s] - t) <= 0.5 for s, t in want.items())
    assert sorted(map(str, got)) == sorted(map(str, (r.asDict(True) for r in mix_sources(docs.repartition(3)).collect())))
    assert mix_sources(docs.limit(0)).count() == 0


def test_heavier_documents_come_first(spark):
    docs = spark.createDataFrame([(i, "w w", "abc"[i % 3]) for i in range(6000)], "doc_id long, text string, source string")
    quality = spark.createDataFrame([(i, 4.0 if i % 2 else 0.25) for i in range(6000)], "doc_id long, weight double")
    left_out = [r.document.doc_id for r in mix_sources(docs, quality).collect() if r.taken == 0]
    assert sum(i % 2 for i in left_out) < 0.1 * len(left_out)


@pytest.mark.parametrize("keep", [True, False], ids=["odd", "empty"])
def test_every_stage_takes_odd_documents(spark, data_root, keep):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(150 if keep else 0).selectExpr("*", "'x' AS document", "1 AS taken", "'k' AS row_key", "2 AS `a b`")
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, f"test-{name}")
        stage(spark, docs, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns[: len(docs.columns)] == docs.columns
        assert (0 < kept.count()) == keep
        docs = kept
