"""Language, toxicity and likelihood of texts: held-out accuracy on made-up languages, and exact sums."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from stratum.llm.chains import Chains, pieces
from stratum.llm.language import identify_languages, learn_languages
from stratum.llm.toxicity import Model, Tokens, learn_toxicity, looked_up, score_toxicity

# Syllables of two made-up languages.
SYLLABLES = {"aa": "ka to mi ra su ne".split(), "bb": "sch über plö gwin thro wux".split()}


def text(lang: str, seed: int, words: int = 60) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


ODD = [(900, None), (901, ""), (902, "12 !?"), (None, "kato"), (903, "ka" * 30_000), (904, "é"), (904, "é")]


def test_languages_and_mixtures(spark):
    train = spark.createDataFrame([(text(k, i), k) for k in SYLLABLES for i in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    rows = [(i, text(k, 100 + i)) for i, k in enumerate(["aa", "bb"] * 10)] + [(50, text("aa", 7, 60) + " " + text("bb", 7, 30))]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs, learn_languages(train), ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in range(20)] == ["aa", "bb"] * 10
    assert got[50].lang_pred == "aa" and got[50].shares["bb"] == pytest.approx(1 / 3, abs=0.05)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned_knows_no_language(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(docs, model, ["doc_id"]).collect()} == {"und"}


def test_toxic_words_are_found_in_new_texts(spark):
    # Insults made up for the test, put into some of the texts.
    def spoiled(i: int) -> str:
        words, draw = text("aa", i).split(), random.Random(i)
        for _ in range(4):
            words[draw.randrange(60)] = draw.choice(["grobbel", "grobbelig", "vorkstank"])
        return " ".join(words)

    rows = [(i, spoiled(i) if i % 4 == 0 else text("aa", i)) for i in range(400)]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels), ["doc_id"]).collect()}
    assert [got[i].score >= 0.5 for i in range(200, 400)] == [i % 4 == 0 for i in range(200, 400)]
    found = {rows[i][1][s.start : s.end] for i in range(200, 400) for s in got[i].spans}
    assert found == {"grobbel", "grobbelig", "vorkstank"}
    assert got[900].score == got[901].score == 0


def test_scoring_toxicity_takes_little_memory():
    # A made-up insult among words that the model does not know, in as much text as is scored at a time.
    words = Tokens.of(pa.array(["grobbel"])).features
    model = Model(np.sort(words[0]), np.full(words.shape[1], 3.0), -5.0, np.array([0.9, 0.1]), np.array([[0.8, 0.1], [0.05, 0.05]]), np.array([0.0, 1.0, -1.0]))
    rows = pa.RecordBatch.from_pydict({"_text": ["é " + text("aa", i, 300) + " grobbel" for i in range(2000)]})
    tracemalloc.start()
    found, starts, ends, counts = looked_up(model, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    last = [rows.column(0)[i].as_py().encode() for i in (0, 1999)]
    assert peak < 100 << 20 and len(counts) == 2001 and counts[-1] == len(found) == 2000 * 302
    assert ends[counts[1] - 1] == len(last[0]) and ends[-1] - starts[-1] == len("grobbel")
    assert (found[counts[1:] - 1] < len(model.known)).all()


def test_few_toxic_labels_among_thousands_are_used(spark):
    # An insult made up for the test, in five of 4,000 labelled texts.
    rows = [(i, text("aa", i, 20) + f" before{'abcde'[i // 800]} grobbel" * (i % 800 == 267)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 800 == 267)) for i in range(4000)], "doc_id long, toxic int")
    assert learn_toxicity(docs, labels) is not None


def test_no_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([(904, 1)], "doc_id long, toxic int"))
    assert model is None and {r.score for r in score_toxicity(docs, model, ["doc_id"]).collect()} == {0.0}


def test_forward_recursion_sums_over_all_paths():
    start, moves = np.array([0.6, 0.4]), np.array([[0.7, 0.3], [0.2, 0.8]])
    emit, counts = np.random.default_rng(0).random((7, 2)), np.array([0, 4, 4, 7])
    chains = Chains(counts)
    states, scale = chains.forward(start, moves, emit[chains.order])
    logs = np.empty(7)
    logs[chains.order] = np.log(scale)
    for a, b in ((0, 4), (4, 7)):
        total = 0.0
        for path in np.ndindex(*[2] * (b - a)):
            p = start[path[0]] * emit[a, path[0]]
            for t in range(1, b - a):
                p *= moves[path[t - 1], path[t]] * emit[a + t, path[t]]
            total += p
        assert logs[a:b].sum() == pytest.approx(math.log(total))
    both = states * chains.backward(moves, emit[chains.order], scale)
    assert both.sum(1) == pytest.approx(np.ones(7))


def test_pieces_cut_long_texts_only():
    assert pieces(np.array([0, 5, 5, 7]), 2).tolist() == [0, 2, 4, 5, 7]
