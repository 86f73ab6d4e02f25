"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: word forms that turn up in many contexts, and
far more often in toxic documents than in clean ones, are toxic where a toxic document has them.  The chain learns
from these tokens how toxic words look and how they follow each other.  Forward-backward then gives each word's
probability of being toxic.  The expected number of toxic words, against the length of the text, gives the score of
a document, and words with a probability of one half or more are its offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.chains import Chains, pieces
from stratum.llm.folds import in_fold
from stratum.llm.text import Substrings, extended, lower_ascii, mix, slices, utf8, word_bounds
from stratum.sources.tables import read_table

# Labelled documents that a model is fitted on at most, in the order of a digest of their ids.
MOST_LABELLED = 5000
# A word's features: its first bytes, and all of it.
PREFIXES = (4, 5, 6)
# How many times as frequent in toxic as in clean documents a toxic word form is at least.
RATIO = 8.0
# Gradient steps of the fit, and words that a training text is cut into pieces of.
ROUNDS, PIECE = 30, 256
# Words of the training texts that are scored at a time.
SCORED = 1 << 18
# Bytes of text whose words are looked up at a time; the chains then run over more texts side by side.
LOOKED_UP = 1 << 19


@dataclass
class Tokens:
    """The words of a slice of texts: runs of letters, in lower case, by their features."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    features: np.ndarray  # one row per word

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        data, offsets = utf8(column)
        low = lower_ascii(data)
        low = np.where((low >= 97) & (low <= 122) | (low >= 128), low, np.uint8(32))
        starts, ends, counts = word_bounds(low, offsets)
        part = Substrings(low)
        cuts = [np.minimum(starts + n, ends) for n in PREFIXES]
        features = [part(starts, cut) ^ np.uint64(n) for n, cut in zip(PREFIXES, cuts)] + [part(starts, ends)]
        return cls(starts, ends, counts, np.stack(features, 1) if len(starts) else np.zeros((0, len(features)), np.uint64))


@dataclass
class Model:
    """``known``: sorted features with their ``weights`` for the toxic state; scores of the clean state are 0."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    start: np.ndarray
    moves: np.ndarray
    # Log-odds of a toxic document: a constant, and factors of the toxic words and of all words, as logarithms.
    document: np.ndarray

    def chances(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each word to be toxic, from the features found and the texts' bounds."""
        chains = Chains(counts)
        emit = self.emit(found[chains.order])
        states, scale = chains.forward(self.start, self.moves, emit)
        states *= chains.backward(self.moves, emit, scale)
        chance = np.empty(len(emit))
        chance[chains.order] = states[:, 1] / states.sum(1)
        return chance

    def score(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_evidence(chance, counts) @ self.document, -50, 50)))

    def find(self, features: np.ndarray) -> np.ndarray:
        """Position of each feature in ``known``; the position after the last for others."""
        at = np.searchsorted(self.known, features)
        return np.where(self.known[np.minimum(at, len(self.known) - 1)] == features, at, len(self.known)) if len(self.known) else at

    def emit(self, found: np.ndarray) -> np.ndarray:
        odds = self.bias + np.append(self.weights, 0.0)[found].sum(1)
        return np.stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))], 1)


def _evidence(chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What a document's score depends on; words that are hardly toxic don't add up."""
    toxic = np.concatenate(([0.0], np.cumsum(np.where(chance >= 0.1, chance, 0.0))))[counts]
    return np.stack([np.ones(len(counts) - 1), np.log(np.diff(toxic) + 0.1), np.log(np.diff(counts) + 10.0)], 1)


@dataclass
class Words:
    """The words of many texts, each as the number of its form; ``forms`` has a row of features for each form."""

    forms: np.ndarray
    word: np.ndarray
    lengths: np.ndarray  # words of each text

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Words:
        forms, word, lengths, known = [np.zeros((0, len(PREFIXES) + 1), np.uint64)], [np.zeros(0, np.int32)], [], 0
        for batch in slices(iter(pa.table([column], ["text"]).to_batches()), "text"):
            tokens = Tokens.of(batch.column("text"))
            _, first, where = np.unique(tokens.features[:, -1], return_index=True, return_inverse=True)
            forms.append(tokens.features[first])
            word.append((where + known).astype(np.int32))
            lengths.append(np.diff(tokens.counts))
            known += len(first)
        found = np.concatenate(forms)
        _, first, where = np.unique(found[:, -1], return_index=True, return_inverse=True)
        return cls(found[first], where.astype(np.int32)[np.concatenate(word)], np.concatenate(lengths))


def toxic_features(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Features that are much more frequent in toxic documents, beyond chance, given words in order and their labels.

    What counts is the number of words that a feature follows, not of documents, because all words of a copied
    document come along with every copy.
    """
    before = np.append(np.zeros(1, np.uint64), words.forms[words.word[:-1], -1])[: len(words.word)]
    share = np.clip(toxic.mean(), 1e-9, 0.99)
    found = []
    for feature in words.forms.T:
        seen = np.isin(feature, feature[words.word[toxic]])[words.word]
        column = feature[words.word[seen]]
        pairs = mix(column ^ mix(before[seen])) ^ toxic[seen]
        once = np.unique(pairs, return_index=True)[1]
        names, where = np.unique(column[once], return_inverse=True)
        all_, bad = np.bincount(where), np.bincount(where, toxic[seen][once])
        part = np.clip(bad / all_, 1e-9, 1 - 1e-9)
        surprise = all_ * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
        often = bad * (1 - share) >= RATIO * share * (all_ - bad)
        found.append(names[often & (bad >= 5) & (surprise > np.log(100.0 * len(names)))])
    return np.unique(np.concatenate(found))


def fit(words: Words, toxic: np.ndarray) -> Model:
    """Fit the chain on all toxic and as many clean texts, then the documents' odds on all texts."""
    lengths = words.lengths
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    labels = toxic[row] & np.isin(words.forms, toxic_features(words, toxic[row])).any(1)[words.word]
    model = Model(np.unique(words.forms[words.word[labels]]), np.zeros(0), -5.0, np.zeros(0), np.zeros(0), np.zeros(3))
    model.weights = np.zeros(len(model.known))
    found = model.find(words.forms).astype(np.int32)

    used = toxic | (np.cumsum(~toxic) <= toxic.sum())
    chains = Chains(pieces(np.concatenate(([0], np.cumsum(lengths[used]))), PIECE))
    own, signs = found[words.word[used[row]][chains.order]], labels[used[row]][chains.order]
    del row, labels
    # How states follow each other is counted from the labels; the weights of the words take the gradient.
    both = [signs[a : a + n] * 2 + signs[b : b + n] for a, b, n in zip(chains.bounds, chains.bounds[1:], chains.active[1:])]
    follows = np.bincount(np.concatenate([np.zeros(0, int), *both]), minlength=4).reshape(2, 2) + 0.5
    model.moves, model.start = follows / follows.sum(1, keepdims=True), follows.sum(1) / follows.sum()
    known = (own < len(model.known)).any(1)
    squares = np.full(len(model.weights) + 2, 1e-3)
    for _ in range(ROUNDS):
        emit = model.emit(own)
        states, scale = chains.forward(model.start, model.moves, emit)
        states *= chains.backward(model.moves, emit, scale)
        error = signs - states[:, 1] / states.sum(1)
        slope = np.bincount(own[known].ravel(), np.repeat(error[known], own.shape[1]), len(model.weights) + 1)
        slope = np.append(slope - 0.02 * np.append(model.weights, 0), error.sum())
        squares += slope**2
        step = slope / np.sqrt(squares)
        model.weights += step[:-2]
        model.bias += step[-1]

    # Texts are scored some at a time, as they are when documents are.
    counts, evidence, first = np.concatenate(([0], np.cumsum(lengths))), [], 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(counts, counts[first] + SCORED, "right")) - 1)
        bounds = counts[first : last + 1] - counts[first]
        evidence.append(_evidence(model.chances(found[words.word[counts[first] : counts[last]]], bounds), bounds))
        first = last
    evidence = np.concatenate(evidence)
    for _ in range(25):  # Newton's method, with a weak pull to 0
        chance = 1 / (1 + np.exp(-np.clip(evidence @ model.document, -50, 50)))
        pull = np.diag([0.01, 0.01, 0.01])
        curve = evidence.T @ (evidence * (chance * (1 - chance))[:, None]) + pull
        model.document = model.document + np.linalg.solve(curve, evidence.T @ (toxic - chance) - pull @ model.document)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit on the first ``MOST_LABELLED`` labelled documents; None if there are no toxic or no clean ones.

    A document with several labels is toxic if one says so; rows without id or label are ignored.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED).withColumnRenamed("doc_id", "labelled_id")
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("labelled_id")).where("text is not null").select("text", "toxic")
    found = rows.toArrow()
    toxic = found.column("toxic").to_numpy() == 1
    if not toxic.any() or toxic.all():
        return None
    words = Words.of(found.column("text"))
    del found
    return fit(words, toxic)


def looked_up(model: Model, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The known features of all words in ``_text``, their starts and ends in its bytes, and the number of words before each row's end."""
    parts, size, words = [], 0, 0
    for part in slices(iter([batch.select(["_text"])]), "_text", LOOKED_UP):
        tokens = Tokens.of(part.column("_text"))
        parts.append((model.find(tokens.features).astype(np.int32), tokens.starts + size, tokens.ends + size, tokens.counts[1:] + words))
        size, words = size + int(utf8(part.column("_text"))[1][-1]), words + len(tokens.starts)
    found, starts, ends, counts = (np.concatenate(column) for column in zip(*parts))
    return found, starts, ends, np.append(0, counts)


def score_toxicity(docs: DataFrame, model: Model | None, carry: list[str]) -> DataFrame:
    """The columns in ``carry``, with ``score`` and ``spans`` (start and end of toxic words, in characters).

    Texts without a word, NULL texts, and all texts if there is no model score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            score, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            found, starts, ends, counts = looked_up(model, batch) if model else (None, [], None, None)
            if len(starts):
                chance = model.chances(found, counts)
                score = np.where(np.diff(counts) > 0, model.score(chance, counts), 0.0)
                bad = np.flatnonzero(chance >= 0.5)
                rows = np.searchsorted(counts, bad, "right") - 1
                data, offsets = utf8(batch.column("_text"))
                for row in np.unique(rows):
                    words, first = bad[slice(*np.searchsorted(rows, [row, row + 1]))], offsets[row]
                    characters = np.concatenate(([0], np.cumsum((data[first : offsets[row + 1]] & 0xC0) != 0x80)))
                    spans[row] = [{"start": int(characters[a - first]), "end": int(characters[b - first])} for a, b in zip(starts[words], ends[words])]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(score), pa.array(spans, kind)], [*carry, "score", "spans"])

    kept = docs.select(*carry, F.col("text").alias("_text"))
    return kept.mapInArrow(predict, extended(kept, carry, "score double, spans array<struct<start:long,end:long>>"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every stored document is and where, learned from labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 0))
    model = learn_toxicity(docs, read_table(spark, folder, "labels").where(~in_fold("doc_id", 0)))
    scored = score_toxicity(docs, model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
