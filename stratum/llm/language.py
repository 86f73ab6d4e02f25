"""Language identification for texts that may mix languages.

Each language is a distribution of letter groups, counted over all labelled training texts.  A document is taken as
words drawn from several languages: expectation-maximisation estimates how much each language contributes, and
the set of languages is the one with the best likelihood less a penalty for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.folds import in_fold
from stratum.llm.text import extended, lower_ascii, slices, utf8, word_bounds
from stratum.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 1 << 16
STEPS = 12
# What a further language must add to the log-likelihood, as a multiple of the logarithm of the number of words.
PENALTY = 3.0


def letter_groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A feature for every byte, made of it and the three before it in its word, and the bounds of the words.

    Letters are A-Z and every byte of other characters than ASCII; all else separates words.
    """
    low = lower_ascii(data)
    low = np.where((low >= 97) & (low <= 122) | (low >= 128), low, np.uint8(32))
    starts, ends, counts = word_bounds(low, offsets)
    wide = low.astype(np.uint32)
    group = wide.copy()
    for back in (1, 2, 3):
        part = np.full(len(wide), 32, np.uint32)
        part[back:] = wide[:-back] if len(wide) > back else part[back:]
        for k in range(back):  # nothing from before the word
            part[starts[starts + k < ends] + k] = 32
        group |= part << np.uint32(8 * back)
    return (group * np.uint32(2654435761)) >> np.uint32(16), starts, ends, counts


def count_features(docs: DataFrame) -> DataFrame:
    """How often each feature occurs in each language, from (``text``, ``lang``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            features, starts, ends, counts = letter_groups(data, offsets)
            letters = np.zeros(len(data) + 1, np.int64)
            np.add.at(letters, starts, 1)
            np.add.at(letters, ends, -1)
            inside = np.cumsum(letters[:-1]) > 0
            langs = np.array(batch.column("lang").to_pylist(), object)
            row = np.repeat(np.arange(len(langs)), np.diff(offsets))
            for lang in set(langs):
                own = inside & (langs == lang)[row]
                totals[lang] = totals.get(lang, 0) + np.bincount(features[own], minlength=FEATURES)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "feature": found.astype(np.int32), "n": total[found]})

    return docs.select("text", "lang").mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The labels found in ``docs`` and the log-probability of each feature in each (at most FEATURES per label)."""
    counts = count_features(docs.where("text is not null and lang is not null")).toArrow()
    langs, rows = np.unique(np.array(counts.column("lang").to_pylist(), str), return_inverse=True)
    table = np.full((len(langs), FEATURES), 0.1)
    np.add.at(table, (rows, counts.column("feature").to_numpy()), counts.column("n").to_numpy())
    return [str(x) for x in langs], np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def mixtures(odds: np.ndarray, counts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages in each text (none is empty), and the log-likelihood.

    ``odds`` has the likelihood of each word (column) in each language (row); ``allowed`` and the shares have a row
    for each language too.
    """
    words = np.diff(counts)
    shares = allowed / allowed.sum(0)
    for _ in range(STEPS):
        total = sum(own * np.repeat(share, words) for own, share in zip(odds, shares))
        shares = shares * np.array([np.add.reduceat(own / total, counts[:-1]) for own in odds]) / words
    total = sum(own * np.repeat(share, words) for own, share in zip(odds, shares))
    return shares, np.add.reduceat(np.log(total), counts[:-1])


def select_languages(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Shares of the languages (rows) in each text, of the set with the best penalised likelihood."""
    kinds, words = len(odds), np.diff(counts)
    price = PENALTY * np.log(words + 1)
    single = np.array([np.add.reduceat(np.log(own), counts[:-1]) for own in odds])
    best, value = np.eye(kinds)[:, single.argmax(0)], single.max(0)
    if kinds == 1:
        return best
    full, likelihood = mixtures(odds, counts, np.ones((kinds, len(words))))
    rank = np.argsort(np.argsort(-full, axis=0), axis=0)
    rest = np.flatnonzero(likelihood - price > value)  # elsewhere not even all languages together do better
    if len(rest):
        odds = odds[:, np.repeat(np.isin(np.arange(len(words)), rest), words)]
        counts = np.concatenate(([0], np.cumsum(words[rest])))
        for size in range(2, kinds + 1):
            shares, likelihood = mixtures(odds, counts, (rank[:, rest] < size).astype(float))
            gain = likelihood - (size - 1) * price[rest]
            better = gain > value[rest]
            best[:, rest[better]], value[rest[better]] = shares[:, better], gain[better]
    return best


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], carry: list[str]) -> DataFrame:
    """The columns in ``carry``, with ``lang_pred``, ``score`` (its share of the words) and ``shares`` of all found.

    NULL texts, texts without a letter, and all texts if nothing was learned are ``und`` with score 0.
    """
    langs, table = model

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            data, offsets = utf8(batch.column("_text"))
            features, starts, ends, counts = letter_groups(data, offsets)
            known = np.flatnonzero((np.diff(counts) > 0) & batch.column("_letter").to_numpy(zero_copy_only=False)) if langs else np.zeros(0, int)
            shares = np.zeros((batch.num_rows, max(len(langs), 1)))
            if len(known):
                words = np.empty((len(langs), len(starts)))
                for k, odds in enumerate(table):
                    total = np.concatenate(([0.0], np.cumsum(odds[features], dtype=np.float64)))
                    words[k] = total[ends] - total[starts]
                words = np.exp(np.maximum(words - words.max(0), -30))
                own = np.isin(np.repeat(np.arange(batch.num_rows), np.diff(counts)), known)
                shares[known] = select_languages(words[:, own], np.concatenate(([0], np.cumsum(np.diff(counts)[known])))).T
            names, top = np.array([*langs, UNKNOWN], object), np.where(shares.any(1), shares.argmax(1), len(langs))
            found = [{langs[k]: float(row[k]) for k in np.flatnonzero(row)} for row in shares]
            added = [pa.array(names[top], pa.string()), pa.array(np.clip(shares.max(1), 0, 1)), pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *added], [*carry, "lang_pred", "score", "shares"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letter")
    kept = docs.select(*carry, F.col("text").alias("_text"), letter)
    return kept.mapInArrow(predict, extended(kept, carry, "lang_pred string, score double, shares map<string,double>"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from four fifths of those with a known language."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 0))
    return identify_languages(docs, learn_languages(docs.where("not held_out")), ["doc_id", "held_out"])
