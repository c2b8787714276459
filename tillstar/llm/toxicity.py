"""Toxicity scores of a factorization machine over hashed terms.

Beside a weight for each term, the model learns a short vector for each; the
product of two vectors is the weight of both terms together. It can thus tell
an insult aimed at someone from the same word in passing, which a sum of
weights cannot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.words import hashed_words

#: Labelled documents that the model learns from.
TRAINING_ROWS = 10_000
#: A term is weighed if so many texts have it and if, by itself or beside terms
#: that are weighed already, it explains the labels with such a chi-squared
#: statistic. Any number of terms may.
LEAST_TEXTS = 3
LEAST_CHI_SQUARED = 16.0
#: Beside whole words, so many first bytes of each are terms, since an insult
#: may take many endings.
BEGINNINGS = (4, 5, 6)
FACTORS = 8
TURNS = 400


def _terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and the rows they are in."""
    terms, rows, first = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], 0
    for words in hashed_words(text, marks_split=True, beginnings=BEGINNINGS):
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            terms.append(np.unique(words.hashes[a:b]))
            rows.append(np.full(len(terms[-1]), first, np.int32))
            first += 1
    return np.concatenate(terms), np.concatenate(rows)


def _summed(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, groups) for column in values.T], axis=1)


class _FactorizationMachine:
    """Texts are given as pairs of a row and a term in it, each pair once."""

    def __init__(self, n_terms: int):
        start = np.random.default_rng(1).normal(0, 0.05, (n_terms, FACTORS))
        self.parts = [np.zeros(1), np.zeros(n_terms), start]

    def score(self, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The score of each of ``n`` texts, and the sum of its terms' factors."""
        offset, weights, factors = self.parts
        own = factors[terms]
        total = _summed(own, rows, n)
        pairs = 0.5 * ((total**2).sum(axis=1) - np.bincount(rows, (own**2).sum(axis=1), n))
        return 1 / (1 + np.exp(-np.clip(offset + np.bincount(rows, weights[terms], n) + pairs, -30, 30))), total

    def fit(self, rows: np.ndarray, terms: np.ndarray, y: np.ndarray, rate: float = 0.05, penalty: float = 1e-5) -> None:
        """Minimise the logistic loss by Adam over all rows."""
        mean, square = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for turn in range(1, TURNS + 1):
            score, total = self.score(rows, terms, len(y))
            error, (_, weights, factors) = (score - y) / len(y), self.parts
            of_weights = np.bincount(terms, error[rows], len(weights))
            of_factors = _summed((error[:, None] * total)[rows], terms, len(weights)) - factors * of_weights[:, None]
            slopes = [error.sum(keepdims=True), of_weights + penalty * weights, of_factors + penalty * factors]
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                self.parts[i] = self.parts[i] - rate * (mean[i] / (1 - 0.9**turn)) / (np.sqrt(square[i] / (1 - 0.999**turn)) + 1e-8)


def _learned(hashes: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> tuple[_FactorizationMachine | None, np.ndarray]:
    """A model and the sorted terms that it weighs; no model without such terms.

    First come the terms that tell the labels apart by themselves. Then each
    model shows what it leaves unexplained, and terms that explain some of it,
    alone or by their pairing with the terms so far, join until none is left.
    A name that is harmless by itself can so be weighed beside an insult.
    """
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    terms, n = terms.astype(np.int32), len(toxic)
    frequent = np.bincount(terms, minlength=len(vocabulary)) >= LEAST_TEXTS
    weighed, model = np.zeros(len(vocabulary), bool), None
    error, beside = toxic - toxic.mean(), np.ones((n, 1))
    while True:
        joining = np.zeros(len(vocabulary), bool)
        for partner in beside.T:
            explained = np.bincount(terms, (error * partner)[rows], len(vocabulary))
            by_chance = np.bincount(terms, (partner**2)[rows], len(vocabulary)) * toxic.var()
            joining |= explained**2 > LEAST_CHI_SQUARED * by_chance
        joining &= frequent & ~weighed
        if not joining.any():
            return model, vocabulary[weighed]
        weighed |= joining
        known = weighed[terms]
        columns = (np.cumsum(weighed) - 1)[terms[known]]
        model = _FactorizationMachine(int(weighed.sum()))
        model.fit(rows[known], columns, toxic)
        score, factors = model.score(rows[known], columns, n)
        error, beside = toxic - score, np.column_stack([np.ones(n), factors])


def _scorer(model: _FactorizationMachine, vocabulary: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    def score(text: pa.Array) -> pa.Array:
        scores = []
        for words in hashed_words(text, marks_split=True, beginnings=BEGINNINGS):
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[at] == words.hashes)
            rows = np.searchsorted(words.bounds, known, side="right") - 1
            rows, terms = np.divmod(np.unique(rows * len(vocabulary) + at[known]), len(vocabulary))
            scores.append(model.score(rows, terms, len(words.bounds) - 1)[0])
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score


def train(labelled: DataFrame) -> Column:
    """Learn from ``labelled`` (text, toxic) and return a column that scores
    column ``text`` from 0 to 1.

    The driver gathers at most ``TRAINING_ROWS`` rows, picked by a hash of
    their text. Rows without a label teach nothing. Null and empty texts score
    like texts without any telling term; so does every text where no term tells
    the labels apart.
    """
    usable = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = usable.orderBy(F.xxhash64("text"), "toxic").limit(TRAINING_ROWS).toArrow()
    toxic = np.array(rows["toxic"].to_pylist(), float)
    model, vocabulary = _learned(*_terms(rows["text"]), toxic) if rows.num_rows else (None, None)
    if model is None:
        return F.lit(float(toxic.mean()) if len(toxic) else 0.0)
    return F.arrow_udf(_scorer(model, vocabulary), T.DoubleType())("text")
