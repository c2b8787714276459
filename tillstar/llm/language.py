"""Language identification in two steps: the language family first, then
one-versus-one linear support vector machines among its languages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.words import text_bytes

#: Families of common languages. A language that isn't listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

UNKNOWN = "und"
#: Documents that the models learn from, for each language.
TRAINING_ROWS = 1_000
FEATURE_BITS = 12
SLICE_BYTES = 1 << 20

_GUESS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def _features(text: pa.Array) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of whole texts, rows scaled to length 1."""
    data, bounds = text_bytes(text)
    first, n, width = 0, len(bounds) - 1, 1 << FEATURE_BITS
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, first + 2000)
        part = data[bounds[first] : bounds[last]].astype(np.uint32)
        part[(part > 64) & (part < 91)] += 32
        lengths = np.maximum(np.diff(bounds[first : last + 1]) - 2, 0)
        at = np.arange(lengths.sum()) + np.repeat(bounds[first:last] - bounds[first] - np.cumsum(lengths) + lengths, lengths)
        grams = part[at] << np.uint32(16) | part[at + 1] << np.uint32(8) | part[at + 2]
        cells = (grams * np.uint32(2_654_435_761) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)
        rows = np.repeat(np.arange(last - first) * width, lengths)
        counts = np.sqrt(np.bincount(rows + cells, minlength=(last - first) * width).reshape(-1, width).astype(np.float32))
        yield counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
        first = last


def _separate(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, turns: int = 200) -> np.ndarray:
    """Weights (the last one is the offset) of a linear SVM with squared hinge
    loss, by accelerated gradient descent. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for turn in range(turns):
        slack = np.maximum(1 - sign * (x @ ahead), 0)
        gradient = penalty * ahead - 2 * ((share * sign * slack) @ x)
        step = ahead - gradient / (4 + penalty)
        weights, ahead = step, step + turn / (turn + 3) * (step - weights)
    return weights


class _OneVersusOne:
    """A separator for each pair of classes; most votes win."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        place = np.searchsorted(self.classes, labels)
        self.weights = [
            _separate(x[(place == a) | (place == b)], place[(place == a) | (place == b)] == a) for a, b in self.pairs
        ]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best class, and its chance against the closest rival."""
        votes, worst = np.zeros((len(x), len(self.classes))), np.ones((len(x), len(self.classes)))
        for (a, b), weights in zip(self.pairs, self.weights, strict=True):
            chance = 1 / (1 + np.exp(-4 * np.clip(x @ weights[:-1] + weights[-1], -9, 9)))
            votes[:, a] += (chance > 0.5) + 1e-3 * chance
            votes[:, b] += (chance <= 0.5) + 1e-3 * (1 - chance)
            worst[:, a], worst[:, b] = np.minimum(worst[:, a], chance), np.minimum(worst[:, b], 1 - chance)
        best = votes.argmax(axis=1)
        return best, worst[np.arange(len(x)), best]


def _guesser(families: _OneVersusOne, languages: dict[str, _OneVersusOne]) -> Callable[[pa.Array], pa.Array]:
    def guess(text: pa.Array) -> pa.Array:
        names, scores = [], []
        for x in _features(text):
            family, sure = families.predict(x)
            name = np.empty(len(x), object)
            for i, known in enumerate(families.classes):
                rows = np.flatnonzero(family == i)
                if len(rows):
                    best, own = languages[known].predict(x[rows])
                    name[rows] = np.array(languages[known].classes, object)[best]
                    sure[rows] *= own
            names += name.tolist()
            scores += sure.tolist()
        for i, value in enumerate(text.to_pylist()):
            if not value or not any(map(str.isalpha, value)):
                names[i], scores[i] = UNKNOWN, 0.0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return guess


def train(labelled: DataFrame) -> Column:
    """Learn from ``labelled`` (text, lang) and return a column that guesses
    the language of column ``text``, a struct of ``lang_pred`` and ``score``.

    The driver gathers at most ``TRAINING_ROWS`` different texts of each
    language, those with the least hashes. Texts that are null or have no letters are
    ``und`` with score 0, as is everything where there is nothing to learn from.
    """
    usable = labelled.where("lang is not null and text rlike '[\\\\p{L}]'").select("lang", "text", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    ranked = usable.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order))
    # Texts stay where they are until it is known which few are needed.
    last = ranked.where(F.col("place") <= TRAINING_ROWS).groupBy("lang").agg(F.max("hash").alias("last"))
    few = usable.join(F.broadcast(last), "lang").where("hash <= last")
    rows = few.groupBy("lang", "hash").agg(F.min("text").alias("text")).orderBy("lang", "hash").toArrow()
    if not rows.num_rows:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    x, lang = np.vstack(list(_features(rows["text"]))), np.array(rows["lang"].to_pylist())
    family = np.array([_FAMILY_OF.get(name, name) for name in lang])
    languages = {name: _OneVersusOne(x[family == name], lang[family == name]) for name in set(family.tolist())}
    return F.arrow_udf(_guesser(_OneVersusOne(x, family), languages), _GUESS)("text")
