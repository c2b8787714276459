"""Find test items inside training documents.

The items form an inverted index with BM25 impacts. Every passage of every
document is a query: block-max bounds rule out blocks of items that cannot
reach the threshold, the rest are scored in full, and each hit is verified by
how much of the item's question and of its answer the document contains.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.words import Words, hashed_words, shingles

K1, B = 1.2, 0.75
#: Words of a passage, and words from one passage to the next.
PASSAGE, STEP = 64, 32
#: A passage is a hit at this share of the score that the item has with itself,
#: or with as much of itself as fits in a passage.
HIT_SHARE = 0.4
SHINGLE_WORDS = 5
#: Shares of the question's and of the answer's shingles that prove a leak.
OVERLAP = 0.75
#: Shingles of an answer at least, taken from the words before it.
LEAST_ANSWER = 8
ITEMS_PER_BLOCK = 32
#: Items of one index. More items are searched in several passes, which bounds
#: what each task holds.
ITEMS_PER_INDEX = 5_000

_HITS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("question_overlap", T.DoubleType()),
            T.StructField("answer_overlap", T.DoubleType()),
        ]
    )
)


@dataclass
class _Block:
    """Impacts of a few items, by term; row 0 is for words of no item."""

    items: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray


@dataclass
class _Index:
    ids: list
    questions: list
    answers: list
    vocabulary: np.ndarray
    bounds: np.ndarray
    blocks: list


def _parts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of an item's question and of its answer, its last sentence."""
    text = text.strip()
    cut = max(text.rfind(mark, 0, len(text) - 1) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n", "\n"))
    words = next(iter(hashed_words(pa.array([text]))))
    asked = len(next(iter(hashed_words(pa.array([text[: cut + 1]])))).hashes)
    values, _ = shingles(words, SHINGLE_WORDS)
    if len(words.hashes) < SHINGLE_WORDS:
        return values[:0], values[:0]
    # An answer of a word or two would stand or fall with the mark after it.
    split = max(0, min(asked - SHINGLE_WORDS + 1, len(values) - LEAST_ANSWER))
    return values[:split], values[split:]


def _build(rows: list) -> _Index:
    texts = [row.text or "" for row in rows]
    parts = [_parts(text) for text in texts]
    terms = [np.unique(w.hashes[a:b], return_counts=True) for w in hashed_words(pa.array(texts, pa.string())) for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]
    lengths = np.array([counts.sum() for _, counts in terms], dtype=float)
    vocabulary, found_in = np.unique(np.concatenate([t for t, _ in terms]), return_counts=True)
    rarity = np.log1p((len(rows) - found_in + 0.5) / (found_in + 0.5))
    norm = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
    at = [np.searchsorted(vocabulary, t) for t, _ in terms]
    scores = [rarity[a] * n * (K1 + 1) / (n + k) for a, (_, n), k in zip(at, terms, norm, strict=True)]
    # Scaled so that a hit scores at least 1, whatever the item.
    scores = [s / max(HIT_SHARE * s.sum() * min(1, PASSAGE / max(n, 1)), 1e-9) for s, n in zip(scores, lengths, strict=True)]
    bounds, blocks = np.zeros(len(vocabulary) + 1, np.float32), []
    searched = [i for i, (q, a) in enumerate(parts) if len(q) or len(a)]
    for first in range(0, len(searched), ITEMS_PER_BLOCK):
        items = np.array(searched[first : first + ITEMS_PER_BLOCK])
        own = np.unique(np.concatenate([at[i] for i in items]))
        places = np.zeros(len(vocabulary) + 1, np.int32)
        places[own + 1] = np.arange(1, len(own) + 1)
        impacts = np.zeros((len(own) + 1, len(items)), np.float32)
        for column, i in enumerate(items):
            impacts[places[at[i] + 1], column] = scores[i]
        np.maximum.at(bounds, own + 1, impacts[1:].max(axis=1))
        blocks.append(_Block(items, places, impacts))
    return _Index([r.item_id for r in rows], [q for q, _ in parts], [a for _, a in parts], vocabulary, bounds, blocks)


def _candidates(words: Words, index: _Index) -> set[tuple[int, int]]:
    """(document, item) pairs with a passage that scores at least 1."""
    terms = np.searchsorted(index.vocabulary, words.hashes)
    known = index.vocabulary[np.minimum(terms, len(index.vocabulary) - 1)] == words.hashes
    terms = np.where(known, terms + 1, 0)
    counts = np.diff(words.bounds)
    passages = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - PASSAGE) // STEP)), 0)
    document = np.repeat(np.arange(len(counts)), passages)
    number = np.arange(len(document)) - np.repeat(np.cumsum(passages) - passages, passages)
    start = words.bounds[document] + number * STEP
    stop = np.minimum(start + PASSAGE, words.bounds[document + 1])

    def reaching(bound: np.ndarray, among: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(bound, dtype=np.float64)])
        return among[sums[stop[among]] - sums[start[among]] >= 0.999]

    hits = set()
    likely = reaching(index.bounds[terms], np.arange(len(document)))
    for block in index.blocks if len(likely) else ():
        local = block.terms[terms]
        among = reaching(block.impacts.max(axis=1)[local], likely)
        for i in range(0, len(among), 1000):
            some = among[i : i + 1000]
            at = start[some, None] + np.arange(PASSAGE)
            rows = np.where(at < stop[some, None], local[np.minimum(at, len(local) - 1)], 0)
            rows.sort(axis=1)
            rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = 0
            passage, item = np.nonzero(block.impacts[rows].sum(axis=1) >= 0.999)
            hits.update(zip(document[some[passage]].tolist(), block.items[item].tolist(), strict=True))
    return hits


def _overlap(part: np.ndarray, document: np.ndarray) -> float:
    return float(np.isin(part, document).mean()) if len(part) else 1.0


def _search(index: _Index) -> Callable[[pa.Array], pa.Array]:
    def search(text: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(text))]
        for words in hashed_words(text):
            hits = _candidates(words, index)
            if not hits:
                continue
            values, bounds = shingles(words, SHINGLE_WORDS)
            for row, item in sorted(hits):
                own = values[bounds[row] : bounds[row + 1]]
                overlaps = _overlap(index.questions[item], own), _overlap(index.answers[item], own)
                if min(overlaps) >= OVERLAP:
                    found[words.first + row].append((index.ids[item], *overlaps))
        names = ("item_id", "question_overlap", "answer_overlap")
        rows = [[dict(zip(names, hit, strict=True)) for hit in hits] for hits in found]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), (names[1], pa.float64()), (names[2], pa.float64())])))

    return search


def with_leaks(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add column ``leaks`` to ``rows`` (with a column ``text``): an array of
    the items (item_id, text) that each text contains, empty where there is none.

    Null and empty texts contain nothing. Items with fewer than five words
    prove nothing and are never reported. Repeated items are each reported.
    """
    items = items.select("item_id", "text")
    passes = max(1, -(-items.count() // ITEMS_PER_INDEX))
    leaks = []
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        if any((row.text or "").split() for row in part):
            leaks.append(F.arrow_udf(_search(_build(part)), _HITS)("text"))
    return rows.withColumn("leaks", F.concat(*leaks) if leaks else F.array().cast(_HITS))


def leaked_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item that it contains."""
    found = with_leaks(documents.select("doc_id", "text"), items)
    return found.select("doc_id", F.inline("leaks"))


def keep_clean(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no test item."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return with_leaks(rows, items).where(F.size("leaks") == 0).select("document.*")
