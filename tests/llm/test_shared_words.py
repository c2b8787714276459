"""Passages, lexical search and hard negatives on rows made up here, against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillstar.llm import hard_negatives, lexical_search, recompression
from tillstar.llm.words import hashed_words
from tillstar.scratch import Scratch

SCHEMA = "doc_id long, text string, part string, kept string"


def _prose(seed, n, kinds=40):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Shared passages, runs of one word, copies, windows of just the right length,
    nulls, blanks, repeated ids and a long text."""
    passage, exact = _prose(1, 60), _prose(2, 13)
    found = [
        (5, passage), (4, "lead in " + passage + " way out"), (9, passage[3:]), (7, exact), (6, exact), (8, exact.upper()),
        (10, "x " * 40), (11, "x " * 13), (12, "y " + "x\n" * 12), (13, None), (14, ""), (15, " \t\n"), (3, "short one"), (16, "short one"),
        (None, passage), (17, _prose(3, 20_000)), (18, "é " + _prose(3, 20_000)[70_000:] + " ü"), (19, passage), (19, passage), (20, "x" * 300_000),
        (21, " ".join([exact] * 3)), (22, _prose(4, 300, 2)), (23, _prose(5, 300, 2)),
    ]
    return [(i, text, "p", "k") for i, text in found]


def test_long_words_are_hashed_in_pieces():
    text = "b" * 600_000
    (alone,), (amid,) = (list(hashed_words(column)) for column in _columns([text], ["a " + text + " c", None]))
    assert alone.hashes[0] == amid.hashes[1] != amid.hashes[0]
    assert amid.bounds.tolist() == [0, 3, 3]


def _columns(*columns):
    return [pa.array(column, pa.string()) for column in columns]


def _without_repeats(rows, size=recompression.WINDOW):
    documents = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows]
    least = {}
    for i, words in documents:
        for at in range(len(words) - size + 1 if i is not None else 0):
            window = tuple(words[at : at + size])
            least[window] = min(i, least.get(window, i))
    results = []
    for i, words in documents:
        gone = set()
        for at in range(len(words) - size + 1 if i is not None else 0):
            if least[tuple(words[at : at + size])] < i:
                gone.update(range(at, at + size))
        results.append((i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)))
    return sorted(results, key=str)


def test_passages_go_word_by_word(spark, texts):
    found = recompression.without_repeats(spark.createDataFrame(texts, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == _without_repeats(texts)
    assert recompression.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passages_don_t_depend_on_pieces_and_parts(spark, texts, monkeypatch):
    part = recompression._Part(_table(texts))
    names = recompression._Part.asked(part)[0]
    monkeypatch.setattr(recompression, "_PIECE", 50)
    assert set(names) <= set(recompression._Part.asked(part)[0])
    few = recompression.without_repeats(spark.createDataFrame(texts, SCHEMA).coalesce(1)).collect()
    assert sorted(map(tuple, few), key=str) == _without_repeats(texts)


def _table(rows):
    rows = [r for r in rows if r[0] is not None]
    return pa.table({"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": pa.array([r[1] for r in rows], pa.string())})


def _ranking(documents, queries, k=10):
    def terms(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counted = [(row[0], Counter(terms(row[1]))) for row in documents]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    asked = {}
    for i, text in queries:
        asked.setdefault(i, set()).update(terms(text))
    results = []
    for i, own in asked.items():
        scores = []
        for doc_id, c in counted:
            size = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in own if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        results += [(i, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k], 1)]
    return sorted(results, key=str)


def test_search_ranks_as_a_full_scan_does(spark, texts, monkeypatch):
    documents = texts + [(100 + i, _prose(50 + i, 5 + i % 60, 3000), "p", "k") for i in range(700)]
    queries = [(1, _prose(60, 25, 3000)), (2, "W1, w2-w3!"), (2, "w7"), (3, None), (4, "..."), (5, "É é w1"), (6, "nowhere"), (None, "w5"), (7, _prose(1, 60))]
    table, asked = spark.createDataFrame(documents, SCHEMA), spark.createDataFrame(queries, "item_id long, text string")
    want = _ranking(documents, queries)
    assert sorted(map(tuple, lexical_search.search(table, asked).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    assert sorted(map(tuple, lexical_search.search(table.repartition(5), asked).collect()), key=str) == want
    assert lexical_search.search(table.limit(0), asked).collect() == []
    assert lexical_search.search(table, asked.limit(0)).collect() == []


def _negatives(rows, every):
    usable = [(i, label, v) for i, label, v, *_ in rows if None not in (i, label, v) and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    results = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in usable if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive][:5]
            results += [(anchor, i, rank, x[1], -positive, -x[0]) for rank, x in enumerate(near, 1)]
    return sorted(results)


def test_negatives_equal_a_full_scan(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-30, 60, (900, 6)).astype(float)
    # One vector that a third of the rows share, under all labels, and ties.
    vectors[::3] = [40, 10, 0, 5, 20, 1]
    rows = [(i, int(draw.integers(4)), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, [1.0] * 6, "x"), (910, 1, None, "x"), (920, 1, [None] + [1.0] * 5, "x"), (930, 1, [math.nan] + [1.0] * 5, "x")]
    rows += [(940, 2, [0.0] * 6, "x"), (950, 9, [50.0] * 6, "x"), (None, 1, [9.0] * 6, "x"), (960, 1, [1.0], "x"), (970, 3, [-20.0] * 6, "x")]
    table = spark.createDataFrame(rows, "id long, label long, vector array<double>, wishes string").repartition(3)
    every = F.col("id") % 10 == 0
    found = hard_negatives.mine(table, every, Scratch(spark, "test"))
    assert sorted(map(tuple, found.collect())) == _negatives(rows, 10)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 30)
    monkeypatch.setattr(hard_negatives, "STEP", 8)
    found = hard_negatives.mine(table, every, Scratch(spark, "test"))
    assert sorted(map(tuple, found.collect())) == _negatives(rows, 10)
    assert hard_negatives.mine(table.limit(0), every, Scratch(spark, "test")).collect() == []
