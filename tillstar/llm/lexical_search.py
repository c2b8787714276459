"""Rank all documents for each of many queries by the rare words they share.

Documents aren't filed in an inverted index. Each one's impacts are folded into
a small sketch of fixed width, whose cells hold the greatest impact of the terms
hashed to them. Looking up a query's terms there can only overestimate its score,
so documents are scored exactly from the highest such bound down, until no bound
reaches the scores already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.words import hashed_words

#: Cells of a sketch.
CELLS = 4096
#: Documents whose sketches are looked up at once.
SKETCHED = 256
#: Documents scored exactly between two looks at the threshold.
RESCORED = 16
#: Bytes of query text that tasks hold at a time; more is searched in further passes.
QUERY_BYTES = 4 << 20
#: Weight of a document's length against the mean, in percent, and saturation of
#: repeated terms, in thousandths for each hundredth of length.
LENGTH_PERCENT = 90
SATURATION = 8
IMPACT = 1_000_000_000

#: A document's number takes the place of this many bits in its terms' hashes.
_NUMBER_BITS = SKETCHED.bit_length() - 1


@dataclass
class _Queries:
    """``terms`` (sorted) of all queries; those of query i are
    ``places[bounds[i]:bounds[i + 1]]``, positions in ``terms``."""

    ids: list
    terms: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def _queries(rows: list, id_column: str) -> _Queries:
    """Rows with the same id are one query with the terms of all."""
    by_id: dict = {}
    for row in rows:
        words = next(iter(hashed_words(pa.array([row["text"]], pa.string()), marks_split=True)))
        by_id.setdefault(row[id_column], []).append(words.hashes >> np.uint64(_NUMBER_BITS))
    own = [np.unique(np.concatenate(hashes)) for hashes in by_id.values()]
    terms, places = np.unique(np.concatenate(own), return_inverse=True)
    return _Queries(list(by_id), terms, places, np.cumsum([0, *map(len, own)]))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents, ``SKETCHED`` at a time: doc_ids, terms with repeats, and for each
    distinct term of each document its number, the term and its occurrences."""
    for batch in batches:
        ids = np.asarray(batch["doc_id"].to_pylist(), object)
        for words in hashed_words(batch["text"], marks_split=True):
            for first in range(0, len(words.bounds) - 1, SKETCHED):
                bounds = words.bounds[first : first + SKETCHED + 1]
                lengths = np.diff(bounds)
                number = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths) << np.uint64(64 - _NUMBER_BITS)
                found, counts = np.unique(words.hashes[bounds[0] : bounds[-1]] >> np.uint64(_NUMBER_BITS) | number, return_counts=True)
                at = words.first + first
                yield ids[at : at + len(lengths)], lengths, found, counts


def _split(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    number = (found >> np.uint64(64 - _NUMBER_BITS)).astype(np.int64)
    return number, found & np.uint64((1 << 64 - _NUMBER_BITS) - 1)


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` would stand in the sorted ``terms``, and whether it does."""
    at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
    return at, terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)


def _count(terms: np.ndarray):
    """Documents that hold each term; at place -1, documents with any term and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for _, lengths, found, _ in _terms(batches):
            at, known = _places(terms, _split(found)[1])
            holders += np.bincount(at[known], minlength=len(terms))
            documents, words = documents + int((lengths > 0).sum()), words + int(lengths.sum())
        held = np.flatnonzero(holders)
        columns = np.append(held, -1), np.append(holders[held], documents), np.append(np.zeros(len(held), np.int64), words)
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["place", "documents", "words"])

    return count


def _search(queries: _Queries, weights: np.ndarray, documents: int, words: int, k: int):
    """The ``k`` best documents of a task for each query."""
    cells, cell = np.unique(queries.terms % np.uint64(CELLS), return_inverse=True)
    asking = np.repeat(np.arange(len(queries.ids)), np.diff(queries.bounds))
    # The weight with which each query reads each cell.
    lookup = np.zeros((len(cells), len(queries.ids)), np.float32)
    np.add.at(lookup, (cell[queries.places], asking), weights[queries.places])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries.ids]
        least = np.zeros(len(queries.ids))
        for ids, lengths, found, counts in _terms(batches):
            number, terms = _split(found)
            size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(1, words)
            impacts = IMPACT * counts // (1000 * counts + SATURATION * size[number])
            at, read = _places(cells, terms % np.uint64(CELLS))
            sketches = np.zeros((len(ids), len(cells)), np.float32)
            np.maximum.at(sketches, (number[read], at[read]), impacts[read])
            # Rounding must not bring a bound below the score.
            bounds = (sketches @ lookup) * 1.001
            for query in np.flatnonzero((bounds >= np.maximum(least, 1)).any(axis=0)).tolist():
                own = queries.places[queries.bounds[query] : queries.bounds[query + 1]]
                order = np.argsort(-bounds[:, query], kind="stable")
                for first in range(0, len(order), RESCORED):
                    some = order[first : first + RESCORED]
                    some = some[bounds[some, query] >= max(least[query], 1)]
                    if not len(some):
                        break
                    wanted = queries.terms[own] | some.astype(np.uint64)[:, None] << np.uint64(64 - _NUMBER_BITS)
                    place, known = _places(found, wanted.ravel())
                    parts = np.where(known, impacts[place], 0).reshape(wanted.shape)
                    scores = (parts * weights[own]).sum(axis=1)
                    hits = [(-score, ids[i] is None, ids[i] or 0) for score, i in zip(scores.tolist(), some.tolist(), strict=True) if score > 0]
                    best[query] = sorted(best[query] + hits)[:k]
                    if len(best[query]) == k:
                        least[query] = -best[query][-1][0]
        rows = [(query, -score, None if nameless else doc_id) for query, own in enumerate(best) for score, nameless, doc_id in own]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = pa.int64(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query", "score", "doc_id"])

    return search


def _ranked(documents: DataFrame, rows: list, id_column: str, id_type: str, k: int) -> DataFrame:
    queries = _queries(rows, id_column)
    counted = documents.mapInArrow(_count(queries.terms), "place long, documents long, words long")
    sums = {r.place: r for r in counted.groupBy("place").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect()}
    n, words = (sums[-1].documents, sums[-1].words) if -1 in sums else (0, 0)
    holders = [sums[i].documents if i in sums else 0 for i in range(len(queries.terms))]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in holders], np.int64)
    found = documents.mapInArrow(_search(queries, weights, n, words, k), "query long, score long, doc_id long")
    names = documents.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query long, {id_column} {id_type}")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "query").select(id_column, "rank", "doc_id", "score")


def search(documents: DataFrame, queries: DataFrame, id_column: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id: long, text) for each of ``queries``
    (an id and text): the id, rank, doc_id and score.

    Terms are runs of letters and digits, A-Z in lower case; a query counts each
    once. Equal scores go by doc_id, null last. Queries of one id are one query;
    those without terms or hits have no rows. Each task passes on ``k`` documents
    for each query at most, so no text is shuffled. Tasks hold the queries of one
    pass, whose size is bounded; a query's own text must fit in memory.
    """
    rows = queries.select(id_column, "text").where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // QUERY_BYTES))
    documents, id_type = documents.select("doc_id", "text"), rows.schema[id_column].dataType.simpleString()
    results = None
    for number in range(passes):
        own = rows.where(F.pmod(F.xxhash64(id_column), F.lit(passes)) == number).collect() if passes > 1 else rows.collect()
        if own:
            found = _ranked(documents, own, id_column, id_type, k)
            results = found if results is None else results.unionByName(found)
    if results is None:
        schema = f"{id_column} {id_type}, rank int, doc_id long, score long"
        return documents.sparkSession.createDataFrame([], schema)
    return results
