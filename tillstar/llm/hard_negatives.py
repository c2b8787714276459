"""Find hard negatives: rows of another label that score close to a positive.

Anchors are clustered by direction. No row can score higher with a member of a
cluster than its length and its angle to the cluster's centre allow, so each task
sorts its rows by that bound once for each cluster, and all members walk down the
same list until nothing further on can enter their results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.scratch import Scratch

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive, and no more than all.
CLOSE_PERCENT = 80
#: Anchors that tasks hold at a time; more are searched in further passes.
ANCHORS_PER_PASS = 20_000
#: Members of a cluster on average, and turns that settle the clusters.
MEMBERS, TURNS = 32, 5
#: Rows between two looks at the bound; doubled each time.
STEP = 256

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass
class _Wish:
    """What an anchor looks for: the best rows of its own or of other labels with
    scores from ``low`` to ``high``."""

    key: int
    same_label: bool
    low: int
    high: int
    found: np.ndarray


@dataclass
class _Anchor:
    id: int
    label: int
    vector: np.ndarray
    wishes: list


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """The cluster of each vector, by direction."""
    units = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    n = max(1, len(vectors) // MEMBERS)
    centres = units[np.linspace(0, len(units) - 1, n).astype(int)]
    for _ in range(TURNS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(units, 1 + len(units) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return nearest


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if largest < 1 << 53:
        return (rows @ anchors.T).astype(np.int64)
    return rows.astype(np.int64) @ anchors.astype(np.int64).T


def _first_copies(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows without those that have more than ``k`` equal ones before them."""
    keys = np.ascontiguousarray(np.column_stack([vectors, labels])).view(np.dtype((np.void, 8 * (vectors.shape[1] + 1)))).ravel()
    _, copy = np.unique(keys, return_inverse=True)
    order = np.lexsort((ids, copy))
    starts = np.flatnonzero(np.diff(copy[order], prepend=-1))
    turn = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return np.sort(order[turn <= k])


def _walk(members: list[_Anchor], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, k: int) -> None:
    """Fill the wishes of a cluster's members from one list of rows."""
    own = np.stack([m.vector for m in members])
    own_lengths = np.linalg.norm(own, axis=1)
    centre = (own / np.maximum(own_lengths, 1e-12)[:, None]).sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-12)

    def angle(x: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(x @ centre / np.maximum(length, 1e-12), -1, 1))

    widest = angle(own, own_lengths).max()
    bound = lengths * np.cos(np.maximum(0, angle(vectors, lengths) - widest))
    order = np.argsort(-bound, kind="stable")
    walking, first, step = np.arange(len(members)), 0, STEP
    while len(walking) and first < len(order):
        some = order[first : first + step]
        scores = _scores(vectors[some], own[walking])
        first, step = first + step, 2 * step
        still = []
        for column, i in enumerate(walking.tolist()):
            member, score = members[i], scores[:, column]
            # Rounding must not bring a bound below the score.
            ahead = own_lengths[i] * bound[order[first]] if first < len(order) else -np.inf
            ahead += 1e-9 * abs(ahead) + 1e-6
            equal, open_wishes = labels[some] == member.label, False
            for wish in member.wishes:
                fits = (equal == wish.same_label) & (score >= wish.low) & (score <= wish.high) & (ids[some] != member.id)
                hits = np.column_stack([-score[fits], ids[some][fits]])
                if len(hits):
                    both = np.concatenate([wish.found, hits])
                    wish.found = both[np.lexsort((both[:, 1], both[:, 0]))[:k]]
                reached = -wish.found[-1, 0] if len(wish.found) == k else _LOWEST
                open_wishes |= ahead >= max(reached, wish.low)
            if open_wishes:
                still.append(i)
        walking = np.array(still, int)


_FOUND = "anchor_id long, wish long, score long, found_id long"


def _look(rows: list, k: int):
    """For each wish of the anchors in ``rows``, the ``k`` best rows of a task."""
    vectors = np.array([r["vector"] for r in rows], float)
    cluster = _clusters(vectors)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty((0, 2), np.int64)
        anchors = [
            _Anchor(r["id"], r["label"], v, [_Wish(w["key"], w["same"], w["low"], w["high"], none) for w in r["wishes"]])
            for r, v in zip(rows, vectors, strict=True)
        ]
        members = [[anchors[i] for i in np.flatnonzero(cluster == c)] for c in np.unique(cluster)]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            own = batch["vector"].flatten().to_numpy().reshape(len(ids), -1)
            first = _first_copies(ids, labels, own, k)
            ids, labels, own = ids[first], labels[first], own[first]
            lengths = np.linalg.norm(own, axis=1)
            for group in members:
                _walk(group, ids, labels, own, lengths, k)
        found = [(a.id, w.key, -x, i) for a in anchors for w in a.wishes for x, i in w.found.tolist()]
        columns = zip(*found, strict=True) if found else ([],) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "wish", "score", "found_id"])

    return look


def _best(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows for each wish of each anchor, with their ``rank``."""
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    found = rows.sparkSession.createDataFrame([], _FOUND)
    for number in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).collect()
        if own:
            found = found.unionByName(rows.mapInArrow(_look(own, k), _FOUND))
    order = Window.partitionBy("anchor_id", "wish").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _wish(key: Column, same: bool, low: Column, high: Column) -> Column:
    return F.struct(key.cast("long").alias("key"), F.lit(same).alias("same"), low.cast("long").alias("low"), high.cast("long").alias("high"))


def mine(rows: DataFrame, is_anchor: Column, scratch: Scratch) -> DataFrame:
    """For each anchor and each of its ``POSITIVES`` best rows of the same label,
    the ``NEGATIVES`` best rows of other labels that score no more than the
    positive, but at least ``CLOSE_PERCENT`` of it.

    ``rows`` has id, label (long) and vector (array of whole numbers as doubles),
    all of one length. Scores are inner products, ties go by id, and an anchor is
    no partner of its own. Rows with a null in any of them take no part, nor do
    vectors of another length than most. Other columns are left out. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.where("id is not null and label is not null and vector is not null").where(whole)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == F.lit(sizes.size if sizes else 0))
    table = scratch.keep(usable.select("id", "label", "vector", is_anchor.alias("is_anchor")), "rows")
    anchors, rows = table.where("is_anchor").drop("is_anchor"), table.drop("is_anchor")

    highest = _wish(F.lit(0), True, F.lit(_LOWEST), F.lit(_HIGHEST))
    positives = scratch.keep(_best(rows, anchors.withColumn("wishes", F.array(highest)), POSITIVES), "positives")
    # 100 * score >= 80 * positive, in whole numbers.
    least = F.ceil(F.col("score") * F.lit(CLOSE_PERCENT).cast("decimal(3,0)") / 100)
    near = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(_wish(F.col("found_id"), False, least, F.col("score"))).alias("wishes"))
    negatives = _best(rows, anchors.join(near, "id"), NEGATIVES)
    scores = positives.select("anchor_id", F.col("found_id").alias("wish"), F.col("score").alias("positive_score"))
    return negatives.join(scores, ["anchor_id", "wish"]).select(
        "anchor_id", F.col("wish").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
