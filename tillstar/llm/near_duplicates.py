"""Near-duplicate documents by MinHash.

Two documents are linked where at least three quarters of their distinct
5-word shingles are common. Minima of universal hash functions are grouped in
bands; documents that agree on a whole band are candidates, which are confirmed
first on their signatures and then on their full shingle sets. Linked documents
form groups, also through others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.llm.components import connected_components
from tillstar.llm.words import hashed_words, shingles
from tillstar.scratch import Scratch

SHINGLE_WORDS = 5
#: Similarity as a percentage, so that the test is exact in whole numbers.
SIMILAR_PERCENT = 75

#: A pair of the least similarity shares no band with a chance of 2 in 100,000:
#: (1 - 0.75 ** 5) ** 40.
BANDS = 40
BAND_ROWS = 5
#: Signatures that agree on fewer minima are dropped. A pair of the least
#: similarity has a mean of 150 and a standard deviation of 6.
LEAST_AGREEING = 105
#: Rounds in which each bucket compares with one document only, before the
#: documents that are still apart are compared with all others of their bucket.
STAR_ROUNDS = 2
#: Documents on either side of one such comparison.
BLOCK = 1000

_random = np.random.default_rng(20_240_607)
_FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_key", T.BinaryType()),
        T.StructField("signature", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]
)


def _minima(values: np.ndarray, block: int = 1024) -> np.ndarray:
    """The least value of each hash function over a document's shingles."""
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    values = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), block):
        hashed = _FACTORS[:, None] * values[None, i : i + block]
        hashed += _SHIFTS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


@F.arrow_udf(_SKETCH)
def _sketch(text: pa.Array) -> pa.Array:
    counts, keys, signatures, bands = [], [], [], []
    for words in hashed_words(text):
        values, bounds = shingles(words, SHINGLE_WORDS)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            distinct = np.unique(values[start:stop])
            counts.append(len(distinct))
            if not len(distinct):
                keys.append(None)
                signatures.append(None)
                bands.append(None)
                continue
            least = _minima(distinct)
            keys.append(hashlib.blake2b(distinct.tobytes(), digest_size=16).digest())
            signatures.append(least.astype(np.uint16).tobytes())
            bands.append((least.reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64))
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()),
            pa.array(keys, pa.binary()),
            pa.array(signatures, pa.binary()),
            pa.array(bands, pa.list_(pa.int64())),
        ],
        ["n_shingles", "set_key", "signature", "bands"],
    )


@F.arrow_udf(T.BooleanType())
def _signatures_agree(a: pa.Array, b: pa.Array) -> pa.Array:
    if not len(a):
        return pa.array([], pa.bool_())
    left = np.frombuffer(b"".join(a.to_pylist()), np.uint16).reshape(len(a), -1)
    right = np.frombuffer(b"".join(b.to_pylist()), np.uint16).reshape(len(a), -1)
    return pa.array((left == right).sum(axis=1) >= LEAST_AGREEING)


def _sets(text: pa.Array) -> list[np.ndarray]:
    found = []
    for words in hashed_words(text):
        values, bounds = shingles(words, SHINGLE_WORDS)
        found += [np.unique(values[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
    return found


@F.arrow_udf(T.BooleanType())
def _texts_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    similar = []
    for x, y in zip(_sets(a), _sets(b), strict=True):
        common = len(x) + len(y) - len(np.union1d(x, y))
        similar.append(100 * common >= SIMILAR_PERCENT * (len(x) + len(y) - common))
    return pa.array(similar, pa.bool_())


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Of ``pairs`` (a, b), those that are linked."""
    signatures = sketches.select("row_id", "signature")
    agreeing = _with_both(pairs, signatures, "signature").where(_signatures_agree("signature_a", "signature_b"))
    return _with_both(agreeing.select("a", "b"), texts, "text").where(_texts_similar("text_a", "text_b")).select("a", "b")


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("row_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _links(sketches: DataFrame, texts: DataFrame, firsts: DataFrame, scratch: Scratch) -> DataFrame:
    """Links that connect every group of different shingle sets.

    A bucket holds the documents that agree on one band. Emitting all pairs in
    it would grow with the square of a group of copies, so each round compares
    a bucket's documents with one of them, and leaves out buckets that the
    links so far already join into one component. What is still apart after
    these rounds is compared with the rest of its bucket, so no link is lost.
    """
    different = sketches.join(firsts.select(F.col("node").alias("row_id")), "row_id", "left_semi")
    members = different.select(F.col("row_id").alias("node"), F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("mates")).where("mates > 1")
    crowded = scratch.keep(members.join(shared, ["band", "value"]), "crowded")
    central = crowded.groupBy("node").agg(F.sum("mates").alias("rank"))
    crowded = scratch.keep(crowded.drop("mates").join(central, "node"), "ranked")
    scratch.drop("crowded")
    rooted, links = crowded.withColumn("root", F.col("node")), None
    for turn in range(STAR_ROUNDS):
        found = scratch.keep(_confirmed(scratch.keep(_pairs_with_hub(rooted, turn), f"pairs-{turn}"), sketches, texts), f"links-{turn}")
        links = found if links is None else links.unionByName(found)
        roots = connected_components(links, scratch, f"rounds-{turn}")
        rooted = crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return links.unionByName(scratch.keep(_links_between_components(rooted, texts), "links-rest"))


def _pairs_with_hub(rooted: DataFrame, turn: int) -> DataFrame:
    """Pair the documents of each bucket with one of them.

    That is first the one that shares most buckets with others: the text that
    copies were made from is closer to each copy than they are to each other.
    Later turns take another at random.
    """
    order = F.struct(F.xxhash64("node", F.lit(turn)) if turn else -F.col("rank"), "node", "root")
    hubs = _undecided(rooted, F.min(order).alias("hub")).select(
        "band", "value", F.col("hub.node").alias("hub"), F.col("hub.root").alias("hub_root")
    )
    pairs = rooted.join(hubs, ["band", "value"]).where("root <> hub_root")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _links_between_components(rooted: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between documents of one bucket that are in different components.

    Documents outside the component of the bucket's hub meet all documents of
    the bucket, in blocks of bounded size. Only links leave a block.
    """
    hubs = _undecided(rooted, F.min("root").alias("hub_root"), F.count("*").alias("n"))
    waiting = rooted.join(hubs, ["band", "value"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    waiting = waiting.join(texts.withColumnRenamed("row_id", "node"), "node")
    own = F.pmod(F.xxhash64("node"), "blocks")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    keys, columns = ["band", "value", "i", "j"], ["node", "root", "text"]
    apart = waiting.where("root <> hub_root").withColumn("i", own).withColumn("j", every)
    others = waiting.withColumn("j", own).withColumn("i", every)
    sides = apart.select(*keys, *columns, F.lit(True).alias("apart")).unionByName(
        others.select(*keys, *columns, F.lit(False).alias("apart"))
    )
    # Blocks are few bytes but long work, so they are not left to be merged into few tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sides.repartition(tasks, *keys).groupBy(keys).applyInArrow(_links_of_block, "a long, b long").distinct()


def _links_of_block(block: pa.Table) -> pa.Table:
    """Link each document that is apart with one of every other component that
    has a similar document in the block."""
    links = []
    left, right = block.filter(block["apart"]), block.filter(pc.invert(block["apart"]))
    if left.num_rows and right.num_rows:
        roots, nodes = right["root"].to_numpy(), right["node"].to_numpy()
        sets = _sets(right["text"])
        sizes = np.array([len(x) for x in sets])
        known, places = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(places, kind="stable")
        holders = np.repeat(np.arange(len(sets)), sizes)[order]
        starts = np.searchsorted(places[order], np.arange(len(known) + 1))
        for node, root, own in zip(left["node"].to_pylist(), left["root"].to_pylist(), _sets(left["text"]), strict=True):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at = at[known[at] == own]
            lengths = starts[at + 1] - starts[at]
            held = np.arange(lengths.sum()) + np.repeat(starts[at] - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(holders[held], minlength=len(sets))
            similar = 100 * common >= SIMILAR_PERCENT * (len(own) + sizes - common)
            _, met = np.unique(np.where(similar, roots, root), return_index=True)
            links += [(min(node, x), max(node, x)) for x in nodes[met[similar[met] & (roots[met] != root)]].tolist()]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _undecided(rooted: DataFrame, *more: Column) -> DataFrame:
    """Buckets with documents of more than one component."""
    buckets = rooted.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high"), *more)
    return buckets.where("low < high").drop("low", "high")


def group(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and ``first`` to ``rows``.

    ``rows`` has one column ``document``, a struct with at least ``doc_id`` and
    ``text``. ``component_id`` is the least doc_id of the group, ``kept`` tells
    whether the document has that id, and ``first`` marks a single row of each
    group, also where a table repeats rows. Texts that are null, empty or blank
    have no shingles and are groups of their own. Null ids count as no id: a
    group without any has a null component_id.
    """
    # Documents are stored apart from their sketches, which go as soon as the groups are known.
    documents = scratch.keep(rows.select("document", F.monotonically_increasing_id().alias("row_id")), "documents")
    texts = documents.select("row_id", F.col("document.text").alias("text"))
    sketched = documents.select("row_id", F.col("document.doc_id").alias("doc_id"), _sketch("document.text").alias("sketch"))
    sketches = scratch.keep(sketched.select("row_id", "doc_id", "sketch.*"), "sketches")
    firsts = scratch.keep(
        sketches.where("set_key is not null").groupBy("set_key").agg(F.min("row_id").alias("node")), "firsts"
    )
    links = scratch.keep(_links(sketches, texts, firsts, scratch), "links")
    for name in ("ranked", "links-rest", *(f"{kind}-{turn}" for kind in ("pairs", "links") for turn in range(STAR_ROUNDS))):
        scratch.drop(name)
    placed = sketches.select("row_id", "doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left")
    placed = placed.withColumn("node", F.coalesce("node", "row_id"))
    placed = placed.join(connected_components(links, scratch), "node", "left").withColumn("node", F.coalesce("root", "node"))
    placed = scratch.keep(placed.select("row_id", "node", "doc_id", "n_shingles"), "placed")
    scratch.drop("sketches")
    least = placed.groupBy("node").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("_first")
    )
    is_first = (F.col("_first.row_id") == F.col("row_id")).alias("first")
    named = placed.join(least, "node").select("row_id", "n_shingles", "component_id", is_first)
    return (
        documents.join(named, "row_id")
        .withColumn("kept", F.col("document.doc_id").eqNullSafe(F.col("component_id")))
        .drop("row_id")
    )


def keep_one_of_each(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``documents`` without near duplicates, one row per group."""
    return group(documents.select(F.struct("*").alias("document")), scratch).where("first").select("document.*")
