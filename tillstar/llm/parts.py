"""Ask all other documents about names, without gathering who has them.

Documents lie in parts of bounded size. A part asks for each name once, however
many of its documents have it, so a name that very many documents share is one
row for each part. Names are dealt to shards, and answers are single bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

#: Bytes of text in a part. There are as many shards as parts.
PART_BYTES = 8 << 20

QUESTION = "shard int, part int, turn int, names binary, ids binary"
ANSWER = "shard int, part int, turn int, bits binary"


def in_parts(documents: DataFrame) -> tuple[GroupedData, int]:
    """``documents`` (doc_id, text) that have an id, grouped by ``part``, and how
    many parts there are. Rows with the same id lie in the same part."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")
    numbered = documents.where("doc_id is not null").select(part.alias("part"), F.col("doc_id").cast("long"), "text")
    return numbered.repartition(n, "part").groupBy("part"), n


def least_owners(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct names in order, the least id of each, whether it has several
    ids, and for each given name its place among them."""
    distinct, place = np.unique(names, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    most = np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(least, place, ids)
    np.maximum.at(most, place, ids)
    return distinct, least, least < most, place


def question(part: int, turn: int, shards: int, names: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Names and their least doc_ids, in a row for each shard. Ids are kept byte
    column by byte column, which compresses better."""
    shard = (names % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    full = np.flatnonzero(np.diff(cuts))
    own = [order[cuts[i] : cuts[i + 1]] for i in full]
    columns = {
        "shard": pa.array(full, pa.int32()),
        "part": pa.array([part] * len(own), pa.int32()),
        "turn": pa.array([turn] * len(own), pa.int32()),
        "names": pa.array([names[x].tobytes() for x in own], pa.binary()),
        "ids": pa.array([ids[x].view(np.uint8).reshape(-1, 8).T.tobytes() for x in own], pa.binary()),
    }
    return pa.table(columns)


def answers_of(asked: pa.Table) -> pa.Table:
    """For each name that a part asks for: in the first turn whether another part
    has it, in the second whether one has it in a document with a smaller id."""
    blobs = asked["names"].to_pylist()
    names = np.frombuffer(b"".join(blobs), np.uint64)
    sizes = [len(x) // 8 for x in blobs]
    distinct, place, holders = np.unique(names, return_inverse=True, return_counts=True)
    if asked["turn"][0].as_py() == 0:
        yes = holders[place] > 1
    else:
        own = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in asked["ids"].to_pylist()]
        ids = np.ascontiguousarray(np.concatenate(own)).view(np.int64).ravel()
        least = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(least, place, ids)
        yes = ids > least[place]
    bits = [np.packbits(x).tobytes() for x in np.split(yes, np.cumsum(sizes)[:-1])]
    return asked.select(["shard", "part", "turn"]).append_column("bits", pa.array(bits, pa.binary()))


def answered(answers: pa.Table, turn: int, shards: int, names: np.ndarray) -> np.ndarray:
    """The bit of each name, from the answers of all shards."""
    shard = (names % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    sizes = np.bincount(shard, minlength=shards)
    own = sorted((row["shard"], row["bits"]) for row in answers.to_pylist() if row["turn"] == turn)
    bits = [np.unpackbits(np.frombuffer(blob, np.uint8), count=sizes[s]) for s, blob in own]
    yes = np.zeros(len(names), bool)
    if bits:
        yes[order] = np.concatenate(bits)
    return yes
