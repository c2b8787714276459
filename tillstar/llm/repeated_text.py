"""Remove text that an earlier document already has, byte for byte.

A string of ``LENGTH`` bytes is removed wherever it also starts in a document
with a smaller doc_id. Equal strings meet in one task, whose suffix array puts
them side by side:

1. Each string is filed under the least hash of the 16-byte pieces in it, its
   anchor. Neighbouring strings share anchors, so a text has few of them, and
   equal strings always have the same.
2. Anchors that only one document has are dropped. Around the others, each part
   of the documents sends every distinct piece of text once, with the least
   doc_id that has it there, to the shard of the anchor, where it is sorted by
   induction.
3. Ranges of repeated bytes come back to the part, which knows its own copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.parts import ANSWER, QUESTION, answered, answers_of, in_parts, least_owners, question
from tillstar.llm.suffixes import eight_bytes, suffix_array
from tillstar.llm.words import mix, text_bytes

LENGTH = 50
PIECE = 16
#: Strings of one run at most.
LONGEST_RUN = 250
#: Bytes whose anchors are found at a time.
_SLICE = 1 << 19


class _Part:
    """The documents of a part, by doc_id, their bytes end to end, and runs:
    neighbouring strings of one document that share an anchor."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("doc_id")
        self.ids = table["doc_id"].to_numpy()
        self.data, self.bounds = text_bytes(table["text"])
        runs = [self._runs(first) for first in range(0, max(1, len(self.data)), _SLICE)]
        self.start, self.count, self.anchor = map(np.concatenate, zip(*runs, strict=True))
        self.owner = np.searchsorted(self.bounds, self.start, side="right") - 1

    def _runs(self, first: int) -> tuple[np.ndarray, ...]:
        """Start, number of strings and anchor of the runs that begin in one slice."""
        part = self.data[first : first + _SLICE + LENGTH - 1]
        if len(part) < LENGTH:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        blocks = eight_bytes(part)
        least, width = mix(blocks[:-8] * np.uint64(0x9E3779B97F4A7C15) + blocks[8:]), 1
        while width < LENGTH - PIECE + 1:
            step = min(width, LENGTH - PIECE + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        edges = np.unique(np.clip(self.bounds - first, 0, len(least)))
        new = np.diff(least, prepend=~least[:1]) != 0
        # Runs end with documents. Long ones, as in a row of equal bytes, are cut.
        new[edges[edges < len(least)]] = True
        new[::LONGEST_RUN] = True
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], len(least))
        # The last strings of a document would reach into the next one.
        ends = self.bounds[np.searchsorted(self.bounds, starts + first, side="right")] - first - LENGTH + 1
        count = np.minimum(stops, ends) - starts
        return starts[count > 0] + first, count[count > 0], least[starts[count > 0]]

    def shared(self, answers: pa.Table, shards: int) -> tuple[np.ndarray, ...]:
        """Runs whose anchor other documents have too, by shard, the distinct
        texts of each shard, and which of them each run is."""
        names, _, here, place = least_owners(self.anchor, self.ids[self.owner])
        runs = np.flatnonzero((here | answered(answers, 0, shards, names))[place])
        shard = (self.anchor[runs] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        return runs[order], np.searchsorted(shard[order], np.arange(shards + 1))

    def texts(self, runs: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Distinct texts of ``runs``, the least doc_id of each, and which one each run has."""
        whole, begin = memoryview(np.ascontiguousarray(self.data)), self.start[runs]
        end = begin + self.count[runs] + LENGTH - 1
        # Copies, since Arrow never lets go of a memory view, and so of the whole part.
        own = [bytes(whole[a:b]) for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        texts = pa.array(own, pa.binary()).dictionary_encode()
        which, least = texts.indices.to_numpy(), np.full(len(texts.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, which, self.ids[self.owner[runs]])
        return texts.dictionary, least, which


def _ask_for_anchors(shards: int):
    def ask(documents: pa.Table) -> pa.Table:
        part = _Part(documents)
        names, least, _, _ = least_owners(part.anchor, part.ids[part.owner])
        return question(documents["part"][0].as_py(), 0, shards, names, least)

    return ask


_TEXTS = "shard int, part int, texts binary"


def _send_texts(shards: int):
    def send(documents: pa.Table, answers: pa.Table) -> pa.Table:
        part, rows, options = _Part(documents), [], pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        runs, cuts = part.shared(answers, shards)
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            texts, least, _ = part.texts(runs[cuts[shard] : cuts[shard + 1]])
            sink, table = pa.BufferOutputStream(), pa.table({"text": texts, "least": least})
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write(table)
            rows.append((shard, documents["part"][0].as_py(), sink.getvalue().to_pybytes()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = pa.int32(), pa.int32(), pa.binary()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["shard", "part", "texts"])

    return send


def _first_owners(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that a text with a smaller id has too: their text and where they start."""
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(bounds))
    order = suffix_array(data, LENGTH)
    order = order[order + LENGTH <= bounds[owner[order] + 1]]
    new, blocks = np.ones(len(order), bool), eight_bytes(data)
    for i in range(1, len(order), 200_000):
        part = order[i - 1 : i + 200_000]
        equal = np.ones(len(part) - 1, bool)
        for covered in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            own = blocks[part + covered]
            equal &= own[1:] == own[:-1]
        new[i : i + len(equal)] = ~equal
    starts = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids[owner[order]], starts), np.diff(starts, append=len(order)))
    repeated = np.sort(order[ids[owner[order]] > least])
    return owner[repeated], repeated


def _repeats(sent: pa.Table) -> pa.Table:
    """Ranges of each text that an earlier document has, for all parts of a shard.

    Parts may send the same text. It is sorted once, under the smallest doc_id;
    for the other parts, all of it is a repeat.
    """
    tables = [pa.ipc.open_stream(blob).read_all() for blob in sent["texts"].to_pylist()]
    every = pa.concat_tables(tables)
    texts, ids = every["text"].combine_chunks().dictionary_encode(), every["least"].to_numpy()
    text = texts.indices.to_numpy()
    data, bounds = text_bytes(texts.dictionary)
    least = np.full(len(bounds) - 1, np.iinfo(np.int64).max)
    np.minimum.at(least, text, ids)
    owner, repeated = _first_owners(data, bounds, least)
    new = np.flatnonzero((np.diff(repeated, prepend=-2) > 1) | (np.diff(owner, prepend=-1) != 0))
    owner, begin = owner[new], repeated[new] - bounds[owner[new]]
    end = repeated[np.append(new[1:], len(repeated)) - 1] - bounds[owner] + LENGTH if len(new) else begin
    # A text that starts in an earlier document is one range.
    first, last = np.searchsorted(owner, text), np.searchsorted(owner, text, side="right")
    blobs, row = [], 0
    for table in tables:
        own = np.arange(row, row + table.num_rows)
        row += table.num_rows
        copies = np.flatnonzero(ids[own] > least[text[own]])
        originals = np.flatnonzero(ids[own] == least[text[own]])
        counts = (last - first)[own[originals]]
        at = np.arange(counts.sum()) + np.repeat(first[own[originals]] - np.cumsum(counts) + counts, counts)
        which = np.concatenate([copies, np.repeat(originals, counts)])
        start = np.concatenate([np.zeros(len(copies), np.int64), begin[at]])
        stop = np.concatenate([np.diff(bounds)[text[own[copies]]], end[at]])
        blobs.append(np.stack([which, start, stop]).astype(np.int32).tobytes())
    turn = pa.array([1] * sent.num_rows, pa.int32())
    return sent.select(["shard", "part"]).append_column("turn", turn).append_column("bits", pa.array(blobs, pa.binary()))


def _remove(shards: int):
    def remove(documents: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(documents)
        runs, cuts = part.shared(answers, shards)
        change = np.zeros(len(part.data) + 1, np.int32)
        for row in answers.to_pylist():
            if row["turn"] == 1:
                own = runs[cuts[row["shard"]] : cuts[row["shard"] + 1]]
                _, least, which = part.texts(own)
                later = part.ids[part.owner[own]] > least[which]
                copies = own[later]
                np.add.at(change, part.start[copies], 1)
                np.add.at(change, part.start[copies] + part.count[copies] + LENGTH - 1, -1)
                text, start, stop = np.frombuffer(row["bits"], np.int32).reshape(3, -1)
                order = np.argsort(text, kind="stable")
                text, start, stop = text[order], start[order], stop[order]
                firsts, which = own[~later], which[~later]
                first, last = np.searchsorted(text, which), np.searchsorted(text, which, side="right")
                at = np.arange((last - first).sum()) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
                begin = np.repeat(part.start[firsts], last - first)
                np.add.at(change, begin + start[at], 1)
                np.add.at(change, begin + stop[at], -1)
        return _result(part.table["doc_id"], part.data, part.bounds, np.cumsum(change[:-1]) == 0)

    return remove


def _result(ids: pa.ChunkedArray | pa.Array, data: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Table:
    """Measures and remaining bytes of each document."""
    gone = np.append(0, np.cumsum(~kept))
    begins = ~kept & np.append(True, kept[:-1])
    # A document may begin with a removed run right after another's.
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = ~kept[edges]
    spans = np.append(0, np.cumsum(begins))
    left, ends = memoryview(data[kept].tobytes()), (bounds - gone[bounds]).tolist()
    texts = [bytes(left[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    columns = ids, np.diff(bounds), np.diff(gone[bounds]), np.diff(spans[bounds])
    table = pa.table([*map(pa.array, columns[1:])], ["n_bytes", "n_removed", "n_spans"])
    return table.add_column(0, "doc_id", ids).append_column("kept", pa.array(texts, pa.binary()))


def _left_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        yield from _result(batch["doc_id"], data, bounds, np.ones(len(data), bool)).to_batches()


def without_repeats(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): n_bytes, n_removed, n_spans
    and ``kept``, the bytes that remain.

    Null texts are empty. Rows with the same doc_id are one document and take
    nothing from each other; rows without an id are left whole. Strings never
    cross documents, and are judged on the text as it came.
    """
    parts, n = in_parts(documents)
    shared = parts.applyInArrow(_ask_for_anchors(n), QUESTION).groupBy("shard").applyInArrow(answers_of, ANSWER)
    sent = parts.cogroup(shared.groupBy("part")).applyInArrow(_send_texts(n), _TEXTS)
    answers = shared.unionByName(sent.groupBy("shard").applyInArrow(_repeats, ANSWER))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    removed = parts.cogroup(answers.groupBy("part")).applyInArrow(_remove(n), schema)
    nameless = documents.where("doc_id is null").select(F.col("doc_id").cast("long"), "text")
    return removed.unionByName(nameless.mapInArrow(_left_whole, schema))
