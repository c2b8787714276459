"""Remove passages that an earlier document already has, word for word.

Texts are compressed by naming: first every run of one word gets a name, then,
in several turns, neighbouring symbols that a coin of their names picks become a
pair with a name of its own. Names are hashes of what they stand for, so every
task gives the same passage the same symbols inside, whatever stands around it.

1. All documents are asked for the symbols that the words of a window determine.
   One that a single document has rules out all windows around it, which is most
   text.
2. The windows that are left are verified by their words: each is asked for
   once more, and repeats a document with a smaller doc_id or not.

Documents lie in parts of bounded size. A part asks for each name once, however
many of its documents have it, and the answers are single bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.parts import ANSWER, QUESTION, answered, answers_of, in_parts, least_owners, question
from tillstar.llm.words import hash_words, mix, text_bytes, word_places

WINDOW = 13
#: Turns of pairing. A symbol then stands for three words on average, and nearly
#: all windows determine one.
PAIRINGS = 4
#: Words that are compressed at a time.
_PIECE = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FAR = 1 << 40


class _Symbols:
    """Names in a row, each with the words [low, high) that determine it.

    A symbol at the edge of a text also depends on the edge, so its words reach
    far beyond it: no window holds them.
    """

    def __init__(self, words: np.ndarray, edges: np.ndarray):
        first = np.zeros(len(words) + 1, bool)
        first[edges] = True
        new = first[:-1] | (np.diff(words, prepend=~words[:1]) != 0)
        starts = np.flatnonzero(new)
        stops = np.append(starts[1:], len(words))
        lengths = (stops - starts).astype(np.uint64)
        self.names = np.where(lengths > 1, mix(words[starts] * _ODD + lengths), words[starts])
        self.first, self.last = first[starts], first[stops]
        self.low, self.high = starts - np.where(self.first, _FAR, 1), stops + np.where(self.last, _FAR, 1)

    def pair(self, turn: int) -> None:
        """Join each symbol whose coin shows heads to a following one that shows tails."""
        tails = mix(self.names + np.uint64(turn)) >> np.uint64(63) == 1
        joined = np.append(~tails[:-1] & tails[1:] & ~self.last[:-1], False)
        gone = np.append(False, joined[:-1])
        # A symbol that stays alone depends on the neighbour that it might have joined.
        after = np.where(self.last, _FAR * 2, np.append(self.high[1:], 0))
        before = np.where(self.first, -_FAR, np.append(0, self.low[:-1]))
        alone = ~joined & ~gone
        high = np.where(joined | (alone & ~tails), np.maximum(self.high, after), self.high)
        low = np.where(alone & tails, np.minimum(self.low, before), self.low)
        # The next symbol's words may begin before this one's, the last one's end after the next one's.
        low = np.where((joined | (alone & ~tails)) & ~self.last, np.minimum(low, np.append(self.low[1:], _FAR)), low)
        high = np.where(alone & tails & ~self.first, np.maximum(high, np.append(0, self.high[:-1])), high)
        names = np.where(joined, mix(self.names * _ODD + np.append(self.names[1:], self.names[:1])), self.names)
        last = np.where(joined, np.append(self.last[1:], True), self.last)
        kept = ~gone
        self.names, self.first, self.last, self.low, self.high = (x[kept] for x in (names, self.first, last, low, high))


def _inner_symbols(words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Names that windows determine, and the first and last window of each."""
    symbols = _Symbols(words, edges)
    for turn in range(PAIRINGS):
        symbols.pair(turn + 1)
    inner = symbols.high - symbols.low <= WINDOW
    return symbols.names[inner], np.maximum(symbols.high[inner] - WINDOW, 0), symbols.low[inner]


class _Part:
    """The documents of a part, by doc_id, and all their words."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("doc_id")
        self.ids = table["doc_id"].to_numpy()
        self.data, edges = text_bytes(table["text"])
        self.starts, self.stops = word_places(self.data, edges)
        self.words = hash_words(None, self.data, self.starts, self.stops).ravel()
        self.edges = np.searchsorted(self.starts, edges)
        self.owner = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.edges))
        #: Where a window begins that ends in the same document.
        self.whole = np.zeros(len(self.words), bool)
        if len(self.words) >= WINDOW:
            self.whole[: 1 - WINDOW] = self.owner[: 1 - WINDOW] == self.owner[WINDOW - 1 :]

    def pieces(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Windows ``first`` to ``last``, their words, and the edges of documents in them."""
        for first in range(0, len(self.words), _PIECE):
            last = min(len(self.words), first + _PIECE)
            end = min(len(self.words), last + WINDOW - 1)
            inside = self.edges[np.searchsorted(self.edges, first) : np.searchsorted(self.edges, end, side="right")]
            yield first, last, self.words[first:end], np.unique([0, *(inside - first), end - first])

    def asked(self) -> tuple[np.ndarray, ...]:
        """Distinct names of the symbols that windows determine, the least doc_id
        with each, and whether others in this part have it too."""
        names, owners, has_windows = [], [], np.diff(self.edges) >= WINDOW
        for first, _, words, edges in self.pieces():
            inner, _, high = _inner_symbols(words, edges)
            owner = self.owner[first + high]
            held = has_windows[owner]
            names.append(inner[held])
            owners.append(self.ids[owner[held]])
        return least_owners(np.concatenate([*names, np.empty(0, np.uint64)]), np.concatenate([*owners, np.empty(0, np.int64)]))[:3]

    def shared_windows(self, names: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that determine none but ``shared`` symbols, and a hash of each."""
        alone = names[~shared]
        ruled_out = np.zeros(len(self.words), bool)
        for first, last, words, edges in self.pieces():
            inner, low, high = _inner_symbols(words, edges)
            lonely = _among(inner, alone)
            change = np.bincount(low[lonely], minlength=len(words) + 1) - np.bincount(high[lonely] + 1, minlength=len(words) + 1)
            ruled_out[first:last] = np.cumsum(change)[: last - first] > 0
        at = np.flatnonzero(self.whole & ~ruled_out)
        hashes = np.zeros(len(at), np.uint64)
        for step in range(WINDOW):
            hashes = hashes * _ODD + self.words[at + step]
        return at, mix(hashes)


def _among(names: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(names), bool)
    return ordered[np.minimum(np.searchsorted(ordered, names), len(ordered) - 1)] == names


def _ask_for_symbols(shards: int):
    def ask(documents: pa.Table) -> pa.Table:
        names, least, _ = _Part(documents).asked()
        return question(documents["part"][0].as_py(), 0, shards, names, least)

    return ask


def _windows(part: _Part, answers: pa.Table, shards: int) -> tuple[np.ndarray, ...]:
    """Windows that may be repeats, the distinct ones with the least doc_id of
    each, and the place of each window among them."""
    names, _, shared = part.asked()
    at, hashes = part.shared_windows(names, shared | answered(answers, 0, shards, names))
    distinct, least, _, place = least_owners(hashes, part.ids[part.owner[at]])
    return at, distinct, least, place


def _ask_for_windows(shards: int):
    def ask(documents: pa.Table, answers: pa.Table) -> pa.Table:
        _, distinct, least, _ = _windows(_Part(documents), answers, shards)
        return question(documents["part"][0].as_py(), 1, shards, distinct, least)

    return ask


def _joined(part: _Part, kept: np.ndarray) -> pa.Array:
    """The kept words of each document with single spaces between them."""
    pieces, sizes = [], np.where(kept, part.stops - part.starts + 1, 0)
    data = np.append(part.data, np.uint8(0x20))
    for first in range(0, len(kept), _PIECE):
        at = first + np.flatnonzero(kept[first : first + _PIECE])
        ends = np.cumsum(sizes[at])
        if len(at):
            piece = data[np.arange(ends[-1]) + np.repeat(part.starts[at] - ends + sizes[at], sizes[at])]
            piece[ends - 1] = 0x20
            pieces.append(piece.tobytes())
    text, ends = memoryview(b"".join(pieces)), np.append(0, np.cumsum(sizes))[part.edges]
    return pa.array([bytes(text[a : max(a, b - 1)]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())


def _remove(shards: int):
    def remove(documents: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(documents)
        at, distinct, least, place = _windows(part, answers, shards)
        earlier = answered(answers, 1, shards, distinct)
        repeated = at[earlier[place] | (part.ids[part.owner[at]] > least[place])]
        change = np.zeros(len(part.words) + 1, np.int32)
        change[repeated] += 1
        change[repeated + WINDOW] -= 1
        return _result(part, np.cumsum(change[:-1]) == 0)

    return remove


def _result(part: _Part, kept: np.ndarray) -> pa.Table:
    removed = np.diff(np.append(0, np.cumsum(~kept))[part.edges])
    columns = part.table["doc_id"], np.diff(part.edges), removed, _joined(part, kept).cast(pa.string())
    return pa.table([*map(pa.array, columns[1:3])], ["n_words", "n_removed"]).add_column(0, "doc_id", columns[0]).append_column("kept", columns[3])


def _left_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part = _Part(pa.Table.from_batches([batch]))
        yield from _result(part, np.ones(len(part.words), bool)).to_batches()


def without_repeats(documents: DataFrame) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): n_words, n_removed and
    ``kept``, the words that remain with single spaces between them.

    A word goes if a window of ``WINDOW`` words around it also starts in a
    document with a smaller doc_id. Windows lie within one document and are
    judged on the text as it came. Null texts have no words. Rows with the same
    doc_id take nothing from each other; rows without an id neither give nor
    lose words. Other columns are left out.
    """
    parts, n = in_parts(documents)
    symbols = parts.applyInArrow(_ask_for_symbols(n), QUESTION)
    shared = symbols.groupBy("shard").applyInArrow(answers_of, ANSWER)
    windows = parts.cogroup(shared.groupBy("part")).applyInArrow(_ask_for_windows(n), QUESTION)
    answers = shared.unionByName(windows.groupBy("shard").applyInArrow(answers_of, ANSWER))
    schema = "doc_id long, n_words long, n_removed long, kept string"
    removed = parts.cogroup(answers.groupBy("part")).applyInArrow(_remove(n), schema)
    nameless = documents.where("doc_id is null").select(F.col("doc_id").cast("long"), "text")
    return removed.unionByName(nameless.mapInArrow(_left_whole, schema))
