"""Words of whole columns of text as numpy arrays, without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and all other ASCII characters that aren't letters or digits.
_IS_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of documents ``first`` to ``first + len(bounds) - 1``; those of
    document ``first + i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every output bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes that are hashed at once, which bounds the memory for long texts.
_PIECE = 1 << 18


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    """The first powers modulo 2**64, one for each byte of a piece."""
    powers = np.full(_PIECE, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row begins
    (one more entry than rows). Null rows have no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hashed_words(
    column: pa.Array, slice_bytes: int = 2 << 20, marks_split: bool = False, beginnings: tuple[int, ...] = ()
) -> Iterator[Words]:
    """Lower-case A-Z, split at ASCII white space and hash every word.

    With ``marks_split``, punctuation splits like white space. For each length
    in ``beginnings``, the first so many bytes of a word are hashed too and
    stand beside it; a word that isn't longer stands there again.

    Documents are taken in slices of about ``slice_bytes``, which bounds the
    memory; a longer document is a slice of its own.
    """
    data, bounds = text_bytes(column)
    n, first = len(bounds) - 1, 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1)
        part, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        starts, stops = word_places(part, edges, marks_split)
        hashes = hash_words(_LOWER, part, starts, stops, beginnings)
        yield Words(first, hashes.ravel(), np.searchsorted(starts, edges) * hashes.shape[1])
        first = last


def word_places(data: np.ndarray, edges: np.ndarray, marks_split: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop in texts that lie end to end, with ``edges``
    between them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not((_IS_MARK if marks_split else _IS_SPACE)[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # Words also begin and end where documents do.
    edge = np.unique(edges)
    met = edge[inside[edge] & inside[edge + 1]]
    begins[met] = ends[met] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def hash_words(
    letters: np.ndarray | None, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, beginnings: tuple[int, ...] = ()
) -> np.ndarray:
    """A row for each word: its hash, then those of its ``beginnings``.

    ``letters`` replaces each byte before it is hashed; None keeps all as they
    are. Words are taken in pieces of the text, a longer word by itself.
    """
    hashes = np.empty((len(starts), 1 + len(beginnings)), np.uint64)
    power, inverse = _powers(_BASE), _powers(_INVERSE)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(stops, origin + _PIECE - 1, side="right"))
        if last == first:
            ends = [stops[first], *(min(stops[first], origin + length) for length in beginnings)]
            hashes[first] = [_hash_long(letters, data[origin:end]) for end in ends]
            first += 1
            continue
        part = data[origin : stops[last - 1]]
        values = (part if letters is None else letters[part]).astype(np.uint64)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((values + np.uint64(1)) * power[: len(part)], out=sums[1:])
        start, stop = starts[first:last] - origin, stops[first:last] - origin
        stop = np.stack([stop, *(np.minimum(stop, start + length) for length in beginnings)], axis=1)
        hashes[first:last] = (sums[stop] - sums[start, None]) * inverse[start, None]
        first = last
    return mix(hashes)


def _hash_long(letters: np.ndarray | None, word: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(word), _PIECE):
        part = word[at : at + _PIECE]
        values = (part if letters is None else letters[part]).astype(np.uint64) + np.uint64(1)
        total += int((values * _powers(_BASE)[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
    return np.uint64(total % (1 << 64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a document, and the bounds
    of each document's runs. A document with fewer words is one run; one
    without words has none."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    stop = np.repeat(words.bounds[1:], runs)
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        here = at + i
        inside = here < stop
        total *= np.uint64(_BASE)
        total += np.where(inside, words.hashes[np.where(inside, here, 0)], np.uint64(0))
    return mix(total), bounds
