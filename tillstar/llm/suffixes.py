"""Suffix sorting by induction, with queues on disk."""

from __future__ import annotations

import tempfile

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The number that the 8 bytes from each place on spell, first byte highest."""
    text = np.ascontiguousarray(text)
    return np.ndarray(max(0, len(text) - 7), ">u8", text, strides=(1,)).astype(np.uint64)


class _Queue:
    """Suffixes in the order they arrived, kept in a file of the task.

    One queue for each first byte makes a priority queue: suffixes leave by
    first byte, and those with the same byte in the order of what follows it,
    since that is the order in which they were induced.
    """

    def __init__(self) -> None:
        self.file = None

    def push(self, suffixes: np.ndarray) -> None:
        if len(suffixes):
            self.file = self.file or tempfile.TemporaryFile()
            suffixes.tofile(self.file)

    def pop(self) -> np.ndarray:
        if not self.file:
            return np.empty(0, np.int64)
        self.file.seek(0)
        suffixes = np.fromfile(self.file, np.int64)
        self.file.close()
        self.file = None
        return suffixes


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the one that begins a byte later."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    # In a run of equal bytes, what follows the run decides.
    decided = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _sorted_valleys(text: np.ndarray, valleys: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``valleys`` by their first ``depth`` bytes or more.

    Each turn looks at the next 8 bytes of those that still agree.
    """
    # Places past the end spell zero.
    blocks = eight_bytes(np.concatenate([text, np.zeros(8, np.uint8)]))
    order, begins = np.arange(len(valleys)), np.zeros(len(valleys) + 1, bool)
    begins[[0, -1]] = True
    for covered in range(0, depth, 8):
        tied = np.flatnonzero(~(begins[:-1] & begins[1:]))
        if not len(tied):
            break
        block = blocks[np.minimum(valleys[order[tied]] + covered, len(text))]
        group = np.cumsum(begins[:-1])[tied]
        best = np.lexsort((block, group)) if covered else np.argsort(block)
        order[tied], block = order[tied][best], block[best]
        begins[tied[1:]] |= np.diff(block) != 0
    return valleys[order]


def _induce(text: np.ndarray, seeds: list[np.ndarray], wanted: np.ndarray, upward: bool, start: np.ndarray) -> list[np.ndarray]:
    """Sort the ``wanted`` suffixes, by first byte, from the sorted ``seeds``.

    A suffix is put in order as soon as the one after it is: taking suffixes
    from the smallest up yields the falling ones in order, from the largest
    down the rising ones in reverse. ``start`` comes before all others with its
    first byte.
    """
    queues = [_Queue() for _ in range(256)]
    if len(start):
        queues[text[start[0]]].push(start)
    found = [np.empty(0, np.int64)] * 256
    for byte in range(256) if upward else range(255, -1, -1):
        front, own, seeded = queues[byte].pop(), [], False
        while len(front) or not seeded:
            if len(front):
                own.append(front)
            else:
                front, seeded = seeds[byte], True
            before = front[front > 0] - 1
            before = before[wanted[before]]
            first = text[before]
            others = before[first != byte]
            for part in _by_first(text, others) if len(others) else ():
                if len(part):
                    queues[text[part[0]]].push(part)
            front = before[first == byte]
        found[byte] = np.concatenate(own) if own else found[byte]
    return found


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), sorted by ``depth`` bytes at
    least; suffixes that agree on more may come in any order."""
    if not len(text):
        return np.empty(0, np.int64)
    rising = _rising(text)
    valleys = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    ordered = _sorted_valleys(text, valleys, depth)
    # The last suffix is followed by nothing, which is less than anything.
    last = np.array([len(text) - 1])
    down = _induce(text, _by_first(text, ordered), ~rising, True, last)
    up = _induce(text, [x[::-1] for x in down], rising, False, last[:0])
    return np.concatenate([part for byte in range(256) for part in (down[byte], up[byte][::-1])])


def _by_first(text: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    return np.split(suffixes[order], np.searchsorted(first[order], np.arange(1, 256)))
