"""Suffix sorting by induction, with queues that move to disk when they grow.

Suffixes that follow a larger one and precede a smaller one are sorted first,
as a text of their own over names for the pieces between them.  All others are
then induced: going through the sorted suffixes, the one that starts a byte
earlier is put into the queue of its first byte.  Each of these queues is one
level of a priority queue over first bytes, so a whole bucket is taken out,
looked up and dealt on with a few array operations.
"""

from __future__ import annotations

import tempfile

import numpy as np

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import hash_sums, span_hash

#: Positions that the queues of one pass hold in memory; the rest is in an unnamed file of the task.
HELD = 1 << 24


class BucketQueue:
    """First-in first-out queues of positions, one per symbol; full ones are written out and read back when taken."""

    def __init__(self, symbols: int, held: int = HELD):
        self.parts: list[list] = [[] for _ in range(symbols)]
        self.room, self.held = held, held
        self.file = None

    def put(self, symbol: int, positions: np.ndarray) -> None:
        if len(positions) > self.room:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
            start = self.file.seek(0, 2)
            self.file.write(np.ascontiguousarray(positions).data)
            self.parts[symbol].append((start, len(positions), positions.dtype))
        else:
            self.room -= len(positions)
            self.parts[symbol].append(positions)

    def take(self, symbol: int) -> np.ndarray | None:
        """Everything in the symbol's queue, in order."""
        parts, self.parts[symbol] = self.parts[symbol], []
        for k, part in enumerate(parts):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                parts[k] = np.frombuffer(self.file.read(part[1] * part[2].itemsize), part[2])
            else:
                self.room += len(part)
        return None if not parts else parts[0] if len(parts) == 1 else np.concatenate(parts)


def _types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last suffix counts as smaller."""
    step = np.sign(np.diff(text.astype(np.int16)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]
    return np.concatenate([np.append(step, 1)[following] > 0, [True]])


def _deal(queue: BucketQueue, text: np.ndarray, positions: np.ndarray, here: int) -> np.ndarray:
    """Put positions into the queues of their symbols; those of the symbol ``here`` are returned instead."""
    symbols = text[positions]
    order = np.argsort(symbols, kind="stable")
    positions, symbols = positions[order], symbols[order]
    cuts = np.flatnonzero(np.diff(symbols)) + 1
    stay = positions[:0]
    for part, symbol in zip(np.split(positions, cuts), symbols[np.concatenate([[0], cuts])].tolist() if len(symbols) else ()):
        if symbol == here:
            stay = part
        else:
            queue.put(symbol, part)
    return stay


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, held: int = HELD) -> np.ndarray:
    """All suffixes in order, given the order of the leftmost smaller ones (``seeds``)."""
    n_symbols = int(text.max()) + 1
    first = text[seeds]
    ends = np.searchsorted(first, np.arange(n_symbols + 1))
    larger: list[np.ndarray] = []
    queue = BucketQueue(n_symbols, held)
    for symbol in range(n_symbols):
        found, batch = [], queue.take(symbol)
        while batch is not None and len(batch):
            found.append(batch)
            before = batch[batch > 0] - 1
            batch = _deal(queue, text, before[~smaller[before]], symbol)
        seeded = seeds[ends[symbol]:ends[symbol + 1]]
        before = seeded[seeded > 0] - 1
        _deal(queue, text, before[~smaller[before]], symbol)
        larger.append(np.concatenate(found) if found else seeds[:0])
    order: list[np.ndarray] = []
    queue = BucketQueue(n_symbols, held)
    last = len(text) - 1
    queue.put(int(text[last]), np.array([last], seeds.dtype))
    for symbol in range(n_symbols - 1, -1, -1):
        found, batch = [], queue.take(symbol)
        while batch is not None and len(batch):
            found.append(batch)
            before = batch[batch > 0] - 1
            batch = _deal(queue, text, before[smaller[before]], symbol)
        back = larger[symbol][::-1]
        before = back[back > 0] - 1
        _deal(queue, text, before[smaller[before]], symbol)
        order += [*found, back]
    return np.concatenate(order)[::-1]


def _sort_names(names: np.ndarray, pieces: int) -> np.ndarray:
    """Suffixes of a text of names in order, as far as their first ``pieces`` names tell; by doubling."""
    n, width = len(names), 1
    order = np.argsort(names)
    slots, key = np.arange(n), names[order]
    rank = np.empty(n, np.int64)
    while True:
        # A rank is the first slot of all suffixes that are still equal; only slots with company are sorted again.
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        rank[order[slots]] = first
        alone = new & np.concatenate([new[1:], [True]])
        slots = slots[~alone]
        if not len(slots) or width >= min(pieces, n):
            return order
        suffix = order[slots]
        ahead = suffix + width
        key = rank[suffix] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        again = np.argsort(key)
        order[slots], key = suffix[again], key[again]
        width *= 2


def sort_suffixes(text: np.ndarray, depth: int, held: int = HELD) -> np.ndarray:
    """Positions of all suffixes, ordered by their first ``depth`` symbols at least.

    ``text`` holds small unsigned numbers and ends with its only 0.
    """
    smaller = _types(text)
    starts = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32 if len(text) < 1 << 31 else np.int64)
    if len(starts) < 2:
        return induce(text, smaller, starts, held)
    # Any order within a first symbol makes induction sort the pieces between two starts.
    rough = induce(text, smaller, starts[np.argsort(text[starts], kind="stable")], held)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    rough = rough[is_start[rough]]
    number = np.zeros(len(text), np.int64)
    number[starts] = np.arange(len(starts))
    lengths = np.append(np.diff(starts) + 1, len(text) - starts[-1])
    at = number[rough]
    spans = span_hash(hash_sums(text), starts, starts + lengths)[at]
    same = spans[1:] == spans[:-1]
    names = np.empty(len(starts), np.int64)
    names[at] = np.concatenate([[0], np.cumsum(~same)])
    return induce(text, smaller, starts[_sort_names(names, depth // 2 + 2)], held)


def common_prefixes(sums: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """True for each neighbouring pair of the order whose first ``depth`` symbols agree; all must have so many."""
    spans = span_hash(sums, order, order + depth)
    return spans[1:] == spans[:-1]


ship_by_value(__name__)
