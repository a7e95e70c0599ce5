"""An FM-index over words, searched with one allowed error.

The words are joined by a delimiter, and the suffixes of that text are sorted.
All suffixes that start with some string then lie side by side, in an interval
of ranks, and the interval of a string with one more symbol in front follows
from two counts.  A search starts at the delimiter behind the words, so it works
towards the front of the words.  Many searches go on together as arrays of
intervals.
"""

from __future__ import annotations

import numpy as np

from tripscope.functions.workers import ship_by_value

#: Intervals up to this length are looked through; longer ones are asked for each symbol of the alphabet.
SHORT = 64


def _sorted_suffixes(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; delimiters differ from each other, by their place."""
    n = len(text)
    rank = text.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    width, base = 1, n + len(ends) + 256
    while True:
        key = rank * base + rank[np.minimum(np.arange(n) + width, n - 1)]
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class WordIndex:
    """Distinct words, as bytes with one byte above 0 for each symbol."""

    def __init__(self, words: list[bytes]):
        self.text = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        self.ends = np.flatnonzero(self.text == 0)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])
        self.order = _sorted_suffixes(self.text, self.ends)
        self.before = self.text[self.order - 1]
        self.alphabet = np.unique(self.text)[1:]
        # Where a symbol stands before the suffix of a rank, in order of symbol and rank.
        self.places = np.sort(self.before.astype(np.int64) * len(self.text) + np.arange(len(self.text)))

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the same strings with a symbol more in front."""
        first = symbols.astype(np.int64) * len(self.text)
        return np.searchsorted(self.places, first + low), np.searchsorted(self.places, first + high)

    def symbols_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each interval's number with every symbol that stands before one of its suffixes, delimiters left out."""
        length = high - low
        short = np.flatnonzero(length <= SHORT)
        sizes = length[short]
        rows = np.repeat(low[short] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        seen = np.unique(np.repeat(short, sizes) * 256 + self.before[rows])
        long = np.flatnonzero(length > SHORT)
        which, symbols = np.repeat(long, len(self.alphabet)), np.tile(self.alphabet, len(long))
        a, b = self.extend(symbols, low[which], high[which])
        seen = np.concatenate([seen[seen % 256 > 0], (which * 256 + symbols)[a < b]])
        return seen // 256, seen % 256

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of the word that the interval's string is, -1 if it is none."""
        at = np.minimum(np.searchsorted(self.places, low), len(self.ends) - 1)
        row = self.places[at]
        return np.where((row >= low) & (row < high), np.searchsorted(self.ends, self.order[np.minimum(row, len(self.order) - 1)]), -1)


def search(index: WordIndex, patterns: list[bytes], exact: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of patterns and words that end in the same ``exact`` symbols and differ by one edit before them.

    An edit is one inserted, deleted or replaced symbol.  Returns the numbers of
    pattern and word, each pair once.
    """
    lengths = np.array([len(p) for p in patterns])
    longest = int(lengths.max(initial=0))
    # Column k holds the symbol that is k places before the last one.
    symbols = np.frombuffer(b"".join(p[::-1].ljust(longest + 1, b"\0") for p in patterns), np.uint8).reshape(len(patterns), longest + 1)
    n_words = len(index.ends)
    clean = [np.arange(len(patterns)), np.zeros(len(patterns), np.int64), np.full(len(patterns), n_words)]
    edited = [np.zeros(0, np.int64)] * 3
    found = []

    def forward(states: list[np.ndarray], k: int) -> list[np.ndarray]:
        low, high = index.extend(symbols[states[0], k], states[1], states[2])
        there = (low < high) & (lengths[states[0]] > k)
        return [states[0][there], low[there], high[there]]

    for k in range(longest + 1):
        if k < exact:
            clean = forward(clean, k)
            continue
        which, before = index.symbols_before(clean[1], clean[2])
        pattern = clean[0][which]
        changed = [pattern, *index.extend(before, clean[1][which], clean[2][which])]
        # An additional symbol in the word leaves the pattern where it is.
        edited = [np.concatenate(pair) for pair in zip(edited, changed)]
        done = lengths[edited[0]] == k
        words = index.whole_words(edited[1][done], edited[2][done])
        found.append(np.stack([edited[0][done], words])[:, words >= 0])
        # Another symbol in the word, or none for the pattern's, takes the pattern one place on.
        replaced = (before != symbols[pattern, k]) & (lengths[pattern] > k)
        missing = lengths[clean[0]] > k
        edited = [np.concatenate([a, b[replaced], c[missing]]) for a, b, c in zip(forward(edited, k), changed, clean)]
        clean = forward(clean, k)
        if len(edited[0]):
            # The first of equal states stands for all.
            order = np.lexsort(edited[::-1])
            states = np.stack(edited)[:, order]
            edited = list(states[:, np.concatenate([[True], (states[:, 1:] != states[:, :-1]).any(axis=0)])])
        if not len(edited[0]) and not len(clean[0]):
            break
    pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return pairs[0], pairs[1]


ship_by_value(__name__)
