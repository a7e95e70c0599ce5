"""Token ids of whole texts, put together from the ids of their distinct parts.

Both tokenizer families used here never merge across a space that follows
other text, so a text can be cut there, each distinct part encoded once per
task, and the ids of a text gathered with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, span_hash

#: Bytes that can end a white-space character other than those below 33; parts are not cut after them.
_DOUBTFUL = (0x85, 0xA0)
#: Distinct parts kept per task; beyond it the cache starts anew, which only costs time.
MOST_PARTS = 1_000_000


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut before each space that follows a visible character, and at each document."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        before = data[:-1]
        visible = (before > 32) & (before < 127)
        letter = (before >= 128) & ~np.isin(before, _DOUBTFUL)  # two-byte letters such as é; longer characters don't count
        letter[1:] &= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        letter[:1] = False
        cut[1:-1] = (data[1:] == 32) & (visible | letter)
    cut[offsets] = True
    cut[len(data)] = False
    return np.flatnonzero(cut)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices [start, start + length) of ``values``, one after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]) if len(lengths) else starts, lengths)
    return values[shift + np.arange(total)]


class TokenCache:
    """Ids of parts by their hash; ``encode`` gets new parts and returns all their ids and the number of ids of each."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def tokens(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of the block, and how many ids precede each document."""
        starts = part_starts(block.data, block.offsets)
        ends = np.concatenate([starts[1:], [len(block.data)]]) if len(starts) else starts
        hashes = span_hash(block.prefix_hash(), starts, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MOST_PARTS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = block.data.tobytes()
            ids, lengths = self.encode([raw[s:e] for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            begin = len(self.ids) + np.concatenate([[0], np.cumsum(lengths)[:-1]])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            hashes = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes = hashes[order]
            self.starts = np.concatenate([self.starts, begin])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            at = np.searchsorted(self.hashes, distinct)
        at = at[inverse]
        lengths = self.lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, block.offsets)]
        return gather(self.ids, self.starts[at], lengths), before


ship_by_value(__name__)
