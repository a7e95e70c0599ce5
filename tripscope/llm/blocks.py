"""Texts as flat byte arrays, so that NumPy works on many documents at once.

A block holds the UTF-8 bytes of some whole documents back to back.  Words,
lines and windows are found with array operations over the block, and every
span of bytes has a 64-bit hash that costs one subtraction and one product.
Equal spans have equal hashes in every block and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from tripscope.functions.workers import ship_by_value

#: Bytes of text handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
#: True for the bytes that part words: space and the control characters 9 to 13.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64; grown by doubling and kept for the process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(BLOCK_BYTES + 1, 1 << (n - 1).bit_length())
        table = np.ones(size, np.uint64)
        done = 1
        while done < size:
            more = min(done, size - done)
            table[done:done + more] = table[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_sums(symbols: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Running sums over an array of symbols below 512, from which ``span_hash`` takes the hash of any span."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(values[symbols] * _power_table(_BASE, len(symbols)), out=sums[1:])
    return sums


@dataclass
class Block:
    """Whole documents: their rows of the batch, and their bytes back to back."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_docs(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> np.ndarray:
        return self.rows.column(self.rows.schema.get_field_index(name)).to_numpy(zero_copy_only=False)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        """The document in which each byte position lies."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Running sums from which ``span_hash`` takes the hash of any span; ``lower`` folds A-Z."""
        return hash_sums(self.data, _LOWER if lower else _VALUES)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words before each document."""
        n = len(self.data)
        if not n:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(self.n_docs + 1, np.int64)
        in_word = ~IS_SPACE[self.data]
        start = in_word.copy()
        start[1:] &= ~in_word[:-1]
        end = in_word.copy()
        end[:-1] &= ~in_word[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        start[cuts] = in_word[cuts]
        end[cuts - 1] = in_word[cuts - 1]
        starts = np.flatnonzero(start)
        return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, self.offsets)


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal content gives equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(sums))[starts]
               + (ends - starts).astype(np.uint64))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, at the position of the first; shorter by size - 1."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + word_hashes[i:i + n]
    return mix(out)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``limit`` bytes; null texts count as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        first = 0
        while first < len(sizes):
            base = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            part = column.slice(first, last - first)
            joined = pc.fill_null(part, b"" if pa.types.is_binary(part.type) or pa.types.is_large_binary(part.type) else "")
            offsets = np.concatenate([[0], ends[first:last] - base]).astype(np.int64)
            wide = pa.types.is_large_string(joined.type) or pa.types.is_large_binary(joined.type)
            raw = joined.buffers()
            at = np.frombuffer(raw[1], np.int64 if wide else np.int32)[joined.offset:joined.offset + len(joined) + 1]
            size = int(at[-1] - at[0])
            data = np.frombuffer(raw[2], np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)
            yield Block(batch.slice(first, last - first), data, offsets)
            first = last


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that equals an earlier one."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each document's part of an array; empty parts give 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def map_blocks(docs: DataFrame, function: Callable[[Block], dict], schema: str, columns: tuple[str, ...] = ("doc_id", "text"),
               limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``function`` to the documents block by block, without a shuffle.

    ``function`` returns one array or list per column of ``schema``.
    """
    types = to_arrow_schema(_parse_datatype_string(schema))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, columns[-1], limit):
            made = function(block)
            yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, t.type, from_pandas=False)
                                              for t, v in zip(types, made.values(), strict=True)], schema=types)

    return docs.select(*columns).mapInArrow(task, schema)


ship_by_value(__name__)
