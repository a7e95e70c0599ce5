"""Removal of long passages that occur more than once in a corpus, by suffix sorting.

A passage is a string of ``LENGTH`` bytes; every byte that lies in one that
also starts elsewhere, in the same text or another, is removed.  No machine
sorts the whole corpus.  Neighbouring passages are grouped into stretches by
the smallest hash among the shorter strings inside them, which equal passages
share.  Only stretches whose smallest hash occurs twice or more can hold
repeats; one copy of each distinct stretch is sent to the shard of that hash,
and there the suffixes of the shard are sorted by induction.  Equal passages
are then neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import Block, hash_sums, map_blocks, span_hash
from tripscope.llm.spans import cut_out, merge_spans
from tripscope.llm.storage import leaves_only_result, stored
from tripscope.llm.suffixes import common_prefixes, sort_suffixes

LENGTH = 200
#: Length of the strings whose hashes group passages.
INNER = 80
#: Longer strings do so where very many distinct stretches share one of ``INNER`` bytes.
INNER_CROWDED = 184
#: Distinct stretches of one hash from which it counts as crowded.
CROWDED = 1_000
#: Bytes of text whose suffixes are sorted together, unless one hash has more.
SHARD = 4 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with the same smallest inner hash.

    Returns that hash, the start of the first passage, the end of the last
    one, and the running hash sums.  Equal passages have runs of equal hash.
    """
    sums = hash_sums(data)
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, sums
    at = np.arange(len(data) - inner + 1)
    hashes = span_hash(sums, at, at + inner)
    least = _sliding_least(hashes, length - inner + 1)
    new = np.ones(n, bool)
    # A run also ends where the string with the smallest hash drops out and an equal one takes its place, so that a
    # text repeating itself has that hash more than once.
    new[1:] = (least[1:] != least[:-1]) | (hashes[:n - 1] == least[:-1])
    starts_of_docs = offsets[:-1][offsets[:-1] < n]
    new[starts_of_docs] = True
    first = np.flatnonzero(new)
    doc_end = offsets[np.searchsorted(offsets, first, side="right")]
    last = np.minimum(np.append(first[1:], n), doc_end - length + 1)
    whole = last > first
    return least[first[whole]], first[whole], last[whole] + length - 1, sums


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _all_stretches(docs: DataFrame) -> DataFrame:
    def rows(block: Block) -> dict:
        key, starts, ends, sums = stretches(block.data, block.offsets, LENGTH, INNER)
        doc = block.doc_of(starts)
        return {"key": _signed(key), "content": _signed(span_hash(sums, starts, ends)), "doc_id": block.column("doc_id")[doc],
                "at": (starts - block.offsets[doc]).astype(np.int32), "size": (ends - starts).astype(np.int32)}
    return map_blocks(docs, rows, "key long, content long, doc_id long, at int, size int")


def _stretch_keys(docs: DataFrame) -> DataFrame:
    return map_blocks(docs, lambda b: {"key": _signed(stretches(b.data, b.offsets, LENGTH, INNER)[0])}, "key long")


_PARTS = "shard long, key long, content long, base int, twice boolean, text binary"


def _stretch_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of one copy of each distinct stretch; crowded ones are cut into shorter stretches with hashes of their own."""
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "size", "key", "content", "twice", "crowded")).alias("wanted"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for text, own in zip(batch.column(0), batch.column(1)):
                raw = text.as_buffer().to_pybytes()
                for w in own.as_py():
                    part = raw[w["at"]:w["at"] + w["size"]]
                    if w["crowded"]:
                        data = np.frombuffer(part, np.uint8)
                        key, starts, ends, _ = stretches(data, np.array([0, len(data)]), LENGTH, INNER_CROWDED)
                        rows += [(k, w["key"], w["content"], s, w["twice"], part[s:e]) for k, s, e in zip(_signed(key).tolist(), starts.tolist(), ends.tolist())]
                    else:
                        rows.append((w["key"], w["key"], w["content"], 0, w["twice"], part))
                    held += len(part)
                if held > SHARD:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return docs.select("doc_id", "text").join(per_doc, "doc_id").select("text", "wanted").mapInArrow(task, _PARTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["shard", "key", "content", "base", "twice", "text"])


def repeated_starts(texts: list[bytes], twice: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and position of every string of ``length`` bytes that occurs again in the texts, or whose text is there ``twice``."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = 1
    joined = np.append(joined, np.uint16(0))
    starts = ends - sizes
    usable = np.zeros(len(joined) + 1, np.int32)
    usable[starts] += 1
    np.subtract.at(usable, np.maximum(starts, ends - length + 1), 1)
    usable = np.cumsum(usable[:-1]) > 0
    order = sort_suffixes(joined, length)
    order = order[usable[order]]
    same = common_prefixes(hash_sums(joined), order, length)
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    found = np.sort(order[again])
    whole = np.flatnonzero(twice)
    if len(whole):
        mark = np.zeros(len(joined), bool)
        mark[found] = True
        for t in whole:
            mark[starts[t]:ends[t] - length + 1] = True
        found = np.flatnonzero(mark)
    text = np.searchsorted(ends, found)
    return text, found - starts[text]


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of a partition whose rows come in order of ``shard``; gives the repeated spans of each stretch."""
    held: list[pa.RecordBatch] = []
    size = 0

    def solve(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        text, at = repeated_starts(rows["text"].to_pylist(), rows["twice"].to_numpy(), LENGTH)
        # Runs of neighbouring starts become one span.
        first = np.ones(len(at), bool)
        first[1:] = (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)
        last = np.append(first[1:], True) if len(at) else first
        owner, base = text[first], rows["base"].to_numpy()
        return pa.RecordBatch.from_arrays([
            pa.array(rows["key"].to_numpy()[owner]), pa.array(rows["content"].to_numpy()[owner]),
            pa.array((at[first] + base[owner]).astype(np.int32)), pa.array((at[last] + LENGTH + base[owner]).astype(np.int32))],
            ["key", "content", "from", "to"])

    for batch in batches:
        first = 0
        sizes = np.cumsum(np.diff(np.frombuffer(batch.column(5).buffers()[1], np.int32)[batch.column(5).offset:][:batch.num_rows + 1]))
        shards = batch.column(0).to_numpy()
        if held and size >= SHARD and len(shards) and shards[0] != held[-1].column(0)[-1].as_py():
            yield solve(held)
            held, size = [], 0
        for cut in np.flatnonzero(np.diff(shards)) + 1:
            if size + sizes[cut - 1] - (sizes[first - 1] if first else 0) >= SHARD:
                yield solve([*held, batch.slice(first, cut - first)])
                held, size, first = [], 0, int(cut)
        if first < batch.num_rows:
            held.append(batch.slice(first))
            size += int(sizes[-1] - (sizes[first - 1] if first else 0))
    if held:
        yield solve(held)


@leaves_only_result
def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte spans made of passages that start more than once in the corpus.  Spans may overlap."""
    keys = stored(_stretch_keys(docs).groupBy("key").count().where("count > 1").select("key"))
    shared = stored(_all_stretches(docs).join(keys, "key", "left_semi"))
    distinct = stored(shared.groupBy("key", "content").agg(F.count("*").alias("n"), F.first("doc_id").alias("doc_id"), F.first("at").alias("at"),
                                                           F.first("size").alias("size")))
    kinds = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where(F.col("kinds") >= CROWDED)
    wanted = (distinct.join(kinds, "key", "left").withColumns({"twice": F.col("n") > 1, "crowded": F.col("kinds").isNotNull()})
              .drop("kinds", "n"))
    found = stored(_stretch_texts(docs, wanted).repartition("shard").sortWithinPartitions("shard")
                   .mapInArrow(_find_repeats, "key long, content long, from int, to int"))
    return shared.join(found, ["key", "content"]).select("doc_id", (F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: the bytes of each text that lie in no repeated passage.

    Repeats are judged on the input, so all copies go.  Texts shorter than a
    passage, empty and null ones are returned as they are (null as empty).
    """
    return cut_out(docs, repeated_spans(docs))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
