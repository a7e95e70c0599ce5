"""Removal of runs of lines that occurred earlier in the corpus, by winnowing.

Every window of ``RUN`` neighbouring lines is a run, and so are one or two lines
if they are long: a shared paragraph is often a single line.  Of each run the
line with the smallest hash is selected, so two places with the same run have
the same fingerprint at the same place in it, while neighbouring runs mostly
share theirs.  Selected lines whose hash occurs once are set aside.  From the
others, matches are extended to the lines before and after that complete a run,
and every run that occurred earlier, by document id and position, is deleted.
First occurrences stay.  Overlapping runs make up longer ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.llm.blocks import IS_SPACE, Block, map_blocks, mix, repeated, shingles, span_hash
from tripscope.llm.crowded import join_crowded
from tripscope.llm.spans import cut_out
from tripscope.llm.storage import leaves_only_result, stored

#: Neighbouring lines that must repeat; blank lines don't count and don't part a run.
RUN = 3
#: Words with which fewer neighbouring lines than ``RUN`` are a run too.
LONG_RUN_WORDS = 50

# First bytes of kana and ideographs, which are written without spaces: each counts as a word.
_UNSPACED = np.zeros(256, bool)
_UNSPACED[0xE3:0xEA] = True


def text_lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, line break included, of every line that has a word."""
    data = block.data
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    seen = np.concatenate([[0], np.cumsum(~IS_SPACE[data])])
    worded = seen[ends] > seen[starts]
    return starts[worded], ends[worded]


def _word_counts(block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of words in each span of whole lines."""
    first = block.words()[0]
    unspaced = np.concatenate([[0], np.cumsum(_UNSPACED[block.data])])
    return np.searchsorted(first, ends) - np.searchsorted(first, starts) + unspaced[ends] - unspaced[starts]


def _selected_lines(block: Block) -> dict:
    """The lines that are the minimum of a run, each with the runs around it that it was selected for."""
    starts, ends = text_lines(block)
    # The last line of a text may lack the break that its copy elsewhere has.
    lines = span_hash(block.prefix_hash(), starts, ends - (block.data[ends - 1] == 10) if len(ends) else ends)
    doc = block.doc_of(starts)
    words = np.concatenate([[0], np.cumsum(_word_counts(block, starts, ends))])
    anchors, contents, firsts, lasts = [], [], [], []
    for size in range(1, RUN + 1):
        content = shingles(lines, size)
        n = len(content)
        is_run = doc[:n] == doc[size - 1:size - 1 + n]
        if size < RUN:
            is_run &= words[size:size + n] - words[:n] >= LONG_RUN_WORDS
        at = np.flatnonzero(is_run)
        anchors.append(at + np.argmin([lines[at + i] for i in range(size)], axis=0))
        contents.append(content[at])
        firsts.append(at)
        lasts.append(at + size - 1)
    anchor, content, first, last = map(np.concatenate, (anchors, contents, firsts, lasts))
    again = repeated(content ^ mix(doc[first].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(anchor, kind="stable")
    selected, begins = np.unique(anchor[order], return_index=True)
    base = block.offsets[doc[first]]
    runs = pa.StructArray.from_arrays([pa.array(v[order]) for v in (content.view(np.int64), (starts[first] - base).astype(np.int32),
                                                                    (ends[last] - base).astype(np.int32), again)], ["content", "start", "end", "again"])
    return {"fingerprint": lines[selected].view(np.int64), "doc_id": block.column("doc_id")[doc[selected]],
            "runs": pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)).astype(np.int32)), runs)}


@leaves_only_result
def repeated_line_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end``: byte spans of every run of ``RUN`` lines, or of fewer long ones, that occurred earlier."""
    selected = stored(map_blocks(docs, _selected_lines, "fingerprint long, doc_id long, "
                                 "runs array<struct<content: long, start: int, end: int, again: boolean>>"))
    shared = stored(selected.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1"))
    runs = stored(join_crowded(selected, shared, "fingerprint").select("doc_id", F.inline("runs")))
    # ``again`` marks repeats within a document; across documents the least id has the first occurrence.
    once = runs.where("not again")
    first = stored(once.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1"))
    later = join_crowded(once, first, "content").where("doc_id > first_doc").unionByName(runs.where("again"), allowMissingColumns=True)
    return later.select("doc_id", "start", "end")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: each text without the runs of lines that occurred earlier.

    Short lines that repeat alone stay.  Empty and null texts stay as they are
    (null as empty).
    """
    return cut_out(docs, repeated_line_spans(docs))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated runs of lines deleted."""
    kept = remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("text"))


ship_by_value(__name__)
