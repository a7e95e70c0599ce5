"""Cutting spans of bytes out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tripscope.functions.workers import ship_by_value


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that overlapping or touching spans cover, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[first], reach[np.concatenate([first[1:], [True]])] if len(starts) else reach


def whole_characters(raw: memoryview, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without the parts of characters at their edges, so that what is left is text."""
    starts, ends = starts.copy(), ends.copy()
    for k in range(len(starts)):
        while starts[k] < ends[k] and raw[starts[k]] & 0xC0 == 0x80:
            starts[k] += 1
        while ends[k] > starts[k] and ends[k] < len(raw) and raw[ends[k]] & 0xC0 == 0x80:
            ends[k] -= 1
    return starts[ends > starts], ends[ends > starts]


def cut_from_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with all its columns and the spans removed from ``text``; characters are only removed whole.

    A column ``n_chars`` is brought up to date.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(True).alias("there"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"))
    cut = cut_out(packed, spans, text_only=True)
    made = {"doc_id": F.col("doc_id"), "text": F.col("kept").cast("string")}
    made |= {c: F.col(f"rest.c{i}") for i, c in enumerate(others)}
    if "n_chars" in made:
        made["n_chars"] = F.length(made["text"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[made[c].alias(c) for c in docs.columns])


def cut_out(docs: DataFrame, spans: DataFrame, text_only: bool = False) -> DataFrame:
    """Remove the byte spans ``doc_id, start, end`` from the texts.

    Returns the columns ``doc_id`` and, as bytes, ``kept``, with ``n_bytes``
    before the cut, ``n_removed`` and ``n_spans``, the number of maximal removed
    runs.  Null texts count as empty.  ``text_only`` removes whole characters
    only.  A column ``rest`` is passed on.
    """
    rest = [docs.schema["rest"]] if "rest" in docs.columns else []
    cuts = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    schema = StructType([docs.schema["doc_id"], StructField("kept", BinaryType())]
                        + [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + rest)
    types = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                kept, counts = [], []
                lists = batch.column(2)
                flat = lists.flatten()
                starts, ends = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                at = 0
                for text, n in zip(batch.column(1), lists.value_lengths().to_pylist()):
                    raw = memoryview(text.as_buffer()) if text.is_valid else memoryview(b"")
                    if not n:
                        kept.append(bytes(raw))
                        counts.append((len(raw), 0, 0))
                        continue
                    s, e = merge_spans(starts[at:at + n], ends[at:at + n])
                    at += n
                    if text_only:
                        s, e = whole_characters(raw, s, e)
                    kept.append(b"".join(raw[a:b] for a, b in zip([0, *e.tolist()], [*s.tolist(), len(raw)])))
                    counts.append((len(raw), int((e - s).sum()), len(s)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()),
                                                  *(pa.array(c, pa.int64()) for c in zip(*counts)), *batch.columns[3:]], schema=types)

    return docs.select("doc_id", "text", *(f.name for f in rest)).join(cuts, "doc_id", "left").select(
        "doc_id", "text", "cuts", *(f.name for f in rest)).mapInArrow(task, schema)


ship_by_value(__name__)
