"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> F.Column:
    """Fold of a document, from 0: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: F.Column, per_class: int) -> DataFrame:
    """``doc_id, label, text`` of at most ``per_class`` documents of each label, 0 and 1.

    The documents with the smallest hashes among those that ``learn`` admits
    are taken, so the sample is repeatable and its size does not grow with the
    data; that is why its ids can be broadcast.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(learn)
    taken = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(taken[0].unionByName(taken[1])), "doc_id")
            .select("doc_id", "label", "text"))
