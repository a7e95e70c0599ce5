"""Joins in which a very common key does not send all its rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many rows is crowded, so there are always fewer crowded keys than this.
CROWDED_PART = 1000


def join_crowded(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per key and in ``n`` the number of its rows.

    The few crowded keys are broadcast to where their rows are; the others are
    shuffled.  Both tables are read more than once and should be stored.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    is_crowded = F.col("n") > total / CROWDED_PART
    crowded = F.broadcast(keys.where(is_crowded))
    return (rows.join(crowded, key)
            .unionByName(rows.join(crowded.select(key), key, "left_anti").join(keys.where(~is_crowded), key)))
