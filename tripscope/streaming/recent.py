"""Dropping repeated messages from a stream that forgets what it saw long ago.

A message is a repeat if its key was last kept at most ``horizon`` before it.
The state holds a key and the arrival time of its last kept message, nothing
else, and only until the horizon has passed; so it stays as small as the traffic
of one horizon, however long the stream runs.

Keys are dealt over ``slices`` by hash, and the state of a slice is read,
updated and expired as a whole.  A slice's messages of one micro-batch are
compared with array operations, which is far cheaper than a call for each key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tripscope.functions.exprs import epoch_micros
from tripscope.functions.workers import ship_by_value
from tripscope.operators.dedup import ARRIVAL, KEY, MESSAGE_COLUMNS, non_error

HORIZON = timedelta(hours=2)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def kept_rows(key: np.ndarray, at: np.ndarray, last: np.ndarray, horizon: int) -> np.ndarray:
    """Which messages are no repeats, given codes of their keys and, per key, when one was last kept (NaN: never).

    ``key`` and ``at`` are in order of key, then arrival.  Each turn keeps the
    first open message of every key and rules out those within its horizon.
    """
    kept = np.zeros(len(key), bool)
    open_rows = np.flatnonzero(~(np.abs(at - last[key]) <= horizon))
    while len(open_rows):
        codes = key[open_rows]
        first = np.concatenate([[True], codes[1:] != codes[:-1]])
        kept[open_rows[first]] = True
        until = at[open_rows[first]][np.cumsum(first) - 1] + horizon
        open_rows = open_rows[at[open_rows] > until]
    return kept


class RecentKeys(StatefulProcessor):
    """Keeps the messages of a slice of keys that no recent message repeats."""

    def __init__(self, columns: Sequence[str], horizon: timedelta):
        self.columns = list(columns)
        self.horizon = horizon // timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getListState("recent", "key string, kept_at bigint")

    def _remember(self, keys: pd.Series, watermark_ms: int) -> None:
        """Replace the state by the keys whose horizon has not passed, and wake up when the next ones expire."""
        keys = keys[keys + self.horizon >= watermark_ms * 1000]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(keys):
            self.recent.put(list(zip(keys.index, keys.tolist())))
            self.handle.registerTimer((int(keys.max()) + self.horizon) // 1000 + 1)
        else:
            self.recent.clear()

    def _recent(self) -> pd.Series:
        rows = list(self.recent.get()) if self.recent.exists() else []
        return pd.Series([r[1] for r in rows], [r[0] for r in rows], "int64")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        messages = pd.concat(list(rows), ignore_index=True).sort_values(["repeat_key", "arrived_at", *ARRIVAL[1:]], ignore_index=True)
        codes, keys = pd.factorize(messages["repeat_key"])
        recent = self._recent()
        at = messages["arrived_at"].to_numpy()
        kept = kept_rows(codes, at, recent.reindex(keys).to_numpy("float64"), self.horizon)
        latest = pd.Series(at[kept], keys.take(codes[kept])).groupby(level=0).max()
        self._remember(pd.concat([recent, latest]).groupby(level=0).max(), timerValues.getCurrentWatermarkInMs())
        yield messages.loc[kept, self.columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._remember(self._recent(), timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


def without_recent_repeats(stream: DataFrame, key: Sequence[str] = KEY, columns: Sequence[str] = MESSAGE_COLUMNS,
                           horizon: timedelta = HORIZON, slices: int = 1024) -> DataFrame:
    """The messages of a stream in arrival order, less error events and repeats within the horizon.

    A key's first message is kept; a later one is dropped if it arrives at most
    ``horizon`` after the last kept one.  Dropped messages do not extend the
    horizon.  A message that is read after younger ones is dropped if it is within
    the horizon of the last kept one on either side.  NULLs in keys are equal.
    The state provider must be RocksDB, see ``start_recent_dedup``.
    """
    ship_by_value(__name__)
    at = epoch_micros("msg_timestamp")
    # Adding 0 makes -0.0 and 0.0 one key.
    parts = [(F.col(k) + 0.0 if stream.schema[k].dataType.typeName() == "double" else F.col(k)).alias(k) for k in key]
    keyed = (non_error(stream).withColumn("_time", F.timestamp_micros(at)).withWatermark("_time", "0 seconds")
             # Without the time column no message counts as late, so that none is lost.
             .select(*columns, at.alias("arrived_at"), F.to_json(F.struct(*parts)).alias("repeat_key"))
             .withColumn("key_slice", F.pmod(F.xxhash64("repeat_key"), F.lit(slices))))
    return keyed.groupBy("key_slice").transformWithStateInPandas(
        RecentKeys(columns, horizon), keyed.select(*columns).schema, "Append", "EventTime")


def start_recent_dedup(stream: DataFrame, path: str, checkpoint: str, horizon: timedelta = HORIZON) -> StreamingQuery:
    """Append the messages without recent repeats to ``path``; goes on from the checkpoint after a stop."""
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return (without_recent_repeats(stream, horizon=horizon).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
    finally:
        conf.set(PROVIDER, before) if before else conf.unset(PROVIDER)
