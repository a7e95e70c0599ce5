"""Stream ingest of the trip topic: skip errors, drop repeats, gate ranges, land Parquet.

Plan: source -> skip error events -> streaming aggregate by dedup key
(update mode) -> ``foreachBatch`` sink.  No Python runs per row or per key.

* The aggregate keeps, per key in the checkpointed state store, the earliest
  message in arrival order (``min_by`` over broker time, partition, offset),
  the micro-batch that brought it, and the first and last micro-batch that
  touched the key.  It is partial, so a key repeated by many messages is
  combined before the shuffle.
* Partitions of a topic are read at different speeds, so a message may turn up
  after a later one with its key has landed.  The batch then lands the earlier
  message and notes its key and arrival under ``corrected``; readers leave out
  landed rows that such a note overtakes.  The result is thus the same however
  messages fall into batches.
* Dedup runs before the gate: an invalid first message still blocks later
  messages with its key.
* Each micro-batch writes clean rows, rejected rows (with the rules they
  broke), corrections and a metrics row under ``batch_id=<n>`` folders with
  overwrite, so a batch replayed after a failure (same id, same batch timestamp
  from the offset log) replaces its own output and nothing is written twice.
  An empty batch writes no clean or rejected file.
* The same aggregate counts the messages of each micro-batch, in a group of its
  own; blocked repeats are those messages minus the new keys.  A rejected
  message that an earlier one overtakes is taken back from the count of rejects.
* State grows with distinct keys.  With ``horizon`` the stream instead uses a
  watermark on broker time and ``dropDuplicatesWithinWatermark``, bounding
  state; a repeat later than the horizon then passes again, and which of
  several same-key messages in one batch survives is not fixed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tripscope.operators.dedup import ARRIVAL, KEY, MESSAGE_COLUMNS, arrival_order
from tripscope.operators.quality import INGEST_RULES, failed_rules, rule_violation
from tripscope.sources.tables import read_written

LANDED_COLUMNS = (
    "topic_partition", "kafka_offset", "msg_timestamp", "vendor_id", "tpep_pickup_datetime",
    "tpep_dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "total_amount",
)
METRICS_SCHEMA = "batch bigint, messages bigint, new_keys bigint, clean bigint, rejected bigint, withdrawn bigint"


@dataclass
class IngestPaths:
    clean: str
    quarantine: str
    metrics: str
    corrected: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "IngestPaths":
        f = folder.rstrip("/")
        return cls(f"{f}/clean", f"{f}/quarantine", f"{f}/metrics", f"{f}/corrected", f"{f}/checkpoint")


def dedup_stream(stream: DataFrame, key: Sequence[str] = KEY, columns: Sequence[str] = MESSAGE_COLUMNS,
                 horizon: str | None = None) -> DataFrame:
    """Per micro-batch: the keys whose first message arrived in it, and the number of its messages.

    ``first`` is that message and ``is_new`` false where it overtakes one that an
    earlier batch landed.  The row that counts the batch's messages has no
    ``first``; with ``horizon`` there is none.
    """
    valid = stream.where(F.col("error_code").isNull()) if "error_code" in stream.columns else stream
    message = F.struct(*[F.col(c) for c in columns])
    if horizon is not None:
        kept = valid.withWatermark("msg_timestamp", horizon).dropDuplicatesWithinWatermark(list(key))
        return kept.select(message.alias("first"), F.lit(True).alias("is_new"), F.lit(None).cast("long").alias("messages"))
    # Every message also counts towards its batch, in a group named by the batch's time.
    stamped = (valid.withColumn("_batch", F.current_timestamp())
               .withColumn("_counted", F.explode(F.array(F.lit(None).cast("timestamp"), F.col("_batch")))))
    by_key = F.col("_counted").isNull()
    agg = stamped.groupBy("_counted", *[F.when(by_key, F.col(k)).alias(f"_key{i}") for i, k in enumerate(key)]).agg(
        F.min_by(F.struct(message.alias("first"), F.col("_batch").alias("batch")), arrival_order()).alias("earliest"),
        F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch"), F.count(F.lit(1)).alias("messages"))
    return (agg.where(F.col("earliest.batch") == F.col("_last_batch"))
            .select(F.when(by_key, F.col("earliest.first")).alias("first"),
                    (F.col("_first_batch") == F.col("_last_batch")).alias("is_new"),
                    F.when(~by_key, F.col("messages")).alias("messages")))


def _batch_writer(paths: IngestPaths, rules: Mapping[str, tuple[float, float]], key: Sequence[str], columns: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            firsts = batch.where(F.col("first").isNotNull()).select("first.*", "is_new")
            bad = F.lit(False)
            for name, (lo, hi) in rules.items():
                bad = bad | rule_violation(name, lo, hi)
            stats = firsts.agg(F.count_if("is_new").alias("new_keys"), F.count_if(~F.col("is_new")).alias("corrected"),
                               F.count_if(~bad).alias("clean"), F.count_if(bad).alias("rejected")).first()
            messages = batch.agg(F.sum("messages")).first()[0] or 0
            withdrawn = 0
            if stats["corrected"]:
                withdrawn = _overtaken_rejects(batch.sparkSession, firsts.where(~F.col("is_new")), paths, key, batch_id)
                (firsts.where(~F.col("is_new")).select(*key, *ARRIVAL)
                 .write.mode("overwrite").parquet(f"{paths.corrected}/batch_id={batch_id}"))
            if stats["clean"]:
                firsts.where(~bad).select(*columns).write.mode("overwrite").parquet(f"{paths.clean}/batch_id={batch_id}")
            if stats["rejected"]:
                (firsts.where(bad).drop("is_new").withColumn("failed_rules", failed_rules(rules))
                 .write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}"))
            (batch.sparkSession.createDataFrame(
                [(batch_id, messages, stats["new_keys"], stats["clean"], stats["rejected"], withdrawn)], METRICS_SCHEMA)
             .coalesce(1).write.mode("overwrite").parquet(f"{paths.metrics}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def _overtaken_rejects(spark: SparkSession, overtaking: DataFrame, paths: IngestPaths, key: Sequence[str], batch_id: int) -> int:
    """How many of the messages that ``overtaking`` ones replace had been rejected by batches before ``batch_id``.

    What is overtaken arrived later, so only quarantine files with messages from
    that time on are read.
    """
    since = overtaking.agg(F.min("msg_timestamp").cast("string")).first()[0]
    rejected = read_quarantine(spark, paths, key, before=batch_id).where(F.col("msg_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return rejected.join(overtaking.select(*[F.col(k).alias(f"_{k}") for k in key]), same, "left_semi").count()


def ingest_trip_stream(stream: DataFrame, paths: IngestPaths, rules: Mapping[str, tuple[float, float]] = INGEST_RULES,
                       key: Sequence[str] = KEY, columns: Sequence[str] = LANDED_COLUMNS,
                       available_now: bool = True, processing_time: str | None = None,
                       horizon: str | None = None):
    """Start the ingest; returns the ``StreamingQuery``.

    With ``available_now`` the query drains what is there and stops, which is
    how a scheduled job resumes from its checkpoint.
    """
    deduped = dedup_stream(stream, key, horizon=horizon)
    mode = "append" if horizon is not None else "update"
    writer = (deduped.writeStream.outputMode(mode).foreachBatch(_batch_writer(paths, rules, key, columns))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def _batches(spark: SparkSession, path: str, schema: StructType, before: int | None) -> DataFrame:
    """What the micro-batches, or those before one, wrote to ``path``."""
    written = read_written(spark, path, StructType([*schema.fields, StructField("batch_id", LongType())]))
    return written if before is None else written.where(F.col("batch_id") < before)


def _without_overtaken(spark: SparkSession, landed: DataFrame, paths: IngestPaths, key: Sequence[str],
                       before: int | None = None) -> DataFrame:
    """Landed rows less those that an earlier message of their key overtook."""
    from tripscope.sources.stream import MESSAGE_SCHEMA
    notes = _batches(spark, paths.corrected, StructType([MESSAGE_SCHEMA[c] for c in (*key, *ARRIVAL)]), before)
    earliest = notes.groupBy(*key).agg(F.min(arrival_order()).alias("_earliest")).withColumnsRenamed({k: f"_{k}" for k in key})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return landed.join(earliest, [*same, arrival_order() > F.col("_earliest")], "left_anti")


def read_landed(spark: SparkSession, paths: IngestPaths, columns: Sequence[str] = LANDED_COLUMNS,
                key: Sequence[str] = KEY) -> DataFrame:
    """The clean records landed so far."""
    from tripscope.sources.stream import MESSAGE_SCHEMA
    landed = _batches(spark, paths.clean, StructType([MESSAGE_SCHEMA[c] for c in columns]), None)
    return _without_overtaken(spark, landed, paths, key).select(*columns)


def read_quarantine(spark: SparkSession, paths: IngestPaths, key: Sequence[str] = KEY, before: int | None = None) -> DataFrame:
    """The rejected first messages so far, or as they stood ``before`` a micro-batch, with the rules they broke."""
    from tripscope.sources.stream import MESSAGE_SCHEMA
    schema = StructType([MESSAGE_SCHEMA[c] for c in MESSAGE_COLUMNS]).add("failed_rules", ArrayType(StringType()))
    rejected = _batches(spark, paths.quarantine, schema, before)
    return _without_overtaken(spark, rejected, paths, key, before).select(*schema.names)


def batch_metrics(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per micro-batch: messages read, new keys, blocked repeats and the growth of the quarantine.

    ``rejected_rows`` is negative where earlier messages, read late, turned more
    rejected keys into passing ones than the batch rejected.
    """
    return read_written(spark, paths.metrics, METRICS_SCHEMA).select(
        F.col("batch").alias("batch_id"), F.col("messages").alias("input_rows"), "new_keys",
        (F.col("messages") - F.col("new_keys")).alias("blocked_repeats"),
        (F.col("rejected") - F.coalesce("withdrawn", F.lit(0))).alias("rejected_rows"))


def running_duplicates(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Blocked repeats after each micro-batch: non-error messages read so far minus the keys seen so far."""
    so_far = Window.orderBy("batch")
    return read_written(spark, paths.metrics, METRICS_SCHEMA).select(
        "batch", F.coalesce(F.sum("messages").over(so_far), F.lit(0)).alias("messages"), F.sum("new_keys").over(so_far).alias("distinct_keys"),
    ).withColumn("duplicates_blocked", F.col("messages") - F.col("distinct_keys"))
