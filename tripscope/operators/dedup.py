"""First-message deduplication of the trip topic.

A message's key is its pickup time text and total amount; NULLs compare
equal.  Arrival order is broker time, then partition, then offset, and the
first message per key in that order is kept; error events are skipped first.

It is one ``groupBy(key)`` with ``min_by`` over the arrival
order.  The aggregate is partial, so a key repeated by a third of all
messages is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.quality import INGEST_RULES, expect_between, failed_rules

KEY = ("tpep_pickup_datetime", "total_amount")
ARRIVAL = ("msg_timestamp", "topic_partition", "kafka_offset")
MESSAGE_COLUMNS = (
    "topic_partition", "kafka_offset", "msg_timestamp", "msg_key", "vendor_id",
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "fare_amount", "total_amount",
)


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def non_error(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("error_code").isNull()) if "error_code" in messages.columns else messages


def first_messages(messages: DataFrame, key: Sequence[str] = KEY,
                   columns: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """The earliest non-error message per key, exactly, over the whole topic."""
    valid = non_error(messages)
    return (valid.groupBy(*[F.col(k) for k in key])
            .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), arrival_order()).alias("m"))
            .select("m.*"))


def duplicate_count(messages: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Non-error messages, distinct keys, blocked repeats and skipped error events."""
    is_error = F.col("error_code").isNotNull() if "error_code" in messages.columns else F.lit(False)
    per_key = messages.groupBy(is_error.alias("_err"), *[F.col(k) for k in key]).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(~F.col("_err"), F.col("n"))), F.lit(0)).cast("long").alias("messages"),
        F.count_if(~F.col("_err")).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_err"), F.col("n"))), F.lit(0)).cast("long").alias("error_events"),
    ).select("messages", "distinct_keys", (F.col("messages") - F.col("distinct_keys")).alias("duplicates_blocked"),
             "error_events")


def message_range_checks(messages: DataFrame, rules=INGEST_RULES) -> DataFrame:
    return expect_between(first_messages(messages), rules)


def quarantined_messages(messages: DataFrame, rules=INGEST_RULES) -> DataFrame:
    """First messages that break a range rule, with the rules they break."""
    return (first_messages(messages).withColumn("failed_rules", failed_rules(rules))
            .where(F.size("failed_rules") > 0))


# Reference SQL (DuckDB dialect) over a ``trip_messages`` view.
FIRST_MESSAGES_CTE_SQL = """firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tpep_pickup_datetime, total_amount
                                 ORDER BY msg_timestamp, topic_partition, kafka_offset) AS rn
    FROM trip_messages WHERE error_code IS NULL)
  WHERE rn = 1
)"""

DEDUP_TRIP_MESSAGES_SQL = f"""WITH {FIRST_MESSAGES_CTE_SQL}
SELECT {", ".join(MESSAGE_COLUMNS)} FROM firsts"""

DUPLICATE_COUNT_SQL = f"""WITH {FIRST_MESSAGES_CTE_SQL}
SELECT CAST((SELECT count(*) FROM trip_messages WHERE error_code IS NULL) AS BIGINT) AS messages,
       CAST((SELECT count(*) FROM firsts) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM trip_messages WHERE error_code IS NULL) - (SELECT count(*) FROM firsts) AS BIGINT)
         AS duplicates_blocked,
       CAST((SELECT count(*) FROM trip_messages WHERE error_code IS NOT NULL) AS BIGINT) AS error_events"""

MESSAGE_RANGE_CHECKS_SQL = f"""WITH {FIRST_MESSAGES_CTE_SQL}
SELECT 'fare_amount' AS rule, 0.0 AS min_value, 1000.0 AS max_value,
       CAST(count(fare_amount) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE fare_amount NOT BETWEEN 0 AND 1000) AS BIGINT) AS failing,
       count(*) FILTER (WHERE fare_amount NOT BETWEEN 0 AND 1000) = 0 AS success
FROM firsts
UNION ALL
SELECT 'passenger_count', 0.0, 10.0, CAST(count(passenger_count) AS BIGINT),
       CAST(count(*) FILTER (WHERE passenger_count NOT BETWEEN 0 AND 10) AS BIGINT),
       count(*) FILTER (WHERE passenger_count NOT BETWEEN 0 AND 10) = 0
FROM firsts"""

QUARANTINED_MESSAGES_SQL = f"""WITH {FIRST_MESSAGES_CTE_SQL}
SELECT {", ".join(MESSAGE_COLUMNS)},
       list_filter([CASE WHEN fare_amount NOT BETWEEN 0 AND 1000 THEN 'fare_amount' END,
                    CASE WHEN passenger_count NOT BETWEEN 0 AND 10 THEN 'passenger_count' END],
                   lambda r: r IS NOT NULL) AS failed_rules
FROM firsts
WHERE fare_amount NOT BETWEEN 0 AND 1000 OR passenger_count NOT BETWEEN 0 AND 10"""

CLEAN_MESSAGES_SQL = f"""WITH {FIRST_MESSAGES_CTE_SQL}
SELECT topic_partition, kafka_offset, msg_timestamp, vendor_id, tpep_pickup_datetime,
       tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, total_amount
FROM firsts
WHERE coalesce(fare_amount BETWEEN 0 AND 1000, true) AND coalesce(passenger_count BETWEEN 0 AND 10, true)"""
