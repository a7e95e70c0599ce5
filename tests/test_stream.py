"""Stream ingest against batch dedup: several files, micro-batch sizes and restarts."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripscope.operators import dedup
from tripscope.operators.quality import quality_gate
from tripscope.sources.stream import MESSAGE_SCHEMA, read_message_files
from tripscope.sources.tables import read_named
from tripscope.streaming.ingest import (LANDED_COLUMNS, IngestPaths, batch_metrics, ingest_trip_stream, read_landed,
                                        read_quarantine, running_duplicates)

T0 = datetime(2025, 3, 3, 6, 0, 0)


def msg(offset, pickup, total, fare=10.0, passengers=1, minutes=0, partition=0, error=None):
    """A made-up trip message with a broker envelope."""
    return {"topic_partition": partition, "kafka_offset": offset, "msg_timestamp": T0 + timedelta(minutes=minutes),
            "msg_key": f"k{offset}", "schema_id": None if error else 100003, "error_code": error,
            "error_detail": "made-up failure text" if error else None, "vendor_id": "1",
            "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup, "passenger_count": passengers,
            "trip_distance": 1.0, "fare_amount": fare, "total_amount": total}


def write_frame(df, folder, i):
    """Write one frame as the single file ``f<i>.parquet`` of a topic folder."""
    os.makedirs(folder, exist_ok=True)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")
    for name in os.listdir(f"{folder}/part{i:03d}"):
        if name.endswith(".parquet"):
            os.replace(f"{folder}/part{i:03d}/{name}", f"{folder}/f{i:03d}.parquet")


def write_files(spark, folder, groups):
    """Write each group of message dicts as its own Parquet file, in order."""
    for i, group in enumerate(groups):
        rows = [tuple(d.get(f.name) for f in MESSAGE_SCHEMA.fields) for d in group]
        write_frame(spark.createDataFrame(rows, MESSAGE_SCHEMA), folder, i)


def run(spark, folder, paths, max_files=None):
    stream = read_message_files(spark, folder, file_glob="f*.parquet", max_files_per_trigger=max_files)
    query = ingest_trip_stream(stream, paths)
    query.awaitTermination()
    return read_landed(spark, paths)


def keyset(df, cols=("topic_partition", "kafka_offset")):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_invalid_first_blocks_later_valid_and_old_unseen_is_kept(spark, scratch):
    groups = [
        [msg(1, "2024-01-05 10:00:00", 12.0, fare=1500.0, minutes=1),
         msg(2, "2024-01-06 10:00:00", 15.0, minutes=2),
         msg(3, None, None, error="E1", minutes=2)],
        [msg(4, "2024-01-05 10:00:00", 12.0, fare=10.0, minutes=5),
         msg(5, "2023-12-01 10:00:00", 20.0, passengers=None, minutes=6),
         msg(6, "2024-01-06 10:00:00", 15.0, minutes=7),
         msg(7, None, 9.0, minutes=8), msg(8, None, 9.0, minutes=9)],
    ]
    folder = f"{scratch}/topic"
    write_files(spark, folder, groups)
    paths = IngestPaths.under(f"{scratch}/out")
    landed = run(spark, folder, paths, max_files=1)
    assert keyset(landed) == [(0, 2), (0, 5), (0, 7)]
    rejected = read_quarantine(spark, paths)
    assert [list(r["failed_rules"]) for r in rejected.collect()] == [["fare_amount"]]
    assert running_duplicates(spark, paths).orderBy(F.desc("batch")).first()["duplicates_blocked"] == 3


def test_stream_equals_batch_for_any_batch_size_and_restart(spark, sf0001, scratch):
    from pyspark.sql import Window
    messages = read_named(spark, sf0001, "trip_messages")
    ranked = messages.withColumn("_rn", F.row_number().over(Window.orderBy(*dedup.ARRIVAL)) - 1)
    n = messages.count()
    chunks = [ranked.where((F.col("_rn") >= i) & (F.col("_rn") < i + 120)).drop("_rn") for i in range(0, n, 120)]
    folder = f"{scratch}/topic"
    for i, c in enumerate(chunks[:3]):
        write_frame(c, folder, i)
    paths = IngestPaths.under(f"{scratch}/out")
    run(spark, folder, paths, max_files=1)
    for i, c in enumerate(chunks[3:], start=3):
        write_frame(c, folder, i)
    landed = run(spark, folder, paths, max_files=2)

    batch = read_named(spark, sf0001, "trip_messages")
    clean, _ = quality_gate(dedup.first_messages(batch))
    assert keyset(landed) == keyset(clean)
    assert landed.count() == landed.select("topic_partition", "kafka_offset").distinct().count()
    assert landed.columns == list(LANDED_COLUMNS)
    one_pass = IngestPaths.under(f"{scratch}/one")
    assert keyset(run(spark, folder, one_pass)) == keyset(clean)
    blocked = running_duplicates(spark, paths).orderBy(F.desc("batch")).first()["duplicates_blocked"]
    assert blocked == dedup.duplicate_count(batch).first()["duplicates_blocked"]


def test_partitions_read_out_of_step_give_the_batch_result(spark, scratch):
    by_partition = [
        [msg(1, "2024-01-05 10:00:00", 12.0, minutes=5), msg(2, "2024-01-06 10:00:00", 15.0, minutes=6),
         msg(3, None, 9.0, fare=-1.0, minutes=7), msg(4, "2024-01-08 10:00:00", 7.0, minutes=8)],
        [msg(1, "2024-01-05 10:00:00", 12.0, minutes=1, partition=1),
         msg(2, "2024-01-06 10:00:00", 15.0, fare=2000.0, minutes=2, partition=1),
         msg(3, None, 9.0, minutes=3, partition=1), msg(4, "2024-01-08 10:00:00", 7.0, minutes=9, partition=1)],
    ]
    folder = f"{scratch}/topic"
    write_files(spark, folder, by_partition)
    for files in (1, 6):
        paths = IngestPaths.under(f"{scratch}/out{files}")
        assert keyset(run(spark, folder, paths, max_files=files)) == [(0, 4), (1, 1), (1, 3)]
        assert keyset(read_quarantine(spark, paths)) == [(1, 2)]
        last = running_duplicates(spark, paths).orderBy(F.desc("batch")).first()
        assert (last["messages"], last["distinct_keys"], last["duplicates_blocked"]) == (8, 4, 4)


def test_counts_outlast_the_recent_progress(spark, scratch):
    folder, paths = f"{scratch}/topic", IngestPaths.under(f"{scratch}/out")
    write_files(spark, folder, [[msg(i, "2024-01-05 10:00:00", float(i // 2), minutes=i)] for i in range(6)])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        run(spark, folder, paths, max_files=1)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    counts = running_duplicates(spark, paths).orderBy("batch").collect()
    assert [r["duplicates_blocked"] for r in counts] == [0, 1, 1, 2, 2, 3]


def test_gate_boundaries(spark):
    df = spark.createDataFrame([(1, 1000.0, 10), (2, 1000.01, 1), (3, 5.0, 11), (4, None, None), (5, -0.01, 0)],
                               "id int, fare_amount double, passenger_count bigint")
    clean, rejected = quality_gate(df)
    assert sorted(r["id"] for r in clean.collect()) == [1, 4]
    assert {r["id"]: list(r["failed_rules"]) for r in rejected.collect()} == {
        2: ["fare_amount"], 3: ["passenger_count"], 5: ["fare_amount"]}
    strict, _ = quality_gate(df, nulls="reject")
    assert sorted(r["id"] for r in strict.collect()) == [1]
    assert F is not None


def test_ingest_job_goes_on_where_it_stopped(spark, sf0001, scratch):
    from tripscope.plans import jobs
    first = jobs.ingest_trip_stream(spark, sf0001, out=f"{scratch}/ingest").count()
    batches = spark.read.parquet(f"{scratch}/ingest/metrics").count()
    assert first > 0
    assert jobs.ingest_trip_stream(spark, sf0001, out=f"{scratch}/ingest").count() == first
    assert spark.read.parquet(f"{scratch}/ingest/metrics").count() == batches


def test_rejects_are_taken_back_when_earlier_messages_are_read_late(spark, scratch):
    a, b, c = (f"2024-01-0{d} 10:00:00" for d in (5, 6, 7))
    batches = [
        [msg(1, a, 1.0, fare=-1.0, minutes=30), msg(2, b, 2.0, minutes=31), msg(3, c, 3.0, fare=-1.0, minutes=32)],
        # Earlier messages of another partition: a passes after all, b is rejected, c stays rejected.
        [msg(1, a, 1.0, minutes=20, partition=1), msg(2, b, 2.0, fare=-1.0, minutes=21, partition=1),
         msg(3, c, 3.0, fare=-2.0, minutes=22, partition=1), msg(4, None, None, error="E1", minutes=23, partition=1)],
        # Earlier still: a is rejected again, b and c pass.
        [msg(1, a, 1.0, fare=-3.0, minutes=10, partition=2), msg(2, b, 2.0, minutes=11, partition=2), msg(3, c, 3.0, minutes=12, partition=2)],
        [msg(9, c, 3.0, minutes=40, partition=2)],
    ]
    write_files(spark, f"{scratch}/topic", batches)
    paths = IngestPaths.under(f"{scratch}/out")
    run(spark, f"{scratch}/topic", paths, max_files=1)
    got = [tuple(r) for r in batch_metrics(spark, paths).orderBy("batch_id").collect()]
    assert got == [(0, 3, 3, 0, 2), (1, 3, 0, 3, 0), (2, 3, 0, 3, -1), (3, 1, 0, 1, 0)]
    assert read_quarantine(spark, paths).count() == sum(r[-1] for r in got)


def test_the_dedup_job_goes_on_from_its_state(spark, scratch):
    from tripscope.plans.stream_jobs import dedup_trip_messages
    a = "2024-01-05 10:00:00"
    topic = f"{scratch}/trip_messages.parquet"
    write_files(spark, topic, [[msg(1, a, 12.0, fare=-5.0, minutes=1), msg(2, None, 12.0, minutes=2)]])
    assert keyset(dedup_trip_messages(spark, scratch, out=f"{scratch}/out")) == [(0, 1), (0, 2)]
    write_frame(spark.createDataFrame([msg(3, a, 12.0, minutes=900), msg(4, a, 13.0, minutes=901)], MESSAGE_SCHEMA), topic, 1)
    got = dedup_trip_messages(spark, scratch, out=f"{scratch}/out")
    assert keyset(got) == [(0, 1), (0, 2), (0, 4)] and got.columns == list(dedup.MESSAGE_COLUMNS)
