"""Compaction of landed files: whole records, odd files, and few files per date."""

import os

from pyspark.sql import functions as F

from tripscope.plans.stream_jobs import compact_landed_trips
from tripscope.sources.tables import read_named

COLUMNS = ("source_file string, vendor_id string, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
           "passenger_count bigint, trip_distance double, fare_amount double, total_amount double")


def test_records_landed_twice_are_kept_once_and_near_ones_stay_apart(spark, scratch):
    t = "2024-01-05 10:00:00"
    rows = [("b", "1", t, t, 1, 1.0, 5.0, 6.0), ("a", "1", t, t, 1, 1.0, 5.0, 6.0), ("a", "1", t, t, 1, 1.0, 5.0, 6.0),
            ("c", " 1", t, t, 1, 1.0, 5.0, 6.0), ("c", "1", t, t, None, 1.0, 5.0, 6.0), ("d", "1", t, t, None, 1.0, 5.0, 6.0),
            ("e", "one", "no time", None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/landed_trips.parquet")
    got = {(r.first_file, r.copies, r.vendor_id, str(r.pickup_date)) for r in compact_landed_trips(spark, scratch).collect()}
    assert got == {("a", 3, 1, "2024-01-05"), ("c", 1, 1, "2024-01-05"), ("c", 2, 1, "2024-01-05"), ("e", 1, None, "None")}


def test_files_that_differ_in_columns_and_types_lose_nothing(spark, scratch):
    t = "2024-01-05 10:00:00"
    folder = f"{scratch}/landed_trips.parquet"
    plain = spark.createDataFrame([("a", "1", t, t, 1, 1.0, 5.0, 6.0)], COLUMNS)
    plain.write.parquet(folder)
    (plain.withColumns({"source_file": F.lit("b"), "vendor_id": F.lit(1), "tolls": F.lit(2.5)})
     .write.mode("append").parquet(folder))
    got = compact_landed_trips(spark, scratch)
    assert sorted((r.first_file, r.vendor_id, r.tolls) for r in got.collect()) == [("a", 1, None), ("b", 1, 2.5)]


def test_the_number_of_files_follows_the_dates_not_the_landed_files(spark, sf0001, scratch):
    landed = read_named(spark, sf0001, "landed_trips")
    counts = []
    for parts in (2, 60):
        landed.repartition(parts).write.parquet(f"{scratch}/{parts}/landed_trips.parquet")
        out = compact_landed_trips(spark, f"{scratch}/{parts}", out=f"{scratch}/{parts}/out")
        counts.append(sum(f.endswith(".parquet") for _, _, files in os.walk(f"{scratch}/{parts}/out") for f in files))
        assert out.agg(F.sum("copies")).first()[0] == landed.count()
        assert counts[-1] == out.select("pickup_date").distinct().count()
    assert counts[0] == counts[1]
