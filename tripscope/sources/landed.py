"""Tidying what the stream ingest lands: many small files become one typed table by date.

The ingest writes a file for every micro-batch, and a consumer that restarts
without its progress lands records a second time.  Records are compared as a
whole, so one that was landed twice is kept once, while trips that only share
pickup time and total stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.sources.unify import parse_int, parse_wall_time

AS_TEXT = ("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")
NUMBERS = {"passenger_count": "bigint", "trip_distance": "double", "fare_amount": "double", "total_amount": "double"}


def distinct_records(landed: DataFrame) -> DataFrame:
    """One typed row per landed record, with the first file that has it and the number of its copies.

    Rows are the same record when all columns but ``source_file`` are equal as
    they were stored.  Text that is no number or time gives NULL, and the record
    stays.  Columns beyond the usual ones are kept at the end.
    """
    content = [c for c in landed.columns if c != "source_file"]
    records = landed.groupBy(*content).agg(F.min("source_file").alias("first_file"), F.count(F.lit(1)).alias("copies"))
    pickup = parse_wall_time("tpep_pickup_datetime")
    further = [c for c in content if c not in AS_TEXT and c not in NUMBERS]
    return records.select(
        F.to_date(pickup).alias("pickup_date"), parse_int("vendor_id").alias("vendor_id"), pickup.alias("pickup_time"),
        parse_wall_time("tpep_dropoff_datetime").alias("dropoff_time"),
        *[F.col(c).try_cast(t).alias(c) for c, t in NUMBERS.items()], "first_file", "copies", *further)


def write_by_date(trips: DataFrame, uri: str) -> DataFrame:
    """Write trips into one folder per pickup date, and read them back.

    Rebalancing gives each date as few files as its size needs: small dates share
    a task, and a date with very many trips is split among several.
    """
    trips.hint("rebalance", "pickup_date").write.mode("overwrite").partitionBy("pickup_date").parquet(uri)
    return trips.sparkSession.read.schema(trips.schema).parquet(uri).select(*trips.columns)
