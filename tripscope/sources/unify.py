"""One typed trip set from the batch trip file and the landed stream files.

The two sources disagree on types (an int vendor against a string one,
timestamps against text), so each is projected to the common schema before a
by-name union; nothing is removed or merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIFIED_SCHEMA = (
    ("vendor_id", "int"), ("pickup_time", "timestamp_ntz"), ("dropoff_time", "timestamp_ntz"),
    ("passenger_count", "bigint"), ("trip_distance", "double"), ("fare_amount", "double"),
    ("total_amount", "double"), ("PULocationID", "int"), ("DOLocationID", "int"),
    ("trip_id", "bigint"), ("source_file", "string"),
)
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_wall_time(c: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as ``timestamp_ntz``; NULL when it does not parse."""
    text = F.col(c).cast("string")
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_int(c: str) -> Column:
    """Trimmed text as an int; NULL when it is not an integer."""
    return F.trim(F.col(c).cast("string")).try_cast("int")


def _project(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[(exprs.get(name, F.lit(None))).cast(t).alias(name) for name, t in UNIFIED_SCHEMA])


def records_as_trips(records: DataFrame) -> DataFrame:
    return _project(records, {
        "vendor_id": F.col("VendorID"),
        "pickup_time": F.col("tpep_pickup_datetime"),
        "dropoff_time": F.col("tpep_dropoff_datetime"),
        "passenger_count": F.col("passenger_count"),
        "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"),
        "total_amount": F.col("total_amount"),
        "PULocationID": F.col("PULocationID"),
        "DOLocationID": F.col("DOLocationID"),
        "trip_id": F.col("trip_id"),
    })


def landed_as_trips(landed: DataFrame) -> DataFrame:
    return _project(landed, {
        "vendor_id": parse_int("vendor_id"),
        "pickup_time": parse_wall_time("tpep_pickup_datetime"),
        "dropoff_time": parse_wall_time("tpep_dropoff_datetime"),
        "passenger_count": F.col("passenger_count"),
        "trip_distance": F.col("trip_distance"),
        "fare_amount": F.col("fare_amount"),
        "total_amount": F.col("total_amount"),
        "source_file": F.col("source_file"),
    })


def unify_trips(records: DataFrame, landed: DataFrame) -> DataFrame:
    return records_as_trips(records).unionByName(landed_as_trips(landed))


# Reference SQL (DuckDB dialect) over ``trip_records`` and ``landed_trips`` views.
UNIFY_TRIP_SOURCES_SQL = r"""
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
       passenger_count, trip_distance, fare_amount, total_amount, PULocationID, DOLocationID, trip_id,
       CAST(NULL AS VARCHAR) AS source_file
FROM trip_records
UNION ALL
SELECT TRY_CAST(trim(vendor_id) AS INTEGER),
       CASE WHEN regexp_matches(tpep_pickup_datetime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) END,
       CASE WHEN regexp_matches(tpep_dropoff_datetime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
            THEN TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) END,
       passenger_count, trip_distance, fare_amount, total_amount,
       CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), source_file
FROM landed_trips"""
