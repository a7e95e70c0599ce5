"""The per-trip feature table and the set-aside (excluded) trips.

``build_features`` is one lazy plan: a pruned, filter-pushed scan, time and
rate columns, and per-route fare baselines.  The baselines are a ratio of
sums (total fare over total distance of the route), never a mean of ratios,
so one short trip with a huge rate cannot dominate its route.

Route statistics are a ``groupBy`` with map-side partial aggregation, so a
route holding a large share of all trips is combined before the shuffle.  The
statistics table is bounded by the zone domain (at most 265 x 265 pairs); it
is broadcast only after its row count is checked, and joined by a shuffle
(with adaptive skew handling) beyond that size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.exprs import (
    exact_sum,
    iso_weekday,
    minutes_between,
    ntz,
    round_half,
)

ROUTE = ("PULocationID", "DOLocationID")
RESERVED_ZONES = (264, 265)
DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-01-31"
MIN_ROUTE_TRIPS = 5
MIN_DISTANCE = 0.1
#: Routes up to which their statistics are broadcast; 265 zones make 70,225.
BROADCAST_ROUTES = 200_000

# Source columns the feature stage reads (besides the load id ``trip_id``).
REQUIRED_SOURCE_COLUMNS = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
    "fare_amount", "total_amount", "tip_amount", "tolls_amount",
    "congestion_surcharge", "passenger_count", "PULocationID", "DOLocationID",
)

FEATURE_COLUMNS = (
    "trip_id", "vendor_id", "pickup_time", "duration_minutes", "trip_distance",
    "fare_amount", "total_amount", "tip_amount", "tolls_amount",
    "congestion_surcharge", "passenger_count", "hour_of_day", "day_of_week",
    "PULocationID", "DOLocationID", "speed_mph", "fare_total_gap",
    "route_trip_count", "fare_per_mile", "route_avg_fare_per_mile",
    "fare_per_mile_deviation", "has_reliable_route_baseline",
    "fare_per_mile_deviation_imputed",
)

EXCLUDED_COLUMNS = (
    "trip_id", "vendor_id", "pickup_time", "dropoff_time", "trip_distance",
    "fare_amount", "total_amount", "PULocationID", "DOLocationID",
    "hour_of_day", "day_of_week", "reason_excluded",
)


class MissingColumnsError(ValueError):
    """A stage's input lacks columns it needs."""


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def normalize_trips(raw: DataFrame) -> DataFrame:
    """Keep the used source columns under the stage's names and types."""
    return raw.select(
        F.col("trip_id").cast("long"),
        F.col("VendorID").cast("int").alias("vendor_id"),
        F.col("tpep_pickup_datetime").cast("timestamp_ntz").alias("pickup_time"),
        F.col("tpep_dropoff_datetime").cast("timestamp_ntz").alias("dropoff_time"),
        F.col("passenger_count").cast("long"),
        F.col("trip_distance").cast("double"),
        F.col("PULocationID").cast("int"),
        F.col("DOLocationID").cast("int"),
        F.col("fare_amount").cast("double"),
        F.col("total_amount").cast("double"),
        F.col("tip_amount").cast("double"),
        F.col("tolls_amount").cast("double"),
        F.col("congestion_surcharge").cast("double"),
    )


def in_window(c: str, start: str = DEFAULT_START, end: str = DEFAULT_END):
    """``start <= c < end + 1 day`` on wall-clock timestamps."""
    return (F.col(c) >= ntz(start)) & (F.col(c) < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))


def filter_window(df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                  col: str = "pickup_time") -> DataFrame:
    return df.where(in_window(col, start, end))


def filter_valid_trips(df: DataFrame, min_distance: float = MIN_DISTANCE,
                       reserved: Sequence[int] = RESERVED_ZONES) -> DataFrame:
    cond = (
        (F.col("trip_distance") > min_distance)
        & (F.col("fare_amount") > 0)
        & (F.col("total_amount") > 0)
        & F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    )
    if reserved:
        cond = cond & ~F.col("PULocationID").isin(*reserved) & ~F.col("DOLocationID").isin(*reserved)
    return df.where(cond)


def add_time_features(df: DataFrame) -> DataFrame:
    """Duration in minute boundaries crossed, hour, ISO weekday; keeps duration > 0."""
    return df.withColumns({
        "duration_minutes": minutes_between("pickup_time", "dropoff_time"),
        "hour_of_day": F.hour("pickup_time").cast("long"),
        "day_of_week": iso_weekday("pickup_time"),
    }).where(F.col("duration_minutes") > 0)


def add_rate_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "fare_per_mile": round_half(F.col("fare_amount") / F.col("trip_distance"), 2),
        "speed_mph": round_half(F.col("trip_distance") / (F.col("duration_minutes") / F.lit(60.0)), 2),
        "fare_total_gap": round_half(F.col("total_amount") - F.col("fare_amount"), 2),
    })


def route_baselines(kept: DataFrame, keys: Sequence[str] = ROUTE,
                    min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Per route: trip count and the ratio-of-sums fare per mile, sums exact."""
    return (
        kept.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("route_trip_count"),
            exact_sum("fare_amount").alias("_fare_sum"),
            exact_sum("trip_distance").alias("_dist_sum"),
        )
        .select(
            *keys,
            "route_trip_count",
            round_half(F.col("_fare_sum") / F.col("_dist_sum"), 2).alias("route_avg_fare_per_mile"),
            (F.col("route_trip_count") >= min_trips).alias("has_reliable_route_baseline"),
        )
    )


def attach_route_baseline(kept: DataFrame, keys: Sequence[str] = ROUTE,
                          min_trips: int = MIN_ROUTE_TRIPS, few_routes: bool = False) -> DataFrame:
    """Add ``route_trip_count`` and ``route_avg_fare_per_mile`` to every row.

    The per-route table is broadcast if it is small, so that trips stay where
    they were read.  Otherwise Spark shuffles both sides, splitting a route that
    holds very many trips.
    """
    baselines = route_baselines(kept, keys, min_trips)
    return kept.join(F.broadcast(baselines) if few_routes else baselines, list(keys), "inner")


def has_few_routes(trips: DataFrame, keys: Sequence[str] = ROUTE, most: int = BROADCAST_ROUTES) -> bool:
    """Whether a table with one row per route can be sent to every executor; never if the session broadcasts nothing."""
    if trips.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    ends = trips.agg(*[end(k) for k in keys for end in (F.min, F.max)]).first()
    if all(isinstance(end, int) for end in ends):
        # Numbered zones make no more routes than there are pairs of numbers, a missing number included.
        if math.prod(last - first + 2 for first, last in zip(ends[::2], ends[1::2])) <= most:
            return True
    return trips.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0] <= most


def add_route_deviation(df: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    reliable = F.col("route_trip_count") >= min_trips
    deviation = F.when(reliable, round_half(F.col("fare_per_mile") - F.col("route_avg_fare_per_mile"), 2))
    return df.withColumns({
        "fare_per_mile_deviation": deviation,
        "has_reliable_route_baseline": reliable,
        "fare_per_mile_deviation_imputed": F.coalesce(deviation, F.lit(0.0)),
    })


def build_features(raw: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   min_trips: int = MIN_ROUTE_TRIPS, reserved: Sequence[int] = RESERVED_ZONES) -> DataFrame:
    """The feature table: one row per kept trip, in the stage's column order."""
    require_columns(raw, ("trip_id", *REQUIRED_SOURCE_COLUMNS))
    kept = (
        normalize_trips(raw)
        .transform(lambda d: filter_window(d, start, end))
        .transform(lambda d: filter_valid_trips(d, reserved=reserved))
        .transform(add_time_features)
        .transform(add_rate_features)
    )
    with_base = attach_route_baseline(kept, ROUTE, min_trips, has_few_routes(raw))
    return add_route_deviation(with_base, min_trips).select(*FEATURE_COLUMNS)


def excluded_trips(raw: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   min_distance: float = MIN_DISTANCE,
                   reserved: Sequence[int] = RESERVED_ZONES) -> DataFrame:
    """In-window trips with positive amounts set aside for a tiny distance or a reserved zone.

    Not the complement of the feature table: rows with a non-positive amount,
    a missing time or an out-of-window pickup land in neither, and there is no
    duration test here.  ``near_zero_distance`` wins over ``reserved_zone_code``.
    """
    require_columns(raw, ("trip_id", *REQUIRED_SOURCE_COLUMNS))
    df = normalize_trips(raw)
    near_zero = F.col("trip_distance") <= min_distance
    reserved_zone = F.col("PULocationID").isin(*reserved) | F.col("DOLocationID").isin(*reserved)
    return (
        df.where(
            (F.col("fare_amount") > 0) & (F.col("total_amount") > 0)
            & F.col("pickup_time").isNotNull() & F.col("dropoff_time").isNotNull()
            & in_window("pickup_time", start, end)
            & (near_zero | reserved_zone)
        )
        .withColumns({
            "hour_of_day": F.hour("pickup_time").cast("long"),
            "day_of_week": iso_weekday("pickup_time"),
            "reason_excluded": F.when(near_zero, F.lit("near_zero_distance")).otherwise(F.lit("reserved_zone_code")),
        })
        .select(*EXCLUDED_COLUMNS)
    )


# Reference SQL (DuckDB dialect) over a ``trip_records`` view: the feature
# table with default window, thresholds and zones.  Used to test the plan.
FEATURES_SQL = """
WITH kept AS (
  SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time,
         tpep_dropoff_datetime AS dropoff_time, passenger_count, trip_distance,
         PULocationID, DOLocationID, fare_amount, total_amount, tip_amount,
         tolls_amount, congestion_surcharge,
         date_diff('minute', date_trunc('minute', tpep_pickup_datetime),
                   date_trunc('minute', tpep_dropoff_datetime)) AS duration_minutes
  FROM trip_records
  WHERE trip_distance > 0.1 AND fare_amount > 0 AND total_amount > 0
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
    AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
), timed AS (
  SELECT *,
         CAST(hour(pickup_time) AS BIGINT) AS hour_of_day,
         CAST(isodow(pickup_time) AS BIGINT) AS day_of_week,
         round(fare_amount / trip_distance * 100) / 100 AS fare_per_mile,
         round(trip_distance / (duration_minutes / CAST(60 AS DOUBLE)) * 100) / 100 AS speed_mph,
         round((total_amount - fare_amount) * 100) / 100 AS fare_total_gap
  FROM kept WHERE duration_minutes > 0
), routes AS (
  SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS route_trip_count,
         round(CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE)
               / CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) * 100) / 100
           AS route_avg_fare_per_mile
  FROM timed GROUP BY PULocationID, DOLocationID
)
SELECT t.trip_id, t.vendor_id, t.pickup_time, CAST(t.duration_minutes AS BIGINT) AS duration_minutes,
       t.trip_distance, t.fare_amount, t.total_amount, t.tip_amount, t.tolls_amount,
       t.congestion_surcharge, t.passenger_count, t.hour_of_day, t.day_of_week,
       t.PULocationID, t.DOLocationID, t.speed_mph, t.fare_total_gap, r.route_trip_count,
       t.fare_per_mile, r.route_avg_fare_per_mile,
       CASE WHEN r.route_trip_count >= 5
            THEN round((t.fare_per_mile - r.route_avg_fare_per_mile) * 100) / 100 END
         AS fare_per_mile_deviation,
       r.route_trip_count >= 5 AS has_reliable_route_baseline,
       CASE WHEN r.route_trip_count >= 5
            THEN round((t.fare_per_mile - r.route_avg_fare_per_mile) * 100) / 100
            ELSE 0.0 END AS fare_per_mile_deviation_imputed
FROM timed t JOIN routes r USING (PULocationID, DOLocationID)
"""

# Reference SQL for the set-aside trips.
EXCLUDED_SQL = """
SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time,
       tpep_dropoff_datetime AS dropoff_time, trip_distance, fare_amount, total_amount,
       PULocationID, DOLocationID,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour_of_day,
       CAST(isodow(tpep_pickup_datetime) AS BIGINT) AS day_of_week,
       CASE WHEN trip_distance <= 0.1 THEN 'near_zero_distance' ELSE 'reserved_zone_code' END
         AS reason_excluded
FROM trip_records
WHERE fare_amount > 0 AND total_amount > 0
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
  AND (trip_distance <= 0.1 OR PULocationID IN (264, 265) OR DOLocationID IN (264, 265))
"""

ROUTE_FARE_BASELINES_SQL = f"""
WITH features AS ({FEATURES_SQL})
SELECT DISTINCT PULocationID, DOLocationID, route_trip_count, route_avg_fare_per_mile,
       has_reliable_route_baseline
FROM features
"""
