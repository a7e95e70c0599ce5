"""Named revenue, route and demand reports over the feature and excluded tables.

Each report is one aggregate or top-k plan.  Every top-k ends its ordering
with the trip id or the group keys, so results do not depend on partitioning;
Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by a
merge of ``k`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.exprs import exact_mean, exact_sum, pct, round_half
from tripscope.operators.features import EXCLUDED_SQL, FEATURES_SQL, ROUTE, ROUTE_FARE_BASELINES_SQL, route_baselines

HOUR = "hour_of_day"


def executive_summary(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count(F.lit(1)).alias("total_trips"),
        round_half(exact_sum("total_amount"), 0).alias("total_revenue"),
        round_half(exact_mean("fare_amount"), 2).alias("avg_fare"),
        round_half(exact_mean("trip_distance"), 2).alias("avg_distance_miles"),
    )


def revenue_by_hour(features: DataFrame) -> DataFrame:
    return (features.groupBy(HOUR)
            .agg(round_half(exact_sum("total_amount"), 0).alias("revenue"))
            .orderBy(HOUR))


def avg_tip_by_hour(features: DataFrame) -> DataFrame:
    return (features.groupBy(HOUR)
            .agg(round_half(exact_mean("tip_amount"), 2).alias("avg_tip"))
            .orderBy(HOUR))


def busiest_hours(features: DataFrame) -> DataFrame:
    """Trips per hour, ordered by hour and not by count."""
    return features.groupBy(HOUR).agg(F.count(F.lit(1)).alias("trips")).orderBy(HOUR)


def avg_speed_by_hour(features: DataFrame) -> DataFrame:
    return (features.groupBy(HOUR)
            .agg(round_half(exact_mean("speed_mph"), 1).alias("avg_speed"))
            .orderBy(HOUR))


def popular_routes(features: DataFrame, k: int = 20) -> DataFrame:
    return (features.groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half(exact_mean("fare_amount"), 2).alias("avg_fare"))
            .orderBy(F.desc("trips"), *ROUTE)
            .limit(k))


def route_fare_baselines(kept: DataFrame) -> DataFrame:
    """Per route of the feature table: trip count, ratio-of-sums fare per mile, reliability."""
    return route_baselines(kept)


def expensive_routes(baselines: DataFrame, k: int = 20) -> DataFrame:
    """Reliable routes by their fare per mile, read from the per-route table."""
    return (baselines.where(F.col("has_reliable_route_baseline"))
            .select(*ROUTE, "route_trip_count",
                    round_half("route_avg_fare_per_mile", 2).alias("avg_fare_per_mile"))
            .orderBy(F.desc("avg_fare_per_mile"), *ROUTE)
            .limit(k))


def route_deviation_extremes(features: DataFrame, per_route: int = 5) -> DataFrame:
    """For each reliable route, the trips whose fare per mile is furthest from the route's, dearer or cheaper."""
    furthest = Window.partitionBy(*ROUTE).orderBy(F.desc(F.abs("fare_per_mile_deviation")), "trip_id")
    return (features.where(F.col("has_reliable_route_baseline"))
            .withColumn("rank", F.row_number().over(furthest)).where(F.col("rank") <= per_route)
            .select(*ROUTE, "rank", "trip_id", "vendor_id", "pickup_time", "trip_distance", "duration_minutes", "fare_amount",
                    "fare_per_mile", "route_avg_fare_per_mile", "fare_per_mile_deviation", "route_trip_count"))


def top_anomalies(scored: DataFrame, k: int = 20) -> DataFrame:
    """Flagged trips by forest score, highest first; the score shown to 4 places."""
    return (scored.where(F.col("iso_forest_flag"))
            .orderBy(F.desc("iso_forest_score"), "trip_id").limit(k)
            .select("PULocationID", "DOLocationID", "trip_distance", "speed_mph", "fare_per_mile",
                    round_half("iso_forest_score", 4).alias("unusualness_score")))


def pickup_hotspots(features: DataFrame, k: int = 15) -> DataFrame:
    return (features.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("trips"), "PULocationID").limit(k))


def vendor_comparison(features: DataFrame) -> DataFrame:
    return (features.groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_half(exact_mean("fare_amount"), 2).alias("avg_fare"),
                 round_half(exact_mean("tip_amount"), 2).alias("avg_tip"))
            .orderBy(F.desc("trips"), F.asc_nulls_last("vendor_id")))


def top_fares(features: DataFrame, k: int = 20) -> DataFrame:
    return (features.orderBy(F.desc_nulls_last("fare_amount"), "trip_id").limit(k)
            .select(*ROUTE, "trip_distance", "fare_amount", "total_amount"))


def longest_trips(features: DataFrame, k: int = 20) -> DataFrame:
    return (features.orderBy(F.desc_nulls_last("trip_distance"), "trip_id").limit(k)
            .select(*ROUTE, "trip_distance", "duration_minutes", "fare_amount"))


def order_by_pickup(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Total order by pickup time, ties by trip id; optionally only the first rows."""
    out = df.orderBy(F.asc_nulls_last("pickup_time"), "trip_id")
    return out.limit(limit) if limit is not None else out


def distinct_routes(features: DataFrame) -> DataFrame:
    return features.agg(F.count_distinct(*ROUTE).alias("routes"))


def baseline_coverage(features: DataFrame, min_trips: int = 5) -> DataFrame:
    """Rows without a reliable route baseline, and the NULL deviations they cause."""
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("route_trip_count") < min_trips).alias("thin_route_rows"),
        F.count_if(F.col("fare_per_mile_deviation").isNull()).alias("null_deviation_rows"),
    ).select(
        "total_rows", "thin_route_rows",
        pct("thin_route_rows", "total_rows").alias("thin_route_pct"),
        "null_deviation_rows",
    )


def exclusion_counts(excluded: DataFrame) -> DataFrame:
    return (excluded.groupBy("reason_excluded").agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("trips"), "reason_excluded"))


def excluded_by_hour(excluded: DataFrame) -> DataFrame:
    """When trips that are set aside occur, for each reason."""
    return (excluded.groupBy("reason_excluded", F.col(HOUR).cast("long").alias(HOUR)).agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("reason_excluded", HOUR))


def top_excluded(excluded: DataFrame, k: int = 15) -> DataFrame:
    return (excluded.orderBy(F.desc_nulls_last("fare_amount"), "trip_id").limit(k)
            .select("trip_id", "vendor_id", "hour_of_day", "trip_distance", "fare_amount",
                    *ROUTE, "reason_excluded"))


def passenger_summary(landed: DataFrame) -> DataFrame:
    """Per passenger count (NULL is a group) over every landed record, repeats included."""
    return (landed.groupBy(F.col("passenger_count").cast("long").alias("passenger_count"))
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 round_half(exact_mean("fare_amount"), 2).alias("avg_fare"),
                 round_half(exact_mean("trip_distance"), 2).alias("avg_distance"))
            .orderBy(F.desc("total_trips"), F.asc_nulls_last("passenger_count")))


def overview(features: DataFrame, excluded: DataFrame | None, scored: DataFrame | None,
             flag: str = "iso_forest_flag") -> DataFrame:
    """Headline counts; an absent excluded table counts 0, an absent scored table NULL."""
    out = features.agg(F.count(F.lit(1)).alias("trips_analyzed"),
                       F.count_distinct(*ROUTE).alias("distinct_routes"))
    set_aside = (excluded.agg(F.count(F.lit(1)).alias("set_aside")) if excluded is not None
                 else features.sparkSession.range(1).select(F.lit(0).cast("long").alias("set_aside")))
    flagged = (scored.agg(F.count_if(F.col(flag)).alias("flagged_unusual")) if scored is not None
               else features.sparkSession.range(1).select(F.lit(None).cast("long").alias("flagged_unusual")))
    return (out.crossJoin(set_aside).crossJoin(flagged)
            .select("trips_analyzed", "set_aside", "flagged_unusual", "distinct_routes"))


# Reference SQL (DuckDB dialect) for each report over a ``trip_records`` view.
# Sums and means of money are exact decimals in both engines, and ``+ 0.0``
# turns DuckDB's negative zero into zero.
_F = f"WITH features AS ({FEATURES_SQL})"
_X = f"WITH excluded AS ({EXCLUDED_SQL})"


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE) / count({c})"


def _r(x: str, n: int) -> str:
    return f"round(({x}) * {10 ** n}) / {10 ** n}" if n else f"round({x})"


EXECUTIVE_SUMMARY_SQL = f"""{_F}
SELECT CAST(count(*) AS BIGINT) AS total_trips,
       round(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)) AS total_revenue,
       {_r(_mean('fare_amount'), 2)} AS avg_fare,
       {_r(_mean('trip_distance'), 2)} AS avg_distance_miles
FROM features"""

REVENUE_BY_HOUR_SQL = f"""{_F}
SELECT hour_of_day, round(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE)) AS revenue
FROM features GROUP BY hour_of_day ORDER BY hour_of_day"""

AVG_TIP_BY_HOUR_SQL = f"""{_F}
SELECT hour_of_day, {_r(_mean('tip_amount'), 2)} AS avg_tip
FROM features GROUP BY hour_of_day ORDER BY hour_of_day"""

BUSIEST_HOURS_SQL = f"""{_F}
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM features GROUP BY hour_of_day ORDER BY hour_of_day"""

AVG_SPEED_BY_HOUR_SQL = f"""{_F}
SELECT hour_of_day, {_r(_mean('speed_mph'), 1)} AS avg_speed
FROM features GROUP BY hour_of_day ORDER BY hour_of_day"""

POPULAR_ROUTES_SQL = f"""{_F}
SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips,
       {_r(_mean('fare_amount'), 2)} AS avg_fare
FROM features GROUP BY PULocationID, DOLocationID
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20"""

EXPENSIVE_ROUTES_SQL = f"""
SELECT PULocationID, DOLocationID, route_trip_count, route_avg_fare_per_mile AS avg_fare_per_mile
FROM ({ROUTE_FARE_BASELINES_SQL}) AS routes WHERE has_reliable_route_baseline
ORDER BY avg_fare_per_mile DESC, PULocationID, DOLocationID LIMIT 20"""

EXCLUDED_BY_HOUR_SQL = f"""
SELECT reason_excluded, CAST(hour_of_day AS BIGINT) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM ({EXCLUDED_SQL}) AS excluded GROUP BY ALL ORDER BY ALL"""

ROUTE_DEVIATION_EXTREMES_SQL = f"""{_F}
SELECT PULocationID, DOLocationID, CAST(row_number() OVER (
           PARTITION BY PULocationID, DOLocationID ORDER BY abs(fare_per_mile_deviation) DESC, trip_id) AS INTEGER) AS rank,
       trip_id, vendor_id, pickup_time, trip_distance, duration_minutes, fare_amount, fare_per_mile,
       route_avg_fare_per_mile, fare_per_mile_deviation, route_trip_count
FROM features WHERE has_reliable_route_baseline QUALIFY rank <= 5"""

PICKUP_HOTSPOTS_SQL = f"""{_F}
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips
FROM features GROUP BY PULocationID ORDER BY trips DESC, PULocationID LIMIT 15"""

VENDOR_COMPARISON_SQL = f"""{_F}
SELECT vendor_id, CAST(count(*) AS BIGINT) AS trips,
       {_r(_mean('fare_amount'), 2)} AS avg_fare, {_r(_mean('tip_amount'), 2)} AS avg_tip
FROM features GROUP BY vendor_id ORDER BY trips DESC, vendor_id"""

TOP_FARES_SQL = f"""{_F}
SELECT PULocationID, DOLocationID, trip_distance, fare_amount, total_amount
FROM features ORDER BY fare_amount DESC, trip_id LIMIT 20"""

LONGEST_TRIPS_SQL = f"""{_F}
SELECT PULocationID, DOLocationID, trip_distance, duration_minutes, fare_amount
FROM features ORDER BY trip_distance DESC, trip_id LIMIT 20"""

FIRST_TRIPS_PREVIEW_SQL = f"""{_F}
SELECT * FROM features ORDER BY pickup_time, trip_id LIMIT 10"""

DISTINCT_ROUTES_SQL = f"""{_F}
SELECT CAST(count(*) AS BIGINT) AS routes
FROM (SELECT DISTINCT PULocationID, DOLocationID FROM features)"""

BASELINE_COVERAGE_SQL = f"""{_F}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE route_trip_count < 5) AS BIGINT) AS thin_route_rows,
       100.0 * count(*) FILTER (WHERE route_trip_count < 5) / nullif(count(*), 0) AS thin_route_pct,
       CAST(count(*) FILTER (WHERE fare_per_mile_deviation IS NULL) AS BIGINT) AS null_deviation_rows
FROM features"""

EXCLUSION_COUNTS_SQL = f"""{_X}
SELECT reason_excluded, CAST(count(*) AS BIGINT) AS trips
FROM excluded GROUP BY reason_excluded ORDER BY trips DESC, reason_excluded"""

TOP_EXCLUDED_SQL = f"""{_X}
SELECT trip_id, vendor_id, hour_of_day, trip_distance, fare_amount, PULocationID, DOLocationID,
       reason_excluded
FROM excluded ORDER BY fare_amount DESC, trip_id LIMIT 15"""

PASSENGER_SUMMARY_SQL = f"""
SELECT passenger_count, CAST(count(*) AS BIGINT) AS total_trips,
       {_r(_mean('fare_amount'), 2)} AS avg_fare, {_r(_mean('trip_distance'), 2)} AS avg_distance
FROM landed_trips GROUP BY passenger_count ORDER BY total_trips DESC, passenger_count"""

FARE_PER_MILE_HISTOGRAM_SQL = f"""{_F},
cut AS (SELECT quantile_cont(fare_per_mile, 0.99) AS q FROM features),
kept AS (SELECT fare_per_mile AS x FROM features, cut WHERE fare_per_mile < q),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM kept),
raw AS (SELECT lo, hi, (hi - lo) / 40.0 AS r, pow(10.0, floor(log10((hi - lo) / 40.0))) AS base FROM bounds),
steps AS (
  SELECT lo, CASE WHEN hi - lo <= 0 THEN 1.0
                  WHEN (hi - lo) / base <= 40 THEN base
                  WHEN (hi - lo) / (base * 2) <= 40 THEN base * 2
                  WHEN (hi - lo) / (base * 5) <= 40 THEN base * 5
                  ELSE base * 10 END AS step
  FROM raw),
params AS (SELECT step, floor(lo / step) * step AS start FROM steps)
SELECT start + b * step AS bin_start, start + (b + 1) * step AS bin_end, CAST(count(*) AS BIGINT) AS trips
FROM (SELECT floor((x - start) / step) AS b, step, start FROM kept, params)
GROUP BY b, step, start ORDER BY bin_start"""
