"""The feature and excluded tables: hand-made boundary rows and the DuckDB reference."""

from datetime import datetime, timedelta

import pytest

from tripscope.operators import features as feat
from tripscope.sources.tables import read_named

from .helpers import assert_same, duck, plan_text

SCHEMA = ("trip_id bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, fare_amount double, "
          "total_amount double, tip_amount double, tolls_amount double, congestion_surcharge double")
T0 = datetime(2024, 1, 10, 8, 0, 0)


def trip(i, distance=2.0, fare=10.0, total=None, pu=1, do=2, pickup=T0, minutes=10, dropoff="auto"):
    drop = pickup + timedelta(minutes=minutes) if dropoff == "auto" else dropoff
    return (i, 1, pickup, drop, 1, distance, pu, do, fare, total if total is not None else fare + 3.0, 1.0, 0.0, 2.5)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r["trip_id"] for r in df.select("trip_id").collect())


def test_distance_threshold_and_reasons(spark):
    raw = frame(spark, [trip(1, distance=0.1), trip(2, distance=0.11),
                        trip(3, distance=0.0, pu=264, fare=5000.0),
                        trip(4, distance=None), trip(5, distance=None, do=265)])
    assert ids(feat.build_features(raw)) == [2]
    ex = {r["trip_id"]: r["reason_excluded"] for r in feat.excluded_trips(raw).collect()}
    assert ex == {1: "near_zero_distance", 3: "near_zero_distance", 5: "reserved_zone_code"}


def test_zero_fare_lands_in_neither_table(spark):
    raw = frame(spark, [trip(1, fare=0.0, distance=0.05), trip(2, fare=0.0)])
    assert ids(feat.build_features(raw)) == []
    assert ids(feat.excluded_trips(raw)) == []


def test_window_edges(spark):
    raw = frame(spark, [trip(1, pickup=datetime(2024, 1, 31, 23, 59, 59)),
                        trip(2, pickup=datetime(2024, 2, 1, 0, 0, 0)),
                        trip(3, pickup=datetime(2024, 1, 1, 0, 0, 0)),
                        trip(4, pickup=datetime(2023, 12, 31, 23, 59, 59))])
    assert ids(feat.build_features(raw)) == [1, 3]


def test_duration_boundaries(spark):
    raw = frame(spark, [trip(1, pickup=datetime(2024, 1, 5, 0, 0, 59), dropoff=datetime(2024, 1, 5, 0, 1, 1)),
                        trip(2, pickup=datetime(2024, 1, 5, 0, 0, 1), dropoff=datetime(2024, 1, 5, 0, 0, 59))])
    out = feat.build_features(raw).collect()
    assert [(r["trip_id"], r["duration_minutes"]) for r in out] == [(1, 1)]


def test_route_baseline_is_ratio_of_sums(spark):
    raw = frame(spark, [trip(1, distance=1.0, fare=10.0), trip(2, distance=9.0, fare=20.0)])
    rows = feat.build_features(raw).collect()
    assert {r["route_avg_fare_per_mile"] for r in rows} == {3.0}


def test_reliability_needs_five_trips(spark):
    rows = [trip(i, pu=1, do=2) for i in range(4)] + [trip(10 + i, pu=3, do=4) for i in range(5)]
    out = {r["trip_id"]: r for r in feat.build_features(frame(spark, rows)).collect()}
    thin, thick = out[0], out[10]
    assert thin["fare_per_mile_deviation"] is None and thin["fare_per_mile_deviation_imputed"] == 0.0
    assert thin["has_reliable_route_baseline"] is False and thin["route_trip_count"] == 4
    assert thick["has_reliable_route_baseline"] is True and thick["fare_per_mile_deviation"] == 0.0


def test_sunday_weekday_and_columns(spark):
    raw = frame(spark, [trip(1, pickup=datetime(2024, 1, 7, 15, 30))])
    f = feat.build_features(raw)
    assert tuple(f.columns) == feat.FEATURE_COLUMNS
    r = f.first()
    assert (r["day_of_week"], r["hour_of_day"]) == (7, 15)


def test_missing_column_fails(spark):
    raw = frame(spark, [trip(1)]).drop("tip_amount")
    with pytest.raises(feat.MissingColumnsError):
        feat.build_features(raw)


def test_route_join_gives_the_same_rows_with_and_without_broadcast(spark):
    raw = frame(spark, [trip(i, pu=1 + i % 3) for i in range(20)])
    small = sorted(feat.build_features(raw).collect())
    assert len(small) == 20
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = feat.build_features(raw)
        assert "BroadcastHashJoin" not in plan_text(shuffled)
        assert sorted(shuffled.collect()) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name,sql", [("features", feat.FEATURES_SQL), ("excluded", feat.EXCLUDED_SQL)])
def test_matches_reference_sql(spark, sf001, name, sql):
    raw = read_named(spark, sf001, "trip_records")
    got = (feat.build_features(raw) if name == "features" else feat.excluded_trips(raw)).toPandas()
    assert_same(got, duck(sf001).execute(sql).df())


def test_feature_scan_prunes_and_pushes_filters(spark, sf001):
    raw = read_named(spark, sf001, "trip_records")
    plan = plan_text(feat.build_features(raw))
    assert "GreaterThan(trip_distance,0.1)" in plan and "Not(In(PULocationID, [264,265]))" in plan
    assert "RatecodeID" not in plan and "Airport_fee" not in plan
    # The trips themselves are never shuffled: the route statistics are broadcast to them.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trips_stay_where_they_were_read_if_there_are_few_routes(spark):
    raw = frame(spark, [trip(i, pu=i % 7, do=1) for i in range(70)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # far less than Spark's guess at the size of any table
    try:
        plan = plan_text(feat.build_features(raw))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert feat.has_few_routes(raw, most=7) and not feat.has_few_routes(raw, most=6)
