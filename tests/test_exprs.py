"""Boundary cases of the scalar expressions whose naive Spark spelling differs."""

from datetime import datetime

from pyspark.sql import functions as F

from tripscope.functions.exprs import iso_weekday, minutes_between, nice_step, round_half
from tripscope.functions.exprs import epoch_micros, from_epoch_micros, nearest_whole

from .helpers import plan_text


def test_scaled_rounding_follows_double_arithmetic(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (2.5,), (-2.5,), (12.344999,)], "x double")
    got = [r[0] for r in df.select(round_half("x", 2)).collect()]
    assert got == [1.0, 0.28, 2.5, -2.5, 12.34]
    got0 = [r[0] for r in df.select(round_half("x", 0)).collect()]
    assert got0 == [1.0, 0.0, 3.0, -3.0, 12.0]


def test_minutes_count_boundaries_crossed(spark):
    rows = [(datetime(2024, 1, 1, 0, 0, 59), datetime(2024, 1, 1, 0, 1, 1)),
            (datetime(2024, 1, 1, 0, 0, 1), datetime(2024, 1, 1, 0, 0, 59)),
            (datetime(2024, 1, 31, 23, 59, 0), datetime(2024, 2, 1, 0, 2, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, 0, 3]


def test_rounding_equals_round_for_any_double_and_makes_no_decimals(spark):
    values = [0.49999999999999994, 0.5, -0.5, -0.2, 1.5, -2.5, 2.0**52 + 1, -1e300, 4503599627370495.5, 0.0,
              float("inf"), float("-inf"), float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    both = df.select(nearest_whole(F.col("x")).alias("got"), F.round("x", 0).alias("want"))
    assert both.where(~F.col("got").eqNullSafe(F.col("want"))).count() == 0
    assert "round(" not in plan_text(df.select(round_half("x", 2)))


def test_minutes_before_1970_and_in_any_session_time_zone(spark):
    rows = [(datetime(1969, 12, 31, 23, 58, 59, 500000), datetime(1970, 1, 1, 0, 0, 0)),
            (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1969, 12, 31, 23, 59, 59, 900000)),
            (datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [2, 0, 62]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_iso_weekday_sunday_is_seven(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 7, 12),), (datetime(2024, 1, 8, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(iso_weekday("t")).collect()] == [7, 1]


def test_epoch_micros_round_trip(spark):
    t = datetime(2024, 1, 25, 13, 45, 7, 123456)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    row = df.select(epoch_micros("t").alias("m")).select("m", from_epoch_micros("m").alias("back")).first()
    assert row["back"] == t
    assert row["m"] == int((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_nice_step_is_one_two_or_five_times_power_of_ten(spark):
    df = spark.createDataFrame([(0.0,), (40.0,), (41.0,), (3.0,), (0.05,)], "span double")
    got = [r[0] for r in df.select(nice_step(F.col("span"), 40)).collect()]
    assert got == [1.0, 1.0, 2.0, 0.1, 0.002]
