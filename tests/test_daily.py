"""Daily features, sketches and bitmaps against plain computations over the trips."""

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators import daily
from tripscope.operators.drift import MONITORED_FEATURES
from tripscope.plans import daily_jobs, jobs
from tripscope.sources.tables import read_named, write_table


@pytest.fixture(scope="module")
def kept(spark, sf0001):
    return jobs.features(spark, sf0001).toPandas().assign(day=lambda f: f.pickup_time.dt.date)


def by_trip(df):
    return sorted(df.collect(), key=lambda r: r.trip_id)


def test_trips_are_compared_with_earlier_days_only(spark, sf0001, kept):
    stored = daily_jobs.daily_feature_store(spark, sf0001).toPandas().set_index("trip_id")
    assert sorted(stored.index) == sorted(kept.trip_id)
    for trip in kept.itertuples():
        past = kept[(kept.PULocationID == trip.PULocationID) & (kept.DOLocationID == trip.DOLocationID) & (kept.day < trip.day)]
        row = stored.loc[trip.trip_id]
        assert row.known_trips == len(past) and row.pickup_date == trip.day
        if len(past):
            assert abs(row.known_fare_per_mile - past.fare_amount.sum() / past.trip_distance.sum()) < 0.00501
        assert (row.known_deviation == row.known_deviation) == (len(past) >= 5)


def test_redoing_a_day_replaces_its_rows_and_no_others(spark, sf0001, scratch):
    table, out = f"{scratch}/trip_records.parquet", f"{scratch}/out"
    trips = read_named(spark, sf0001, "trip_records")
    write_table(trips, table)
    before = by_trip(daily_jobs.daily_feature_store(spark, scratch, out=out))
    assert by_trip(daily_jobs.daily_feature_store(spark, scratch, out=out, day="2024-01-10")) == before

    # Made-up changes: the 10th has no trips any more, and those of the 12th cost twice as much.
    day = F.to_date("tpep_pickup_datetime")
    changed = trips.where(day != "2024-01-10").withColumn(
        "fare_amount", F.when(day == "2024-01-12", F.col("fare_amount") * 2).otherwise(F.col("fare_amount")))
    write_table(changed, f"{scratch}/new/trip_records.parquet")
    files = {f for f, _, _ in os.walk(f"{out}/features.parquet")}
    daily_jobs.daily_feature_store(spark, f"{scratch}/new", out=out, day="2024-01-10")
    after = by_trip(daily_jobs.daily_feature_store(spark, f"{scratch}/new", out=out, day="2024-01-12"))
    untouched = lambda rows: [r for r in rows if r.pickup_date not in (date(2024, 1, 10), date(2024, 1, 12))]
    assert untouched(after) == untouched(before) and {f for f, _, _ in os.walk(f"{out}/features.parquet")} == files
    assert not [r for r in after if r.pickup_date == date(2024, 1, 10)]
    old = {r.trip_id: r.fare_amount for r in before}
    assert all(abs(r.fare_amount - 2 * old[r.trip_id]) < 1e-9 for r in after if r.pickup_date == date(2024, 1, 12))


def test_a_question_about_a_week_reads_that_week(spark, sf0001, scratch):
    daily_jobs.daily_feature_store(spark, sf0001, out=scratch)
    stored = spark.read.parquet(f"{scratch}/features.parquet")
    week = stored.where(F.col("pickup_date").between("2024-01-08", "2024-01-14"))
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_weeks_compare_as_their_trips_do(spark, sf001):
    features = jobs.features(spark, sf001)
    trips = features.toPandas()
    weeks = trips.pickup_time.dt.date.map(lambda d: d - timedelta(days=d.weekday()))
    got = daily_jobs.drift_between_weeks(spark, sf001).collect()
    mondays = sorted(set(weeks))
    assert {(r.reference_week, r.current_week, r.feature) for r in got} == {
        (a, b, f) for a in mondays for b in mondays if a < b for f in MONITORED_FEATURES}
    for r in got:
        for week, rows, shares in ((r.reference_week, r.reference_rows, r.reference_shares), (r.current_week, r.current_rows, r.current_shares)):
            values = trips.loc[weeks == week, r.feature].to_numpy()
            counts = np.diff([(values < e).sum() for e in r.edges])
            assert rows == len(values) and np.abs(counts / rows - shares).max() < 0.005
        assert r.edges[0] == -np.inf and r.edges[-1] == np.inf


def test_merged_sketches_keep_their_accuracy(spark):
    # Values with ties and a long tail, more than the sketches hold.
    rows = spark.range(400_000).select(F.floor(F.exp(F.randn(7) * 2) * 10).alias("x"), (F.col("id") % 31).alias("day"))
    rows = rows.select("x", F.date_add(F.lit("2024-01-01"), F.col("day").cast("int")).cast("timestamp_ntz").alias("pickup_time")).persist()
    sketch = daily.feature_sketches(rows, ["x"]).agg(F.kll_merge_agg_double("sketch").alias("s"))
    values = np.array(sketch.select(daily.evenly_spaced_values(F.col("s")).alias("v")).first()["v"])
    x = np.sort(rows.select("x").toPandas().x.to_numpy())
    for edge in np.unique(values):
        assert abs((values < edge).mean() - np.searchsorted(x, edge) / len(x)) < 0.0025
    rows.unpersist()


def test_every_range_of_days_has_its_exact_routes(spark, sf0001, kept):
    got = {(r.first_day, r.last_day): (r.trips, r.routes) for r in daily_jobs.routes_by_date_range(spark, sf0001).collect()}
    assert len(got) == 496
    for (first, last), counts in got.items():
        within = kept[(kept.day >= first) & (kept.day <= last)]
        assert counts == (len(within), len(within[["PULocationID", "DOLocationID"]].drop_duplicates()))


def test_zone_numbers_of_any_size_and_sign_stay_apart(spark):
    zones = [-200, -1, 0, 180, 181, 265, 32768, 2**31 - 1]
    rows = [(a, b) for a in zones for b in zones] * 2
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int").withColumn("pickup_time", F.lit("2024-01-05").cast("timestamp_ntz"))
    got = daily.routes_by_date_range(daily.route_bitmaps(trips), "2024-01-04", "2024-01-05").orderBy("first_day", "last_day").collect()
    assert [(r.trips, r.routes) for r in got] == [(0, 0), (128, 64), (128, 64)]
