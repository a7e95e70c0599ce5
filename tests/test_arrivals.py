"""Arriving trips are scored from past trips alone, whatever the micro-batches and stops."""

import os

from pyspark.sql import functions as F

from tripscope.operators import split
from tripscope.operators.forest import ForestModel
from tripscope.plans import jobs, stream_jobs
from tripscope.sources.tables import read_named, write_table
from tripscope.streaming import scoring


def month_in_files(spark, sf0001, folder, parts):
    """The month's trips as a table of several files, and the forest beside it."""
    write_table(read_named(spark, sf0001, "forest_nodes"), f"{folder}/forest_nodes.parquet")
    trips = read_named(spark, sf0001, "trip_records")
    trips.repartition(parts, "trip_id").write.parquet(f"{folder}/trip_records.parquet")
    return trips


def rows(df):
    return sorted(df.collect(), key=lambda r: r.trip_id)


def test_arriving_trips_match_a_plain_computation_and_any_batching(spark, sf0001, scratch):
    month_in_files(spark, sf0001, scratch, 5)
    one = stream_jobs.score_arriving_trips(spark, scratch, out=f"{scratch}/one")
    many = stream_jobs.score_arriving_trips(spark, scratch, out=f"{scratch}/many", max_files=1)
    assert rows(one) == rows(many) and one.count() > 0

    f = jobs.features(spark, scratch).toPandas()
    tags = split.train_validation_split(jobs.features(spark, scratch)).toPandas().set_index("trip_id").side
    past = f[f.trip_id.map(tags) == split.TRAIN]
    groups = {route: (len(g), round(round(g.fare_amount.sum(), 2) / round(g.trip_distance.sum(), 2) * 100) / 100)
              for route, g in past.groupby(["PULocationID", "DOLocationID"])}
    arrived = f[f.trip_id.map(tags) == split.VALIDATION].set_index("trip_id")
    scored = one.toPandas().set_index("trip_id")
    assert sorted(scored.index) == sorted(arrived.index)
    for trip, row in scored.iterrows():
        known, fare = groups.get((row.PULocationID, row.DOLocationID), (0, None))
        assert row.known_trips == known
        assert (fare is None) == (row.known_fare_per_mile != row.known_fare_per_mile)
        if known >= 5:
            assert abs(row.deviation - (arrived.fare_per_mile[trip] - fare)) < 0.006
        else:
            assert row.deviation != row.deviation


def test_a_later_run_scores_only_new_files_against_the_stored_past(spark, sf0001, scratch):
    trips = month_in_files(spark, sf0001, scratch, 3)
    first = rows(stream_jobs.score_arriving_trips(spark, scratch, out=f"{scratch}/out"))
    limits = spark.read.parquet(f"{scratch}/out/limits.parquet").first()
    # Made-up trips: the month's last ones again under new ids, ten times as dear.
    more = (trips.where(F.col("tpep_pickup_datetime") > "2024-01-30")
            .withColumns({"trip_id": F.col("trip_id") + 10**15, "fare_amount": F.col("fare_amount") * 10}))
    more.write.mode("append").parquet(f"{scratch}/trip_records.parquet")
    again = rows(stream_jobs.score_arriving_trips(spark, scratch, out=f"{scratch}/out"))
    assert [r for r in again if r.trip_id < 10**15] == first
    assert len(again) > len(first) and len({r.trip_id for r in again}) == len(again)
    assert spark.read.parquet(f"{scratch}/out/limits.parquet").first() == limits


def test_without_past_trips_every_trip_is_scored_and_none_flagged(spark, sf0001, scratch):
    month_in_files(spark, sf0001, scratch, 1)
    trips = stream_jobs.rated(read_named(spark, scratch, "trip_records"))
    scoring.learn(trips.limit(0), read_named(spark, scratch, "forest_nodes"), f"{scratch}/past")
    history = scoring.StoredHistory(spark, f"{scratch}/past")
    scored = history.score(history.later_trips(trips))
    assert scored.count() == trips.count()
    assert scored.where("iso_forest_flag IS NOT NULL OR known_trips > 0").count() == 0
    assert isinstance(history.model, ForestModel) and os.path.exists(f"{scratch}/past/limits.parquet")
