"""Jobs store their tables where the caller says, and a rerun replaces them."""

import pytest
from pyspark.sql import functions as F

from tripscope.plans import catalog, jobs
from tripscope.sources.tables import read_named, write_table

from .helpers import plan_text


def test_a_rerun_replaces_the_stored_features_and_an_empty_month_gives_an_empty_table(spark, sf0001, scratch):
    out, folder = f"{scratch}/out", f"{scratch}/month"
    first = jobs.build_trip_features(spark, sf0001, out=out)
    trips, columns = first.count(), first.columns
    times = [r[0] for r in first.select("pickup_time").collect()]
    assert trips > 0 and times == sorted(times)
    coverage = spark.read.parquet(f"{out}/baseline_coverage.parquet")
    assert coverage.count() == 1

    write_table(read_named(spark, sf0001, "trip_records").limit(0), f"{folder}/trip_records.parquet")
    again = jobs.build_trip_features(spark, folder, out=out)
    assert again.count() == 0 and again.columns == columns
    assert spark.read.parquet(f"{out}/features.parquet").count() == 0


def test_scored_trips_are_stored_with_their_counts(spark, sf0001, scratch):
    scored = jobs.score_trips_with_model(spark, sf0001, out=scratch)
    flagged = scored.where("iso_forest_flag").count()
    sides = {r["side"]: r for r in spark.read.parquet(f"{scratch}/split_summary.parquet").collect()}
    assert sides["validation"]["rows"] == scored.count()
    assert sides["train"]["last_pickup"] < sides["validation"]["first_pickup"]
    agreement = spark.read.parquet(f"{scratch}/method_agreement.parquet")
    assert agreement.count() > 0 and flagged > 0


def test_an_audit_keeps_only_the_scored_trips_and_the_columns_it_needs(spark, sf0001):
    spark.catalog.clearCache()
    lift = jobs.control_lift(spark, sf0001)
    assert lift.first()["flagged_rows"] > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 1
    assert "tolls_amount" not in plan_text(lift)
    spark.catalog.clearCache()


def test_explained_trips_carry_the_score_that_the_forest_gives(spark, sf0001, scratch):
    from tripscope.operators.forest import ForestModel
    explained = jobs.explain_trips(spark, sf0001, out=scratch)
    model = ForestModel(spark, spark.read.parquet(f"{scratch}/forest_nodes.parquet"))
    again = model.score(explained.withColumnRenamed("iso_forest_score", "stored_score"))
    assert again.where(F.abs(F.col("stored_score") - F.col("iso_forest_score")) > 1e-9).count() == 0


def test_named_reports_match_their_jobs(spark, sf0001):
    names = [r.name for r in catalog.available_reports(spark).collect()]
    assert "popular_routes" in names
    assert catalog.run_named_query(spark, sf0001, "popular_routes").collect() == jobs.popular_routes(spark, sf0001).collect()
    with pytest.raises(KeyError):
        catalog.run_named_query(spark, sf0001, "no such report")
