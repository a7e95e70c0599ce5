"""Reports, splits, statistics and drift against their DuckDB reference SQL at sf0.01."""

import re

import pytest

from tripscope.operators import dedup, drift, reports, split, zscore
from tripscope.plans import catalog, jobs, stream_jobs
from tripscope.sources import tables, unify

from .helpers import assert_same, duck, plan_text

CASES = {
    "executive_summary": (jobs.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    "revenue_by_hour": (jobs.revenue_by_hour, reports.REVENUE_BY_HOUR_SQL),
    "avg_tip_by_hour": (jobs.avg_tip_by_hour, reports.AVG_TIP_BY_HOUR_SQL),
    "busiest_hours": (jobs.busiest_hours, reports.BUSIEST_HOURS_SQL),
    "avg_speed_by_hour": (jobs.avg_speed_by_hour, reports.AVG_SPEED_BY_HOUR_SQL),
    "popular_routes": (jobs.popular_routes, reports.POPULAR_ROUTES_SQL),
    "expensive_routes": (jobs.expensive_routes, reports.EXPENSIVE_ROUTES_SQL),
    "pickup_hotspots": (jobs.pickup_hotspots, reports.PICKUP_HOTSPOTS_SQL),
    "vendor_comparison": (jobs.vendor_comparison, reports.VENDOR_COMPARISON_SQL),
    "top_fares": (jobs.top_fares, reports.TOP_FARES_SQL),
    "longest_trips": (jobs.longest_trips, reports.LONGEST_TRIPS_SQL),
    "first_trips_preview": (jobs.first_trips_preview, reports.FIRST_TRIPS_PREVIEW_SQL),
    "distinct_routes": (jobs.distinct_routes, reports.DISTINCT_ROUTES_SQL),
    "baseline_coverage": (jobs.baseline_coverage, reports.BASELINE_COVERAGE_SQL),
    "exclusion_counts": (jobs.exclusion_counts, reports.EXCLUSION_COUNTS_SQL),
    "excluded_by_hour": (jobs.excluded_by_hour, reports.EXCLUDED_BY_HOUR_SQL),
    "route_deviation_extremes": (jobs.route_deviation_extremes, reports.ROUTE_DEVIATION_EXTREMES_SQL),
    "top_excluded": (jobs.top_excluded, reports.TOP_EXCLUDED_SQL),
    "passenger_summary": (jobs.passenger_summary, reports.PASSENGER_SUMMARY_SQL),
    "fare_per_mile_histogram": (jobs.fare_per_mile_histogram, reports.FARE_PER_MILE_HISTOGRAM_SQL),
    "route_fare_baselines": (jobs.route_fare_baselines, None),
    "train_validation_split": (jobs.train_validation_split, split.TRAIN_VALIDATION_SPLIT_SQL),
    "split_summary": (jobs.split_summary, split.SPLIT_SUMMARY_SQL),
    "feature_stats": (jobs.feature_stats, zscore.FEATURE_STATS_SQL),
    "quantile_edges": (jobs.quantile_edges, drift.QUANTILE_EDGES_SQL),
    "feature_psi": (jobs.feature_psi, drift.FEATURE_PSI_SQL),
    "weekday_shares": (jobs.weekday_shares, drift.WEEKDAY_SHARES_SQL),
    "unify_trip_sources": (jobs.unify_trip_sources, unify.UNIFY_TRIP_SOURCES_SQL),
    "dedup_trip_messages": (stream_jobs.dedup_trip_messages, dedup.DEDUP_TRIP_MESSAGES_SQL),
    "duplicate_count": (jobs.duplicate_count, dedup.DUPLICATE_COUNT_SQL),
    "message_range_checks": (jobs.message_range_checks, dedup.MESSAGE_RANGE_CHECKS_SQL),
    "quarantined_messages": (jobs.quarantined_messages, dedup.QUARANTINED_MESSAGES_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con, name):
    fn, sql = CASES[name]
    if sql is None:
        from tripscope.operators.features import ROUTE_FARE_BASELINES_SQL as sql
    assert_same(fn(spark, sf001).toPandas(), con.execute(sql).df())


def test_split_sides_do_not_overlap(spark, sf001):
    rows = {r["side"]: r for r in jobs.split_summary(spark, sf001).collect()}
    assert rows["train"]["last_pickup"] < rows["validation"]["first_pickup"]


def test_approx_cut_is_close_to_exact(spark, sf001):
    exact = {r["side"]: r["rows"] for r in jobs.split_summary(spark, sf001).collect()}["train"]
    approx = jobs.approx_train_cut(spark, sf001).first()
    n = jobs.features(spark, sf001).count()
    assert abs(approx["train_rows"] - exact) <= 0.001 * n + 200


def test_drift_report_shapes(spark, sf001):
    wide = jobs.drift_report(spark, sf001)
    assert wide.columns == ["feature", "psi_real", "verdict_real", "psi_shift_20pct", "verdict_shift_20pct",
                            "psi_shift_35pct", "verdict_shift_35pct", "psi_shift_50pct", "verdict_shift_50pct"]
    rows = {r["feature"]: r for r in wide.collect()}
    assert set(rows) == set(drift.MONITORED_FEATURES)
    for f in ("trip_distance", "duration_minutes", "speed_mph"):
        assert rows[f]["psi_shift_50pct"] == pytest.approx(rows[f]["psi_real"])
    assert rows["fare_per_mile"]["psi_shift_50pct"] > rows["fare_per_mile"]["psi_real"]
    long = drift.drift_report_long(wide)
    assert long.count() == 24


def test_sample_is_exact_size_and_partition_free(spark, sf001):
    from tripscope.operators.sampling import sample_rows
    f = jobs.features(spark, sf001)
    a = sample_rows(f, n=500, seed=1)
    b = sample_rows(f.repartition(5), n=500, seed=1)
    ida = sorted(r[0] for r in a.select("trip_id").collect())
    assert len(ida) == 500 and len(set(ida)) == 500
    assert ida == sorted(r[0] for r in b.select("trip_id").collect())


@pytest.mark.parametrize("job", [jobs.busiest_hours, jobs.executive_summary, jobs.top_fares, jobs.expensive_routes])
def test_reports_read_the_trips_once(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "Join" not in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_every_listed_report_runs(spark, sf0001):
    for row in catalog.available_reports(spark).collect():
        assert catalog.run_named_query(spark, sf0001, row.name).columns
    with pytest.raises(KeyError):
        catalog.run_named_query(spark, sf0001, "no such report")


def test_top_anomalies_takes_flagged_trips_by_score(spark):
    rows = [(i, 1, 2, 3.0, 10.0, 4.0, score, flag) for i, (score, flag) in enumerate([(0.71234, True), (0.9, False), (0.8, True), (0.8, True)])]
    scored = spark.createDataFrame(rows, "trip_id long, PULocationID int, DOLocationID int, trip_distance double, speed_mph double, "
                                         "fare_per_mile double, iso_forest_score double, iso_forest_flag boolean")
    assert [r.unusualness_score for r in reports.top_anomalies(scored).collect()] == [0.8, 0.8, 0.7123]


def test_read_by_name_keeps_all_columns_of_a_folder(spark, scratch):
    """Files of one folder, made up here, whose columns and types differ."""
    folder = f"{scratch}/landed"
    spark.createDataFrame([(1, "x")], "a int, b string").write.mode("append").parquet(folder)
    spark.createDataFrame([(2, 5)], "a int, c int").write.mode("append").parquet(folder)
    rows = tables.read_by_name(spark, [folder]).orderBy("a").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [(1, "x", None), (2, None, 5)]
    spark.createDataFrame([(3, 1.5)], "a int, c double").write.mode("append").parquet(folder)
    spark.createDataFrame([("4", 7)], "a string, c int").write.mode("append").parquet(folder)
    rows = tables.read_by_name(spark, [folder]).orderBy("a").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("1", "x", None), ("2", None, 5.0), ("3", None, 1.5), ("4", None, 7.0)]
