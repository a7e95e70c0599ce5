"""Audits of a small made-up table of scored trips, against figures worked out by hand."""

import pytest

from tripscope.operators import audit, sampling

SCHEMA = ("trip_id bigint, PULocationID int, DOLocationID int, has_reliable_route_baseline boolean, speed_mph double, "
          "fare_per_mile double, baseline_zscore double, iso_forest_score double, iso_forest_flag boolean, baseline_flag boolean")


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        (1, 10, 20, True, 10.0, 4.0, 1.0, 0.70, True, True),
        (2, 10, 265, False, 20.0, 6.0, 3.0, 0.80, True, False),
        (3, 264, 20, False, 40.0, 9.0, 2.0, 0.75, True, False),
        (4, 10, 20, False, 60.0, 2.0, 9.0, 0.72, True, True),
        (5, 10, 20, True, 12.0, 3.0, 8.0, 0.40, False, True),
        (6, 10, 20, True, 12.0, 3.0, 0.5, 0.41, False, False),
        (7, 10, 20, True, 12.0, 3.0, 0.5, 0.42, False, False),
        (8, 10, 20, False, 12.0, 3.0, 0.5, 0.43, False, False),
    ], SCHEMA)


def test_lifts(scored):
    (route,) = audit.unreliable_route_lift(scored).collect()
    assert (route["flagged_rows"], route["segment_flagged_rows"]) == (4, 3)
    assert (route["share_flagged"], route["share_overall"], route["lift"]) == (0.75, 0.5, 1.5)
    (control,) = audit.control_lift(scored).collect()
    assert control["lift"] == pytest.approx((1 / 3) / 0.5)
    zones = {r["segment"]: r["lift"] for r in audit.reserved_zone_lift(scored).collect()}
    assert zones == {"dropoff_265": 2.0, "reserved_either": 2.0}


def test_lifts_without_flags_or_segment(scored):
    (route,) = audit.unreliable_route_lift(scored.where("not iso_forest_flag")).collect()
    assert route["share_flagged"] is None and route["lift"] is None
    zones = audit.reserved_zone_lift(scored.where("trip_id > 3")).collect()
    assert [r["lift"] for r in zones] == [0.0, 0.0]


def test_profile_of_flagged_trips(scored):
    rows = [tuple(r) for r in audit.flagged_profile(scored).collect()]
    assert rows == [(False, 3, 40.0, 6.0, 3.0), (True, 1, 10.0, 4.0, 1.0)]


def test_agreement_and_rates(scored):
    found = audit.method_agreement(scored).first()
    assert (found["both"], found["forest_only"], found["baseline_only"], found["agreement_pct"]) == (2, 2, 1, 50.0)
    assert [tuple(r) for r in audit.flag_rate(scored).collect()] == [
        ("iso_forest_flag", 4, 8, 50.0), ("baseline_flag", 3, 8, 37.5)]


def test_flagged_rows_and_their_scores(scored):
    assert {r["trip_id"] for r in audit.flagged_rows(scored, reliable=False).collect()} == {2, 3, 4}
    bins = sampling.histogram(audit.flagged_rows(scored), "iso_forest_score", max_bins=30).collect()
    assert sum(r[-1] for r in bins) == 4
