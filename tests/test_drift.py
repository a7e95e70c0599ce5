"""PSI properties and boundary cases on hand-made columns."""

import pytest
from pyspark.sql import functions as F

from tripscope.operators import drift


def psi_of(spark, ref_vals, cur_vals):
    ref = spark.createDataFrame([(float(v),) for v in ref_vals], "x double")
    cur = spark.createDataFrame([(float(v),) for v in cur_vals], "x double")
    return drift.feature_psi(ref, cur, cols=("x",)).first()


def test_identical_input_gives_zero(spark):
    assert psi_of(spark, range(1, 101), range(1, 101))["psi"] == pytest.approx(0.0, abs=1e-12)


def test_all_mass_in_last_bin(spark):
    r = psi_of(spark, range(1, 101), [1000] * 50)
    assert r["psi"] == pytest.approx(12.433856, abs=1e-6)
    assert r["verdict"] == "SIGNIFICANT drift (retrain)"


def test_constant_or_two_valued_reference_gives_zero(spark):
    assert psi_of(spark, [5] * 20, [1, 2, 3])["psi"] == 0.0
    assert psi_of(spark, [0] * 6 + [1] * 5, [7, 8, 9])["psi"] == 0.0


def test_empty_side_gives_null(spark):
    assert psi_of(spark, range(10), [])["psi"] is None


def test_never_negative_and_finite_on_disjoint(spark):
    r = psi_of(spark, range(0, 100), range(500, 600))
    assert r["psi"] >= 0 and r["psi"] < float("inf")


def test_verdict_boundaries(spark):
    df = spark.createDataFrame([(0.0999,), (0.1,), (0.1999,), (0.2,)], "psi double")
    got = [r[0] for r in df.select(drift.psi_verdict(F.col("psi"))).collect()]
    assert got == ["stable", "moderate drift (watch)", "moderate drift (watch)", "SIGNIFICANT drift (retrain)"]


def test_edges_merge_ties_and_open_the_ends(spark):
    ref = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6]], "x double")
    e = drift.quantile_edges(ref, cols=("x",)).first()
    assert e["edges"][0] == float("-inf") and e["edges"][-1] == float("inf")
    assert e["bins"] == len(e["edges"]) - 1
    assert list(e["edges"]) == sorted(e["edges"])


def test_retrain_signal(spark):
    df = spark.createDataFrame([("a", 0.05), ("b", 0.25), ("c", None), ("d", 0.2)], "feature string, psi double")
    r = drift.retrain_signal(df).first()
    assert r["retrain"] is True and r["max_psi"] == 0.25 and list(r["drifted_features"]) == ["b", "d"]
