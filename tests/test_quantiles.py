"""The distributed exact quantile against Spark's single-task ``percentile``."""

import random

import pytest
from pyspark.sql import functions as F

from tripscope.functions.quantiles import exact_quantile, exact_quantiles

PROBS = [0.0, 0.1, 0.5, 0.83, 0.99, 1.0]


def _rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        g = rng.choice(["a", "b", None])
        kind = rng.random()
        if kind < 0.3:
            v = 7.25  # a heavy tie
        elif kind < 0.35:
            v = None
        elif kind < 0.4:
            v = rng.choice([-1e12, 1e12, 0.0])  # far outliers stretch the first buckets
        else:
            v = rng.gauss(10, 3)
        rows.append((i, g, v))
    rows.append((3000, "c", 42.0))  # a group of one value
    rows.append((3001, "d", None))  # a group without values
    return rows


@pytest.mark.parametrize("bins,final_rows", [(4096, 50_000), (16, 20), (3, 2)])
def test_grouped_quantiles_match_percentile(spark, bins, final_rows):
    df = spark.createDataFrame(_rows(7), "id long, g string, v double")
    want = {r["g"]: list(r["q"]) for r in
            df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in PROBS])).alias("q")).collect()
            if r["q"] is not None}
    got = exact_quantiles(df, "v", PROBS, by=["g"], bins=bins, final_rows=final_rows)
    assert {k[0]: v for k, v in got.items()} == want


def test_single_quantile_and_empty_input(spark):
    df = spark.createDataFrame([(float(i % 17) / 3.0,) for i in range(1000)], "v double")
    want = df.agg(F.percentile("v", F.lit(0.99))).first()[0]
    assert exact_quantile(df, "v", 0.99, bins=3, final_rows=10) == want
    assert exact_quantile(df.where("v > 100"), "v", 0.5) is None


def test_counted_values_give_the_quantiles_of_their_rows(spark):
    df = spark.createDataFrame(_rows(4), "id int, g string, v double")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    plain = exact_quantiles(df, "v", PROBS, by=["g"], bins=16, final_rows=50)
    assert exact_quantiles(counts, "v", PROBS, by=["g"], bins=16, final_rows=50, times="n") == plain
