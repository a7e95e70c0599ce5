"""Isolation forest and tree Shapley values: fixed two-tree forest, brute force and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripscope.operators import forest_kernels as K
from tripscope.operators import shapley
from tripscope.operators.explain import explain_rows, global_importance, ranked_contributions
from tripscope.operators.forest import NODE_SCHEMA, ForestModel, fit_isolation_forest, isolation_flag
from tripscope.operators.zscore import MODEL_FEATURES

from .helpers import plan_text

N = None
# Two trees with m = 256: tree 0 splits twice on distance along one path, and
# both trees split on fare per mile.
FIXED_ROWS = [
    (0, 0, "trip_distance", 15.0, 1, 2, 256, 0), (0, 1, "fare_per_mile", 12.0, 3, 4, 244, 1),
    (0, 2, "trip_distance", 25.0, 5, 6, 12, 1), (0, 3, N, N, N, N, 241, 2), (0, 4, N, N, N, N, 3, 2),
    (0, 5, N, N, N, N, 11, 2), (0, 6, N, N, N, N, 1, 2),
    (1, 0, "duration_minutes", 60.0, 1, 2, 256, 0), (1, 1, "fare_per_mile", 20.0, 3, 4, 247, 1),
    (1, 2, N, N, N, N, 9, 1), (1, 3, N, N, N, N, 245, 2), (1, 4, N, N, N, N, 2, 2),
]
NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left_child", "right_child", "size", "depth"]
FIXED_NODES = pd.DataFrame(FIXED_ROWS, columns=NODE_COLUMNS)

# distance, minutes, fare per mile -> mean path, score, shap of those three features
EXPECTED = [
    ((3, 12, 4), 12.140469, 0.439812, (-0.151318, -0.133318, -0.089951)),
    ((3, 12, 30), 3.103696, 0.810591, (-0.046826, -0.052837, 8.761849)),
    ((30, 90, 3), 3.267768, 0.801642, (4.883279, 3.658843, -0.044008)),
]


def rows_matrix():
    X = np.zeros((len(EXPECTED), len(MODEL_FEATURES)))
    for i, ((d, m, f), *_rest) in enumerate(EXPECTED):
        X[i, 2], X[i, 3], X[i, 5] = d, m, f
    return X


def test_c_factor():
    assert K.c_factor(np.array([1, 2, 256])).tolist() == pytest.approx([0.0, 1.0, 10.244771], abs=1e-6)


def tables_of(spark, nodes):
    plain = nodes.astype(object).where(nodes.notna(), None)
    table = spark.createDataFrame(list(plain.itertuples(index=False, name=None)), NODE_SCHEMA)
    return shapley.lookup_tables(shapley.leaf_table(table, MODEL_FEATURES), len(MODEL_FEATURES))


def test_fixed_forest_scores_and_shap(spark):
    forest = K.ForestArrays.from_nodes(FIXED_NODES, MODEL_FEATURES)
    X = rows_matrix()
    trees, expected = tables_of(spark, FIXED_NODES.astype({"left_child": "Int32", "right_child": "Int32"}))
    assert expected == pytest.approx(11.765882, abs=1e-6)
    assert K.mean_path_length(forest, X) == pytest.approx([e[1] for e in EXPECTED], abs=1e-6)
    assert K.anomaly_score(forest, X) == pytest.approx([e[2] for e in EXPECTED], abs=1e-6)
    shap = -shapley.shapley_values(trees, X)
    for i, e in enumerate(EXPECTED):
        assert shap[i, [2, 3, 5]] == pytest.approx(e[3], abs=1e-6)
        assert shap[i, [0, 1, 4, 6, 7]] == pytest.approx([0.0] * 5, abs=1e-12)


def shapley_by_definition(forest, x):
    """The mean gain in path length from adding each feature, over all coalitions."""
    n = len(forest.features)

    def length(node, known):
        f = forest.feat[node]
        if f < 0:
            return forest.leaf_value[node]
        left, right = forest.left[node], forest.right[node]
        if known >> f & 1:
            return length(left if x[f] <= forest.thr[node] else right, known)
        return (forest.size[left] * length(left, known) + forest.size[right] * length(right, known)) / forest.size[node]

    mean = [np.mean([length(root, known) for root in forest.roots]) for known in range(1 << n)]
    weight = lambda known: 1 / (n * math.comb(n - 1, known.bit_count()))
    return [sum(weight(c) * (mean[c | 1 << i] - mean[c]) for c in range(1 << n) if not c >> i & 1) for i in range(n)]


def test_shap_equals_definition_on_a_grown_forest(spark):
    rng = np.random.default_rng(7)
    pool = rng.normal(size=(2000, 8)) * np.array([6, 2, 3, 10, 10, 5, 3, 2])
    nodes = K.grow_forest_trees(pool, range(3), 64, 42, MODEL_FEATURES)
    forest = K.ForestArrays.from_nodes(nodes, MODEL_FEATURES)
    trees, expected = tables_of(spark, nodes)
    X = rng.normal(size=(1100, 8)) * 4
    fast = shapley.shapley_values(trees, X)
    for i in (0, 700, 1099):
        assert fast[i] == pytest.approx(shapley_by_definition(forest, X[i]), abs=1e-9)
    assert fast.sum(axis=1) == pytest.approx(K.mean_path_length(forest, X) - expected, abs=1e-9)


def test_explanations_look_up_few_entries_for_many_leaves(spark):
    nodes = K.grow_forest_trees(np.random.default_rng(5).normal(size=(3000, 8)), range(3), 256, 42, MODEL_FEATURES)
    parts, _ = tables_of(spark, nodes)
    assert sum(len(tables) for *_, tables in parts) < nodes["feature"].isna().sum() / 4


def test_scores_equal_walked_trees_and_look_up_few_words_for_many_leaves():
    pool = np.random.default_rng(5).normal(size=(3000, 8))
    nodes = K.grow_forest_trees(pool, range(60), 256, 42, MODEL_FEATURES)
    forest = K.ForestArrays.from_nodes(nodes, MODEL_FEATURES)
    leaves = int(nodes["feature"].isna().sum())
    masks = K.leaf_masks(forest)
    assert sum(len(lengths) for *_, lengths in masks) < leaves / 20

    def walked(x):
        """Mean path length, one node after the other."""
        ends = []
        for node in forest.roots:
            while forest.feat[node] >= 0:
                node = (forest.left if x[forest.feat[node]] <= forest.thr[node] else forest.right)[node]
            ends.append(forest.leaf_value[node])
        return np.mean(ends)

    at_thresholds = pool[:40].copy()
    at_thresholds[:, 0] = forest.thr[forest.feat == 0][:40]
    X = np.concatenate([pool[:1100], at_thresholds])
    assert K.path_lengths(masks, X) / 60 == pytest.approx([walked(x) for x in X], abs=1e-9)


def test_trips_that_lie_close_together_are_looked_up_among_few_leaves(monkeypatch):
    monkeypatch.setattr(K, "MANY_ROWS", 3000)
    monkeypatch.setattr(K, "WORTH_MASKS", 50)
    monkeypatch.setattr(K, "BOX_ROWS", 100)
    rng = np.random.default_rng(5)
    nodes = K.grow_forest_trees(rng.normal(size=(3000, 8)), range(200), 256, 42, MODEL_FEATURES)
    leaves, masks, _ = K.scoring_tables(K.ForestArrays.from_nodes(nodes, MODEL_FEATURES))
    near = K.Neighbourhoods(leaves, masks)
    X = rng.normal(size=(12_000, 8)) * 0.1
    X[:40, 0], X[40:80, 1], X[80:120, 2] = np.nan, np.inf, -np.inf
    for rows in np.split(rng.permutation(X), 6):
        assert (near.path_lengths(rows) == K.path_lengths(masks, rows)).all()

    def words(box):
        """Words looked up for all trips that came to a box."""
        if "halves" in box:
            return sum(words(half) for half in box["halves"])
        return box["seen"] * sum(len(lengths) for *_, lengths in box.get("masks", masks))

    assert words(near.boxes) < 10_000 * sum(len(lengths) for *_, lengths in masks) / 2


def test_missing_thresholds_lead_right_and_nodes_without_feature_end_the_path():
    """Node tables with holes made up for the test."""
    nodes = FIXED_NODES.astype({"left_child": "Int32", "right_child": "Int32"})
    no_threshold, no_feature = nodes.copy(), nodes.copy()
    no_threshold.loc[0, "threshold"] = np.nan
    no_feature.loc[1, "feature"] = None
    length = lambda table: K.mean_path_length(K.ForestArrays.from_nodes(table, MODEL_FEATURES), rows_matrix()[:1])[0]
    c = lambda n: K.c_factor([n])[0]
    assert length(no_threshold) == pytest.approx((2 + c(11) + 2 + c(245)) / 2)
    assert length(no_feature) == pytest.approx((1 + c(244) + 2 + c(245)) / 2)


def test_grown_tree_invariants():
    rng = np.random.default_rng(3)
    pool = np.column_stack([rng.normal(size=1000), np.zeros(1000), rng.integers(0, 3, 1000)] + [rng.normal(size=1000)] * 5)
    nodes = K.grow_forest_trees(pool, range(4), 256, 42, MODEL_FEATURES)
    for _, t in nodes.groupby("tree"):
        t = t.set_index("node")
        assert t.loc[0, "size"] == 256 and t.loc[0, "depth"] == 0
        assert t["depth"].max() <= 8
        inner = t[t["feature"].notna()]
        assert (t.loc[inner["left_child"].astype(int), "size"].to_numpy()
                + t.loc[inner["right_child"].astype(int), "size"].to_numpy() == inner["size"].to_numpy()).all()
        assert "day_of_week" not in set(inner["feature"])
        leaves = t[t["feature"].isna()]
        assert leaves["threshold"].isna().all() and leaves["left_child"].isna().all()


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 3000
    base = pd.DataFrame({
        "trip_id": np.arange(n, dtype=np.int64),
        "hour_of_day": rng.integers(0, 24, n).astype(np.int64),
        "day_of_week": rng.integers(1, 8, n).astype(np.int64),
        "trip_distance": np.round(rng.gamma(2.0, 1.5, n) + 0.2, 2),
        "duration_minutes": rng.integers(3, 40, n).astype(np.int64),
        "speed_mph": np.round(rng.normal(12, 3, n), 2),
        "fare_per_mile": np.round(rng.normal(7, 1, n), 2),
        "fare_total_gap": np.round(rng.normal(5, 1, n), 2),
        "fare_per_mile_deviation_imputed": np.round(rng.normal(0, 1, n), 2),
    })
    # Three made-up trips with extreme fares, gaps and speeds that a forest should isolate quickly.
    base.loc[[5, 6, 7], "fare_per_mile"] = [95.0, 120.0, 140.0]
    base.loc[[5, 6, 7], "fare_total_gap"] = [60.0, 75.0, 90.0]
    base.loc[[5, 6, 7], "speed_mph"] = [70.0, 80.0, 90.0]
    return spark.createDataFrame(base)


def test_fit_is_partition_free_and_flags_planted_rows(spark, planted):
    fitted = fit_isolation_forest(planted, n_trees=50)
    nodes_a = fitted.toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    nodes_b = (fit_isolation_forest(planted.repartition(7), n_trees=50).toPandas()
               .sort_values(["tree", "node"]).reset_index(drop=True))
    pd.testing.assert_frame_equal(nodes_a, nodes_b)
    model = ForestModel(spark, fitted)
    scored = model.score(planted)
    top = [r["trip_id"] for r in scored.orderBy(F.desc("iso_forest_score")).limit(10).collect()]
    assert {5, 6, 7} <= set(top)
    scores = np.array([r[0] for r in scored.select("iso_forest_score").collect()])
    assert (scores > 0).all() and (scores <= 1).all()
    threshold = float(np.quantile(scores, 0.99))
    flagged = isolation_flag(scored, threshold).where("iso_forest_flag").count()
    assert 0 < flagged <= 0.011 * len(scores) + 1
    plan = plan_text(scored)
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_udf_matches_kernels_and_explanations_add_up(spark, planted):
    nodes = spark.createDataFrame(FIXED_ROWS,
                                  "tree int, node int, feature string, threshold double, left_child int, "
                                  "right_child int, size bigint, depth int")
    model = ForestModel(spark, nodes, with_tables=True)
    rows = [(i, 0, 1, float(d), int(m), 0.0, float(f), 0.0, 0.0) for i, ((d, m, f), *_r) in enumerate(EXPECTED)]
    df = spark.createDataFrame(rows, "trip_id bigint, hour_of_day bigint, day_of_week bigint, trip_distance double, "
                               "duration_minutes bigint, speed_mph double, fare_per_mile double, "
                               "fare_total_gap double, fare_per_mile_deviation_imputed double")
    scored = model.score(df).withColumn("iso_forest_flag", F.col("iso_forest_score") > 0.8)
    out = explain_rows(scored, model).orderBy("trip_id").collect()
    for r, e in zip(out, EXPECTED):
        assert r["iso_forest_score"] == pytest.approx(e[2], abs=1e-6)
        assert (r["shap_trip_distance"], r["shap_duration_minutes"], r["shap_fare_per_mile"]) == pytest.approx(e[3], abs=1e-6)
    ranked = ranked_contributions(explain_rows(scored, model)).where("trip_id = 1").orderBy("rank").collect()
    assert [r["feature"] for r in ranked][:3] == ["fare_per_mile", "duration_minutes", "trip_distance"]
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    imp = global_importance(explain_rows(scored, model)).collect()
    assert imp[0]["feature"] in ("fare_per_mile", "trip_distance") and len(imp) == 8
