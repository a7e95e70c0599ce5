"""Isolation forest on Spark: fit into a node table, score and flag rows.

* Fitting draws one pool of at most ``n_trees * sample_size`` training rows,
  chosen by the smallest seeded hash of the row id (a uniform sample that does
  not depend on partitioning), broadcasts it, and grows the trees in parallel
  with ``spark.range(n_trees).mapInPandas``.  The input is never replicated
  per tree.  The result is a node table in the layout
  ``(tree, node, feature, threshold, left_child, right_child, size, depth)``.
* Scoring broadcasts the leaves (at most ``n_trees * 256``) as bit masks, one
  for each interval of a feature's values, and looks whole Arrow batches up in
  an iterator pandas UDF; only the eight feature columns cross into Python, and
  there is no shuffle.  It works on a stream as well as on a table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.quantiles import exact_quantile, quantile
from tripscope.functions.workers import ship_by_value
from tripscope.operators import forest_kernels as K
from tripscope.operators import shapley
from tripscope.operators.sampling import sample_rows
from tripscope.operators.zscore import CONTAMINATION, MODEL_FEATURES

NODE_SCHEMA = ("tree int, node int, feature string, threshold double, left_child int, "
               "right_child int, size bigint, depth int")
FLAG_DIGITS = 9

# The explanation tables of the most recent forest, with their broadcast; a
# session explaining with the same forest again reuses them.
_EXPLAIN_CACHE: dict = {}


def _ship_kernels() -> None:
    """Send the NumPy kernels to Python workers by value, whatever their import path."""
    ship_by_value(K.__name__)


class NullFeatureError(ValueError):
    """A model feature holds NULL or NaN values."""


def check_no_null_features(df: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> None:
    from tripscope.operators.quality import null_features
    bad = null_features(df, cols)
    if bad:
        raise NullFeatureError(f"model features with missing values: {', '.join(bad)}")


def fit_isolation_forest(train: DataFrame, cols: Sequence[str] = MODEL_FEATURES, n_trees: int = 200,
                         sample_size: int = 256, seed: int = 42, id_col: str = "trip_id") -> DataFrame:
    """Grow an isolation forest on the training rows; returns its node table."""
    spark = train.sparkSession
    _ship_kernels()
    pool_df = sample_rows(train.select(id_col, *cols), n=n_trees * sample_size, seed=seed, id_col=id_col)
    pool = pool_df.orderBy(id_col).select(*[F.col(c).cast("double") for c in cols]).toPandas().to_numpy()
    bc_pool = spark.sparkContext.broadcast(pool)
    parts = max(1, min(n_trees, spark.sparkContext.defaultParallelism))
    grow = K.make_grow_fn(bc_pool, sample_size, seed, tuple(cols))
    return spark.range(0, n_trees, 1, parts).mapInPandas(grow, NODE_SCHEMA)


class ForestModel:
    """A fitted forest held as broadcast arrays, ready to score or explain rows."""

    def __init__(self, spark: SparkSession, nodes: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                 with_tables: bool = False):
        _ship_kernels()
        self.spark = spark
        self.features = tuple(features)
        self.nodes = nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "size", "depth")
        pdf = self.nodes.toPandas()
        self.arrays = K.ForestArrays.from_nodes(pdf, self.features)
        self._bc_score = spark.sparkContext.broadcast(K.scoring_tables(self.arrays))
        self._bc_explain = None
        self._expected = None
        if with_tables:
            self._tables()

    def _tables(self):
        if self._bc_explain is None:
            key = (id(self.spark.sparkContext), self.fingerprint)
            if key not in _EXPLAIN_CACHE:
                trees, expected = shapley.lookup_tables(shapley.leaf_table(self.nodes, self.features), len(self.features))
                usual = float(K.c_factor([self.arrays.m])[0])
                _EXPLAIN_CACHE.clear()
                _EXPLAIN_CACHE[key] = (self.spark.sparkContext.broadcast((trees, expected, usual)), expected)
            self._bc_explain, self._expected = _EXPLAIN_CACHE[key]
        return self._bc_explain

    @property
    def fingerprint(self) -> str:
        """A digest of the node arrays: equal forests share their explanation tables."""
        h = hashlib.sha256()
        for a in (self.arrays.tree, self.arrays.feat, self.arrays.thr, self.arrays.left,
                  self.arrays.right, self.arrays.size, self.arrays.depth):
            h.update(np.ascontiguousarray(a).tobytes())
        h.update(repr(self.features).encode())
        return h.hexdigest()

    @property
    def expected_path_length(self) -> float:
        self._tables()
        return self._expected

    def score_column(self) -> Column:
        udf = F.pandas_udf(K.make_score_fn(self._bc_score), "double")
        return udf(*[F.col(c).cast("double") for c in self.features])

    def score(self, df: DataFrame, out: str = "iso_forest_score") -> DataFrame:
        return df.withColumn(out, self.score_column())

    def explain_column(self, prefix: str = "shap_") -> Column:
        names = [prefix + f for f in self.features]
        schema = "score double, mean_path double, " + ", ".join(f"{n} double" for n in names)
        udf = F.pandas_udf(shapley.explainer(self._tables(), names), schema)
        return udf(*[F.col(c).cast("double") for c in self.features])


def rounded(c: str | Column, digits: int = FLAG_DIGITS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, digits)


def isolation_threshold(train_scored: DataFrame, col: str = "iso_forest_score",
                        contamination: float = CONTAMINATION, exact: bool = True):
    """The ``1 - contamination`` quantile of training scores, or ``None`` without rows.

    Scores are continuous, so the exact quantile is found by distributed
    refinement rather than by one task holding every distinct score.
    """
    if exact:
        return exact_quantile(train_scored, col, 1.0 - contamination)
    return train_scored.agg(quantile(col, 1.0 - contamination, exact=False).alias("t")).first()["t"]


def isolation_flag(df: DataFrame, threshold, col: str = "iso_forest_score", out: str = "iso_forest_flag",
                   digits: int = FLAG_DIGITS) -> DataFrame:
    """Flag scores strictly above the threshold, both rounded to ``digits`` places."""
    if threshold is None:
        return df.withColumn(out, F.lit(None).cast("boolean"))
    return df.withColumn(out, rounded(col, digits) > F.round(F.lit(float(threshold)), digits))


def load_nodes(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.parquet(uri)
