"""The z-score baseline detector.

Training means and sample standard deviations (a deviation of 0 becomes
missing, so a constant feature is skipped); a row's score is its largest
absolute z over the features.  ``greatest`` skips NULLs, and NaN never
arises because missing deviations are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.quantiles import exact_quantile, quantile

MODEL_FEATURES = (
    "hour_of_day", "day_of_week", "trip_distance", "duration_minutes",
    "speed_mph", "fare_per_mile", "fare_total_gap", "fare_per_mile_deviation_imputed",
)
CONTAMINATION = 0.01


def feature_stats(train: DataFrame, cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per feature: training mean and sample sd (NULL when 0 or under 2 rows)."""
    agg = train.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(F.col(c).cast("double")).alias(f"_m{i}"),
        F.nullif(F.stddev_samp(F.col(c).cast("double")), F.lit(0.0)).alias(f"_s{i}"),
    )])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("sd"))
        for i, c in enumerate(cols)
    ])).alias("f")).select("f.*")


def max_zscore(df: DataFrame, stats: Sequence, cols: Sequence[str] = MODEL_FEATURES,
               out: str = "baseline_zscore") -> DataFrame:
    """Largest absolute z-score per row; features with missing sd are skipped.

    ``stats`` are the collected rows of :func:`feature_stats` (one per feature).
    """
    by_name = {r["feature"]: r for r in stats}
    terms = []
    for c in cols:
        r = by_name[c]
        if r["mean"] is None or r["sd"] is None:
            continue
        terms.append(F.abs((F.col(c).cast("double") - F.lit(r["mean"])) / F.lit(r["sd"])))
    if not terms:
        z = F.lit(None).cast("double")
    elif len(terms) == 1:
        z = terms[0]
    else:
        z = F.greatest(*terms)
    return df.withColumn(out, z)


def zscore_threshold(scored: DataFrame, col: str = "baseline_zscore",
                     contamination: float = CONTAMINATION, exact: bool = True):
    """The ``1 - contamination`` quantile of the scores (interpolated)."""
    if exact:
        return exact_quantile(scored, col, 1.0 - contamination)
    return scored.agg(quantile(col, 1.0 - contamination, exact=False).alias("t")).first()["t"]


def zscore_flag(scored: DataFrame, threshold, col: str = "baseline_zscore",
                out: str = "baseline_flag") -> DataFrame:
    """Flag scores at or above the threshold (inclusive)."""
    if threshold is None:
        return scored.withColumn(out, F.lit(None).cast("boolean"))
    return scored.withColumn(out, F.col(col) >= F.lit(float(threshold)))


# Reference SQL (DuckDB dialect) for the training statistics, over a ``sides``
# CTE that tags each feature row (see ``split.CUT_CTE_SQL``).
FEATURE_STATS_BODY_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"nullif(stddev_samp(CAST({c} AS DOUBLE)), 0) AS sd FROM sides WHERE side = 'train'"
    for c in MODEL_FEATURES) + ")"


def _feature_stats_sql() -> str:
    from tripscope.operators.split import _with_sides
    return _with_sides(FEATURE_STATS_BODY_SQL)


FEATURE_STATS_SQL = _feature_stats_sql()
