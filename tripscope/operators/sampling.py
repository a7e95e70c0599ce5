"""Repeatable samples and equal-width histograms.

``sample_rows`` takes the ``n`` rows with the smallest seeded hash of their
id: with a uniform hash this is a uniform sample without replacement, and it
does not depend on partitioning.  To avoid a global sort it first keeps rows
whose hash falls under a threshold sized for a little more than ``n`` rows,
verifies the count, and only then takes the ordered ``n``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.exprs import nice_step
from tripscope.functions.quantiles import exact_quantile, quantile

_HASH_BITS = 53


def _unit_hash(id_col: str, seed: int) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of the id and the seed."""
    h = F.xxhash64(F.col(id_col), F.lit(int(seed)))
    return F.shiftrightunsigned(h, 64 - _HASH_BITS).cast("double") / F.lit(float(2**_HASH_BITS))


def sample_rows(df: DataFrame, n: int = 20_000, seed: int = 1, id_col: str = "trip_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each id at most once, the same for any partitioning."""
    total = df.count()
    if total <= n:
        return df
    keyed = df.withColumn("_u", _unit_hash(id_col, seed))
    frac = min(1.0, (n + 6.0 * math.sqrt(n) + 10.0) / total)
    while frac < 1.0 and keyed.where(F.col("_u") < frac).count() < n:
        frac = min(1.0, frac * 1.5)
    candidates = keyed.where(F.col("_u") < frac) if frac < 1.0 else keyed
    return candidates.orderBy("_u", id_col).limit(n).drop("_u")


def histogram(df: DataFrame, col: str, max_bins: int = 30) -> DataFrame:
    """Counts per equal-width bin with a step of 1, 2 or 5 times a power of ten.

    The step is the smallest such value giving at most ``max_bins`` bins over
    the value range; bins start at ``floor(min / step) * step``.
    """
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    params = bounds.select(nice_step(F.col("hi") - F.col("lo"), max_bins).alias("step"), "lo")
    params = params.select("step", (F.floor(F.col("lo") / F.col("step")) * F.col("step")).alias("start"))
    binned = values.crossJoin(F.broadcast(params)).select(
        "step", "start", F.floor((F.col("x") - F.col("start")) / F.col("step")).alias("bin"))
    return (binned.groupBy("bin", "step", "start").agg(F.count(F.lit(1)).alias("trips"))
            .select((F.col("start") + F.col("bin") * F.col("step")).alias("bin_start"),
                    (F.col("start") + (F.col("bin") + 1) * F.col("step")).alias("bin_end"),
                    "trips")
            .orderBy("bin_start"))


def trimmed_histogram(df: DataFrame, col: str, q: float = 0.99, max_bins: int = 40,
                      exact: bool = True) -> DataFrame:
    """Histogram of the values strictly below the ``q`` quantile."""
    if exact:
        cut = exact_quantile(df, col, q)
        kept = df.where(F.col(col) < F.lit(cut).cast("double")) if cut is not None else df.limit(0)
        return histogram(kept, col, max_bins)
    cutoff = df.agg(quantile(col, q, exact=False).alias("q"))
    kept = df.crossJoin(F.broadcast(cutoff)).where(F.col(col) < F.col("q")).drop("q")
    return histogram(kept, col, max_bins)
