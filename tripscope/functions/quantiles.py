"""Quantile aggregates with linear interpolation between neighbouring ranks.

``quantile(..., exact=True)`` is Spark's ``percentile`` aggregate (position
``(n - 1) * q``, linear interpolation), the same definition as
``quantile_cont`` elsewhere.  Its final merge keeps one count per distinct
value in one task, so it is used only on inputs of bounded size (a sample).
``exact_quantiles`` gives the same answer for inputs of any size by
distributed refinement.  ``exact=False`` uses ``percentile_approx``, whose
rank error is bounded by ``n / accuracy`` and whose memory is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def quantile(c: str | Column, q: float | Sequence[float], exact: bool = True,
             accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate expression for one quantile or an array of quantiles of ``c``."""
    c = F.col(c) if isinstance(c, str) else c
    probs = F.array(*[F.lit(float(p)) for p in q]) if isinstance(q, (list, tuple)) else F.lit(float(q))
    if exact:
        return F.percentile(c.cast("double"), probs)
    return F.percentile_approx(c, probs, accuracy)


def median(c: str | Column) -> Column:
    """Middle value, or the mean of the two middle values for an even count."""
    return quantile(c, 0.5)


# ------------------------------------------------ distributed exact quantiles
#
# Spark's ``percentile`` merges one count per distinct value into a single
# task, which is unbounded for continuous values (scores, z-scores, times) on
# a large table.  The functions below reach the same interpolated answer by
# refinement: each pass is one partial aggregate that counts rows per
# equal-width bucket of the ranges still holding a wanted rank, so only
# ``bins`` counts per range reach the driver.  A range whose row count is at
# most ``final_rows`` is finished by counting its individual values.  A range
# whose bucket has a single value is finished at once, so heavy ties cost
# nothing extra.

DEFAULT_BINS = 4096
DEFAULT_FINAL_ROWS = 50_000
MAX_PASSES = 200


def _spark_interpolate(lower_value: float, higher_value: float, position: float) -> float:
    """Linear interpolation between the values at ``floor`` and ``ceil`` of ``position``."""
    lower, higher = math.floor(position), math.ceil(position)
    if higher == lower or lower_value == higher_value:
        return lower_value
    return (higher - position) * lower_value + (position - lower) * higher_value


def _signed_log(v: Column) -> Column:
    """``sign(v) * ln(1 + |v|)``: increasing, and it shrinks far outliers."""
    return F.signum(v) * F.log1p(F.abs(v))


def _bucket(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bucket of ``v`` in ``[lo, hi]``; never decreasing in ``v``."""
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(bins)))
    return F.when(hi > lo, F.greatest(F.lit(0), F.least(raw, F.lit(bins - 1)))).otherwise(F.lit(0)).cast("double")


def _range_of(k: tuple, t: dict) -> tuple:
    return (k[0], t["lo"], t["hi"], t["below"], t["rows"], t["linear"])


def exact_quantiles(df: DataFrame, c: str | Column, probs: Sequence[float], by: Sequence[str] = (),
                    bins: int = DEFAULT_BINS, final_rows: int = DEFAULT_FINAL_ROWS, times: str | None = None) -> dict:
    """Exact quantiles of ``c`` per group of ``by``, interpolated like ``percentile``.

    Returns ``{group key tuple: [value per prob]}``; groups without a non-null
    value are absent.  NULL and NaN values are left out.  With ``times``, a row
    counts as often as that column says, so values can be counted first.  Each pass scans the
    kept column once, so a frame that is costly to recompute should be
    persisted by the caller.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    by = list(by)
    value = (F.col(c) if isinstance(c, str) else c).cast("double")
    x = (df.select(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(by)], value.alias("_v"),
                   (F.lit(1) if times is None else F.col(times)).alias("_times"))
         .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    gcols = [f"_g{i}" for i in range(len(by))]
    x = x.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = x.groupBy(*gcols).agg(F.sum("_times").alias("n"), F.min("_v").alias("lo"),
                                      F.max("_v").alias("hi")).collect()
        # One target per (group, rank); several probabilities may share a rank.
        targets: dict[tuple, dict] = {}
        wanted: dict[tuple, list[tuple[int, int, float]]] = {}
        for r in stats:
            key = tuple(r[g] for g in gcols)
            n = r["n"]
            if not n:
                continue
            per = []
            for p in probs:
                pos = (n - 1) * float(p)
                lo_rank, hi_rank = math.floor(pos), math.ceil(pos)
                per.append((lo_rank, hi_rank, pos))
                for rank in (lo_rank, hi_rank):
                    targets.setdefault((key, rank), {"lo": r["lo"], "hi": r["hi"], "below": 0, "rows": n,
                                                     "linear": False,
                                                     "value": r["lo"] if r["lo"] == r["hi"] else None})
            wanted[key] = per
        open_targets = [k for k, t in targets.items() if t["value"] is None]
        passes = 0
        while open_targets:
            passes += 1
            if passes > MAX_PASSES:
                raise RuntimeError(f"quantile refinement did not converge: {len(open_targets)} ranks open")
            ranges: dict[tuple, int] = {}
            for k in open_targets:
                ranges.setdefault(_range_of(k, targets[k]), len(ranges))
            rows = [(rid, *key, lo, hi, rows <= final_rows, linear)
                    for (key, lo, hi, _, rows, linear), rid in ranges.items()]
            schema = ", ".join(["_rid int"] + [f"_k{i} {x.schema[g].dataType.simpleString()}"
                                               for i, g in enumerate(gcols)]
                               + ["_lo double", "_hi double", "_fine boolean", "_linear boolean"])
            # At most two ranges per group and rank: a small broadcast table.
            rdf = F.broadcast(spark.createDataFrame(rows, schema))
            cond = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
            for i, g in enumerate(gcols):
                cond = cond & F.col(g).eqNullSafe(F.col(f"_k{i}"))
            key_col = (F.when(F.col("_fine"), F.col("_v"))
                       .when(F.col("_linear"), _bucket(F.col("_v"), F.col("_lo"), F.col("_hi"), bins))
                       .otherwise(_bucket(_signed_log(F.col("_v")), _signed_log(F.col("_lo")),
                                          _signed_log(F.col("_hi")), bins)))
            hist = (x.join(rdf, cond, "inner")
                    .groupBy("_rid", key_col.alias("_key"))
                    .agg(F.sum("_times").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
                    .collect())
            by_rid: dict[int, list] = {}
            for h in hist:
                by_rid.setdefault(h["_rid"], []).append(h)
            for k in open_targets:
                t = targets[k]
                rid = ranges[_range_of(k, t)]
                seen = t["below"]
                for h in sorted(by_rid.get(rid, []), key=lambda h: h["_key"]):
                    if seen + h["n"] > k[1]:
                        if h["lo"] == h["hi"]:
                            t["value"] = h["lo"]
                        elif (h["lo"], h["hi"], h["n"]) == (t["lo"], t["hi"], t["rows"]):
                            # The log scale cannot split this range any further.
                            t["linear"] = True
                        else:
                            t.update(lo=h["lo"], hi=h["hi"], below=seen, rows=h["n"])
                        break
                    seen += h["n"]
            open_targets = [k for k in open_targets if targets[k]["value"] is None]
        return {key: [_spark_interpolate(targets[(key, lo)]["value"], targets[(key, hi)]["value"], pos)
                      for lo, hi, pos in per] for key, per in wanted.items()}
    finally:
        x.unpersist()


def exact_quantile(df: DataFrame, c: str | Column, q: float, **kw) -> float | None:
    """One exact quantile of ``c`` over the whole frame, or ``None`` without values."""
    out = exact_quantiles(df, c, [q], **kw)
    return out[()][0] if () in out else None
