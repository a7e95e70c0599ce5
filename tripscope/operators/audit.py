"""Bias audits and flag summaries over a scored table.

Lift compares a segment's share among flagged rows with its share overall;
all segments of one audit come from a single aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.exprs import pct
from tripscope.functions.quantiles import exact_quantiles

FOREST_FLAG = "iso_forest_flag"
BASELINE_FLAG = "baseline_flag"
RELIABLE = "has_reliable_route_baseline"


def flagged_rows(scored: DataFrame, flag: str = FOREST_FLAG, reliable: bool | None = None) -> DataFrame:
    """Flagged rows, optionally only those on reliable (or unreliable) routes."""
    cond = F.col(flag)
    if reliable is not None:
        cond = cond & (F.col(RELIABLE) == F.lit(bool(reliable)))
    return scored.where(cond)


def segment_lift(scored: DataFrame, flag: str, segments: Mapping[str, Column],
                 zero_lift_when_absent: bool = False) -> DataFrame:
    """Per segment: flagged rows, segment rows among them, both shares and their ratio.

    A share or lift with a zero divisor is NULL; with ``zero_lift_when_absent``
    a segment absent from the whole table gets lift 0 instead.
    """
    names = list(segments)
    agg = scored.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col(flag)).alias("_flagged"),
        *[e for i, n in enumerate(names) for e in (
            F.count_if(segments[n]).alias(f"_s{i}"),
            F.count_if(F.col(flag) & segments[n]).alias(f"_sf{i}"),
        )],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("segment"), F.col("_flagged").alias("flagged_rows"),
                 F.col(f"_sf{i}").alias("segment_flagged_rows"),
                 F.col(f"_s{i}").alias("segment_rows"), F.col("_total").alias("total_rows"))
        for i, n in enumerate(names)
    ])).alias("r")
    out = agg.select(rows).select(
        "r.segment", "r.flagged_rows", "r.segment_flagged_rows",
        F.try_divide(F.col("r.segment_flagged_rows").cast("double"), F.col("r.flagged_rows").cast("double")).alias("share_flagged"),
        F.try_divide(F.col("r.segment_rows").cast("double"), F.col("r.total_rows").cast("double")).alias("share_overall"),
    )
    lift = F.try_divide(F.col("share_flagged"), F.col("share_overall"))
    if zero_lift_when_absent:
        lift = F.when(F.col("share_overall") == 0, F.lit(0.0)).otherwise(lift)
    return out.withColumn("lift", lift)


def unreliable_route_lift(scored: DataFrame, flag: str = FOREST_FLAG) -> DataFrame:
    return segment_lift(scored, flag, {"unreliable_route": ~F.col(RELIABLE)})


def control_lift(scored: DataFrame) -> DataFrame:
    """The unreliable-route lift under the independent z-score flag."""
    return unreliable_route_lift(scored, BASELINE_FLAG)


def reserved_zone_lift(scored: DataFrame, flag: str = FOREST_FLAG) -> DataFrame:
    return segment_lift(scored, flag, {
        "dropoff_265": F.col("DOLocationID") == 265,
        "reserved_either": F.col("PULocationID").isin(264, 265) | F.col("DOLocationID").isin(264, 265),
    }, zero_lift_when_absent=True)


def flagged_profile(scored: DataFrame, flag: str = FOREST_FLAG, by: str = RELIABLE) -> DataFrame:
    """Among flagged rows, per group: count and median speed, fare per mile and z-score.

    Medians come from one distributed exact refinement over all three
    measures, so no group's values are gathered into a single task.
    """
    measures = ("speed_mph", "fare_per_mile", "baseline_zscore")
    flagged = scored.where(F.col(flag)).select(by, *measures)
    counts = flagged.groupBy(by).agg(F.count(F.lit(1)).alias("trips")).collect()
    long = flagged.select(by, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in measures
    ])).alias("u")).select(by, "u.measure", "u.x")
    found = exact_quantiles(long, "x", [0.5], by=[by, "measure"])
    rows = [(r[by], r["trips"], *[(found.get((r[by], m)) or [None])[0] for m in measures]) for r in counts]
    by_type = scored.schema[by].dataType.simpleString()
    out = scored.sparkSession.createDataFrame(
        rows, f"{by} {by_type}, trips bigint, median_speed_mph double, median_fare_per_mile double, "
              "median_baseline_zscore double")
    return out.orderBy(by)


def method_agreement(scored: DataFrame, a: str = FOREST_FLAG, b: str = BASELINE_FLAG) -> DataFrame:
    """Rows flagged by both methods, by one only, and agreement as a percent of ``a``'s flags."""
    return scored.agg(
        F.count_if(F.col(a) & F.col(b)).alias("both"),
        F.count_if(F.col(a) & ~F.col(b)).alias("forest_only"),
        F.count_if(~F.col(a) & F.col(b)).alias("baseline_only"),
        F.count_if(F.col(a)).alias("forest_flagged"),
    ).withColumn("agreement_pct",
                 F.lit(100.0) * F.col("both") / F.greatest(F.col("forest_flagged"), F.lit(1)).cast("double"))


def flag_rate(scored: DataFrame, flags: Sequence[str] = (FOREST_FLAG, BASELINE_FLAG)) -> DataFrame:
    """Per flag: flagged rows, all rows and the flagged percentage."""
    agg = scored.agg(F.count(F.lit(1)).alias("total"),
                     *[F.count_if(F.col(f)).alias(f"_f{i}") for i, f in enumerate(flags)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"_f{i}").alias("flagged"), F.col("total").alias("total"))
        for i, f in enumerate(flags)
    ])).alias("r")).select("r.*", pct("r.flagged", "r.total").alias("flagged_pct"))
