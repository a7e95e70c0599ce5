"""Summaries of a day's trips that merge into answers for any range of days.

Each summary has a bounded size, however many trips a day has: sums per route,
a quantile sketch per feature, and a bitmap of the routes driven.  They are
computed once a day and stored; questions about weeks or months read them
instead of the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.exprs import round_half
from tripscope.operators.drift import MONITORED_FEATURES, ZERO_SHARE, decile_probs, open_edges, psi_verdict
from tripscope.operators.features import MIN_ROUTE_TRIPS, ROUTE

#: Size parameter of the quantile sketches: ranks are off by 0.1 % at most in 99 of 100 cases, in 100 KB.
SKETCH_SIZE = 4000
#: Values taken out of a sketch to count shares: each stands for 0.05 % of the rows.
GRID = 2000
#: Zones along each side of a tile; the routes between two tiles' zones fit one bitmap of 32,768 bits.
TILE = 181


def with_date(trips: DataFrame) -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date("pickup_time"))


# ------------------------------------------------ fares known before a day

def route_sums(trips: DataFrame) -> DataFrame:
    """Per day and route: trips, and the exact sums of fares and distances."""
    money = [F.sum(F.col(c).cast("decimal(18,2)")).cast("decimal(38,2)").alias(name)
             for c, name in (("fare_amount", "fares"), ("trip_distance", "miles"))]
    return with_date(trips).groupBy("pickup_date", *ROUTE).agg(F.count(F.lit(1)).alias("trips"), *money)


def _known(trips: Column, fares: Column, miles: Column) -> list[Column]:
    return [F.coalesce(trips, F.lit(0)).alias("known_trips"),
            round_half(fares.cast("double") / miles.cast("double"), 2).alias("known_fare_per_mile")]


def known_each_day(sums: DataFrame) -> DataFrame:
    """For each day and route of the sums: what all earlier days tell about the route's fares."""
    earlier = Window.partitionBy(*ROUTE).orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("pickup_date", *ROUTE, *_known(*[F.sum(c).over(earlier) for c in ("trips", "fares", "miles")]))


def known_before(sums: DataFrame, day: str) -> DataFrame:
    """Per route: what the days before ``day`` tell; reads the sums of those days only."""
    before = sums.where(F.col("pickup_date") < F.lit(day).cast("date")).groupBy(*ROUTE)
    return before.agg(*_known(F.sum("trips"), F.sum("fares"), F.sum("miles")))


def compare_with_earlier_days(trips: DataFrame, known: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Trips with their date, the fares known of their route and the deviation from them.

    The deviation is NULL where fewer than ``min_trips`` earlier trips tell the usual fare.
    """
    dated = with_date(trips)
    keys = [k for k in ("pickup_date", *ROUTE) if k in known.columns]
    deviation = F.when(F.col("known_trips") >= min_trips, round_half(F.col("fare_per_mile") - F.col("known_fare_per_mile"), 2))
    return (dated.join(known, keys, "left").withColumn("known_trips", F.coalesce("known_trips", F.lit(0)))
            .withColumn("known_deviation", deviation))


# ------------------------------------------------- drift from daily sketches

def feature_sketches(features: DataFrame, cols: Sequence[str] = MONITORED_FEATURES, size: int = SKETCH_SIZE) -> DataFrame:
    """Per day and feature: the number of rows and a mergeable sketch of the values' distribution."""
    each = [F.struct(F.lit(c).alias("feature"), F.kll_sketch_agg_double(F.col(c).cast("double"), size).alias("sketch")) for c in cols]
    return (with_date(features).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rows"), F.array(*each).alias("each"))
            .select("pickup_date", "rows", F.inline("each")))


def evenly_spaced_values(sketch: Column, n: int = GRID) -> Column:
    """``n`` ascending values that each stand for an equal part of the sketched ones."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((i + 0.5) / n) for i in range(n)]))


def shares(values: Column, edges: Column) -> Column:
    """Share of evenly spaced values in each bin ``[low, high)`` between the edges."""
    below = F.transform(edges, lambda e: F.size(F.filter(values, lambda v: v < e)))
    return F.zip_with(F.slice(below, 2, F.size(below)), F.slice(below, 1, F.size(below) - 1), lambda b, a: (b - a) / F.size(values))


def psi_of_shares(reference: Column, current: Column) -> Column:
    """Stability index of two arrays of shares; a share of 0 counts as a millionth."""
    floor = lambda s: F.when(s <= 0, F.lit(ZERO_SHARE)).otherwise(s)
    terms = F.zip_with(reference, current, lambda r, c: (floor(c) - floor(r)) * F.log(floor(c) / floor(r)))
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total + t)


def drift_between_weeks(sketches: DataFrame, bins: int = 10) -> DataFrame:
    """Stability index of every feature between each two weeks, the earlier one being the reference.

    Weeks start on Monday.  Rows and sketches of their days are merged; no trip is read.
    """
    week = F.date_sub("pickup_date", F.weekday("pickup_date"))
    merged = sketches.groupBy(week.alias("week"), "feature").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    edges = open_edges(F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, decile_probs(bins)))))
    weeks = merged.select("week", "feature", "rows", edges.alias("edges"), evenly_spaced_values(F.col("sketch")).alias("values"))
    reference = weeks.withColumnsRenamed({"week": "reference_week", "rows": "reference_rows", "values": "reference_values"})
    current = weeks.drop("edges").withColumnsRenamed({"week": "current_week", "rows": "current_rows", "values": "current_values"})
    pairs = reference.join(current, "feature").where(F.col("reference_week") < F.col("current_week"))
    return (pairs.withColumns({"reference_shares": shares(F.col("reference_values"), F.col("edges")),
                               "current_shares": shares(F.col("current_values"), F.col("edges"))})
            .withColumn("psi", psi_of_shares(F.col("reference_shares"), F.col("current_shares")))
            .select("reference_week", "current_week", "feature", "reference_rows", "current_rows", "edges",
                    "reference_shares", "current_shares", "psi", psi_verdict(F.col("psi")).alias("verdict")))


# ------------------------------------------------ routes from daily bitmaps

def route_bitmaps(trips: DataFrame) -> DataFrame:
    """Per day and tile of zone pairs: trips, and a bitmap of the routes they took."""
    pickup, dropoff = (F.col(c) for c in ROUTE)
    tile = F.struct(F.floor(pickup / TILE).alias("pickup"), F.floor(dropoff / TILE).alias("dropoff"))
    place = F.pmod(pickup, F.lit(TILE)) * TILE + F.pmod(dropoff, F.lit(TILE))
    return with_date(trips).groupBy("pickup_date", tile.alias("tile")).agg(
        F.count(F.lit(1)).alias("trips"), F.bitmap_construct_agg(place.cast("long")).alias("routes"))


def routes_by_date_range(bitmaps: DataFrame, first: str, last: str) -> DataFrame:
    """Trips and exact distinct routes for every range of days between two dates, both included."""
    days = F.explode(F.expr(f"sequence(date'{first}', date'{last}')"))
    starts = bitmaps.sparkSession.range(1).select(days.alias("first_day"))
    ranges = starts.select("first_day", F.explode(F.sequence("first_day", F.lit(last).cast("date"))).alias("last_day"))
    covered = ranges.select("*", F.explode(F.sequence("first_day", "last_day")).alias("pickup_date"))
    merged = (covered.join(bitmaps, "pickup_date").groupBy("first_day", "last_day", "tile")
              .agg(F.sum("trips").alias("trips"), F.bitmap_count(F.bitmap_or_agg("routes")).alias("routes"))
              .groupBy("first_day", "last_day").agg(F.sum("trips").alias("trips"), F.sum("routes").alias("routes")))
    return ranges.join(merged, ["first_day", "last_day"], "left").na.fill(0, ["trips", "routes"])
