"""Search for segments of trips that are flagged too often.

A segment is given by one to three conditions, each a column with one value.
All segments with enough trips are tested, and the evidence against chance is
corrected for their number.  Trips are first counted per distinct combination of
values, so the many groupings run over those counts and not over the trips.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.workers import ship_by_value
from tripscope.plans.storage import reuse

SEGMENT_COLUMNS = ("hour_of_day", "day_of_week", "vendor_id", "passenger_count", "PULocationID", "DOLocationID",
                   "has_reliable_route_baseline")


def _log_factorial(n: np.ndarray | int) -> np.ndarray:
    return np.array([math.lgamma(x + 1.0) for x in np.atleast_1d(n).tolist()])


def log_chance(rows: int, flags: int, trips: np.ndarray, flagged: np.ndarray) -> np.ndarray:
    """Natural log of the chance that ``trips`` drawn from ``rows`` hold ``flagged`` of the ``flags`` or more.

    Meant for segments with more flags than expected, where each further term of
    the hypergeometric tail is smaller than the one before.
    """
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    first = choose(flags, flagged) + choose(rows - flags, trips - flagged) - choose(rows, trips)
    total, term, k = np.ones(len(trips)), np.ones(len(trips)), flagged.astype(float)
    while (term > total * 1e-17).any():
        term = term * np.maximum(flags - k, 0) * np.maximum(trips - k, 0) / ((k + 1) * (rows - flags - trips + k + 1))
        total, k = total + term, k + 1
    return first + np.log(total)


def count_segments(scored: DataFrame, flag: str, columns: Sequence[str], most: int, min_trips: int) -> DataFrame:
    """``conditions, trips, flagged`` of every segment with at least ``min_trips`` trips."""
    condition = {c: F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))).alias(c) for c in columns}
    cells = reuse(scored.groupBy(*condition.values()).agg(F.count(F.lit(1)).alias("trips"), F.count_if(flag).alias("flagged")))
    counts = [F.sum("trips").alias("trips"), F.sum("flagged").alias("flagged")]
    # A segment has no more trips than each of its conditions, so rare values are left out of all combinations.
    # What is collected is bounded by the values that the columns can have: hours, weekdays, zones.
    single = cells.groupingSets([[F.col(c)] for c in columns], *columns).agg(*counts).where(F.col("trips") >= min_trips)
    common = [r[0] for r in single.select(F.coalesce(*columns)).collect()]
    usable = cells.select(*[F.when(F.col(c).isin([v for v in common if v.startswith(f"{c}=")]), F.col(c)).alias(c) for c in columns],
                          "trips", "flagged")
    sets = [[F.col(c) for c in chosen] for n in range(1, most + 1) for chosen in combinations(columns, n)]
    found = usable.groupingSets(sets, *columns).agg(*counts, F.grouping_id().alias("absent"))
    given = F.array_compact(F.array(*columns))
    complete = F.size(given) == F.lit(len(columns)) - F.bit_count("absent")
    return found.where(complete & (F.col("trips") >= min_trips)).select(given.alias("conditions"), "trips", "flagged")


def _named(conditions: Column) -> Column:
    return F.array_join(conditions, " & ")


def overrepresented_segments(scored: DataFrame, flag: str = "iso_forest_flag", columns: Sequence[str] = SEGMENT_COLUMNS,
                             most: int = 3, min_trips: int = 50, level: float = 0.05) -> DataFrame:
    """Segments whose share of flagged trips is too high to be chance, strongest evidence first.

    ``lift`` is the flagged share of the segment over that of all rows.
    ``evidence`` is -log10 of the chance of as many flags, times the number of
    segments tested.  A segment is left out if fewer of its conditions alone give
    an equal or higher lift.
    """
    totals = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias("flags")).first()
    rows, flags = totals["rows"], totals["flags"]
    tested = reuse(count_segments(scored, flag, columns, most, min_trips).withColumn("segment", _named(F.col("conditions"))))
    n_tested = tested.count()
    ship_by_value(__name__)

    @F.pandas_udf("double")
    def log10_chance(trips: pd.Series, flagged: pd.Series) -> pd.Series:
        return pd.Series(log_chance(rows, flags, trips.to_numpy(), flagged.to_numpy()) / math.log(10))

    frequent = tested.where(F.col("flagged") * F.lit(rows) > F.col("trips") * F.lit(flags))
    likely = frequent.withColumn("evidence", -log10_chance("trips", "flagged") - math.log10(max(n_tested, 1)))
    likely = reuse(likely.where(F.col("evidence") > -math.log10(level)))
    without_one = F.transform("conditions", lambda x: _named(F.filter("conditions", lambda y: y != x)))
    parts = F.when(F.size("conditions") > 1, F.array_union("conditions", without_one))
    wider = (likely.select("segment", "trips", "flagged", F.explode(parts).alias("part"))
             .join(tested.select(F.col("segment").alias("part"), F.col("trips").alias("part_trips"), F.col("flagged").alias("part_flagged")), "part")
             .where(F.col("part_flagged") * F.col("trips") >= F.col("flagged") * F.col("part_trips")))
    lift = (F.col("flagged") / F.col("trips")) / F.lit(flags / max(rows, 1))
    return (likely.join(wider.select("segment"), "segment", "left_anti")
            .select("segment", F.size("conditions").alias("conditions"), "trips", "flagged", lift.alias("lift"), "evidence")
            .orderBy(F.desc("evidence"), "segment"))
