"""Time split of the feature table into training and validation sides.

The cut is the ``q`` quantile of pickup time over rows (not over elapsed
time), interpolated between the microsecond values of neighbouring ranks and
truncated to the microsecond.  Rows at the cut are training rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.exprs import epoch_micros, from_epoch_micros
from tripscope.functions.quantiles import exact_quantile, quantile

TRAIN_QUANTILE = 0.83
TRAIN, VALIDATION = "train", "validation"
_EPOCH = datetime(1970, 1, 1)


class SplitOverlapError(AssertionError):
    """Training and validation pickup times overlap."""


def cut_frame(df: DataFrame, col: str = "pickup_time", q: float = TRAIN_QUANTILE,
              exact: bool = True) -> DataFrame:
    """One row: ``cut`` (timestamp_ntz) and ``rows``, the count it was taken over."""
    agg = df.agg(
        F.floor(quantile(epoch_micros(col), q, exact=exact)).alias("_cut_us"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(from_epoch_micros("_cut_us").alias("cut"), "rows")


def train_cut(df: DataFrame, col: str = "pickup_time", q: float = TRAIN_QUANTILE,
              exact: bool = True):
    """The cut as a Python ``datetime`` (or ``None`` for an empty input)."""
    if not exact:
        return cut_frame(df, col, q, exact).first()["cut"]
    cut_us = exact_quantile(df, epoch_micros(col), q)
    if cut_us is None:
        return None
    return _EPOCH + timedelta(microseconds=math.floor(cut_us))


def cut_literal(cut) -> F.Column:
    """The cut as a ``timestamp_ntz`` literal, built from text so no time zone applies."""
    if cut is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(cut.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def side_column(col: str, cut) -> F.Column:
    if cut is None:
        return F.lit(None).cast("string")
    return F.when(F.col(col) <= cut_literal(cut), F.lit(TRAIN)).otherwise(F.lit(VALIDATION))


def tag_split(df: DataFrame, cut, col: str = "pickup_time") -> DataFrame:
    """Add ``side`` (train/validation) for a given cut."""
    return df.withColumn("side", side_column(col, cut))


def training_rows(df: DataFrame, cut, col: str = "pickup_time") -> DataFrame:
    if cut is None:
        return df.limit(0)
    return df.where(F.col(col) <= cut_literal(cut))


def validation_rows(df: DataFrame, cut, col: str = "pickup_time") -> DataFrame:
    if cut is None:
        return df.limit(0)
    return df.where(F.col(col) > cut_literal(cut))


def train_validation_split(df: DataFrame, col: str = "pickup_time", q: float = TRAIN_QUANTILE,
                           exact: bool = True) -> DataFrame:
    """Per row: trip_id, pickup_time, side and the cut (the same on every row)."""
    cut = train_cut(df, col, q, exact)
    return df.select(
        "trip_id", col, side_column(col, cut).alias("side"),
        cut_literal(cut).alias("cut"),
    )


def split_summary(df: DataFrame, cut, col: str = "pickup_time", check: bool = True) -> DataFrame:
    """Rows and first and last time per side; raises if the sides overlap."""
    tagged = tag_split(df, cut, col)
    agg = tagged.agg(
        F.count_if(F.col("side") == TRAIN).alias("train_rows"),
        F.min(F.when(F.col("side") == TRAIN, F.col(col))).alias("train_first"),
        F.max(F.when(F.col("side") == TRAIN, F.col(col))).alias("train_last"),
        F.count_if(F.col("side") == VALIDATION).alias("val_rows"),
        F.min(F.when(F.col("side") == VALIDATION, F.col(col))).alias("val_first"),
        F.max(F.when(F.col("side") == VALIDATION, F.col(col))).alias("val_last"),
    )
    if check:
        row = agg.first()
        if row["train_last"] is not None and row["val_first"] is not None and row["train_last"] >= row["val_first"]:
            raise SplitOverlapError(f"training ends {row['train_last']} after validation starts {row['val_first']}")
    return agg.select(F.explode(F.array(
        F.struct(F.lit(TRAIN).alias("side"), F.col("train_rows").alias("rows"),
                 F.col("train_first").alias("first_pickup"), F.col("train_last").alias("last_pickup")),
        F.struct(F.lit(VALIDATION).alias("side"), F.col("val_rows").alias("rows"),
                 F.col("val_first").alias("first_pickup"), F.col("val_last").alias("last_pickup")),
    )).alias("s")).select("s.*")


def approx_train_cut(df: DataFrame, col: str = "pickup_time", q: float = TRAIN_QUANTILE,
                     accuracy: int = 10_000) -> DataFrame:
    """The cut from a fixed-memory approximate quantile, with the rows it puts in training.

    ``percentile_approx`` returns a value of the input whose rank is within
    ``n / accuracy`` of the exact one.
    """
    agg = df.agg(F.percentile_approx(epoch_micros(col), q, accuracy).alias("_cut_us")).first()
    if agg["_cut_us"] is None:
        return df.agg(F.lit(None).cast("timestamp_ntz").alias("cut"), F.lit(0).cast("long").alias("train_rows"))
    cut = agg["_cut_us"]
    return df.agg(
        from_epoch_micros(F.lit(cut)).alias("cut"),
        F.count_if(epoch_micros(col) <= F.lit(cut)).alias("train_rows"),
    )


# Reference SQL (DuckDB dialect) for the split, over a ``features`` CTE that
# callers prepend (see ``features.FEATURES_SQL``).
CUT_CTE_SQL = """cut AS (
  SELECT CAST(floor(quantile_cont(CAST(epoch_us(pickup_time) AS DOUBLE), 0.83)) AS BIGINT) AS cut_us
  FROM features
), sides AS (
  SELECT f.*, CASE WHEN epoch_us(f.pickup_time) <= c.cut_us THEN 'train' ELSE 'validation' END AS side,
         make_timestamp(c.cut_us) AS cut
  FROM features f, cut c
)"""

TRAIN_VALIDATION_SPLIT_BODY_SQL = "SELECT trip_id, pickup_time, side, cut FROM sides"

SPLIT_SUMMARY_BODY_SQL = """
SELECT s.side, CAST(count(f.side) AS BIGINT) AS rows, min(f.pickup_time) AS first_pickup,
       max(f.pickup_time) AS last_pickup
FROM (VALUES ('train'), ('validation')) s(side) LEFT JOIN sides f ON f.side = s.side
GROUP BY s.side ORDER BY s.side"""


def _with_sides(body: str) -> str:
    from tripscope.operators.features import FEATURES_SQL
    return f"WITH features AS ({FEATURES_SQL}), {CUT_CTE_SQL} {body}"


TRAIN_VALIDATION_SPLIT_SQL = _with_sides(TRAIN_VALIDATION_SPLIT_BODY_SQL)
SPLIT_SUMMARY_SQL = _with_sides(SPLIT_SUMMARY_BODY_SQL)
