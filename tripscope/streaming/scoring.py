"""Scoring trips as they arrive, with nothing learnt from the new trips.

``learn`` looks at past trips once and stores what it learnt: the fares of each
route, the forest, the score above which a trip is flagged, and the time up to
which trips count as past.  ``start_scoring`` joins a stream of later trips to
those tables.  A scored row depends on its own trip and the stored tables
alone, so the stream keeps no state: however trips fall into micro-batches, and
wherever a run stops, the result is the same.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripscope.functions.exprs import round_half
from tripscope.operators.features import MIN_ROUTE_TRIPS, ROUTE, route_baselines
from tripscope.operators.forest import ForestModel, isolation_flag, isolation_threshold
from tripscope.operators.split import cut_literal, train_cut, training_rows
from tripscope.sources.tables import read_table, write_table

SCORED_COLUMNS = ("trip_id", "pickup_time", *ROUTE, "fare_per_mile", "known_trips", "known_fare_per_mile",
                  "deviation", "iso_forest_score", "iso_forest_flag")


def known_fares(history: DataFrame) -> DataFrame:
    """Per route: the number of past trips and their fare per mile, a ratio of exact sums."""
    return route_baselines(history).select(*ROUTE, F.col("route_trip_count").alias("known_trips"),
                                           F.col("route_avg_fare_per_mile").alias("known_fare_per_mile"))


def compare_with_known_fares(trips: DataFrame, known: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Add the known fare of each trip's route and the deviation from it; a route never seen has 0 known trips.

    ``deviation`` is NULL where fewer than ``min_trips`` past trips tell the usual fare.
    """
    deviation = F.when(F.col("known_trips") >= min_trips, round_half(F.col("fare_per_mile") - F.col("known_fare_per_mile"), 2))
    return (trips.join(known, list(ROUTE), "left")
            .withColumn("known_trips", F.coalesce("known_trips", F.lit(0)))
            .withColumn("deviation", deviation)
            .withColumn("fare_per_mile_deviation_imputed", F.coalesce("deviation", F.lit(0.0))))


class StoredHistory:
    """What past trips taught, read from the folder in which ``learn`` stored it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.known = spark.read.parquet(f"{folder}/known_fares.parquet")
        self.model = ForestModel(spark, spark.read.parquet(f"{folder}/forest_nodes.parquet"))
        limits = spark.read.parquet(f"{folder}/limits.parquet").first()
        self.cut: datetime | None = limits["cut"]
        self.threshold: float | None = limits["threshold"]

    def score(self, trips: DataFrame) -> DataFrame:
        """Trips with the known fare of their route, their score and whether it is above the threshold."""
        scored = self.model.score(compare_with_known_fares(trips, self.known))
        return isolation_flag(scored, self.threshold).select(*SCORED_COLUMNS)

    def later_trips(self, trips: DataFrame) -> DataFrame:
        """Trips picked up after the past ended; all of them where there was no past trip."""
        return trips if self.cut is None else trips.where(F.col("pickup_time") > cut_literal(self.cut))


def has_learnt(spark: SparkSession, folder: str) -> bool:
    """Whether ``learn`` has finished in this folder."""
    return read_table(spark, f"{folder}/limits.parquet", missing_ok=True) is not None


def learn(trips: DataFrame, nodes: DataFrame, folder: str) -> None:
    """Store what the earlier 83 % of ``trips`` teach: route fares, the forest ``nodes`` and the flag threshold.

    ``limits`` is written last, so a folder that has it is complete.
    """
    spark = trips.sparkSession
    cut = train_cut(trips)
    history = training_rows(trips, cut)
    write_table(known_fares(history), f"{folder}/known_fares.parquet")
    write_table(nodes, f"{folder}/forest_nodes.parquet")
    known = spark.read.parquet(f"{folder}/known_fares.parquet")
    threshold = isolation_threshold(ForestModel(spark, nodes).score(compare_with_known_fares(history, known)))
    limits = spark.range(1).select(cut_literal(cut).alias("cut"), F.lit(threshold).cast("double").alias("threshold"))
    write_table(limits, f"{folder}/limits.parquet")


def start_scoring(arriving: DataFrame, history: StoredHistory, path: str, checkpoint: str) -> StreamingQuery:
    """Append the scored trips of a stream to ``path``; each trip is written once, also after a stop."""
    return (history.score(history.later_trips(arriving)).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
