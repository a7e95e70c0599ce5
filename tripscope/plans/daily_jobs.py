"""Jobs that work day by day and store what later days need.

Tables have one folder per pickup date, so a question about a week reads that
week, and one day can be redone without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import daily
from tripscope.operators.features import DEFAULT_END, DEFAULT_START, FEATURE_COLUMNS, filter_window
from tripscope.plans import jobs
from tripscope.plans.storage import run_folder
from tripscope.sources.landed import write_by_date

DAILY_COLUMNS = ("pickup_date", *[c for c in FEATURE_COLUMNS if "route" not in c and "deviation" not in c],
                 "known_trips", "known_fare_per_mile", "known_deviation")


class DailyFeatures:
    """A table of trip features by day, in which a trip is compared with earlier days only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.sums_path = f"{folder.rstrip('/')}/route_sums.parquet"
        self.features_path = f"{folder.rstrip('/')}/features.parquet"

    def build(self, trips: DataFrame) -> DataFrame:
        """Store the sums and features of every day."""
        known = daily.known_each_day(write_by_date(daily.route_sums(trips), self.sums_path))
        return write_by_date(daily.compare_with_earlier_days(trips, known).select(*DAILY_COLUMNS), self.features_path)

    def redo(self, trips: DataFrame, day: str) -> DataFrame:
        """Replace the rows of one day, which are left empty if it has no trips; all other days stay as they are.

        Later days were compared with this day's old fares; redo them too if those changed.
        """
        trips = filter_window(trips, day, day)
        sums = daily.route_sums(trips)
        self._replace(sums, self.sums_path, day)
        stored = self.spark.read.schema(sums.schema).parquet(self.sums_path)
        features = daily.compare_with_earlier_days(trips, daily.known_before(stored, day)).select(*DAILY_COLUMNS)
        self._replace(features, self.features_path, day)
        return self.spark.read.schema(features.schema).parquet(self.features_path).select(*DAILY_COLUMNS)

    @staticmethod
    def _replace(rows: DataFrame, path: str, day: str) -> None:
        # Written into the day's own folder, so that a day without rows replaces an old one too.
        rows.drop("pickup_date").hint("rebalance").write.mode("overwrite").parquet(f"{path}/pickup_date={day}")


def daily_feature_store(spark: SparkSession, root: str, out: str | None = None, day: str | None = None) -> DataFrame:
    """Store trip features by day; with ``day``, redo only that day of the table in ``out``."""
    store = DailyFeatures(spark, out or run_folder(spark, "daily"))
    trips = jobs.rated_trips(spark, root)
    return store.redo(trips, day) if day else store.build(trips)


def drift_between_weeks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a sketch of each feature and day, and compare all weeks by them."""
    folder = (out or run_folder(spark, "sketches")).rstrip("/")
    sketches = write_by_date(daily.feature_sketches(jobs.features(spark, root)), f"{folder}/feature_sketches.parquet")
    return daily.drift_between_weeks(sketches)


def routes_by_date_range(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store a bitmap of each day's routes, and count trips and routes for every range of days by them."""
    folder = (out or run_folder(spark, "routes")).rstrip("/")
    bitmaps = write_by_date(daily.route_bitmaps(jobs.rated_trips(spark, root)), f"{folder}/route_bitmaps.parquet")
    return daily.routes_by_date_range(bitmaps, DEFAULT_START, DEFAULT_END)
