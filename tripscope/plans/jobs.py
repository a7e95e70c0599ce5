"""Jobs over a folder of trip tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``trip_records``, ``landed_trips``, ``trip_messages`` and
``forest_nodes`` as ``<name>.parquet``.  Every job reads the whole tables;
scalars that steer a plan (the time cut, thresholds, feature statistics) are
one-row aggregates fetched by small actions.

Jobs with an ``out`` argument write their table to ``<out>/<table>.parquet``,
replacing an earlier one, and return the stored rows; their counts are stored
beside it.  Without ``out`` each run writes to a new folder of its own under
the checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import audit, drift, explain, reports, sampling, zscore
from tripscope.operators import features as feat
from tripscope.operators import quality, segments, split
from tripscope.operators.forest import (
    ForestModel,
    check_no_null_features,
    fit_isolation_forest as grow_forest,
    isolation_flag,
    isolation_threshold as forest_threshold,
    rounded,
)
from tripscope.plans.storage import reuse, run_folder, spread
from tripscope.sources import tables as T

log = logging.getLogger(__name__)

SCORE_COLUMNS = ("iso_forest_score", "iso_forest_flag", "baseline_zscore", "baseline_flag")


class Outputs:
    """The folder in which a job stores its tables."""

    def __init__(self, spark: SparkSession, job: str, out: str | None = None):
        self.spark = spark
        self.folder = (out or run_folder(spark, job)).rstrip("/")

    def save(self, table: str, df: DataFrame, order_by: tuple[str, ...] | None = None) -> DataFrame:
        """Write a table, replacing an earlier one, and read it back."""
        path = f"{self.folder}/{table}.parquet"
        T.write_table(df, path, order_by=order_by)
        return self.spark.read.schema(df.schema).parquet(path)


BY_PICKUP = ("pickup_time", "trip_id")


# ------------------------------------------------------------------ inputs

def trip_records(spark: SparkSession, root: str) -> DataFrame:
    return T.read_named(spark, root, T.TRIP_RECORDS)


def features(spark: SparkSession, root: str) -> DataFrame:
    return feat.build_features(spread(trip_records(spark, root)))


def excluded(spark: SparkSession, root: str) -> DataFrame:
    return feat.excluded_trips(trip_records(spark, root))


def forest_nodes(spark: SparkSession, root: str) -> DataFrame:
    return T.read_named(spark, root, T.FOREST_NODES)


def kept_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips that pass every filter of the feature table, before the route join."""
    raw = trip_records(spark, root)
    return (feat.normalize_trips(raw).transform(feat.filter_window)
            .transform(feat.filter_valid_trips).transform(feat.add_time_features))


def rated_trips(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips with their rates: all that reports without route baselines need, in one scan."""
    return feat.add_rate_features(kept_trips(spark, root))


class Split:
    """The feature table with its time cut, training and validation sides."""

    def __init__(self, f: DataFrame, exact: bool = True):
        self.features = reuse(f)
        self.cut = split.train_cut(self.features, exact=exact)
        self.train = split.training_rows(self.features, self.cut)
        self.validation = split.validation_rows(self.features, self.cut)

    def release(self) -> None:
        """Drop the kept feature rows, once everything made from them is stored."""
        self.features.unpersist()


def split_of(spark: SparkSession, root: str, *columns: str) -> Split:
    """The split feature table, or only the named columns of it besides the pickup time."""
    f = features(spark, root)
    return Split(f.select("pickup_time", *columns) if columns else f)


# ------------------------------------------------------- feature stage jobs

def build_trip_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the feature table, and in ``baseline_coverage`` how many trips lack a route baseline."""
    outputs = Outputs(spark, "features", out)
    stored = outputs.save("features", features(spark, root), BY_PICKUP)
    outputs.save("baseline_coverage", reports.baseline_coverage(stored))
    return stored


def build_excluded_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the trips that the feature table leaves out, and in ``exclusion_counts`` how many for each reason."""
    outputs = Outputs(spark, "excluded", out)
    stored = outputs.save("excluded", excluded(spark, root), BY_PICKUP)
    outputs.save("exclusion_counts", reports.exclusion_counts(stored))
    return stored


def route_fare_baselines(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_fare_baselines(kept_trips(spark, root))


def baseline_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.baseline_coverage(features(spark, root))


def exclusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.exclusion_counts(excluded(spark, root))


def excluded_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.excluded_by_hour(excluded(spark, root))


def top_excluded(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_excluded(excluded(spark, root))


def first_trips_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_by_pickup(features(spark, root), limit=10)


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_report(trip_records(spark, root), feat.REQUIRED_SOURCE_COLUMNS)


def trip_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(trip_records(spark, root))


# ---------------------------------------------------------- named reports

def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_summary(rated_trips(spark, root))


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_hour(rated_trips(spark, root))


def top_fares(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_fares(rated_trips(spark, root))


def avg_tip_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_tip_by_hour(rated_trips(spark, root))


def popular_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.popular_routes(rated_trips(spark, root))


def expensive_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.expensive_routes(route_fare_baselines(spark, root))


def route_deviation_extremes(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_deviation_extremes(features(spark, root))


def pickup_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return reports.pickup_hotspots(rated_trips(spark, root))


def busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_hours(rated_trips(spark, root))


def longest_trips(spark: SparkSession, root: str) -> DataFrame:
    return reports.longest_trips(rated_trips(spark, root))


def avg_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_speed_by_hour(rated_trips(spark, root))


def vendor_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.vendor_comparison(rated_trips(spark, root))


def distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_routes(rated_trips(spark, root))


def sample_trips(spark: SparkSession, root: str) -> DataFrame:
    kept = rated_trips(spark, root)
    # Trips are drawn first; only those get the baseline of their route.
    drawn = sampling.sample_rows(kept, n=20_000, seed=1).join(feat.route_baselines(kept).drop("has_reliable_route_baseline"), list(feat.ROUTE))
    return feat.add_route_deviation(drawn).select(*feat.FEATURE_COLUMNS)


def fare_per_mile_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sampling.trimmed_histogram(rated_trips(spark, root), "fare_per_mile", q=0.99, max_bins=40)


def passenger_summary(spark: SparkSession, root: str) -> DataFrame:
    landed = T.read_by_name(spark, [T.table_path(root, T.LANDED_TRIPS)])
    return reports.passenger_summary(landed)


# ------------------------------------------------------------ time split

def train_validation_split(spark: SparkSession, root: str) -> DataFrame:
    return split.train_validation_split(features(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    s = split_of(spark, root, "trip_id")
    return split.split_summary(s.features, s.cut)


def approx_train_cut(spark: SparkSession, root: str) -> DataFrame:
    return split.approx_train_cut(features(spark, root))


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    s = split_of(spark, root, *zscore.MODEL_FEATURES)
    return zscore.feature_stats(s.train)


# ------------------------------------------------------------- scoring

def score_validation(s: Split, model: ForestModel, check_nulls: bool = True) -> DataFrame:
    """Validation rows with forest score and flag plus the z-score baseline and its flag."""
    if check_nulls:
        check_no_null_features(s.features, model.features)
    stats = zscore.feature_stats(s.train, model.features).collect()
    threshold = forest_threshold(model.score(s.train))
    val_z = zscore.max_zscore(s.validation, stats, model.features)
    z_threshold = zscore.zscore_threshold(val_z)
    scored = isolation_flag(model.score(val_z), threshold)
    scored = zscore.zscore_flag(scored, z_threshold)
    return scored.select(*s.features.columns, *SCORE_COLUMNS)


def fixed_model(spark: SparkSession, root: str, with_tables: bool = False) -> ForestModel:
    return ForestModel(spark, forest_nodes(spark, root), with_tables=with_tables)


def scored_with_model(spark: SparkSession, root: str, *columns: str) -> tuple[DataFrame, ForestModel]:
    """Validation trips with both scores and flags; besides the model's features they keep the named columns.

    The scored trips are kept, the feature table that they came from is not.
    """
    s, model = split_of(spark, root, *scoring_columns(*columns)), fixed_model(spark, root)
    scored = reuse(score_validation(s, model))
    scored.count()
    s.release()
    return scored, model


def scoring_columns(*columns: str) -> list[str]:
    """What scoring needs of a feature table besides the pickup time, and the named columns."""
    return [c for c in feat.FEATURE_COLUMNS if c in ("trip_id", *zscore.MODEL_FEATURES, *columns) and c != "pickup_time"]


def save_scored(outputs: Outputs, s: Split, scored: DataFrame) -> DataFrame:
    """Store scored trips with the sizes of the split, the share of flags and the agreement of both detectors."""
    stored = outputs.save("scored", scored)
    outputs.save("split_summary", split.split_summary(s.features, s.cut))
    outputs.save("flag_rate", audit.flag_rate(stored))
    outputs.save("method_agreement", audit.method_agreement(stored))
    s.release()
    return stored


def score_trips_with_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the validation trips as the model in ``forest_nodes`` scores them."""
    s = split_of(spark, root)
    return save_scored(Outputs(spark, "scored", out), s, score_validation(s, fixed_model(spark, root)))


def isolation_scores(spark: SparkSession, root: str) -> DataFrame:
    f = features(spark, root)
    return fixed_model(spark, root).score(f).select("trip_id", "iso_forest_score")


def isolation_threshold(spark: SparkSession, root: str) -> DataFrame:
    s = split_of(spark, root, *zscore.MODEL_FEATURES)
    model = fixed_model(spark, root)
    train_scored = reuse(model.score(s.train).select("iso_forest_score"))
    threshold = forest_threshold(train_scored)
    thr = F.lit(threshold).cast("double")
    return train_scored.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.count_if(rounded("iso_forest_score") > F.round(thr, 9)).alias("train_above"),
    ).select("train_rows", thr.alias("threshold"), "train_above")


def fit_isolation_forest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grow a forest on the training trips and store it as ``forest_nodes``.

    ``score_trips_with_model`` and the explanations read such a table from their
    input folder.
    """
    s = split_of(spark, root, "trip_id", *zscore.MODEL_FEATURES)
    stored = Outputs(spark, "forest", out).save("forest_nodes", grow_forest(s.train))
    s.release()
    return stored


def score_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit a fresh forest on the training side and store it with the scored validation side."""
    outputs, s = Outputs(spark, "scored", out), split_of(spark, root)
    check_no_null_features(s.features)
    model = ForestModel(spark, outputs.save("forest_nodes", grow_forest(s.train)))
    return save_scored(outputs, s, score_validation(s, model, check_nulls=False))


def explain_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit a fresh forest, score every validation row and store the explained rows.

    ``global_importance`` and ``case_studies`` are stored beside them.
    """
    outputs, s = Outputs(spark, "explained", out), split_of(spark, root)
    check_no_null_features(s.features)
    model = ForestModel(spark, outputs.save("forest_nodes", grow_forest(s.train)), with_tables=True)
    threshold = forest_threshold(model.score(s.train))
    # The pass that explains a row also yields its score.
    rows = explain.explain_rows(s.validation.select(*feat.FEATURE_COLUMNS), model, keep_score=True)
    scored = isolation_flag(rows.withColumnRenamed("_explained_score", "iso_forest_score"), threshold)
    stored = outputs.save("explained", scored.select(*feat.FEATURE_COLUMNS, "iso_forest_score", "iso_forest_flag",
                                                     *explain.shap_columns(model.features)))
    outputs.save("global_importance", explain.global_importance(stored))
    outputs.save("case_studies", explain.case_studies(stored.drop(*explain.shap_columns(model.features)), model))
    s.release()
    return stored


def flagged_trips(spark: SparkSession, root: str, reliable: bool | None = None) -> DataFrame:
    return audit.flagged_rows(scored_with_model(spark, root, *feat.FEATURE_COLUMNS)[0], reliable=reliable).select(*feat.FEATURE_COLUMNS, *SCORE_COLUMNS)


def unreliable_route_lift(spark: SparkSession, root: str) -> DataFrame:
    return audit.unreliable_route_lift(scored_with_model(spark, root, audit.RELIABLE)[0])


def reserved_zone_lift(spark: SparkSession, root: str) -> DataFrame:
    return audit.reserved_zone_lift(scored_with_model(spark, root, *feat.ROUTE)[0])


def control_lift(spark: SparkSession, root: str) -> DataFrame:
    return audit.control_lift(scored_with_model(spark, root, audit.RELIABLE)[0])


def overrepresented_segments(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of trip attributes that the forest flags more often than chance explains."""
    return segments.overrepresented_segments(scored_with_model(spark, root, *segments.SEGMENT_COLUMNS)[0])


def flagged_profile(spark: SparkSession, root: str) -> DataFrame:
    return audit.flagged_profile(scored_with_model(spark, root, audit.RELIABLE)[0])


def method_agreement(spark: SparkSession, root: str) -> DataFrame:
    return audit.method_agreement(scored_with_model(spark, root)[0])


def flag_rate(spark: SparkSession, root: str) -> DataFrame:
    return audit.flag_rate(scored_with_model(spark, root)[0])


def top_scores(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return (scored_with_model(spark, root, *feat.ROUTE, audit.RELIABLE)[0].orderBy(F.desc("iso_forest_score"), "trip_id").limit(k)
            .select("PULocationID", "DOLocationID", "speed_mph", "fare_per_mile",
                    "fare_per_mile_deviation_imputed", "has_reliable_route_baseline",
                    "iso_forest_score", "baseline_zscore"))


def top_anomalies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports.top_anomalies(scored_with_model(spark, root, *feat.ROUTE)[0], k)


def flagged_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_with_model(spark, root)[0]
    return sampling.histogram(scored.where(F.col("iso_forest_flag")), "iso_forest_score", max_bins=30)


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    s = split_of(spark, root, *scoring_columns(*feat.ROUTE))
    return reports.overview(s.features, excluded(spark, root), score_validation(s, fixed_model(spark, root)))


# --------------------------------------------------------- explanations

def explain_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the contribution of every feature to the score of each validation trip."""
    scored, model = scored_with_model(spark, root)
    keep = ("trip_id", "iso_forest_score", "iso_forest_flag")
    explained = explain.explain_rows(scored.select(*keep, *model.features), model)
    return Outputs(spark, "explained", out).save("explained", explained.select(*keep, *explain.shap_columns(model.features)))


def ranked_contributions(spark: SparkSession, root: str) -> DataFrame:
    return explain.ranked_contributions(explain_rows(spark, root))


def global_importance(spark: SparkSession, root: str) -> DataFrame:
    scored, model = scored_with_model(spark, root)
    flagged = scored.where(F.col("iso_forest_flag")).select("trip_id", "iso_forest_flag", *model.features)
    return explain.global_importance(explain.explain_rows(flagged, model))


def case_studies(spark: SparkSession, root: str) -> DataFrame:
    scored, model = scored_with_model(spark, root, *explain.CASE_COLUMNS)
    return explain.case_studies(scored, model)


# --------------------------------------------------------------- drift

def _monitored(spark: SparkSession, root: str) -> Split:
    return split_of(spark, root, "day_of_week", *drift.MONITORED_FEATURES)


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = _monitored(spark, root)
    return s.train, s.validation


def quantile_edges(spark: SparkSession, root: str) -> DataFrame:
    ref, _ = _sides(spark, root)
    return drift.quantile_edges(ref)


def bin_shares(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = _sides(spark, root)
    return drift.bin_shares(ref, cur, drift.quantile_edges(ref))


def feature_psi(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = _sides(spark, root)
    return drift.feature_psi(ref, cur)


def approx_drift_edges(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = _sides(spark, root)
    return drift.feature_psi(ref, cur, exact=False)


def drift_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = _sides(spark, root)
    return drift.drift_sensitivity(ref, cur)


def drift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store how far each feature drifted; logs a warning when the model should be trained again."""
    s = _monitored(spark, root)
    stored = Outputs(spark, "drift", out).save("drift_report", drift.drift_report(s.train, s.validation))
    s.release()
    drifted = [row.feature for row in stored.where(F.col("verdict_real") == drift.SIGNIFICANT).collect()]
    if drifted:
        log.warning("Train the model again; these features drifted: %s", ", ".join(drifted))
    return stored


def drift_report_long(spark: SparkSession, root: str) -> DataFrame:
    return drift.drift_report_long(drift_report(spark, root))


def weekday_shares(spark: SparkSession, root: str) -> DataFrame:
    ref, cur = _sides(spark, root)
    return drift.category_shares(ref, cur, "day_of_week")


def retrain_signal(spark: SparkSession, root: str) -> DataFrame:
    return drift.retrain_signal(feature_psi(spark, root))


# ----------------------------------------------------- sources together

def unify_trip_sources(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.sources.unify import unify_trips
    return unify_trips(trip_records(spark, root), T.read_by_name(spark, [T.table_path(root, T.LANDED_TRIPS)]))


# ------------------------------------------------------------ messages

def trip_messages(spark: SparkSession, root: str) -> DataFrame:
    return T.read_named(spark, root, T.TRIP_MESSAGES)


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators.dedup import duplicate_count as count_repeats
    return count_repeats(trip_messages(spark, root))


def message_range_checks(spark: SparkSession, root: str) -> DataFrame:
    from tripscope.operators.dedup import message_range_checks as checks
    return checks(trip_messages(spark, root))


def quarantined_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the first messages that break a range rule."""
    from tripscope.operators.dedup import quarantined_messages as rejects
    return Outputs(spark, "quarantine", out).save("quarantine", rejects(trip_messages(spark, root)))


def ingest_trip_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream ingest over the exported topic file; returns the landed clean rows.

    ``out`` is where the ingest lives: its landed rows and its checkpoint.  A run
    on the same ``out`` goes on where the last one stopped and reads only new
    messages; without ``out`` each run starts anew in a folder of its own.
    """
    from tripscope.sources.stream import read_message_files
    from tripscope.streaming.ingest import IngestPaths, ingest_trip_stream as start, read_landed
    paths = IngestPaths.under(out or run_folder(spark, "ingest"))
    stream = read_message_files(spark, root.rstrip("/"), file_glob=f"{T.TRIP_MESSAGES}.parquet")
    query = start(stream, paths)
    query.awaitTermination()
    return read_landed(spark, paths)


# ------------------------------------------------------ monthly pipeline

def monthly_trip_monitoring(spark: SparkSession, root: str, start: str = feat.DEFAULT_START,
                            end: str = feat.DEFAULT_END, out: str | None = None) -> DataFrame:
    """Run the month's stages in order, each writing its table; returns one row per stage.

    features -> excluded trips -> scored (forest fitted on training rows and
    saved) -> explained -> drift report.  Later stages read the stored feature
    table, not the source, so the source is scanned twice (features and
    exclusions) however many stages follow.
    """
    outputs = Outputs(spark, "monthly", out)
    raw = trip_records(spark, root)
    written = []

    def save(stage: str, df: DataFrame, order_by: tuple[str, ...] | None = None) -> DataFrame:
        stored = outputs.save(stage, df, order_by)
        written.append((stage, f"{outputs.folder}/{stage}.parquet", stored.count()))
        return stored

    stored_features = save("features", feat.build_features(raw, start, end), BY_PICKUP)
    save("excluded", feat.excluded_trips(raw, start, end), BY_PICKUP)
    save("baseline_coverage", reports.baseline_coverage(stored_features))
    s = Split(spread(stored_features))
    outputs.save("split_summary", split.split_summary(s.features, s.cut))
    check_no_null_features(s.features)
    model = ForestModel(spark, save("forest_nodes", grow_forest(s.train)), with_tables=True)
    scored = save("scored", score_validation(s, model, check_nulls=False))
    save("explained", explain.explain_rows(scored.drop("baseline_zscore", "baseline_flag"), model))
    save("flag_rate", audit.flag_rate(scored))
    save("drift_report", drift.drift_report(s.train, s.validation))
    s.release()
    return spark.createDataFrame(written, "stage string, path string, rows bigint")
