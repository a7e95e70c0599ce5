"""Jobs that read trips or messages as a stream, each ``(spark, root, out) -> DataFrame``.

``out`` is where a job lives: its tables and its checkpoint.  A run on the same
``out`` goes on where the last one stopped; without ``out`` each run starts anew
in a folder of its own under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import features as feat
from tripscope.operators.dedup import MESSAGE_COLUMNS
from tripscope.plans import jobs
from tripscope.plans.storage import reuse, run_folder, spread
from tripscope.sources import tables as T
from tripscope.sources.landed import distinct_records, write_by_date
from tripscope.sources.stream import stream_table
from tripscope.streaming import ingest, recent, scoring


def rated(raw: DataFrame) -> DataFrame:
    """Valid trips with their rates; works on a table and on a stream."""
    kept = feat.normalize_trips(raw).transform(feat.filter_window).transform(feat.filter_valid_trips)
    return kept.transform(feat.add_time_features).transform(feat.add_rate_features)


def score_arriving_trips(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Score the later trips as a stream, against the fares, forest and threshold of the earlier ones.

    The first run on ``out`` learns from the earlier 83 % of the trips and stores
    that; later runs only read it, and score the files that came since.
    """
    folder = (out or run_folder(spark, "arrivals")).rstrip("/")
    if not scoring.has_learnt(spark, folder):
        past = reuse(spread(rated(T.read_named(spark, root, T.TRIP_RECORDS))))
        scoring.learn(past, jobs.forest_nodes(spark, root), folder)
        past.unpersist()
    history = scoring.StoredHistory(spark, folder)
    arriving = rated(stream_table(spark, T.table_path(root, T.TRIP_RECORDS), max_files))
    query = scoring.start_scoring(arriving, history, f"{folder}/scored", f"{folder}/checkpoint")
    query.awaitTermination()
    return T.read_written(spark, f"{folder}/scored", history.score(arriving).schema)


def dedup_trip_messages(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """The first message for each pickup time and total over the whole topic, however long ago that was.

    It is the stream ingest without a gate: what it saw is in its checkpoint.
    """
    paths = ingest.IngestPaths.under(out or run_folder(spark, "first_messages"))
    messages = stream_table(spark, T.table_path(root, T.TRIP_MESSAGES), max_files)
    ingest.ingest_trip_stream(messages, paths, rules={}, columns=MESSAGE_COLUMNS).awaitTermination()
    return ingest.read_landed(spark, paths, MESSAGE_COLUMNS)


def dedup_recent_messages(spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Trip messages without those that repeat one of the last two hours; what is older is forgotten."""
    folder = (out or run_folder(spark, "recent")).rstrip("/")
    messages = stream_table(spark, T.table_path(root, T.TRIP_MESSAGES), max_files)
    recent.start_recent_dedup(messages, f"{folder}/messages", f"{folder}/checkpoint").awaitTermination()
    return T.read_written(spark, f"{folder}/messages", messages.select(*MESSAGE_COLUMNS).schema)


def stream_ingest_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream ingest on ``out`` and return what each of its micro-batches read, blocked and rejected."""
    folder = out or run_folder(spark, "ingest")
    jobs.ingest_trip_stream(spark, root, out=folder)
    return ingest.batch_metrics(spark, ingest.IngestPaths.under(folder))


def compact_landed_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the landed files into one typed table by pickup date, each record once."""
    folder = (out or run_folder(spark, "compacted")).rstrip("/")
    landed = T.read_by_name(spark, [T.table_path(root, T.LANDED_TRIPS)])
    return write_by_date(distinct_records(landed), f"{folder}/trips.parquet")
