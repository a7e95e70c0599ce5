"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new temporary one where none is set, as in local runs."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="tripscope-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class _Steps(threading.local):
    """For each step that runs in a thread and leaves only its result, the tables stored since it began."""

    def __init__(self):
        self.open: list[list[str]] = []


_steps = _Steps()


def stored(df: DataFrame) -> DataFrame:
    """Write a table and read it back: later steps neither recompute it nor depend on the executors that made it.

    The table stays in the checkpoint folder, like Spark's own checkpoints, unless
    the step that stores it deletes it (``leaves_only_result``).
    """
    path = f"{shared_folder(df.sparkSession)}/tripscope-{uuid.uuid4().hex}"
    if _steps.open:
        _steps.open[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaves_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store the table it returns, and delete the tables that it stored on the way."""
    @functools.wraps(step)
    def run(*args, **options) -> DataFrame:
        _steps.open.append([])
        try:
            result = stored(step(*args, **options))
            spark, (*passed, kept) = result.sparkSession, _steps.open[-1]
        finally:
            _steps.open.pop()
        for name in passed:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        if _steps.open:
            _steps.open[-1].append(kept)
        return result
    return run
