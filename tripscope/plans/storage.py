"""Where jobs keep intermediate tables, models and stream state.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``, or the one set on the SparkContext), in a fresh
sub-folder per run, so that every executor can read what another wrote and
nothing depends on one machine's local disk.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """Neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint folder is set."""


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tripscope/{job}/{uuid.uuid4().hex}"


def reuse(df: DataFrame) -> DataFrame:
    """Keep a frame that several actions of one job read; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame over at least ``min_partitions`` tasks when it has fewer.

    Small inputs can scan as a single split, which would leave one task to do
    all per-row model work; large inputs already have many splits and pass
    through without a shuffle.  Meant for frames as they are read: to count
    the tasks of a join or an aggregate, Spark would run its shuffles.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
