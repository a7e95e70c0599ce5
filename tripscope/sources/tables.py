"""Batch scans and writes of the trip tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` file or
folder per table; any URI scheme the cluster's Hadoop file systems know
(``file:``, ``hdfs:``, ``gs:``, ``s3a:``) works, since Spark picks the file
system from the scheme.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

TRIP_RECORDS = "trip_records"
TRIP_MESSAGES = "trip_messages"
LANDED_TRIPS = "landed_trips"
FOREST_NODES = "forest_nodes"

#: Files whose schemas are read at the same time where those of a table differ.
SCHEMA_READERS = 32


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, uri: str, missing_ok: bool = False) -> DataFrame | None:
    """Scan a Parquet table; an absent optional table gives ``None``."""
    try:
        return spark.read.parquet(uri)
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_named(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame | None:
    return read_table(spark, table_path(root, name), missing_ok=missing_ok)


def read_written(spark: SparkSession, uri: str, schema: StructType | str) -> DataFrame:
    """What jobs wrote to ``uri`` so far; an empty frame before the first write."""
    try:
        return spark.read.schema(schema).parquet(uri)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, uri: str, order_by: Sequence[str] | None = None,
                partition_by: Sequence[str] | None = None) -> str:
    """Overwrite a stage's Parquet output; an empty result still writes an empty table.

    ``order_by`` sorts globally (a range-partitioned sort), so files and the
    rows within them follow that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def _cast_to(df: DataFrame, target: dict[str, str]) -> DataFrame:
    exprs = []
    for field in df.schema.fields:
        if field.name in target and field.dataType.simpleString() != target[field.name]:
            exprs.append(F.col(field.name).cast(target[field.name]).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def union_by_name(frames: Iterable[DataFrame], types: dict[str, str] | None = None) -> DataFrame:
    """Align frames by column name, fill absent columns with NULL, cast to ``types``.

    ``mergeSchema`` fails when groups disagree on a type (int against string,
    long against double), so each group is cast before the union.
    """
    frames = list(frames)
    if types:
        frames = [_cast_to(f, types) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_by_name(spark: SparkSession, globs: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Scan many Parquet files, aligning columns by name; a column that any file has is in the result.

    The files of a glob are read together, their schemas merged.  Where two of
    them disagree on a type, the files are grouped by schema and each column gets
    a type that holds all its values: ``types`` where given, text if any group has
    text, else the wider number.
    """
    frames = []
    for glob in globs:
        try:
            frames.append(spark.read.option("mergeSchema", True).parquet(glob))
        except Exception as exc:
            if "MERGE" not in str(exc).upper():
                raise
            frames += _read_by_schema(spark, glob)
    texts = {f.name: "string" for frame in frames for f in frame.schema.fields if f.dataType.simpleString() == "string"}
    return union_by_name(frames, texts | (types or {}))


def _read_by_schema(spark: SparkSession, glob: str) -> list[DataFrame]:
    """One frame for each distinct schema among the files of a glob; many schemas are read at a time."""
    paths = list(spark.read.parquet(glob).inputFiles())
    with ThreadPoolExecutor(SCHEMA_READERS) as readers:
        schemas = list(readers.map(lambda path: spark.read.parquet(path).schema.json(), paths))
    files: dict[str, list[str]] = {}
    for path, schema in zip(paths, schemas):
        files.setdefault(schema, []).append(path)
    return [spark.read.parquet(*paths) for paths in files.values()]
