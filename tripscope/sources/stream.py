"""The trip topic as a stream: Kafka, or files exported from it, and its value framing.

Messages carry a schema-registry frame: one magic byte 0, a 4-byte
big-endian writer-schema id, then the binary record.  ``split_frame`` cuts
the header off with column expressions; ``decode_values`` decodes the record
with Spark's Avro reader when that connector is on the class path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Value fields of a decoded trip message, with the broker envelope.
MESSAGE_SCHEMA = StructType([
    StructField("topic_partition", IntegerType()), StructField("kafka_offset", LongType()),
    StructField("msg_timestamp", TimestampNTZType()), StructField("msg_key", StringType()),
    StructField("schema_id", IntegerType()), StructField("error_code", StringType()),
    StructField("error_detail", StringType()), StructField("vendor_id", StringType()),
    StructField("tpep_pickup_datetime", StringType()), StructField("tpep_dropoff_datetime", StringType()),
    StructField("passenger_count", LongType()), StructField("trip_distance", DoubleType()),
    StructField("fare_amount", DoubleType()), StructField("total_amount", DoubleType()),
])


def read_message_files(spark: SparkSession, folder: str, file_glob: str | None = None,
                       schema: StructType = MESSAGE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream exported topic files (Parquet) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table, a single file or a folder, with the schema it has now."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Only as a pattern may the path name a single file: the last character becomes a set of one.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_kafka(spark: SparkSession, bootstrap: str, topic: str,
               max_offsets_per_trigger: int | None = None, **kafka_options: str) -> DataFrame:
    """Subscribe to the topic from the earliest offset; ``kafka_options`` pass through as ``kafka.*``.

    For a SASL_SSL/PLAIN broker pass ``security.protocol``, ``sasl.mechanism``
    and ``sasl.jaas.config``.  Needs the Spark Kafka connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in kafka_options.items():
        reader = reader.option(f"kafka.{k}", v)
    return reader.load()


def kafka_envelope(raw: DataFrame) -> DataFrame:
    """Kafka source rows as envelope columns plus the raw value bytes."""
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_timestamp"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value"),
    )


def frame_magic(value: Column) -> Column:
    return F.conv(F.hex(F.substring(value, 1, 1)), 16, 10).cast("int")


def frame_schema_id(value: Column) -> Column:
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("int")


def frame_payload(value: Column) -> Column:
    return F.substring(value, 6, 2_147_483_647)


def split_frame(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``magic``, ``schema_id`` and ``payload`` from framed message values."""
    v = F.col(value_col)
    return df.withColumns({"magic": frame_magic(v), "schema_id": frame_schema_id(v), "payload": frame_payload(v)})


def avro_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def decode_values(df: DataFrame, writer_schemas: Mapping[int, str], value_col: str = "value") -> DataFrame:
    """Decode framed values by their writer-schema id into one struct column ``record``.

    With Spark's Avro connector each id's payload is decoded by ``from_avro``;
    without it an Arrow-batched decoder for flat records does the work.  Rows
    whose magic byte isn't 0, whose id has no schema, or whose bytes do not
    decode, get NULL fields.
    """
    from tripscope.sources.avro_records import make_decode_fn, reader_fields
    framed = split_frame(df, value_col)
    framed = framed.withColumn("payload", F.when(F.col("magic") == 0, F.col("payload")))
    fields = reader_fields(writer_schemas)
    if avro_available(df.sparkSession):
        from pyspark.sql.avro.functions import from_avro
        record = None
        for sid, schema_json in writer_schemas.items():
            decoded = from_avro(F.col("payload"), schema_json, {"mode": "PERMISSIVE"})
            aligned = F.struct(*[(decoded[n] if n in {x for x, _ in _fields(schema_json)} else F.lit(None))
                                 .cast(t).alias(n) for n, t in fields])
            record = F.when(F.col("schema_id") == sid, aligned) if record is None else record.when(
                F.col("schema_id") == sid, aligned)
        return framed.withColumn("record", record)
    from tripscope.functions.workers import ship_by_value
    ship_by_value("tripscope.sources.avro_records")
    schema = ", ".join(f"{n} {t}" for n, t in fields)
    udf = F.pandas_udf(make_decode_fn(writer_schemas), schema)
    return framed.withColumn("record", udf(F.col("schema_id"), F.col("payload")))


def _fields(schema_json: str):
    from tripscope.sources.avro_records import parse_fields
    return parse_fields(schema_json)


def decode_trip_records(messages: DataFrame, writer_schemas: Mapping[int, str] | None = None,
                        value_col: str = "value") -> DataFrame:
    """Envelope columns, the frame header and the decoded trip fields of each message."""
    from tripscope.sources.avro_records import TRIP_WRITER_SCHEMAS
    decoded = decode_values(messages, writer_schemas or TRIP_WRITER_SCHEMAS, value_col)
    envelope = [c for c in ("topic_partition", "kafka_offset", "msg_timestamp", "msg_key") if c in messages.columns]
    return decoded.select(*envelope, "magic", "schema_id", "record.*")
