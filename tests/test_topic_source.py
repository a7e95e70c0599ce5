"""Options of the topic subscription and the envelope of its rows, without a broker."""

from datetime import datetime
from types import SimpleNamespace

from tripscope.sources.stream import kafka_envelope, read_kafka


class Reader:
    """Notes what a stream reader is asked for."""

    def __init__(self):
        self.asked = {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        return self.asked


def test_subscription_starts_at_the_earliest_offset_and_passes_broker_options():
    # A made-up broker and login.
    login = {"security.protocol": "SASL_SSL", "sasl.mechanism": "PLAIN", "sasl.jaas.config": "made up"}
    asked = read_kafka(SimpleNamespace(readStream=Reader()), "broker:9092", "trips", max_offsets_per_trigger=100, **login)
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "trips", "startingOffsets": "earliest",
                     "maxOffsetsPerTrigger": 100, **{f"kafka.{k}": v for k, v in login.items()}}


def test_envelope_of_topic_rows(spark):
    at = datetime(2025, 3, 3, 6, 0, 0)
    raw = spark.createDataFrame([(bytearray(b"key"), bytearray(b"\x00\x01"), "trips", 3, 42, at, 0), (None, None, "trips", 0, 43, at, 0)],
                                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    got = kafka_envelope(raw)
    assert got.columns == ["topic_partition", "kafka_offset", "msg_timestamp", "msg_key", "value"]
    assert [tuple(r) for r in got.collect()] == [(3, 42, at, "key", bytearray(b"\x00\x01")), (0, 43, at, None, None)]
