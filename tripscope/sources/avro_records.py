"""Binary decoding of flat Avro records, for clusters without Spark's Avro connector.

Trip values are flat records whose fields are primitives or unions of
``null`` and one primitive.  Decoding is sequential within a record, so each
value is read by a short loop inside an Arrow-batched pandas UDF; Spark
spreads the batches over tasks.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Mapping
from typing import Iterator, Tuple

import pandas as pd

SPARK_TYPES = {"boolean": "boolean", "int": "int", "long": "bigint", "float": "float",
               "double": "double", "string": "string", "bytes": "binary"}

# The trip value as the producer writes it: the first writer schema, and the
# later one that adds the congestion surcharge.
TRIP_VALUE_SCHEMA_V1 = json.dumps({
    "type": "record", "name": "TripRecord", "fields": [
        {"name": "vendor_id", "type": ["null", "string"]},
        {"name": "tpep_pickup_datetime", "type": ["null", "string"]},
        {"name": "tpep_dropoff_datetime", "type": ["null", "string"]},
        {"name": "passenger_count", "type": ["null", "long"]},
        {"name": "trip_distance", "type": ["null", "double"]},
        {"name": "fare_amount", "type": ["null", "double"]},
        {"name": "total_amount", "type": ["null", "double"]},
    ]})
TRIP_VALUE_SCHEMA_V2 = json.dumps({
    "type": "record", "name": "TripRecord", "fields": json.loads(TRIP_VALUE_SCHEMA_V1)["fields"] + [
        {"name": "congestion_surcharge", "type": ["null", "double"], "default": None},
    ]})
TRIP_WRITER_SCHEMAS = {100003: TRIP_VALUE_SCHEMA_V1, 100004: TRIP_VALUE_SCHEMA_V2}


def parse_fields(schema_json: str) -> list[tuple[str, list[str]]]:
    """``(name, branch types)`` per field of a flat record schema."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    out = []
    for f in schema["fields"]:
        t = f["type"]
        branches = t if isinstance(t, list) else [t]
        for b in branches:
            if b != "null" and b not in SPARK_TYPES:
                raise ValueError(f"field {f['name']}: unsupported type {b!r}")
        out.append((f["name"], branches))
    return out


def reader_fields(writer_schemas: Mapping[int, str]) -> list[tuple[str, str]]:
    """Union of the writers' fields in first-seen order, with their Spark types."""
    seen: dict[str, str] = {}
    for sj in writer_schemas.values():
        for name, branches in parse_fields(sj):
            prim = next(b for b in branches if b != "null") if any(b != "null" for b in branches) else "string"
            seen.setdefault(name, SPARK_TYPES[prim])
    return list(seen.items())


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), i
        shift += 7


def _read(kind: str, buf: bytes, i: int):
    if kind == "null":
        return None, i
    if kind == "boolean":
        return buf[i] != 0, i + 1
    if kind in ("int", "long"):
        return _varint(buf, i)
    if kind == "float":
        return struct.unpack_from("<f", buf, i)[0], i + 4
    if kind == "double":
        return struct.unpack_from("<d", buf, i)[0], i + 8
    n, i = _varint(buf, i)
    raw = bytes(buf[i:i + n])
    return (raw.decode("utf-8") if kind == "string" else raw), i + n


def decode_record(buf: bytes, fields: list[tuple[str, list[str]]]) -> dict:
    out, i = {}, 0
    for name, branches in fields:
        if len(branches) > 1:
            idx, i = _varint(buf, i)
            kind = branches[idx]
        else:
            kind = branches[0]
        out[name], i = _read(kind, buf, i)
    return out


def make_decode_fn(writer_schemas: Mapping[int, str]):
    """Iterator pandas UDF body: (schema id, payload) in, one struct of reader fields out."""
    parsed = {int(k): parse_fields(v) for k, v in writer_schemas.items()}
    names = [n for n, _ in reader_fields(writer_schemas)]

    def decode(batches: Iterator[Tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, payloads in batches:
            rows = []
            for sid, buf in zip(ids, payloads):
                fields = parsed.get(int(sid)) if sid is not None and not pd.isna(sid) else None
                if fields is None or buf is None:
                    rows.append({})
                    continue
                try:
                    rows.append(decode_record(bytes(buf), fields))
                except (IndexError, UnicodeDecodeError, struct.error):
                    rows.append({})
            yield pd.DataFrame(rows, columns=names)

    return decode
