"""Change requests: decoding raw JSON bodies into typed fields.

A request body is accepted when it is a JSON object as Python's `json` module
reads it (NaN and the infinities count as numbers; trailing text, single
quotes and raw control characters in strings do not). Spark's JSON readers
differ from that on several of these points, so bodies are decoded by an
Arrow-batched UDF around `json.loads`, which hands the fields over as they are
stored; every check after decoding is a Spark expression. Each top-level field
is kept as (type, text) so later checks can tell a missing field from a JSON
null, a number from a numeric string, and a list from an object.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BODY_BYTES = 2_097_152

# Messages given to rejected bodies.
BODY_REQUIRED = "Request body required."
BODY_TOO_LARGE = f"Request body must be {MAX_BODY_BYTES} bytes or less."
INVALID_JSON = "Invalid JSON payload."
NOT_AN_OBJECT = "JSON body must be an object."

TYPED = T.StructType([T.StructField("t", T.StringType()), T.StructField("v", T.StringType())])
FIELD_MAP = T.MapType(T.StringType(), TYPED)
DECODED = T.StructType(
    [
        T.StructField("error", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("fields", FIELD_MAP),
        T.StructField("entries", T.ArrayType(FIELD_MAP)),
    ]
)


def _make_decoder():
    """Builds the body decoder as a closure, so it ships to Python workers by value
    and does not need this package installed where tasks run."""
    required, invalid, not_object = BODY_REQUIRED, INVALID_JSON, NOT_AN_OBJECT
    field = pa.struct([("t", pa.string()), ("v", pa.string())])
    field_map = pa.map_(pa.string(), field)
    decoded = pa.struct([("error", pa.string()), ("keys", pa.list_(pa.string())), ("fields", field_map), ("entries", pa.list_(field_map))])

    def text(value: str) -> str:
        """Half a surrogate pair has no UTF-8 form and becomes a question mark."""
        return value if value.isascii() else value.encode("utf-8", "replace").decode("utf-8")

    def typed(value) -> dict:
        if value is None:
            return {"t": "null", "v": None}
        if isinstance(value, bool):
            return {"t": "bool", "v": "true" if value else "false"}
        if isinstance(value, (int, float)):
            if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
                return {"t": "number", "v": "NaN" if math.isnan(value) else ("Infinity" if value > 0 else "-Infinity")}
            return {"t": "number", "v": repr(value)}
        if isinstance(value, str):
            return {"t": "string", "v": text(value)}
        if isinstance(value, list):
            return {"t": "array", "v": json.dumps(value, allow_nan=True)}
        return {"t": "object", "v": json.dumps(value, allow_nan=True)}

    def listed(value: dict) -> list:
        return [(text(k), typed(v)) for k, v in value.items()]

    def decode_one(body) -> dict:
        if body is None or body == "":
            return {"error": required}
        try:
            value = json.loads(body)
        except (ValueError, RecursionError):
            return {"error": invalid}
        if not isinstance(value, dict):
            return {"error": not_object}
        entries = value.get("entries")
        listed_entries = [listed(e) if isinstance(e, dict) else None for e in entries] if isinstance(entries, list) else None
        return {"keys": [text(k) for k in sorted(value)], "fields": listed(value), "entries": listed_entries}

    @F.arrow_udf(DECODED)
    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array([decode_one(b) for b in bodies.to_pylist()], decoded)

    return decode


def decode_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds body_error (the rejection message, NULL when usable) and decoded (keys, fields, entries).

    Oversized bodies are rejected in Spark before decoding. Order of checks:
    missing or empty, too large, not JSON, not an object.
    """
    raw = F.col(body)
    too_large = F.octet_length(raw) > MAX_BODY_BYTES
    to_decode = F.when(raw.isNull() | (raw == "") | too_large, F.lit(None).cast("string")).otherwise(raw)
    out = df.withColumn("_d", _make_decoder()(to_decode))
    error = (
        F.when(raw.isNull() | (raw == ""), F.lit(BODY_REQUIRED))
        .when(too_large, F.lit(BODY_TOO_LARGE))
        .otherwise(F.col("_d.error"))
    )
    decoded = F.struct("_d.keys", "_d.fields", "_d.entries")
    return out.withColumn("body_error", error).withColumn("decoded", F.when(F.col("_d.error").isNull(), decoded)).drop("_d")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq: a repeated seq is a redelivered copy of the same request."""
    return requests.dropDuplicates(["seq"])


def parse_change_requests(requests: DataFrame) -> DataFrame:
    """seq, resource, action, target_id, error, fields (+ decoded) for every distinct request.

    Create and update bodies are decoded and classified; archive, restore and
    delete ignore their body (error and fields NULL).
    """
    distinct = distinct_requests(requests)
    writes = F.col("action").isin("create", "update")
    decoded = decode_bodies(distinct.withColumn("_body", F.when(writes, F.col("body"))), "_body")
    return decoded.select(
        "seq",
        "received_at",
        "resource",
        "action",
        "target_id",
        F.when(writes, F.col("body_error")).alias("error"),
        F.when(writes & F.col("body_error").isNull(), F.col("decoded.keys")).alias("fields"),
        F.when(writes & F.col("body_error").isNull(), F.col("decoded")).alias("decoded"),
    )


# ---------------------------------------------------------------- field access


def field(name: str, decoded: str = "decoded") -> Column:
    return F.col(f"{decoded}.fields")[name]


def field_type(name: str, decoded: str = "decoded") -> Column:
    return field(name, decoded)["t"]


def field_text(name: str, decoded: str = "decoded") -> Column:
    return field(name, decoded)["v"]
