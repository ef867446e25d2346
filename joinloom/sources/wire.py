"""Raw binary log records: decoding, encoding, headers and routing.

A raw record carries its topic, partition and offset (together its identity),
key and value bytes meant as UTF-8, a record time with its kind, and a list
of headers. Decoding repairs malformed UTF-8 the standard way (each maximal
ill-formed subpart becomes U+FFFD) with Spark's ``make_valid_utf8`` and flags
validity with ``is_valid_utf8``; NULL bytes stay NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinloom.sources.topics import ts_ms

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)

# Topic name -> (side, kind) of the records it carries.
TOPIC_ROUTES = {
    "web.views.v1": ("view", "stream"),
    "web.clicks.v1": ("click", "stream"),
    "web.views.table.v1": ("view", "table"),
    "web.clicks.table.v1": ("click", "table"),
}


def decode_text(raw: Column) -> Column:
    """UTF-8 bytes as text, each ill-formed subpart replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(raw.cast("string"))


def utf8_valid(raw: Column) -> Column:
    """True for well-formed UTF-8 bytes, false otherwise, NULL for NULL."""
    return F.is_valid_utf8(raw.cast("string"))


def encode_text(text: Column) -> Column:
    """Text as its UTF-8 bytes; NULL (a tombstone value) stays NULL."""
    return text.cast("binary")


def decode_records(wire: DataFrame) -> DataFrame:
    """One decoded row per raw record, with validity flags and header count."""
    return wire.select(
        "topic",
        "log_partition",
        "log_offset",
        decode_text(F.col("key")).alias("key"),
        decode_text(F.col("value")).alias("value"),
        utf8_valid(F.col("key")).alias("key_valid"),
        utf8_valid(F.col("value")).alias("value_valid"),
        ts_ms("ts").alias("ts_ms"),
        "ts_type",
        F.size("headers").cast("int").alias("header_count"),
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Changelog records as binary log records: ``seq``, ``key_bytes``, ``value_bytes``, ``ts_ms``."""
    return records.select(
        "seq",
        encode_text(F.col("key")).alias("key_bytes"),
        encode_text(F.col("value")).alias("value_bytes"),
        "ts_ms",
    )


def header_rows(wire: DataFrame) -> DataFrame:
    """Every header of every record with its 0-based position."""
    exploded = wire.select("topic", "log_partition", "log_offset", F.posexplode("headers").alias("position", "h"))
    return exploded.select(
        "topic",
        "log_partition",
        "log_offset",
        F.col("position").cast("int"),
        F.col("h.key").alias("header_key"),
        F.col("h.value").alias("header_value"),
    )


def _route(col: Column, index: int) -> Column:
    expr = None
    for topic, route in TOPIC_ROUTES.items():
        expr = (F.when(col == topic, route[index]) if expr is None else expr.when(col == topic, route[index]))
    return expr


def route_records(wire: DataFrame) -> DataFrame:
    """Decide each raw record: routed (``side``, ``kind``, decoded text) or quarantined with a ``reason``."""
    side = _route(F.col("topic"), 0)
    kind = _route(F.col("topic"), 1)
    key_ok = utf8_valid(F.col("key"))
    value_ok = utf8_valid(F.col("value"))
    reason = (
        F.when(side.isNull(), "unknown_topic")
        .when(F.col("key").isNull(), "null_key")
        .when(~key_ok, "malformed_key")
        .when(F.col("value").isNotNull() & ~value_ok, "malformed_value")
        .when(F.col("value").isNull() & (kind == "stream"), "null_stream_value")
    )
    return wire.select(
        "topic",
        "log_partition",
        "log_offset",
        side.alias("side"),
        kind.alias("kind"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        ts_ms("ts").alias("ts_ms"),
        reason.alias("reason"),
    )
