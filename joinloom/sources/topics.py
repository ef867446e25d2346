"""Topic tables: reading, schema checks and the keyed record form.

A topic table holds the records of one log topic as landed: ``seq`` (arrival
position, one order across all topics), ``key``, ``value`` and the producer's
event time ``ts``. Replayed copies of a record share its ``seq`` and every
other column. Operators work on *records*: ``key``, ``seq``, ``value`` and
``ts_ms`` (event time in epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

VIEW_STREAM = "view_stream"
CLICK_STREAM = "click_stream"
VIEW_CHANGELOG = "view_changelog"
CLICK_CHANGELOG = "click_changelog"
WIRE_LOG = "wire_log"
WIRE_CAPTURES = "wire_captures"
TOPIC_TABLES = (VIEW_STREAM, CLICK_STREAM, VIEW_CHANGELOG, CLICK_CHANGELOG)


class SchemaMismatch(ValueError):
    """An input table lacks a required column or carries it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Fail on missing or mistyped columns; return ``df`` projected to ``expected``."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in expected.fields])


def table_path(source_dir: str, table: str) -> str:
    """Location of a topic table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_topic(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one topic table (any Spark file format, parquet by default) with the record schema, checking it first."""
    return check_schema(spark.read.format(fmt).load(table_path(source_dir, table)), TOPIC_SCHEMA, table)


def ts_ms(ts: Column | str = "ts") -> Column:
    """Event time as epoch milliseconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(col)


def as_records(df: DataFrame, *, require_value: bool) -> DataFrame:
    """Keyed records: NULL keys dropped; NULL values too when ``require_value``.

    Stream records need a payload; changelog records keep NULL values as
    deletes. Replayed copies are *not* removed here: operators remove them
    inside the shuffle they already do on the key, which avoids a separate
    shuffle on ``seq``.
    """
    cond = F.col("key").isNotNull()
    if require_value:
        cond = cond & F.col("value").isNotNull()
    return df.where(cond).select("key", "seq", "value", ts_ms("ts").alias("ts_ms"))


def stream_records(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Records of an event stream topic (key and value required)."""
    return as_records(read_topic(spark, source_dir, table), require_value=True)


def changelog_records(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Records of a changelog topic (key required, NULL value is a delete)."""
    return as_records(read_topic(spark, source_dir, table), require_value=False)


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies removed with one shuffle on ``seq``."""
    return df.dropDuplicates(["seq"])
