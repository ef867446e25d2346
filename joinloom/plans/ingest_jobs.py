"""Landing jobs: topic tables and raw log captures into clean record sets.

Each landing job checks the input schema (failing on missing or mistyped
columns), removes replayed copies, writes clean and quarantined records to
separate folders in one pass and returns the clean records as written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.plans.common import Output
from joinloom.sources import wire
from joinloom.sources.topics import (
    CLICK_CHANGELOG,
    CLICK_STREAM,
    VIEW_CHANGELOG,
    VIEW_STREAM,
    WIRE_CAPTURES,
    WIRE_LOG,
    check_schema,
    read_topic,
    table_path,
    ts_ms,
)

STREAM_INGEST_SQL = """
SELECT DISTINCT 'view' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream WHERE key IS NOT NULL AND value IS NOT NULL
UNION ALL
SELECT DISTINCT 'click' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM click_stream WHERE key IS NOT NULL AND value IS NOT NULL
"""
CHANGELOG_INGEST_SQL = """
SELECT DISTINCT 'view' AS side, seq, key, value, value IS NULL AS is_delete, epoch_ms(ts) AS ts_ms FROM view_changelog WHERE key IS NOT NULL
UNION ALL
SELECT DISTINCT 'click' AS side, seq, key, value, value IS NULL AS is_delete, epoch_ms(ts) AS ts_ms FROM click_changelog WHERE key IS NOT NULL
"""
RECORD_ENCODE_SQL = """
SELECT DISTINCT seq, encode(key) AS key_bytes, encode(value) AS value_bytes, epoch_ms(ts) AS ts_ms
FROM view_changelog WHERE key IS NOT NULL
"""
WIRE_HEADER_EXTRACT_SQL = """
SELECT topic, log_partition, log_offset, CAST(pos - 1 AS INTEGER) AS position, h.key AS header_key, h.value AS header_value
FROM (SELECT topic, log_partition, log_offset, unnest(headers) AS h, generate_subscripts(headers, 1) AS pos FROM wire_log) x
"""


def _land(spark: SparkSession, source_dir: str, tables: dict[str, str], require_value: bool, job: str, out_dir: str | None) -> DataFrame:
    frames = [read_topic(spark, source_dir, t).withColumn("side", F.lit(side)) for t, side in tables.items()]
    records = reduce(DataFrame.unionByName, frames).dropDuplicates(["seq"])
    bad = F.col("key").isNull()
    if require_value:
        bad = bad | F.col("value").isNull()
    reason = F.when(F.col("key").isNull(), "null_key").when(F.col("value").isNull(), "null_value")
    landed = records.select("side", "seq", "key", "value", ts_ms("ts").alias("ts_ms"), F.when(bad, reason).alias("reason"))
    # One partitioned write makes both folders: ``landed/usable=true`` and the quarantine, ``landed/usable=false``.
    written = Output(spark, job, out_dir).write(landed.withColumn("usable", ~bad), "landed", partition_by=["usable"])
    clean = written.where("usable").drop("usable", "reason")
    if require_value:
        return clean
    return clean.select("side", "seq", "key", "value", F.col("value").isNull().alias("is_delete"), "ts_ms")


def stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land both stream topics as keyed records; NULL keys or payloads go to the quarantine."""
    return _land(spark, source_dir, {VIEW_STREAM: "view", CLICK_STREAM: "click"}, True, "stream_ingest", out_dir)


def changelog_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land both table topics as changelog records (deletes kept); NULL keys go to the quarantine."""
    return _land(spark, source_dir, {VIEW_CHANGELOG: "view", CLICK_CHANGELOG: "click"}, False, "changelog_ingest", out_dir)


def _wire(spark: SparkSession, source_dir: str, table: str = WIRE_LOG) -> DataFrame:
    return check_schema(spark.read.parquet(table_path(source_dir, table)), wire.WIRE_SCHEMA, table)


def record_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw log records decoded to text, malformed UTF-8 repaired and flagged."""
    return wire.decode_records(_wire(spark, source_dir))


def record_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """View changelog records encoded as binary log records, deletes as NULL-valued tombstones."""
    records = read_topic(spark, source_dir, VIEW_CHANGELOG).where(F.col("key").isNotNull()).dropDuplicates(["seq"])
    return wire.encode_records(records.select("seq", "key", "value", ts_ms("ts").alias("ts_ms")))


def wire_header_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header of every raw log record with its position."""
    return wire.header_rows(_wire(spark, source_dir))


def wire_log_landing(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode raw log records and route them into view/click stream/table folders, quarantining the unusable."""
    routed = wire.route_records(_wire(spark, source_dir)).withColumn("usable", F.col("reason").isNull())
    landed = Output(spark, "wire_log_landing", out_dir).write(routed, "landed", partition_by=["usable", "side", "kind"])
    return landed.where("usable").select("topic", "log_partition", "log_offset", "side", "kind", "key", "value", "ts_ms")


def _add_new(rows: DataFrame, path: str, identity: list[str], partition_by: list[str]) -> DataFrame:
    """Append those of ``rows`` whose ``identity`` is not in the folder yet, once each; return all it holds."""
    spark = rows.sparkSession

    def append(part: DataFrame) -> None:
        part.write.mode("append").partitionBy(*partition_by).parquet(path)

    append(rows.limit(0))  # makes the folder on the first run
    held = spark.read.schema(rows.schema).parquet(path)
    append(rows.dropDuplicates(identity).join(held.select(*identity), identity, "left_anti").select(*rows.columns))
    return spark.read.schema(rows.schema).parquet(path)


def capture_landing(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw log captures that overlap each other, each record exactly once.

    With the ``out_dir`` of earlier runs, only records it does not hold are
    added: usable ones to ``records`` by side and kind, others to
    ``quarantine`` by reason. A run that was cut short is completed by the next.
    """
    out = Output(spark, "capture_landing", out_dir)
    routed = wire.route_records(_wire(spark, source_dir, WIRE_CAPTURES))
    identity = ["topic", "log_partition", "log_offset"]
    _add_new(routed.where("reason is not null"), f"{out.path}/quarantine", identity, ["reason"])
    landed = _add_new(
        routed.where("reason is null").drop("reason"), f"{out.path}/records", identity, ["side", "kind"]
    )
    return landed.select(*identity, "side", "kind", "key", "value", "ts_ms")
