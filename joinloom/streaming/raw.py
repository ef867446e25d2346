"""The window join straight from raw binary log records, read as a stream.

Captures read parts of the log again, so a record can arrive several times; its
position in the log identifies it and gives the arrival order. Unusable
records go to a quarantine with the reason. The others join as text, which
well-formed UTF-8 turns into and back without loss, and the pairs are
published as binary records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.functions.values import SEPARATOR
from joinloom.plans.common import JOIN_WINDOW_MS
from joinloom.session import new_output_dir
from joinloom.sources.topics import WIRE_CAPTURES, table_path
from joinloom.sources.wire import WIRE_SCHEMA, route_records
from joinloom.streaming.arrival import InArrivalOrder
from joinloom.streaming.commits import BatchFolders, is_file
from joinloom.streaming.window import WindowJoinBatches

POSITION = ["topic", "log_partition", "log_offset"]
QUARANTINE = "topic string, log_partition int, log_offset long, reason string"
RAW_PAIRS = (
    "key binary, value binary, ts_ms long, view_partition int, view_offset long, click_partition int, click_offset long"
)
# The log partition travels through the join in front of the value, as this many digits.
DIGITS = 10


def _join_values(view: Column, click: Column) -> Column:
    partitions = [F.substring(side, 1, DIGITS) for side in (view, click)]
    return F.concat(*partitions, F.substr(view, F.lit(DIGITS + 1)), F.lit(SEPARATOR), F.substr(click, F.lit(DIGITS + 1)))


def _binary_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("key").cast("binary").alias("key"),
        F.substr("value", F.lit(2 * DIGITS + 1)).cast("binary").alias("value"),
        "ts_ms",
        F.substring("value", 1, DIGITS).cast("int").alias("view_partition"),
        F.col("view_seq").alias("view_offset"),
        F.substring("value", DIGITS + 1, DIGITS).cast("int").alias("click_partition"),
        F.col("click_seq").alias("click_offset"),
    )


class RawStreamBatches:
    """``foreachBatch`` step: quarantines unusable stream records and passes all others on as tagged records."""

    def __init__(self, root: str, step: InArrivalOrder):
        self.folders = BatchFolders(root)
        self.step = step

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        routed = route_records(batch).where(F.col("kind") == "stream")
        unusable = routed.where(F.col("reason").isNotNull()).select(*POSITION, "reason").dropDuplicates(POSITION)
        if batch_id:
            held = spark.read.schema(f"{QUARANTINE}, batch long").parquet(self.folders.at("quarantine"))
            unusable = unusable.join(held.where(F.col("batch") < batch_id).select(*POSITION), POSITION, "left_anti")
        self.folders.write(unusable, "quarantine", batch_id)
        usable = F.col("reason").isNull()
        partition = F.lpad(F.col("log_partition").cast("string"), DIGITS, "0")
        # Unusable records keep their position: it tells how far the log has been read.
        records = routed.select(
            "side",
            F.when(usable, F.col("key")).alias("key"),
            F.col("log_offset").alias("seq"),
            F.when(usable, F.concat(partition, F.col("value"))).alias("value"),
            "ts_ms",
        )
        self.step(records, batch_id)


def raw_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log records as a stream: a folder of capture files, or one file."""
    reader = spark.readStream.schema(WIRE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, location):
        return reader.option("pathGlobFilter", posixpath.basename(location)).parquet(posixpath.dirname(location))
    return reader.parquet(location)


def raw_topic_join(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """View-click pairs of the raw log captures as binary records, run as a stream that resumes from its checkpoint.

    Below the run's folder, ``result`` holds the pairs, ``quarantine`` the
    unusable records and ``late`` those that came too late to join.
    """
    root = new_output_dir(spark, "raw_topic_join", out_dir)
    join = WindowJoinBatches(root, "inner", window_ms, joiner=_join_values, shape=_binary_pairs)
    step = InArrivalOrder(root, ("view", "click"), join)
    stream = raw_stream(spark, table_path(source_dir, WIRE_CAPTURES), max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(RawStreamBatches(root, step))
        .option("checkpointLocation", f"{root}/checkpoints/join")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if inputs_complete:
        step.finish(spark)
    return BatchFolders(root).read(spark, "result", RAW_PAIRS)
