"""A table kept current from its topic, whose entries expire unless they are renewed.

Time is the greatest event time of all records so far. An entry expires when
time passes its own event time by more than the table's lifetime. For an entry
that was replaced, the time that counts is that just before its replacement.

Per micro-batch this takes the entries of the keys in it and those that fall
due. The latter are found by a filter on event time, which skips most stored
files, as each holds the records of one stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.operators.keyed import with_max_seen
from joinloom.operators.ordered import Scan, plan_blocks, prefix_scan
from joinloom.operators.tables import SNAPSHOT_COLUMNS
from joinloom.plans.table_jobs import CHANGELOG_RECORDS_SQL
from joinloom.session import new_output_dir
from joinloom.sources.topics import CLICK_CHANGELOG, table_path
from joinloom.streaming import jobs
from joinloom.streaming.arrival import InArrivalOrder
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.table_state import TableState

LIFETIME_MS = 604_800_000
ENTRY_SCHEMA = "key string, seq long, value string, ts_ms long"

TABLE_EXPIRY_STREAM_SQL = CHANGELOG_RECORDS_SQL.rstrip() + """,
     timed AS (SELECT *, max(ts_ms) OVER (ORDER BY seq) AS time_ms FROM cl),
     held AS (SELECT *, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS until_seq FROM timed),
     last_time AS (SELECT h.key, h.seq, h.value, h.ts_ms,
                          CASE WHEN h.until_seq IS NULL THEN (SELECT max(ts_ms) FROM cl) ELSE b.time_ms END AS time_ms
                   FROM held h LEFT JOIN (SELECT lead(seq) OVER (ORDER BY seq) AS seq, time_ms FROM timed) b ON b.seq = h.until_seq)
SELECT key, seq, value, ts_ms + 604800000 AS ts_ms FROM last_time WHERE value IS NOT NULL AND time_ms > ts_ms + 604800000
"""


def _entries(root: str) -> TableState:
    return TableState(f"{root.rstrip('/')}/table", ENTRY_SCHEMA, ["key"], ["seq"])


def read_live_table(spark: SparkSession, root: str, lifetime_ms: int = LIFETIME_MS) -> DataFrame:
    """The current table below ``root``, without deleted and expired entries."""
    folders = BatchFolders(root)
    facts = folders.facts(spark, folders.last_committed(spark))
    rows = _entries(root).read(spark, facts.get("table", {}))
    return rows.where(_live(facts.get("time_ms"), lifetime_ms)).select(*SNAPSHOT_COLUMNS)


def _live(time_ms: int | None, lifetime_ms: int):
    """Whether an entry has a value and has not expired at ``time_ms``."""
    has_value = F.col("value").isNotNull()
    return has_value if time_ms is None else has_value & F.coalesce(F.col("ts_ms") >= time_ms - lifetime_ms, F.lit(True))


class ExpiringTableBatches:
    """``foreachBatch`` step: expired entries go to ``result``, their deletes for other readers to ``tombstones``."""

    def __init__(self, root: str, lifetime_ms: int = LIFETIME_MS, rows_per_block: int | None = None):
        self.folders = BatchFolders(root)
        self.entries = _entries(root)
        self.lifetime_ms = lifetime_ms
        self.rows_per_block = rows_per_block

    def _stored(self, spark: SparkSession, layout: dict, keys: DataFrame, before: int | None, now: int | None) -> DataFrame:
        """Live entries as of time ``before`` that a record under ``keys`` replaces or that fall due up to ``now``."""
        if before is None:
            return spark.createDataFrame([], ENTRY_SCHEMA)
        due = self.entries.parts(spark, layout).where(F.col("ts_ms").between(before - self.lifetime_ms, now - self.lifetime_ms - 1))
        wanted = keys.unionByName(due.select("key")).distinct()
        buckets = wanted.agg(F.collect_set(self.entries.bucket(layout)).alias("b")).first()["b"]
        rows = self.entries.parts(spark, layout, buckets).join(wanted, "key", "left_semi")
        return self.entries.latest(rows.select(*SNAPSHOT_COLUMNS)).where(_live(before, self.lifetime_ms))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, f = batch.sparkSession, self.folders
        if f.done(spark, batch_id):
            return
        facts = f.facts(spark, f.last_committed(spark, batch_id))
        layout, before = facts.get("table") or self.entries.start(spark), facts.get("time_ms")
        fresh = batch.select(*SNAPSHOT_COLUMNS)
        ends = fresh.agg(F.max("ts_ms").alias("top"), F.collect_set(self.entries.bucket(layout)).alias("touched")).first()
        now = max((t for t in (before, ends["top"]) if t is not None), default=None)

        blocks = plan_blocks(fresh, "seq", self.rows_per_block)
        timed = with_max_seen(fresh, blocks).withColumn("time_ms", F.greatest("max_seen_ms", F.lit(before).cast("long")))
        stored = self._stored(spark, layout, fresh.select("key"), before, now)
        held = timed.drop("max_seen_ms").unionByName(stored, allowMissingColumns=True)
        # A struct, so that a first record without any time before it still counts as the replacement.
        replaced = Scan("replaced", F.struct(F.col("time_ms").alias("at")), "next", include_current=False)
        held = prefix_scan(held, ["key"], ["seq"], [replaced], blocks)
        last_time = F.when(F.col("replaced").isNull(), F.lit(now).cast("long")).otherwise(F.col("replaced.at"))
        due_ms = F.col("ts_ms") + self.lifetime_ms
        expired = held.where(F.col("value").isNotNull() & (last_time > due_ms))
        f.write(expired.select("key", "seq", "value", due_ms.alias("ts_ms")), "result", batch_id)
        expired = spark.read.schema(ENTRY_SCHEMA).parquet(f.at(f"result/batch={batch_id}"))
        f.write(expired.withColumn("value", F.lit(None).cast("string")), "tombstones", batch_id)

        needed = _live(now, self.lifetime_ms)
        layout = self.entries.update(layout, fresh, ends["touched"], batch_id, needed)
        f.commit(spark, batch_id, {"time_ms": now, "table": layout})
        self.entries.tidy(spark)


def table_expiry_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    lifetime_ms: int = LIFETIME_MS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the click table current and expire entries that were not renewed for a week; returns the expired ones.

    ``read_live_table`` reads the table from the folder ``out_dir``.
    """
    root = new_output_dir(spark, "table_expiry_stream", out_dir)
    clicks = jobs.topic_stream(spark, table_path(source_dir, CLICK_CHANGELOG), max_files_per_trigger)
    order = InArrivalOrder(root, ("click",), ExpiringTableBatches(root, lifetime_ms))
    jobs.run_through(jobs.arrivals(clicks, "click", False), order, f"{root}/checkpoints/table", True)
    return jobs.read_result(spark, f"{root}/result", jobs.CHANGE_SCHEMA)
