"""Changelog tables: snapshots, versions, change streams and batched merges.

A changelog record sets its key's current value; a NULL value deletes the key.
The latest record by arrival (``seq``) wins, whatever its event time. Inputs
are changelog records (``key``, ``seq``, ``value``, ``ts_ms``, NULL keys
dropped); replayed copies are harmless to "latest record" reductions and are
removed inside the key shuffle where order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinloom.operators.ordered import Blocks, Scan, plan_blocks, prefix_scan

SNAPSHOT_COLUMNS = ["key", "seq", "value", "ts_ms"]


def final_records(records: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Each key's record with the greatest ``seq``, tombstones included.

    A ``max`` over ``struct(seq, ...)`` reduces map-side before the shuffle,
    so a busy key costs one partial row per task.
    """
    keys = ["key"] + list(extra_keys or [])
    last = records.groupBy(*keys).agg(F.max(F.struct("seq", "value", "ts_ms")).alias("r"))
    return last.select(*keys, F.col("r.seq").alias("seq"), F.col("r.value").alias("value"), F.col("r.ts_ms").alias("ts_ms"))


def snapshot(records: DataFrame) -> DataFrame:
    """The current table: latest value per key, deleted keys absent."""
    return final_records(records).where(F.col("value").isNotNull()).select(*SNAPSHOT_COLUMNS)


def table_versions(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Every record with its validity range ``[seq, next_seq)`` in arrival order."""
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    scanned = prefix_scan(
        records.select("key", "seq", "value", "ts_ms"),
        ["key"],
        ["seq"],
        [Scan("next_seq", F.col("seq"), "next", include_current=False)],
        blocks,
        dedupe_on=["seq"],
    )
    return scanned.select("key", "seq", "next_seq", "value", "ts_ms")


def with_previous(records: DataFrame, keys: list[str], blocks: Blocks | None = None) -> DataFrame:
    """Add ``prev``: the previous record (seq, value, ts_ms) of the same key, copies removed."""
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    return prefix_scan(
        records,
        keys,
        ["seq"],
        [Scan("prev", F.struct("seq", "value", "ts_ms"), "last", include_current=False)],
        blocks,
        dedupe_on=["seq"],
    )


def table_changes(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Label each record that changes the table as insert, update or delete, with the prior value."""
    d = with_previous(records, ["key"], blocks)
    present = F.col("prev").isNotNull() & F.col("prev.value").isNotNull()
    has_value = F.col("value").isNotNull()
    op = F.when(~present & has_value, "insert").when(present & has_value, "update").when(present & ~has_value, "delete")
    return d.select(
        "key",
        "seq",
        op.alias("op"),
        "value",
        F.when(present, F.col("prev.value")).alias("old_value"),
        "ts_ms",
    ).where(F.col("op").isNotNull())


def global_rank(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Add ``rank``: 0-based position of each distinct ``seq`` in ascending order.

    Counted per block of ``seq`` plus the counts of all earlier blocks, so
    no single task orders the whole input.
    """
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    r = prefix_scan(records, [], ["seq"], [Scan("rank", F.lit(1).cast("long"), "sum")], blocks, dedupe_on=["seq"])
    return r.withColumn("rank", F.col("rank") - 1)


def median_position(records: DataFrame, blocks: Blocks | None = None) -> int | None:
    """The distinct ``seq`` at 0-based position ``floor((n - 1) / 2)`` (one value to the driver)."""
    ranked = global_rank(records.select("seq"), blocks)
    stats = ranked.agg(F.max("rank").alias("last")).first()
    if stats is None or stats["last"] is None:
        return None
    n = int(stats["last"]) + 1
    target = (n - 1) // 2
    row = ranked.where(F.col("rank") == target).select("seq").first()
    return None if row is None else int(row["seq"])


def snapshot_as_of(records: DataFrame, position: int) -> DataFrame:
    """The table as it stood after every record with ``seq <= position``."""
    return snapshot(records.where(F.col("seq") <= F.lit(position)))


def merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Next table version: base rows and a batch of changes, latest ``seq`` per key wins, deletes remove."""
    return snapshot(base.select(*SNAPSHOT_COLUMNS).unionByName(changes.select(*SNAPSHOT_COLUMNS)))


def batch_numbers(records: DataFrame, batches: int, blocks: Blocks | None = None) -> DataFrame:
    """Cut the distinct records, in ``seq`` order, into ``batches`` consecutive batches numbered from 1.

    Sizes differ by at most one and earlier batches are never smaller. Adds
    ``batch``; needs the total count (one number to the driver).
    """
    ranked = global_rank(records, blocks)
    stats = ranked.agg(F.max("rank").alias("last")).first()
    n = 0 if stats is None or stats["last"] is None else int(stats["last"]) + 1
    q, rem = divmod(n, batches)
    big = rem * (q + 1)
    r = F.col("rank")
    batch = F.when(r < F.lit(big), F.floor(r / F.lit(q + 1)) + 1)
    if q > 0:
        batch = batch.otherwise(F.lit(rem) + F.floor((r - F.lit(big)) / F.lit(q)) + 1)
    return ranked.withColumn("batch", batch.cast("int"))


def version_history(records: DataFrame, batches: int = 10, blocks: Blocks | None = None) -> DataFrame:
    """The table after each of ``batches`` rounds of consecutive arrivals.

    Per key and batch only the batch's last record matters; it holds from its
    batch until the key's next batch with a record. The per-key summary has at
    most ``batches`` rows, so ordering it per key is cheap even for busy keys.
    """
    numbered = batch_numbers(records, batches, blocks)
    per_batch = numbered.groupBy("key", "batch").agg(F.max(F.struct("seq", "value", "ts_ms")).alias("r"))
    w = Window.partitionBy("key").orderBy("batch")
    spans = per_batch.withColumn("until", F.coalesce(F.lead("batch").over(w) - 1, F.lit(batches)))
    rounds = spans.where(F.col("r.value").isNotNull()).select(
        F.explode(F.sequence(F.col("batch"), F.col("until"))).alias("batch"),
        "key",
        F.col("r.seq").alias("seq"),
        F.col("r.value").alias("value"),
        F.col("r.ts_ms").alias("ts_ms"),
    )
    return rounds.select(F.col("batch").cast("int").alias("batch"), "key", "seq", "value", "ts_ms")
