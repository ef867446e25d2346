"""Per-key stateful filters and arrival-order lateness.

The gate and the change filter look at each key's previous record, which an
ordered scan per key gives in batch (``ordered.prefix_scan``); the streaming
module keeps the same flag in checkpointed state.

Lateness follows arrival order across both stream topics: a record is late
when its time plus the join window and the grace is below the greatest event
time of all records that arrived before it. The running maximum is computed
per block of arrival positions plus the maxima of earlier blocks, so no task
scans the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinloom.functions.values import looks_padded
from joinloom.operators.ordered import Blocks, Scan, plan_blocks, prefix_scan


def null_or_padded(value: Column) -> Column:
    """Default gate trigger: a missing payload or one whose text contains ``null``."""
    return value.isNull() | looks_padded(value)


def keyed_gate(records: DataFrame, blocks: Blocks | None = None, arm: Column | None = None) -> DataFrame:
    """Drop each armed record and the key's next record after it; the flag never expires."""
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    arm = null_or_padded(F.col("value")) if arm is None else arm
    d = prefix_scan(
        records.withColumn("_arm", arm),
        ["key"],
        ["seq"],
        [Scan("_prev", F.struct(F.col("_arm").alias("a")), "last", include_current=False)],
        blocks,
        dedupe_on=["seq"],
    )
    keep = ~F.col("_arm") & ~F.coalesce(F.col("_prev.a"), F.lit(False))
    return d.where(keep).drop("_arm", "_prev")


def changed_values(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Pass a record when it is its key's first or its value differs from the previous record's.

    Values compare as exact text; two NULLs (repeated deletes) are equal.
    """
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    d = prefix_scan(
        records,
        ["key"],
        ["seq"],
        [Scan("_prev", F.struct(F.col("value").alias("v")), "last", include_current=False)],
        blocks,
        dedupe_on=["seq"],
    )
    keep = F.col("_prev").isNull() | ~F.col("value").eqNullSafe(F.col("_prev.v"))
    return d.where(keep).drop("_prev")


def with_max_seen(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Add ``max_seen_ms``: the greatest ``ts_ms`` of records with a smaller ``seq`` (any key)."""
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    return prefix_scan(
        records,
        [],
        ["seq"],
        [Scan("max_seen_ms", F.col("ts_ms"), "max", include_current=False)],
        blocks,
        dedupe_on=["seq"],
    )


def late_records(records: DataFrame, window_ms: int, grace_ms: int = 0, blocks: Blocks | None = None) -> DataFrame:
    """Flag lateness: adds ``max_seen_ms``, ``late`` and ``late_by_ms`` (NULL when on time)."""
    d = with_max_seen(records, blocks)
    margin = F.col("max_seen_ms") - (F.col("ts_ms") + F.lit(int(window_ms) + int(grace_ms)))
    late = F.coalesce(margin > 0, F.lit(False))
    return d.withColumn("late", late).withColumn("late_by_ms", F.when(late, margin))
