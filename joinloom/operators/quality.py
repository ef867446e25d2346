"""Checks and sizing reports on landed topic tables.

These answer the questions a team asks before and while running the keyed
joins: are replays consistent, which deletes hit nothing, which updates
arrived out of time order, which keys are spelling variants of each other,
which keys are hot and how much join state and output to expect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinloom.functions.values import normal_key
from joinloom.operators.ordered import Blocks, Scan, plan_blocks, prefix_scan
from joinloom.operators.tables import with_previous
from joinloom.session import ship_library


def replay_summary(topic: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct seqs, replayed rows, seqs whose copies disagree and NULL-key seqs of one topic table.

    One shuffle on ``seq``; copies that differ are found by comparing the
    smallest and greatest ``(key, value, ts)`` of each seq (NULLs equal).
    """
    rec = F.struct("key", "value", "ts")
    per_seq = topic.groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(rec).alias("lo"),
        F.max(rec).alias("hi"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
    )
    return per_seq.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_seq"),
        F.sum((~F.col("lo").eqNullSafe(F.col("hi"))).cast("long")).alias("conflicting_seq"),
        F.sum("null_key").cast("long").alias("null_key_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_seq").cast("long"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_seq")).cast("long").alias("replayed_rows"),
        F.coalesce(F.col("conflicting_seq"), F.lit(0)).cast("long").alias("conflicting_seq"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
    )


def bad_tombstones(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Deletes of a key never set (``never_set``) or already deleted (``already_deleted``)."""
    d = with_previous(records, ["key"], blocks)
    reason = F.when(F.col("prev").isNull(), "never_set").when(F.col("prev.value").isNull(), "already_deleted")
    return d.where(F.col("value").isNull()).select("key", "seq", "ts_ms", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def out_of_order_updates(records: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Records whose event time is strictly earlier than the key's previous record's."""
    d = with_previous(records, ["key"], blocks)
    return d.where(F.col("ts_ms") < F.col("prev.ts_ms")).select(
        "key", "seq", "ts_ms", F.col("prev.seq").alias("prev_seq"), F.col("prev.ts_ms").alias("prev_ts_ms")
    )


def key_variants(records: DataFrame) -> DataFrame:
    """Raw keys whose normal form (trimmed, lower-cased) is shared with another raw key.

    Record counts per raw key come from one shuffle on ``(key, seq)`` and a
    map-side-combined count; the per-normal-form window runs over the much
    smaller table of distinct raw keys.
    """
    per_key = records.select("key", "seq").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    with_norm = per_key.select(normal_key(F.col("key")).alias("normal_key"), F.col("key").alias("raw_key"), "records")
    w = Window.partitionBy("normal_key")
    return (
        with_norm.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") > 1)
        .select("normal_key", "raw_key", F.col("records").cast("long"))
    )


def key_counts(records: DataFrame) -> DataFrame:
    """Distinct records per key: ``key``, ``records``."""
    return records.select("key", "seq").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def top_keys(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with most distinct records (ties by key bytes) and their share of all records."""
    counts = key_counts(records)
    total = counts.agg(F.sum("records").alias("t")).first()["t"] or 0
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        F.col("records").cast("long"),
        (F.col("records") / F.lit(float(total) if total else float("nan"))).alias("share"),
    )


def _frequent_items(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's records: at most ``capacity`` counters.

    Each count is below the true count by at most (records of
    the partition) / (capacity + 1); summaries of partitions add up to a
    summary of the whole input. A row with a NULL key carries the number of
    records.
    """
    counts = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        total += len(pdf)
        counts = counts.add(pdf["key"].value_counts(), fill_value=0)
        if len(counts) > capacity:
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts[counts > cut] - cut
    out = pd.DataFrame({"key": counts.index.astype(object), "est": counts.values.astype("int64")})
    yield pd.concat([out, pd.DataFrame({"key": [None], "est": [total]})], ignore_index=True)


def heavy_hitter_summary(records: DataFrame, capacity: int = 5000) -> DataFrame:
    """Misra-Gries summary of the records' keys: ``key``, ``est``; a NULL key row carries N.

    Replayed copies are dropped by an aggregation on ``seq``, which can spill;
    each task keeps a summary of its records, and only the summaries (at most ``capacity`` rows per
    task) are shuffled and added. Estimates are low by at most
    N / (capacity + 1).
    """
    ship_library(records.sparkSession)
    keyed = records.select("key", "seq").where(F.col("key").isNotNull()).dropDuplicates(["seq"])
    summaries = keyed.mapInPandas(lambda it: _frequent_items(it, capacity), schema="key string, est long")
    return summaries.groupBy("key").agg(F.sum("est").alias("est"))


def heavy_hitters_from(summary: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Keys of a summary whose estimate reaches ``report_share`` of N (one number to the driver)."""
    row = summary.where(F.col("key").isNull()).first()
    total = 0 if row is None or row["est"] is None else int(row["est"])
    return summary.where(F.col("key").isNotNull() & (F.col("est") >= F.lit(report_share * total))).select(
        "key", F.col("est").cast("long").alias("est_records")
    )


def distinct_keys_estimate(records: DataFrame, table_name: str, buckets: int = 64, rsd: float = 0.02) -> DataFrame:
    """Estimate of distinct non-NULL keys: HyperLogLog++ per hash bucket of the key, summed.

    Keys are split by a Murmur3 hash (independent of the sketch's own hash)
    into ``buckets`` disjoint sets; each set gets a small sketch and the
    estimates add up. Errors of the buckets are independent, so the relative
    error of the sum is about ``rsd / sqrt(buckets)``, and the sketches are
    merged in ``buckets`` tasks instead of one.
    """
    bucket = (F.pmod(F.hash("key"), F.lit(buckets))).alias("_bucket")
    per_bucket = records.where(F.col("key").isNotNull()).groupBy(bucket).agg(
        F.approx_count_distinct("key", rsd).alias("n")
    )
    return per_bucket.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("est_keys")).select(
        F.lit(table_name).alias("table_name"), "est_keys"
    )


def window_pair_counts(
    views: DataFrame, clicks: DataFrame, window_ms: int, min_pairs: int = 1000, blocks: Blocks | None = None
) -> DataFrame:
    """Per key, the number of view-click pairs within ``window_ms``, without forming the pairs.

    Each view contributes the clicks in ``[t - W, t + W]``: the running click
    count at ``t + W`` (clicks at that time included) minus the running count
    just before ``t - W``. The running counts come from one ordered scan per
    key over clicks and two probes per view, split into blocks of time, so the
    cost grows with the records and not with the pairs. Keys with at least
    ``min_pairs`` pairs are reported.
    """
    w = int(window_ms)
    v = views.select("key", "seq", "ts_ms")
    c = clicks.select("key", "seq", "ts_ms")
    events = (
        c.select("key", "seq", F.col("ts_ms").alias("t"), F.lit(0).alias("kind"))
        .unionByName(v.select("key", "seq", (F.col("ts_ms") - F.lit(w)).alias("t"), F.lit(-1).alias("kind")))
        .unionByName(v.select("key", "seq", (F.col("ts_ms") + F.lit(w)).alias("t"), F.lit(1).alias("kind")))
    )
    if blocks is None:
        blocks = plan_blocks(events, "t")
    scanned = prefix_scan(
        events,
        ["key"],
        ["t", "kind", "seq"],
        [Scan("clicks_upto", (F.col("kind") == 0).cast("long"), "sum")],
        blocks,
        dedupe_on=["seq", "kind"],
    )
    signed = F.when(F.col("kind") == 1, F.col("clicks_upto")).when(F.col("kind") == -1, -F.col("clicks_upto")).otherwise(0)
    per_key = scanned.groupBy("key").agg(F.sum(signed).alias("pairs"))
    return per_key.where(F.col("pairs") >= F.lit(min_pairs)).select("key", F.col("pairs").cast("double").alias("est_pairs"))
