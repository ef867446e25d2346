"""Stream-stream joins within a time window.

Views and clicks of the same key pair when their event times lie at most
``window_ms`` apart, in either order. The plan is an equi-join on
``(key, time bucket)``: each view sits in bucket ``floor(ts / window)``, each
click is copied into its own bucket and both neighbours, so every in-window
pair meets in exactly one bucket. The bucket bounds the work of a busy key to
the records of a few seconds instead of all its records, and the range test
runs on the joined rows of one bucket. Replayed copies are removed before that,
so nothing stands between the bucket shuffle and the join and adaptive
execution can split a bucket that is still too large.

Eager padding follows arrival order: a record is reported unmatched at once
when no in-window partner arrived before it (smaller ``seq``), and that row
stays even when a partner arrives later. Both paddings are anti-joins on the
same (key, bucket) keys; a click's three bucket copies are combined by one
small aggregation on the click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinloom.functions.values import Joiner, format_pair, looks_padded
from joinloom.operators.ordered import Blocks, Scan, plan_blocks, prefix_scan
from joinloom.session import written_once

DEFAULT_WINDOW_MS = 10_000

OUTPUT_COLUMNS = ["key", "view_seq", "click_seq", "value", "ts_ms"]


def _width(window_ms: int) -> int:
    return max(int(window_ms), 1)


def bucketed_views(views: DataFrame, window_ms: int) -> DataFrame:
    """Views in their own time bucket."""
    w = _width(window_ms)
    v = views.select(
        "key",
        F.col("seq").alias("view_seq"),
        F.col("value").alias("view_value"),
        F.col("ts_ms").alias("view_ts"),
        F.floor(F.col("ts_ms") / F.lit(w)).alias("_b"),
    )
    # Explicit NOT NULL filters on every join column make the filters Spark
    # infers for each join type redundant, so the joins that need the same
    # columns read one and the same shuffle.
    return v.where(F.col("key").isNotNull() & F.col("_b").isNotNull() & F.col("view_seq").isNotNull() & F.col("view_ts").isNotNull())


def bucketed_clicks(clicks: DataFrame, window_ms: int) -> DataFrame:
    """Clicks, copied into their bucket and both neighbours."""
    w = _width(window_ms)
    own = F.floor(F.col("ts_ms") / F.lit(w))
    c = clicks.select(
        "key",
        F.col("seq").alias("click_seq"),
        F.col("value").alias("click_value"),
        F.col("ts_ms").alias("click_ts"),
        F.explode(F.array(own - 1, own, own + 1)).alias("_b"),
    )
    return c.where(F.col("key").isNotNull() & F.col("_b").isNotNull() & F.col("click_seq").isNotNull() & F.col("click_ts").isNotNull())


def _in_window(window_ms: int) -> Column:
    return (
        (F.col("v.key") == F.col("c.key"))
        & (F.col("v._b") == F.col("c._b"))
        & (F.abs(F.col("v.view_ts") - F.col("c.click_ts")) <= F.lit(int(window_ms)))
    )


class WindowJoin:
    """The bucketed sides of one view-click window join, shared by all its outputs.

    Without ``copies`` the records are known to be distinct, which saves a shuffle.
    """

    def __init__(self, views: DataFrame, clicks: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, copies: bool = True):
        self.window_ms = int(window_ms)
        if copies:
            views, clicks = views.distinct(), clicks.distinct()
        self.v = bucketed_views(views, window_ms).alias("v")
        self.c = bucketed_clicks(clicks, window_ms).alias("c")

    def pairs(self) -> DataFrame:
        """Every in-window same-key pair: key, seqs, both values and times."""
        return self.v.join(self.c, _in_window(self.window_ms), "inner").select(
            F.col("v.key").alias("key"),
            "view_seq",
            "click_seq",
            "view_value",
            "click_value",
            "view_ts",
            "click_ts",
        )

    def padded_views(self) -> DataFrame:
        """Views with no in-window click that arrived before them."""
        cond = _in_window(self.window_ms) & (F.col("c.click_seq") < F.col("v.view_seq"))
        return self.v.join(self.c, cond, "left_anti").select("key", "view_seq", "view_value", "view_ts")

    def unmatched_views(self) -> DataFrame:
        """Views with no in-window click at all, whatever the arrival order."""
        return self.v.join(self.c, _in_window(self.window_ms), "left_anti").select(
            "key", "view_seq", "view_value", "view_ts"
        )

    def _clicks_without(self, cond: Column) -> DataFrame:
        # A click has three bucket copies; it lacks a partner when every copy
        # survives the anti-join against the views of that bucket.
        survivors = self.c.join(self.v, cond, "left_anti")
        return (
            survivors.groupBy("key", "click_seq")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("click_value").alias("click_value"), F.first("click_ts").alias("click_ts"))
            .where(F.col("_n") == 3)
            .drop("_n")
        )

    def padded_clicks(self) -> DataFrame:
        """Clicks with no in-window view that arrived before them."""
        return self._clicks_without(_in_window(self.window_ms) & (F.col("v.view_seq") < F.col("c.click_seq")))

    def unmatched_clicks(self) -> DataFrame:
        """Clicks with no in-window view at all."""
        return self._clicks_without(_in_window(self.window_ms))

    # Joined rows in the output layout ------------------------------------------------

    def pair_rows(self, joiner: Joiner = format_pair) -> DataFrame:
        p = self.pairs()
        return p.select(
            "key",
            "view_seq",
            "click_seq",
            joiner(F.col("view_value"), F.col("click_value")).alias("value"),
            F.greatest("view_ts", "click_ts").alias("ts_ms"),
        )

    def view_pad_rows(self, joiner: Joiner = format_pair) -> DataFrame:
        p = self.padded_views()
        return p.select(
            "key",
            "view_seq",
            F.lit(None).cast("long").alias("click_seq"),
            joiner(F.col("view_value"), F.lit(None).cast("string")).alias("value"),
            F.col("view_ts").alias("ts_ms"),
        )

    def click_pad_rows(self, joiner: Joiner = format_pair) -> DataFrame:
        p = self.padded_clicks()
        return p.select(
            "key",
            F.lit(None).cast("long").alias("view_seq"),
            "click_seq",
            joiner(F.lit(None).cast("string"), F.col("click_value")).alias("value"),
            F.col("click_ts").alias("ts_ms"),
        )


def window_join(
    views: DataFrame,
    clicks: DataFrame,
    how: str = "inner",
    window_ms: int = DEFAULT_WINDOW_MS,
    joiner: Joiner = format_pair,
) -> DataFrame:
    """View-click window join: ``inner``, ``left`` (eager view padding) or ``outer`` (both sides).

    Inputs are records (``key``, ``seq``, ``value``, ``ts_ms``) with NULL keys
    and values already dropped. Output: ``key``, ``view_seq``, ``click_seq``,
    ``value`` (the joiner's result), ``ts_ms`` (the greater time for a pair,
    the record's own for a padded row).
    """
    j = WindowJoin(views, clicks, window_ms)
    out = j.pair_rows(joiner)
    if how in ("left", "outer"):
        out = out.unionByName(j.view_pad_rows(joiner))
    if how == "outer":
        out = out.unionByName(j.click_pad_rows(joiner))
    if how not in ("inner", "left", "outer"):
        raise ValueError(f"unknown join type {how}")
    return out


def gate_input(views: DataFrame, clicks: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Clicks left-joined to views, with each row's position in arrival order.

    Pairs keep the view text first and are positioned at (greater seq, smaller
    seq); a click with no in-window view before it gives a padded row
    positioned at (its seq, its seq).
    """
    j = WindowJoin(views, clicks, window_ms)
    pairs = j.pair_rows().select(
        *[F.col(c) for c in ("key", "view_seq", "click_seq", "value", "ts_ms")],
        F.greatest("view_seq", "click_seq").alias("pos1"),
        F.least("view_seq", "click_seq").alias("pos2"),
    )
    pads = j.click_pad_rows().select(
        *[F.col(c) for c in ("key", "view_seq", "click_seq", "value", "ts_ms")],
        F.col("click_seq").alias("pos1"),
        F.col("click_seq").alias("pos2"),
    )
    return pairs.unionByName(pads)


def apply_gate(rows: DataFrame, blocks: Blocks, arm: Column | None = None) -> DataFrame:
    """Per key in position order, flag rows as ``armed`` and ``after_armed``.

    A row is armed when ``arm`` holds (by default: its value looks padded).
    The gate drops armed rows and the row right after an armed row; the flag
    never expires with time. Adds ``armed`` and ``prev_armed``.
    """
    arm = looks_padded(F.col("value")) if arm is None else arm
    flagged = rows.withColumn("armed", arm)
    scanned = prefix_scan(
        flagged,
        keys=["key"],
        order=["pos1", "pos2"],
        scans=[Scan("_prev", F.struct(F.col("armed").alias("a")), "last", include_current=False)],
        blocks=blocks,
    )
    return scanned.withColumn("prev_armed", F.coalesce(F.col("_prev.a"), F.lit(False))).drop("_prev")


def gated_join(
    views: DataFrame,
    clicks: DataFrame,
    window_ms: int = DEFAULT_WINDOW_MS,
    blocks: Blocks | None = None,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Gate rows of the click-view left join, flagged (see ``apply_gate``).

    A burst of records makes far more pairs than its share of the input, so
    blocks are cut by the joined rows, which are written once for this.
    """
    rows = gate_input(views, clicks, window_ms)
    if blocks is None:
        rows = written_once(rows, "gate_rows")
        blocks = plan_blocks(rows, "pos1", rows_per_block)
    return apply_gate(rows, blocks)


def click_attribution(
    views: DataFrame, clicks: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, rows_per_block: int | None = None
) -> DataFrame:
    """Each click's latest same-key view at most ``window_ms`` before it (ties: greatest seq).

    Carries each key's last view forward in event-time order, views before
    clicks of the same time, so no view-click pairs are formed.
    """
    view = F.struct("ts_ms", "seq")
    events = views.select("key", "ts_ms", F.lit(0).alias("kind"), "seq", view.alias("view")).unionByName(
        clicks.select("key", "ts_ms", F.lit(1).alias("kind"), "seq", F.lit(None).cast("struct<ts_ms:bigint,seq:bigint>").alias("view"))
    )
    blocks = plan_blocks(events, "ts_ms", rows_per_block)
    seen = prefix_scan(
        events, ["key"], ["ts_ms", "kind", "seq"], [Scan("latest", F.col("view"))], blocks, dedupe_on=["kind", "seq"]
    )
    gap = F.col("ts_ms") - F.col("latest.ts_ms")
    return seen.where((F.col("kind") == 1) & (gap <= int(window_ms))).select(
        "key", F.col("seq").alias("click_seq"), F.col("latest.seq").alias("view_seq"), gap.alias("gap_ms")
    )
