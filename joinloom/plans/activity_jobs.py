"""Jobs that bring a key's stream activity and its table state together.

They read all records of the topics they name, without replayed copies and
without NULL keys; stream records need a payload as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.operators import window_join as wj
from joinloom.operators.ordered import Scan, plan_blocks, prefix_scan
from joinloom.plans.common import JOIN_WINDOW_MS, Output, changelog_inputs, stream_inputs
from joinloom.session import written_once

# Time without activity that ends a visit, in milliseconds.
VISIT_GAP_MS = 1_800_000

ACTIVITY_SQL = """
WITH v AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream WHERE key IS NOT NULL AND value IS NOT NULL),
     c AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM click_stream WHERE key IS NOT NULL AND value IS NOT NULL),
     vt AS (SELECT DISTINCT seq, key, value FROM view_changelog WHERE key IS NOT NULL),
     ct AS (SELECT DISTINCT seq, key, value FROM click_changelog WHERE key IS NOT NULL),
     r AS (SELECT 1 AS view, 0 AS click, seq, key, ts_ms FROM v UNION ALL SELECT 0, 1, seq, key, ts_ms FROM c)
"""
KEY_OVERVIEW_SQL = ACTIVITY_SQL + """
SELECT k.key, coalesce(views, 0) AS views, coalesce(clicks, 0) AS clicks, first_ms, last_ms,
       (SELECT value FROM vt WHERE vt.key = k.key ORDER BY seq DESC LIMIT 1) AS view_state,
       (SELECT value FROM ct WHERE ct.key = k.key ORDER BY seq DESC LIMIT 1) AS click_state
FROM (SELECT key FROM r UNION SELECT key FROM vt UNION SELECT key FROM ct) k
LEFT JOIN (SELECT key, sum(view)::BIGINT AS views, sum(click)::BIGINT AS clicks, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
           FROM r GROUP BY key) a ON a.key = k.key
"""
PAIR_ENRICHMENT_SQL = ACTIVITY_SQL + """
, p AS (SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value AS view_value, c.value AS click_value,
               greatest(v.ts_ms, c.ts_ms) AS ts_ms, greatest(v.seq, c.seq) AS complete
        FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000)
SELECT p.key, view_seq, click_seq, view_value, click_value, ts_ms, vt.value AS view_state, ct.value AS click_state
FROM p ASOF LEFT JOIN vt ON p.key = vt.key AND p.complete > vt.seq ASOF LEFT JOIN ct ON p.key = ct.key AND p.complete > ct.seq
"""
VISIT_SESSIONS_SQL = ACTIVITY_SQL + """
, b AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms) > 1800000, true) AS begins FROM r),
     n AS (SELECT *, sum(begins::INT) OVER (PARTITION BY key ORDER BY ts_ms, begins DESC ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT key, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, sum(view)::BIGINT AS views, sum(click)::BIGINT AS clicks
FROM n GROUP BY key, visit
"""


def key_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per key: its views and clicks, when they began and ended, and what both tables hold for it now."""
    streams = zip(("view", "click"), stream_inputs(spark, source_dir), strict=True)
    tables = zip(("view_state", "click_state"), changelog_inputs(spark, source_dir), strict=True)
    latest = F.struct("seq", "value").alias("latest")
    rows = [
        df.select("key", "seq", "ts_ms").distinct().select("key", F.lit(kind).alias("kind"), "ts_ms") for kind, df in streams
    ] + [df.select("key", F.lit(kind).alias("kind"), latest) for kind, df in tables]

    def state(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("latest")))["value"].alias(kind)

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).groupBy("key").agg(
        F.count_if(F.col("kind") == "view").alias("views"),
        F.count_if(F.col("kind") == "click").alias("clicks"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        state("view_state"),
        state("click_state"),
    )


def pair_enrichment(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Every in-window pair with both tables' values for its key as of the arrival of its later record."""
    out = Output(spark, "pair_enrichment", out_dir)
    pairs = out.write(wj.WindowJoin(*stream_inputs(spark, source_dir), window_ms).pairs(), "pairs").select(
        "key",
        F.greatest("view_seq", "click_seq").alias("seq"),
        F.lit(0).alias("kind"),  # before a table record of the same position
        "view_seq",
        "click_seq",
        "view_value",
        "click_value",
        F.greatest("view_ts", "click_ts").alias("ts_ms"),
    )
    changes = [
        df.select("key", "seq", F.lit(kind).alias("kind"), F.struct("value").alias("record"))
        for kind, df in zip((1, 2), changelog_inputs(spark, source_dir), strict=True)
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [pairs, *changes])
    scans = [
        Scan(name, F.when(F.col("kind") == kind, F.col("record"))) for kind, name in ((1, "in_views"), (2, "in_clicks"))
    ]
    seen = prefix_scan(rows, ["key"], ["seq", "kind"], scans, plan_blocks(rows, "seq", rows_per_block))
    return out.write(
        seen.where("kind = 0").select(
            "key", "view_seq", "click_seq", "view_value", "click_value", "ts_ms",
            F.col("in_views.value").alias("view_state"), F.col("in_clicks.value").alias("click_state"),
        )
    )


def visit_sessions(
    spark: SparkSession, source_dir: str, gap_ms: int = VISIT_GAP_MS, rows_per_block: int | None = None
) -> DataFrame:
    """Each key's views and clicks grouped into visits, which end after more than ``gap_ms`` without activity."""
    views, clicks = stream_inputs(spark, source_dir)
    events = (
        views.select("key", "seq", "ts_ms", F.lit("view").alias("side"))
        .unionByName(clicks.select("key", "seq", "ts_ms", F.lit("click").alias("side")))
    )
    blocks = plan_blocks(events, "ts_ms", rows_per_block)
    order = ["ts_ms", "side", "seq"]
    before = Scan("before_ms", F.col("ts_ms"), include_current=False)
    spaced = prefix_scan(events, ["key"], order, [before], blocks, dedupe_on=["side", "seq"])
    if blocks.count > 1:  # the second scan then reads its rows more than once
        spaced = written_once(spaced, "spaced_activity")
    begins = F.col("before_ms").isNull() | (F.col("ts_ms") - F.col("before_ms") > gap_ms)
    visits = prefix_scan(spaced, ["key"], order, [Scan("start_ms", F.when(begins, F.col("ts_ms")))], blocks)
    return visits.groupBy("key", "start_ms").agg(
        F.max("ts_ms").alias("end_ms"),
        F.count_if(F.col("side") == "view").alias("views"),
        F.count_if(F.col("side") == "click").alias("clicks"),
    )
