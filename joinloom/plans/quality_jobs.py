"""Checks, lateness and sizing jobs over the landed topic tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.operators import keyed, quality
from joinloom.plans.common import JOIN_WINDOW_MS, Output, seq_blocks, stream_inputs
from joinloom.sources.topics import TOPIC_TABLES, VIEW_STREAM, as_records, read_topic


class ConflictingReplays(RuntimeError):
    """Two rows share a ``seq`` but differ in key, value or time."""


STREAM_SIDES_SQL = """
WITH r AS (SELECT DISTINCT 'view' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream
           WHERE key IS NOT NULL AND value IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'click' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM click_stream
           WHERE key IS NOT NULL AND value IS NOT NULL),
     m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms FROM r),
     l AS (SELECT *, ts_ms + 10000 < max_seen_ms AS late, max_seen_ms - (ts_ms + 10000) AS late_by_ms FROM m)
"""
LATE_RECORD_FILTER_SQL = STREAM_SIDES_SQL + "SELECT side, seq, key, ts_ms, max_seen_ms, late_by_ms FROM l WHERE late"
LATENESS_PROFILE_SQL = STREAM_SIDES_SQL + """
SELECT side, CAST(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE late) AS late_records, max(late_by_ms) FILTER (WHERE late) AS max_late_by_ms
FROM l GROUP BY 1, 2
"""
KEYED_GATE_SQL = """
WITH g AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream WHERE key IS NOT NULL),
     a AS (SELECT *, (value IS NULL OR contains(value, 'null')) AS arm FROM g),
     p AS (SELECT *, lag(arm, 1, false) OVER (PARTITION BY key ORDER BY seq) AS prev FROM a)
SELECT key, seq, value, ts_ms FROM p WHERE NOT arm AND NOT prev
"""
REPLAY_DUPLICATES_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
       count(*) - count(DISTINCT seq) AS replayed_rows,
       (SELECT count(*) FROM (SELECT seq FROM {t} GROUP BY seq HAVING count(DISTINCT (key, value, ts)) > 1) x) AS conflicting_seq,
       count(DISTINCT seq) FILTER (WHERE key IS NULL) AS null_key_rows
FROM {t}"""
    for t in TOPIC_TABLES
)
KEY_VARIANT_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT seq, key FROM view_stream WHERE key IS NOT NULL
           UNION SELECT DISTINCT seq, key FROM click_stream WHERE key IS NOT NULL),
     k AS (SELECT key AS raw_key, count(*) AS records,
                  lower(regexp_replace(key, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g')) AS normal_key
           FROM r GROUP BY key)
SELECT normal_key, raw_key, records FROM k
WHERE normal_key IN (SELECT normal_key FROM k GROUP BY normal_key HAVING count(*) > 1)
"""
HOT_KEY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, key FROM view_stream WHERE key IS NOT NULL),
     c AS (SELECT key, count(*) AS records FROM r GROUP BY key),
     n AS (SELECT count(*) AS n FROM r)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank, key, records, records / n AS share
FROM c, n QUALIFY rank <= 20
"""


def _stream_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    views, clicks = stream_inputs(spark, source_dir)
    return views.withColumn("side", F.lit("view")).unionByName(clicks.withColumn("side", F.lit("click")))


def late_record_filter(
    spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS, grace_ms: int = 0, rows_per_block: int | None = None
) -> DataFrame:
    """View and click records too late for the join window: behind the greatest time seen before them."""
    records = _stream_sides(spark, source_dir)
    flagged = keyed.late_records(records, window_ms, grace_ms, seq_blocks(records, rows_per_block=rows_per_block))
    return flagged.where("late").select("side", "seq", "key", "ts_ms", "max_seen_ms", "late_by_ms")


def lateness_profile(
    spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS, rows_per_block: int | None = None
) -> DataFrame:
    """Per side and UTC day: records, late records and the largest lateness."""
    records = _stream_sides(spark, source_dir)
    flagged = keyed.late_records(records, window_ms, 0, seq_blocks(records, rows_per_block=rows_per_block))
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int")).alias("day")
    return flagged.groupBy("side", day).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("late"), 1)).alias("late_records"),
        F.max("late_by_ms").alias("max_late_by_ms"),
    )


def keyed_gate(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """View records passed through the per-key gate armed by a null-looking payload."""
    views = as_records(read_topic(spark, source_dir, VIEW_STREAM), require_value=False)
    return keyed.keyed_gate(views, seq_blocks(views, rows_per_block=rows_per_block)).select("key", "seq", "value", "ts_ms")


def replay_duplicates_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, distinct seqs, replays, conflicting seqs and NULL-key seqs of each topic table.

    The report is written first; the run then fails if any seq carries
    copies that disagree.
    """
    parts = [quality.replay_summary(read_topic(spark, source_dir, t), t) for t in TOPIC_TABLES]
    report = Output(spark, "replay_duplicates_report", out_dir).write(reduce(DataFrame.unionByName, parts), "report")
    bad = report.where(F.col("conflicting_seq") > 0).select("table_name", "conflicting_seq").collect()
    if bad:
        raise ConflictingReplays(", ".join(f"{r['table_name']}: {r['conflicting_seq']}" for r in bad))
    return report


def key_variant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream keys that differ only by surrounding white space or letter case."""
    views, clicks = (
        as_records(read_topic(spark, source_dir, t), require_value=False) for t in ("view_stream", "click_stream")
    )
    return quality.key_variants(views.unionByName(clicks))


def hot_key_report(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The twenty keys with most view records, with their share of all view records."""
    views = as_records(read_topic(spark, source_dir, VIEW_STREAM), require_value=False)
    return quality.top_keys(views, n)


def hot_key_estimate(spark: SparkSession, source_dir: str, capacity: int = 5000, out_dir: str | None = None) -> DataFrame:
    """Approximate heavy hitters of the view stream in one pass (keys of at least about 1% of records).

    The small summary is written to the run folder, so the pass over the
    data runs once; the report is read from it.
    """
    views = as_records(read_topic(spark, source_dir, VIEW_STREAM), require_value=False)
    summary = Output(spark, "hot_key_estimate", out_dir).write(quality.heavy_hitter_summary(views, capacity), "summary")
    return quality.heavy_hitters_from(summary)


def distinct_key_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct non-NULL keys of each topic table."""
    parts = [
        quality.distinct_keys_estimate(as_records(read_topic(spark, source_dir, t), require_value=False), t)
        for t in TOPIC_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
