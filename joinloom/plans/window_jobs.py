"""Jobs over the view and click streams joined within the 10-second window.

Each job takes ``(spark, source_dir)``, reads ``view_stream`` and
``click_stream`` from ``source_dir`` (one record per ``seq``, NULL keys and
payloads dropped, keys compared exactly), and returns its result. Jobs that
publish rows write them to a fresh folder under the shared folder first and
return what was written.

The ``*_SQL`` constants restate each result relationally over the raw topic
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from joinloom.functions.values import arrow_joiner, looks_padded, normal_key
from joinloom.operators import quality, window_join as wj
from joinloom.plans.common import JOIN_WINDOW_MS, Output, seq_blocks, stream_inputs

STREAM_RECORDS_SQL = """
WITH v AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream
           WHERE key IS NOT NULL AND value IS NOT NULL),
     c AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM click_stream
           WHERE key IS NOT NULL AND value IS NOT NULL),
     pairs AS (SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value || ', ' || c.value AS value,
                      greatest(v.ts_ms, c.ts_ms) AS ts_ms
               FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000),
     vpad AS (SELECT key, seq AS view_seq, CAST(NULL AS BIGINT) AS click_seq, value || ', null' AS value, ts_ms FROM v
              WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.key = v.key AND c.seq < v.seq
                                AND abs(v.ts_ms - c.ts_ms) <= 10000)),
     cpad AS (SELECT key, CAST(NULL AS BIGINT) AS view_seq, seq AS click_seq, 'null, ' || value AS value, ts_ms FROM c
              WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.key = c.key AND v.seq < c.seq
                                AND abs(v.ts_ms - c.ts_ms) <= 10000)),
     gate_in AS (SELECT *, greatest(view_seq, click_seq) AS pos1, least(view_seq, click_seq) AS pos2 FROM pairs
                 UNION ALL SELECT *, click_seq, click_seq FROM cpad),
     gated AS (SELECT *, lag(arm, 1, false) OVER (PARTITION BY key ORDER BY pos1, pos2) AS prev_arm
               FROM (SELECT *, contains(value, 'null') AS arm FROM gate_in) g)
"""

WINDOW_JOIN_INNER_SQL = STREAM_RECORDS_SQL + "SELECT key, view_seq, click_seq, value, ts_ms FROM pairs"
WINDOW_JOIN_LEFT_SQL = STREAM_RECORDS_SQL + "SELECT * FROM pairs UNION ALL SELECT * FROM vpad"
WINDOW_JOIN_OUTER_SQL = STREAM_RECORDS_SQL + "SELECT * FROM pairs UNION ALL SELECT * FROM vpad UNION ALL SELECT * FROM cpad"
WINDOW_JOIN_GATED_SQL = STREAM_RECORDS_SQL + (
    "SELECT key, view_seq, click_seq, value, ts_ms FROM gated WHERE NOT arm AND NOT prev_arm"
)
GATE_DROP_REPORT_SQL = STREAM_RECORDS_SQL + (
    "SELECT key, view_seq, click_seq, value, ts_ms, CASE WHEN arm THEN 'armed' ELSE 'after_armed' END AS reason "
    "FROM gated WHERE arm OR prev_arm"
)
CUSTOM_JOINER_SQL = STREAM_RECORDS_SQL + """
SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value || ' -> ' || c.value AS value, greatest(v.ts_ms, c.ts_ms) AS ts_ms
FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000
UNION ALL SELECT key, view_seq, click_seq, substr(value, 1, length(value) - 6) || ' -> ', ts_ms FROM vpad
UNION ALL SELECT key, view_seq, click_seq, ' -> ' || substr(value, 7), ts_ms FROM cpad
"""
PADDED_ROW_FILTER_SQL = STREAM_RECORDS_SQL + """
SELECT * FROM (SELECT * FROM pairs UNION ALL SELECT * FROM vpad UNION ALL SELECT * FROM cpad) o
WHERE contains(value, 'null')
"""
JOIN_AUDIT_SQL = STREAM_RECORDS_SQL + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE view_seq IS NOT NULL AND click_seq IS NOT NULL) AS matched_rows,
       count(*) FILTER (WHERE click_seq IS NULL) AS view_padded_rows,
       count(*) FILTER (WHERE view_seq IS NULL) AS click_padded_rows
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM vpad UNION ALL SELECT * FROM cpad) o
"""
UNMATCHED_VIEWS_SQL = STREAM_RECORDS_SQL + """
SELECT key, seq AS view_seq, value, ts_ms FROM v
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.key = v.key AND abs(v.ts_ms - c.ts_ms) <= 10000)
"""
ORPHAN_CLICKS_SQL = STREAM_RECORDS_SQL + """
SELECT key, seq AS click_seq, value, ts_ms FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000)
"""
CLICK_ATTRIBUTION_SQL = STREAM_RECORDS_SQL + """
SELECT key, click_seq, view_seq, gap_ms FROM (
  SELECT c.key, c.seq AS click_seq, v.seq AS view_seq, c.ts_ms - v.ts_ms AS gap_ms,
         row_number() OVER (PARTITION BY c.seq ORDER BY v.ts_ms DESC, v.seq DESC) AS rn
  FROM c JOIN v ON v.key = c.key AND v.ts_ms BETWEEN c.ts_ms - 10000 AND c.ts_ms) t
WHERE rn = 1
"""
JOIN_MATCH_RATE_HOURLY_SQL = STREAM_RECORDS_SQL + """
SELECT make_timestamp(CAST(floor(ts_ms / 3600000.0) AS BIGINT) * 3600000000) AS hour, count(*) AS views,
       count(*) FILTER (WHERE matched) AS matched_views, count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM (SELECT v.*, EXISTS (SELECT 1 FROM c WHERE c.key = v.key AND abs(v.ts_ms - c.ts_ms) <= 10000) AS matched FROM v) m
GROUP BY 1
"""
WINDOW_PAIR_COUNT_ESTIMATE_SQL = STREAM_RECORDS_SQL + """
SELECT key, CAST(count(*) AS DOUBLE) AS est_pairs FROM pairs GROUP BY key HAVING count(*) >= 1000
"""
KEY_VARIANT_JOIN_SQL = STREAM_RECORDS_SQL + """,
     vn AS (SELECT *, lower(regexp_replace(key, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g')) AS n FROM v),
     cn AS (SELECT *, lower(regexp_replace(key, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g')) AS n FROM c)
SELECT vn.n AS normal_key, vn.key AS view_key, cn.key AS click_key, vn.seq AS view_seq, cn.seq AS click_seq,
       greatest(vn.ts_ms, cn.ts_ms) AS ts_ms, vn.key <> cn.key AS lost
FROM vn JOIN cn ON vn.n = cn.n AND abs(vn.ts_ms - cn.ts_ms) <= 10000
"""


def _join(spark: SparkSession, source_dir: str, window_ms: int) -> wj.WindowJoin:
    views, clicks = stream_inputs(spark, source_dir)
    return wj.WindowJoin(views, clicks, window_ms)


def window_join_inner(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Every same-key view-click pair at most ``window_ms`` apart, in either order."""
    views, clicks = stream_inputs(spark, source_dir)
    rows = wj.window_join(views, clicks, "inner", window_ms)
    return Output(spark, "window_join_inner", out_dir).write(rows)


def window_join_left(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Window pairs plus, for each view with no in-window click before it, a padded row at once."""
    views, clicks = stream_inputs(spark, source_dir)
    rows = wj.window_join(views, clicks, "left", window_ms)
    return Output(spark, "window_join_left", out_dir).write(rows)


def window_join_outer(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Window pairs plus eager padded rows for views and for clicks."""
    views, clicks = stream_inputs(spark, source_dir)
    rows = wj.window_join(views, clicks, "outer", window_ms)
    return Output(spark, "window_join_outer", out_dir).write(rows)


def _gated(spark: SparkSession, source_dir: str, window_ms: int, rows_per_block: int | None) -> DataFrame:
    views, clicks = stream_inputs(spark, source_dir)
    return wj.gated_join(views, clicks, window_ms, rows_per_block=rows_per_block)


def window_join_gated(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS, rows_per_block: int | None = None
) -> DataFrame:
    """Clicks left-joined to views, then per key a padded row and the row after it are dropped."""
    g = _gated(spark, source_dir, window_ms, rows_per_block)
    rows = g.where(~F.col("armed") & ~F.col("prev_armed")).select(*wj.OUTPUT_COLUMNS)
    return Output(spark, "window_join_gated", out_dir).write(rows)


def gate_drop_report(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS, rows_per_block: int | None = None) -> DataFrame:
    """The rows the gate removed: ``armed`` rows and ``after_armed`` rows right after one."""
    g = _gated(spark, source_dir, window_ms, rows_per_block)
    return g.where(F.col("armed") | F.col("prev_armed")).select(
        *wj.OUTPUT_COLUMNS, F.when(F.col("armed"), "armed").otherwise("after_armed").alias("reason")
    )


def custom_joiner(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """The outer window join with a user joiner (``'<view> -> <click>'``, missing side empty)."""
    views, clicks = stream_inputs(spark, source_dir)
    return wj.window_join(views, clicks, "outer", window_ms, joiner=arrow_joiner)


def key_variant_join(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Window pairs over trimmed, lower-cased keys; ``lost`` marks those that the exact-key join misses.

    The numbers of pairs and of lost pairs go to the folder ``counts``.
    """
    def by_normal_key(records: DataFrame) -> DataFrame:
        return records.select(normal_key(F.col("key")).alias("key"), "seq", F.col("key").alias("value"), "ts_ms")

    views, clicks = stream_inputs(spark, source_dir)
    pairs = wj.WindowJoin(by_normal_key(views), by_normal_key(clicks), window_ms).pairs()
    out = Output(spark, "key_variant_join", out_dir)
    rows = out.write(
        pairs.select(
            F.col("key").alias("normal_key"),
            F.col("view_value").alias("view_key"),
            F.col("click_value").alias("click_key"),
            "view_seq",
            "click_seq",
            F.greatest("view_ts", "click_ts").alias("ts_ms"),
            (F.col("view_value") != F.col("click_value")).alias("lost"),
        )
    )
    out.write(rows.agg(F.count(F.lit(1)).alias("pairs"), F.count_if("lost").alias("lost_pairs")), "counts")
    return rows


def padded_row_filter(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Rows of the outer window join whose text contains ``null`` (case-sensitive)."""
    views, clicks = stream_inputs(spark, source_dir)
    rows = wj.window_join(views, clicks, "outer", window_ms)
    return rows.where(looks_padded(F.col("value")))


def join_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Counts of the outer window join's rows: matched pairs, padded views, padded clicks.

    Every emitted row is written to the audit folder; the counts are observed
    while the rows are written, so the audit is a single pass over the join.
    """
    views, clicks = stream_inputs(spark, source_dir)
    vs, cs = F.col("view_seq").isNotNull(), F.col("click_seq").isNotNull()
    observed = Observation("join_audit")
    rows = wj.window_join(views, clicks, "outer", window_ms).observe(
        observed,
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(vs & cs, 1)).alias("matched_rows"),
        F.count(F.when(~cs, 1)).alias("view_padded_rows"),
        F.count(F.when(~vs, 1)).alias("click_padded_rows"),
    )
    Output(spark, "join_audit", out_dir).write(rows, "audit")
    counts = observed.get
    names = ["total_rows", "matched_rows", "view_padded_rows", "click_padded_rows"]
    return spark.createDataFrame([tuple(int(counts[n]) for n in names)], ", ".join(f"{n} long" for n in names))


def unmatched_views(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Views with no same-key click within the window on either side."""
    j = _join(spark, source_dir, window_ms)
    return j.unmatched_views().select(
        "key", "view_seq", F.col("view_value").alias("value"), F.col("view_ts").alias("ts_ms")
    )


def orphan_clicks(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Clicks with no same-key view within the window on either side."""
    j = _join(spark, source_dir, window_ms)
    return j.unmatched_clicks().select(
        "key", "click_seq", F.col("click_value").alias("value"), F.col("click_ts").alias("ts_ms")
    )


def click_attribution(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Each click attributed to the latest same-key view in the window before it."""
    views, clicks = stream_inputs(spark, source_dir)
    return wj.click_attribution(views, clicks, window_ms)


def join_match_rate_hourly(spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Per UTC hour: views, views with a same-key click within the window, and their ratio."""
    j = _join(spark, source_dir, window_ms)
    def hour(ts: str):
        return F.timestamp_seconds(F.floor(F.col(ts) / F.lit(3_600_000)) * F.lit(3600)).alias("hour")

    views = j.v.groupBy(hour("view_ts")).agg(F.count(F.lit(1)).alias("views"))
    unmatched = j.unmatched_views().groupBy(hour("view_ts")).agg(F.count(F.lit(1)).alias("_unmatched"))
    per_hour = views.join(unmatched, "hour", "left")
    matched = F.col("views") - F.coalesce(F.col("_unmatched"), F.lit(0))
    return per_hour.select(
        "hour", "views", matched.alias("matched_views"), (matched / F.col("views")).alias("match_rate")
    )


def window_pair_count_estimate(
    spark: SparkSession, source_dir: str, window_ms: int = JOIN_WINDOW_MS, min_pairs: int = 1000, rows_per_block: int | None = None
) -> DataFrame:
    """Per busy key, the window join's pair count, computed from running counts without forming pairs."""
    views, clicks = stream_inputs(spark, source_dir)
    blocks = None
    if rows_per_block:
        events = views.select(F.col("ts_ms").alias("t")).unionByName(clicks.select(F.col("ts_ms").alias("t")))
        blocks = seq_blocks(events, rows_per_block=rows_per_block, col="t")
    return quality.window_pair_counts(views, clicks, window_ms, min_pairs, blocks)
