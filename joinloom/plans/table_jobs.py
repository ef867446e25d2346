"""Jobs over the view and click changelog topics.

Changelog records: one per ``seq``, NULL keys dropped, a NULL value deletes
the key, and the later arrival wins whatever its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.operators import keyed, table_join as tj, tables
from joinloom.plans.common import Output, changelog_inputs, seq_blocks
from joinloom.sources.topics import CLICK_CHANGELOG, changelog_records

CHANGELOG_RECORDS_SQL = """
WITH vl AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms, 'view' AS side FROM view_changelog WHERE key IS NOT NULL),
     cl AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms, 'click' AS side FROM click_changelog WHERE key IS NOT NULL),
     log AS (SELECT * FROM vl UNION ALL SELECT * FROM cl),
     carried AS (
       SELECT key, side, seq,
              max(CASE WHEN side = 'view' THEN seq END) OVER w AS vseq, max(CASE WHEN side = 'click' THEN seq END) OVER w AS cseq,
              max(CASE WHEN side = 'view' THEN seq END) OVER wb AS vbseq, max(CASE WHEN side = 'click' THEN seq END) OVER wb AS cbseq
       FROM log
       WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              wb AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     state AS (
       SELECT c.key, c.side, c.seq, a.value AS v, a.ts_ms AS v_ts, b.value AS c, b.ts_ms AS c_ts, ab.value AS vb, bb.value AS cb
       FROM carried c LEFT JOIN log a ON a.seq = c.vseq LEFT JOIN log b ON b.seq = c.cseq
            LEFT JOIN log ab ON ab.seq = c.vbseq LEFT JOIN log bb ON bb.seq = c.cbseq),
     fin AS (SELECT side, key, seq, value, ts_ms FROM (
               SELECT *, row_number() OVER (PARTITION BY side, key ORDER BY seq DESC) AS rn FROM log) f WHERE rn = 1),
     fv AS (SELECT * FROM fin WHERE side = 'view'),
     fc AS (SELECT * FROM fin WHERE side = 'click'),
     snap AS (SELECT key, seq, value, ts_ms FROM fc WHERE value IS NOT NULL),
     prev AS (SELECT *, lag(seq) OVER w AS p_seq, lag(value) OVER w AS p_value, lag(ts_ms) OVER w AS p_ts,
                     lead(seq) OVER w AS next_seq, row_number() OVER w AS pos
              FROM log WINDOW w AS (PARTITION BY side, key ORDER BY seq)),
     crank AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS rnk, count(*) OVER () AS n FROM cl),
     median AS (SELECT seq AS s FROM crank WHERE rnk = (n - 1) // 2)
"""


def _table_change_sql(live: str, was_live: str) -> str:
    return CHANGELOG_RECORDS_SQL + f"""
SELECT key, seq, CASE WHEN live THEN coalesce(v, 'null') || ', ' || coalesce(c, 'null') END AS value,
       greatest(v_ts, c_ts) AS ts_ms
FROM (SELECT *, {live} AS live, {was_live} AS was_live FROM state) s WHERE live OR was_live
"""


TABLE_JOIN_INNER_SQL = _table_change_sql("(v IS NOT NULL AND c IS NOT NULL)", "(vb IS NOT NULL AND cb IS NOT NULL)")
TABLE_JOIN_LEFT_SQL = _table_change_sql("(v IS NOT NULL)", "(vb IS NOT NULL)")
TABLE_JOIN_OUTER_SQL = _table_change_sql("(v IS NOT NULL OR c IS NOT NULL)", "(vb IS NOT NULL OR cb IS NOT NULL)")
TABLE_JOIN_RETRACTIONS_SQL = CHANGELOG_RECORDS_SQL + """
SELECT key, seq, side, greatest(v_ts, c_ts) AS ts_ms FROM state
WHERE vb IS NOT NULL AND cb IS NOT NULL AND (v IS NULL OR c IS NULL)
"""
TABLE_JOIN_FINAL_STATE_SQL = CHANGELOG_RECORDS_SQL + """
SELECT fv.key, fv.value || ', ' || fc.value AS value, greatest(fv.ts_ms, fc.ts_ms) AS ts_ms
FROM fv JOIN fc ON fv.key = fc.key WHERE fv.value IS NOT NULL AND fc.value IS NOT NULL
"""
JOIN_VALUE_FORMAT_SQL = CHANGELOG_RECORDS_SQL + """
SELECT coalesce(fv.key, fc.key) AS key, fv.value AS view_value, fc.value AS click_value,
       coalesce(fv.value, 'null') || ', ' || coalesce(fc.value, 'null') AS value
FROM fv FULL JOIN fc ON fv.key = fc.key WHERE fv.value IS NOT NULL OR fc.value IS NOT NULL
"""
TABLE_SNAPSHOT_SQL = CHANGELOG_RECORDS_SQL + "SELECT * FROM snap"
TABLE_MATERIALIZE_STREAM_SQL = TABLE_SNAPSHOT_SQL
TABLE_UPSERT_MERGE_SQL = TABLE_SNAPSHOT_SQL
TABLE_VERSIONS_SQL = CHANGELOG_RECORDS_SQL + "SELECT key, seq, next_seq, value, ts_ms FROM prev WHERE side = 'click'"
TABLE_SNAPSHOT_AS_OF_SQL = CHANGELOG_RECORDS_SQL + """
SELECT key, seq, value, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM cl WHERE seq <= (SELECT s FROM median)) a
WHERE rn = 1 AND value IS NOT NULL
"""
TABLE_CHANGES_SQL = CHANGELOG_RECORDS_SQL + """
SELECT key, seq, op, value, CASE WHEN op <> 'insert' THEN p_value END AS old_value, ts_ms FROM (
  SELECT *, CASE WHEN (p_seq IS NULL OR p_value IS NULL) AND value IS NOT NULL THEN 'insert'
                 WHEN p_seq IS NOT NULL AND p_value IS NOT NULL AND value IS NOT NULL THEN 'update'
                 WHEN p_seq IS NOT NULL AND p_value IS NOT NULL AND value IS NULL THEN 'delete' END AS op
  FROM prev WHERE side = 'click') x
WHERE op IS NOT NULL
"""
CHANGELOG_COMPACTION_SQL = CHANGELOG_RECORDS_SQL + "SELECT side, key, seq, value, ts_ms FROM fin"
TABLE_VERSION_HISTORY_SQL = CHANGELOG_RECORDS_SQL + """,
  nb AS (SELECT *, CASE WHEN rnk < (n % 10) * (n // 10 + 1) THEN rnk // (n // 10 + 1) + 1
                        ELSE (n % 10) + (rnk - (n % 10) * (n // 10 + 1)) // (n // 10) + 1 END AS batch FROM crank),
  rounds AS (SELECT b.batch AS round, nb.* FROM (SELECT DISTINCT batch FROM nb) b JOIN nb ON nb.batch <= b.batch),
  w AS (SELECT *, row_number() OVER (PARTITION BY round, key ORDER BY seq DESC) AS rn FROM rounds)
SELECT CAST(round AS INTEGER) AS batch, key, seq, value, ts_ms FROM w WHERE rn = 1 AND value IS NOT NULL
"""
KEYED_TRANSFORM_SQL = CHANGELOG_RECORDS_SQL + """
SELECT key, seq, value, ts_ms FROM prev WHERE side = 'click' AND (pos = 1 OR value IS DISTINCT FROM p_value)
"""
TOMBSTONE_WITHOUT_INSERT_SQL = CHANGELOG_RECORDS_SQL + """
SELECT side, key, seq, ts_ms, CASE WHEN p_seq IS NULL THEN 'never_set' ELSE 'already_deleted' END AS reason
FROM prev WHERE value IS NULL AND (p_seq IS NULL OR p_value IS NULL)
"""
CHANGELOG_OUT_OF_ORDER_REPORT_SQL = CHANGELOG_RECORDS_SQL + """
SELECT side, key, seq, ts_ms, p_seq AS prev_seq, p_ts AS prev_ts_ms FROM prev WHERE ts_ms < p_ts
"""


def _blocks(views: DataFrame, clicks: DataFrame, rows_per_block: int | None):
    return seq_blocks(views, clicks, rows_per_block=rows_per_block)


def _table_join(spark, source_dir, how, job, out_dir, rows_per_block):
    views, clicks = changelog_inputs(spark, source_dir)
    rows = tj.table_join(views, clicks, how, _blocks(views, clicks, rows_per_block)).select(*tj.CHANGE_COLUMNS)
    out = Output(spark, job, out_dir)
    out.write(tj.compaction(views, clicks).where(F.col("value").isNotNull()), "tables", partition_by=["side"])
    return out.write(rows)


def table_join_inner(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Every change of the view-click inner table join, withdrawals as NULL values.

    As in the other two table joins, the current view and click tables are
    written beside the ``result`` folder, to ``tables/side=view`` and ``tables/side=click``.
    """
    return _table_join(spark, source_dir, "inner", "table_join_inner", out_dir, rows_per_block)


def table_join_left(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Every change of the view-click left table join (live while the view exists)."""
    return _table_join(spark, source_dir, "left", "table_join_left", out_dir, rows_per_block)


def table_join_outer(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Every change of the view-click full outer table join (live while either side exists)."""
    return _table_join(spark, source_dir, "outer", "table_join_outer", out_dir, rows_per_block)


def table_join_retractions(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Each delete that withdrew a live inner-joined pair, with the side it came from."""
    views, clicks = changelog_inputs(spark, source_dir)
    return tj.retractions(views, clicks, _blocks(views, clicks, rows_per_block))


def table_join_final_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inner-joined table after all changes."""
    views, clicks = changelog_inputs(spark, source_dir)
    return tj.final_join(views, clicks)


def join_value_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final view and click values per key, formatted ``'view, click'`` with ``null`` for a missing side."""
    views, clicks = changelog_inputs(spark, source_dir)
    return tj.final_values(views, clicks)


def _clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return changelog_records(spark, source_dir, CLICK_CHANGELOG)


def table_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The click table as it stands: latest value per key, deleted keys absent."""
    return tables.snapshot(_clicks(spark, source_dir))


def table_versions(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Every click table record with its validity range ``[seq, next_seq)``."""
    clicks = _clicks(spark, source_dir)
    return tables.table_versions(clicks, seq_blocks(clicks, rows_per_block=rows_per_block))


def table_snapshot_as_of(spark: SparkSession, source_dir: str, position: int | None = None, rows_per_block: int | None = None) -> DataFrame:
    """The click table as it stood at arrival ``position`` (default: the median distinct ``seq``)."""
    clicks = _clicks(spark, source_dir)
    if position is None:
        position = tables.median_position(clicks, seq_blocks(clicks, rows_per_block=rows_per_block))
        if position is None:
            return tables.snapshot(clicks.where(F.lit(False)))
    return tables.snapshot_as_of(clicks, position)


def table_changes(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """The click table topic as a change stream: insert, update or delete with the prior value."""
    clicks = _clicks(spark, source_dir)
    return tables.table_changes(clicks, seq_blocks(clicks, rows_per_block=rows_per_block))


def changelog_compaction(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest record per key of both table topics, tombstones kept, written per table."""
    views, clicks = changelog_inputs(spark, source_dir)
    rows = tj.compaction(views, clicks)
    return Output(spark, "changelog_compaction", out_dir).write(rows, "compacted", partition_by=["side"])


def table_upsert_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Merge the later half of the click changes into the table built from the earlier half.

    The base version and the merged version are written as separate folders,
    so the previous version stays readable.
    """
    clicks = _clicks(spark, source_dir)
    position = tables.median_position(clicks, seq_blocks(clicks, rows_per_block=rows_per_block))
    out = Output(spark, "table_upsert_merge", out_dir)
    if position is None:
        return out.write(tables.snapshot(clicks), "version=1")
    base = out.write(tables.snapshot_as_of(clicks, position), "version=1")
    batch = clicks.where(F.col("seq") > F.lit(position))
    return out.write(tables.merge_changes(base, batch), "version=2")


def table_version_history(spark: SparkSession, source_dir: str, batches: int = 10, rows_per_block: int | None = None) -> DataFrame:
    """The click table after each of ten successive batches of arrivals."""
    clicks = _clicks(spark, source_dir)
    return tables.version_history(clicks, batches, seq_blocks(clicks, rows_per_block=rows_per_block))


def keyed_transform(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Click table changes passed only when the value differs from the key's previous record."""
    clicks = _clicks(spark, source_dir)
    return keyed.changed_values(clicks, seq_blocks(clicks, rows_per_block=rows_per_block)).select("key", "seq", "value", "ts_ms")


def tombstone_without_insert(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Deletes in either table topic of keys never set or already deleted."""
    views, clicks = changelog_inputs(spark, source_dir)
    tagged = tj.tagged_changes(views, clicks)
    d = tables.with_previous(tagged, ["side", "key"], _blocks(views, clicks, rows_per_block))
    reason = F.when(F.col("prev").isNull(), "never_set").when(F.col("prev.value").isNull(), "already_deleted")
    return d.where(F.col("value").isNull()).select("side", "key", "seq", "ts_ms", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def changelog_out_of_order_report(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Table updates whose event time is older than the key's previous update in the same topic."""
    views, clicks = changelog_inputs(spark, source_dir)
    tagged = tj.tagged_changes(views, clicks)
    d = tables.with_previous(tagged, ["side", "key"], _blocks(views, clicks, rows_per_block))
    return d.where(F.col("ts_ms") < F.col("prev.ts_ms")).select(
        "side", "key", "seq", "ts_ms", F.col("prev.seq").alias("prev_seq"), F.col("prev.ts_ms").alias("prev_ts_ms")
    )
