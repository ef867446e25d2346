"""Jobs that enrich views from the click table.

Views are ``view_stream`` records (one per ``seq``, NULL key or payload
dropped); the click table is ``click_changelog`` (one record per ``seq``,
NULL key dropped, NULL value deleting the key). Keys match exactly unless a
key mapper says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.functions.values import format_pair, normalizing_key
from joinloom.operators import lookup
from joinloom.operators.ordered import Scan, prefix_scan
from joinloom.plans.common import Output, seq_blocks
from joinloom.sources.topics import CLICK_CHANGELOG, VIEW_STREAM, changelog_records, stream_records

LOOKUP_RECORDS_SQL = """
WITH v AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream
           WHERE key IS NOT NULL AND value IS NOT NULL),
     t AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM click_changelog WHERE key IS NOT NULL),
     as_of AS (SELECT v.key, v.seq AS view_seq, v.value AS view_value, v.ts_ms AS view_ts,
                     t.seq AS t_seq, t.value AS t_value, t.ts_ms AS t_ts
              FROM v ASOF LEFT JOIN t ON v.key = t.key AND v.seq > t.seq),
     final AS (SELECT key, seq, value FROM (
                 SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM t) f WHERE rn = 1),
     pre AS (SELECT v.key, v.seq AS view_seq, v.value AS view_value, v.ts_ms AS view_ts, f.seq AS t_seq, f.value AS t_value
             FROM v LEFT JOIN final f ON f.key = v.key),
     vm AS (SELECT *, lower(regexp_replace(key, '^[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+$', '', 'g')) AS lk
            FROM v),
     mapped AS (SELECT vm.key, vm.seq AS view_seq, vm.value AS view_value, vm.ts_ms AS view_ts, t.seq AS t_seq, t.value AS t_value
                FROM vm ASOF LEFT JOIN t ON vm.lk = t.key AND vm.seq > t.seq)
"""

_INNER = """SELECT key, view_seq, t_seq AS click_seq, view_value || ', ' || t_value AS value, view_ts AS ts_ms
FROM {src} WHERE t_value IS NOT NULL"""
_LEFT = """SELECT key, view_seq, CASE WHEN t_value IS NOT NULL THEN t_seq END AS click_seq,
       view_value || ', ' || coalesce(t_value, 'null') AS value, view_ts AS ts_ms FROM {src}"""

TABLE_LOOKUP_INNER_SQL = LOOKUP_RECORDS_SQL + _INNER.format(src="as_of")
TABLE_LOOKUP_LEFT_SQL = LOOKUP_RECORDS_SQL + _LEFT.format(src="as_of")
GLOBAL_LOOKUP_INNER_SQL = TABLE_LOOKUP_INNER_SQL
GLOBAL_LOOKUP_LEFT_SQL = TABLE_LOOKUP_LEFT_SQL
GLOBAL_PRELOADED_INNER_SQL = LOOKUP_RECORDS_SQL + _INNER.format(src="pre")
GLOBAL_PRELOADED_LEFT_SQL = LOOKUP_RECORDS_SQL + _LEFT.format(src="pre")
CUSTOM_KEY_MAPPER_SQL = LOOKUP_RECORDS_SQL + _LEFT.format(src="mapped")
LOOKUP_VALUE_AGE_SQL = LOOKUP_RECORDS_SQL + """SELECT key, view_seq, t_seq AS click_seq, view_ts - t_ts AS age_ms
FROM as_of WHERE t_value IS NOT NULL"""


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return stream_records(spark, source_dir, VIEW_STREAM), changelog_records(spark, source_dir, CLICK_CHANGELOG)


def _publish(spark: SparkSession, job: str, rows: DataFrame, out_dir: str | None) -> DataFrame:
    return Output(spark, job, out_dir).write(rows.select(*lookup.LOOKUP_COLUMNS))


def table_lookup_inner(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Each view with the click value current when it arrived; views without one are dropped."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.as_of_lookup(views, table, "inner", seq_blocks(views, table, rows_per_block=rows_per_block))
    return _publish(spark, "table_lookup_inner", rows, out_dir)


def table_lookup_left(spark: SparkSession, source_dir: str, out_dir: str | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Every view with the click value current when it arrived, ``null`` when there is none."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.as_of_lookup(views, table, "left", seq_blocks(views, table, rows_per_block=rows_per_block))
    return _publish(spark, "table_lookup_left", rows, out_dir)


def global_lookup_inner(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_broadcast_bytes: int = lookup.DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Views enriched from the click table copied to every task, as of each view's arrival."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.replicated_lookup(views, table, "inner", seq_blocks(views, table), max_broadcast_bytes=max_broadcast_bytes)
    return _publish(spark, "global_lookup_inner", rows, out_dir)


def global_lookup_left(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, max_broadcast_bytes: int = lookup.DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Replicated-table lookup of every view as of its arrival, keeping views that find nothing."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.replicated_lookup(views, table, "left", seq_blocks(views, table), max_broadcast_bytes=max_broadcast_bytes)
    return _publish(spark, "global_lookup_left", rows, out_dir)


def global_preloaded_inner(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Views enriched from the click table loaded completely first: every view sees the final value."""
    views, table = _inputs(spark, source_dir)
    return _publish(spark, "global_preloaded_inner", lookup.preloaded_lookup(views, table, "inner"), out_dir)


def global_preloaded_left(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every view with the preloaded click table's final value, ``null`` when the key has none."""
    views, table = _inputs(spark, source_dir)
    return _publish(spark, "global_preloaded_left", lookup.preloaded_lookup(views, table, "left"), out_dir)


def custom_key_mapper(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Replicated-table left lookup under a mapped key: the view key trimmed and lower-cased."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.replicated_lookup(
        views, table, "left", seq_blocks(views, table, rows_per_block=rows_per_block), key_mapper=normalizing_key
    )
    return rows.select(*lookup.LOOKUP_COLUMNS)


def lookup_value_age(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """For each enriched view, how much older (ms) the click value it saw was than the view."""
    views, table = _inputs(spark, source_dir)
    rows = lookup.as_of_lookup(views, table, "inner", seq_blocks(views, table, rows_per_block=rows_per_block))
    return rows.select("key", "view_seq", "click_seq", (F.col("ts_ms") - F.col("click_ts")).alias("age_ms"))


def global_lookup_live_unordered(spark: SparkSession, source_dir: str, rows_per_block: int | None = None) -> DataFrame:
    """Lookup of views in a changing click table when the topics share no arrival order.

    Without a common arrival order, event time orders the two topics: a view
    sees the click record with the latest event time at or before its own
    (on equal times the table record counts as earlier, then arrival
    position breaks ties). This is what each worker of a replicated table
    converges to regardless of how the topics interleave.
    """
    views, table = _inputs(spark, source_dir)
    rows = views.select(
        "key", "seq", "ts_ms", F.lit(1).alias("_kind"), F.col("value").alias("view_value"),
        F.lit(None).cast("struct<seq:bigint,value:string,ts_ms:bigint>").alias("rec"),
    ).unionByName(
        table.select(
            "key", "seq", "ts_ms", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("view_value"),
            F.struct("seq", "value", "ts_ms").alias("rec"),
        )
    )
    blocks = seq_blocks(views, table, rows_per_block=rows_per_block, col="ts_ms")
    scanned = prefix_scan(rows, ["key"], ["ts_ms", "_kind", "seq"], [Scan("cur", F.col("rec"), "last")], blocks, dedupe_on=["seq"])
    hits = scanned.where(F.col("_kind") == 1)
    live = F.col("cur.value").isNotNull()
    return hits.select(
        "key",
        F.col("seq").alias("view_seq"),
        F.when(live, F.col("cur.seq")).alias("click_seq"),
        format_pair(F.col("view_value"), F.col("cur.value")).alias("value"),
        "ts_ms",
    )
