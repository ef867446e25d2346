"""Every job with reference SQL equals that SQL run in DuckDB over the same tables.

Runs on the small scale folder and on the folder with dirty rows (NULL keys
and values, replayed copies, repeated keys). Jobs built on ordered scans also
run with tiny blocks, so the carry between blocks is exercised.
"""

from __future__ import annotations

import os

import pytest

from joinloom.plans import activity_jobs, ingest_jobs, late_jobs, lookup_jobs, quality_jobs, table_jobs, window_jobs
from joinloom.streaming import jobs as stream_jobs
from tests.helpers import assert_same

JOBS = [
    (window_jobs, "window_join_inner"),
    (window_jobs, "window_join_left"),
    (window_jobs, "window_join_outer"),
    (window_jobs, "window_join_gated"),
    (window_jobs, "gate_drop_report"),
    (window_jobs, "custom_joiner"),
    (window_jobs, "padded_row_filter"),
    (window_jobs, "join_audit"),
    (window_jobs, "unmatched_views"),
    (window_jobs, "orphan_clicks"),
    (window_jobs, "click_attribution"),
    (window_jobs, "join_match_rate_hourly"),
    (window_jobs, "window_pair_count_estimate"),
    (lookup_jobs, "table_lookup_inner"),
    (lookup_jobs, "table_lookup_left"),
    (lookup_jobs, "global_lookup_inner"),
    (lookup_jobs, "global_lookup_left"),
    (lookup_jobs, "global_preloaded_inner"),
    (lookup_jobs, "global_preloaded_left"),
    (lookup_jobs, "custom_key_mapper"),
    (lookup_jobs, "lookup_value_age"),
    (table_jobs, "table_join_inner"),
    (table_jobs, "table_join_left"),
    (table_jobs, "table_join_outer"),
    (table_jobs, "table_join_retractions"),
    (table_jobs, "table_join_final_state"),
    (table_jobs, "join_value_format"),
    (table_jobs, "table_snapshot"),
    (table_jobs, "table_versions"),
    (table_jobs, "table_snapshot_as_of"),
    (table_jobs, "table_changes"),
    (table_jobs, "changelog_compaction"),
    (table_jobs, "table_upsert_merge"),
    (table_jobs, "table_version_history"),
    (table_jobs, "keyed_transform"),
    (table_jobs, "tombstone_without_insert"),
    (table_jobs, "changelog_out_of_order_report"),
    (quality_jobs, "late_record_filter"),
    (quality_jobs, "lateness_profile"),
    (quality_jobs, "keyed_gate"),
    (quality_jobs, "replay_duplicates_report"),
    (quality_jobs, "key_variant_audit"),
    (quality_jobs, "hot_key_report"),
    (window_jobs, "key_variant_join"),
    (late_jobs, "window_join_grace"),
    (late_jobs, "late_pair_backfill"),
    (activity_jobs, "key_overview"),
    (activity_jobs, "pair_enrichment"),
    (activity_jobs, "visit_sessions"),
    (ingest_jobs, "stream_ingest"),
    (ingest_jobs, "changelog_ingest"),
    (ingest_jobs, "record_encode"),
    (ingest_jobs, "wire_header_extract"),
]

STREAM_JOBS = [
    "window_join_inner_stream",
    "window_join_left_stream",
    "window_join_outer_stream",
    "window_join_gated_stream",
    "table_lookup_stream",
    "global_lookup_stream",
    "table_join_outer_stream",
    "table_join_service",
    "table_materialize_stream",
    "result_topic_write",
    "window_join_custom_stream",
    "click_attribution_stream",
    "table_join_custom_stream",
    "global_lookup_live_stream",
    "view_enrichment_service",
]

BLOCKED = [
    (window_jobs, "window_join_gated"),
    (lookup_jobs, "table_lookup_left"),
    (lookup_jobs, "custom_key_mapper"),
    (table_jobs, "table_join_outer"),
    (table_jobs, "table_versions"),
    (table_jobs, "table_snapshot_as_of"),
    (table_jobs, "table_changes"),
    (table_jobs, "table_version_history"),
    (table_jobs, "keyed_transform"),
    (table_jobs, "tombstone_without_insert"),
    (quality_jobs, "late_record_filter"),
    (quality_jobs, "keyed_gate"),
    (late_jobs, "late_pair_backfill"),
    (activity_jobs, "pair_enrichment"),
    (activity_jobs, "visit_sessions"),
]

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_sql(spark, data_root, folder, module, name):
    source = os.path.join(data_root, folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(getattr(module, name)(spark, source), sql, source)


@pytest.mark.parametrize("module,name", BLOCKED, ids=[n for _, n in BLOCKED])
def test_job_matches_sql_with_tiny_blocks(spark, data_root, module, name):
    source = os.path.join(data_root, "odd")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(getattr(module, name)(spark, source, rows_per_block=500), sql, source)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_job_matches_sql(spark, data_root, name):
    source = os.path.join(data_root, "odd")
    sql = getattr(stream_jobs, f"{name.upper()}_SQL")
    assert_same(getattr(stream_jobs, name)(spark, source), sql, source)


def test_backfill_completes_the_result_once(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    late_jobs.late_pair_backfill(spark, source, f"{scratch}/first")
    result = f"{scratch}/first/result"
    assert_same(spark.read.parquet(result), window_jobs.WINDOW_JOIN_INNER_SQL, source)
    late_jobs.late_pair_backfill(spark, source, f"{scratch}/second", result)
    assert_same(spark.read.parquet(result), window_jobs.WINDOW_JOIN_INNER_SQL, source)


def test_global_lookup_falls_back_without_broadcast(spark, data_root):
    source = os.path.join(data_root, "odd")
    result = lookup_jobs.global_lookup_left(spark, source, max_broadcast_bytes=0)
    assert_same(result, lookup_jobs.GLOBAL_LOOKUP_LEFT_SQL, source)


def test_session_setting_for_rows_per_block(spark, data_root):
    source = os.path.join(data_root, "odd")
    spark.conf.set("joinloom.rowsPerBlock", "400")
    try:
        result = table_jobs.table_join_outer(spark, source)
        assert_same(result, table_jobs.TABLE_JOIN_OUTER_SQL, source)
    finally:
        spark.conf.unset("joinloom.rowsPerBlock")
