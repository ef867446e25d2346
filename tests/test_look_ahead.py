"""Jobs that look ahead to a key's next record must not read the rest of the key again for every record."""

from __future__ import annotations

import pytest

from joinloom.operators import lookup
from joinloom.plans import lookup_jobs, table_jobs
from joinloom.streaming import jobs as stream_jobs
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.expiry import table_expiry_stream


@pytest.fixture
def topics(spark, scratch) -> str:
    rows = spark.range(12).selectExpr("id AS seq", "'k' || id % 2 AS key", "'v' || id AS value", "timestamp_millis(id) AS ts")
    for i, table in enumerate(("view_stream", "click_changelog")):
        rows.where(f"seq % 3 {'=' if i == 0 else '<>'} 0").write.parquet(f"{scratch}/{table}.parquet")
    return scratch


@pytest.fixture
def written(monkeypatch) -> list:
    """What the lookups and micro-batches write while the test runs."""
    frames, once, in_batch = [], lookup.written_once, BatchFolders.write
    monkeypatch.setattr(lookup, "written_once", lambda df, name: frames.append(df) or once(df, name))
    monkeypatch.setattr(BatchFolders, "write", lambda self, df, *at: frames.append(df) or in_batch(self, df, *at))
    return frames


def assert_linear(frames: list) -> None:
    """Frames of rows that end with the partition are read anew for each row."""
    plans = [df._jdf.queryExecution().optimizedPlan().toString().lower() for df in frames]
    assert any("windowframe" in plan for plan in plans)
    assert not any("unboundedfollowing" in plan for plan in plans)


def test_table_expiry(spark, topics, written):
    table_expiry_stream(spark, topics)
    assert_linear(written)


def test_table_versions(spark, topics):
    assert_linear([table_jobs.table_versions(spark, topics)])


def test_live_replicated_lookup(spark, topics, written):
    assert stream_jobs.global_lookup_live_stream(spark, topics).count() == 3
    assert_linear(written)


def test_next_position_of_busy_keys_in_several_blocks(spark, topics):
    versions = table_jobs.table_versions(spark, topics, rows_per_block=2)
    assert_linear([versions])
    assert {r.seq: r.next_seq for r in versions.collect()} == {1: 5, 5: 7, 7: 11, 11: None, 2: 4, 4: 8, 8: 10, 10: None}


def test_replicated_inner_lookup(spark, topics, written):
    assert lookup_jobs.global_lookup_inner(spark, topics).count() == 3
    assert_linear(written)


def test_replicated_left_lookup(spark, topics, written):
    assert lookup_jobs.global_lookup_left(spark, topics).count() == 4
    assert_linear(written)


def test_replicated_lookup_under_a_mapped_key(spark, topics, written):
    assert lookup_jobs.custom_key_mapper(spark, topics).count() == 4
    assert_linear(written)
