"""Blocks of ordered scans must leave a task room for other work, also without any setting."""

from __future__ import annotations

import pytest

from joinloom.operators import quality
from joinloom.plans import activity_jobs


@pytest.fixture
def planned(monkeypatch) -> list:
    """The blocks that jobs plan while the test runs."""
    found = []
    for module in (activity_jobs, quality):
        plan = module.plan_blocks
        monkeypatch.setattr(module, "plan_blocks", lambda *args, plan=plan: found.append(plan(*args)) or found[-1])
    return found


def test_visits_of_a_busy_key(spark, scratch, planned):
    rows = spark.range(600_000).selectExpr("id AS seq", "'k' AS key", "'v' AS value", "timestamp_millis(id * 1000 + id div 300000 * 2000000) AS ts")
    for side, table in enumerate(("view_stream", "click_stream")):
        rows.where(f"seq % 2 = {side}").write.parquet(f"{scratch}/{table}.parquet")
    visits = activity_jobs.visit_sessions(spark, scratch).orderBy("start_ms").collect()
    assert [tuple(v) for v in visits] == [
        ("k", 0, 299_999_000, 150_000, 150_000),
        ("k", 302_000_000, 601_999_000, 150_000, 150_000),
    ]
    assert [blocks.count for blocks in planned] == [2]


def test_pair_counts_of_a_busy_key(spark, planned):
    views = spark.range(200_000).selectExpr("'k' AS key", "id AS seq", "id * 30000 AS ts_ms")
    clicks = spark.range(200_000).selectExpr("'k' AS key", "200000 + id AS seq", "id * 30000 + 10000 AS ts_ms")
    assert [tuple(r) for r in quality.window_pair_counts(views, clicks, 10_000).collect()] == [("k", 200_000.0)]
    assert [blocks.count for blocks in planned] == [2]
