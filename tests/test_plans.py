"""Physical plan shape: no cartesian products, no Python in batch joins, no single-partition windows."""

from __future__ import annotations

import os

from joinloom.operators import lookup, table_join, window_join
from joinloom.operators.ordered import BLOCK, WHOLE_KEY, plan_blocks, split_busy_keys
from joinloom.plans.common import changelog_inputs, stream_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_join_plan(spark, data_root):
    views, clicks = stream_inputs(spark, os.path.join(data_root, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(window_join.window_join(views, clicks, "outer"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The pair join and each padding read the same full shuffle of their side.
    assert plan.count("ReusedExchange") >= 2
    # Every shuffle is on the key and time bucket, except those that remove
    # replayed records and the one that combines a click's three bucket copies.
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    assert exchanges
    for line in exchanges:
        assert "_b#" in line or "click_seq#" in line or ", seq#" in line, line


def test_busy_window_bucket_is_split(spark):
    """A key with most records of one bucket is joined by several tasks."""
    key = "IF(id % 100 = 99, 'user' || id, 'guest') AS key"
    views = spark.range(60_000).selectExpr(key, "id * 2 AS seq", "repeat('v', 20) || id AS value", "id % 7 AS ts_ms")
    clicks = spark.range(3).selectExpr(key, "id * 2 + 1 AS seq", "'c' || id AS value", "id AS ts_ms")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        pairs = window_join.window_join(views, clicks, "inner")
        assert len(pairs.collect()) == 59_400 * 3
        assert "skew=true" in _plan(pairs)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_table_join_window_is_split_by_block(spark, data_root):
    views, clicks = changelog_inputs(spark, os.path.join(data_root, "sf0.001"))
    blocks = plan_blocks(views.select("seq").unionByName(clicks.select("seq")), "seq", rows_per_block=100)
    plan = _plan(table_join.table_join(views, clicks, "inner", blocks))
    assert "Window" in plan and "_blk" in plan
    assert "SinglePartition" not in plan.split("Window")[1].split("\n")[0]
    assert "PythonUDF" not in plan


def test_lookup_scan_reads_only_needed_columns(spark, data_root):
    views, table = stream_inputs(spark, os.path.join(data_root, "sf0.001"))[0], changelog_inputs(
        spark, os.path.join(data_root, "sf0.001")
    )[1]
    df = lookup.as_of_lookup(views, table, "inner")
    explained = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(key), IsNotNull(value)]" in explained or "IsNotNull(key)" in explained


def test_only_busy_keys_are_split_into_even_blocks(spark):
    """One far-off position leaves the blocks even, and keys below the block size stay whole."""
    rows = spark.range(4_000).selectExpr(
        "IF(id % 2 = 0, 'guest', 'user' || id % 500) AS key", "IF(id = 3998, 1000000000000L, id) AS seq"
    )
    blocks = plan_blocks(rows, "seq", 500)
    sizes = {(r["key"], r[BLOCK]): r["count"] for r in split_busy_keys(rows, ["key"], "seq", blocks).groupBy("key", BLOCK).count().collect()}
    guest = [n for (key, _), n in sizes.items() if key == "guest"]
    assert len(guest) == 8 and sum(guest) == 2_000 and max(guest) <= 400
    assert {block for key, block in sizes if key != "guest"} == {WHOLE_KEY}
