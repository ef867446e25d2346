"""Operators on empty sides, zero-width windows and awkward keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from joinloom.operators import keyed, lookup, table_join, tables, window_join
from joinloom.operators.ordered import plan_blocks
from tests.helpers import records


def _empty(spark):
    return records(spark, [])


def test_window_join_with_an_empty_side(spark):
    views = records(spark, [(1, "k", "v", 0), (2, "k", "w", 5)])
    outer = window_join.window_join(views, _empty(spark), "outer", 10_000)
    assert sorted((r.view_seq, r.value) for r in outer.collect()) == [(1, "v, null"), (2, "w, null")]
    assert window_join.window_join(_empty(spark), views, "inner").count() == 0


def test_zero_width_window_pairs_only_equal_times(spark):
    views = records(spark, [(1, "k", "v", 100)])
    clicks = records(spark, [(2, "k", "c1", 100), (3, "k", "c2", 101)])
    rows = window_join.window_join(views, clicks, "inner", 0).collect()
    assert [(r.click_seq, r.value) for r in rows] == [(2, "v, c1")]


def test_keys_compare_exactly(spark):
    # Made-up keys: an empty key and variants that differ only by case or blanks.
    views = records(spark, [(1, "", "v0", 0), (2, "Guest", "v1", 0), (3, "guest ", "v2", 0), (4, "guest", "v3", 0)])
    clicks = records(spark, [(5, "", "c0", 1), (6, "guest", "c1", 1)])
    rows = window_join.window_join(views, clicks, "inner").collect()
    assert sorted((r.key, r.value) for r in rows) == [("", "v0, c0"), ("guest", "v3, c1")]


def test_table_join_with_empty_views_and_lookup_with_empty_table(spark):
    clicks = records(spark, [(1, "k", "c", 5), (2, "k", None, 6)])
    assert table_join.table_join(_empty(spark), clicks, "inner").count() == 0
    outer = table_join.table_join(_empty(spark), clicks, "outer")
    assert [(r.seq, r.value) for r in outer.orderBy("seq").collect()] == [(1, "null, c"), (2, None)]
    views = records(spark, [(3, "k", "v", 7)])
    left = lookup.as_of_lookup(views, _empty(spark), "left")
    assert [(r.value, r.click_seq) for r in left.collect()] == [("v, null", None)]


def test_empty_inputs_plan_one_block(spark):
    blocks = plan_blocks(_empty(spark), "seq", 10)
    assert blocks.count == 1
    assert tables.snapshot(_empty(spark)).count() == 0
    assert keyed.late_records(_empty(spark), 10_000, 0, blocks).count() == 0


def test_lateness_first_record_and_ahead_of_time(spark):
    rows = records(spark, [(1, "a", "x", 50_000), (2, "b", "y", 30_000), (3, "c", "z", 45_000), (4, "d", "w", 39_999)])
    flagged = keyed.late_records(rows, 10_000, 0).orderBy("seq").collect()
    assert [(r.seq, r.late, r.late_by_ms) for r in flagged] == [
        (1, False, None),
        (2, True, 10_000),
        (3, False, None),
        (4, True, 1),
    ]


def test_table_changes_ignores_deletes_of_absent_keys(spark):
    rows = records(spark, [(1, "k", None, 1), (2, "k", "a", 2), (3, "k", "a", 3), (4, "k", None, 4), (5, "k", None, 5)])
    changes = tables.table_changes(rows).orderBy("seq").collect()
    assert [(r.seq, r.op, r.old_value) for r in changes] == [(2, "insert", None), (3, "update", "a"), (4, "delete", "a")]


def test_snapshot_keeps_later_arrival_over_later_time(spark):
    rows = records(spark, [(1, "k", "new-time", 900), (2, "k", "old-time", 100)])
    snap = tables.snapshot(rows).collect()
    assert [(r.seq, r.value) for r in snap] == [(2, "old-time")]


def test_all_null_values_give_an_empty_table(spark):
    rows = records(spark, [(1, "k", None, 1), (2, "j", None, 2)])
    assert tables.snapshot(rows).count() == 0
    assert tables.table_versions(rows).where(F.col("next_seq").isNull()).count() == 2
