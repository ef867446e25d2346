"""The operators on the seven-key scenario set, checked row by row in emission order.

Keys: A view then click; B click outside the window; C click then view;
D view only; E click only; F two views and one click; G one view and two
clicks. Window 10 s.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from joinloom.operators import lookup, table_join, window_join
from joinloom.operators.ordered import SINGLE_BLOCK, plan_blocks
from tests.helpers import records, split_sides

W = 10_000

INTERLEAVED = [
    (1, "L", "A", "VIEW:A1", 0),
    (2, "L", "B", "VIEW:B1", 1000),
    (3, "R", "A", "CLICK:A1", 1000),
    (4, "R", "C", "CLICK:C1", 2000),
    (5, "L", "C", "VIEW:C1", 3000),
    (6, "L", "D", "VIEW:D1", 4000),
    (7, "R", "E", "CLICK:E1", 5000),
    (8, "L", "F", "VIEW:F1", 6000),
    (9, "L", "F", "VIEW:F2", 6000),
    (10, "R", "F", "CLICK:F1", 7000),
    (11, "L", "G", "VIEW:G1", 8000),
    (12, "R", "G", "CLICK:G1", 9000),
    (13, "R", "G", "CLICK:G2", 9000),
    (14, "R", "B", "CLICK:B1", 12000),
]
# Clicks first (seq 1-7), then views (seq 8-14), each side in the order above.
_clicks = [r for r in INTERLEAVED if r[1] == "R"]
_views = [r for r in INTERLEAVED if r[1] == "L"]
PRELOADED = [(i + 1, *r[1:]) for i, r in enumerate(_clicks + _views)]
WITH_DELETES = INTERLEAVED + [(15, "L", "A", None, 13000), (16, "L", "B", None, 14000)]

# Tiny blocks so that the cross-block carry is exercised as well.
BLOCK_CHOICES = [None, 2]


def _blocks(spark, log, rows_per_block):
    if rows_per_block is None:
        return None
    df = spark.createDataFrame([(r[0],) for r in log], "seq long")
    return plan_blocks(df, "seq", rows_per_block)


def _window_rows(df):
    ordered = df.withColumn("_t", F.greatest("view_seq", "click_seq")).withColumn("_s", F.least("view_seq", "click_seq"))
    return [(r.key, r.value, r.ts_ms) for r in ordered.orderBy("_t", "_s").collect()]


def _by(df, col):
    return [(r.key, r.value, r.ts_ms) for r in df.orderBy(col).collect()]


def _streams(spark, log):
    v, c = split_sides(spark, log)
    return v.where("value IS NOT NULL"), c.where("value IS NOT NULL")


def test_window_join_inner(spark):
    v, c = _streams(spark, INTERLEAVED)
    assert _window_rows(window_join.window_join(v, c, "inner", W)) == [
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("F", "VIEW:F1, CLICK:F1", 7000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
    ]


def test_window_join_left(spark):
    v, c = _streams(spark, INTERLEAVED)
    assert _window_rows(window_join.window_join(v, c, "left", W)) == [
        ("A", "VIEW:A1, null", 0),
        ("B", "VIEW:B1, null", 1000),
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("D", "VIEW:D1, null", 4000),
        ("F", "VIEW:F1, null", 6000),
        ("F", "VIEW:F2, null", 6000),
        ("F", "VIEW:F1, CLICK:F1", 7000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, null", 8000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
    ]


def test_window_join_outer(spark):
    v, c = _streams(spark, INTERLEAVED)
    assert _window_rows(window_join.window_join(v, c, "outer", W)) == [
        ("A", "VIEW:A1, null", 0),
        ("B", "VIEW:B1, null", 1000),
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "null, CLICK:C1", 2000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("D", "VIEW:D1, null", 4000),
        ("E", "null, CLICK:E1", 5000),
        ("F", "VIEW:F1, null", 6000),
        ("F", "VIEW:F2, null", 6000),
        ("F", "VIEW:F1, CLICK:F1", 7000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, null", 8000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
        ("B", "null, CLICK:B1", 12000),
    ]


@pytest.mark.parametrize("rows_per_block", BLOCK_CHOICES)
def test_window_join_gated(spark, rows_per_block):
    v, c = _streams(spark, INTERLEAVED)
    blocks = _blocks(spark, INTERLEAVED, rows_per_block) or SINGLE_BLOCK
    g = window_join.gated_join(v, c, W, blocks=blocks)
    kept = g.where(~F.col("armed") & ~F.col("prev_armed"))
    assert [(r.key, r.value, r.ts_ms) for r in kept.orderBy("pos1", "pos2").collect()] == [
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("F", "VIEW:F1, CLICK:F1", 7000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
    ]


LOOKUP_LEFT = [
    ("A", "VIEW:A1, null", 0),
    ("B", "VIEW:B1, null", 1000),
    ("C", "VIEW:C1, CLICK:C1", 3000),
    ("D", "VIEW:D1, null", 4000),
    ("F", "VIEW:F1, null", 6000),
    ("F", "VIEW:F2, null", 6000),
    ("G", "VIEW:G1, null", 8000),
]


@pytest.mark.parametrize("rows_per_block", BLOCK_CHOICES)
def test_table_lookups(spark, rows_per_block):
    views, table = split_sides(spark, INTERLEAVED)
    blocks = _blocks(spark, INTERLEAVED, rows_per_block)
    inner = lookup.as_of_lookup(views, table, "inner", blocks)
    left = lookup.as_of_lookup(views, table, "left", blocks)
    assert _by(inner, "view_seq") == [("C", "VIEW:C1, CLICK:C1", 3000)]
    assert _by(left, "view_seq") == LOOKUP_LEFT


@pytest.mark.parametrize("max_bytes", [1 << 30, 0])
def test_global_lookups(spark, max_bytes):
    views, table = split_sides(spark, INTERLEAVED)
    inner = lookup.replicated_lookup(views, table, "inner", max_broadcast_bytes=max_bytes)
    left = lookup.replicated_lookup(views, table, "left", max_broadcast_bytes=max_bytes)
    assert _by(inner, "view_seq") == [("C", "VIEW:C1, CLICK:C1", 3000)]
    assert _by(left, "view_seq") == LOOKUP_LEFT


def test_global_preloaded(spark):
    views, table = split_sides(spark, PRELOADED)
    inner = lookup.preloaded_lookup(views, table, "inner")
    left = lookup.preloaded_lookup(views, table, "left")
    expected = [
        ("A", "VIEW:A1, CLICK:A1", 0),
        ("B", "VIEW:B1, CLICK:B1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("F", "VIEW:F1, CLICK:F1", 6000),
        ("F", "VIEW:F2, CLICK:F1", 6000),
        ("G", "VIEW:G1, CLICK:G2", 8000),
    ]
    assert _by(inner, "view_seq") == expected
    assert _by(left, "view_seq") == expected[:3] + [("D", "VIEW:D1, null", 4000)] + expected[3:]
    # The same records interleaved see the table as it stood on arrival instead.
    views, table = split_sides(spark, INTERLEAVED)
    assert _by(lookup.as_of_lookup(views, table, "inner"), "view_seq") == [("C", "VIEW:C1, CLICK:C1", 3000)]


@pytest.mark.parametrize("rows_per_block", BLOCK_CHOICES)
def test_table_joins(spark, rows_per_block):
    views, clicks = split_sides(spark, INTERLEAVED)
    blocks = _blocks(spark, INTERLEAVED, rows_per_block)
    inner = table_join.table_join(views, clicks, "inner", blocks)
    assert _by(inner, "seq") == [
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
        ("B", "VIEW:B1, CLICK:B1", 12000),
    ]
    left = table_join.table_join(views, clicks, "left", blocks)
    assert _by(left, "seq") == [
        ("A", "VIEW:A1, null", 0),
        ("B", "VIEW:B1, null", 1000),
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("D", "VIEW:D1, null", 4000),
        ("F", "VIEW:F1, null", 6000),
        ("F", "VIEW:F2, null", 6000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, null", 8000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
        ("B", "VIEW:B1, CLICK:B1", 12000),
    ]
    outer = table_join.table_join(views, clicks, "outer", blocks)
    assert _by(outer, "seq") == [
        ("A", "VIEW:A1, null", 0),
        ("B", "VIEW:B1, null", 1000),
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "null, CLICK:C1", 2000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("D", "VIEW:D1, null", 4000),
        ("E", "null, CLICK:E1", 5000),
        ("F", "VIEW:F1, null", 6000),
        ("F", "VIEW:F2, null", 6000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, null", 8000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
        ("B", "VIEW:B1, CLICK:B1", 12000),
    ]


def test_table_join_deletes(spark):
    views, clicks = split_sides(spark, WITH_DELETES)
    inner = table_join.table_join(views, clicks, "inner")
    assert _by(inner, "seq") == [
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
        ("B", "VIEW:B1, CLICK:B1", 12000),
        ("A", None, 13000),
        ("B", None, 14000),
    ]


# Edge cases: one key each, window 10 s, (seq, side, key, value, ts_ms) in arrival order.


def _one_key(items):
    return [(i + 1, side, "k", value, ts) for i, (side, value, ts) in enumerate(items)]


def test_inclusive_window_bound(spark):
    v, c = _streams(spark, _one_key([("L", "v", 0), ("R", "c1", 10000), ("R", "c2", 10001)]))
    assert _window_rows(window_join.window_join(v, c, "inner", W)) == [("k", "v, c1", 10000)]


def test_gate_drops_only_first_match(spark):
    v, c = _streams(spark, _one_key([("R", "c", 0), ("L", "v1", 1000), ("L", "v2", 2000)]))
    g = window_join.gated_join(v, c, W, blocks=SINGLE_BLOCK)
    assert [(r.value, r.ts_ms) for r in g.where("NOT armed AND NOT prev_armed").collect()] == [("v2, c", 2000)]


def test_gate_never_expires(spark):
    v, c = _streams(spark, _one_key([("R", "c1", 0), ("L", "v", 100000), ("R", "c2", 101000)]))
    g = window_join.gated_join(v, c, W, blocks=SINGLE_BLOCK)
    assert g.where("NOT armed AND NOT prev_armed").count() == 0


def test_gate_payload_containing_null(spark):
    v, c = _streams(spark, _one_key([("L", "v", 0), ("R", "annulled", 1), ("R", "c2", 2), ("R", "c3", 3)]))
    g = window_join.gated_join(v, c, W, blocks=SINGLE_BLOCK)
    assert [(r.value, r.ts_ms) for r in g.where("NOT armed AND NOT prev_armed").collect()] == [("v, c3", 3)]


def test_lookup_after_delete(spark):
    views, table = split_sides(spark, _one_key([("R", "c", 1), ("L", "v1", 2), ("R", None, 3), ("L", "v2", 4)]))
    assert _by(lookup.as_of_lookup(views, table, "left"), "view_seq") == [("k", "v1, c", 2), ("k", "v2, null", 4)]


def test_deletes_in_table_joins(spark):
    log = _one_key([("L", "v", 1), ("R", "c", 2), ("R", None, 3), ("L", None, 4), ("L", None, 5)])
    views, clicks = split_sides(spark, log)
    assert _by(table_join.table_join(views, clicks, "inner"), "seq") == [("k", "v, c", 2), ("k", None, 3)]
    assert _by(table_join.table_join(views, clicks, "left"), "seq") == [
        ("k", "v, null", 1),
        ("k", "v, c", 2),
        ("k", "v, null", 3),
        ("k", None, 4),
    ]
    log = _one_key([("L", "v", 1), ("R", "c", 2), ("L", None, 3), ("R", None, 4)])
    views, clicks = split_sides(spark, log)
    assert _by(table_join.table_join(views, clicks, "outer"), "seq") == [
        ("k", "v, null", 1),
        ("k", "v, c", 2),
        ("k", "null, c", 3),
        ("k", None, 4),
    ]


def test_out_of_order_update_and_repeats(spark):
    views, clicks = split_sides(spark, _one_key([("L", "v", 5), ("R", "c1", 9), ("R", "c2", 2)]))
    assert _by(table_join.table_join(views, clicks, "inner"), "seq") == [("k", "v, c1", 9), ("k", "v, c2", 5)]
    views, clicks = split_sides(spark, _one_key([("L", "v", 1), ("R", "c", 2), ("R", "c", 3)]))
    assert _by(table_join.table_join(views, clicks, "inner"), "seq") == [("k", "v, c", 2), ("k", "v, c", 3)]


def test_replayed_copies_count_once(spark):
    log = INTERLEAVED + [INTERLEAVED[2], INTERLEAVED[9], INTERLEAVED[7]]
    v, c = _streams(spark, log)
    assert len(_window_rows(window_join.window_join(v, c, "outer", W))) == 15
    views, table = split_sides(spark, log)
    assert _by(lookup.as_of_lookup(views, table, "left"), "view_seq") == LOOKUP_LEFT


def test_records_helper_roundtrip(spark):
    df = records(spark, [(1, "k", None, 5)])
    assert df.collect()[0].value is None
