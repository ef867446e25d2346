"""Keys that hold most of the data: versions filed by position, and gate blocks that follow the joined rows."""

from __future__ import annotations

import random

from joinloom.operators import lookup, window_join
from joinloom.operators.ordered import BLOCK, plan_blocks
from tests.helpers import records, spark_rows


def test_a_table_key_with_many_versions_is_looked_up_by_position_range(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b"]), rng.choice(["v", "w", None]), i) for i in range(900)]
    table = records(spark, [r for r in rows if r[0] % 3])
    views = records(spark, [(s, k, "view", t) for s, k, _, t in rows if s % 3 == 0] + [(5000, "hot", "last", 1), (5001, "new", "none", 1)])
    expected = spark_rows(lookup.as_of_lookup(views, table, "left"))
    assert spark_rows(lookup.replicated_lookup(views, table, "left", versions_per_probe=20)) == expected
    assert spark_rows(lookup.replicated_lookup(views, table, "left")) == expected

    versions = lookup.table_versions(table)
    probes = lookup._prepare_stream(views, lookup.identity_key)
    _, filed = lookup._by_position_range(probes, versions, 20)
    met = filed.groupBy("key", BLOCK).count().where("key = 'hot'").agg({"count": "max"}).first()[0]
    assert met <= 50 and filed.count() < 2 * versions.count()


def test_gate_blocks_stay_even_when_a_burst_makes_most_pairs(spark):
    # 60 records within one window make 900 pairs. 300 quiet clicks and the burst's first have no view before them.
    quiet = [(i, "hot", "q", i * 60_000) for i in range(600)]
    burst = [(600 + i, "hot", "b", 60_000_000 + i) for i in range(60)]
    rows = quiet + burst
    views, clicks = records(spark, [r for r in rows if r[0] % 2]), records(spark, [r for r in rows if r[0] % 2 == 0])
    joined = window_join.gate_input(views, clicks)
    blocks = plan_blocks(joined, "pos1", 100)
    largest = blocks.number(joined, "pos1").groupBy(BLOCK).count().agg({"count": "max"}).first()[0]
    assert joined.count() == 1201 and largest <= 200
    split = window_join.gated_join(views, clicks, rows_per_block=100)
    whole = window_join.gated_join(views, clicks)
    assert spark_rows(split.select(*whole.columns)) == spark_rows(whole)
