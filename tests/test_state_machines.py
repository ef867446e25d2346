"""User state machines and expiring tables: blocks, micro-batches, restarts and removed state."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinloom.operators.ordered import plan_blocks
from joinloom.operators.state_machine import StateMachine, emitted, reached, run_machine
from joinloom.plans import table_jobs
from joinloom.streaming.arrival import RECORDS
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.expiry import TABLE_EXPIRY_STREAM_SQL, ExpiringTableBatches, read_live_table, table_expiry_stream
from joinloom.streaming.machines import VIEW_STREAK_ALERTS_SQL, MachineBatches, view_streak_alerts, view_streaks
from tests.helpers import assert_same, spark_rows

OUTPUT = T.StructType([T.StructField("key", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("since", T.LongType())])


def lock():
    """A lock that opens after 'a', 'b' in a row, names the 'a' that began it, and stays open until 'x'."""

    def step(state, since, record):
        value = record["value"]
        if state == "open":
            return ("shut", None, None) if value == "x" else (state, since, None)
        if value == "a":
            return "half", record["seq"], None
        if state == "half" and value == "b":
            return "open", since, {"key": record["key"], "seq": record["seq"], "since": since}
        return "shut", None, None

    return step


# A nested function travels to the tasks by value, so they need not import this file.
lock_step = lock()


def sequential(rows, idle_ms):
    """The same machine, one record after the other."""
    states, own, seen, out = {}, {}, None, []
    for _, key, seq, value, ts in sorted(set(rows), key=lambda r: r[2]):
        if seen is not None and key in own and seen - own[key] > idle_ms:
            states.pop(key, None)
        state, since, row = lock_step(*states.get(key, ("shut", None)), {"key": key, "seq": seq, "value": value})
        states[key] = (state, since)
        own[key], seen = max(own.get(key, ts), ts), max(ts, seen or ts)
        if row:
            out.append((row["key"], row["seq"], row["since"]))
    return sorted(out)


def busy_log(seed: int, n: int = 600):
    """Records of one busy key and some rare ones, with copies and with times that jump back and forth."""
    rng = random.Random(seed)
    rows = [("view", rng.choice(["hot", "hot", "hot", "b", "c", ""]), i, rng.choice("aabbxz"), i * 10 + rng.randint(-300, 300)) for i in range(n)]
    return rows + rng.sample(rows, 30)


@pytest.mark.parametrize("idle_ms", [150, 10**9])
def test_blocks_of_a_busy_key_equal_a_sequential_run(spark, idle_ms):
    rows = busy_log(idle_ms)
    records = spark.createDataFrame(rows, RECORDS)
    machine = StateMachine(lock_step, OUTPUT, "shut", ("shut", "half", "open"), idle_ms)
    expected = sequential(rows, idle_ms)
    blocks = plan_blocks(records, "seq", 40)
    assert blocks.count > 10 and len(expected) > 5
    assert sorted(tuple(r) for r in emitted(run_machine(records, machine, blocks), machine).collect()) == expected
    unbounded = StateMachine(lock_step, OUTPUT, "shut", None, idle_ms)
    assert sorted(tuple(r) for r in emitted(run_machine(records, unbounded, blocks), unbounded).collect()) == expected


def test_a_run_goes_on_from_reached_states(spark):
    rows = busy_log(3, 200)[:200]
    machine = StateMachine(lock_step, OUTPUT, "shut", ("shut", "half", "open"), 200)
    first, second = (spark.createDataFrame(part, RECORDS) for part in (rows[:90], rows[90:]))
    begun = run_machine(first, machine)
    states = reached(begun)
    assert states.count() == len({r[1] for r in rows[:90]})
    rest = run_machine(second, machine, plan_blocks(second, "seq", 20), states, max(r[4] for r in rows[:90]))
    found = [tuple(r) for part in (begun, rest) for r in emitted(part, machine).collect()]
    assert sorted(found) == sequential(rows, 200)


def test_no_records_give_no_rows(spark):
    machine = view_streaks()
    assert emitted(run_machine(spark.createDataFrame([], RECORDS), machine), machine).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streak_alerts_equal_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    assert_same(view_streak_alerts(spark, source), VIEW_STREAK_ALERTS_SQL, source)


def test_states_of_idle_keys_are_removed_and_restarts_change_nothing(spark, scratch):
    views = [("view", f"once{i}" if i % 6 == 5 else "k", i, "v", i * 1000) for i in range(72)]
    for batch in range(12):
        step = MachineBatches(scratch, view_streaks(idle_ms=9000))  # a new process each time
        step(spark.createDataFrame(views[6 * batch : 6 * batch + 6], RECORDS), batch)
    step(spark.createDataFrame(views[66:], RECORDS), 11)  # replayed after its commit
    alerts = [tuple(r) for r in spark.read.parquet(f"{scratch}/result").select("key", "first_seq", "view_seq").collect()]
    assert alerts == [("k", 0, 4)]
    layout = BatchFolders(scratch).facts(spark, 11)["states"]
    hot = step.states.parts(spark, layout, [b for b in layout if b != "buckets" and len(layout[b]) > 1])
    assert hot.where(F.col("key") == "k").count() <= 8
    for batch in range(12, 22):  # the same bucket again and again: merging drops the idle key in it
        step(spark.createDataFrame([("view", "k", 100 + batch, "v", batch * 100_000)], RECORDS), batch)
    layout = BatchFolders(scratch).facts(spark, 21)["states"]
    bucket = spark.createDataFrame([("k",)], "key string").select(step.states.bucket(layout)).first()[0]
    assert {r["key"] for r in step.states.parts(spark, layout, [bucket]).collect()} == {"k"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expired_entries_equal_sql_and_the_table_holds_the_rest(spark, data_root, scratch, folder):
    source = os.path.join(data_root, folder)
    expired = table_expiry_stream(spark, source, out_dir=scratch)
    assert assert_same(expired, TABLE_EXPIRY_STREAM_SQL, source) > 0
    rest = table_jobs.table_snapshot(spark, source).join(expired.select("seq"), "seq", "left_anti").select("key", "seq", "value", "ts_ms")
    assert spark_rows(read_live_table(spark, scratch)) == spark_rows(rest)
    tombstones = spark.read.parquet(f"{scratch}/tombstones")
    assert tombstones.count() == expired.count() and tombstones.where("value IS NOT NULL").count() == 0


def test_expiry_does_not_depend_on_micro_batches(spark, scratch):
    rng = random.Random(5)
    rows = [("click", f"k{rng.randint(0, 12)}", i, rng.choice(["v", "w", None]), i * 10 + rng.randint(-150, 40)) for i in range(120)]
    results = []
    for size in (120, 9):
        root = f"{scratch}/{size}"
        for batch, start in enumerate(range(0, 120, size)):
            ExpiringTableBatches(root, 100)(spark.createDataFrame(rows[start : start + size], RECORDS), batch)
        expired = spark.read.parquet(f"{root}/result").select("key", "seq", "value", "ts_ms")
        results.append((spark_rows(expired), spark_rows(read_live_table(spark, root, 100))))
    assert results[0] == results[1] and len(results[0][0]) > 20 and results[0][1]


@pytest.mark.parametrize("rows_per_block", [100, 3])
def test_columns_that_no_step_reads_are_not_moved(spark, rows_per_block):
    records = spark.range(10).selectExpr(
        "'view' AS side", "'k' || id % 2 AS key", "id AS seq", "id AS ts_ms", "CAST(raise_error('read') AS string) AS value"
    )
    machine = view_streaks()
    alerts = emitted(run_machine(records, machine, plan_blocks(records, "seq", rows_per_block)), machine)
    assert sorted(tuple(r) for r in alerts.collect()) == [("k0", 0, 8, 8), ("k1", 1, 9, 9)]
