"""How often a micro-batch of a window join shuffles its records."""

from __future__ import annotations

import pytest

from joinloom.functions.values import arrow_joiner
from joinloom.streaming.arrival import RECORDS
from joinloom.streaming.changelog import CurrentTableBatches, lookup_compute
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.window import WindowJoinBatches


@pytest.fixture
def result_plan(spark, scratch, monkeypatch):
    """The plan by which a first micro-batch makes its result, without broadcasts."""
    plans, write = {}, BatchFolders.write

    def noting(self, df, name, batch_id):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        write(self, df, name, batch_id)

    def run(how: str, **options) -> str:
        rows = [("view" if i % 2 else "click", "k", i, f"v{i}", i * 4_000) for i in range(20)]
        WindowJoinBatches(scratch, how, 10_000, **options)(spark.createDataFrame(rows, RECORDS), 0)
        return plans["result"]

    monkeypatch.setattr(BatchFolders, "write", noting)
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield run
    for name, value in before.items():
        spark.conf.set(name, value)


def shuffles(plan: str) -> int:
    return sum("Exchange hashpartitioning(" in line for line in plan.split("\n"))


def test_gate_does_not_join_its_pairs_again(result_plan):
    plan = result_plan("gated")
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_outer_join(result_plan):
    assert shuffles(result_plan("outer")) <= 9


def test_outer_join_with_the_callers_joiner(result_plan):
    assert shuffles(result_plan("outer", joiner=arrow_joiner)) <= 9


def test_left_join(result_plan):
    assert shuffles(result_plan("left")) <= 6


def test_lookup_searches_the_stored_table_only_once_it_has_rows(spark, scratch, monkeypatch):
    plans, write = [], BatchFolders.write
    monkeypatch.setattr(BatchFolders, "write", lambda self, df, *at: plans.append(df._jdf.queryExecution().toString()) or write(self, df, *at))
    step = CurrentTableBatches(scratch, lookup_compute("inner"), ("click",))
    step(spark.createDataFrame([("click", "k", 1, "c", 1), ("view", "k", 2, "v", 2)], RECORDS), 0)
    step(spark.createDataFrame([("view", "k", 3, "w", 3)], RECORDS), 1)
    assert ["LeftSemi" in plan for plan in plans] == [False, True]
    found = step.folders.read(spark, "result", "view_seq long, value string").collect()
    assert sorted(tuple(r) for r in found) == [(2, "v, c"), (3, "w, c")]


@pytest.mark.parametrize(("how", "options", "made"), [("outer", {}, 5), ("outer", {"joiner": arrow_joiner}, 5), ("left", {}, 3)])
def test_joins_of_a_first_micro_batch_share_their_shuffles(result_plan, how, options, made):
    plan = result_plan(how, rows_per_block=5, **options).split("\n")
    dealt = [line for line in plan if "Exchange hashpartitioning(key#" in line and ", _b#" in line]
    assert sum("ReusedExchange" not in line for line in dealt) == made
