"""Streaming joins whose topics land at a different pace: nothing may be lost, late or repeated because of it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from joinloom.plans import table_jobs
from joinloom.streaming import jobs as stream_jobs
from joinloom.streaming.arrival import InArrivalOrder, OutOfOrderError
from tests.helpers import spark_rows

RECORDS = "side string, key string, seq long, value string, ts_ms long"


def _land(spark, source: str, target: str, topic: str, low: float, high: float) -> None:
    """Add the records of ``topic`` between two shares of its arrival order as a file."""
    rows = spark.read.parquet(os.path.join(source, f"{topic}.parquet"))
    edges = rows.approxQuantile("seq", [float(low), float(high)], 0.0)
    chosen = rows.where((F.col("seq") > edges[0]) | F.lit(low == 0)).where(F.col("seq") <= edges[1])
    chosen.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{topic}.parquet"))


@pytest.mark.parametrize(
    "job,first,second",
    [
        ("window_join_outer_stream", "view_stream", "click_stream"),
        ("window_join_gated_stream", "view_stream", "click_stream"),
        ("table_join_outer_stream", "view_changelog", "click_changelog"),
        ("table_lookup_stream", "view_stream", "click_changelog"),
    ],
)
def test_topics_at_different_pace_give_the_same_result(spark, data_root, scratch, job, first, second):
    source, landing = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "topics")
    run = getattr(stream_jobs, job)
    for topic, steps in ((first, [0, 0.5, 0.9]), (second, [0, 0.2, 0.4])):
        for low, high in zip(steps, steps[1:], strict=False):
            _land(spark, source, landing, topic, low, high)
    out = os.path.join(scratch, "out")
    run(spark, landing, out_dir=out, max_files_per_trigger=1, inputs_complete=False)
    _land(spark, source, landing, first, 0.9, 1)
    _land(spark, source, landing, second, 0.4, 1)
    resumed = run(spark, landing, out_dir=out, max_files_per_trigger=1)
    whole = run(spark, source, out_dir=os.path.join(scratch, "whole"))
    assert spark_rows(resumed) == spark_rows(whole)
    if job == "table_join_outer_stream":
        assert spark_rows(resumed) == spark_rows(table_jobs.table_join_outer(spark, source).select(*resumed.columns))


def test_preloaded_lookup_takes_views_in_any_order(spark, data_root, scratch):
    source, landing = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "topics")
    spark.read.parquet(f"{source}/click_changelog.parquet").write.parquet(f"{landing}/click_changelog.parquet")
    out = os.path.join(scratch, "out")
    for low, high in ((0.5, 1), (0, 0.6)):
        _land(spark, source, landing, "view_stream", low, high)
        rows = stream_jobs.global_lookup_stream(spark, landing, out_dir=out)
    assert spark_rows(rows) == spark_rows(stream_jobs.global_lookup_stream(spark, source))


def test_copies_are_left_out_and_records_out_of_order_stop_the_run(spark, scratch):
    got = []
    ordered = InArrivalOrder(scratch, ("view", "click"), lambda df, _: got.append(sorted(r["seq"] for r in df.collect())))

    def batch(*records):
        return spark.createDataFrame([(side, "k", seq, "v", seq) for side, seq in records], RECORDS)

    ordered(batch(("view", 1), ("view", 5), ("view", 9)), 0)
    ordered(batch(("click", 2), ("click", 6)), 1)
    ordered(batch(("click", 2), ("click", 7)), 2)  # 2 landed again
    with pytest.raises(OutOfOrderError):
        ordered(batch(("click", 3)), 3)
    ordered.finish(spark)
    assert got == [[1, 2, 5, 6], [7], [9]]
