"""Table state of streaming jobs, quiet topics, backfilled results and raw topics."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from joinloom.plans import late_jobs, window_jobs
from joinloom.streaming import jobs as stream_jobs
from joinloom.streaming.arrival import RECORDS
from joinloom.streaming.changelog import CurrentTableBatches, read_table
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.raw import raw_topic_join
from tests.helpers import assert_same, duck_rows, spark_rows


def changes(spark, first: int, keys: list[str], value: str | None = "v"):
    return spark.createDataFrame([("table", k, first + i, value and f"{value}{first}", first) for i, k in enumerate(keys)], RECORDS)


def test_a_small_batch_leaves_other_buckets_alone(spark, scratch):
    keys = [f"k{i}" for i in range(200)]
    step = CurrentTableBatches(scratch, None, ("table",))
    step(changes(spark, 0, keys), 0)
    for batch in range(1, 14):
        step(changes(spark, 1000 * batch, ["k7"], None if batch == 12 else "v"), batch)
        if batch == 6:  # a restarted process goes on from the stored table
            step = CurrentTableBatches(scratch, None, ("table",))
    layout = BatchFolders(scratch).facts(spark, 13)["table"]
    grown = [parts for bucket, parts in layout.items() if bucket != "buckets" and parts != [0]]
    assert len(grown) == 1 and 13 in grown[0] and len(grown[0]) <= 8  # one bucket changed, and its parts were merged
    table = {r["key"]: r["seq"] for r in read_table(spark, scratch).collect()}
    assert table == {k: i for i, k in enumerate(keys)} | {"k7": 13_000}
    assert "k7" not in {r["key"] for r in read_table(spark, scratch, batch_id=12).collect()}
    folders = [f"{scratch}/table/batch={b}" for b in range(14)]
    assert [bool(os.path.isdir(f) and any("bucket=" in x for x in os.listdir(f))) for f in folders][7:] != [False] * 7
    step(changes(spark, 13_000, ["k7"]), 13)  # replayed after its commit: nothing changes
    assert BatchFolders(scratch).facts(spark, 13)["table"] == layout


def test_replaced_parts_are_removed_by_the_process_that_wrote_them(spark, scratch):
    step = CurrentTableBatches(scratch, None, ("table",))
    for batch in range(14):
        step(changes(spark, 10 * batch, ["a"]), batch)
    held = [b for b in range(14) if os.path.isdir(f"{scratch}/table/batch={b}") and any(x.startswith("bucket=") for x in os.listdir(f"{scratch}/table/batch={b}"))]
    assert held == list(range(8, 14)) and [r["seq"] for r in read_table(spark, scratch).collect()] == [130]


def topic(spark, folder: str, name: str, rows: list[tuple]) -> None:
    frame = spark.createDataFrame(rows, "seq long, key string, value string, t long")
    frame.select("seq", "key", "value", F.timestamp_millis("t").alias("ts")).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_output_continues_while_a_topic_is_quiet(spark, scratch):
    topics, out = f"{scratch}/topics", f"{scratch}/out"
    topic(spark, topics, "click_changelog", [(1, "a", "c", 0)])
    topic(spark, topics, "view_stream", [(2, "a", "v2", 0), (3, "b", "v3", 0)])

    def enriched():
        rows = stream_jobs.view_enrichment_service(spark, topics, out_dir=out, inputs_complete=False)
        return sorted(r["view_seq"] for r in rows.collect())

    assert enriched() == []  # a click could still arrive in between
    topic(spark, topics, "click_changelog", [(10, None, None, 0)])  # a progress mark
    topic(spark, topics, "view_stream", [(12, "a", "v12", 0)])
    assert enriched() == [2]
    topic(spark, topics, "click_changelog", [(11, "a", None, 0), (20, None, None, 0)])
    assert enriched() == [2]
    topic(spark, topics, "view_stream", [(21, None, None, 0)])
    topic(spark, topics, "click_changelog", [(22, "b", "c22", 0)])
    topic(spark, topics, "view_stream", [(23, "b", "v23", 0)])
    rows = stream_jobs.view_enrichment_service(spark, topics, out_dir=out)
    assert sorted((r["view_seq"], r["click_seq"]) for r in rows.collect()) == [(2, 1), (23, 22)]


def test_service_tables_are_current(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    stream_jobs.table_join_service(spark, source, out_dir=scratch)
    assert_same(read_table(spark, f"{scratch}/checkpoint", "click"), stream_jobs.TABLE_MATERIALIZE_STREAM_SQL, source)


def test_backfill_completes_a_streaming_result_once(spark, data_root, scratch):
    source = os.path.join(data_root, "odd")
    stream_jobs.window_join_inner_stream(spark, source, out_dir=f"{scratch}/join")
    for run in ("first", "second"):
        late_jobs.late_pair_backfill(spark, source, f"{scratch}/{run}", f"{scratch}/join/result")
        result = spark.read.parquet(f"{scratch}/join/result").drop("batch")
        assert_same(result, window_jobs.WINDOW_JOIN_INNER_SQL, source)


def land_parts(spark, source: str, target: str, name: str, order: str, parts: range) -> None:
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    cuts = rows.approxQuantile(order, [0.25, 0.5, 0.75], 0.0)
    for part in parts:
        low, high = ([float("-inf"), *cuts][part], [*cuts, float("inf")][part])
        chosen = rows.where((F.col(order) > low) & (F.col(order) <= high))
        chosen.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", ["click_attribution_stream", "global_lookup_live_stream"])
def test_restart_and_small_batches_change_nothing(spark, data_root, scratch, job):
    source, landing = os.path.join(data_root, "odd"), f"{scratch}/topics"
    names = ("view_stream", "click_stream" if job == "click_attribution_stream" else "click_changelog")
    for parts, complete in ((range(2), False), (range(2, 4), True)):
        for name in names:
            land_parts(spark, source, landing, name, "seq", parts)
        options = {"max_files_per_trigger": 1, "inputs_complete": complete}
        rows = getattr(stream_jobs, job)(spark, landing, out_dir=f"{scratch}/out", **options)
    assert spark_rows(rows) == duck_rows(getattr(stream_jobs, f"{job.upper()}_SQL"), source, rows.columns)


def text_or_none(raw) -> str | None:
    try:
        return None if raw is None else bytes(raw).decode()
    except UnicodeDecodeError:
        return None


def test_raw_topics_join_like_their_records(spark, data_root, scratch):
    source, landing = os.path.join(data_root, "odd"), f"{scratch}/topics"
    seen, top, unusable, late = {}, None, set(), 0
    sides = {"web.views.v1": defaultdict(list), "web.clicks.v1": defaultdict(list)}
    rows = spark.read.parquet(f"{source}/wire_captures.parquet").withColumn("ms", F.unix_millis("ts"))
    for r in rows.where(F.col("topic").isin(*sides)).orderBy("log_offset").collect():
        position = (r["topic"], r["log_partition"], r["log_offset"])
        if position in seen:
            continue
        seen[position] = r
        if text_or_none(r["key"]) is None or text_or_none(r["value"]) is None:
            unusable.add(position)
            continue
        if top is not None and r["ms"] + 10_000 < top:
            late += 1
        else:
            sides[r["topic"]][bytes(r["key"])].append(r)
        top = max(r["ms"], top or r["ms"])
    expected = sorted(
        (key, bytes(v["value"]) + b", " + bytes(c["value"]), max(v["ms"], c["ms"]), v["log_partition"], v["log_offset"], c["log_partition"], c["log_offset"])
        for key, views in sides["web.views.v1"].items()
        for v in views
        for c in sides["web.clicks.v1"][key]
        if abs(v["ms"] - c["ms"]) <= 10_000
    )
    for parts, complete in ((range(2), False), (range(1, 4), True)):  # the second run finds one part captured again
        land_parts(spark, source, landing, "wire_captures", "log_offset", parts)
        result = raw_topic_join(spark, landing, out_dir=f"{scratch}/out", max_files_per_trigger=1, inputs_complete=complete)
    found = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in result.collect()]
    assert sorted(found) == expected and expected
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted((r["topic"], r["log_partition"], r["log_offset"]) for r in quarantine.collect()) == sorted(unusable)
    assert spark.read.parquet(f"{scratch}/out/late").count() == late
