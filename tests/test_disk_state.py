"""Spark's own stream-stream join keeps its state on disk and meets every pair once."""

from __future__ import annotations

import glob

from joinloom.streaming import jobs

STORE = "spark.sql.streaming.stateStore.providerClass"
BASE = 1_700_000_000_000


def test_window_join_state_lies_on_disk(spark, scratch):
    views = [(i, BASE + 2_500 * i) for i in range(24)]
    clicks = [(100 + i, BASE + 2_500 * i) for i in range(24)]
    for table, rows in (("view_stream", views), ("click_stream", clicks)):
        df = spark.createDataFrame(rows, "seq long, t long").selectExpr("seq", "'k' AS key", "'v' || seq AS value", "timestamp_millis(t) AS ts")
        df.coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    got = jobs.join_window(spark, scratch, out_dir=f"{scratch}/out").select("view_seq", "click_seq").collect()
    assert sorted(tuple(r) for r in got) == [(v, c) for v, vt in views for c, ct in clicks if abs(vt - ct) <= 10_000]

    state = f"{scratch}/out/checkpoints/join/state"
    assert glob.glob(f"{state}/**/*.changelog", recursive=True)
    assert not glob.glob(f"{state}/**/*.delta", recursive=True)
    assert spark.conf.get(STORE, None) is None  # other queries of the session keep their own choice
