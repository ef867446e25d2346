"""Streaming jobs over several micro-batches and across a stop and restart.

The topics are cut by arrival position into four files each; the job runs
over the first half, stops, and runs again from its checkpoint after the
rest has landed. The final result must equal one batch run over everything.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from joinloom.plans import table_jobs, window_jobs
from joinloom.streaming import jobs as stream_jobs
from tests.helpers import duck_rows, spark_rows

TOPICS = ("view_stream", "click_stream", "view_changelog", "click_changelog")


def _land_parts(spark, source: str, target: str, parts: range, whole: tuple[str, ...] = ()) -> None:
    """Write the rows of each topic whose arrival quartile is in ``parts`` as new files.

    The quartiles are cut on the arrival positions of all topics together, so
    every landing is a common cut of the arrival order. Topics in ``whole``
    land completely with the first landing.
    """
    frames = {t: spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in TOPICS}
    union = None
    for df in frames.values():
        union = df.select("seq") if union is None else union.unionByName(df.select("seq"))
    bounds = union.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    quartile = (
        F.when(F.col("seq") <= bounds[0], 0).when(F.col("seq") <= bounds[1], 1).when(F.col("seq") <= bounds[2], 2).otherwise(3)
    )
    for t, df in frames.items():
        if t in whole:
            if 0 in parts:
                df.coalesce(1).write.parquet(os.path.join(target, f"{t}.parquet", "part=0"))
            continue
        for p in parts:
            df.where(quartile == p).coalesce(1).write.parquet(os.path.join(target, f"{t}.parquet", f"part={p}"))


def _same(a, b) -> None:
    cols = list(a.columns)
    assert spark_rows(a) == spark_rows(b.select(*cols))


@pytest.mark.parametrize(
    "stream_name,batch_fn",
    [
        ("window_join_outer_stream", None),
        ("window_join_gated_stream", None),
        ("table_join_outer_stream", table_jobs.table_join_outer),
        ("table_lookup_stream", None),
        ("global_lookup_stream", None),
        ("table_join_service", table_jobs.table_join_inner),
        ("table_materialize_stream", table_jobs.table_snapshot),
    ],
)
def test_restart_gives_the_uninterrupted_result(spark, data_root, scratch, stream_name, batch_fn):
    source = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "topics")
    out = os.path.join(scratch, "out")
    job = getattr(stream_jobs, stream_name)

    # A preloaded table is complete before the stream starts; only views keep arriving.
    whole = ("click_changelog",) if stream_name == "global_lookup_stream" else ()
    _land_parts(spark, source, landing, range(0, 2), whole)
    job(spark, landing, out_dir=out)
    _land_parts(spark, source, landing, range(2, 4), whole)
    restarted = job(spark, landing, out_dir=out)

    uninterrupted = job(spark, landing, out_dir=os.path.join(scratch, "again"))
    _same(restarted, uninterrupted)
    if batch_fn is not None:
        _same(restarted, batch_fn(spark, landing))


def test_window_stream_equals_batch_without_late_records(spark, data_root, scratch):
    # The stream leaves late records out; restricted to the records that are
    # not late, the batch join gives the same rows.
    source = os.path.join(data_root, "sf0.001")
    streamed = stream_jobs.window_join_inner_stream(spark, source, out_dir=os.path.join(scratch, "s"))
    cols = list(streamed.columns)
    assert spark_rows(streamed) == duck_rows(stream_jobs.WINDOW_JOIN_INNER_STREAM_SQL, source, cols)
    batch = window_jobs.window_join_inner(spark, source)
    assert streamed.count() <= batch.count()


def test_user_keyed_transform_equals_the_change_filter(spark, data_root, scratch):
    from pyspark.sql import types as T

    from joinloom.sources.topics import table_path
    from joinloom.streaming.keyed import changed_value_step, keyed_transform_stream

    source = os.path.join(data_root, "odd")
    stream = stream_jobs.topic_stream(spark, table_path(source, "click_changelog"))
    records = stream_jobs._tagged(stream, "click", False).drop("side")
    output = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("value", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )
    rows = keyed_transform_stream(records, changed_value_step, output)
    out = os.path.join(scratch, "transformed")
    query = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _same(spark.read.parquet(out).select("key", "seq", "value", "ts_ms"), table_jobs.keyed_transform(spark, source))


def test_native_window_join_gives_the_inner_pairs(spark, scratch):
    # The seven-key scenario set, shifted off epoch 0 (a watermarked join
    # treats a record at time 0 as late), landed as one file per side.
    base = 1_700_000_000_000
    log = [
        (1, "L", "A", "VIEW:A1", 0), (2, "L", "B", "VIEW:B1", 1000), (3, "R", "A", "CLICK:A1", 1000),
        (4, "R", "C", "CLICK:C1", 2000), (5, "L", "C", "VIEW:C1", 3000), (6, "L", "D", "VIEW:D1", 4000),
        (7, "R", "E", "CLICK:E1", 5000), (8, "L", "F", "VIEW:F1", 6000), (9, "L", "F", "VIEW:F2", 6000),
        (10, "R", "F", "CLICK:F1", 7000), (11, "L", "G", "VIEW:G1", 8000), (12, "R", "G", "CLICK:G1", 9000),
        (13, "R", "G", "CLICK:G2", 9000), (14, "R", "B", "CLICK:B1", 12000),
    ]
    topics = os.path.join(scratch, "topics")
    for side, table in (("L", "view_stream"), ("R", "click_stream")):
        rows = [(s, k, v, base + t) for s, sd, k, v, t in log if sd == side]
        df = spark.createDataFrame(rows, "seq long, key string, value string, t long")
        df.select("seq", "key", "value", F.timestamp_millis("t").alias("ts")).coalesce(1).write.parquet(
            os.path.join(topics, f"{table}.parquet")
        )
    got = stream_jobs.join_window(spark, topics, out_dir=os.path.join(scratch, "out"))
    assert sorted((r.key, r.value, r.ts_ms - base) for r in got.collect()) == [
        ("A", "VIEW:A1, CLICK:A1", 1000),
        ("C", "VIEW:C1, CLICK:C1", 3000),
        ("F", "VIEW:F1, CLICK:F1", 7000),
        ("F", "VIEW:F2, CLICK:F1", 7000),
        ("G", "VIEW:G1, CLICK:G1", 9000),
        ("G", "VIEW:G1, CLICK:G2", 9000),
    ]
