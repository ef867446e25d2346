"""Jobs without exact SQL, checked against brute-force computations in pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from joinloom.plans import ingest_jobs, lookup_jobs, quality_jobs, window_jobs
from joinloom.sources.topics import SchemaMismatch, check_schema, TOPIC_SCHEMA
from tests.helpers import duck, duck_rows, spark_rows

FOLDERS = ["odd", "sf0.001"]


def _wire(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "wire_log.parquet"))


def _valid(b) -> bool | None:
    if b is None:
        return None
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_decode_repairs_like_the_unicode_standard(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = ingest_jobs.record_decode(spark, source).toPandas().set_index(["topic", "log_partition", "log_offset"]).sort_index()
    raw = _wire(source).set_index(["topic", "log_partition", "log_offset"]).sort_index()
    assert len(got) == len(raw)
    assert list(got["key"]) == [_text(b) for b in raw["key"]]
    assert list(got["value"]) == [_text(b) for b in raw["value"]]
    assert [None if pd.isna(x) else bool(x) for x in got["key_valid"]] == [_valid(b) for b in raw["key"]]
    assert [None if pd.isna(x) else bool(x) for x in got["value_valid"]] == [_valid(b) for b in raw["value"]]
    assert list(got["header_count"]) == [len(h) for h in raw["headers"]]


def test_made_up_malformed_bytes_decode_by_maximal_subparts(spark):
    # Byte strings made up for the test: a lone continuation byte, a cut
    # three-byte sequence, an encoded surrogate and an over-long form.
    from pyspark.sql import functions as F

    from joinloom.sources.wire import decode_text, utf8_valid

    cases = [b"a\x80b", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"ok", None]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    rows = df.select(decode_text(F.col("b")).alias("t"), utf8_valid(F.col("b")).alias("ok")).collect()
    assert [r.t for r in rows] == [_text(c) for c in cases]
    assert [r.ok for r in rows] == [_valid(c) for c in cases]


@pytest.mark.parametrize("folder", FOLDERS)
def test_wire_log_landing_routes_and_quarantines(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = ingest_jobs.wire_log_landing(spark, source).toPandas()
    routes = {
        "web.views.v1": ("view", "stream"),
        "web.clicks.v1": ("click", "stream"),
        "web.views.table.v1": ("view", "table"),
        "web.clicks.table.v1": ("click", "table"),
    }
    expected = []
    for r in _wire(source).itertuples(index=False):
        route = routes.get(r.topic)
        if route is None or r.key is None or not _valid(r.key):
            continue
        if r.value is not None and not _valid(r.value):
            continue
        if r.value is None and route[1] == "stream":
            continue
        expected.append((r.topic, r.log_partition, r.log_offset, *route, _text(r.key), _text(r.value)))
    have = [tuple(x) for x in got[["topic", "log_partition", "log_offset", "side", "kind", "key", "value"]].itertuples(index=False)]
    assert sorted(have, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_captures_land_once_over_repeated_runs(spark, data_root, scratch, folder):
    source = os.path.join(data_root, folder)
    once = spark_rows(ingest_jobs.capture_landing(spark, source, scratch))
    assert spark_rows(ingest_jobs.capture_landing(spark, source, scratch)) == once
    captures = pd.read_parquet(os.path.join(source, "wire_captures.parquet"), columns=["topic", "log_partition", "log_offset"])
    known = {tuple(row[:3]) for row in once}
    quarantine = spark.read.parquet(f"{scratch}/quarantine").select("topic", "log_partition", "log_offset").collect()
    assert len(known) == len(once) and len(set(quarantine)) == len(quarantine)
    assert known | set(map(tuple, quarantine)) == set(captures.itertuples(index=False, name=None))
    assert not known & set(map(tuple, quarantine))


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_key_estimate_within_bounds(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    views = pd.read_parquet(os.path.join(source, "view_stream.parquet"))
    distinct = views.dropna(subset=["key"]).drop_duplicates("seq")
    n = len(distinct)
    exact = distinct["key"].value_counts()
    got = quality_jobs.hot_key_estimate(spark, source).toPandas().set_index("key")["est_records"]
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got.index
    for key, est in got.items():
        assert exact.get(key, 0) >= 0.005 * n
        assert abs(est - exact[key]) <= 0.002 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_key_estimate_within_two_percent(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = quality_jobs.distinct_key_estimate(spark, source).toPandas().set_index("table_name")["est_keys"]
    for table in ("view_stream", "click_stream", "view_changelog", "click_changelog"):
        exact = pd.read_parquet(os.path.join(source, f"{table}.parquet"))["key"].dropna().nunique()
        assert abs(got[table] - exact) <= 0.02 * exact


def test_window_pair_counts_are_exact_for_every_key(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = window_jobs.window_pair_count_estimate(spark, source, min_pairs=1).toPandas()
    want = duck(window_jobs.STREAM_RECORDS_SQL + "SELECT key, count(*) AS n FROM pairs GROUP BY key", source)
    assert dict(zip(got["key"], got["est_pairs"])) == {k: float(v) for k, v in zip(want["key"], want["n"])}


def test_window_pair_counts_with_tiny_blocks(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = window_jobs.window_pair_count_estimate(spark, source, min_pairs=1, rows_per_block=300).toPandas()
    want = duck(window_jobs.STREAM_RECORDS_SQL + "SELECT key, count(*) AS n FROM pairs GROUP BY key", source)
    assert dict(zip(got["key"], got["est_pairs"])) == {k: float(v) for k, v in zip(want["key"], want["n"])}


def test_live_unordered_lookup_uses_event_time(spark, data_root):
    source = os.path.join(data_root, "odd")
    got = {r.view_seq: r.click_seq for r in lookup_jobs.global_lookup_live_unordered(spark, source).collect()}
    want = duck_rows(
        """
        WITH v AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream WHERE key IS NOT NULL AND value IS NOT NULL),
             t AS (SELECT DISTINCT seq, key, value, epoch_ms(ts) AS ts_ms FROM click_changelog WHERE key IS NOT NULL),
             m AS (SELECT v.seq AS view_seq, t.seq AS t_seq, t.value AS t_value,
                          row_number() OVER (PARTITION BY v.seq ORDER BY t.ts_ms DESC, t.seq DESC) AS rn
                   FROM v JOIN t ON t.key = v.key AND t.ts_ms <= v.ts_ms)
        SELECT v.seq AS view_seq, CASE WHEN m.t_value IS NOT NULL THEN m.t_seq END AS click_seq
        FROM v LEFT JOIN m ON m.view_seq = v.seq AND m.rn = 1
        """,
        source,
        ["view_seq", "click_seq"],
    )
    assert len(got) == len(want)
    for vs, cs in want:
        assert got[vs] == cs


def test_schema_check_fails_on_mistyped_columns(spark):
    bad = spark.createDataFrame([(1, "k", "v", "2026-03-01")], "seq long, key string, value string, ts string")
    with pytest.raises(SchemaMismatch):
        check_schema(bad, TOPIC_SCHEMA, "topic")
    missing = spark.createDataFrame([(1, "k")], "seq long, key string")
    with pytest.raises(SchemaMismatch):
        check_schema(missing, TOPIC_SCHEMA, "topic")
