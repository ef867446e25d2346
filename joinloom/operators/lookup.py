"""Stream-table lookups: enrich each stream record from a changelog table.

*As of arrival*: a view sees the table as it stood when the view arrived, i.e.
the same-key table record with the greatest ``seq`` below the view's; later
changes never revise the row. The plan unions the two inputs and carries the
last table record forward per key in ``seq`` order (``ordered.prefix_scan``),
which splits busy keys into blocks of arrival positions.

*Replicated*: the whole table is shipped to every task (a broadcast), the way
a global table is copied to every instance. The table's versions, each valid
for arrival positions ``[seq, next_seq)``, are broadcast and probed with a
range test. The versions of keys that change often are filed under ranges of
positions, so that a probe only meets those of its own range. Broadcasting is
only done when the measured size of the versions allows; otherwise the
partitioned as-of plan runs instead. Both plans give the same rows.

*Preloaded*: the table is loaded completely before any stream record, so each
record sees the key's final value. The final table has one row per key and is
written once; it is broadcast when its measured size allows, else joined with a
shuffle in which adaptive execution can split a busy key's stream records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.functions.values import Joiner, KeyMapper, format_pair, identity_key
from joinloom.operators.ordered import BLOCK, WHOLE_KEY, Blocks, Scan, plan_blocks, prefix_scan
from joinloom.operators.tables import final_records, table_versions
from joinloom.session import written_once

# Broadcast limit for a replicated or preloaded table, in bytes of key and value text.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# About how many versions of one key a probe may meet; keys with more are filed by ranges of positions.
DEFAULT_VERSIONS_PER_PROBE = 256

LOOKUP_COLUMNS = ["key", "view_seq", "click_seq", "value", "ts_ms"]


@dataclass(frozen=True)
class TableSize:
    rows: int
    bytes: int
    max_rows_per_key: int


def measure_table(table: DataFrame) -> TableSize:
    """Rows, text bytes and the largest per-key row count of a keyed table (one small job)."""
    per_key = table.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0)) + F.lit(32)).alias("b"),
    )
    row = per_key.agg(F.sum("n").alias("rows"), F.sum("b").alias("bytes"), F.max("n").alias("mx")).first()
    return TableSize(int(row["rows"] or 0), int(row["bytes"] or 0), int(row["mx"] or 0))


def _prepare_stream(stream: DataFrame, key_mapper: KeyMapper) -> DataFrame:
    return stream.select(
        "key",
        key_mapper(F.col("key"), F.col("value")).alias("lk"),
        F.col("seq").alias("view_seq"),
        F.col("value").alias("view_value"),
        F.col("ts_ms").alias("view_ts"),
    )


def _finish(hits: DataFrame, how: str, joiner: Joiner) -> DataFrame:
    """Shape matched rows; ``cur`` is the table record (seq, value, ts_ms) or NULL."""
    live = F.col("cur.value").isNotNull()
    if how == "inner":
        hits = hits.where(live)
    elif how != "left":
        raise ValueError(f"unknown lookup type {how}")
    return hits.select(
        "key",
        "view_seq",
        F.when(live, F.col("cur.seq")).alias("click_seq"),
        joiner(F.col("view_value"), F.col("cur.value")).alias("value"),
        F.col("view_ts").alias("ts_ms"),
        F.when(live, F.col("cur.ts_ms")).alias("click_ts"),
    )


def _misses(no_key: DataFrame) -> DataFrame:
    return no_key.select("key", "view_seq", "view_value", "view_ts", F.lit(None).cast("struct<seq:bigint,value:string,ts_ms:bigint>").alias("cur"))


def as_of_lookup(
    stream: DataFrame,
    table: DataFrame,
    how: str = "left",
    blocks: Blocks | None = None,
    key_mapper: KeyMapper = identity_key,
    joiner: Joiner = format_pair,
) -> DataFrame:
    """Partitioned as-of lookup of each stream record in the table as of its arrival.

    ``stream``: records with key and value; ``table``: changelog records (NULL
    value deletes). Output: ``key``, ``view_seq``, ``click_seq``, ``value``,
    ``ts_ms`` (the stream record's time) and ``click_ts``.
    """
    s = _prepare_stream(stream, key_mapper)
    if blocks is None:
        blocks = plan_blocks(stream.select("seq").unionByName(table.select("seq")), "seq")
    rows = s.where(F.col("lk").isNotNull()).select(
        "lk", F.col("view_seq").alias("seq"), F.lit(True).alias("is_stream"), "key", "view_value", "view_ts",
        F.lit(None).cast("struct<seq:bigint,value:string,ts_ms:bigint>").alias("rec"),
    ).unionByName(
        table.select(
            F.col("key").alias("lk"), "seq", F.lit(False).alias("is_stream"), F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("string").alias("view_value"), F.lit(None).cast("long").alias("view_ts"),
            F.struct("seq", "value", "ts_ms").alias("rec"),
        )
    )
    scanned = prefix_scan(rows, ["lk"], ["seq"], [Scan("cur", F.col("rec"), "last")], blocks, dedupe_on=["seq"])
    hits = scanned.where("is_stream").select("key", F.col("seq").alias("view_seq"), "view_value", "view_ts", "cur")
    if how == "left":
        hits = hits.unionByName(_misses(s.where(F.col("lk").isNull()).dropDuplicates(["view_seq"])))
    return _finish(hits, how, joiner)


def _by_position_range(probes: DataFrame, versions: DataFrame, per_range: int) -> tuple[DataFrame, DataFrame]:
    """Add range numbers to both sides, for keys with more than ``per_range`` versions.

    Ranges hold about ``per_range`` versions of these keys together. A version
    stands under every range in which it is valid; each range adds at most one
    copy per key, so the copies stay below (all versions / ``per_range``) squared.
    """
    busy = versions.groupBy("key").count().where(F.col("count") > per_range).select("key", F.lit(True).alias("_busy"))
    ranges = plan_blocks(versions.join(F.broadcast(busy), "key", "left_semi"), "seq", per_range)
    begins = ranges.number(versions.join(F.broadcast(busy), "key", "left"), "seq").withColumnRenamed(BLOCK, "_first")
    ends = ranges.number(begins, "next_seq").withColumnRenamed(BLOCK, "_end")
    last = F.when(F.col("next_seq").isNull(), ranges.count - 1).otherwise(F.col("_end"))
    valid_in = F.when(F.col("_busy"), F.sequence("_first", last)).otherwise(F.array(F.lit(WHOLE_KEY)))
    filed = ends.withColumn(BLOCK, F.explode(valid_in)).drop("_busy", "_first", "_end")
    placed = ranges.number(probes.join(F.broadcast(busy.withColumnRenamed("key", "lk")), "lk", "left"), "view_seq")
    return placed.withColumn(BLOCK, F.when(F.col("_busy"), F.col(BLOCK)).otherwise(WHOLE_KEY)).drop("_busy"), filed


def replicated_lookup(
    stream: DataFrame,
    table: DataFrame,
    how: str = "left",
    blocks: Blocks | None = None,
    key_mapper: KeyMapper = identity_key,
    joiner: Joiner = format_pair,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    versions_per_probe: int = DEFAULT_VERSIONS_PER_PROBE,
) -> DataFrame:
    """As-of lookup against a table copied to every task, when its measured size allows."""
    if blocks is None:
        blocks = plan_blocks(stream.select("seq").unionByName(table.select("seq")), "seq")
    versions = written_once(table_versions(table, blocks), "table_versions")
    size = measure_table(versions)
    if size.bytes > max_broadcast_bytes:
        return as_of_lookup(stream, table, how, blocks, key_mapper, joiner)
    probes = _prepare_stream(stream, key_mapper).dropDuplicates(["view_seq"])
    if size.max_rows_per_key > versions_per_probe:
        probes, versions = _by_position_range(probes, versions, versions_per_probe)
    else:
        probes, versions = probes.withColumn(BLOCK, F.lit(WHOLE_KEY)), versions.withColumn(BLOCK, F.lit(WHOLE_KEY))
    s, t = probes.alias("s"), F.broadcast(versions).alias("t")
    cond = (
        (F.col("s.lk") == F.col("t.key"))
        & (F.col(f"s.{BLOCK}") == F.col(f"t.{BLOCK}"))
        & (F.col("t.seq") < F.col("s.view_seq"))
        & (F.col("t.next_seq").isNull() | (F.col("s.view_seq") < F.col("t.next_seq")))
    )
    joined = s.join(t, cond, "left").select(
        F.col("s.key").alias("key"),
        "view_seq",
        "view_value",
        "view_ts",
        F.when(F.col("t.seq").isNotNull(), F.struct(F.col("t.seq").alias("seq"), F.col("t.value").alias("value"), F.col("t.ts_ms").alias("ts_ms"))).alias("cur"),
    )
    return _finish(joined, how, joiner)


def preloaded_lookup(
    stream: DataFrame,
    table: DataFrame,
    how: str = "left",
    key_mapper: KeyMapper = identity_key,
    joiner: Joiner = format_pair,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Lookup in the table's final state, loaded completely before the stream."""
    final = written_once(final_records(table).select("key", F.struct("seq", "value", "ts_ms").alias("cur")), "final_table")
    size = measure_table(final.select("key", F.col("cur.value").alias("value")))
    if size.bytes <= max_broadcast_bytes:
        final = F.broadcast(final)
    s = _prepare_stream(stream, key_mapper).dropDuplicates(["view_seq"]).alias("s")
    f = final.alias("f")
    joined = s.join(f, F.col("s.lk") == F.col("f.key"), "left").select(
        F.col("s.key").alias("key"), "view_seq", "view_value", "view_ts", F.col("f.cur").alias("cur")
    )
    return _finish(joined, how, joiner)
