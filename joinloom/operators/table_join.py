"""Table-table joins that emit every change of the joined result.

Both changelogs are processed together in arrival order. After each record,
per key, ``V`` and ``C`` are the values of the latest view and click records
(NULL when absent or deleted). The joined row is *live* when both exist
(inner), the view exists (left) or either exists (outer). A record emits one
row when the result is live after it (the joiner's value) or was live just
before it (a NULL value: the joined row is withdrawn). No time window applies.

The plan is one ordered scan per key (``ordered.prefix_scan``) carrying the
latest record of each side, before and after each row; deletes are carried as
records, so they are never skipped as missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinloom.functions.values import Joiner, format_pair
from joinloom.operators.ordered import Blocks, Scan, plan_blocks, prefix_scan
from joinloom.operators.tables import final_records

VIEW, CLICK = "view", "click"
CHANGE_COLUMNS = ["key", "seq", "value", "ts_ms"]


def _live(how: str, v: Column, c: Column) -> Column:
    if how == "inner":
        return v.isNotNull() & c.isNotNull()
    if how == "left":
        return v.isNotNull()
    if how == "outer":
        return v.isNotNull() | c.isNotNull()
    raise ValueError(f"unknown join type {how}")


def tagged_changes(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both changelogs as one record set with a ``side`` column."""
    cols = ["key", "seq", "value", "ts_ms"]
    return views.select(*cols, F.lit(VIEW).alias("side")).unionByName(clicks.select(*cols, F.lit(CLICK).alias("side")))


def table_join_states(views: DataFrame, clicks: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Each record with both sides' latest records after it (``v``, ``c``) and before it (``vb``, ``cb``)."""
    rows = tagged_changes(views, clicks)
    if blocks is None:
        blocks = plan_blocks(rows, "seq")
    rec = F.struct("value", "ts_ms")
    v_rec = F.when(F.col("side") == VIEW, rec)
    c_rec = F.when(F.col("side") == CLICK, rec)
    return prefix_scan(
        rows,
        ["key"],
        ["seq"],
        [
            Scan("v", v_rec, "last"),
            Scan("c", c_rec, "last"),
            Scan("vb", v_rec, "last", include_current=False),
            Scan("cb", c_rec, "last", include_current=False),
        ],
        blocks,
        dedupe_on=["seq"],
    )


def table_join(
    views: DataFrame,
    clicks: DataFrame,
    how: str = "inner",
    blocks: Blocks | None = None,
    joiner: Joiner = format_pair,
) -> DataFrame:
    """Change rows of the view-click table join: ``key``, ``seq``, ``value`` (NULL withdraws), ``ts_ms``, ``side``."""
    s = table_join_states(views, clicks, blocks)
    live = _live(how, F.col("v.value"), F.col("c.value"))
    was_live = _live(how, F.col("vb.value"), F.col("cb.value"))
    return s.where(live | was_live).select(
        "key",
        "seq",
        F.when(live, joiner(F.col("v.value"), F.col("c.value"))).alias("value"),
        F.greatest(F.col("v.ts_ms"), F.col("c.ts_ms")).alias("ts_ms"),
        "side",
    )


def retractions(views: DataFrame, clicks: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """Records after which the inner-joined pair stopped being live: ``key``, ``seq``, ``side``, ``ts_ms``."""
    s = table_join_states(views, clicks, blocks)
    live = _live("inner", F.col("v.value"), F.col("c.value"))
    was_live = _live("inner", F.col("vb.value"), F.col("cb.value"))
    return s.where(was_live & ~live).select(
        "key", "seq", "side", F.greatest(F.col("v.ts_ms"), F.col("c.ts_ms")).alias("ts_ms")
    )


def final_sides(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per key, the final record of each side (``v``, ``c`` structs of seq, value, ts_ms; NULL if none)."""
    rows = tagged_changes(views, clicks)
    rec = F.struct("seq", "value", "ts_ms")
    return rows.groupBy("key").agg(
        F.max(F.when(F.col("side") == VIEW, rec)).alias("v"),
        F.max(F.when(F.col("side") == CLICK, rec)).alias("c"),
    )


def final_join(views: DataFrame, clicks: DataFrame, joiner: Joiner = format_pair) -> DataFrame:
    """The joined table after all changes: keys with a final value on both sides."""
    f = final_sides(views, clicks)
    return f.where(F.col("v.value").isNotNull() & F.col("c.value").isNotNull()).select(
        "key",
        joiner(F.col("v.value"), F.col("c.value")).alias("value"),
        F.greatest(F.col("v.ts_ms"), F.col("c.ts_ms")).alias("ts_ms"),
    )


def final_values(views: DataFrame, clicks: DataFrame, joiner: Joiner = format_pair) -> DataFrame:
    """Final view and click values of every key with a value on either side, and the joined text."""
    f = final_sides(views, clicks)
    v, c = F.col("v.value"), F.col("c.value")
    return f.where(v.isNotNull() | c.isNotNull()).select(
        "key", v.alias("view_value"), c.alias("click_value"), joiner(v, c).alias("value")
    )


def compaction(views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Latest record per table and key, tombstones kept: ``side``, ``key``, ``seq``, ``value``, ``ts_ms``."""
    last = final_records(tagged_changes(views, clicks), extra_keys=["side"])
    return last.select("side", "key", "seq", "value", "ts_ms")
