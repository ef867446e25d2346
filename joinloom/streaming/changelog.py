"""Streaming lookups and table joins: each micro-batch against the current table.

A ``foreachBatch`` step reads the table's records for the keys of the
micro-batch (``table_state``), puts them in front of its records (they all
arrived earlier), runs the batch operator on both, and keeps only the rows
triggered by the micro-batch. The changed records are then added to the
table; buckets without changes are neither read nor written. Deletes are kept,
since their times still count. Per-key order comes from the blocked ordered
scans of the batch operators, so a busy key is split over many tasks within
each micro-batch.

The records of each call must follow those of earlier calls in the arrival
order; ``arrival.InArrivalOrder`` sees to that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.functions.values import Joiner, KeyMapper, format_pair, identity_key
from joinloom.operators.lookup import LOOKUP_COLUMNS, as_of_lookup, replicated_lookup
from joinloom.operators.ordered import plan_blocks
from joinloom.operators.table_join import CHANGE_COLUMNS, table_join
from joinloom.operators.tables import SNAPSHOT_COLUMNS
from joinloom.streaming.arrival import RECORDS, new_records
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.table_state import TableState

# compute(records, blocks) -> output rows with a ``_trigger`` column: the seq of the record that produced the row.
Compute = Callable[[DataFrame, object], DataFrame]


def changelog_table(root: str) -> TableState:
    """The stored table below a step's folder: the latest record of each side and key."""
    return TableState(f"{root.rstrip('/')}/table", RECORDS, ["side", "key"], ["seq"])


def read_table(spark: SparkSession, root: str, side: str = "table", batch_id: int | None = None) -> DataFrame:
    """The current table kept below ``root``, or its version after micro-batch ``batch_id``; deleted keys are absent."""
    folders = BatchFolders(root)
    version = folders.last_committed(spark) if batch_id is None else batch_id
    rows = changelog_table(root).read(spark, folders.facts(spark, version).get("table", {}))
    return rows.where((F.col("side") == side) & F.col("value").isNotNull()).select(*SNAPSHOT_COLUMNS)


class CurrentTableBatches:
    """``foreachBatch`` step over tagged records (``side``, ``key``, ``seq``, ``value``, ``ts_ms``).

    ``table_sides`` are the sides whose records form the table; other sides
    (stream records) only trigger output, for the table's records under
    ``looked_up``, an expression on their columns. Without ``compute`` the
    table is kept current and nothing else is published.
    """

    def __init__(
        self,
        root: str,
        compute: Compute | None,
        table_sides: tuple[str, ...],
        rows_per_block: int | None = None,
        looked_up: Column | None = None,
        result_dir: str | None = None,
    ):
        self.folders = BatchFolders(root, {"result": result_dir})
        self.table = changelog_table(root)
        self.compute = compute
        self.table_sides = table_sides
        self.rows_per_block = rows_per_block
        self.looked_up = looked_up

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        f = self.folders
        if f.done(spark, batch_id):
            return
        facts = f.facts(spark, f.last_committed(spark, batch_id))
        layout = facts.get("table") or self.table.start(spark)
        since = facts.get("max_seq")

        fresh = batch.select("side", "key", "seq", "value", "ts_ms")
        of_table = F.col("side").isin(*self.table_sides)
        table_key = F.col("key") if self.looked_up is None else F.when(of_table, F.col("key")).otherwise(self.looked_up)
        keyed = fresh.select("seq", of_table.alias("changes"), table_key.alias("key")).withColumn("bucket", self.table.bucket(layout))
        seen = keyed.agg(
            F.max("seq").alias("top"),
            F.collect_set("bucket").alias("needed"),
            F.collect_set(F.when(F.col("changes"), F.col("bucket"))).alias("changed"),
        ).first()

        if self.compute is not None:
            records = fresh
            if since is not None:  # before that the table is empty, and looking for its records would read the batch again
                stored = self.table.parts(spark, layout, seen["needed"])
                known = self.table.latest(stored.join(keyed.select("key"), "key", "left_semi").select(*fresh.columns))
                records = known.unionByName(fresh)
            rows = self.compute(records, plan_blocks(records, "seq", self.rows_per_block))
            if since is not None:
                rows = rows.where(F.col("_trigger") > F.lit(since))
            f.write(rows.drop("_trigger"), "result", batch_id)

        layout = self.table.update(layout, fresh.where(of_table), seen["changed"], batch_id)
        newest = max((x for x in (since, seen["top"]) if x is not None), default=None)
        f.commit(spark, batch_id, {"max_seq": newest, "table": layout})
        self.table.tidy(spark)


def table_join_compute(how: str, joiner: Joiner = format_pair) -> Compute:
    """Change rows of the view-click table join (``inner``, ``left`` or ``outer``)."""

    def compute(records: DataFrame, blocks) -> DataFrame:
        views = records.where(F.col("side") == "view").drop("side")
        clicks = records.where(F.col("side") == "click").drop("side")
        rows = table_join(views, clicks, how, blocks, joiner)
        return rows.select(*CHANGE_COLUMNS, F.col("seq").alias("_trigger"))

    return compute


def lookup_compute(
    how: str, key_mapper: KeyMapper = identity_key, joiner: Joiner = format_pair, replicated: bool = False
) -> Compute:
    """Views looked up in the click table as of their arrival.

    With ``replicated`` the table records that the micro-batch needs, with
    their validity ranges, are copied to every task when their measured size allows.
    """
    lookup = replicated_lookup if replicated else as_of_lookup

    def compute(records: DataFrame, blocks) -> DataFrame:
        views = records.where((F.col("side") == "view") & F.col("value").isNotNull()).drop("side")
        clicks = records.where(F.col("side") == "click").drop("side")
        rows = lookup(views, clicks, how, blocks, key_mapper, joiner)
        return rows.select(*LOOKUP_COLUMNS, F.col("view_seq").alias("_trigger"))

    return compute


class PreloadedLookupBatches:
    """``foreachBatch`` step: views looked up in a table loaded once before the stream.

    ``final_table`` holds key, seq, value and ts_ms. Views may arrive in any
    order. A left lookup reports every view, so a copy of a view from an
    earlier batch is known by its result; an inner one removes what it reported
    before in the same way.
    """

    def __init__(
        self,
        root: str,
        final_table: DataFrame,
        how: str = "left",
        key_mapper: KeyMapper = identity_key,
        joiner: Joiner = format_pair,
        result_dir: str | None = None,
    ):
        self.folders = BatchFolders(root, {"result": result_dir})
        self.final_table = final_table
        self.how = how
        self.key_mapper = key_mapper
        self.joiner = joiner

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        f = self.folders
        if f.done(batch.sparkSession, batch_id):
            return
        earlier = f.last_committed(batch.sparkSession, batch_id)
        usable = batch.where(F.col("key").isNotNull())
        fresh = usable.dropDuplicates(["seq"]) if earlier is None else new_records(usable, f.at("result"), batch_id)
        f.write(self.look_up(fresh), "result", batch_id)
        f.commit(batch.sparkSession, batch_id)

    def look_up(self, records: DataFrame) -> DataFrame:
        views = records.withColumn("lookup_key", self.key_mapper(F.col("key"), F.col("value"))).alias("v")
        t = self.final_table.select(F.col("key").alias("t_key"), F.col("seq").alias("t_seq"), F.col("value").alias("t_value"))
        live = F.col("t_value").isNotNull()
        found = views.join(t, F.col("v.lookup_key") == F.col("t_key"), "left")
        return (found.where(live) if self.how == "inner" else found).select(
            F.col("v.key").alias("key"),
            F.col("v.seq").alias("view_seq"),
            F.when(live, F.col("t_seq")).alias("click_seq"),
            self.joiner(F.col("v.value"), F.col("t_value")).alias("value"),
            F.col("v.ts_ms").alias("ts_ms"),
        )
