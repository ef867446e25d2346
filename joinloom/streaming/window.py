"""Streaming window joins: each micro-batch joined with the records still in reach.

Every micro-batch of view and click records goes through one ``foreachBatch``
step that uses the batch operators:

1. *Admission*: a record is late when its time plus window and grace is below
   the greatest event time of all earlier records. Within the micro-batch
   this is the blocked running maximum of ``ordered.prefix_scan``; the
   maximum of earlier batches is carried in the state. Late records are
   written to the late-records folder and left out.
2. *Join*: the kept records are joined, with the same bucketed plan as the
   batch window join, together with the *buffer*: earlier records whose time
   is within ``2 * window + grace`` of the greatest time seen, the only ones a
   record that is not late can still pair with. Only rows triggered by this
   batch's records (arrival position above the previous batch's) are emitted;
   a record's padding looks at partners that arrived before it, which are all
   in the buffer or the batch.
3. *Gate* (gated join): the keys whose last gate row was armed are carried as
   state; each enters the batch's gate as an armed row placed before all of
   its new rows. The flag never expires.

The state is the buffer, the armed keys, and the greatest time and ``seq``
seen, which are stored with the commit. A batch that is committed is skipped
when replayed; one without commit is recomputed from the previous committed
state, so each batch's rows are written exactly once. The buffer is bounded by
time, not by the number of keys, and busy keys are split by time bucket exactly
as in the batch join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinloom.functions.values import Joiner, format_pair
from joinloom.operators import window_join as wj
from joinloom.operators.keyed import with_max_seen
from joinloom.operators.ordered import plan_blocks
from joinloom.streaming.arrival import RECORDS
from joinloom.streaming.commits import BatchFolders, exists
from joinloom.streaming.table_state import TableState

RECORD_COLUMNS = ["side", "key", "seq", "value", "ts_ms"]
LONG_MIN = -(2**63)


class OnTimeBatches:
    """``foreachBatch`` step that sets late records aside and joins the others with the records in reach.

    Subclasses publish the results: ``publish(join, since, facts, batch_id)``
    gets the join of all records in reach, the greatest ``seq`` of earlier
    batches and their facts, and returns facts to store with this batch.
    """

    def __init__(self, root: str, window_ms: int, grace_ms: int = 0, rows_per_block: int | None = None, result_dir: str | None = None):
        self.folders = BatchFolders(root, {"result": result_dir})
        self.window_ms = int(window_ms)
        self.margin = int(window_ms) + int(grace_ms)
        self.horizon = 2 * int(window_ms) + int(grace_ms)
        self.rows_per_block = rows_per_block

    def publish(self, join: wj.WindowJoin, since: int, facts: dict, batch_id: int) -> dict:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, f = batch.sparkSession, self.folders
        if f.done(spark, batch_id):
            return
        previous = f.last_committed(spark, batch_id)
        facts = f.facts(spark, previous)

        scanned = with_max_seen(batch.select(*RECORD_COLUMNS), plan_blocks(batch, "seq", self.rows_per_block))
        carried = facts.get("max_ts_ms")
        seen = F.col("max_seen_ms") if carried is None else F.greatest(F.col("max_seen_ms"), F.lit(carried))
        late = F.coalesce(F.col("ts_ms") + F.lit(self.margin) < F.col("max_seen_ms"), F.lit(False))
        judged = scanned.withColumn("max_seen_ms", seen).withColumn("late", late).persist()
        try:
            behind = (F.col("max_seen_ms") - F.col("ts_ms") - F.lit(self.margin)).alias("late_by_ms")
            f.write(judged.where("late").select("side", "seq", "key", "ts_ms", "max_seen_ms", behind), "late", batch_id)
            kept = judged.where(~F.col("late")).select(*RECORD_COLUMNS)
            tops = kept.agg(F.max("ts_ms").alias("max_ts_ms"), F.max("seq").alias("max_seq")).first().asDict()
            following = {k: max((x for x in (facts.get(k), top) if x is not None), default=None) for k, top in tops.items()}
            # Joins reach through a union into its parts, and would then not read the same shuffles.
            pool = kept if previous is None else spark.read.schema(RECORDS).parquet(f.at(f"buffer/batch={previous}")).unionByName(kept)
            views = pool.where(F.col("side") == "view").drop("side")
            clicks = pool.where(F.col("side") == "click").drop("side")
            since = LONG_MIN if facts.get("max_seq") is None else facts["max_seq"]
            following |= self.publish(wj.WindowJoin(views, clicks, self.window_ms, copies=previous is not None), since, facts, batch_id)
            newest = following["max_ts_ms"]
            f.write(pool if newest is None else pool.where(F.col("ts_ms") >= F.lit(newest - self.horizon)), "buffer", batch_id)
            f.commit(spark, batch_id, following)
        finally:
            judged.unpersist()


class WindowJoinBatches(OnTimeBatches):
    """The streaming view-click window join: ``inner``, ``left``, ``outer`` or ``gated`` (see the module text).

    ``shape`` turns joined rows into the rows of the result folder.
    """

    def __init__(
        self,
        root: str,
        how: str,
        window_ms: int,
        grace_ms: int = 0,
        rows_per_block: int | None = None,
        joiner: Joiner = format_pair,
        shape: Callable[[DataFrame], DataFrame] | None = None,
        result_dir: str | None = None,
    ):
        super().__init__(root, window_ms, grace_ms, rows_per_block, result_dir)
        self.how = how
        self.joiner = joiner
        self.shape = shape or (lambda rows: rows)

    def publish(self, join: wj.WindowJoin, since: int, facts: dict, batch_id: int) -> dict:
        f = self.folders
        if self.how == "gated":
            flagged = self._gate(join, since, facts, batch_id).persist()
            try:
                passed = ~F.col("_carried") & ~F.col("armed") & ~F.col("prev_armed")
                f.write(self.shape(flagged.where(passed).select(*wj.OUTPUT_COLUMNS)), "result", batch_id)
                last = flagged.groupBy("key").agg(F.max(F.struct("pos1", "pos2", "armed")).alias("l"))
                f.write(last.where(F.col("l.armed")).select("key"), "armed", batch_id)
            finally:
                flagged.unpersist()
            return {"armed": batch_id}
        rows = join.pair_rows(self.joiner)
        if self.how in ("left", "outer"):
            rows = rows.unionByName(join.view_pad_rows(self.joiner))
        if self.how == "outer":
            rows = rows.unionByName(join.click_pad_rows(self.joiner))
        if since > LONG_MIN:  # without earlier batches every row is new, and all joins can read the same shuffles
            trigger = F.greatest(F.coalesce("view_seq", F.lit(LONG_MIN)), F.coalesce("click_seq", F.lit(LONG_MIN)))
            rows = rows.where(trigger > F.lit(since))
        f.write(self.shape(rows.select(*wj.OUTPUT_COLUMNS)), "result", batch_id)
        return {}

    def _gate(self, join: wj.WindowJoin, since: int, facts: dict, batch_id: int) -> DataFrame:
        """Gate rows of this batch behind one armed row for each key whose flag is set, flagged."""
        pairs = join.pair_rows(self.joiner).select(
            *wj.OUTPUT_COLUMNS,
            F.greatest("view_seq", "click_seq").alias("pos1"),
            F.least("view_seq", "click_seq").alias("pos2"),
        )
        pads = join.click_pad_rows(self.joiner).select(
            *wj.OUTPUT_COLUMNS, F.col("click_seq").alias("pos1"), F.col("click_seq").alias("pos2")
        )
        # A busy key gives many more pairs than records, so they are joined and written once, and blocks are planned on them.
        joined = pairs.unionByName(pads)
        self.folders.write(joined if since == LONG_MIN else joined.where(F.col("pos1") > F.lit(since)), "gate", batch_id)
        rows = join.v.sparkSession.read.schema(joined.schema).parquet(self.folders.at(f"gate/batch={batch_id}")).withColumn("_carried", F.lit(False))
        if "armed" in facts:
            armed = join.v.sparkSession.read.schema("key string").parquet(self.folders.at(f"armed/batch={facts['armed']}"))
            rows = rows.unionByName(
                armed.select(
                    "key",
                    F.lit(None).cast("long").alias("view_seq"),
                    F.lit(None).cast("long").alias("click_seq"),
                    F.lit("null").alias("value"),
                    F.lit(None).cast("long").alias("ts_ms"),
                    F.lit(LONG_MIN).alias("pos1"),
                    F.lit(LONG_MIN).alias("pos2"),
                    F.lit(True).alias("_carried"),
                )
            )
        return wj.apply_gate(rows, plan_blocks(rows, "pos1", self.rows_per_block))


ATTRIBUTIONS = "key string, click_seq long, view_ts_ms long, view_seq long, gap_ms long"


class AttributionBatches(OnTimeBatches):
    """Each click's latest view within the window before it, kept current as records arrive.

    The result is a table with one row per click. A micro-batch adds the best
    of its new views for each click in reach; the later view of a click counts.
    """

    def __init__(self, root: str, window_ms: int, grace_ms: int = 0, rows_per_block: int | None = None):
        super().__init__(root, window_ms, grace_ms, rows_per_block)
        self.table = self.result_table(root)

    @staticmethod
    def result_table(root: str) -> TableState:
        return TableState(f"{root.rstrip('/')}/result", ATTRIBUTIONS, ["click_seq"], ["view_ts_ms", "view_seq"], bucket_by="click_seq")

    def publish(self, join: wj.WindowJoin, since: int, facts: dict, batch_id: int) -> dict:
        spark = join.v.sparkSession
        new = F.greatest("view_seq", "click_seq") > F.lit(since)
        gap = F.col("click_ts") - F.col("view_ts")
        pairs = join.pairs().where(new & (gap >= 0)).select("key", "click_seq", F.col("view_ts").alias("view_ts_ms"), "view_seq", gap.alias("gap_ms"))
        layout = facts.get("result") or self.table.start(spark)
        found = self.table.latest(pairs).persist()
        try:
            touched = found.agg(F.collect_set(self.table.bucket(layout)).alias("b")).first()["b"]
            layout = self.table.update(layout, found, touched, batch_id)
        finally:
            found.unpersist()
        self.table.tidy(spark)
        return {"result": layout}


def read_attributions(spark: SparkSession, root: str) -> DataFrame:
    """The current attribution of every click: ``key``, ``click_seq``, ``view_seq``, ``gap_ms``."""
    folders = BatchFolders(root)
    layout = folders.facts(spark, folders.last_committed(spark)).get("result", {})
    return AttributionBatches.result_table(root).read(spark, layout).select("key", "click_seq", "view_seq", "gap_ms")


def read_late(spark: SparkSession, root: str) -> DataFrame:
    """Late records written by a streaming window join run."""
    path = f"{root.rstrip('/')}/late"
    schema = T.StructType(
        [
            T.StructField("side", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("key", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("max_seen_ms", T.LongType()),
            T.StructField("late_by_ms", T.LongType()),
        ]
    )
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
