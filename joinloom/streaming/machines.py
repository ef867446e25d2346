"""User state machines over streams, with the state of idle keys removed.

Each micro-batch runs ``operators.state_machine`` over its records, from the
states that their keys had reached. States lie in hash buckets
(``table_state``). Those of idle keys are left out whenever a bucket is merged,
which changes no result: an idle key starts anew in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinloom.operators.ordered import plan_blocks
from joinloom.operators.state_machine import STATE_SCHEMA, STEPPED_SCHEMA, StateMachine, Step, emitted, reached, run_machine
from joinloom.plans.quality_jobs import STREAM_SIDES_SQL
from joinloom.session import new_output_dir
from joinloom.sources.topics import CLICK_STREAM, VIEW_STREAM, table_path
from joinloom.streaming import jobs
from joinloom.streaming.arrival import InArrivalOrder
from joinloom.streaming.commits import BatchFolders
from joinloom.streaming.table_state import TableState

STREAK = 5
STREAK_IDLE_MS = 86_400_000

# A streak starts at a click, or at a record of a key that was idle.
VIEW_STREAK_ALERTS_SQL = STREAM_SIDES_SQL.rstrip() + """,
     o AS (SELECT *, max(ts_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_ms FROM l),
     s AS (SELECT *, count(*) FILTER (WHERE side = 'click' OR max_seen_ms - own_ms > 86400000)
                     OVER (PARTITION BY key ORDER BY seq) AS streak FROM o),
     n AS (SELECT *, row_number() OVER w AS views, first_value(seq) OVER w AS first_seq FROM s WHERE side = 'view'
           WINDOW w AS (PARTITION BY key, streak ORDER BY seq))
SELECT key, first_seq, seq AS view_seq, ts_ms FROM n WHERE views = 5
"""

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("view_seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)


class MachineBatches:
    """``foreachBatch`` step that runs a machine; its rows go to ``result``, one folder per micro-batch."""

    def __init__(self, root: str, machine: StateMachine, rows_per_block: int | None = None):
        self.folders = BatchFolders(root)
        self.states = TableState(f"{root.rstrip('/')}/states", STATE_SCHEMA, ["key"], ["seq"])
        self.machine = machine
        self.rows_per_block = rows_per_block

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, f = batch.sparkSession, self.folders
        if f.done(spark, batch_id):
            return
        facts = f.facts(spark, f.last_committed(spark, batch_id))
        layout, seen_ms = facts.get("states") or self.states.start(spark), facts.get("seen_ms")
        ends = batch.agg(F.max("ts_ms").alias("top"), F.collect_set(self.states.bucket(layout)).alias("touched")).first()

        stored = self.states.parts(spark, layout, ends["touched"]).join(batch.select("key"), "key", "left_semi")
        known = self.states.latest(stored.select("key", "seq", "state", "last_ms"))
        stepped = run_machine(batch, self.machine, plan_blocks(batch, "seq", self.rows_per_block), known, seen_ms)
        f.write(stepped, "stepped", batch_id)
        stepped = spark.read.schema(STEPPED_SCHEMA).parquet(f.at(f"stepped/batch={batch_id}"))
        f.write(emitted(stepped, self.machine), "result", batch_id)

        seen_ms = max((t for t in (seen_ms, ends["top"]) if t is not None), default=None)
        needed = None
        if self.machine.idle_ms is not None and seen_ms is not None:
            needed = F.coalesce(F.col("last_ms") >= seen_ms - self.machine.idle_ms, F.lit(True))
        layout = self.states.update(layout, reached(stepped), ends["touched"], batch_id, needed)
        f.commit(spark, batch_id, {"seen_ms": seen_ms, "states": layout})
        self.states.tidy(spark)


def view_streak_step(views: int, first_seq: int | None, record: dict) -> tuple[int, int | None, dict | None]:
    """Count a key's views since its last click; the fifth gives an alert, later ones give none."""
    if record["side"] == "click":
        return 0, None, None
    if views == STREAK:
        return views, first_seq, None
    first_seq = record["seq"] if views == 0 else first_seq
    alert = {"key": record["key"], "first_seq": first_seq, "view_seq": record["seq"], "ts_ms": record["ts_ms"]}
    return views + 1, first_seq, alert if views + 1 == STREAK else None


def view_streaks(step: Step = view_streak_step, idle_ms: int = STREAK_IDLE_MS) -> StateMachine:
    """The machine behind the alerts; ``step`` sees views and clicks and counts from 0 to 5."""
    reads = ("side",) if step is view_streak_step else None
    return StateMachine(step, ALERT_SCHEMA, 0, tuple(range(STREAK + 1)), idle_ms, reads)


def view_streak_alerts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    step: Step = view_streak_step,
    idle_ms: int = STREAK_IDLE_MS,
    max_files_per_trigger: int | None = None,
    inputs_complete: bool = True,
) -> DataFrame:
    """An alert for each key that views five times without clicking, as a stream; a key idle for a day starts anew."""
    root = new_output_dir(spark, "view_streak_alerts", out_dir)
    views = jobs.topic_stream(spark, table_path(source_dir, VIEW_STREAM), max_files_per_trigger)
    clicks = jobs.topic_stream(spark, table_path(source_dir, CLICK_STREAM), max_files_per_trigger)
    order = InArrivalOrder(root, ("view", "click"), MachineBatches(root, view_streaks(step, idle_ms)))
    jobs.run_through(jobs.stream_arrivals(views, clicks), order, f"{root}/checkpoints/machine", inputs_complete)
    return jobs.read_result(spark, f"{root}/result", ALERT_SCHEMA)
