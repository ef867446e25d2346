"""State machines written by the user, run over each key's records in arrival order.

A machine's ``step(state, kept, record)`` returns the next state, the value to
keep, and one output row (a dict) or None. The *state* steers the machine. What
is *kept* is only carried along: a step may store it and put it into a row, but
must not decide anything by it. Both are plain JSON values.

Records stream through a task in order, so a key never has to fit into memory.
If a machine names all its ``states``, a busy key need not stay in one task
either: its records are cut into blocks, each block is first run from every
possible state at once to learn where it leads, these effects are chained from
block to block, and then every block runs from its true state.

With ``idle_ms`` a key starts anew once the greatest event time among all
earlier records is more than that above the greatest of its own.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from joinloom.operators.keyed import with_max_seen
from joinloom.operators.ordered import BLOCK, WHOLE_KEY, Blocks, Scan, plan_blocks, prefix_scan, split_busy_keys
from joinloom.session import ship_library, written_once

Step = Callable[[Any, Any, dict], tuple[Any, Any, dict | None]]

# A key's state after its record ``seq``; ``last_ms`` is the greatest event time of its records.
STATE_SCHEMA = "key string, seq long, state string, last_ms long"
STEPPED_SCHEMA = f"{STATE_SCHEMA}, row string"
BLOCK_SCHEMA = f"key string, {BLOCK} int, state string"


@dataclass(frozen=True)
class StateMachine:
    """A step function, the columns of its rows, its first state and, if they are few, all its states.

    ``reads`` names the columns that the step reads besides ``key``, ``seq`` and ``ts_ms``; None stands for all.
    """

    step: Step
    output: T.StructType
    start: Any = None
    states: tuple | None = None
    idle_ms: int | None = None
    reads: tuple[str, ...] | None = None

    def advance(self, state: Any, kept: Any, record: dict) -> tuple[Any, Any, dict | None]:
        """One step, or the state that a row without an event brings along."""
        if record["_state"] is not None:
            return *json.loads(record["_state"]), None
        if record["_idle"]:
            state, kept = self.start, None
        return self.step(state, kept, record)


def _table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _run(machine: StateMachine):
    """Run sorted records; gives the emitted rows and the state at the end of each key or block."""
    schema = pa.schema(
        [("key", pa.string()), ("seq", pa.int64()), ("state", pa.string()), ("last_ms", pa.int64()), ("row", pa.string())]
    )

    def ending(record: dict, state: Any, kept: Any) -> dict:
        times = [t for t in (record["_own"], record["ts_ms"]) if t is not None]
        return {"key": record["key"], "seq": record["seq"], "state": json.dumps([state, kept]), "last_ms": max(times, default=None)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, kept = None, machine.start, None
        for batch in batches:
            out = []
            for record in batch.to_pylist():
                if last is not None and (record["key"], record[BLOCK]) != (last["key"], last[BLOCK]):
                    out.append(ending(last, state, kept))
                    state, kept = machine.start, None
                state, kept, row = machine.advance(state, kept, record)
                if row is not None:
                    out.append({"key": record["key"], "seq": record["seq"], "row": json.dumps(row)})
                last = record
            yield _table(out, schema)
        if last is not None:
            yield _table([ending(last, state, kept)], schema)

    return run


def _effects(machine: StateMachine):
    """For each block of sorted records: where it leads from every state, and what is kept (nothing new: ``same``)."""
    schema = pa.schema([("key", pa.string()), (BLOCK, pa.int32()), ("state", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        untouched = object()
        group, paths, path_of = None, [], []

        def effect() -> dict:
            ends = [{"state": s, "same": k is untouched, "kept": None if k is untouched else k} for s, k in paths]
            return {"key": group[0], BLOCK: group[1], "state": json.dumps([ends[p] for p in path_of])}

        for batch in batches:
            out = []
            for record in batch.to_pylist():
                if (record["key"], record[BLOCK]) != group:
                    if group is not None:
                        out.append(effect())
                    group = (record["key"], record[BLOCK])
                    paths, path_of = [(s, untouched) for s in machine.states], list(range(len(machine.states)))
                moved = [machine.advance(s, k, record)[:2] for s, k in paths]
                paths = [m for i, m in enumerate(moved) if m not in moved[:i]]  # paths that met go on as one
                path_of = [paths.index(moved[p]) for p in path_of]
            yield _table(out, schema)
        if group is not None:
            yield _table([effect()], schema)

    return run


def _chain(machine: StateMachine):
    """The state in which each block begins, from the sorted effects of a key's blocks."""
    schema = pa.schema([("key", pa.string()), (BLOCK, pa.int32()), ("state", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, kept = None, machine.start, None
        for batch in batches:
            out = []
            for block in batch.to_pylist():
                if block["key"] != key:
                    key, state, kept = block["key"], machine.start, None
                out.append({"key": key, BLOCK: block[BLOCK], "state": json.dumps([state, kept])})
                end = json.loads(block["state"])[machine.states.index(state)]
                state, kept = end["state"], kept if end["same"] else end["kept"]
            yield _table(out, schema)

    return run


def _sorted(df: DataFrame, *then: str) -> DataFrame:
    """Rows of a key and, with ``then``, of a block in one partition, in order; rows without ``seq`` come first."""
    near = ["key"] if BLOCK in then else ["key", BLOCK]
    return df.repartition(*near).sortWithinPartitions(*near, *then)


def run_machine(
    records: DataFrame,
    machine: StateMachine,
    blocks: Blocks | None = None,
    states: DataFrame | None = None,
    seen_ms: int | None = None,
) -> DataFrame:
    """Run ``machine`` over ``records`` (``key``, ``seq``, ``ts_ms`` and any columns that its step reads).

    ``states`` (``STATE_SCHEMA``) are the states that keys have reached before,
    and ``seen_ms`` is the greatest event time so far. Copies of a record
    (equal ``seq``) count once. ``emitted`` and ``reached`` read the result.
    """
    ship_library(records.sparkSession)
    if blocks is None:
        blocks = plan_blocks(records, "seq")
    if machine.reads is not None:
        records = records.select(*dict.fromkeys(["key", "seq", "ts_ms", *machine.reads]))
    seen = F.greatest(F.col("max_seen_ms"), F.lit(seen_ms).cast("long"))
    rows = with_max_seen(records, blocks).withColumn("_seen", seen).withColumn("_state", F.lit(None).cast("string"))
    # With several blocks each of the following steps reads its rows more than once.
    several = blocks.count > 1
    if several:
        rows = written_once(rows, "machine_records")
    if states is not None:
        known = states.select("key", "seq", F.col("last_ms").alias("ts_ms"), F.col("state").alias("_state"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = prefix_scan(rows, ["key"], ["seq"], [Scan("_own", F.col("ts_ms"), "max", include_current=False)], blocks)
    idle = F.lit(False) if machine.idle_ms is None else F.coalesce(F.col("_seen") - F.col("_own") > machine.idle_ms, F.lit(False))
    rows = rows.withColumn("_idle", idle).drop("_seen", "max_seen_ms")
    if machine.states is None or not several:
        rows = rows.withColumn(BLOCK, F.lit(WHOLE_KEY))
    else:
        rows = split_busy_keys(written_once(rows, "machine_records"), ["key"], "seq", blocks)
        effects = _sorted(rows.where(F.col(BLOCK) != WHOLE_KEY), "seq").mapInArrow(_effects(machine), BLOCK_SCHEMA)
        begins = _sorted(effects, BLOCK).mapInArrow(_chain(machine), BLOCK_SCHEMA)
        rows = rows.unionByName(begins.withColumnRenamed("state", "_state"), allowMissingColumns=True)
    return _sorted(rows, "seq").mapInArrow(_run(machine), STEPPED_SCHEMA)


def emitted(stepped: DataFrame, machine: StateMachine) -> DataFrame:
    """The rows that the machine's steps gave."""
    rows = stepped.where(F.col("row").isNotNull())
    return rows.select(F.from_json("row", machine.output).alias("r")).select("r.*")


def reached(stepped: DataFrame) -> DataFrame:
    """The state of each key after its last record (``STATE_SCHEMA``)."""
    ends = stepped.where(F.col("state").isNotNull()).groupBy("key").agg(F.max(F.struct("seq", "state", "last_ms")).alias("end"))
    return ends.select("key", "end.*")
