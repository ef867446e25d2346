"""User code with persistent per-key state over a record stream.

``keyed_transform_stream`` applies a user ``step(state, record)`` to each
key's records in arrival order. ``state`` is the key's JSON-serializable
state (``None`` before the first record); ``step`` returns the new state
(``None`` deletes it) and at most one output row, a dict of the output
columns or ``None``. State lives in Spark's checkpointed state store, so it
survives restarts; each micro-batch bounds how much one key sends to one
task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from joinloom.session import ship_library

Step = Callable[[Any, dict], tuple[Any, dict | None]]

STATE_SCHEMA = T.StructType([T.StructField("state_json", T.StringType()), T.StructField("last_seq", T.LongType())])


def _apply(step: Step, output: T.StructType):
    names = output.fieldNames()

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current, last_seq = (None, None)
        if state.exists:
            text, last_seq = state.get
            current = None if text is None else json.loads(text)
        rows = []
        for pdf in pdfs:
            rows.extend(pdf.to_dict("records"))
        rows.sort(key=lambda r: r["seq"])
        out = []
        for record in rows:
            seq = int(record["seq"])
            if last_seq is not None and seq <= last_seq:
                continue
            last_seq = seq
            record = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in record.items()}
            current, emitted = step(current, record)
            if emitted is not None:
                out.append(tuple(emitted.get(n) for n in names))
        state.update((None if current is None else json.dumps(current), last_seq))
        if out:
            yield pd.DataFrame(out, columns=names, dtype=object)

    return fn


def keyed_transform_stream(records: DataFrame, step: Step, output: T.StructType) -> DataFrame:
    """Apply ``step`` per key in ``seq`` order over a streaming (or static) record DataFrame.

    ``records`` needs ``key`` and ``seq``; replayed copies (a ``seq`` not
    above the key's last one) are skipped. Returns rows of ``output``.
    """
    ship_library(records.sparkSession)
    return records.groupBy("key").applyInPandasWithState(
        _apply(step, output), output, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def changed_value_step(state: Any, record: dict) -> tuple[Any, dict | None]:
    """Example step: pass a record when its value differs from the key's previous record."""
    previous = state["value"] if state is not None else None
    first = state is None
    new_state = {"value": record.get("value")}
    if first or record.get("value") != previous:
        return new_state, {"key": record["key"], "seq": record["seq"], "value": record.get("value"), "ts_ms": record["ts_ms"]}
    return new_state, None
