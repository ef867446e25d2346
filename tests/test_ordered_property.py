"""The blocked ordered scan equals a record-at-a-time model on random keyed input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from joinloom.operators.ordered import Scan, plan_blocks, prefix_scan

KEYS = ["a", "b", "guest"]

record = st.tuples(
    st.sampled_from(KEYS),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
)


def _model(rows):
    """Per key in seq order: last non-null value before, next seq after, running sum and max (inclusive)."""
    out = {}
    by_key = {}
    for seq, key, value in sorted(set(rows)):
        by_key.setdefault(key, []).append((seq, value))
    for key, items in by_key.items():
        last = None
        total = 0
        best = None
        for i, (seq, value) in enumerate(items):
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            total += value if value is not None else 0
            if value is not None:
                best = value if best is None else max(best, value)
            out[seq] = (last, nxt, total, best)
            if value is not None:
                last = value
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    records=st.lists(record, min_size=1, max_size=40),
    copies=st.lists(st.integers(min_value=0, max_value=39), max_size=5),
    rows_per_block=st.integers(min_value=1, max_value=50),
)
def test_blocked_scan_matches_model(spark, records, copies, rows_per_block):
    rows = [(i * 3 + 1, key, value) for i, (key, value) in enumerate(records)]
    # Replayed copies repeat whole rows.
    rows += [rows[c] for c in copies if c < len(rows)]
    df = spark.createDataFrame(rows, "seq long, key string, value long")
    blocks = plan_blocks(df, "seq", rows_per_block)
    scanned = prefix_scan(
        df,
        ["key"],
        ["seq"],
        [
            Scan("last_before", F.col("value"), "last", include_current=False),
            Scan("next_seq", F.col("seq"), "next", include_current=False),
            Scan("running", F.col("value"), "sum"),
            Scan("best", F.col("value"), "max"),
        ],
        blocks,
        dedupe_on=["seq"],
    )
    got = {r.seq: (r.last_before, r.next_seq, r.running, r.best) for r in scanned.collect()}
    assert len(got) == len({r[0] for r in rows})
    assert got == _model(rows)
