"""The table join equals a record-at-a-time model on random changelogs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from joinloom.operators import table_join
from joinloom.operators.ordered import plan_blocks
from tests.helpers import records

entry = st.tuples(
    st.sampled_from(["view", "click"]),
    st.sampled_from(["a", "b", "guest"]),
    st.one_of(st.none(), st.sampled_from(["x", "y", "null"])),
    st.integers(min_value=0, max_value=50),
)


def _model(log, how):
    """Apply records in seq order, emitting (seq, value, ts) whenever the result is or was live."""
    live = {
        "inner": lambda v, c: v is not None and c is not None,
        "left": lambda v, c: v is not None,
        "outer": lambda v, c: v is not None or c is not None,
    }[how]
    state = {}
    out = {}
    for seq, side, key, value, ts in log:
        v, vts, c, cts = state.get(key, (None, None, None, None))
        before = live(v, c)
        if side == "view":
            v, vts = value, ts
        else:
            c, cts = value, ts
        state[key] = (v, vts, c, cts)
        after = live(v, c)
        if before or after:
            text = f"{'null' if v is None else v}, {'null' if c is None else c}" if after else None
            out[seq] = (key, text, max(t for t in (vts, cts) if t is not None))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    entries=st.lists(entry, min_size=1, max_size=30),
    rows_per_block=st.integers(min_value=1, max_value=40),
    how=st.sampled_from(["inner", "left", "outer"]),
    copies=st.lists(st.integers(min_value=0, max_value=29), max_size=4),
)
def test_table_join_matches_model(spark, entries, rows_per_block, how, copies):
    log = [(i + 1, side, key, value, ts) for i, (side, key, value, ts) in enumerate(entries)]
    views = [(s, k, v, t) for s, side, k, v, t in log if side == "view"]
    clicks = [(s, k, v, t) for s, side, k, v, t in log if side == "click"]
    # Replayed copies of some records land again.
    views += [views[i] for i in copies if i < len(views)]
    clicks += [clicks[i] for i in copies if i < len(clicks)]
    v_df, c_df = records(spark, views), records(spark, clicks)
    blocks = plan_blocks(v_df.select("seq").unionByName(c_df.select("seq")), "seq", rows_per_block)
    got = {r.seq: (r.key, r.value, r.ts_ms) for r in table_join.table_join(v_df, c_df, how, blocks).collect()}
    assert got == _model(log, how)
