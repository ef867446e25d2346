"""The window join with eager padding and the gate equal a direct model on random streams."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from joinloom.operators import window_join
from joinloom.operators.ordered import plan_blocks
from tests.helpers import records

W = 10

entry = st.tuples(
    st.sampled_from(["view", "click"]),
    st.sampled_from(["a", "guest"]),
    st.sampled_from(["p", "q", "annulled"]),
    st.integers(min_value=0, max_value=40),
)


def _outer_model(log):
    views = [r for r in log if r[1] == "view"]
    clicks = [r for r in log if r[1] == "click"]
    rows = set()
    for vs, _, vk, vv, vt in views:
        partners = [c for c in clicks if c[2] == vk and abs(c[4] - vt) <= W]
        for cs, _, _, cv, ct in partners:
            rows.add((vk, vs, cs, f"{vv}, {cv}", max(vt, ct)))
        if not any(c[0] < vs for c in partners):
            rows.add((vk, vs, None, f"{vv}, null", vt))
    for cs, _, ck, cv, ct in clicks:
        if not any(v[2] == ck and v[0] < cs and abs(v[4] - ct) <= W for v in views):
            rows.add((ck, None, cs, f"null, {cv}", ct))
    return rows


def _gated_model(log):
    views = [r for r in log if r[1] == "view"]
    clicks = [r for r in log if r[1] == "click"]
    gate_rows = []
    for cs, _, ck, cv, ct in clicks:
        partners = [v for v in views if v[2] == ck and abs(v[4] - ct) <= W]
        for vs, _, _, vv, vt in partners:
            gate_rows.append(((max(vs, cs), min(vs, cs)), (ck, vs, cs, f"{vv}, {cv}", max(vt, ct))))
        if not any(v[0] < cs for v in partners):
            gate_rows.append(((cs, cs), (ck, None, cs, f"null, {cv}", ct)))
    kept, armed = set(), {}
    for _, row in sorted(gate_rows, key=lambda x: (x[1][0], x[0])):
        arm = "null" in row[3]
        if not arm and not armed.get(row[0], False):
            kept.add(row)
        armed[row[0]] = arm
    return kept


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.lists(entry, min_size=1, max_size=30), rows_per_block=st.integers(min_value=1, max_value=40))
def test_window_join_and_gate_match_model(spark, entries, rows_per_block):
    log = [(i + 1, side, key, value, ts) for i, (side, key, value, ts) in enumerate(entries)]
    views = records(spark, [(s, k, v, t) for s, side, k, v, t in log if side == "view"])
    clicks = records(spark, [(s, k, v, t) for s, side, k, v, t in log if side == "click"])
    outer = window_join.window_join(views, clicks, "outer", W)
    assert {tuple(r) for r in outer.collect()} == _outer_model(log)
    blocks = plan_blocks(views.select("seq").unionByName(clicks.select("seq")), "seq", rows_per_block)
    gated = window_join.gated_join(views, clicks, W, blocks=blocks).where("NOT armed AND NOT prev_armed")
    assert {tuple(r) for r in gated.select(*window_join.OUTPUT_COLUMNS).collect()} == _gated_model(log)
