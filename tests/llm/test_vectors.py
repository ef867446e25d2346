"""Hard negatives, whitening and fingerprints against plain single-process versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from joinloom.llm.fingerprints import PrefixHashes, fingerprint_texts, likeness
from joinloom.llm.hard_negatives import PackedRows, mine_hard_negatives
from joinloom.llm.succession import with_next_text
from joinloom.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, label int, id string, x string, rank int"


def vectors(seed: int, rows: int, dimensions: int = 6, labels: int = 3) -> list[tuple]:
    """Random vectors with ties, copies, unusable rows and columns of clashing names."""
    draw = np.random.default_rng(seed)
    made = [
        (i, [float(c) for c in np.round(draw.normal(size=dimensions), 1)], int(draw.integers(labels)), "clash", None, 7)
        for i in range(rows)
    ]
    made += [(rows + i, made[0][1], i % labels, None, None, None) for i in range(20)]
    made += [(None, made[0][1], 0, None, None, None), (900, None, 0, None, None, None), (901, [], 0, None, None, None)]
    made += [(902, made[1][1], None, None, None, None), (903, [1.0, None] + [0.0] * (dimensions - 2), 1, None, None, None)]
    made += [(904 + k, [bad] + [0.0] * (dimensions - 1), 1, None, None, None) for k, bad in enumerate((math.nan, math.inf, -math.inf))]
    return made


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]


def mined_plainly(rows: list[tuple], scale: int = 256) -> set[tuple]:
    """Every anchor (even ids) scored against every row, one by one."""
    known = {r[0]: ([math.floor(scale * float(np.float32(c))) for c in r[1]], r[2]) for r in usable(rows) if r[0] is not None and r[2] is not None}
    found = set()
    for anchor, (a, label) in known.items():
        if anchor % 2:
            continue
        scored = sorted((-sum(p * q for p, q in zip(a, x, strict=True)), other, its) for other, (x, its) in known.items() if other != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [s for s in scored if s[2] != label and -80 * minus <= -100 * s[0] <= -100 * minus][:5]
            found |= {(anchor, positive, rank, other, -minus, -score) for rank, (score, other, _) in enumerate(close, 1)}
    return found


@pytest.mark.parametrize("anchors_at_once", [32_768, 20])
def test_hard_negatives_equal_scoring_every_pair(spark, anchors_at_once):
    rows = vectors(1, 150)
    frame = spark.createDataFrame(rows + rows[:3], VECTORS)
    result = mine_hard_negatives(frame, F.col("vec_id") % 2 == 0, anchors_at_once=anchors_at_once)
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == mined_plainly(rows) and found


def test_hard_negatives_of_nothing(spark):
    frame = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(frame, F.lit(True)).collect() == []
    alone = spark.createDataFrame(vectors(1, 1)[:1], VECTORS)
    assert mine_hard_negatives(alone, F.lit(True)).collect() == []


@pytest.mark.parametrize("largest", [1, 300, 40_000, 1_000_000_000])
def test_packed_products_are_exact(largest):
    draw = np.random.default_rng(2)
    rows, anchors = draw.integers(-largest, largest + 1, (77, 5)), draw.integers(-largest, largest + 1, (9, 5))
    assert (PackedRows(rows, -largest, largest).scores(anchors) == anchors @ rows.T).all()


def test_whitening_equals_numpy(spark):
    rows = vectors(3, 300)
    result = whiten(spark.createDataFrame(rows, VECTORS), components=4).collect()
    integers = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in r[1]] for r in usable(rows)])
    fit = np.unique(integers, axis=0)
    n, centred = len(fit), integers - fit.mean(axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert len(result) == len(integers)
    order = {r[0]: k for k, r in enumerate(usable(rows))}
    white = np.array([r["whitened"] for r in result])
    expected = expected[[order[r["vec_id"]] for r in result]]
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(result[0]["explained"], variance[::-1][:4] / variance.sum())
    assert all(r["identity_error"] < 1e-9 and r["n"] == n for r in result)
    sums = [int(s) for s in fit.sum(axis=0)]
    for r in result[:50]:
        x = integers[order[r["vec_id"]]]
        assert int(r["deviation"]) == sum((n * int(c) - s) ** 2 for c, s in zip(x, sums, strict=True))


def test_whitening_of_few_and_of_huge_vectors(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    same = spark.createDataFrame([(k, [1.0, 2.0], 0, None, None, None) for k in range(3)], VECTORS)
    assert [(r["n"], r["whitened"], int(r["deviation"])) for r in whiten(same).collect()] == [(1, [], 0)] * 3
    far = spark.createDataFrame([(k, [k * 1e15, -k * 1e15, float(k % 2)], 0, None, None, None) for k in range(4)], VECTORS)
    result = whiten(far).collect()
    assert len(result) == 4 and all(r["identity_error"] < 1e-6 for r in result)


def test_prefix_hashes_answer_any_span():
    draw = random.Random(4)
    for _ in range(200):
        a, b = ("".join(draw.choice("ab\0é") for _ in range(draw.randrange(40))) for _ in range(2))
        x, y = PrefixHashes(a), PrefixHashes(b)
        i, j = draw.randrange(len(a) + 1), draw.randrange(len(b) + 1)
        same = 0
        while i + same < len(a) and j + same < len(b) and a[i + same] == b[j + same]:
            same += 1
        assert x.common_extension(i, y, j) == same


def test_long_texts_hash_like_their_parts():
    text = "".join(chr(33 + (k * k) % 90) for k in range(50_000))
    whole, part = PrefixHashes(text), PrefixHashes(text[17_000:40_000])
    assert whole.equal(17_000, part, 0, 23_000) and not whole.equal(17_001, part, 0, 22_999)


def test_likeness_measures_common_beginnings_and_endings():
    draw = random.Random(5)
    text = "".join(draw.choice("abcdefgh ") for _ in range(5_000))

    def compare(a, b):
        return likeness(PrefixHashes(a).fingerprint(), PrefixHashes(b).fingerprint())

    assert compare(text, text) == compare("", "") == 1.0
    assert compare(text, "") == compare("abc", "xyz") == 0.0
    assert 0.6 < compare(text, text[:3_750] + text[:1_250]) <= 0.75
    assert 0.8 < compare(text, text[:2_000] + "XYZ" + text[2_000:]) < 1
    assert 0.4 < compare(text, text[:2_500]) <= 0.5
    assert compare(text, text[::-1]) < 0.1


def test_fingerprints_keep_rows_and_other_columns(spark):
    rows = [(1, "same text", "x"), (1, "same text", "y"), (None, None, None), (3, "", "z"), (4, "long " * 100_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, likeness string")
    found = {}
    for r in fingerprint_texts(frame.withColumn("other", F.lit("")), ["text", "other"], [("likeness", "text", "other")]).collect():
        found.setdefault(r["doc_id"], set()).add((r["text"], r["likeness"]))
    assert len(found[1]) == 1 and found[None] == found[3] and {like for _, like in found[3]} == {1.0}
    assert {like for _, like in found[4]} == {0.0}
    assert fingerprint_texts(frame.limit(0), ["text"]).collect() == []


@pytest.mark.parametrize("rows_per_stretch", [3, 20_000])
def test_every_document_meets_the_next(spark, rows_per_stretch):
    ids = random.Random(6).sample(range(-1_000, 1_000), 60)
    texts = {i: None if i % 9 == 0 else f"text {i}" for i in ids}
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, stretch int").repartition(5)
    ids.sort()
    expected = {(i, texts[i] or "", texts[after] or "") for i, after in zip(ids, ids[1:] + ids[:1], strict=True)}
    result = with_next_text(frame, rows_per_stretch=rows_per_stretch).collect()
    assert {tuple(r) for r in result} == expected and len(result) == len(ids)
    assert with_next_text(frame.limit(0)).collect() == []
    assert [tuple(r) for r in with_next_text(frame.where(F.col("doc_id") == ids[1])).collect()] == [(ids[1], texts[ids[1]] or "", texts[ids[1]] or "")]
