"""Quality rules, preference ranking, near-duplicates and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from joinloom.llm import near_duplicates as nd
from joinloom.llm import preference_ranking
from joinloom.llm.decontamination import find_leaks
from joinloom.llm.preference_ranking import score_quality
from joinloom.llm.quality_rules import RULES, Rule, fit_votes, judge_quality

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "st", "l")]
SCHEMA = "doc_id long, text string, source string, kept string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


def rows_of(texts):
    return [(i, text, None if i % 3 else "web", "clash") for i, text in enumerate(texts)]


ODD_TEXTS = [None, "", " \t\n ", "one", "a b c a b c a b c", "x\n\nx\ny\nx", "é ü #*$ | <>   z", "word " * 30_000]


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_counts_equal_brute_force(spark):
    texts = [*ODD_TEXTS, *(prose(k, 20 + 13 * k) for k in range(20)), prose(1, 40) + "\n" + prose(1, 40)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    judged = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    for doc_id, text in enumerate(texts):
        row = judged[doc_id]
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == expected_counts(text)
        failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_quality_rejects_each_defect_and_keeps_prose(spark):
    good = [prose(k, 120) for k in range(40)]
    symbols = [" ".join(w + "***" for w in prose(100 + k, 90).split()) for k in range(4)]
    repeats = [prose(200 + k, 60) + " " + " ".join([prose(k, 12)] * 4) for k in range(4)]
    docs = spark.createDataFrame(rows_of(good + symbols + repeats), SCHEMA)
    kept = {r["doc_id"] for r in judge_quality(docs, keep_text=True).where(F.col("kept")).collect()}
    assert kept == set(range(40))


def test_a_rule_that_objects_at_random_rejects_nothing(spark):
    # Each defect shows in two columns; the last rule votes without looking at the text.
    draw = np.random.default_rng(3)
    rules = [Rule(name, "any", f"{name} = 0", f"{name} = 1") for name in ("a", "b", "c", "d", "noise")]
    good = draw.random(20_000) < 0.9
    share_of_good_votes = {True: (0.97, 0.95, 0.98, 0.96, 0.8), False: (0.1, 0.2, 0.15, 0.3, 0.8)}
    votes = np.array([[draw.random() < share for share in share_of_good_votes[bool(g)]] for g in good]).astype(int)
    model = fit_votes(Counter(map(tuple, votes.tolist())), rules)
    # The truth, counted with the classes that the estimate does not see, and with the belief worth 200 votes.
    counted = [((40 + votes[~good, k].sum()) / (200 + (~good).sum()), (160 + votes[good, k].sum()) / (200 + good.sum())) for k in range(5)]
    assert np.allclose(model.accuracy, counted, atol=0.02) and abs(model.prior - good.mean()) < 0.01
    frame = spark.createDataFrame([(1, 1, 1, 1, 0), (0, 0, 0, 1, 1), (0, 1, 1, 1, 1)], [f"vote_{r.name}" for r in rules])
    assert [r["p"] > 0.5 for r in frame.select(model.posterior().alias("p")).collect()] == [True, False, True]


def test_a_lone_objection_rejects_no_document(spark):
    plain = [prose(k, 120) for k in range(60)]
    listed = ["\n".join("* " + prose(50 * k + j, 60) for j in range(6)) for k in range(6)]  # a symbol in each line, few in all
    broken = [prose(900 + k, 90).replace(" ", " # ") for k in range(6)]
    judged = judge_quality(spark.createDataFrame(rows_of(plain + listed + broken), SCHEMA)).collect()
    assert {r["doc_id"] for r in judged if r["vote_symbol_lines"] == 0} == set(range(60, 72))
    assert {r["doc_id"] for r in judged if not r["kept"]} == set(range(66, 72))


def test_quality_of_an_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fit_votes({}, RULES).prior == 0.5


def test_ranking_finds_unseen_junk(spark):
    texts = [prose(k, 100) for k in range(60)] + [" ".join(w + "&&" for w in prose(k, 80).split()) for k in range(60)]
    docs = spark.createDataFrame(rows_of([*texts, None, ""]), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(1, None)], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in score_quality(docs, labels).collect()}
    assert len(scored) == 122 and all(0 <= r["score"] <= 1 for r in scored.values())
    assert all(scored[i]["predicted"] == int(i < 60) for i in range(1, 120, 2))
    unlearnt = score_quality(docs, labels.where("quality = 1")).collect()
    assert {round(r["score"], 6) for r in unlearnt} == {0.7}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_ranking_learns_from_every_labelled_document(spark):
    texts = spark.range(24_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'plain words stand here', 'odd && words && here') AS text")
    labels = texts.selectExpr("doc_id", "IF(doc_id % 2 = 0, 1, 0) AS quality")
    seen = []
    fit = preference_ranking.fit_ranking
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(preference_ranking, "fit_ranking", lambda learnt, *rest: seen.append(learnt) or fit(learnt, *rest))
        scored = score_quality(texts, labels)
    assert seen[0].count() == 24_000
    assert scored.where("predicted = IF(doc_id % 2 = 0, 1, 0)").count() == 24_000


def test_signature_agreement_is_the_weighted_similarity():
    random_ = np.random.default_rng(5)
    a = dict(zip(random_.integers(1, 2**60, 200).tolist(), random_.choice([1, 1, 2, 5, 9], 200).tolist(), strict=True))
    b = {k: max(1, v + int(random_.integers(-2, 4))) for k, v in list(a.items())[:170]}
    true = sum(min(v, b.get(k, 0)) for k, v in a.items()) / sum(max(v, b.get(k, 0)) for k, v in a.items())

    def signature(bag, salt):
        elements = nd.mix(np.array(list(bag), np.uint64) + np.uint64(salt))
        return nd.bag_min_hash(np.zeros(len(bag), int), elements, np.array(list(bag.values())), 120)[0]

    agreed = np.mean([np.mean(signature(a, s) == signature(b, s)) for s in range(60)])
    assert abs(agreed - true) < 0.02


def brute_classes(texts):
    bags = [Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter() for w in
            ((t or "").lower().split() for t in texts)]
    parent = list(range(len(texts)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(bags)):
        for b in range(a):
            if bags[a] and sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return {i: top(i) for i in range(len(texts))}


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [None, "", "same", "Same", "two words", *(prose(k, 60) for k in range(10))]
    for base in (prose(50, 80), prose(51, 200)):
        for _ in range(25):
            words = base.split()
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(len(words))] = pick.choice(WORDS)
            texts.append(" ".join(words))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(docs).collect()}
    assert got == brute_classes(texts)
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_far_variants_of_one_text_keep_every_link(spark):
    pick = random.Random(8)
    base = prose(60, 150).split()
    texts = [" ".join(base)]
    for k in range(150):  # from near to far, some with a common insertion, some cut short
        words = list(base)
        for _ in range(k % 15):
            words[pick.randrange(len(words))] = pick.choice(WORDS)
        if k % 3 == 1:
            words[40:40] = prose(61 + k % 2, 22).split()
        texts.append(" ".join(words[: len(words) - 20 * (k % 7 == 5)]))
    pick.shuffle(texts)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = {r["doc_id"]: r["class_id"] for r in nd.near_duplicates(docs).collect()}
    assert got == brute_classes(texts)
    assert 5 < len(set(got.values())) < len(texts) - 20  # some are linked, many stay apart


def test_groups_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    groups = {r["id"]: r["group"] for r in nd.connected(chain).collect()}
    assert groups == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.fixture
def benchmark(spark):
    # Invented questions.
    items = [
        (1, "A train leaves Arden at 40 km per hour and reaches Belmont after 3 hours. How far is Belmont from the start?"),
        (2, prose(900, 30)),
        (3, "Too short."),
        (4, None),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


def test_leaks_with_changed_numbers_and_names(spark, benchmark):
    question = "A train leaves {} at {} km per hour and reaches {} after {} hours. How far is {} from the start?"
    texts = [
        prose(1, 50) + ". " + question.format("Arden", 40, "Belmont", 3, "Belmont") + " " + prose(2, 50),
        question.format("Corby", 70, "Dunmore", 5, "Dunmore"),
        question.format("Corby", 70, "Dunmore", 5, "Elstow"),  # one name stands for two places
        prose(3, 40) + " " + prose(900, 30),
        prose(4, 300),
        "Too short.",
        None,
        "",
    ]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 1), (1, 1), (3, 2)}
    assert found[0, 1] == 0 and found[1, 1] == 4 and found[3, 2] == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_verbatim_leaks_whatever_their_capitals_and_numbers(spark):
    # Invented questions.
    items = [(1, prose(901, 30)), (2, "Add 3 4 5 6 7 8 9 10 11 12 then halve it.")]
    texts = [prose(5, 40) + " " + prose(901, 30).upper(), prose(901, 30).title(), "add 3 4 5 6 7 8 9 10 11 12 then halve it"]
    found = find_leaks(
        spark.createDataFrame(rows_of(texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["changed_slots"]) for r in found} == {(0, 1, 1, 0), (1, 1, 1, 0), (2, 2, 1, 0)}


def test_leaks_with_changed_numbers_that_carry_letters(spark):
    # Invented questions.
    question = "A train runs {} in {}, how far does it go in {}?"
    docs = spark.createDataFrame(rows_of([question.format("75km", "3h", "7h"), question.format("75km", "3h", "3h")]), SCHEMA)
    items = spark.createDataFrame([(1, question.format("60km", "2h", "5h"))], "item_id long, text string")
    found = {r["doc_id"]: (r["coverage"], r["changed_slots"]) for r in find_leaks(docs, items).collect()}
    assert found == {0: (1, 3), 1: (1, 3)}


def test_leaks_with_other_names_at_the_start_of_sentences(spark):
    # Invented questions.
    question = "{0} has 5 red apples. {0} gives Anna 2 red apples. {1} eats 1 red apple. {0} has how many?"
    texts = [question.format("Ben", "Ben"), question.format("Ben", "Carl")]  # in the second, one name stands for two people
    items = spark.createDataFrame([(1, question.format("Tom", "Tom"))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), items).collect()
    assert [(r["doc_id"], r["coverage"], r["changed_slots"]) for r in found] == [(0, 1, 1)]


def test_leaks_with_words_inserted_or_dropped(spark):
    words = prose(902, 37).split()
    texts = [
        [*words[:12], "A)", *words[12:24], "B)", *words[24:]],
        [*words[:12], *words[13:24], *words[25:]],
        [*words[:12], *prose(6, 60).split(), *words[25:]],  # two passages too far apart to be one question
    ]
    docs = spark.createDataFrame(rows_of([prose(7, 50) + " " + " ".join(t) for t in texts]), SCHEMA)
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: round(37 * r["coverage"]) for r in find_leaks(docs, items).collect()}
    assert found == {0: 37, 1: 35}
