"""Quality filtering by weak supervision.

Several simple rules look at each document and vote "good" or "bad", or
abstain. No rule is trusted outright: expectation-maximisation estimates from
all documents how often each rule votes each way on good and on bad text, and
the posterior probability of being good replaces the usual "must pass every
rule" filter. A rule earns trust by agreeing with others on the same defect, so
each defect has several rules, and one that objects against two others is
overruled. Defects are estimated apart from each other: a corpus with one common
defect does not teach the model that all others are harmless.

Everything runs as DataFrame expressions. The estimation needs only the number
of documents per combination of votes, at most ``3 ** len(RULES)`` rows at any
corpus size, and the fitted posterior is again a plain expression.

Rows are handled alike whatever they hold: a null text counts as empty, an
empty table gives an empty result, repeated rows are each judged, and columns
of the input are kept (the result's own columns replace columns of the same
name).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinloom.llm.tables import text_of, written

# White space between words: the blank and the ASCII controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_symbol_runs", "n_symbol_lines", "n_window_copies"]


@dataclass(frozen=True)
class Rule:
    """One voter on a defect: bad when ``bad`` holds, else good when ``good`` holds, else it abstains."""

    name: str
    defect: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("symbol_runs", "symbols", "n_symbol_runs > 0.1 * n_words", "n_symbol_runs <= 0.02 * n_words"),
    Rule("symbol_lines", "symbols", "n_symbol_lines > 0.3 * n_lines", "n_symbol_lines <= 0.1 * n_lines"),
    Rule("repeated_phrases", "repetition", "n_repeat_words > 30 and n_repeat_words > 0.3 * n_words", "n_repeat_words <= 0.1 * n_words"),
    Rule("window_copies", "repetition", "n_window_copies > 0.2 * n_words", "n_window_copies <= 0.05 * n_words"),
    Rule("repeated_lines", "repetition", "n_dup_lines > 2 and n_dup_lines > 0.3 * n_lines", "n_lines > 2 and n_dup_lines <= 0.1 * n_lines"),
    Rule("word_length", "shape", "word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
    Rule("line_length", "shape", "n_words < 2 * n_lines", "n_words >= 5 * n_lines"),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where a lambda inside refers to it."""
    return F.transform(F.array(value), body)[0]


def _three_word_windows(words: Column) -> Column:
    """A hash for each word with the two after it; the last two stand for shorter windows that match nothing."""
    return _let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))


def _words_in_repeats(windows: Column) -> Column:
    """Number of words lying in a window that occurs more than once."""
    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
        return _let(
            F.transform(again, lambda x: x["i"]),
            lambda p: F.size(
                F.array_distinct(F.concat(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2)))
            ),
        )

    return _let(by_hash, covered)


def text_features(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts in ``FEATURES``, all taken over the whole text.

    ``word_chars`` counts characters inside words, ``n_dup_lines`` the lines
    with a word that equal an earlier line, ``n_repeat_words`` the words in
    three-word windows found at least twice, ``n_window_copies`` the windows
    that equal an earlier one. ``n_symbol_runs`` counts unbroken
    runs of symbols, ``n_symbol_lines`` the lines that hold one.
    """
    kept = [c for c in docs.columns if c not in FEATURES]
    text = text_of(text_column)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *kept,
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(f"{SYMBOLS}+")).cast("long").alias("n_symbol_runs"),
        F.array_remove(F.split(text, WORD_GAP), "").alias("_words"),
        lines.alias("_lines"),
    )
    counted = split.select(
        *kept,
        "n_symbols",
        "n_symbol_runs",
        F.when(F.col("n_symbols") > 0, F.size(F.filter("_lines", lambda x: x.rlike(SYMBOLS)))).otherwise(0).cast("long").alias("n_symbol_lines"),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _three_word_windows(F.col("_words")).alias("_windows"),
    )
    copies = (F.size("_windows") - F.size(F.array_distinct("_windows"))).cast("long")
    return (
        counted.withColumn("n_window_copies", copies)
        .withColumn("n_repeat_words", F.when(copies > 0, _words_in_repeats(F.col("_windows"))).otherwise(0).cast("long"))
        .select(*kept, *FEATURES)
    )


def votes(rules: Sequence[Rule] = RULES) -> dict[str, Column]:
    """Per rule a column ``vote_<name>``: 1 good, 0 bad, -1 abstains. Texts without words get no vote."""
    return {
        f"vote_{r.name}": F.when(F.col("n_words") == 0, -1)
        .when(F.expr(r.bad), 0)
        .when(F.expr(r.good), 1)
        .otherwise(-1)
        for r in rules
    }


@dataclass(frozen=True)
class VoteModel:
    """For one defect: the share of text without it, and per rule the chance of a "good" vote on text with and without it."""

    prior: float
    accuracy: tuple[tuple[float, float], ...]
    rules: tuple[Rule, ...]

    def posterior(self) -> Column:
        """Probability that a document with columns ``vote_*`` is free of the defect."""
        log_odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, (bad, good) in zip(self.rules, self.accuracy, strict=True):
            vote = F.col(f"vote_{rule.name}")
            log_odds += (
                F.when(vote == 1, math.log(good / bad)).when(vote == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_votes(
    counts: Mapping[tuple[int, ...], int],
    rules: Sequence[Rule],
    believed_accuracy: float = 0.8,
    belief: float = 0.01,
    rounds: int = 1000,
) -> VoteModel:
    """Estimate the accuracies of one defect's rules from the number of documents per combination of votes.

    Expectation-maximisation alone cannot tell which of its two classes is the
    good one, nor a useful rule from one that objects at random. A belief
    settles both: each rule is taken to be right in ``believed_accuracy`` of
    its votes, and this counts as much as votes on a share ``belief`` of all
    documents. It is also the starting point, where the majority of votes
    decides, and the result when there are no counts. Votes outweigh it where
    rules agree.
    """
    rules = tuple(rules)
    right, wrong = believed_accuracy, 1 - believed_accuracy
    model = VoteModel(0.5, ((wrong, right),) * len(rules), rules)
    total = sum(counts.values())
    weight = max(1.0, belief * total)
    for _ in range(rounds if total else 0):
        good_share = {pattern: _posterior(model, pattern) for pattern in counts}
        accuracy = []
        for k in range(len(rules)):
            bad_votes, good_votes = [wrong * weight, weight], [right * weight, weight]
            for pattern, n in counts.items():
                if pattern[k] >= 0:
                    for votes, share in ((bad_votes, 1 - good_share[pattern]), (good_votes, good_share[pattern])):
                        votes[0] += share * n * pattern[k]
                        votes[1] += share * n
            accuracy.append((bad_votes[0] / bad_votes[1], good_votes[0] / good_votes[1]))
        good_documents = sum(good_share[pattern] * n for pattern, n in counts.items())
        fitted = VoteModel((1 + good_documents) / (total + 2), tuple(accuracy), rules)
        settled = max(abs(a - b) for x, y in zip(fitted.accuracy, model.accuracy, strict=True) for a, b in zip(x, y, strict=True)) < 1e-9
        model = fitted
        if settled:
            break
    return model


def _posterior(model: VoteModel, pattern: tuple[int, ...]) -> float:
    log_odds = math.log(model.prior / (1 - model.prior))
    for vote, (bad, good) in zip(pattern, model.accuracy, strict=True):
        if vote >= 0:
            log_odds += math.log(good / bad) if vote else math.log((1 - good) / (1 - bad))
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, log_odds))))


def probability_good(voted: DataFrame, rules: Sequence[Rule] = RULES) -> Column:
    """Probability that a document is free of every defect, with rule accuracies estimated on ``voted``."""
    patterns = voted.groupBy(*[f"vote_{r.name}" for r in rules]).count().collect()
    good = F.lit(1.0)
    for defect in dict.fromkeys(r.defect for r in rules):
        own = [r for r in rules if r.defect == defect]
        counts = Counter()
        for row in patterns:
            counts[tuple(row[f"vote_{r.name}"] for r in own)] += row["count"]
        good *= fit_votes(counts, own).posterior()
    return good


def judge_quality(
    docs: DataFrame,
    text_column: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
    rules: Sequence[Rule] = RULES,
    keep_text: bool = False,
) -> DataFrame:
    """Every document with its counts, votes, ``p_good``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts too short or too repetitive to be judged (``p_good`` is null); the
    others are kept when ``p_good`` reaches ``min_probability``, and rule
    accuracies are estimated on them. The text itself is part of the result with
    ``keep_text``, which saves joining it back.
    """
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    voted = text_features(docs, text_column).withColumns(votes(rules)).withColumn("base_failed", base_failed)
    voted = written(voted if keep_text else voted.drop(text_column), "quality_votes")
    good = probability_good(voted.where(~F.col("base_failed")), rules)
    judged = voted.withColumn("p_good", F.when(~F.col("base_failed"), good))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))
