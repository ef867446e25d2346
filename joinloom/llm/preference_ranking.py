"""A quality score learnt from preferences.

Labels say which documents are good, not how good. So the model learns from
pairs: of a good and a bad document, the good one should score higher
(Bradley-Terry). The probability of that is the logistic function of the score
difference, which makes fitting a logistic regression on feature differences.
The cut between good and bad is then a quantile of the scores.

The model is fitted on all labelled documents. Scoring is a plain expression
over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinloom.llm.quality_rules import text_features
from joinloom.session import written_once

# What the score sees of a text: shares on a logarithmic scale, so that a little of a defect already counts.
SIGNALS = {
    "symbols": "ln(1 + 100 * n_symbols / greatest(n_words, 1))",
    "repeats": "ln(1 + 100 * n_repeat_words / greatest(n_words, 1))",
    "many_repeats": "ln(1 + n_repeat_words)",
    "copied_lines": "ln(1 + 100 * n_dup_lines / greatest(n_lines, 1))",
    "word_length": "abs(word_chars / greatest(n_words, 1) - 5.5)",
    "words": "ln(1 + n_words)",
    "line_length": "ln(1 + n_words / greatest(n_lines, 1))",
}
THRESHOLD = 0.7
# About how many documents of the rarer kind each document is compared with.
PARTNERS = 8
# Share of the labelled documents by which the estimated place of the cut may be off before it is counted exactly.
CUT_MARGIN = 1e-4


def raw_score(weights: tuple[float, ...]) -> Column:
    """The weighted sum of the signals."""
    return sum((F.lit(w) * F.col(name) for w, name in zip(weights, SIGNALS, strict=True)), F.lit(0.0))


@dataclass(frozen=True)
class RankingModel:
    """Weights of the signals, and the raw score that becomes ``THRESHOLD``."""

    weights: tuple[float, ...]
    cut: float

    def score(self) -> Column:
        """Score between 0 and 1 from the columns of ``SIGNALS``."""
        raw = raw_score(self.weights)
        return 1 / (1 + F.exp(-(raw - F.lit(self.cut)) - F.lit(float(np.log(THRESHOLD / (1 - THRESHOLD))))))


def _preferences(learnt: DataFrame, rarer: int, seed: int = 7) -> DataFrame:
    """Signal differences ``x`` between good and bad documents, each pair also with its sides swapped (``first`` = 0).

    All documents are dealt at random into groups with about ``PARTNERS`` of the rarer
    kind each, and every pair within a group counts. So the pairs grow with the documents.
    """
    group = F.floor(F.rand(seed) * max(1, rarer // PARTNERS)).alias("_group")
    dealt = written_once(learnt.select("_good", *SIGNALS, group), "labelled_signals")
    better, worse = dealt.where("_good").alias("a"), dealt.where(~F.col("_good")).alias("b")
    differences = F.array(*[F.col(f"a.{name}") - F.col(f"b.{name}") for name in SIGNALS])
    pairs = better.join(worse, "_group").select(differences.alias("d"), F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("first"))
    return pairs.select("first", array_to_vector(F.transform("d", lambda v: v * (2 * F.col("first") - 1))).alias("x"))


def fit_ranking(learnt: DataFrame) -> RankingModel:
    """Fit on the signals of all labelled documents (``_good`` and the columns of ``SIGNALS``).

    The cut is the quantile of their scores that leaves the labelled share of
    bad documents below it. Without documents of both kinds all weights are
    zero and every score equals the threshold.
    """
    counts = learnt.agg(F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad")).first()
    good, bad = counts["good"], counts["bad"]
    if not good or not bad:
        return RankingModel((0.0,) * len(SIGNALS), 0.0)
    logistic = LogisticRegression(featuresCol="x", labelCol="first", fitIntercept=False, regParam=1e-3)
    weights = tuple(logistic.fit(_preferences(learnt, min(good, bad))).coefficients.toArray().tolist())
    return RankingModel(weights, _cut(learnt.select(raw_score(weights).alias("raw")), bad, good + bad))


def _cut(scores: DataFrame, below: int, count: int) -> float:
    """The middle between the scores at the places ``below`` and ``below + 1`` in rising order, counted from 1.

    Estimated quantiles enclose both places, and the few scores between them are counted.
    """
    places = [max(0.0, below / count - 2 * CUT_MARGIN), min(1.0, (below + 1) / count + 2 * CUT_MARGIN)]
    low, high = scores.approxQuantile("raw", places, CUT_MARGIN)
    lower = scores.where(F.col("raw") < low).count()
    near = scores.where(F.col("raw").between(low, high)).groupBy("raw").count()
    up_to = lower + F.sum("count").over(Window.orderBy("raw"))
    ends = near.select("raw", up_to.alias("up_to")).agg(*[F.min(F.when(F.col("up_to") >= below + i, F.col("raw"))) for i in (0, 1)])
    return float(np.mean(ends.first()))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Every document's ``score`` (0 to 1) and ``predicted`` label (1 from ``THRESHOLD`` on).

    All documents in ``labels`` are learnt from, and only these. Null labels are left out. Null and empty
    texts are scored like any other text, repeated rows each, and an empty
    table gives no rows. Of the other columns only the id is kept.
    """
    signals = [F.expr(s).cast("double").alias(name) for name, s in SIGNALS.items()]
    texts = written_once(text_features(docs.select(id_column, text_column), text_column).select(id_column, *signals), "signals")
    known = labels.where(F.col(label_column).isNotNull()).select(id_column, (F.col(label_column) == 1).alias("_good"))
    model = fit_ranking(texts.join(known, id_column))
    scored = texts.select(id_column, model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
