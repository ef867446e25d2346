"""Hard negatives for contrastive training, with exact scores from packed integer products.

For every anchor the miner finds its best rows of the same label (positives),
and for every positive the best rows of other labels that score close below it
(negatives). Vectors are integers, so scores are exact and ties are real ties.

Scores come from Kronecker-packed products. A shift makes all components
non-negative, and the same component of several candidates is laid into
separate fields of one wide integer, each field wide enough for a whole inner
product. One multiplication per anchor component then serves all candidates of
the integer, and the fields of the sum are their scores. Doubles hold integers
up to 53 bits exactly, so integers of that width are multiplied as matrices;
vectors with larger components use Python's unbounded integers.

Anchors are compared with all rows, a bounded block of anchors at a time. Each
task reads its share of the rows, keeps the best few per anchor, and a small
aggregation merges the tasks' findings. Labels play no part in how rows are
distributed, so a dominant label costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinloom.llm.tables import written
from joinloom.llm.vectors import is_usable, matrix_of, to_integers
from joinloom.session import ship_library

# Anchors compared at once: at 64 dimensions 16 MB, the size of what each task receives.
ANCHORS_AT_ONCE = 32_768
ROWS_PER_FILE = 65_536
# Scores held at once by a task.
SCORES_AT_ONCE = 1 << 20
EXACT_BITS = 53
WIDE_FIELDS = 64
LOWEST = np.iinfo(np.int64).min

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class PackedRows:
    """Rows packed for exact inner products with anchors whose components lie in ``low..high``."""

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self.low, self.count, dimensions = low, len(rows), rows.shape[1]
        self.width = max(1, (dimensions * (high - low) ** 2).bit_length())
        self.exact = self.width <= EXACT_BITS
        self.fields = EXACT_BITS // self.width if self.exact else WIDE_FIELDS
        rows = self._countable(rows)
        self.sums = rows.sum(axis=1)
        shifted = rows - low
        padded = np.concatenate([shifted, np.zeros((-self.count % self.fields, dimensions), shifted.dtype)])
        self.words = reduce(
            lambda word, field: (word << self.width) + padded[field :: self.fields],
            reversed(range(self.fields)),
            np.zeros_like(padded[:: self.fields]),
        )
        if self.exact:
            self.words = self.words.astype(float)

    def _countable(self, vectors: np.ndarray) -> np.ndarray:
        return vectors if self.exact else vectors.astype(object)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of every anchor (one per row) with every packed row."""
        anchors = self._countable(anchors)
        shifted = anchors - self.low
        sums = (shifted.astype(float) @ self.words.T).astype(np.int64) if self.exact else shifted @ self.words.T
        mask = (1 << self.width) - 1
        fields = [(sums >> (field * self.width)) & mask for field in range(self.fields)]
        products = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : self.count]
        # (a - low)(x - low) summed up, less the terms that the shift added.
        added = anchors.shape[1] * self.low**2 - self.low * (anchors.sum(axis=1)[:, None] + self.sums[None, :])
        return (products - added).astype(np.int64)


class Best:
    """The ``size`` best (score, id) entries of each group: higher scores first, then smaller ids."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.group = self.score = self.id = np.empty(0, np.int64)
        self.least = np.full(groups, LOWEST)  # an entry below its group's value cannot enter

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (
            np.concatenate(pair) for pair in ((self.group, group), (self.score, score), (self.id, ids))
        )
        order = np.lexsort((ids, ~score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.size
        full = place == self.size - 1
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        self.least[group[full]] = score[full]


def _scored(batches: Iterator[pa.RecordBatch], vectors: np.ndarray, bounds: tuple[int, int]) -> Iterator[tuple]:
    """Ids and labels of some rows, the first anchor of a stretch, and the scores between them."""
    for batch in batches:
        rows = matrix_of(batch.column("x"), vectors.shape[1])
        ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
        stretch = max(1, SCORES_AT_ONCE // max(1, min(len(vectors), 1024)))
        for start in range(0, len(rows), stretch):
            part = slice(start, start + stretch)
            packed = PackedRows(rows[part], *bounds)
            for first in range(0, len(vectors), 1024):
                yield ids[part], labels[part], first, packed.scores(vectors[first : first + 1024])


def _best_rows(best: Best) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (best.group, best.score, best.id)], ["g", "score", "id"])


def _merged(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` entries of each group over all tasks, with their rank."""
    order = Window.partitionBy("g").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _mine(rows: DataFrame, anchors: pa.Table, bounds, dimensions, positives, negatives, percents) -> DataFrame:
    """Hard negatives of one block of anchors."""
    context = rows.sparkSession.sparkContext
    anchor_ids, anchor_labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = matrix_of(anchors.column("x").combine_chunks(), dimensions)
    block = context.broadcast((anchor_ids, anchor_labels, vectors))

    def same_label(batches):
        anchor_ids, anchor_labels, vectors = block.value
        best = Best(len(vectors), positives)
        for ids, labels, first, scores in _scored(batches, vectors, bounds):
            some = slice(first, first + len(scores))
            wanted = (scores >= best.least[some, None]) & (anchor_labels[some, None] == labels)
            a, row = np.nonzero(wanted & (anchor_ids[some, None] != ids))
            best.add(a + first, scores[a, row], ids[row])
        yield from _best_rows(best)

    found = _merged(rows.mapInArrow(same_label, "g long, score long, id long"), positives).toArrow()
    group, rank, score, partner = (found.column(c).to_numpy() for c in ("g", "rank", "score", "id"))
    limit = np.full((len(vectors), positives), LOWEST)
    limit[group, rank - 1] = score
    thresholds = context.broadcast(limit)
    low, high = percents

    def other_labels(batches):
        anchor_ids, anchor_labels, vectors = block.value
        limit = thresholds.value
        best = Best(limit.size, negatives)
        # The scores that some positive of the anchor still lets in.
        present = limit != LOWEST
        top = np.where(present, limit * high // 100, LOWEST).max(axis=1)
        floor = np.where(present, -(-limit * low // 100), np.iinfo(np.int64).max)
        for ids, labels, first, scores in _scored(batches, vectors, bounds):
            some = slice(first, first + len(scores))
            least = np.maximum(floor[some], best.least.reshape(limit.shape)[some])
            wanted = (scores >= least.min(axis=1)[:, None]) & (scores <= top[some, None])
            a, row = np.nonzero(wanted & (anchor_labels[some, None] != labels))
            score = scores[a, row][:, None]
            fits = (score >= least[a]) & (100 * score <= high * limit[some][a]) & present[some][a]
            entry, positive = np.nonzero(fits)
            best.add((a[entry] + first) * positives + positive, score[entry, 0], ids[row[entry]])
        yield from _best_rows(best)

    pairs = rows.sparkSession.createDataFrame(
        pa.table({"g": group * positives + rank - 1, "anchor_id": anchor_ids[group], "positive_id": partner, "positive_score": score})
    )
    mined = _merged(rows.mapInArrow(other_labels, "g long, score long, id long"), negatives)
    joined = mined.join(F.broadcast(pairs), "g").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
    result = written(joined, "hard_negatives")
    block.unpersist()
    thresholds.unpersist()
    return result


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    percents: tuple[int, int] = (80, 100),
    scale: int = 256,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its best ``positives``.

    A score is the inner product of two vectors whose components became
    ``floor(scale * component)``. A negative scores between ``percents`` of the
    positive's score. Higher scores come first, ties by smaller id; ``rank``
    counts from 1 for each anchor and positive. ``is_anchor`` is a condition on
    the columns of ``vectors``.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part. Of rows with the same id the one with the smallest label,
    then vector, counts. A shorter vector is taken to end in zeros. An anchor
    without partners, and an empty table, give no rows. Other columns are
    ignored. A hundred times a score must fit a 64-bit integer.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(
            F.col(label_column).cast("long").alias("label"),
            to_integers(vector_column, scale).alias("x"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ).alias("row"),
    )
    files = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // ROWS_PER_FILE))
    rows = written(usable.repartition(files, "id").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "integer_vectors")
    facts = rows.agg(
        F.min(F.array_min("x")).alias("low"),
        F.max(F.array_max("x")).alias("high"),
        F.max(F.size("x")).alias("dimensions"),
        F.count_if("is_anchor").alias("anchors"),
    ).first()
    blocks = -(-facts["anchors"] // anchors_at_once)
    bounds = (min(0, facts["low"] or 0), max(0, facts["high"] or 0))
    results = []
    for block in range(blocks):
        chosen = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        anchors = chosen.select("id", "label", "x").toArrow()
        if anchors.num_rows:
            results.append(_mine(rows, anchors, bounds, facts["dimensions"], positives, negatives, percents))
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], RESULT)
