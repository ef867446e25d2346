"""Whitening of embeddings, from variances alone.

The covariance of two dimensions follows from three variances (polarisation):
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So one pass sums the squares of
every centred dimension and of every sum of two dimensions. Components are
integers and so are these sums; they are exact, and nothing depends on how rows
are spread over tasks.

Values are centred on the integer next to their mean before they are squared.
The fraction left over is known exactly too and is taken off in unbounded
integers, so each covariance is rounded once, at the end. Each task sends one
number per pair of dimensions, whatever it read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.tables import written
from joinloom.llm.vectors import is_usable, matrix_of, to_integers
from joinloom.session import ship_library

EXACT_SUM = pa.decimal128(38, 0)
# Components whose variance is below this share of the total are rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: values less ``centre`` and ``rest / n`` are projected on ``components``.

    ``rest`` holds the sums of the centred fit rows, so ``centre + rest / n`` is the mean.
    ``components`` has one scaled eigenvector per column, the largest variance first.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    missing: int

    def centred(self, vectors: pa.Array) -> np.ndarray:
        return matrix_of(vectors, len(self.centre), self.missing) - self.centre

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred - self.rest / self.n) @ self.components

    def deviations(self, centred: np.ndarray) -> list[int]:
        """Sum over dimensions of the squares of ``n * x`` less the column sum, exact."""
        most = (self.n * int(np.abs(centred).max(initial=0)) + int(np.abs(self.rest).max())) ** 2 * centred.shape[1]
        scaled = self.n * _exact(centred, most) - self.rest
        return (scaled * scaled).sum(axis=1).tolist()


def _exact(values: np.ndarray, largest_sum: int) -> np.ndarray:
    """``values`` in a type whose sums stay exact up to ``largest_sum``."""
    return values if largest_sum < 1 << 63 else values.astype(object)


def _sums(rows: DataFrame, task, schema: str) -> dict[tuple, int | float]:
    """Per-task sums of ``task(batches)`` rows (i, j, value), added up; one value per (i, j)."""
    totals = rows.mapInArrow(task, schema).groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(r["i"], r["j"]): r["value"] for r in totals.collect()}


def _entries(i, j, values: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, kind)], ["i", "j", "value"])


def _column_sums(fit: DataFrame, width: int, missing: int) -> list[int]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            values = matrix_of(batch.column("x"), width, missing)
            total += _exact(values, len(values) * int(np.abs(values).max(initial=0))).sum(axis=0)
        yield _entries(range(width), [0] * width, [Decimal(int(t)) for t in total], EXACT_SUM)

    sums = _sums(fit, task, "i int, j int, value decimal(38,0)")
    return [int(sums[i, 0]) for i in range(width)]


def _square_sums(fit: DataFrame, centre: np.ndarray, missing: int) -> dict[tuple[int, int], int]:
    """Sum of squares of each centred dimension (i, i) and of each sum of two dimensions (i, j)."""
    width = len(centre)
    first, second = np.triu_indices(width)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(first), object)
        for batch in batches:
            values = matrix_of(batch.column("x"), width, missing) - centre
            values = np.ascontiguousarray(_exact(values, len(values) * 4 * int(np.abs(values).max(initial=0)) ** 2).T)
            at = 0
            for i in range(width):
                pairs = values[i:] + values[i]
                pairs[0] = values[i]
                total[at : at + len(pairs)] += (pairs * pairs).sum(axis=1)
                at += len(pairs)
        yield _entries(first, second, [Decimal(int(t)) for t in total], EXACT_SUM)

    return {pair: int(v) for pair, v in _sums(fit, task, "i int, j int, value decimal(38,0)").items()}


def covariance(n: int, rest: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances (divisor ``n``) from the sums of centred values and of their squares, each rounded once."""
    width = len(rest)
    matrix = np.empty((width, width))
    variance = [n * squares[i, i] - rest[i] ** 2 for i in range(width)]  # times n squared, as all below
    for i in range(width):
        matrix[i, i] = variance[i] / n**2
        for j in range(i + 1, width):
            of_sum = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (of_sum - variance[i] - variance[j]) / (2 * n**2)
    return matrix


def fit_whitening(fit: DataFrame, components: int = 16, missing: int = 0) -> Whitening | None:
    """The whitening of the integer vectors ``x`` of ``fit``; None when it has no rows.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    facts = fit.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    n = facts["n"]
    if not n:
        return None
    sums = _column_sums(fit, facts["width"], missing)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre, strict=True)]
    centre_array = np.array(centre, np.int64)
    matrix = covariance(n, rest, _square_sums(fit, centre_array, missing))
    variance, directions = np.linalg.eigh(matrix)
    total = float(np.trace(matrix))
    largest = [k for k in np.argsort(-variance) if variance[k] > LEAST_SHARE * total][:components]
    return Whitening(
        n, centre_array, np.array(rest, np.int64), directions[:, largest] / np.sqrt(variance[largest]), variance[largest] / (total or 1.0), missing
    )


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened fit rows' covariance less the identity, measured on the rows."""
    count = model.components.shape[1]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count))
        for batch in batches:
            white = model.project(model.centred(batch.column("x")))
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        i, j = np.indices(total.shape)
        yield _entries(i.ravel(), j.ravel(), total.ravel().tolist(), pa.float64())

    sums = _sums(fit, task, "i int, j int, value double")
    means = np.array([sums[count, j] for j in range(count)]) / model.n
    products = np.array([[sums[i, j] for j in range(count)] for i in range(count)]).reshape(count, count) / model.n
    return float(np.abs(products - np.outer(means, means) - np.eye(count)).max(initial=0.0))


def whiten(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Every vector on the ``components`` directions of largest variance, each scaled to variance one.

    Components of a vector first become ``floor(scale * component) + offset``.
    The directions are fitted on each distinct vector once, so copies carry no
    weight. One row per usable input row:

    - ``whitened``: the projections, the largest variance first;
    - ``explained``: each direction's share of all variance;
    - ``n``: number of distinct vectors;
    - ``deviation``: the sum over dimensions of ``(n * x - column sum) ** 2``, exact;
    - ``identity_error``: how far the covariance of the whitened fit rows is from the identity at most.

    Rows whose vector is null, empty, or has a null or non-finite component are
    left out. A shorter vector is taken to end in zeros. Repeated rows and null
    ids are kept. With fewer distinct vectors than directions there are fewer
    directions; a single vector has none. An empty table gives no rows. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.where(is_usable(vector_column)).select(
        F.col(id_column).cast("long").alias("id"), to_integers(vector_column, scale, offset).alias("x")
    )
    fit = written(rows.select("x").distinct(), "distinct_vectors")
    schema = f"{id_column} long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    model = fit_whitening(fit, components, offset)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(fit, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(batch.column("x"))
            rows = len(centred)
            columns = [
                batch.column("id"),
                pa.array([model.n] * rows, pa.int64()),
                pa.array([Decimal(d) for d in model.deviations(centred)], EXACT_SUM),
                pa.array(list(model.project(centred)), pa.list_(pa.float64())),
                pa.array([model.explained] * rows, pa.list_(pa.float64())),
                pa.array([error] * rows, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
