"""Packed token-id matrices for training, by best-fit decreasing.

Documents longer than a sequence are split without loss. Pieces are then placed
from the longest to the shortest, each into the sequence with the least room
that still takes it. A segment tree over the possible free capacities finds
that sequence in a few steps however many are open.

Each task packs its own documents, a bounded number of tokens at a time, so
there is no shuffle and no group of documents can overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back
from joinloom.llm.tokens import Piece, piece_blocks
from joinloom.session import ship_library

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 4_000_000


class CapacityTree:
    """Open sequences by free capacity; finds the smallest capacity of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, sequence) of the tightest fit, if any."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child: everything larger lies beside an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(pieces: list[Piece], size: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Pieces placed into as few sequences of ``size`` ids as best-fit decreasing finds."""
    sequences: list[list[Piece]] = []
    tree = CapacityTree(size)
    for piece in sorted(pieces, key=lambda p: p.length, reverse=True):
        fit = tree.take(piece.length)
        if fit is None:
            fit = (size, len(sequences))
            sequences.append([])
        capacity, at = fit
        sequences[at].append(piece)
        if capacity > piece.length:
            tree.add(capacity - piece.length, at)
    return sequences


@gives_memory_back
def _matrix_rows(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, pad_id: int, size: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() << 33
    places = np.arange(size, dtype="<u4")
    for block in piece_blocks(batches, vocabulary, end_id, size, block_tokens):
        rows = []
        for sequence in best_fit_decreasing(block, size):
            ends = np.cumsum([0, *(p.length for p in sequence)])
            row = np.full(size, pad_id, "<u4")
            row[: ends[-1]] = np.frombuffer(b"".join(p.ids for p in sequence), "<u4")
            bounds = [*ends, size] if ends[-1] < size else ends
            positions = places - np.repeat(np.array(bounds[:-1], "<u4"), np.diff(bounds))
            rows.append(
                (
                    sequence_id,
                    row.tobytes(),
                    positions.astype("<u4").tobytes(),
                    ends.tolist(),
                    [p.doc_id for p in sequence],
                    [p.start for p in sequence],
                )
            )
            sequence_id += 1
        columns = list(zip(*rows, strict=True))
        types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
            names=["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"],
        )


def packed_matrix(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = 49407,
    pad_id: int = 49407,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per training sequence of ``size`` ids.

    ``input_ids`` is the row of the id matrix and ``position_ids`` the place of
    each id in its segment, starting again at 0 in every segment; both are
    little-endian unsigned 32-bit values. ``cu_seqlens`` holds the cumulative
    segment lengths from 0; what follows its last value is padding.
    ``doc_ids`` and ``starts`` name each segment's document and the number of
    its ids before the segment.

    A document is its ids followed by ``end_id``, so null and empty texts are
    that one id. Repeated rows are packed each time, a null id stays null, an
    empty table gives no rows, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def matrix_rows(batches):
        return _matrix_rows(batches, vocabulary, end_id, pad_id, size, block_tokens)

    return texts.mapInArrow(
        matrix_rows,
        "sequence_id long, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, "
        "starts array<long>",
    )
