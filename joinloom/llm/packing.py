"""Packing documents into fixed-length training sequences by solving for length patterns.

Most lengths repeat many times, so the packer does not place documents one by
one. It lists the shallow patterns (up to four length classes) that fill a
sequence exactly, finds by non-negative least squares how often to use each so
that the counts add up to the histogram of lengths, and fills the patterns.
What rounding leaves over is packed greedily, and remaining gaps are closed by
cutting pieces of the emptiest sequences.

Each task packs its own documents, a bounded number of tokens at a time. There
is no shuffle, a document's source or key plays no part, and a task that runs
again gives the same rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back
from joinloom.llm.tokens import Piece, piece_blocks
from joinloom.session import ship_library

SEQUENCE_TOKENS = 2048
LENGTH_CLASSES = 32
PATTERN_PARTS = 4
# Tokens packed together; at most one sequence per block stays partly empty.
BLOCK_TOKENS = 4_000_000
# Sequences handed on together, as their ids are copied for that.
SEQUENCES_AT_ONCE = 250


@lru_cache(maxsize=4)
def patterns(classes: int = LENGTH_CLASSES, parts: int = PATTERN_PARTS) -> np.ndarray:
    """One column per way to write ``classes`` as a sum of up to ``parts`` classes; rows count each class."""
    found = []

    def extend(used: list[int], left: int) -> None:
        if left == 0:
            found.append(np.bincount(used, minlength=classes + 1)[1:])
        elif len(used) < parts:
            for part in range(min(left, used[-1] if used else left), 0, -1):
                extend([*used, part], left - part)

    extend([], classes)
    return np.array(found, float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (solved <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - solved[below], 1e-300)).min()
            x = x + step * (solved - x)
            active &= x > 1e-12
            x[~active] = 0
        x = solved
    return x


def pack(pieces: list[Piece], size: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of pieces that hold at most ``size`` ids; at most one holds fewer."""
    unit = -(-size // LENGTH_CLASSES)
    by_class: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        by_class[-(-piece.length // unit)].append(piece)
    histogram = np.array([len(by_class[k]) for k in range(1, LENGTH_CLASSES + 1)], float)
    columns = patterns()
    repeats = np.floor(nonnegative_least_squares(columns, histogram) + 1e-6).astype(int)
    sequences = []
    for column in np.flatnonzero(repeats):
        parts = np.repeat(np.arange(1, LENGTH_CLASSES + 1), columns[:, column].astype(int))
        for _ in range(repeats[column]):
            if all(len(by_class[k]) >= (parts == k).sum() for k in set(parts)):
                sequences.append([by_class[k].pop() for k in parts])
    rest = [piece for k in sorted(by_class, reverse=True) for piece in by_class[k]]
    return _close_gaps(sequences + _pack_greedily(rest, size), size)


def _pack_greedily(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Fill one sequence after another with the largest pieces that still fit."""
    by_length: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        by_length[piece.length].append(piece)
    lengths = np.array(sorted(by_length), int)
    sequences = []
    while lengths.size:
        sequence, left = [], size
        while (at := int(np.searchsorted(lengths, left, "right")) - 1) >= 0:
            length = int(lengths[at])
            sequence.append(by_length[length].pop())
            left -= length
            if not by_length[length]:
                lengths = np.delete(lengths, at)
        sequences.append(sequence)
    return sequences


def _close_gaps(sequences: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Fill the gaps of full sequences with pieces of the emptiest ones, cut to fit."""
    used = [sum(p.length for p in s) for s in sequences]
    order = sorted(range(len(sequences)), key=used.__getitem__)
    donor, taker = 0, len(order) - 1
    while donor < taker:
        give, take = sequences[order[donor]], sequences[order[taker]]
        gap = size - used[order[taker]]
        if not gap:
            taker -= 1
        elif not give:
            donor += 1
        elif give[-1].length <= gap:
            piece = give.pop()
            take.append(piece)
            used[order[donor]] -= piece.length
            used[order[taker]] += piece.length
        else:
            head, give[-1] = give[-1].cut(gap)
            take.append(head)
            used[order[donor]] -= gap
            used[order[taker]] = size
    return [s for s in sequences if s]


def _rows_of(sequences: list[list[Piece]], first_id: int, id_column: str) -> pa.RecordBatch:
    """One row per piece; sequences are numbered from ``first_id``."""
    rows = []
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for p in sequence:
            rows.append((p.doc_id, p.start, p.length, p.doc_tokens, sequence_id, offset, p.ids))
            offset += p.length
    names = [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names
    )


@gives_memory_back
def _packed_rows(
    batches: Iterator[pa.RecordBatch], id_column: str, vocabulary: str, end_id: int, size: int, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() << 33
    for block in piece_blocks(batches, vocabulary, end_id, size, block_tokens):
        sequences = pack(block, size)
        for start in range(0, len(sequences), SEQUENCES_AT_ONCE):
            yield _rows_of(sequences[start : start + SEQUENCES_AT_ONCE], sequence_id + start, id_column)
        sequence_id += len(sequences)
        block.clear()  # the next block needs the room
        del sequences


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per piece: its document, place in it, sequence and offset there, and its ids as bytes.

    A document is its token ids followed by ``end_id``; null and empty texts are
    that one id. Every id lies in exactly one piece. Long documents are cut at
    multiples of ``size``, others only where a piece closes a gap. Repeated rows
    are packed each time, a null id stays null, an empty table gives no rows,
    and other columns are ignored. Ids are little-endian unsigned 32-bit values.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def packed_rows(batches):
        return _packed_rows(batches, id_column, vocabulary, end_id, size, block_tokens)

    return texts.mapInArrow(
        packed_rows,
        f"{id_column} long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
