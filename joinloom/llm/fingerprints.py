"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the hash of all characters
before it: the sum of ``character * BASE ** position``, modulo a prime. The
difference of two entries is the hash of the span between them, so any two
spans of any two texts can be compared without reading them again, and the
longest common extension of two positions is found by binary search.

A fingerprint keeps a few entries of that array: the hash of the whole text,
and the hashes of its beginnings and endings at up to 32 regular lengths.
Lengths are multiples of a power of two, so two fingerprints always share some.
How much two documents have in common at their beginning and end is then found
by the same binary search, from the fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back, in_parts
from joinloom.session import ship_library

# Two primes below 2**31; a hash is a pair of remainders.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_283_794_611, 917_346_203)
# Characters hashed at once; only so many powers of a base are kept.
STRETCH = 1 << 14
MARKS = 32
MARK_DIGITS = 8
TEXTS_AT_ONCE = 500


@lru_cache(maxsize=len(PRIMES))
def _powers(base: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < STRETCH:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
    return powers[:STRETCH]


def _prefix_array(characters: np.ndarray, base: int, prime: int) -> np.ndarray:
    hashes = np.zeros(len(characters) + 1, np.uint32)
    total = 0
    for start in range(0, len(characters), STRETCH):
        part = characters[start : start + STRETCH]
        sums = np.cumsum(part * _powers(base, prime)[: len(part)] % np.uint64(prime)) % np.uint64(prime)
        if start:
            sums = (sums * np.uint64(pow(base, start, prime)) + np.uint64(total)) % np.uint64(prime)
        hashes[start + 1 : start + 1 + len(part)] = sums
        total = int(sums[-1])
    return hashes


class PrefixHashes:
    """Prefix arrays of one text, which answer questions about its spans (positions count characters)."""

    def __init__(self, text: str):
        # One is added so that a leading NUL character changes the hash.
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(characters)
        self.arrays = [_prefix_array(characters, base, prime) for base, prime in zip(BASES, PRIMES, strict=True)]

    def span(self, start: int, end: int, prime: int = 0) -> int:
        """Hash of the characters from ``start`` up to ``end``, the same wherever they stand."""
        p, hashes = PRIMES[prime], self.arrays[prime]
        return (int(hashes[end]) - int(hashes[start])) * pow(BASES[prime], -start, p) % p

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``other_start``."""
        return all(
            self.span(start, start + length, k) == other.span(other_start, other_start + length, k) for k in range(len(PRIMES))
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` equal those of ``other`` from ``other_start``."""
        most = min(self.length - start, other.length - other_start)
        return _longest(most, lambda length: self.equal(start, other, other_start, length))

    def fingerprint(self) -> str:
        """Length, whole hash, and the marks of beginnings and endings, as text."""
        n = self.length
        step = mark_step(n)
        lengths = range(step, n + 1, step)
        whole = "".join(f"{self.span(0, n, k):0{MARK_DIGITS}x}" for k in range(len(PRIMES)))
        starts = "".join(f"{h:0{MARK_DIGITS}x}" for h in self.arrays[0][step::step].tolist())
        # The power that moves an ending's span to the front grows by the same factor from mark to mark.
        prime, hashes = PRIMES[0], self.arrays[0]
        shift, factor, total, ends = pow(BASES[0], -n, prime), pow(BASES[0], step, prime), int(hashes[n]), []
        for h in hashes[[n - length for length in lengths]].tolist():
            shift = shift * factor % prime
            ends.append(f"{(total - h) * shift % prime:0{MARK_DIGITS}x}")
        return f"{n:x}-{whole}-{starts}-{''.join(ends)}"


def mark_step(length: int) -> int:
    """The smallest power of two that divides ``length`` characters into at most ``MARKS`` stretches."""
    step = 1
    while length // step > MARKS:
        step *= 2
    return step


def _longest(most: int, holds: Callable[[int], bool]) -> int:
    """The largest number up to ``most`` for which ``holds`` is true; it is true for all smaller ones."""
    low, high = 0, most
    while low < high:
        middle = (low + high + 1) // 2
        if holds(middle):
            low = middle
        else:
            high = middle - 1
    return low


def likeness(a: str, b: str) -> float:
    """The share of the longer text that two fingerprints have in common at its beginning and end.

    Equal texts have likeness 1. Common stretches are counted in steps of at
    most a sixteenth of the longer text, rounded down. A change shorter than a step costs up to two
    steps; what lies between the first and the last change counts as different.
    """
    (n_a, whole_a, *marks_a), (n_b, whole_b, *marks_b) = a.split("-"), b.split("-")
    if (n_a, whole_a) == (n_b, whole_b):
        return 1.0
    lengths = int(n_a, 16), int(n_b, 16)
    steps = [mark_step(n) for n in lengths]
    step = max(steps)

    def in_common(side: int) -> int:
        def equal(count: int) -> bool:
            x, y = (MARK_DIGITS * (count * step // own) for own in steps)
            return marks_a[side][x - MARK_DIGITS : x] == marks_b[side][y - MARK_DIGITS : y]

        return step * _longest(min(lengths) // step, equal)

    return min(in_common(0) + in_common(1), *lengths) / max(lengths)


def fingerprint_texts(docs: DataFrame, columns: Sequence[str], compare: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """``docs`` with the texts of ``columns`` replaced by their fingerprints.

    Each ``(name, a, b)`` of ``compare`` adds a column with the likeness of two
    of these fingerprints. A null text counts as empty; two empty texts are
    equal. Rows are handled one by one, so repeated rows, null ids and other
    columns stay as they are, and an empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    added = [name for name, _, _ in compare]
    plain = [c for c in docs.columns if c not in columns and c not in added]
    source = docs.select(*plain, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    result = source.select("*", *[F.lit(0.0).alias(name) for name in added]).schema

    @gives_memory_back
    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, TEXTS_AT_ONCE):
            prints = {c: [PrefixHashes(text.as_py()).fingerprint() for text in part.column(c)] for c in columns}
            likes = {name: [likeness(x, y) for x, y in zip(prints[a], prints[b], strict=True)] for name, a, b in compare}
            # A slice would keep the texts of its whole batch in memory; taking rows copies them.
            kept = part.select(plain).take(pa.array(range(part.num_rows), pa.int64()))
            del part
            yield pa.RecordBatch.from_arrays(
                kept.columns
                + [pa.array(prints[c], pa.string()) for c in columns]
                + [pa.array(likes[name], pa.float64()) for name in added],
                [*plain, *columns, *added],
            )

    return source.mapInArrow(fingerprinted, result)
