"""Benchmark questions in training text, also with other numbers and names.

Windows of words are matched by a hash join between documents and benchmark, in
several forms: as plain lower-cased words, which finds verbatim copies whatever their
capitals, and as templates, where numbers, names and units are typed
placeholders, which finds questions that were only re-parameterised. A capitalised
word that begins a sentence may be a name or not, so there are templates for both.
Template windows count when their slots agree: each number or name of the question
always stands for the same value in the document. A question is found when the
windows that count cover enough of it.

A filter of fixed size, set from the benchmark, spares the join the windows that
cannot match. It never drops one that can.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back
from joinloom.llm.tables import written
from joinloom.session import ship_library

WINDOW_WORDS = 8
# A window of little else than placeholders says nothing about its source.
MIN_PLAIN_WORDS = 4
FILTER_BITS = 20
UNITS = frozenset(
    "mm cm m km in ft yd mi miles mile feet inches meters metres kilometers kilometres g kg mg lb lbs oz grams kilograms "
    "pounds tons s sec seconds min minutes h hours hour days day weeks months years ml l liters litres gallons "
    "dollars euros cents percent degrees watts volts".split()
)
EDGES = ".,;:!?\"'()[]{}|*#$%&<>«»„“”…"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
PLACEHOLDERS = {p: xxhash.xxh3_64_digest(p) for p in (NUMBER, NAME, UNIT)}
# Forms of a window, the surest first.
PLAIN, TEMPLATE, OPEN_TEMPLATE = FORMS = range(3)


def template(text: str | None) -> tuple[list[str], list[dict[int, str]]]:
    """Lower-cased words of a text without punctuation, and for each form the placeholders by position.

    A number is a word with a digit, a unit a known unit after a number, and a
    name a capitalised word; in ``TEMPLATE`` only one that does not begin a sentence.
    """
    raw = (text or "").split()
    words = [w.strip(EDGES) for w in raw]
    slots, openers = {}, {}
    for at, word in enumerate(words):
        if word.islower() and word.isalpha():
            continue
        if any(c.isdigit() for c in word):
            slots[at] = NUMBER
            if at + 1 < len(words) and words[at + 1] in UNITS:
                slots[at + 1] = UNIT
        elif word[:1].isupper():
            inside = at and raw[at - 1][-1] not in ".!?:"
            (slots if inside else openers)[at] = NAME
        words[at] = word.lower()
    return words, [{}, slots, slots | openers]


def window_hashes(words: list[str], slots: list[dict[int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forms, positions and hashes of the windows of a text.

    All plain windows are there, and templates that have enough plain words and
    more placeholders than the form before, which else says the same.
    """
    n = len(words) - WINDOW_WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.empty((len(FORMS), len(words)), np.uint64)
    hashes[:] = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    held = np.zeros((len(FORMS), len(words) + 1), np.int64)
    for form in (TEMPLATE, OPEN_TEMPLATE):
        at = np.fromiter(slots[form], np.int64, len(slots[form]))
        hashes[form, at] = np.frombuffer(b"".join(map(PLACEHOLDERS.get, slots[form].values())), np.uint64)
        held[form, at + 1] = 1
    total = np.zeros((len(FORMS), n), np.uint64)
    for k in range(WINDOW_WORDS):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[:, k : k + n]
    total ^= total >> np.uint64(32)
    held = np.cumsum(held, axis=1)
    inside = held[:, WINDOW_WORDS:] - held[:, :n]
    told = inside <= WINDOW_WORDS - MIN_PLAIN_WORDS
    told[TEMPLATE:] &= inside[TEMPLATE:] > inside[:-1]
    form, at = np.nonzero(told)
    return form, at, total[form, at].view(np.int64)


@gives_memory_back
def _window_rows(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Windows of texts (id, text) with the values in their slots; with ``wanted`` only those that pass this filter."""
    for batch in batches:
        ids, forms, positions, hashes, slot_lists = [], [], [], [], []
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            words, slots = template(text.as_py())
            form, at, window = window_hashes(words, slots)
            if wanted is not None:
                passes = wanted[window & (len(wanted) - 1)]
                form, at, window = form[passes], at[passes], window[passes]
            ids += [key] * len(at)
            forms += form.tolist()
            positions += at.tolist()
            hashes += window.tolist()
            slot_lists += [
                [words[i] for i in range(p, p + WINDOW_WORDS) if i in slots[f]]
                for f, p in zip(form.tolist(), at.tolist(), strict=True)
            ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(forms, pa.int32()),
                pa.array(positions, pa.int64()),
                pa.array(hashes, pa.int64()),
                pa.array(slot_lists, pa.list_(pa.string())),
            ],
            names=["id", "form", "at", "hash", "slots"],
        )


def best_match(matches: Iterable[dict], words: int) -> tuple[int, int]:
    """Words of a question of ``words`` words that one place of a document covers, and its changed slots there.

    Each word inserted or dropped shifts the alignment of those behind it. So
    alignments less than the question's length apart count together, the nearest
    first, each in the least sure form whose slots agree with those before.
    """
    alignments: dict[int, list] = {}
    for match in matches:
        forms = alignments.setdefault(match["shift"], [[0, {}] for _ in FORMS])
        for form in forms[match["form"] :]:
            form[0] |= ((1 << WINDOW_WORDS) - 1) << match["item_at"]
            for own, here in zip(match["item_slots"], match["slots"], strict=True):
                if form[1].setdefault(own, here) != here:
                    form[1][own] = None
    shifts = sorted(alignments)
    best = (0, 0)
    for start in sorted(shifts, key=lambda s: -alignments[s][-1][0].bit_count()):
        near = shifts[bisect_right(shifts, start - words) : bisect_left(shifts, start + words)]
        asked, held, values = 0, 0, {}
        for shift in sorted(near, key=lambda s: abs(s - start)):
            for covered, slots in reversed(alignments[shift]):
                if all(here is not None and values.get(own, here) == here for own, here in slots.items()):
                    if covered & ~asked:
                        asked |= covered
                        held |= covered << (shift - near[0])
                        values |= slots
                    break
        # Words that the document has once count once, also when the question repeats them.
        covered = min(asked.bit_count(), held.bit_count())
        best = max(best, (covered, -sum(own != here for own, here in values.items())))
        if best == (words, 0):
            break
    return best[0], -best[1]


@gives_memory_back
def _match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coverage and changed slots of each pair of document and item from its matching windows."""
    for batch in batches:
        words = batch.column("words").to_pylist()
        best = [best_match(m.as_py(), n) for m, n in zip(batch.column("matches"), words, strict=True)]
        coverage = [min(covered / n, 1.0) for (covered, _), n in zip(best, words, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("item"),
                pa.array(coverage, pa.float64()),
                pa.array([changed for _, changed in best], pa.int32()),
            ],
            names=["id", "item", "coverage", "changed_slots"],
        )


_WINDOW_SCHEMA = "id long, form int, at long, hash long, slots array<string>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    min_coverage: float = 0.5,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``coverage`` is the share of the item's words that matching windows cover in
    one place of the document, also with words inserted or dropped in between, at
    least ``min_coverage``; ``changed_slots`` counts the
    item's numbers, names, units and first words of sentences that have another
    value in the document.
    Items of fewer than eight words are too common to prove a leak and are not
    searched for. Null texts and ids match nothing, repeated rows count as one,
    empty tables give no rows, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    items = benchmark.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    item_windows = written(
        items.where("id is not null").dropDuplicates().mapInArrow(lambda b: _window_rows(b, None), _WINDOW_SCHEMA),
        "benchmark_windows",
    )
    wanted = np.zeros(1 << FILTER_BITS, bool)
    places = item_windows.select(F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("place")).distinct()
    wanted[[row["place"] for row in places.collect()]] = True  # at most 2 ** FILTER_BITS rows
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = written(
        texts.where("id is not null").mapInArrow(lambda b: _window_rows(b, wanted), _WINDOW_SCHEMA), "document_windows"
    )
    of_item = item_windows.select(
        "hash", "form", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("slots").alias("item_slots")
    )
    lengths = items.groupBy(F.col("id").alias("item")).agg(
        F.max(F.size(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))).alias("words")
    )
    match = F.struct((F.col("at") - F.col("item_at")).alias("shift"), "form", "item_at", "item_slots", "slots")
    return (
        found.drop("form")
        .join(of_item, "hash")
        .groupBy("id", "item")
        .agg(F.collect_set(match).alias("matches"))
        .join(lengths, "item")
        .select("id", "item", "words", "matches")
        .mapInArrow(_match_rows, "id long, item long, coverage double, changed_slots int")
        .where(F.col("coverage") >= min_coverage)
        .withColumnsRenamed({"id": id_column, "item": item_id_column})
    )
