"""Near-duplicate documents by weighted MinHash.

A document is the multiset of its five-word shingles. BagMinHash draws for
every shingle a Poisson process over its weight range, split into strips of
doubling width, and keeps per signature slot the earliest point below the
shingle's weight. Two slots agree with probability equal to the weighted
Jaccard similarity, and a frequent shingle costs a few strips, not one draw per
occurrence. Documents that agree on all slots of a band are compared exactly.

Groups of copies can be of any size. Equal texts are merged before the search.
Within a band bucket every member is first compared with one leader. Members
that stay apart are described by how they differ from a centre, the shingles
that most texts around that leader share. Two texts can only be similar when
their differences are small or largely the same, so a join on the differences
finds every pair still to check. No bucket is expanded into all pairs, and no
pair of different texts that the bands bring together is lost unless it is
already linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinloom.llm.memory import gives_memory_back
from joinloom.llm.tables import written
from joinloom.session import ship_library

SHINGLE_WORDS = 5
BANDS = 24
ROWS_PER_BAND = 5

# Texts whose shingles are counted for a centre. It decides how much is compared, never what is found.
CENTRE_TEXTS = 33

# Words hashed at a time in a task; a longer text is taken alone.
WORDS_AT_ONCE = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_SHIFTS = np.array([30, 27, 31, 11, 32], np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> _SHIFTS[0])) * _FACTORS[0]
    x = (x ^ (x >> _SHIFTS[1])) * _FACTORS[1]
    return x ^ (x >> _SHIFTS[2])


def shingle_counts(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts given as words: text number, hash and count of each different five-word shingle.

    A text of one to four words is a single shingle; one without words has none.
    """
    lengths = np.array([len(words) for words in texts], np.int64)
    padded = np.where(lengths > 0, np.maximum(lengths, SHINGLE_WORDS), 0)
    if not padded.any():
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    fill = [b"\0" * 8 * int(extra) for extra in padded - lengths]
    hashes = np.frombuffer(
        b"".join(b"".join(map(xxhash.xxh3_64_digest, words)) + more for words, more in zip(texts, fill, strict=True)),
        np.uint64,
    )
    owner = np.repeat(np.arange(len(texts)), padded)
    runs = len(hashes) - SHINGLE_WORDS + 1
    element = np.zeros(runs, np.uint64)
    for k in range(SHINGLE_WORDS):
        element = mix(element + hashes[k : k + runs])
    whole = owner[:runs] == owner[SHINGLE_WORDS - 1 :]
    owner, element = owner[:runs][whole], element[whole]
    order = np.lexsort((element, owner))
    owner, element = owner[order], element[order]
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (element[1:] != element[:-1])])
    return owner[first], element[first], np.diff(np.r_[first, len(owner)])


def bag_min_hash(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, slots: int) -> np.ndarray:
    """Signatures of multisets, one row each: per slot the random bits of its earliest accepted point.

    ``owner`` numbers the multiset of each element from 0 without gaps. The
    strips of an element are [0, 1), [1, 2), [2, 4), [4, 8), ... up to its
    weight. Points of a strip arrive at a rate of ``slots`` times its width, at
    a uniform place in the strip and for a uniform slot; those at or above the
    weight are rejected.
    """
    unit, start = [np.arange(len(elements))], 1
    low, width = [np.zeros(len(elements))], [np.ones(len(elements))]
    while (above := np.flatnonzero(weights > start)).size:
        unit.append(above)
        low.append(np.full(above.size, float(start)))
        width.append(np.full(above.size, float(start)))
        start *= 2
    unit, low, width = map(np.concatenate, (unit, low, width))
    seed = mix(elements[unit] + low.astype(np.uint64) * _STEP)
    limit, bag = weights[unit], owner[unit]
    bags = int(owner.max()) + 1
    signature = np.zeros(bags * slots, np.uint64)
    earliest = np.full(bags * slots, np.inf)
    # By this time nearly every slot has a point; later ones are only drawn for multisets where one is missing.
    until = (np.log(slots) + 3) / np.bincount(owner, weights, bags)
    clock, drawn, open_bag = np.zeros(len(seed)), np.zeros(len(seed), np.uint64), np.ones(bags, bool)
    while open_bag.any():
        alive = np.flatnonzero(open_bag[bag] & (clock <= until[bag]))
        while alive.size:
            drawn[alive] += np.uint64(1)
            bits = mix(seed[alive] + drawn[alive] * _STEP)
            gap = -np.log(((bits >> _SHIFTS[3]).astype(np.float64) + 0.5) * 2.0**-53)
            at = clock[alive] + gap / (slots * width[alive])
            clock[alive] = at
            place = mix(bits ^ _STEP)
            share = (place >> _SHIFTS[4]).astype(np.float64) * 2.0**-32
            counts = low[alive] + np.floor(share * width[alive]) < limit[alive]
            slot = bag[alive] * slots + (((place & _LOW) * np.uint64(slots)) >> _SHIFTS[4]).astype(np.int64)
            slot, at_slot, bits = slot[counts], at[counts], bits[counts]
            np.minimum.at(earliest, slot, at_slot)
            won = earliest[slot] == at_slot
            signature[slot[won]] = bits[won]
            alive = alive[at <= until[bag[alive]]]
        open_bag = np.isinf(earliest).reshape(bags, slots).any(axis=1) | (
            earliest.reshape(bags, slots).max(axis=1) > until
        )
        until = np.where(open_bag, 2 * until, until)
    return signature.reshape(bags, slots)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Per signature one hash for each band of consecutive slots, different between bands."""
    rows = signatures.reshape(len(signatures), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, rows.shape[:2])
    for k in range(rows.shape[2]):
        key = mix(key + rows[:, :, k])
    return key


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[str]]]]:
    """Ids and lower-cased words of a bounded number of texts at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("id"), batch.column("text"), strict=True):
            words = (text.as_py() or "").lower().split()
            ids.append(key.as_py())
            texts.append(words)
            size += len(words) + 1
            if size >= WORDS_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


@gives_memory_back
def _signature_rows(batches: Iterator[pa.RecordBatch], bands: int, rows_per_band: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in _word_lists(batches):
        digests = [xxhash.xxh3_128_digest(" ".join(words)) if words else None for words in texts]
        halves = [(None, None) if d is None else np.frombuffer(d, np.int64).tolist() for d in digests]
        keys = [None] * len(ids)
        owner, element, count = shingle_counts(texts)
        if owner.size:
            present, dense = np.unique(owner, return_inverse=True)
            found = band_keys(bag_min_hash(dense, element, count, bands * rows_per_band), bands).view(np.int64)
            for k, row in zip(present, found, strict=True):
                keys[k] = row
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([h[0] for h in halves], pa.int64()),
                pa.array([h[1] for h in halves], pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["id", "text_a", "text_b", "bands"],
        )


@gives_memory_back
def _element_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its shingle occurrences as distinct values: the n-th occurrence has a value of its own."""
    for ids, texts in _word_lists(batches):
        owner, element, count = shingle_counts(texts)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        values = mix(np.repeat(element, count) + nth.astype(np.uint64) * _STEP).view(np.int64)
        ends = np.cumsum(np.bincount(owner, count, len(ids)).astype(np.int64))
        elements = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), elements], names=["id", "elements"])


def _similar(pairs: DataFrame, elements: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle multisets reach ``threshold``, checked exactly."""
    left = elements.select(F.col("id").alias("a"), F.col("elements").alias("of_a"))
    right = elements.select(F.col("id").alias("b"), F.col("elements").alias("of_b"))
    a, b = F.size("of_a"), F.size("of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(F.least(a, b) >= threshold * F.greatest(a, b))
        .where(shared >= threshold * (a + b - shared))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """``id, group``: the smallest id that each linked id is connected to, over ``links`` (a, b).

    Ids take the smallest group among their neighbours and then their group's
    own group, so that long chains halve in every round. All rounds run on
    written tables.
    """
    both = written(links.union(links.select("b", "a")).distinct(), "links")
    groups = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")), "groups").select(
        "id", F.least("id", "near").alias("group")
    )
    while True:
        near = both.join(groups.select(F.col("id").alias("b"), "group"), "b").groupBy(F.col("a").alias("id"))
        lower = written(
            near.agg(F.min("group").alias("near")).join(groups, "id").select("id", "group", F.least("group", "near").alias("lower")),
            "groups",
        )
        jump = lower.select(F.col("id").alias("lower"), F.col("lower").alias("next"))
        moved = written(
            lower.join(jump, "lower").select("id", "next", (F.col("next") != F.col("group")).alias("changed")), "groups"
        )
        groups = moved.select("id", F.col("next").alias("group"))
        if moved.where("changed").isEmpty():
            return groups


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id in its group of near-copies.

    Two documents are linked when the weighted Jaccard similarity of their
    shingles reaches ``threshold``; a group is what links connect. With the
    default bands a pair right at 0.8 is found with a probability of 99.99 %.
    Words are split at white space and compared in lower case.

    Null and empty texts belong to no group and get their own id. Rows with the
    same id count as one document. Rows without an id get a null class. An
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def signature_rows(batches):
        return _signature_rows(batches, bands, rows_per_band)

    signed = written(
        texts.mapInArrow(signature_rows, "id long, text_a long, text_b long, bands array<long>"), "signatures"
    )
    # Equal texts meet first, so that the search sees each text once.
    distinct = written(
        signed.where("id is not null and text_a is not null")
        .groupBy("text_a", "text_b")
        .agg(F.min("id").alias("first_id")),
        "distinct_texts",
    )
    placed = written(
        signed.select("id", "text_a", "text_b").join(distinct, ["text_a", "text_b"], "left").select("id", "first_id"),
        "text_classes",
    )
    firsts = distinct.select(F.col("first_id").alias("id"))
    keys = signed.join(firsts, "id", "left_semi").select("id", F.explode("bands").alias("band"))
    buckets = written(
        keys.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last"), "buckets"
    )
    members = written(keys.join(buckets, "band").select("band", "id", "leader"), "bucket_members")
    led = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    led = written(led, "near_duplicate_pairs")
    compared = written(members.select("id").distinct(), "compared_ids")
    elements = written(
        texts.join(compared, "id", "left_semi").mapInArrow(_element_rows, "id long, elements array<long>"),
        "shingle_elements",
    )
    links = written(_similar(led, elements, threshold), "links")
    groups = connected(links)

    spread = written(_differences(members, groups, elements), "differences")
    nearest = spread.groupBy("home").agg(F.min(F.struct(F.size("added") + F.col("lost"), "id", "inside")).alias("centre"))
    central = written(
        spread.join(nearest.select("home", F.col("centre.id").alias("near"), F.col("centre.inside").alias("linked")), "home")
        .where("id != near and not (inside and linked)")
        .select(F.least("near", "id").alias("a"), F.greatest("near", "id").alias("b"))
        .distinct()
        .join(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"),
        "near_duplicate_pairs",
    )
    links = links.union(written(_similar(central, elements, threshold), "links"))
    groups = connected(links)

    apart = written(_possible_pairs(spread, groups, threshold), "near_duplicate_pairs")
    more = written(_similar(apart, elements, threshold), "links")
    if not more.isEmpty():
        groups = connected(links.union(more))
    return (
        placed.join(groups.select(F.col("id").alias("first_id"), "group"), "first_id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("group", "first_id", "id").alias("class_id"))
    )


def _differences(members: DataFrame, groups: DataFrame, elements: DataFrame) -> DataFrame:
    """How texts differ from the centre of each ``home`` they belong to, for homes that are not yet one group.

    A home is the group of a bucket's leader, and holds all texts that share a
    bucket with such a leader. Its centre is what more than half of a few of its
    texts have in common. Per text: ``added``, its shingles outside the centre;
    ``lost``, the number of the centre's shingles it lacks; ``n``, its size;
    ``inside``, whether it is linked to the leader's group.
    """
    led_by = groups.select(F.col("id").alias("leader"), F.col("group").alias("home"))
    homes = written(
        members.select("leader", "id")
        .distinct()
        .join(led_by, "leader", "left")
        .select(F.coalesce("home", "leader").alias("home"), "id")
        .distinct()
        .join(groups, "id", "left")
        .select("home", "id", (F.coalesce("group", "id") == F.col("home")).alias("inside")),
        "homes",
    )
    divided = homes.groupBy("home").agg(F.count("*").alias("texts"), F.min("inside").alias("whole"))
    homes = written(homes.join(divided.where("texts > 2 and not whole").select("home", "texts"), "home"), "divided_homes")
    rank = F.row_number().over(Window.partitionBy("home").orderBy(F.xxhash64("id"), "id"))
    chosen = homes.withColumn("rank", rank).where(F.col("rank") <= CENTRE_TEXTS)
    centres = (
        chosen.join(elements, "id")
        .select("home", F.least("texts", F.lit(CENTRE_TEXTS)).alias("chosen"), F.explode("elements").alias("element"))
        .groupBy("home", "chosen", "element")
        .count()
        .where("2 * count > chosen")
        .groupBy("home")
        .agg(F.collect_list("element").alias("centre"))
    )
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    return (
        homes.join(elements, "id")
        .join(written(centres, "centres"), "home", "left")
        .select("home", "id", "inside", F.size("elements").alias("n"), F.size(centre).alias("size"), F.array_except("elements", centre).alias("added"))
        .select("home", "id", "inside", "n", "added", (F.col("size") - F.col("n") + F.size("added")).alias("lost"))
    )


def _possible_pairs(spread: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of one home and different groups whose differences from the centre allow ``threshold``.

    Texts of n and m shingles reach it when at most ``(n + m) * (1 - threshold)
    / (1 + threshold)`` shingles are in one of them only. The numbers of added
    and lost shingles alone give a lower bound of that count, which every added
    shingle that both have lowers by two. Pairs above the limit therefore have
    to share added shingles and are found by a join on the rarest of these; the
    few below it are found by the numbers.
    """
    now = written(
        spread.join(groups, "id", "left").select(
            "home", "id", F.coalesce("group", "id").alias("group"), "n", F.size("added").alias("more"), "lost", "added"
        ),
        "grouped_differences",
    )
    largest = (
        now.groupBy("home", "group")
        .count()
        .groupBy("home")
        .agg(F.max(F.struct("count", "group")).alias("top"), F.sum("count").alias("texts"))
        .where("top.count < texts")
        .select("home", F.col("top.group").alias("largest"))
    )
    now = now.join(written(largest, "divided_homes"), "home")
    sizes = ["group", "n", "more", "lost"]
    outside = now.where("group != largest").withColumnsRenamed({c: f"x_{c}" for c in ["id", *sizes]}).drop("largest")
    once = "x_group != group and (group = largest or x_id < id)"
    excess = f"x_more + more + abs(x_lost - lost) - (x_n + n) * {(1 - threshold) / (1 + threshold)!r}D - 1e-6D"
    by_numbers = outside.drop("added").join(now.drop("added"), "home").where(f"{once} and {excess} <= 0")
    telling = written(_telling_shingles(now, threshold), "telling_shingles")
    by_shingles = (
        telling.where("group != largest")
        .withColumnsRenamed({c: f"x_{c}" for c in ["id", "behind", *sizes]})
        .drop("largest")
        .join(telling, ["home", "element"])
        .where(f"{once} and {excess} > 0 and 2 * (1 + least(x_behind, behind)) >= {excess}")
    )
    found = by_numbers.select("x_id", "id").union(by_shingles.select("x_id", "id"))
    return found.select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b")).distinct()


def _telling_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The rarest added shingles of each text, of which two similar texts above the limit share at least one.

    A text of n shingles has more than ``n * (1 - threshold) / threshold`` of
    them outside the centre only if a similar text shares the surplus. So when
    both sort their added shingles alike, rarest first, what they share cannot
    lie wholly behind that many places and one more. ``behind`` is the number of
    the text's added shingles after this one, and so bounds what can follow.
    """
    each = written(texts.withColumn("element", F.explode("added")).drop("added"), "added_shingles")
    shared = written(each.groupBy("home", "element").agg(F.count("*").alias("texts")).where("texts > 1"), "shared_shingles")
    own = Window.partitionBy("home", "id")
    places = F.least(F.col("more"), F.floor(F.col("n") * ((1 - threshold) / threshold) + 1e-6) + 1)
    return (
        each.join(shared, ["home", "element"])
        .withColumn("alone", F.col("more") - F.count("*").over(own))
        .withColumn("place", F.col("alone") + F.row_number().over(own.orderBy("texts", "element")))
        .where(F.col("place") <= places)
        .withColumn("behind", F.col("more") - F.col("place"))
        .drop("alone", "place", "texts")
    )
