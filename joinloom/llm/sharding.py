"""Splitting a corpus into shards of equal bytes by histogram sort.

Documents are ordered by a 64-bit key. To find where each shard ends, one pass
counts the exact bytes in coarse key ranges; later passes look only into the
ranges where a boundary falls and count those finer, until every boundary is
close enough to its target. Then the rows are exchanged once, already in their
final order.

The upper half of the key is a hash of the text and the lower half one of the
id. So equal texts lie side by side, and a group of copies of any size can
still be divided.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinloom.llm.tables import text_of, written

BITS_PER_ROUND = 12


@dataclass
class Boundary:
    """A wanted number of bytes below it, and the key range that holds it with the bytes below that range."""

    target: float
    range: int = 0
    below: int = 0
    key: int | None = None


def text_size(text_column: str = "text") -> Column:
    """UTF-8 bytes of the text plus one; a null text has no bytes."""
    return (F.octet_length(text_of(text_column)) + 1).cast("long")


def shard_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Key that keeps equal texts together and still tells their ids apart."""
    high = F.xxhash64(text_of(text_column)).bitwiseAND(F.lit(-1 << 32))
    return high.bitwiseOR(F.xxhash64(id_column).bitwiseAND(F.lit((1 << 32) - 1)))


def balanced_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that divide ``sizes`` (key, size) into ranges of equal size.

    Each lies within ``tolerance`` of a shard from its target, or at the exact
    boundary between two keys where one key is larger than that. A pass returns
    at most ``(shards - 1) * 2 ** BITS_PER_ROUND`` counts.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    open_ = boundaries = [Boundary(total * k / shards) for k in range(1, shards)]
    shift = 64
    while open_ and total:
        known = sorted({b.range for b in open_})
        inside = sizes if shift == 64 else sizes.where(F.shiftright("key", shift).isin(known))
        parent, shift = shift, max(0, shift - BITS_PER_ROUND)
        counted = inside.groupBy(F.shiftright("key", shift).alias("range")).agg(F.sum("size").alias("size")).collect()
        counts = sorted((row["range"], row["size"]) for row in counted)
        for b in open_:
            below = b.below
            for number, size in counts:
                if parent < 64 and number >> (parent - shift) != b.range:
                    continue
                if below + size >= b.target:
                    break
                below += size
            nearer_end = below + size - b.target < b.target - below
            if shift == 0 or min(b.target - below, below + size - b.target) <= tolerance * total / shards:
                b.key = (number + nearer_end) << shift
            b.range, b.below = number, below
        open_ = [b for b in open_ if b.key is None]
    return [b.key for b in boundaries if b.key is not None]


def balanced_shards(
    docs: DataFrame,
    shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    tolerance: float = 0.001,
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Shards hold nearly the same number of bytes, see :func:`text_size`. Null and
    empty texts and null ids are placed like others. Rows equal in both id and
    text stay together. An empty table gives an empty result. Columns of the
    input named ``shard`` or ``slot`` are replaced. The result is written once
    to the shared folder, in shard order.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key = shard_key(id_column, text_column)
    sizes = written(docs.select(key.alias("key"), text_size(text_column).alias("size")), "shard_sizes")
    splitters = balanced_splitters(sizes, shards, tolerance)
    shard = sum((F.col("_key") >= F.lit(s)).cast("int") for s in splitters) if splitters else F.lit(0)
    placed = written(
        docs.select(*kept, key.alias("_key"))
        .repartitionByRange("_key")
        .sortWithinPartitions("_key")
        .select(*kept, shard.alias("shard"), F.monotonically_increasing_id().alias("_row")),
        "shards",
    )
    # Rows of one task are numbered in order, so only the tasks' own counts are left to add up.
    task = F.shiftright("_row", 33).alias("_task")
    runs = placed.groupBy("shard", task).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "_task", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    # At most one row per task and one more per shard.
    return (
        placed.withColumn("_task", task)
        .join(F.broadcast(starts), ["shard", "_task"])
        .select(*kept, "shard", (F.col("_row") - F.col("_first") + F.col("_start")).alias("slot"))
    )
