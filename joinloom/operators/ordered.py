"""Per-key ordered scans that stay balanced when one key holds a large share of rows.

Many operators need, for each record, something about the records of the same
key that arrived before (or after) it: the table value current on arrival, the
previous record, a running count. ``Window.partitionBy(key)`` gives that, but
puts every row of a key in one task; a key that holds a third of the data
would then run in a single task.

``prefix_scan`` finds the *busy* keys, those with more rows than one block may
hold, and splits only their rows into contiguous blocks of the ordering
column. All other keys run in a plain window. For busy keys a summary with one
row per ``(key, block)`` is scanned over the blocks to get what earlier (or
later) blocks contribute, and is joined back.

Blocks are cut at quantiles of the ordering column, so a few far-off positions
or times do not put everything else into one block.

Without keys the same scheme gives a global running aggregate (for example
the greatest event time seen so far in arrival order) without moving every
row into one partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
# Block of all rows of a key that is not busy.
WHOLE_KEY = -1
# Default number of rows per block: small enough that one block fits comfortably in one task.
DEFAULT_ROWS_PER_BLOCK = 500_000
# Most blocks; beyond that, blocks grow with the data.
MAX_BLOCKS = 10_000


@dataclass(frozen=True)
class Blocks:
    """Contiguous ranges of an ordering column, cut at ``bounds``; ``rows`` is the intended size of one."""

    bounds: tuple[float, ...] = ()
    rows: int = DEFAULT_ROWS_PER_BLOCK

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def number(self, df: DataFrame, col: str) -> DataFrame:
        """Add each row's block number, which never falls as ``col`` rises; NULL counts as the lowest value."""
        if not self.bounds:
            return df.withColumn(BLOCK, F.lit(0))
        splits = [-math.inf, *self.bounds, math.inf]
        cut = Bucketizer(splits=splits, inputCol="_at", outputCol=BLOCK)
        placed = cut.transform(df.withColumn("_at", F.coalesce(F.col(col).cast("double"), F.lit(-math.inf))))
        return placed.withColumn(BLOCK, F.col(BLOCK).cast("int")).drop("_at")


SINGLE_BLOCK = Blocks()


ROWS_PER_BLOCK_CONF = "joinloom.rowsPerBlock"


def rows_per_block_setting(df: DataFrame, rows_per_block: int | None = None) -> int:
    """``rows_per_block`` if given, else the session's ``joinloom.rowsPerBlock``, else the default."""
    if rows_per_block:
        return int(rows_per_block)
    return int(df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, str(DEFAULT_ROWS_PER_BLOCK)))


def plan_blocks(df: DataFrame, col: str, rows_per_block: int | None = None) -> Blocks:
    """Choose blocks over ``col`` so that each holds about ``rows_per_block`` rows.

    Counts the rows and, when they need more than one block, estimates the
    quantiles of ``col``; only those (at most ``MAX_BLOCKS``) reach the driver.
    Without ``rows_per_block`` the session setting ``joinloom.rowsPerBlock``
    (default 500,000) applies.
    """
    rows_per_block = max(1, rows_per_block_setting(df, rows_per_block))
    count = min(MAX_BLOCKS, math.ceil(df.count() / rows_per_block))
    if count <= 1:
        return SINGLE_BLOCK
    shares = [i / count for i in range(1, count)]
    cuts = df.select(F.col(col).cast("double").alias(col)).approxQuantile(col, shares, 1 / (4 * count))
    return Blocks(tuple(sorted(set(cuts))), rows_per_block)


def split_busy_keys(df: DataFrame, keys: list[str], col: str, blocks: Blocks) -> DataFrame:
    """Add block numbers over ``col`` to the rows of busy keys, and ``WHOLE_KEY`` to all others.

    A key is busy when it has more than ``blocks.rows`` rows. There are at most
    (all rows / ``blocks.rows``) such keys, few enough to broadcast.
    """
    busy = df.groupBy(*keys).count().where(F.col("count") > blocks.rows).select(*keys, F.lit(True).alias("_busy"))
    marked = blocks.number(df.join(F.broadcast(busy), keys, "left"), col)
    return marked.withColumn(BLOCK, F.when(F.col("_busy"), F.col(BLOCK)).otherwise(WHOLE_KEY)).drop("_busy")


@dataclass(frozen=True)
class Scan:
    """One scanned value.

    ``how`` is ``last`` (last non-null value in order), ``next`` (first
    non-null value after), ``sum`` or ``max``. ``include_current`` decides
    whether the row itself counts (``next`` always looks strictly after the
    row unless it is set).
    """

    name: str
    expr: Column
    how: str = "last"
    include_current: bool = True


def _frame(part: list[str], order: list[str], scan: Scan):
    """The rows before the current one in ``order``, for ``next`` in the reverse order.

    A frame that reaches ahead to the end would be read anew for every row.
    """
    way = F.desc if scan.how == "next" else F.asc
    w = Window.partitionBy(*part).orderBy(*[way(o) for o in order])
    return w.rowsBetween(Window.unboundedPreceding, 0 if scan.include_current else -1)


def _local(col: Column, scan: Scan, part: list[str], order: list[str]) -> Column:
    frame = _frame(part, order, scan)
    if scan.how in ("last", "next"):
        return F.last(col, ignorenulls=True).over(frame)
    if scan.how == "sum":
        return F.sum(col).over(frame)
    if scan.how == "max":
        return F.max(col).over(frame)
    raise ValueError(f"unknown scan {scan.how}")


def _summary(col: Column, scan: Scan, order: list[str]) -> Column:
    if scan.how in ("last", "next"):
        keyed = F.when(col.isNotNull(), F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], col.alias("v")))
        agg = F.max(keyed) if scan.how == "last" else F.min(keyed)
        return agg.getField("v")
    if scan.how == "sum":
        return F.sum(col)
    return F.max(col)


def _carry(col: Column, scan: Scan, keys: list[str]) -> Column:
    return _local(col, Scan(scan.name, scan.expr, scan.how, include_current=False), keys, [BLOCK])


def _combine(local: Column, carry: Column, scan: Scan) -> Column:
    if scan.how in ("last", "next"):
        return F.coalesce(local, carry)
    if scan.how == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    return F.greatest(local, carry)


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    scans: list[Scan],
    blocks: Blocks = SINGLE_BLOCK,
    dedupe_on: list[str] | None = None,
) -> DataFrame:
    """Add one column per ``Scan``: its value over the key's rows in ``order``.

    ``blocks`` splits the first ``order`` column of busy keys. ``dedupe_on`` removes
    replayed copies (rows equal in those columns) inside the same shuffle
    that groups the key and block, so no separate shuffle is needed.
    """
    part = list(keys) + [BLOCK]
    split = blocks.count > 1
    d = split_busy_keys(df, keys, order[0], blocks) if keys and split else blocks.number(df, order[0])
    # As many shuffle partitions as the session sets would each hold more and more rows of a growing input.
    needed = 2 * blocks.count * blocks.rows // DEFAULT_ROWS_PER_BLOCK
    if split and needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        d = d.repartition(needed, *part)
    elif dedupe_on:
        d = d.repartition(*part)
    if dedupe_on:
        d = d.dropDuplicates(part + list(dedupe_on))
    tmp = {s.name: f"_in_{s.name}" for s in scans}
    d = d.select("*", *[s.expr.alias(tmp[s.name]) for s in scans])
    local = d.select("*", *[_local(F.col(tmp[s.name]), s, part, order).alias(f"_loc_{s.name}") for s in scans])

    if not split:
        out = local
        for s in scans:
            out = out.withColumn(s.name, F.col(f"_loc_{s.name}") if s.how != "sum" else F.coalesce(F.col(f"_loc_{s.name}"), F.lit(0)))
        return out.drop(BLOCK, *tmp.values(), *[f"_loc_{s.name}" for s in scans])

    summary = d.where(F.col(BLOCK) != WHOLE_KEY).groupBy(*part).agg(*[_summary(F.col(tmp[s.name]), s, order).alias(f"_sum_{s.name}") for s in scans])
    carried = summary.select(*part, *[_carry(F.col(f"_sum_{s.name}"), s, keys).alias(f"_car_{s.name}") for s in scans])
    if not keys:
        carried = F.broadcast(carried)
    out = local.join(carried, part, "left")
    for s in scans:
        out = out.withColumn(s.name, _combine(F.col(f"_loc_{s.name}"), F.col(f"_car_{s.name}"), s))
    return out.drop(BLOCK, *tmp.values(), *[f"_loc_{s.name}" for s in scans], *[f"_car_{s.name}" for s in scans])
