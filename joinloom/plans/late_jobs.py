"""Window joins that set late records aside, and the job that adds their pairs afterwards.

A record is late when its time plus the join window and the grace is below the
greatest time of all records that arrived before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.operators import keyed, window_join as wj
from joinloom.plans.common import JOIN_WINDOW_MS, Output, seq_blocks, stream_inputs
from joinloom.streaming.commits import batch_ids

# Grace of the batch join, in milliseconds: one day.
GRACE_MS = 86_400_000

JUDGED_SQL = """
WITH r AS (SELECT DISTINCT 'view' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM view_stream
           WHERE key IS NOT NULL AND value IS NOT NULL
           UNION ALL
           SELECT DISTINCT 'click' AS side, seq, key, value, epoch_ms(ts) AS ts_ms FROM click_stream
           WHERE key IS NOT NULL AND value IS NOT NULL),
     j AS (SELECT *, coalesce(max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms - 10000, 0)
                     AS behind FROM r),
"""
WINDOW_JOIN_GRACE_SQL = JUDGED_SQL + """
     v AS (SELECT * FROM j WHERE side = 'view' AND behind <= 86400000),
     c AS (SELECT * FROM j WHERE side = 'click' AND behind <= 86400000)
SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value || ', ' || c.value AS value, greatest(v.ts_ms, c.ts_ms) AS ts_ms
FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000
UNION ALL
SELECT key, seq, NULL, value || ', null', ts_ms FROM v
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.key = v.key AND c.seq < v.seq AND abs(v.ts_ms - c.ts_ms) <= 10000)
UNION ALL
SELECT key, NULL, seq, 'null, ' || value, ts_ms FROM c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.key = c.key AND v.seq < c.seq AND abs(v.ts_ms - c.ts_ms) <= 10000)
"""
LATE_PAIR_BACKFILL_SQL = JUDGED_SQL + """
     v AS (SELECT * FROM j WHERE side = 'view'), c AS (SELECT * FROM j WHERE side = 'click')
SELECT v.key, v.seq AS view_seq, c.seq AS click_seq, v.value || ', ' || c.value AS value, greatest(v.ts_ms, c.ts_ms) AS ts_ms,
       v.behind > 0 AS view_late, c.behind > 0 AS click_late
FROM v JOIN c ON v.key = c.key AND abs(v.ts_ms - c.ts_ms) <= 10000 WHERE v.behind > 0 OR c.behind > 0
"""


def _judged(
    spark: SparkSession, source_dir: str, out: Output, window_ms: int, grace_ms: int, rows_per_block: int | None
) -> DataFrame:
    """All view and click records, written once to ``judged``; its part ``late=true`` holds the late ones."""
    views, clicks = stream_inputs(spark, source_dir)
    records = views.withColumn("side", F.lit("view")).unionByName(clicks.withColumn("side", F.lit("click")))
    flagged = keyed.late_records(records, window_ms, grace_ms, seq_blocks(records, rows_per_block=rows_per_block))
    return out.write(flagged, "judged", partition_by=["late", "side"])


def _side(judged: DataFrame, side: str, late: bool) -> DataFrame:
    return judged.where((F.col("side") == side) & (F.col("late") == late)).select("key", "seq", "value", "ts_ms")


def window_join_grace(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = GRACE_MS,
    how: str = "outer",
    rows_per_block: int | None = None,
) -> DataFrame:
    """The view-click window join (``inner``, ``left`` or ``outer``) of records within ``grace_ms``; later ones are set aside."""
    out = Output(spark, "window_join_grace", out_dir)
    judged = _judged(spark, source_dir, out, window_ms, grace_ms, rows_per_block)
    return out.write(wj.window_join(_side(judged, "view", False), _side(judged, "click", False), how, window_ms))


def late_pair_backfill(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
    window_ms: int = JOIN_WINDOW_MS,
    grace_ms: int = 0,
    rows_per_block: int | None = None,
) -> DataFrame:
    """Pairs with a late view or click, which a continuous inner join leaves out, added to its result.

    ``result_dir`` holds the join's rows, as a running streaming join or a
    finished job leaves them; pairs already there are not added again. Without it, the join of the records that were on time is written to
    ``result`` first. Returns all pairs with a late partner.
    """
    out = Output(spark, "late_pair_backfill", out_dir)
    judged = _judged(spark, source_dir, out, window_ms, grace_ms, rows_per_block)

    def pairs(view_late: bool, click_late: bool) -> DataFrame:
        return wj.window_join(_side(judged, "view", view_late), _side(judged, "click", click_late), "inner", window_ms)

    if result_dir is None:
        out.write(pairs(False, False))
        result_dir = f"{out.path}/result"
    lost = [
        pairs(view_late, click_late).select("*", F.lit(view_late).alias("view_late"), F.lit(click_late).alias("click_late"))
        for view_late, click_late in ((True, True), (True, False), (False, True))
    ]
    found = out.write(reduce(DataFrame.unionByName, lost), "late_pairs")
    present = spark.read.parquet(result_dir).select("view_seq", "click_seq")
    missing = found.join(present, ["view_seq", "click_seq"], "left_anti").select(*wj.OUTPUT_COLUMNS)
    # A streaming join keeps one folder per micro-batch, numbered from 0; added pairs get the next number below.
    batches = batch_ids(spark, result_dir)
    target = f"{result_dir}/batch={min(0, batches[0]) - 1}" if batches else result_dir
    missing.write.mode("append").parquet(target)
    return found
