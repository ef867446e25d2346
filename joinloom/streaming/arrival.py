"""Records of several topics handed on in arrival order, whatever pace each topic lands at.

The streaming joins need to see records as they arrived across all topics. A
micro-batch does not guarantee that: one topic may be read far ahead of
another. ``InArrivalOrder`` stands in front of a ``foreachBatch`` step. It
writes each micro-batch once, notes the greatest ``seq`` received from each
topic and hands on only records up to the smallest of these; nothing older can
follow, since every topic lands in its own order. The others wait in the
written batches until the slower topics catch up, or until ``finish`` declares
the inputs complete.

A topic in which nothing happens would hold back the others. Its producer
therefore lands a *progress mark* now and then: a record without a key, whose
``seq`` says that everything before it has landed. Marks are never handed on.

A record that still arrives below what was handed on is either a replayed copy,
which is recognised by its ``seq`` and left out, or out of order. Records out of
order are written to the ``rejected`` folder and stop the run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.streaming.commits import BatchFolders

RECORDS = "side string, key string, seq long, value string, ts_ms long"


class OutOfOrderError(RuntimeError):
    """Records arrived after later ones had been processed."""


class InArrivalOrder:
    """``foreachBatch`` step that feeds ``step`` complete stretches of the arrival order.

    ``step(records, batch_id)`` must skip a batch id that it has finished. It
    gets even ids for micro-batches and odd ones for what ``finish`` releases.
    """

    def __init__(self, root: str, sides: tuple[str, ...], step: Callable[[DataFrame, int], None]):
        self.folders = BatchFolders(f"{root.rstrip('/')}/arrival")
        self.sides = sides
        self.step = step

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._hand_on(batch.sparkSession, batch.select("side", "key", "seq", "value", "ts_ms"), 2 * batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Hand on all waiting records: every topic has landed completely."""
        last = self.folders.last_committed(spark)
        if last is not None and last % 2 == 0:
            self._hand_on(spark, None, last + 1)

    def _arrived(self, spark: SparkSession, batches: Sequence[int]) -> DataFrame:
        paths = [self.folders.at(f"arrived/batch={b}") for b in batches]
        return spark.read.schema(RECORDS).parquet(*paths) if paths else spark.createDataFrame([], RECORDS)

    def _hand_on(self, spark: SparkSession, batch: DataFrame | None, number: int) -> None:
        """Take in ``batch`` and hand on what is complete; None releases everything."""
        f = self.folders
        if f.done(spark, number):
            return
        facts = f.facts(spark, f.last_committed(spark, number))
        tops, newest = facts.get("tops", {}), facts.get("newest", {})
        handed_on, up_to = facts.get("handed_on"), None
        if batch is not None:
            f.write(batch, "arrived", number)
            arrived = self._arrived(spark, [number])
            ends = arrived.groupBy("side").agg(F.min("seq").alias("low"), F.max("seq").alias("top")).collect()
            if handed_on is not None and any(row["low"] <= handed_on for row in ends):
                self._reject(arrived.where(F.col("seq") <= handed_on), number)
            for row in ends:
                tops[row["side"]] = max(row["top"], tops.get(row["side"], row["top"]))
            if ends:
                newest[str(number)] = max(row["top"] for row in ends)
            if all(side in tops for side in self.sides):
                up_to = min(tops[side] for side in self.sides)
        elif tops:
            up_to = max(tops.values())
        if up_to is not None and (handed_on is None or up_to > handed_on):
            waiting = self._arrived(spark, [int(b) for b in newest])
            ready = waiting.where(F.col("key").isNotNull() & (F.col("seq") <= up_to))
            ready = ready if handed_on is None else ready.where(F.col("seq") > handed_on)
            if not ready.isEmpty():
                self.step(ready, number)
            handed_on = up_to
            # Batches with nothing above this position need not be read again.
            newest = {b: top for b, top in newest.items() if top > up_to}
        f.commit(spark, number, {"tops": tops, "newest": newest, "handed_on": handed_on})

    def _reject(self, low: DataFrame, number: int) -> None:
        """Stop the run if ``low`` holds more than copies of records handed on before."""
        low = low.where(F.col("key").isNotNull())
        earlier = low.sparkSession.read.schema(f"{RECORDS}, batch long").parquet(self.folders.at("arrived"))
        unseen = low.join(earlier.where(F.col("batch") < number).select("seq"), "seq", "left_anti")
        if not unseen.isEmpty():
            self.folders.write(unseen, "rejected", number)
            raise OutOfOrderError(
                f"records arrived after later ones had been processed; see {self.folders.at(f'rejected/batch={number}')}"
            )


def new_records(batch: DataFrame, result_path: str, batch_id: int) -> DataFrame:
    """Records of ``batch`` without copies and without views that earlier batches have reported."""
    done = batch.sparkSession.read.schema("view_seq long, batch long").parquet(result_path)
    earlier = done.where(F.col("batch") < batch_id).select(F.col("view_seq").alias("seq"))
    return batch.dropDuplicates(["seq"]).join(earlier, "seq", "left_anti")
