"""Shared steps of the named jobs: inputs, block planning and result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinloom.operators.ordered import Blocks, plan_blocks
from joinloom.session import new_output_dir
from joinloom.sources.topics import (
    CLICK_CHANGELOG,
    CLICK_STREAM,
    VIEW_CHANGELOG,
    VIEW_STREAM,
    changelog_records,
    stream_records,
)

# Window of the view-click joins as shipped, in milliseconds.
JOIN_WINDOW_MS = 10_000


def stream_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """View and click stream records of a source folder."""
    return stream_records(spark, source_dir, VIEW_STREAM), stream_records(spark, source_dir, CLICK_STREAM)


def changelog_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """View and click changelog records of a source folder."""
    return changelog_records(spark, source_dir, VIEW_CHANGELOG), changelog_records(spark, source_dir, CLICK_CHANGELOG)


def seq_blocks(*frames: DataFrame, rows_per_block: int | None = None, col: str = "seq") -> Blocks:
    """Blocks over the arrival positions of all ``frames`` together."""
    union = frames[0].select(col)
    for f in frames[1:]:
        union = union.unionByName(f.select(col))
    return plan_blocks(union, col, rows_per_block)


class Output:
    """The folders of one job run: a fresh directory under the shared folder."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.path = new_output_dir(spark, job, out_dir)

    def write(self, df: DataFrame, name: str = "result", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to the sub-folder ``name`` and return it read back from there."""
        target = f"{self.path}/{name}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        back = self.spark.read.schema(df.schema).parquet(target)
        return back.select(*df.columns)
