"""The current records of a keyed table, kept in files that each micro-batch only adds to.

Rows are dealt into buckets by a hash of their key. A micro-batch writes one
new part for each bucket it touches and leaves all others alone. Once a
bucket has ``max_parts`` parts, the next change writes it anew as a single one.

Which parts make up the table is a small *layout* (bucket to batch numbers)
that the caller stores with its commit. Every layout is a version of the
table: parts that a newer version replaced stay readable for ``keep_versions``
further versions. Then the process that wrote them removes them; those of
earlier processes remain, since other jobs may read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.streaming.commits import exists, file_system

Layout = dict[str, list[int]]

BUCKETS = 16
BUCKETS_CONF = "joinloom.tableBuckets"
BUCKET_COUNT = "buckets"  # the entry of a layout that holds the number of buckets


class TableState:
    """Rows of ``schema`` under ``root``; of rows equal in ``identity`` the one greatest in ``order`` counts."""

    def __init__(
        self,
        root: str,
        schema: str,
        identity: Sequence[str],
        order: Sequence[str],
        bucket_by: str = "key",
        max_parts: int = 8,
        keep_versions: int = 3,
    ):
        self.root = root.rstrip("/")
        self.schema = schema
        self.identity = list(identity)
        self.order = list(order)
        self.bucket_by = bucket_by
        self.max_parts = max_parts
        self.keep_versions = keep_versions
        self.written: set[str] = set()
        self.replaced: list[tuple[int, str]] = []
        self.versions = 0

    def bucket(self, layout: Layout, column: str | None = None):
        """Bucket number of a row's key."""
        return F.pmod(F.xxhash64(column or self.bucket_by), F.lit(layout[BUCKET_COUNT][0])).cast("int")

    def start(self, spark: SparkSession) -> Layout:
        """The layout of an empty table. The number of buckets is fixed here: about the table's bytes / 200 MB."""
        return {BUCKET_COUNT: [int(spark.conf.get(BUCKETS_CONF, str(BUCKETS)))]}

    def latest(self, rows: DataFrame) -> DataFrame:
        """One row per identity: the one greatest in ``order``."""
        rest = [c for c in rows.columns if c not in self.identity and c not in self.order]
        last = rows.groupBy(*self.identity).agg(F.max(F.struct(*self.order, *rest)).alias("last"))
        return last.select(*[F.col(c) if c in self.identity else F.col(f"last.{c}").alias(c) for c in rows.columns])

    def _part(self, bucket: str | int, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}/bucket={bucket}"

    def parts(self, spark: SparkSession, layout: Layout, buckets: Sequence[int] | None = None) -> DataFrame:
        """All stored rows of some buckets (default: all), replaced ones included."""
        chosen = [b for b in layout if b != BUCKET_COUNT] if buckets is None else [str(b) for b in buckets]
        paths = [self._part(bucket, batch) for bucket in chosen for batch in layout.get(bucket, [])]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def read(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """The table of one version."""
        return self.latest(self.parts(spark, layout)) if layout else spark.createDataFrame([], self.schema)

    def update(
        self, layout: Layout, changes: DataFrame, touched: Sequence[int], batch_id: int, needed: Column | None = None
    ) -> Layout:
        """Store ``changes``, which lie in the buckets ``touched``, and return the next version's layout.

        Current rows that are not ``needed`` any more go when their bucket's parts are merged.
        """
        if not touched:
            return layout
        spark = changes.sparkSession
        full = [b for b in touched if len(layout.get(str(b), [])) >= self.max_parts]
        rows = changes.unionByName(self.parts(spark, layout, full)) if full else changes
        dealt = self.latest(rows).withColumn("bucket", self.bucket(layout))
        if needed is not None and full:
            dealt = dealt.where(~F.col("bucket").isin(full) | needed)
        folder = f"{self.root}/batch={batch_id}"
        dealt.repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        following = dict(layout)
        self.versions += 1
        for b in touched:
            older = layout.get(str(b), [])
            if b in full:  # a bucket in which nothing is needed any more has no part
                following[str(b)] = [batch_id] if needed is None or exists(spark, self._part(b, batch_id)) else []
            else:
                following[str(b)] = [*older, batch_id]
            self.written.add(self._part(b, batch_id))
            if b in full:
                self.replaced += [(self.versions, self._part(b, batch)) for batch in older]
        return following

    def tidy(self, spark: SparkSession) -> None:
        """Remove this process's parts that were replaced ``keep_versions`` versions ago."""
        due = {path for version, path in self.replaced if version <= self.versions - self.keep_versions}
        self.replaced = [entry for entry in self.replaced if entry[1] not in due]
        for path in self.written & due:
            fs, p = file_system(spark, path)
            fs.delete(p, True)
        self.written -= due
