"""Per-batch folders and commit files for ``foreachBatch`` steps.

A step writes everything of micro-batch ``b`` into folders named
``batch=<b>`` and finally the commit file ``commits/batch=<b>``, which also
holds the few facts the next micro-batch needs. A replayed batch that has a
commit file is skipped; one without is computed again from the latest
committed batch, and its folders are overwritten, so each batch's output is
published exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for its calls."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and not fs.getFileStatus(p).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears complete or not at all."""
    fs, p = file_system(spark, path)
    _, part = file_system(spark, f"{path.rsplit('/', 1)[0]}/.part-{path.rsplit('/', 1)[1]}")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """The ``batch=<id>`` entries of ``folder``, in order."""
    if not exists(spark, folder):
        return []
    fs, p = file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))


class BatchFolders:
    """Folders of one ``foreachBatch`` run under ``root``; ``elsewhere`` places some of them in other locations."""

    def __init__(self, root: str, elsewhere: dict[str, str | None] | None = None):
        self.root = root.rstrip("/")
        self.elsewhere = {name: path.rstrip("/") for name, path in (elsewhere or {}).items() if path}

    def at(self, name: str) -> str:
        folder, slash, rest = name.partition("/")
        return f"{self.elsewhere.get(folder, f'{self.root}/{folder}')}{slash}{rest}"

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return exists(spark, self.at(f"commits/batch={batch_id}"))

    def last_committed(self, spark: SparkSession, before: int = 1 << 62) -> int | None:
        ids = [b for b in batch_ids(spark, self.at("commits")) if b < before]
        return ids[-1] if ids else None

    def facts(self, spark: SparkSession, batch_id: int | None) -> dict:
        """What was noted when ``batch_id`` was committed; nothing for None."""
        return {} if batch_id is None else json.loads(read_text(spark, self.at(f"commits/batch={batch_id}")))

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.at(f"{name}/batch={batch_id}"))

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Rows of all batches, none if nothing was written yet."""
        path, empty = self.at(name), spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(*empty.columns) if exists(spark, path) else empty

    def commit(self, spark: SparkSession, batch_id: int, facts: dict | None = None) -> None:
        write_text(spark, self.at(f"commits/batch={batch_id}"), json.dumps(facts or {}))
