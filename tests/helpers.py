"""Small test inputs and result comparison."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "key string, seq long, value string, ts_ms long"
TOPIC_TABLE_NAMES = ("view_stream", "click_stream", "view_changelog", "click_changelog", "wire_log")


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Records from (seq, key, value, ts_ms) tuples."""
    return spark.createDataFrame([(k, s, v, t) for s, k, v, t in rows], RECORD_SCHEMA)


def split_sides(spark: SparkSession, log: list[tuple]) -> tuple[DataFrame, DataFrame]:
    """Views and clicks from (seq, side, key, value, ts_ms) tuples, side 'L' or 'R'."""
    left = [(s, k, v, t) for s, side, k, v, t in log if side == "L"]
    right = [(s, k, v, t) for s, side, k, v, t in log if side == "R"]
    return records(spark, left), records(spark, right)


def _fix(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, (pd.Timestamp, datetime.datetime)):
        x = pd.Timestamp(x)
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.date().isoformat() if x == x.normalize() else x.isoformat()
    if isinstance(x, datetime.date):
        return x.isoformat()
    if isinstance(x, float):
        return round(x, 9)
    if hasattr(x, "item"):
        return x.item()
    if type(x).__name__ == "Decimal":
        return float(x)
    return x


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    return sorted(
        (tuple(_fix(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def spark_rows(df: DataFrame) -> list[tuple]:
    """A Spark result's rows as sorted tuples, collected without going through floats."""
    return sorted(
        (tuple(_fix(v) for v in row) for row in df.collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run SQL in DuckDB over the topic tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TOPIC_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def duck_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    """The SQL's rows, projected to ``columns``, as sorted tuples of exact Python values."""
    con = duckdb.connect()
    for t in TOPIC_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    projection = ", ".join(f'"{c}"' for c in columns)
    fetched = con.execute(f"SELECT {projection} FROM ({sql}) q").fetchall()
    return sorted(
        (tuple(_fix(v) for v in row) for row in fetched),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def assert_same(result: DataFrame, sql: str, folder: str) -> int:
    """The Spark result equals the SQL's rows (as multisets); returns the row count."""
    cols = list(result.columns)
    a, b = spark_rows(result), duck_rows(sql, folder, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    assert a == b
    return len(a)
