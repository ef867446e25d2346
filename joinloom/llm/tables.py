"""Inputs and intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.session import new_output_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    What follows reads the written rows, so a lost executor costs no more than
    the tasks it ran, and later passes do not compute ``df`` again.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
