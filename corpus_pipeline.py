"""A training corpus from raw documents, stage by stage.

Each stage is a function ``(spark, docs, source_dir)`` that returns the
documents it keeps; the last returns packed pieces. ``run`` writes every
stage's result and reads it back for the next, so a lost executor or a failed
stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.llm.decontamination import find_leaks
from joinloom.llm.near_duplicates import near_duplicates
from joinloom.llm.packing import pack_documents
from joinloom.llm.quality_rules import judge_quality
from joinloom.llm.secret_scan import find_secrets, redact
from joinloom.llm.tables import read_table, written
from joinloom.llm.tokens import read_vocabulary


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that the quality rules accept."""
    return judge_quality(docs, keep_text=True).where("kept").select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    copies = written(near_duplicates(docs).where("doc_id != class_id").select("doc_id"), "near_copies")
    return docs.join(copies, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark question."""
    benchmark = read_table(spark, source_dir, "benchmark")
    leaking = written(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking_documents")
    return docs.join(leaking, "doc_id", "left_anti")


def secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a placeholder."""
    return redact(docs, find_secrets(docs)).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in packed sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("secret scans", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
