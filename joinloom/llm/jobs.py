"""The text preparation operators as jobs over a folder of tables.

Each job takes ``(spark, source_dir)``, applies its operator to the whole table
and returns one row per document, piece or finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinloom.llm.binary_output import packed_matrix
from joinloom.llm.decontamination import find_leaks
from joinloom.llm.licenses import find_licences
from joinloom.llm.near_duplicates import near_duplicates
from joinloom.llm.packing import pack_documents
from joinloom.llm.preference_ranking import score_quality
from joinloom.llm.quality_rules import judge_quality
from joinloom.llm.secret_scan import find_secrets
from joinloom.llm.sharding import balanced_shards, text_size
from joinloom.llm.tables import read_table, text_of
from joinloom.llm.tokens import read_vocabulary
from joinloom.llm.whitening import whiten


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document, with the counts and votes behind it."""
    judged = judge_quality(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        *[c for c in judged.columns if c.startswith("vote_")],
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"), read_vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed id matrices with segment lengths and positions."""
    return packed_matrix(read_table(spark, source_dir, "documents"), read_vocabulary())


def byte_balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place in it, for eight shards of equal bytes."""
    placed = balanced_shards(read_table(spark, source_dir, "documents").select("doc_id", "text"), shards=8)
    return placed.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(text_of().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with other numbers and names."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every long random-looking value in the documents with its probability of being a secret, the value as a hash."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "word_number", F.sha2("candidate", 256).alias("value_sha256"), "probability", "is_secret")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; the quarter of ids marked ``held_out`` is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paragraph with a licence notice and its licence family."""
    return find_licences(read_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the 16 directions of largest variance, one row per direction."""
    white = whiten(read_table(spark, source_dir, "embeddings"))
    return white.select(
        "vec_id",
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "along"),
    ).select(
        "vec_id",
        (F.col("component") + 1).cast("int").alias("component"),
        "n",
        "deviation",
        "along.whitened",
        "along.explained",
        "identity_error",
    )
