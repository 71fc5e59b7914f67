"""One function per corpus job, each taking a session and the folder of the tables.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.config import new_work_folder
from jobsight.llm import (
    byte_bpe,
    decontamination,
    divergence,
    lattice_model,
    lexical_search,
    near_text,
    near_vectors,
    piece_bpe,
    quality,
    substrings,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one to keep."""
    return near_text.near_duplicates(table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain test items, with the share of each item they cover."""
    return decontamination.leaked_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def byte_bpe_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = table(spark, root, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    docs = docs.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the quality filter draws, with their weights."""
    return quality.resample(table(spark, root, "documents"), table(spark, root, "labels"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many stand in repeated passages, and a digest of the rest."""
    cut = substrings.cut_repeats(table(spark, root, "documents"))
    return cut.select("doc.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return near_vectors.near_vectors(table(spark, root, "embeddings"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document; a fifth of them, chosen by a checksum of the id, is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    docs = table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return lattice_model.score_documents(docs, byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken")))


def piece_bpe_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of SentencePiece tokens of every document, with digests of its ids and of the text they decode to."""
    model = piece_bpe.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    docs = table(spark, root, "documents").select("doc_id", piece_bpe.encode(F.col("text"), model).alias("ids"))
    docs = docs.select("doc_id", "ids", piece_bpe.decode(F.col("ids"), model).alias("decoded"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that tell each of them from its language."""
    return divergence.source_divergence(table(spark, root, "documents"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each test item best."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))
