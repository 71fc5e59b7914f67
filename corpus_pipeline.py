"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder of the tables), works on all documents that
the one before it kept, and returns the documents that go on; the last returns
their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm import byte_bpe, decontamination, near_text, quality, substrings
from jobsight.llm.queries import table, tokenizer_file
from jobsight.llm.tables import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality filter rejects."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_text.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur in several places; texts without any stay as they are."""
    cut = substrings.cut_repeats(docs).withColumn("text", F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(F.col("doc.text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_test_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.without_leaks(docs, table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text as decoded from them."""
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return coded.withColumns({"n_tokens": F.size("ids").cast("long"), "text": byte_bpe.decode(F.col("ids"), ranks).cast("string")})


STAGES = [
    ("quality filter", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("test leaks", drop_test_leaks),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
