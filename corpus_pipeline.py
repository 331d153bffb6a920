"""From raw documents to packed training sequences, one stage after the other.

Each stage gets all documents that the one before it kept, written as Parquet and read
again. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerrank.llm.decontamination import contaminated_documents
from offerrank.llm.language import train_language_model
from offerrank.llm.near_duplicates import near_duplicate_groups
from offerrank.llm.packing import pack_documents
from offerrank.llm.queries import read_table
from offerrank.llm.repeated_passages import remove_repeated_passages
from offerrank.llm.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or unlike every language that the labelled ones have."""
    rejected = docs.select("doc_id", train_language_model(docs).predict("text")["rejected"].alias("rejected")).where("rejected")
    return docs.join(Scratch(spark).save(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out that earlier documents have; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hit = contaminated_documents(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    scratch = Scratch(spark)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
