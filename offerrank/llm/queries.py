"""The corpus operators with production settings, over the tables of a folder.

Each function takes a session and a folder that holds ``<table>.parquet`` files, and works on
all rows and whole texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from offerrank.llm.chat import format_conversations, read_marked_turns, unescaped
from offerrank.llm.decontamination import contaminated_documents
from offerrank.llm.language import train_language_model
from offerrank.llm.near_duplicates import near_duplicate_groups
from offerrank.llm.near_vectors import near_vector_groups
from offerrank.llm.packing import pack_documents
from offerrank.llm.perplexity import quality
from offerrank.llm.pieces import PieceCodec
from offerrank.llm.repeated_passages import remove_repeated_passages
from offerrank.llm.scratch import Scratch
from offerrank.llm.sharding import shard_rows


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int) -> Column:
    """Whether a document is in the first of so many folds, which its id decides."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == 0


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in benchmark passages, and of how many items."""
    found = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document earlier documents have in passages of 13 words or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24 of equal size in bytes, and its place there."""
    return shard_rows(read_table(spark, folder, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


_DIGESTS = T.StructType(
    [T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType())]
)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, and sum up what can be read back from the output."""

    @arrow_udf(_DIGESTS)
    def read_back(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist(), strict=True):
            turns = read_marked_turns(text)
            learned = "".join(unescaped(text[s["start"] : s["end"]]) for s in spans)
            said = "".join(f"{t['role']}\n{t['text']}\n" for t in turns)
            out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string())
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_DIGESTS.names)

    formatted = format_conversations(rows)
    digests = formatted.select("conv_id", read_back("formatted", "loss_spans").alias("d"), F.char_length("formatted").cast("long").alias("formatted_chars"))
    return digests.select("conv_id", "d.*", "formatted_chars")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of 0.95 or more."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~in_fold(5)))
    found = docs.select("doc_id", in_fold(5).alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good and not toxic."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return quality(read_table(spark, folder, "documents"), trusted)


def text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document and what they decode to, as digests."""
    codec = PieceCodec()
    ids = read_table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    found = ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join("ids", " ")).alias("ids_sha256"),
        digest(codec.decode(F.col("ids"))).alias("decoded_sha256"),
    )
    return Scratch(spark).save(found, "pieces")
