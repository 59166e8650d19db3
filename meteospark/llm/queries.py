"""The operators of this package applied to the stored ``documents`` table.

Each function takes the session and the folder with the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm.exact_dedup import exact_duplicates
from meteospark.llm.infilling import fill_in_middle
from meteospark.llm.language_id import fit_language_model, identify_language
from meteospark.llm.line_dedup import remove_shared_lines
from meteospark.llm.near_dedup import near_duplicates
from meteospark.llm.packing import pack_documents
from meteospark.llm.quality import apply_quality_rules
from meteospark.llm.sentencepiece_codec import encode_and_decode
from meteospark.llm.repeated_passages import remove_repeated_passages
from meteospark.llm.source_divergence import source_divergence
from meteospark.llm.token_counts import count_tokens
from meteospark.llm.toxicity import fit_toxicity_model, score_toxicity


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def part(parts: int):
    """Which of so many parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(read(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = encode_and_decode(read(spark, root, "documents"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents").withColumn("held_out", part(4) == 2)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select("doc_id", (part(4) == 2).alias("held_out"), "lang_pred", "score")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without repeats of lines that several sources share."""
    return remove_shared_lines(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, tokenizer measures and the verdict of the quality rules."""
    return apply_quality_rules(read(spark, root, "documents"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its identical copies stays."""
    return exact_duplicates(read(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_toxicity_model(docs, labels.where(part(3) != 1), precision=None)
    return score_toxicity(docs, model).select(
        "doc_id", (part(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return near_duplicates(read(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096."""
    return count_tokens(read(spark, root, "documents")).withColumn("over_limit", F.col("n_tokens") > 4096)


def documents_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for learning to fill in a missing middle, as digests."""
    found = fill_in_middle(read(spark, root, "documents"), digests=True)
    return found.withColumnsRenamed({"output": "output_sha256", "restored": "restored_sha256"})


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How each source's use of words differs from other sources and from its language."""
    return source_divergence(read(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur again."""
    return remove_repeated_passages(read(spark, root, "documents"), digests=True).withColumnRenamed("kept", "kept_sha256")
