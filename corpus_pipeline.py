"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (session, documents, folder of the stored
tables) and works on all that the one before it kept.  ``run`` applies them one after
another; every result is written as a table and read again, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm.line_dedup import remove_shared_lines
from meteospark.llm.near_dedup import near_duplicates
from meteospark.llm.packing import pack_documents
from meteospark.llm.quality import apply_quality_rules
from meteospark.llm.runtime import bounded, stored
from meteospark.llm.toxicity import fit_toxicity_model, is_toxic, score_toxicity


def with_row(docs: DataFrame) -> DataFrame:
    """The whole document as the one column ``row``.

    It stands for the id in operators that return one row per id, so a verdict comes back
    with its document and no join has to find it, whatever the ids.
    """
    return docs.select(F.struct("*").alias("row"))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject; null and empty texts are among them."""
    return apply_quality_rules(with_row(docs), lang_col="row.lang", id_col="row", text_col="row.text").where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose toxicity reaches the threshold of their language."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity_model(docs, labels)
    scored = score_toxicity(with_row(docs), model, id_col="row", text_col="row.text")
    return scored.where(~is_toxic(F.col("score"), F.col("row.lang"), model)).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes repeats of lines that several sources share, and documents left without words."""
    cleaned = remove_shared_lines(docs)
    return cleaned.where(F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r]")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    That is the one with the smallest id.  Every row has a number of its own, written down
    with it, so one row stays as well where ids are repeated or missing.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    key = F.struct("row.doc_id", "number")
    copies = near_duplicates(rows.select(key.alias("key"), "row.text"), id_col="key").where(~F.col("kept"))
    copies = bounded(stored(copies.select("key.number"), "near_copies"))
    return rows.join(copies, "number", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the stored documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
