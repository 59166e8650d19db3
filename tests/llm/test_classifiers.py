"""Quality rules, language identification and toxicity. Made-up rows and held-out accuracy."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from meteospark.llm.language_id import ContextModel, fit_language_model, identify_language
from meteospark.llm.quality import apply_quality_rules, repeated_words
from meteospark.llm.queries import document_languages, document_toxicity
from meteospark.llm.toxicity import _parts as labelled_parts
from meteospark.llm.toxicity import fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string, lang string, score string"
ODD = [(1, None, "en", "x"), (2, "", None, "x"), (3, "12 34", "en", None), (4, "word " * 5000, "en", "x"), (4, "word " * 5000, "en", "x")]


def test_quality_rules_reject_symbol_spam_and_keep_prose(spark, mid_root):
    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet")).select("doc_id", "text", "lang")
    prose = docs.where(~F.col("text").rlike(r"\*\*\*|!! | \| "))
    # Invented spam: every word of a document followed by symbols.
    spam = prose.select((F.col("doc_id") + 10_000_000).alias("doc_id"), F.regexp_replace("text", " ", "*** ").alias("text"), "lang").where("doc_id % 10 = 0")
    judged = apply_quality_rules(prose.unionByName(spam)).where("not base_failed").withColumn("spam", F.col("doc_id") >= 10_000_000)
    kept = {r.spam: r.share for r in judged.groupBy("spam").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[False] > 0.99 and kept[True] < 0.05


def test_quality_rules_judge_a_rare_language_by_itself(spark):
    english = "river stone letter window garden market winter silver morning paper people water house summer".split()
    hindi = "नदी पत्थर पत्र खिड़की बगीचा बाज़ार सर्दी चांदी सुबह कागज़ लोग पानी घर गर्मी".split()

    def prose(words: list[str], seed: int) -> str:
        return " ".join(np.random.default_rng(seed).choice(words, 80))

    rows = [(i, prose(english, i), "en", None) for i in range(150)]
    rows += [(1000 + i, prose(hindi, i), "hi" if i < 3 else None, None) for i in range(6)]
    judged = apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(rows) and all(r.kept for r in judged)


def test_repeated_words():
    assert repeated_words(b"a b c d a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b c".split()) == 0


def test_odd_rows_have_a_result(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert [r.kept for r in apply_quality_rules(docs).collect()] == [False] * len(ODD)
    model = ContextModel({"en": ["the cat and the hat"], "de": ["der Hund und die Katze"]})
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, model).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] in ("en", "de")
    labels = spark.createDataFrame([(4, 1), (9, None)], "doc_id long, toxic int")
    scores = score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    empty = docs.limit(0)
    assert apply_quality_rules(empty).count() == identify_language(empty, fit_language_model(empty)).count() == 0


def test_languages_of_held_out_documents(spark, mid_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(mid_root, "documents.parquet")).select("doc_id", "lang").collect()}
    held = [r for r in document_languages(spark, mid_root).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in held)
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in held]) > 0.97


def test_toxicity_is_learned_from_long_texts_and_from_every_part(spark):
    # Invented texts: each of five made-up insults stands in texts of one length only.
    insults = ["grobnak", "vulzit", "snarpel", "quodrim", "blixtor"]
    words = "river stone letter window garden market winter silver morning paper people water house summer".split()
    rows = []
    for i in range(400):
        text = np.random.default_rng(i).choice(words, 4000 if i % 5 == 0 else 30).tolist()
        if i % 2:
            text[3::4] = [insults[i % 5]] * len(text[3::4])
        rows.append((i, " ".join(text), "en", None, i % 2))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    assert docs.where("length(text) > 20000").count() == 80
    model = fit_toxicity_model(docs, docs.select("doc_id", "toxic"), precision=None, part_characters=600_000)
    new = [(i, f"river {w} stone {w} letter {w} window {w} garden", None, None) for i, w in enumerate([*insults, "paper"])]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, SCHEMA), model).collect()}
    assert all(scores[i] > 0.5 for i in range(5)) and scores[5] < 0.5


def test_labelled_texts_stay_rows_of_their_own_until_learned_from(spark):
    rows = spark.createDataFrame([(i, "river stone", i % 2) for i in range(50)], "id long, text string, label int")
    dealt = labelled_parts(rows, 3)
    texts = dealt.withColumn("task", F.spark_partition_id()).collect()
    # Two words and five places of padding, at four bytes each.
    assert len(texts) == 50 and {len(r.words) for r in texts} == {28}
    assert len({(r.part, r.task) for r in texts}) == len({r.part for r in texts}) == 3


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(root, "labels.parquet")).collect()}
    held = [(truth[r.doc_id], r.predicted) for r in document_toxicity(spark, root).collect() if r.held_out and r.doc_id in truth]
    flagged, toxic = [t for t, p in held if p], [p for t, p in held if t]
    assert np.mean(flagged) > 0.85 and np.mean(toxic) > 0.6
