"""The corpus pipeline, stage by stage, on made-up rows with repeated and missing ids."""

import random

import pytest

import corpus_pipeline
from meteospark.llm.runtime import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, kept string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone letter window garden market winter silver morning paper".split()) + str(rng.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [(i, prose(i)) for i in range(20)]
    texts += [(None, prose(100)), (None, prose(101)), (3, prose(102)), (30, prose(5) + " end"), (31, prose(102) + " end"), (32, None), (33, ""), (34, "few words")]
    rows = [(i, t, None if n % 5 == 0 else "en", f"s{n % 4}", len(t or ""), "x", None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_clean_documents_whatever_their_ids(spark, small_root, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_root)
        assert result.columns == documents.columns
        docs = stored(result, "stage")
    found = sorted((str(r.doc_id), r.text) for r in docs.collect())
    clean = [(i, prose(i)) for i in range(20)] + [(None, prose(100)), (None, prose(101)), (3, prose(102))]
    assert found == sorted((str(i), t) for i, t in clean)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert packed.agg({"length": "sum"}).first()[0] == sum(r.doc_tokens for r in packed.where("start = 0").collect())


def test_one_of_equal_rows_stays(spark, small_root):
    rows = [(1, prose(1))] * 3 + [(None, prose(2))] * 2 + [(None, prose(3)), (4, prose(3)), (5, prose(5)), (5, prose(6))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_root).collect()
    assert sorted(r.text for r in kept) == sorted(prose(i) for i in (1, 2, 3, 5, 6))


def test_stages_take_an_empty_table(spark, small_root, documents):
    docs = documents.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_root), "stage")
        assert docs.count() == 0


def test_whole_run_packs_stored_documents(spark, small_root):
    sequences = corpus_pipeline.run(spark, small_root).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert sequences and all(r[1] <= 1024 for r in sequences)
