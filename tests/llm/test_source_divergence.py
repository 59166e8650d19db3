"""Differences between sources against a plain computation."""

import re
from collections import Counter, defaultdict

import pytest

from meteospark.llm import source_divergence as D

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly(rows: list[tuple], least: int = 3, top: int = 200) -> list[tuple]:
    """All rows of the result, from whole vectors of counts."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def chances(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p = {s: chances(c) for s, c in groups.items()}
        q = chances(sum(groups.values(), Counter()))

        def f(a, b):
            return (a - b) ** 2 // b

        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found_rows, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found_rows, key=lambda r: (r[0], r[1].encode()))[:most]
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


MADE_UP = [
    *((f"Common words, {'left' * (i % 2)} of {'Right' * (i % 3)} number{i} çédille É é", "aa", f"s{i % 5}") for i in range(60)),
    *(("the same row again", None, "hot") for _ in range(50)),
    (None, "aa", "s1"), ("", "aa", "silent"), ("12 34 !", "bb", None), ("12", "bb", "x"), ("only once", "cc", "x"), ("tie tie", None, None), ("word " * 100_000, "aa", "long"), (" " * 2_000_000, "aa", "s0"),
]


def test_made_up_rows(spark):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in MADE_UP], "text string, lang string, source string, count int, term string").repartition(6)
    assert sorted(map(tuple, D.source_divergence(docs).collect())) == plainly(MADE_UP)
    assert D.source_divergence(docs.limit(0)).collect() == []


def test_many_runs_and_few_terms(spark, monkeypatch):
    monkeypatch.setattr(D.runs_of_postings, "__defaults__", (7,))
    docs = spark.createDataFrame(MADE_UP, "text string, lang string, source string").repartition(3)
    assert sorted(map(tuple, D.source_divergence(docs, least_documents=1, top_terms=3).collect())) == plainly(MADE_UP, 1, 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_dir, folder):
    docs = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, D.source_divergence(docs).collect())) == plainly(rows)
