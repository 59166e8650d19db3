"""Removal of repeated passages against a comparison of all windows."""

import random
from collections import Counter

import pytest

from meteospark.llm.repeated_passages import remove_repeated_passages, repeats
from meteospark.llm.suffixes import common, suffix_order


def plainly(texts: list[str | None], length: int) -> list[tuple]:
    """Bytes, removed bytes, runs and rest of each text, from counts of all its windows."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if windows[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), rest))
    return out


def made_up_texts() -> list[str | None]:
    """Texts that share passages of about the length looked for, and odd ones."""
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choices("abcdé", k=rng.randrange(1, 9))) for _ in range(n))

    passages = [words(n)[:size] for n, size in ((200, 149), (200, 150), (200, 151), (200, 260), (300, 700))]
    texts = [words(rng.randrange(5, 60)) + rng.choice(passages) + words(rng.randrange(60)) + rng.choice(["", *passages]) for _ in range(60)]
    base = words(300)
    texts += [base[:i] + "X" + base[i + 1 :] for i in range(0, 1500, 90)] + [words(90)] * 3 + [words(10)] * 2
    return [*texts, None, "", "a" * 700, "ab" * 400, "a" * 150, "abc " * 37 + "ab", "b" * 151, "漢字かな" * 60]


@pytest.mark.parametrize("together", [2000, 3])
def test_all_windows(spark, together):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, i, "clash") for i, t in enumerate(texts)], "doc_id long, text string, number int, kept string").repartition(5)
    found = remove_repeated_passages(docs, length=150, together=together).collect()
    expected = [(i if i % 9 else None, *r) for i, r in enumerate(plainly(texts, 150))]
    assert sorted(map(repr, (tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in found))) == sorted(map(repr, expected))


def test_very_long_texts(spark):
    line = "one line of a text that repeats itself for a very long time\n"
    texts = [" " * 1_500_000, line * 20_000, "".join(f"{i} " for i in range(300_000)), "x" * 399, "x" * 400]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(tuple(r[:4]) for r in found) == [(0, 1_500_000, 1_500_000, 1), (1, 1_200_000, 1_200_000, 1), (2, len(texts[2]), 0, 0), (3, 399, 0, 0), (4, 400, 0, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for size in (1, 2, 30, 400):
        start = bytes(rng.choices(b"ab", k=60))
        texts = [start[: rng.choice([0, 5, 24, 60])] + bytes(rng.choices(b"ab\0", k=rng.randrange(12))) for _ in range(size)]
        assert [texts[r] for r in suffix_order(texts)] == sorted(texts)
        assert sorted(suffix_order(texts)) == list(range(size))


def test_reach_of_repeats_matches_all_pairs():
    rng = random.Random(2)
    for _ in range(200):
        sides = [[bytes(rng.choices(b"ab", [9, 1], k=rng.randrange(1, 14))) for _ in range(12)] for _ in range(2)]
        pairs = list(dict.fromkeys(zip(*sides)))
        before, after = (list(s) for s in zip(*pairs))
        expected = []
        for i, (a, b) in enumerate(pairs):
            shared = [(common(a, c), common(b, d)) for j, (c, d) in enumerate(pairs) if j != i]
            enough = [s for s in shared if sum(s) >= 10]
            expected.append((max(s[0] for s in enough), max(s[1] for s in enough)) if enough else None)
        assert repeats(before, after, 10) == expected
