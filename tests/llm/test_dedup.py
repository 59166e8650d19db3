"""Line, exact and near deduplication against brute force, on made-up rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from meteospark.llm.components import connected_components
from meteospark.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from meteospark.llm.line_dedup import remove_shared_lines
from meteospark.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, source string, removed string, kept string"


def made_up_documents(seed: int = 1, families: int = 12) -> list[tuple]:
    """Families of texts with random edits, exact copies and odd texts."""
    rng = random.Random(seed)
    texts = [None, "", " \n ", "one", "one", "One two", "A b c d e", "a B c d e"]
    for f in range(families):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 40, 200]))]
        for _ in range(rng.choice([1, 5, 15])):
            words = [w if rng.random() > 0.02 else "edit" + w for w in base]
            texts.append(" ".join(words))
        texts.append(" ".join(base))
    return [(i * 7 % 1009, t, f"s{i % 5}", "x", None) for i, t in enumerate(texts)]


def shingle_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("block_shingles", [2_000_000, 500])
def test_near_copies_match_brute_force(spark, block_shingles):
    rows = made_up_documents()
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), block_shingles=block_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_exact_copies_match_brute_force(spark):
    rows = made_up_documents(2) + [(5000, "one", "s", "x", None), (None, "one", "s", "x", None)]
    ids = defaultdict(list)
    for r in rows:
        ids[r[1] or ""].append(r[0])
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = sorted((str(i), max(j for j in same if j is not None), len(same)) for same in ids.values() for i in same)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_of_equal_texts_stays_whatever_the_ids(spark):
    rows = [(1, "a"), (1, "a"), (0, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "c"), (3, "d"), (3, "e"), (None, None), (None, "")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    kept = sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found if r.kept)
    assert kept == [("1", "1", 3), ("2", "2", 2), ("3", "3", 1), ("3", "3", 1), ("None", "None", 2), ("None", "None", 2)]


def test_golomb_codes_come_back():
    rng = np.random.default_rng(1)
    for n in (1, 2, 1000):
        values = np.unique(rng.integers(0, 10**6, n).astype(np.uint64))
        for shift in (0, 5, 12):
            assert (golomb_decode(golomb_encode(values, shift), len(values), shift) == values).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"own {i}\nshared\nfor two {i // 2}\nshared", f"s{i}", "x", None) for i in range(6)]
    rows += [(9, None, "s1", "x", None), (10, "shared", None, "x", None), (11, "twice\ntwice", "s1", "x", None)]
    found = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == "own 0\nshared\nfor two 0"
    assert all(found[i].text == f"own {i}\nfor two {i // 2}" for i in range(1, 6))
    assert found[9].text is None and found[10].text == "" and found[11].text == "twice\ntwice"
    assert found[0].removed == "x" and len(found) == len(rows)
    assert remove_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_short_lines_count_as_shared_on_half_of_all_sites_only(spark):
    copied, unspaced = "all five of these words", "本网站使用的所有内容均受版权保护"
    rows = [(i, f"own {i}", f"s{i}", "x", None) for i in range(20)]
    rows += [(100 + i, f"own {i}\n}}\n{copied}\n{unspaced}\n谢谢", f"s{i}", "x", None) for i in range(3)]
    rows += [(200 + i, f"Home\nYes.\nown {i}" if i < 9 else "Home", f"s{i}", "x", None) for i in range(10)]
    found = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[100] == f"own 0\n}}\n{copied}\n{unspaced}\n谢谢"
    assert [found[i] for i in (101, 102)] == [f"own {i}\n}}\n谢谢" for i in (1, 2)]
    assert found[200] == "Home\nYes.\nown 0" and found[208] == "Yes.\nown 8" and found[209] == ""
