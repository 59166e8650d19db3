"""Text operators against plain recomputation. All texts are made up, save for the stored chats."""

import os
import random
import re
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pandas as pd
import pytest

from meteospark.llm import language_id
from meteospark.llm.chat_format import turns
from meteospark.llm.language_id import ORDER, ContextModel, prepared
from meteospark.llm.line_dedup import remove_shared_lines
from meteospark.llm.quality import measure_documents
from meteospark.llm.token_counts import count_tokens


def code_length(learned: bytes, text: bytes) -> float:
    """Bits of a text's bytes under the counts of one language, context by context."""
    followers = defaultdict(Counter)
    for i in range(ORDER, len(learned)):
        for order in range(ORDER + 1):
            followers[learned[i - order : i]][learned[i]] += 1
    bits = 0.0
    for i in range(ORDER, len(text)):
        for order in range(ORDER, -1, -1):
            seen = followers.get(text[i - order : i])
            if seen is None:
                continue
            if text[i] in seen:
                bits += log2((seen.total() + len(seen)) / seen[text[i]])
                break
            bits += log2((seen.total() + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("step", [7, 1 << 17])
def test_code_lengths(monkeypatch, step):
    monkeypatch.setattr(language_id, "STEP", step)
    rng = random.Random(1)
    learned = {"a": ["the cat and the hat", "then that"], "b": ["der Hund und die Katze"], "c": ["日本語の本"]}
    model = ContextModel(learned)
    texts = ["".join(rng.choices("thecandru é本\n", k=rng.randint(1, 60))) + "x" for _ in range(50)]
    names, scores = model.predict(texts)
    for text, name, score in zip(texts, names, scores):
        bits = {k: code_length(b"".join(map(prepared, v)), prepared(text)) for k, v in learned.items()}
        assert bits[name] < min(bits.values()) + 1e-3
        assert score == pytest.approx(1 / sum(2 ** (bits[name] - b) for b in bits.values()), abs=1e-3)


def test_texts_without_letters_have_no_language():
    model = ContextModel({"a": ["the cat"], "b": ["der Hund"]})
    assert model.predict(["½", "Ⅷ ①", "12_3", " " * 3_000_000, "é"])[0][:4] == ["und"] * 4
    long = model.predict(["the cat " * 400_000])
    assert long[0] == ["a"] and long[1][0] > 0.99


def test_shared_lines(spark):
    rng = random.Random(2)
    lines = [f"this is the long line {i}" for i in range(40)] + [f"short {i}" for i in range(20)] + ["", "  "]
    weights = [1 / (1 + i % 20) for i in range(len(lines))]
    rows = [(i, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 6))), f"s{rng.randint(0, 29)}") for i in range(400)]
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for at, line in enumerate(text.split("\n")):
            sites[line].add(site)
            first.setdefault(line, (i, at))
    half = len({site for _, _, site in rows}) / 2
    shared = {s for s in sites if s.strip() and len(sites[s]) >= (3 if len(s.split()) >= 5 else half)}
    # Lines of both kinds, settled by sketches and by exact counts.
    assert any(len(sites[s]) >= 15 for s in shared) and any(len(sites[s]) < 12 for s in shared) and set(sites) - shared - {"", "  "}
    expected = {i: "\n".join(s for at, s in enumerate(t.split("\n")) if s not in shared or first[s] == (i, at)) for i, t, _ in rows}
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_removal_from_a_text_of_very_many_repeated_lines(spark):
    rows = [(i, "one of the lines repeated\n" * 200_000 + f"own {i}", f"s{i}") for i in range(3)]
    found = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {0: "one of the lines repeated\nown 0", 1: "own 1", 2: "own 2"}


def test_base_counts_of_the_quality_rules(spark):
    rng = random.Random(3)
    parts = ["a", "b", "cé", "#", "<x>", "\xa0", " ", " ", " ", "\n", "\n", "\t", "\x0b", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure_documents(rows).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text


def test_counts_of_very_long_texts(spark):
    rows = [(1, " " * 2_000_000), (2, "x" * 2_000_000), (3, "same line\n" * 200_000)]
    found = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].n_bytes == 2_000_000 and found[i].n_tokens > 0 for i in (2, 3)) and found[1].n_bytes == 2_000_000


@pytest.mark.parametrize("hidden, least", [(0.0, 0.99), (0.2, 0.8)])
def test_roles_of_stored_chats(mid_root, hidden, least):
    """Share of lines that get their true role, also where markers are missing."""
    rng = random.Random(4)
    chats = pd.read_parquet(os.path.join(mid_root, "conversations.parquet")).dropna(subset=["text", "role"]).sort_values(["conv_id", "turn"])
    markers, right = {"user": "User: ", "assistant": "Assistant: ", "system": "System: "}, []
    for _, chat in chats[chats.role.isin(markers)].groupby("conv_id"):
        said = [(role, text.strip()) for role, text in zip(chat.role, chat.text) if text.strip()]
        transcript = "\n".join((markers[role] if n == 0 or rng.random() >= hidden else "") + text for n, (role, text) in enumerate(said))
        truth = [role for role, text in said for _ in text.split("\n")]
        found = [role for role, text in turns(transcript) for _ in text.split("\n")]
        right += [a == b for a, b in zip(truth, found)] if len(truth) == len(found) else [False] * len(truth)
    assert np.mean(right) >= least
