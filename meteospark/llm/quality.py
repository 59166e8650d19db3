"""Quality rules from word counts and from how well a public vocabulary fits a text.

A tokenizer that knows a language spends few tokens on its ordinary prose.  Spam of symbols,
broken encodings and tables show as few characters per token, many tokens that are mere
parts of characters, or a few tokens that make up most of the text (a low collision
entropy).  What is usual differs by language, so the bands of accepted values lie around the
median of each language, taken over all its documents.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts, stored, vocabulary_file
from meteospark.llm.segments import byte_level

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

LONGS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
DOUBLES = ["chars_per_token", "byte_share", "token_entropy"]
FIELDS = T.StructType(
    [T.StructField(c, T.LongType()) for c in LONGS] + [T.StructField(c, T.DoubleType()) for c in DOUBLES] + [T.StructField("script", T.StringType())]
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows)
    equal = np.diff(windows[order]) == 0
    if not equal.any():
        return 0
    again, covered = np.zeros(len(windows), bool), np.zeros(len(words), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


@lru_cache(maxsize=10_000)
def script_name(character: str) -> str:
    import unicodedata

    return unicodedata.name(character, "?").split()[0] if character.isalpha() else ""


def script_of(text: str) -> str:
    """The writing system of most letters, as Unicode names it; empty without letters."""
    by_script: dict[str, int] = {}
    for character in set(text):
        if name := script_name(character):
            by_script[name] = by_script.get(name, 0) + text.count(character)
    return min(by_script, key=lambda s: (-by_script[s], s)) if by_script else ""


@lru_cache(maxsize=2)
def partial_tokens(ranks: bytes) -> np.ndarray:
    """For each id of a byte-level vocabulary, whether it is only a part of a character."""
    vocabulary = byte_level(ranks).vocabulary
    partial = np.zeros(max(vocabulary.values()) + 1, bool)
    for piece, i in vocabulary.items():
        try:
            piece.decode()
        except UnicodeDecodeError:
            partial[i] = True
    return partial


def measure(text: str, encode, partial: np.ndarray) -> tuple:
    """The values of FIELDS for one text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    ids = np.frombuffer(encode(text), np.uint32)
    entropy = share = 0.0
    if len(ids):
        ordered = np.sort(ids)
        ends = np.flatnonzero(np.concatenate((ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(ends, prepend=-1) / len(ids)
        entropy, share = -float(np.log2(counts @ counts)), float(np.count_nonzero(partial[ids])) / len(ids)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(ids),
        len(text) / max(1, len(ids)),
        share,
        entropy,
        script_of(text),
    )


def measure_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, ranks: str = "byte_bpe_multi_50k.tiktoken", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the counts and tokenizer measures of its whole text."""
    content = vocabulary_file(tokenizer_dir, ranks)

    def make():
        encode, partial = byte_level(content).encode, partial_tokens(content)
        return lambda texts: list(zip(*(measure(t or "", encode, partial) for t in texts)))

    return map_texts(docs, make, FIELDS, id_col, text_col)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_quality_rules(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    lang_col: str | None = "lang",
    least_chars: float = 0.82,
    least_entropy: float = 0.82,
    more_partial: float = 0.2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and, compared with the median of its
    language, has at least ``least_chars`` times the characters per token, at least
    ``least_entropy`` times the entropy, and a share of partial characters that is not more
    than ``more_partial`` above.  Documents without a language go by their script.  A rare
    language has its own median too, as those of others say nothing about it.  Null texts
    count as empty and fail.  Repeated rows are judged alike; an empty table gives an empty
    result.
    """
    group = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col else F.lit("")
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), group.alias("lang")).alias("key"), F.col(text_col).alias("text"))
    text = "key.id" + text_col.removeprefix(id_col) if text_col.startswith(id_col + ".") else "text"
    measured = stored(measure_documents(keyed, tokenizer_dir, id_col="key", text_col=text), "quality").withColumns(
        {
            "base_failed": base_failed(),
            "group": F.when(F.col("key.lang") != "", F.concat(F.lit("lang "), "key.lang")).otherwise(F.concat(F.lit("script "), "script")),
        }
    )
    usual = [F.percentile_approx(c, 0.5, 1000).alias(f"usual_{c}") for c in DOUBLES]
    judged = measured.where(~F.col("base_failed"))
    # One row for each language or script: small enough to send to all tasks.
    found = measured.join(F.broadcast(judged.groupBy("group").agg(*usual)), "group", "left")
    fits = (
        (F.col("chars_per_token") >= least_chars * F.col("usual_chars_per_token"))
        & (F.col("token_entropy") >= least_entropy * F.col("usual_token_entropy"))
        & (F.col("byte_share") <= F.col("usual_byte_share") + more_partial)
    )
    return found.select(
        F.col("key.id").alias(id_col), *LONGS, *DOUBLES, "group", "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(False))).alias("kept")
    )
