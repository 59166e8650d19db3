"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to ``ORDER`` bytes counts which byte came
next.  A byte's code length is that of its count in the longest context that has seen it,
plus the cost of escaping from each longer context that hasn't.  The language whose frozen
counts code the whole text in the fewest bits wins.

Code lengths are worked out once for every context and byte seen in training, for all
languages together, so a text's bytes are looked up and not searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts
from meteospark.llm.sampling import sample_by_label

ORDER = 4
PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
#: Starts every text, so that its first bytes have a context too.
START = b"\n" * ORDER
#: Texts are scored together up to so many bytes, and longer ones in stretches.
STEP = 1 << 17


def prepared(text: str) -> bytes:
    return START + text.lower().encode()


def stretches(data: bytes) -> Iterator[bytes]:
    """A prepared text in parts, each after the ``ORDER`` bytes that are its first context."""
    for start in range(0, len(data) - ORDER, STEP):
        yield data[start : start + STEP + ORDER]


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each position from ``ORDER`` on, as one number."""
    out = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(length - 1, -1, -1):
        out = out << np.uint64(8) | data[ORDER - back : len(data) - back]
    return out


class Table:
    """Rows of values by key, found with one probe for nearly all keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values.astype(np.float32)
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        self.slots = np.full(1 << self.bits, -1, np.int32)
        if len(keys):
            self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        rows = self.slots[self._slot(keys)]
        wrong = np.flatnonzero((rows >= 0) & (self.keys[rows] != keys))
        if len(wrong):  # another key holds the slot: search the sorted keys
            at = np.minimum(np.searchsorted(self.keys, keys[wrong]), len(self.keys) - 1)
            rows[wrong] = np.where(self.keys[at] == keys[wrong], at, -1)
        return rows


class ContextModel:
    """Frozen counts of all languages."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        joined = [np.frombuffer(b"".join(map(prepared, texts[k])) or START, np.uint8) for k in self.languages]
        self.codes: list[Table] = []
        self.escapes: list[Table] = []
        for order in range(ORDER + 1 if joined else 0):
            found = [np.unique(grams(data, order + 1), return_counts=True) for data in joined]
            keys = np.unique(np.concatenate([k for k, _ in found]))
            contexts = np.unique(keys >> np.uint64(8))
            count = np.zeros((len(keys), len(joined)))
            for i, (k, n) in enumerate(found):
                count[np.searchsorted(keys, k), i] = n
            context = np.searchsorted(contexts, keys >> np.uint64(8))
            total, distinct = np.zeros((2, len(contexts), len(joined)))
            np.add.at(total, context, count)
            np.add.at(distinct, context, count > 0)
            # A context that a language has never seen costs nothing to leave.
            escape = np.where(total > 0, np.log2(np.maximum(total + distinct, 1) / np.maximum(distinct, 1)), 0.0)
            lower = self._bits(keys & np.uint64((1 << 8 * order) - 1), order - 1) if order else np.full((len(keys), len(joined)), 8.0)
            seen = np.log2(np.maximum(total + distinct, 1)[context] / np.maximum(count, 1))
            self.codes.append(Table(keys, np.where(count > 0, seen, escape[context] + lower)))
            self.escapes.append(Table(contexts, escape))

    def _bits(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Code length of each key's last byte after the bytes before it, for each language."""
        bits = np.zeros((len(keys), len(self.languages)), np.float32)
        left = np.arange(len(keys))
        for k in range(order, -1, -1):
            now = keys[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            rows = self.codes[k].find(now)
            hit = rows >= 0
            bits[left[hit]] += self.codes[k].values[rows[hit]]
            left, now = left[~hit], now[~hit]
            if not len(left):
                return bits
            rows = self.escapes[k].find(now >> np.uint64(8))
            known = rows >= 0
            bits[left[known]] += self.escapes[k].values[rows[known]]
        bits[left] += 8
        return bits

    def _totals(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each prepared text in each language."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts]) - ORDER
        starts = np.concatenate(([0], ends[:-1] + ORDER))
        bits = self._bits(grams(data, ORDER + 1), ORDER)
        # Sums from each start to its end, and from there to the next start, which are left out.
        bounds = np.column_stack((starts, ends)).ravel()[:-1]
        return np.add.reduceat(bits, bounds, axis=0, dtype=np.float64)[::2]

    def predict(self, texts: list[str | None]) -> list[list]:
        """Language and its posterior probability, given equal prior probabilities."""
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        rows = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        totals = np.zeros((len(texts), len(self.languages)))

        def add(held: list[tuple[int, bytes]]) -> None:
            for (i, _), bits in zip(held, self._totals([part for _, part in held])):
                totals[i] += bits

        held, size = [], 0
        for i in rows:
            for part in stretches(prepared(texts[i])):
                if held and size + len(part) > STEP:
                    add(held)
                    held, size = [], 0
                held.append((i, part))
                size += len(part)
        if held:
            add(held)
        for i in rows:
            total = totals[i]
            best = int(total.argmin())
            names[i] = self.languages[best]
            scores[i] = float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum())
        return [names, scores]


def fit_language_model(
    labelled: DataFrame, per_language: int = 300, longest: int = 20_000, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> ContextModel:
    """Counts from at most ``per_language`` documents of each language, chosen by a hash of
    their ids among those of at most ``longest`` characters.  Rows without a text or a
    language teach nothing."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    usable = rows.where(F.col("lang").isNotNull() & (F.length("text") <= longest))
    texts: dict[str, list[str]] = {}
    for row in sample_by_label(usable, "lang", per_language, "id").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    return ContextModel(texts)


def identify_language(docs: DataFrame, model: ContextModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``.

    Texts that are null or have no letter get ``und`` and a score of 0, as does every text
    under a model that has learned no language.  Very long texts are scored whole, in stretches.  Repeated rows are each predicted alike; an
    empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value
        return own.predict if own.languages else lambda texts: [["und"] * len(texts), [0.0] * len(texts)]

    return map_texts(docs, make, PREDICTED, id_col, text_col)
