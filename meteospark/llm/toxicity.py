"""Toxicity scores from a small convolutional classifier of words.

Words are hashed into two embeddings each, which are added.  Filters over one, two and three
words slide over the text; each keeps its highest value, and a logistic layer turns these
into a score.  The network learns from all labelled documents: tasks train it, in numpy, on a
part each, and the results are averaged.  For scoring, each filter's product with every
embedding is worked out beforehand, so that a word costs a few additions.  Decision thresholds
are calibrated for each language on documents held back.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import bounded, map_texts, stored
from meteospark.llm.segments import Bounded

BUCKETS = 1 << 15
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
HIDDEN = 0.7
STEPS = 10_000
SCORE = T.StructType([T.StructField("score", T.DoubleType())])
STRIPPED = ".,;:!?\"'()[]*#$%&|<>-"


class Words:
    """Bucket pairs of words, as one number of 30 bits each; 0 pads the ends of texts."""

    def __init__(self):
        self.known = Bounded(self.buckets)

    @staticmethod
    def buckets(word: str) -> int:
        h = zlib.crc32((word.strip(STRIPPED) or word).encode()) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
        return (1 + (h >> 49) % (BUCKETS - 1)) << 15 | 1 + (h >> 30 & 0x7FFF) % (BUCKETS - 1)

    def __call__(self, text: str) -> np.ndarray:
        words = text.lower().split()
        pad = [0] * (max(WIDTHS) - 1)
        return np.array([*pad, *map(self.known.__getitem__, words), *pad, 0], np.int32)


def parameters(rng: np.random.Generator) -> dict[str, np.ndarray]:
    p = {"first": rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)), "second": rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))}
    p |= {f"filter{w}": rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)) for w in WIDTHS}
    p |= {"weights": rng.normal(0, 0.3, len(WIDTHS) * FILTERS), "bias": np.zeros(1)}
    p["first"][0] = p["second"][0] = 0
    return {k: v.astype(np.float32) for k, v in p.items()}


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, start: dict[str, np.ndarray], weight: float, epochs: int, steps: int, batch: int = 64, rate: float = 0.01
) -> dict[str, np.ndarray]:
    """Adam on the logistic loss, from ``start`` on, for ``epochs`` rounds and at least ``steps`` batches.

    Label 1 counts ``weight`` times.  Only the words that a filter's maximum picked get a gradient.
    """
    rng = np.random.default_rng(7)
    p = {k: v.copy() for k, v in start.items()}
    first_moment, second_moment = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(max(epochs, -(-steps * batch // len(texts)))):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            picked = [strongest_windows([texts[i] for i in some], p, rng) for some in stretches(rows, texts)]
            features, windows = (np.concatenate(found) for found in list(zip(*picked))[:2])
            buckets = np.concatenate([found[2] for found in picked])
            features = np.maximum(features, 0)
            score = 1 / (1 + np.exp(-np.clip(features @ p["weights"] + p["bias"], -30, 30)))
            error = ((score - labels[rows]) * np.where(labels[rows] == 1, weight, 1) / len(rows)).astype(np.float32)
            gradients = {"weights": features.T @ error, "bias": error.sum(keepdims=True)}
            back = np.outer(error, p["weights"]) * (features > 0)
            to_words, at = np.zeros_like(windows), 0
            for i, w in enumerate(WIDTHS):
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                seen = windows[:, at : at + w * FILTERS].reshape(len(rows), FILTERS, w * DIMENSIONS)
                gradients[f"filter{w}"] = np.einsum("rfx,rf->xf", seen, own)
                to_words[:, at : at + w * FILTERS] = (own[:, :, None] * p[f"filter{w}"].T[None]).reshape(len(rows), -1, DIMENSIONS)
                at += w * FILTERS
            to_words, words = to_words.reshape(-1, DIMENSIONS), buckets.ravel()
            touched = to_words.any(axis=1)
            step += 1
            correct = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, bucket in (("first", words >> 15), ("second", words & 0x7FFF)):
                which, inverse = np.unique(bucket[touched], return_inverse=True)
                g = np.zeros((len(which), DIMENSIONS), np.float32)
                np.add.at(g, inverse, to_words[touched])
                first_moment[name][which] = 0.9 * first_moment[name][which] + 0.1 * g
                second_moment[name][which] = 0.999 * second_moment[name][which] + 0.001 * g * g
                p[name][which] -= rate * correct * first_moment[name][which] / (np.sqrt(second_moment[name][which]) + 1e-8)
                p[name][0] = 0
            for name, g in gradients.items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * g
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * g * g
                p[name] -= rate * correct * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
    return p


def stretches(rows: np.ndarray, texts: Sequence[np.ndarray], limit: int = 1 << 17) -> list[np.ndarray]:
    """``rows`` in groups of about ``limit`` words, so that long texts don't meet in memory."""
    ends = np.cumsum([len(texts[i]) for i in rows])
    return np.split(rows, np.flatnonzero(np.diff(ends // limit)) + 1)


def strongest_windows(texts: list[np.ndarray], p: dict[str, np.ndarray], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's highest value in each text, and the embeddings and bucket pairs of the words that gave it."""
    words = np.concatenate(texts)
    # Hiding words at random keeps a rare word from standing for a document's label.
    words = np.where(rng.random(len(words)) < HIDDEN, 0, words)
    sizes = [len(t) for t in texts]
    starts = np.cumsum([0, *sizes[:-1]])
    embedded = p["first"][words >> 15] + p["second"][words & 0x7FFF]
    values, windows, buckets = [], [], []
    for w in WIDTHS:
        n = len(words) - w + 1
        found = sum(embedded[i : i + n] @ p[f"filter{w}"][i * DIMENSIONS : (i + 1) * DIMENSIONS] for i in range(w))
        best = np.array([s + found[s : s + size - max(WIDTHS) + 1].argmax(axis=0) for s, size in zip(starts, sizes)])
        values.append(np.take_along_axis(found, best, axis=0))
        at = (best[:, :, None] + np.arange(w)).reshape(len(texts), -1)
        windows.append(embedded[at])
        buckets.append(words[at])
    return np.concatenate(values, axis=1), np.concatenate(windows, axis=1), np.concatenate(buckets, axis=1)


def _parts(rows: DataFrame, parts: int) -> DataFrame:
    """Labelled texts as bucket pairs, dealt by a hash of their ids into ``parts`` partitions.

    Each text stays a row of its own, so that no row or batch grows with the size of a part.
    Within a part, rows are in an order that depends on themselves alone.
    """

    def make():
        words = Words()
        return lambda texts: [[words(t).tobytes() for t in texts]]

    name = F.col("id").cast("string")
    part = F.pmod(F.xxhash64(name, F.lit("part")), F.lit(parts)).cast("int").alias("part")
    keyed = rows.select(F.struct(part, F.crc32(name.cast("binary")).alias("order"), name.alias("id"), "label").alias("row"), "text")
    coded = map_texts(keyed, make, T.StructType([T.StructField("words", T.BinaryType())]), "row").select("row.*", "words")
    return stored(coded, "toxicity_parts").repartition(parts, "part").sortWithinPartitions("part", "order", "id", "words").select("part", "label", "words")


def _learn(parts: DataFrame, start: dict[str, np.ndarray], weight: float, epochs: int, steps: int = 0) -> dict[str, np.ndarray]:
    """Trains on each part by itself, from ``start`` on, and returns the mean of the networks.

    An embedding's mean is that of the parts whose texts changed it.  Changes are added up as
    whole numbers, so that the result doesn't depend on their order.
    """
    shared = parts.sparkSession.sparkContext.broadcast(start)
    schema = "block int, change binary, parts binary"
    blocks, unit = 32, float(1 << 32)

    def flat(p: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([p[k].ravel() for k in sorted(p)]).astype(np.float64)

    def as_rows(change: np.ndarray, changed: np.ndarray) -> dict:
        cut = [[piece.tobytes() for piece in np.array_split(v, blocks)] for v in (change, changed)]
        return {"block": range(blocks), "change": cut[0], "parts": cut[1]}

    def run(batches):
        before = flat(shared.value)
        change, changed = (np.zeros(len(before), np.int64) for _ in range(2))
        rows = (row for batch in batches for row in zip(batch["part"], batch["label"], batch["words"]))
        for _, part in groupby(rows, itemgetter(0)):
            labels, texts = zip(*((label, np.frombuffer(words, np.int32)) for _, label, words in part))
            own = flat(train(texts, np.array(labels, np.float32), shared.value, weight, epochs, steps)) - before
            change += np.rint(own * unit).astype(np.int64)
            changed += own != 0
        if changed.any():
            yield pd.DataFrame(as_rows(change, changed))

    def add_up(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sums = [sum(np.frombuffer(v, np.int64) for v in group[c]).tobytes() for c in ("change", "parts")]
        return pd.DataFrame({"block": [key[0]], "change": [sums[0]], "parts": [sums[1]]})

    # The network's size doesn't depend on the data.
    found = sorted(parts.mapInPandas(run, schema).groupBy("block").applyInPandas(add_up, schema).collect())
    if not found:
        return start
    change, changed = (np.frombuffer(b"".join(r[c] for r in found), np.int64) for c in ("change", "parts"))
    mean, learned, at = flat(start) + change / unit / np.maximum(changed, 1), {}, 0
    for k in sorted(start):
        learned[k] = mean[at : at + start[k].size].reshape(start[k].shape).astype(np.float32)
        at += start[k].size
    return learned


@dataclass
class ToxicityModel:
    """Trained filters as tables by word bucket, and thresholds by language."""

    tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7

    @classmethod
    def from_parameters(cls, p: dict[str, np.ndarray], bias: float) -> ToxicityModel:
        tables = {}
        for w in WIDTHS:
            for i in range(w):
                part = p[f"filter{w}"][i * DIMENSIONS : (i + 1) * DIMENSIONS]
                tables[w, i] = (p["first"] @ part, p["second"] @ part)
        return cls(tables, p["weights"], float(bias))

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The probability of each text, given as bucket pairs."""
        words = np.concatenate(texts)
        # Padding keeps a window from holding words of two texts.
        starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1])).astype(np.int64)
        a, b = words >> 15, words & 0x7FFF
        pooled = []
        for w in WIDTHS:
            n = len(words) - w + 1
            values = np.zeros((n, FILTERS), np.float32)
            for i in range(w):
                first, second = self.tables[w, i]
                values += first[a[i : i + n]]
                values += second[b[i : i + n]]
            pooled.append(np.maximum.reduceat(values, starts, axis=0))
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    precision: float | None = 0.95,
    part_characters: int = 24_000_000,
    label_col: str = "toxic",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """A model from the whole texts of all documents that are labelled 0 or 1.

    Texts are dealt into parts of about ``part_characters``, which tasks learn from side by
    side.  The network of the first part is the start for all, since networks that grew up
    apart have no useful mean; then all parts train it further and are averaged, twice.

    A quarter of the documents, chosen by a hash of the ids, sets the thresholds instead: a
    language's is the lowest, but 0.5 at least, at which ``precision`` of what it flags there
    is labelled 1; languages with few such documents go by that of all.  Without ``precision``,
    these documents are learned from too and thresholds stay as they are.  Labels and texts
    that are null teach nothing.
    """
    id_ = F.col(id_col).alias("id")
    own = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    texts = docs.select(id_, F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(F.col("text").isNotNull())
    held = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("held")), F.lit(4)) == 3
    rows = texts.join(bounded(stored(own, "toxicity_labels")), "id").withColumn("held", held)
    sizes = {(r.held, r.label): r for r in rows.groupBy("held", "label").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("characters")).collect()}
    found = {label for _, label in sizes}
    if len(found) < 2:
        # One label only, or none: nothing to tell apart.
        p = parameters(np.random.default_rng(7))
        return ToxicityModel.from_parameters(p | {"weights": p["weights"] * 0}, 5.0 if 1 in found else -5.0)
    # So few documents that a label would be missing are all learned from.
    hold = precision is not None and all((False, label) in sizes for label in found)
    taught = {k: r for k, r in sizes.items() if not (hold and k[0])}
    parts = 1 + sum(r.characters for r in taught.values()) // part_characters
    packed = _parts(rows.where(~F.col("held")) if hold else rows, parts)
    # The rarer label weighs as much as the other; the bias makes up for that.
    weight = sum(r.n for k, r in taught.items() if k[1] == 0) / sum(r.n for k, r in taught.items() if k[1] == 1)
    p = _learn(packed.where(F.col("part") == 0), parameters(np.random.default_rng(7)), weight, epochs=6, steps=400)
    for _ in range(2 if parts > 1 else 0):
        p = _learn(packed, p, weight, epochs=2)
    model = ToxicityModel.from_parameters(p, float(p["bias"][0]) - np.log(weight))
    if hold:
        _set_thresholds(model, rows.where("held"), precision)
    return model


def _set_thresholds(model: ToxicityModel, rows: DataFrame, precision: float) -> None:
    """Thresholds for all languages together, and for each with at least 20 documents labelled 1."""
    scored = score_toxicity(rows.select(F.struct("lang", "label").alias("row"), "text"), model, "row")
    # Counts by steps of a ten-thousandth: their number doesn't depend on that of the documents.
    counts = scored.groupBy("row.lang", F.floor(F.col("score") * STEPS).alias("step")).agg(F.count("*").alias("n"), F.sum("row.label").alias("toxic"))
    counts = stored(counts, "toxicity_scores")
    everywhere = counts.groupBy("step").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    model.threshold = calibrated(everywhere.toPandas(), precision)
    enough = counts.where("lang != ''").groupBy("lang").agg(F.sum("toxic").alias("all")).where(F.col("all") >= 20)
    for language, own in counts.join(enough, "lang").toPandas().groupby("lang"):
        model.thresholds[language] = calibrated(own, precision)


def calibrated(counts: pd.DataFrame, precision: float) -> float:
    """The lowest step from 0.5 on from which on the wanted precision holds; 0.99 if none."""
    counts = counts.sort_values("step", ascending=False)
    right = counts["toxic"].cumsum() / counts["n"].cumsum()
    good = counts["step"][(right >= precision) & (counts["step"] >= STEPS // 2)]
    return float(good.iloc[-1]) / STEPS if len(good) else 0.99


def _scorer(docs: DataFrame, model: ToxicityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        words = Words()
        own = shared.value

        def score(texts):
            out = []
            for at in range(0, len(texts), 64):
                out.extend(own.scores([words(t or "") for t in texts[at : at + 64]]).tolist())
            return [out]

        return score

    return make


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from the text alone.

    Null and empty texts get the score of a text without words.  Repeated rows are scored
    alike; an empty table gives an empty result; other columns are ignored.
    """
    return map_texts(docs, _scorer(docs, model), SCORE, id_col, text_col)


def is_toxic(score: Column, lang: Column, model: ToxicityModel) -> Column:
    """Whether a score reaches the threshold of its language, or of all for other languages."""
    threshold = F.lit(model.threshold)
    for language, own in sorted(model.thresholds.items()):
        threshold = F.when(lang == language, own).otherwise(threshold)
    return score >= threshold
