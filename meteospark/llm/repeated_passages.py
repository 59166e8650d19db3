"""Removal of passages that occur more than once, from sorted suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else.  Sorting
the suffix at every byte of a corpus would move each text hundreds of times, so suffixes are
sorted where repeats can be:

1. Every window of ``length`` bytes has an *anchor*, its 100-byte string with the lowest hash.
   Equal windows have equal anchors at the same place.  Neighbouring windows mostly share
   theirs, so there is about one anchor for each 150 bytes.  Only anchors that occur twice
   are looked at further.
2. The occurrences of an anchor meet in one task, with the text on both sides.  What follows
   the anchor, and what precedes it, read backwards, is put in order by deep-shallow sorting.
   Neighbours in that order share the most, so the longest repeat around each occurrence is
   found from its nearest neighbours, without comparing all pairs.
3. Anchors with very many occurrences, as in a passage that is everywhere, are spread instead:
   their windows are counted by a 128-bit hash, combined where they are read.

Equal texts are looked at once, and so are equal stretches of one text.  Matches never reach from one document into another.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import map_texts, ship_package, stored
from meteospark.llm.suffixes import common, suffix_order

ANCHOR = 100
#: Occurrences of one anchor that a task sorts (some 20 MB); windows of more frequent ones are counted.
TOGETHER = 20_000
#: Windows looked at together, which fit the bits that hold their positions.
STRETCH = 1 << 19
POSITION = np.uint64((1 << 20) - 1)
BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
#: Rows that leave a task together.
ROWS = 4096

#: Runs of windows with the same anchor, and spans that the text itself repeats.
RUNS = T.StructType(
    [T.StructField("keys", T.ArrayType(T.LongType()))] + [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("anchors", "starts", "stops", "own_starts", "own_stops")]
)
SPAN = "number long, start int, stop int"


@lru_cache(maxsize=4)
def powers(base: int) -> np.ndarray:
    p = np.full(STRETCH + 1000, base % (1 << 64), np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class Hashes:
    """Polynomial hashes of any part of a stretch of bytes."""

    def __init__(self, data: np.ndarray, base: int):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers(base)[: len(data)], out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 1 << 64))

    def parts(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self.sums[stops] - self.sums[starts]) * self.inverse[starts]

    def windows(self, size: int) -> np.ndarray:
        """The hash of every string of ``size`` bytes, with its bits mixed."""
        h = (self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size]
        for _ in range(2):
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xD6E8FEB86659FD93)
        return h


def anchor_runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The values of RUNS for one text.

    A run has the anchor's hash and position and its windows' starts, from ``starts`` to before
    ``stops``.  Runs with the same text are repeats that need no search: one of them stays in
    the list, to be found by other texts, and all go to the spans that the text itself repeats.
    """
    keys, anchors, starts, contents = [], [], [], []
    for at in range(0, len(text) - length + 1, STRETCH):
        hashes = Hashes(np.frombuffer(text, np.uint8)[at : at + STRETCH + length - 1], BASES[0])
        h = hashes.windows(ANCHOR)
        # The position in the low bits lets the first of equal hashes win.
        least, size, window = h & ~POSITION | np.arange(len(h), dtype=np.uint64), 1, length - ANCHOR + 1
        while size * 2 <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[: size - window], least[window - size :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        after = np.append(first[1:], len(least))
        keys.append((least[first] >> np.uint64(20)).astype(np.int64))
        anchors.append((least[first] & POSITION).astype(np.int32) + np.int32(at))
        starts.append(first.astype(np.int32) + np.int32(at))
        contents.append(hashes.parts(first, after - 1 + length) ^ (after - first).astype(np.uint64) * np.uint64(BASES[1]))
    key, anchor, start, content = (np.concatenate(c) for c in (keys, anchors, starts, contents))
    stop = np.append(start[1:], np.int32(len(text) - length + 1))
    _, one, which, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    again = times[which] > 1
    low, high = start[again], stop[again] - 1 + length
    apart = np.flatnonzero(low[1:] > high[:-1]) + 1
    own = (low[np.append(0, apart)], high[np.append(apart - 1, -1)]) if len(low) else (low, high)
    one.sort()
    return key[one], anchor[one], start[one], stop[one], *own


def repeats(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int] | None]:
    """For each occurrence of an anchor, how far the repeats around it reach to both sides.

    ``before`` holds what precedes the anchor, read backwards; ``after`` starts with the
    anchor.  Two occurrences share a string of ``length`` bytes if what they have in common on
    both sides adds up to it.
    """

    def neighbours(texts):
        order = suffix_order(texts)
        shared = [0, *(common(texts[a], texts[b]) for a, b in zip(order, order[1:])), 0]
        place = {row: i for i, row in enumerate(order)}
        return order, shared, place, [max(shared[place[r]], shared[place[r] + 1]) for r in range(len(texts))]

    def reach(row, order, shared, place, other_texts, other_most):
        """The longest common part on one side, among those that share enough in all."""
        low = high = place[row]
        down, up = shared[low], shared[high + 1]
        while max(down, up) + other_most >= length:
            if down >= up:
                low -= 1
                own, other, down = down, order[low], min(down, shared[low])
            else:
                high += 1
                own, other, up = up, order[high], min(up, shared[high + 1])
            if own + common(other_texts[row], other_texts[other]) >= length:
                return own
        return None

    *left, left_most = neighbours(before)
    *right, right_most = neighbours(after)
    found = []
    for row in range(len(before)):
        ahead = None
        if left_most[row] + right_most[row] >= length:
            ahead = reach(row, *right, before, left_most[row])
        found.append(None if ahead is None else (reach(row, *left, after, right_most[row]), ahead))
    return found


def _contexts(candidates: DataFrame, length: int) -> DataFrame:
    """Every occurrence of a repeated anchor with the text of its windows."""
    names = ["key", "number", "anchor", "before", "after"]

    def cut(batches):
        for batch in batches:
            rows = []
            for number, text, keys, anchors, starts, stops, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                for i in chosen:
                    anchor = anchors[i]
                    rows.append((keys[i], number, anchor, text[starts[i] : anchor][::-1], text[anchor : stops[i] - 1 + length]))
                    if len(rows) == ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, (T.LongType(), T.LongType(), T.LongType(), T.BinaryType(), T.BinaryType()))])
    return candidates.select("number", "text", "keys", "anchors", "starts", "stops", "sorted").where(F.size("sorted") > 0).mapInArrow(cut, schema)


def _sorted_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated spans around anchors, whose occurrences come one anchor after another."""

    def spans_of(members):
        """Spans of one anchor's occurrences; those with the same text on both sides are sorted once."""
        same: dict[tuple, list] = {}
        for number, anchor, before, after in members:
            same.setdefault((before, after), []).append((number, anchor))
        if len(members) < 2:
            return
        before, after = (list(side) for side in zip(*same))
        reached = repeats(before, after, length) if len(same) > 1 else [None]
        for (left, right), places, found in zip(same, same.values(), reached):
            if len(places) > 1:
                found = len(left), len(right)
            if found:
                for number, anchor in places:
                    yield number, anchor - found[0], anchor + found[1]

    def search(batches):
        key, members = None, []
        for batch in batches:
            spans = []
            for own, *member in zip(*(c.to_pylist() for c in batch.columns)):
                if own != key:
                    spans += spans_of(members)
                    key, members = own, []
                members.append(member)
            yield batch_of(spans)
        yield batch_of(list(spans_of(members)))

    return contexts.repartition("key").sortWithinPartitions("key").mapInArrow(search, SPAN)


def batch_of(spans: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["number", "start", "stop"])


def _counted_repeats(candidates: DataFrame, length: int) -> DataFrame:
    """Repeated windows of very frequent anchors."""
    names = ["hash", "check", "number", "start"]

    def windows(batches):
        for batch in batches:
            for number, text, starts, stops, chosen in zip(*(c.to_pylist() for c in batch.columns)):
                text = text.encode()
                own = np.zeros(len(text) - length + 1, bool)
                for i in chosen:
                    own[starts[i] : stops[i]] = True
                for at in range(0, len(own), STRETCH):
                    here = np.flatnonzero(own[at : at + STRETCH])
                    data = np.frombuffer(text, np.uint8)[at : at + STRETCH + length - 1]
                    columns = [Hashes(data, b).windows(length)[here].view(np.int64) for b in BASES] if len(here) else []
                    for i in range(0, len(here), 100_000):
                        part = here[i : i + 100_000]
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(c[i : i + 100_000]) for c in columns), pa.array(np.full(len(part), number)), pa.array((part + at).astype(np.int32))], names=names
                        )

    chosen = candidates.select("number", "text", "starts", "stops", "counted").where(F.size("counted") > 0)
    found = chosen.mapInArrow(windows, "hash long, check long, number long, start int")
    again = found.groupBy("hash", "check").agg(F.count("*").alias("times")).where(F.col("times") > 1).drop("times")
    return found.join(again, ["hash", "check"]).select("number", "start", (F.col("start") + length).alias("stop"))


def _cut(texts: DataFrame, digests: bool) -> DataFrame:
    """Texts without their spans; ``kept`` is what remains, or its SHA-256."""

    def cut(batches):
        for batch in batches:
            rows = []
            for text_id, text, starts, stops in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((text_id, int(gone.sum()), runs, hashlib.sha256(kept).hexdigest() if digests else kept))
            columns = list(zip(*rows)) or [()] * 4
            types = pa.binary(), pa.int64(), pa.int64(), pa.string() if digests else pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["text_id", "n_removed", "n_spans", "kept"])

    return texts.select("text_id", "text", "removed.start", "removed.stop").mapInArrow(
        cut, f"text_id binary, n_removed long, n_spans long, kept {'string' if digests else 'binary'}"
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, digests: bool = False, together: int = TOGETHER, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    Texts count as UTF-8 bytes.  Each byte goes that lies in a string of ``length`` bytes
    (more than 100) which also starts at another place, in the same document or any other;
    overlaps count.  ``n_spans`` is the number of unbroken runs removed.  ``kept`` holds the
    bytes that remain, which may end within a character, or their SHA-256 with ``digests``.

    Null texts count as empty.  Texts of fewer than ``length`` bytes stay whole.  Repeated
    rows are copies of each other, so both lose their long passages.  Ids are only passed
    through.  An empty table gives an empty result; other columns are ignored.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be more than {ANCHOR}")
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    own = own.withColumns({"text_id": F.unhex(F.md5("text")), "n_bytes": F.octet_length("text").cast("long")})
    long = own.where(F.col("n_bytes") >= length)

    found = map_texts(long, lambda: lambda texts: zip(*(anchor_runs(t.encode(), length) for t in texts)), RUNS, id_col="text_id")
    firsts = [F.first(c).alias(c) for c in RUNS.fieldNames()]
    runs = stored(found.groupBy("text_id").agg(*firsts, F.count("*").alias("copies")).withColumn("number", F.monotonically_increasing_id()), "anchor_runs")
    occurrences = runs.select("number", F.posexplode("keys").alias("i", "key"))
    again = occurrences.groupBy("key").agg(F.count("*").alias("times")).where(F.col("times") > 1)
    few = F.col("times") <= together
    chosen = occurrences.join(again, "key").groupBy("number").agg(
        F.collect_list(F.when(few, F.col("i"))).alias("sorted"), F.collect_list(F.when(~few, F.col("i"))).alias("counted")
    )
    chosen = stored(runs.join(chosen, "number").drop("copies"), "repeated_anchors")

    # Both joins below use one shuffle of the texts, in which equal ones meet before they are sent.
    texts = long.groupBy("text_id").agg(F.first("text").alias("text"))
    candidates = texts.join(chosen, "text_id")
    spans = _sorted_repeats(_contexts(candidates, length), length).unionByName(_counted_repeats(candidates, length))
    own_spans = runs.select("number", F.inline(F.arrays_zip(F.col("own_starts").alias("start"), F.col("own_stops").alias("stop"))))
    spans = spans.unionByName(own_spans)
    single = runs.where(F.col("copies") == 1).select("number", "text_id")
    removed = spans.groupBy("number").agg(F.collect_list(F.struct("start", "stop")).alias("removed")).join(single, "number")
    cut = _cut(texts.join(removed, "text_id"), digests)

    def whole(text: Column) -> Column:
        return F.sha2(text, 256) if digests else text.cast("binary")

    copies = runs.where(F.col("copies") > 1).select("text_id", F.lit(None).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), whole(F.lit("")).alias("kept"))
    changed = cut.unionByName(copies).withColumnsRenamed({"kept": "rest"})
    return own.select("id", "text_id", "n_bytes", whole(F.col("text")).alias("whole")).join(changed, "text_id", "left").select(
        F.col("id").alias(id_col),
        "n_bytes",
        # Texts with a copy are removed entirely.
        F.when(F.col("n_spans").isNull(), F.lit(0)).otherwise(F.coalesce("n_removed", "n_bytes")).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept"),
    )
