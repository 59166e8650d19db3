"""Packing token sequences of documents into windows of a fixed length.

Best-fit decreasing: a document longer than a window is cut into full windows and a
remainder.  Remainders are placed longest first, each into the open window with the least
room that still holds it; a segment tree over the remaining capacities finds that window.
Every task packs what it reads, in pools of a bounded size, so no row is shuffled and the
padding is that of the last few windows of a pool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteospark.llm.runtime import ship_package, slices, vocabulary_file
from meteospark.llm.segments import byte_level

#: Remainders that a task holds before it packs them: at most 32 MB of ids.
POOL = 8_000
END_OF_TEXT = "<|endoftext|>"


class OpenWindows:
    """Windows by remaining capacity; a tree of counts finds the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a window (and its capacity) with the least room >= ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            # Up until a right neighbour holds a window, then down to its smallest.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """(window number, offset) for every length, and the number of windows opened."""
    tree, places, opened = OpenWindows(window), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if found := tree.take(lengths[i]):
            number, room = found
        else:
            number, room, opened = opened, window, opened + 1
        places[i] = (number, window - room)
        if room > lengths[i]:
            tree.put(number, room - lengths[i])
    return places, opened


def pack_documents(
    docs: DataFrame,
    window: int = 1024,
    tokenizer_dir: str | None = None,
    ranks: str = "byte_bpe_50k.tiktoken",
    end_of_text_id: int = 50256,
    separator_id: int = 0,
    pool: int = POOL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``window`` tokens.

    A document is its ids followed by ``separator_id``; a null text counts as empty, so it
    is the separator alone.  Columns: the document's id, ``start`` (ids of the document
    before the piece), ``length``, ``token_ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Each id lies in exactly one piece, and
    the pieces of a sequence follow one another from offset 0.  Repeated rows are packed
    each; an empty table gives no sequence; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    content = vocabulary_file(tokenizer_dir, ranks)
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = T.LongType()
    schema = T.StructType(
        [
            T.StructField(id_col, narrow.schema["id"].dataType),
            T.StructField("start", long),
            T.StructField("length", long),
            T.StructField("token_ids", T.BinaryType()),
            T.StructField("doc_tokens", long),
            T.StructField("sequence_id", long),
            T.StructField("offset", long),
        ]
    )
    arrow = to_arrow_schema(schema)

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = byte_level(content, ((END_OF_TEXT, end_of_text_id),))
        separator = separator_id.to_bytes(4, "little")
        # Each partition numbers its sequences in a range of its own.
        following = TaskContext.get().partitionId() << 40
        held: list[tuple] = []

        def rows(pieces):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), arrow)], schema=arrow)

        def placed():
            nonlocal following
            places, opened = best_fit_decreasing([p[2] for p in held], window)
            for first in range(0, len(held), 2000):
                yield rows([(*p, following + n, at) for p, (n, at) in zip(held[first : first + 2000], places[first : first + 2000])])
            following += opened
            held.clear()

        for batch in batches:
            for first, stop in slices(batch.column(1)):
                full = []
                for key, text in zip(*(c.slice(first, stop - first).to_pylist() for c in batch.columns)):
                    ids = encoder.encode(text or "") + separator
                    total = len(ids) // 4
                    whole = total - total % window
                    for at in range(0, whole, window):
                        full.append((key, at, window, ids[4 * at : 4 * (at + window)], total, following, 0))
                        following += 1
                    if whole < total:
                        held.append((key, whole, total - whole, ids[4 * whole :], total))
                if full:
                    yield rows(full)
                if len(held) >= pool:
                    yield from placed()
        if held:
            yield from placed()

    return narrow.mapInArrow(pack, schema)
