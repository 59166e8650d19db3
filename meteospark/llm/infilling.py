"""Fill-in-the-middle: documents rearranged so that a model learns to write a missing middle.

A document is cut at two places.  Its prefix, suffix and middle are written one after another,
each behind a marker, in the order prefix-suffix-middle (``psm``) or suffix-prefix-middle
(``spm``); a share of the documents stays ``plain``.  Form and cuts follow from a hash of the
id, so every run makes the same choices.

The work is a secondary sort.  Texts are cut into pieces of a few thousand characters, keyed
by document and by their position in the output.  One shuffle brings a document's pieces
together, sorted, and they stream by: no task ever holds a whole document.  From the output
alone, its markers tell where each piece belongs in the original; the pieces are sorted again
by that place, in the partition they are in, which restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteospark.llm.runtime import ship_package, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Where each part stands in the original text, by the marker before it.
RANK = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Code points of a piece, at most.
PIECE = 4096
#: Pieces that leave a task together: 4096 of them hold 16 million characters at most.
ROWS = 4096


class Text:
    """Joins the pieces of one document."""

    def __init__(self):
        self.pieces: list[str] = []

    def add(self, piece: str) -> None:
        self.pieces.append(piece)

    def result(self) -> str:
        return "".join(self.pieces)


class Digest:
    """The SHA-256 of one document's pieces in UTF-8; holds none of them."""

    def __init__(self):
        self.hash = hashlib.sha256()

    def add(self, piece: str) -> None:
        self.hash.update(piece.encode())

    def result(self) -> str:
        return self.hash.hexdigest()


def with_arrangement(docs: DataFrame, seed: int, plain_percent: int, spm_percent: int) -> DataFrame:
    """Adds the length in code points, the form, and where prefix and middle end."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring("_digest", 1 + 8 * i, 8), 16, 10).cast("long")

    marked = F.lit(False)
    for marker in RANK:
        marked = marked | F.contains("text", F.lit(marker))
    form = (
        F.when((F.col("n") == 0) | marked | (number(2) % 100 >= 100 - plain_percent), "plain")
        .when(number(3) % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    cuts = [number(i) % (F.col("n") + 1) for i in range(2)]
    return docs.withColumns({"_digest": digest, "n": F.length("text").cast("long")}).select(
        "id", "text", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high")
    )


def arranged(text: str, form: str, low: int, high: int) -> list[str]:
    """The output of one document, in pieces; a marker stands at the start of its piece."""
    if form == "plain":
        return [text[i : i + PIECE] for i in range(0, max(1, len(text)), PIECE)]
    parts = {PREFIX: (0, low), SUFFIX: (high, len(text)), MIDDLE: (low, high)}
    pieces = []
    for marker in (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE):
        start, stop = parts[marker]
        pieces.append(marker + text[start : min(stop, start + PIECE)])
        pieces += [text[i : min(stop, i + PIECE)] for i in range(start + PIECE, stop, PIECE)]
    return pieces


def _pieces(docs: DataFrame) -> DataFrame:
    """Pieces keyed by document number and output position; the first one has the document's facts."""
    keyed = docs.select(
        F.monotonically_increasing_id().alias("number"), F.struct("id", "n", "form", "low", "high").alias("doc"), "text", "form", "low", "high"
    )
    # Only first pieces have the facts, so none of their fields is marked as never null.
    facts_type = T.StructType([T.StructField(f.name, f.dataType) for f in keyed.schema["doc"].dataType])
    schema = T.StructType(
        [T.StructField("number", T.LongType()), T.StructField("position", T.LongType()), T.StructField("piece", T.StringType()), T.StructField("doc", facts_type)]
    )
    arrow = to_arrow_schema(schema)

    def cut(batches):
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                part = batch.slice(start, stop - start)
                rows, positions, pieces = [], [], []
                for row, values in enumerate(zip(*(part.column(i).to_pylist() for i in range(2, 6)))):
                    own = arranged(*values)
                    rows += [row] * len(own)
                    positions += range(len(own))
                    pieces += own
                for at in range(0, len(rows), ROWS):
                    here, places = pa.array(rows[at : at + ROWS]), positions[at : at + ROWS]
                    facts = pa.array([r if p == 0 else None for r, p in zip(rows[at : at + ROWS], places)], pa.int64())
                    columns = [part.column(0).take(here), pa.array(places, pa.int64()), pa.array(pieces[at : at + ROWS]), part.column(1).take(facts)]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return keyed.mapInArrow(cut, schema)


def _assembled(pieces: DataFrame, sink: Callable) -> DataFrame:
    """Each piece, without its marker, with its place in the original; and a row per document with what ``sink`` made of the output.

    That row has the place -1, which sorts before all others.
    """
    schema = T.StructType(
        [T.StructField("number", T.LongType()), T.StructField("place", T.LongType()), T.StructField("piece", T.StringType()), pieces.schema["doc"], T.StructField("output", T.StringType())]
    )
    arrow = to_arrow_schema(schema)

    def stream(batches):
        number, doc, output, rank = None, None, None, 0
        for batch in batches:
            numbers, places, texts, facts, outputs = [], [], [], [], []

            def end():
                numbers.append(number)
                places.append(-1)
                texts.append(None)
                facts.append(doc)
                outputs.append(output.result())

            for own, position, piece, first in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if output is not None:
                        end()
                    number, doc, output, rank = own, first, sink(), 0
                output.add(piece)
                if doc["form"] != "plain" and piece[:3] in RANK:
                    rank, piece = RANK[piece[:3]], piece[3:]
                numbers.append(own)
                places.append(rank << 48 | position)
                texts.append(piece)
                facts.append(None)
                outputs.append(None)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((numbers, places, texts, facts, outputs), arrow)], schema=arrow)
        if output is not None:
            numbers, places, texts, facts, outputs = [], [], [], [], []
            end()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((numbers, places, texts, facts, outputs), arrow)], schema=arrow)

    return pieces.mapInArrow(stream, schema)


def _restored(placed: DataFrame, sink: Callable) -> DataFrame:
    """One row per document: its facts, the output, and what ``sink`` makes of the text in its old order."""
    schema = T.StructType([placed.schema["doc"], placed.schema["output"], T.StructField("restored", T.StringType())])
    arrow = to_arrow_schema(schema)

    def stream(batches):
        current = None
        for batch in batches:
            done = []
            for place, piece, doc, output in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                if place == -1:
                    if current:
                        done.append(current)
                    current = (doc, output, sink())
                else:
                    current[2].add(piece)
            yield batch_of(done)
        if current:
            yield batch_of([current])

    def batch_of(done):
        columns = [[d for d, _, _ in done], [o for _, o, _ in done], [s.result() for _, _, s in done]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return placed.mapInArrow(stream, schema)


def fill_in_middle(
    docs: DataFrame, digests: bool = False, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n`` code points, ``form``, lengths, ``output`` and ``restored``.

    ``output`` is the rearranged text and ``restored`` the text rebuilt from it; with
    ``digests`` both are SHA-256 values, and texts of any length take a bounded memory.
    ``plain_percent`` of the documents keep their text, ``spm_percent`` of the others start
    with the suffix.

    Null texts count as empty.  Empty texts and those that hold a marker stay plain, without
    lengths of prefix and middle.  Rows with the same id are cut by the same hash values, each
    on its own; rows without an id count as having an empty one.  An empty table gives an
    empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sink = Digest if digests else Text
    narrow = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = _pieces(with_arrangement(narrow, seed, plain_percent, spm_percent))
    together = pieces.repartition("number").sortWithinPartitions("number", "position")
    placed = _assembled(together, sink).sortWithinPartitions("number", "place")
    cut = F.col("doc.form") != "plain"
    return _restored(placed, sink).select(
        F.col("doc.id").alias(id_col),
        "doc.n",
        "doc.form",
        F.when(cut, F.col("doc.low")).alias("prefix_chars"),
        F.when(cut, F.col("doc.high") - F.col("doc.low")).alias("middle_chars"),
        "output",
        "restored",
    )
