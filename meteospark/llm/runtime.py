"""What the text operators share: shipping code, scratch tables, and passes over texts.

``map_texts`` runs a Python function over batches of texts inside tasks.  A batch is cut so
that it holds a bounded number of bytes, whatever the number of rows, so a run of very long
documents doesn't outgrow a worker's memory.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteospark.session import new_work_dir

BATCH_BYTES = 4 << 20
#: Rows that Spark sends to Python at once, unless the session says otherwise.  Its default, ten
#: times as many, makes batches of long texts that take hundreds of megabytes off the heap.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: The same in bytes, for batches of very long texts; both bounds hold.
BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give every executor this package, once per application, as a zipped Python file.

    Also bounds the batches that Python gets, where the session leaves that open.
    """
    for setting, value in ((BATCH_SETTING, BATCH_ROWS), (BYTES_SETTING, BATCH_BYTES)):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, str(value))
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="meteospark-")), "meteospark_code.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: what follows survives the loss of the executors that made it.
    """
    path = os.path.join(new_work_dir(df.sparkSession, name), "rows.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(rows: DataFrame, list_col: str | None = None, most: int = 1_000_000) -> DataFrame:
    """A stored table of ids, marked for sending to all tasks if it has at most ``most``.

    That spares the shuffle of the texts it is joined with; larger tables are shuffled.
    With ``list_col``, the members of that column's lists count as well.
    """
    size = F.count("*") if list_col is None else F.count("*") + F.sum(F.size(list_col))
    return F.broadcast(rows) if (rows.agg(size).first()[0] or 0) <= most else rows


def vocabulary_file(folder: str | None, name: str) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the variable TOKENIZER_DIR.

    It is read where the job is planned and travels with the tasks, so executors need no
    copy.  Its size is that of a vocabulary and doesn't depend on the data.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``limit`` bytes, and one row at least."""
    start, held = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list], list]],
    fields: T.StructType,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and what the function that ``make`` returns finds.

    The function gets a list of texts (None for null) and returns one list or Arrow array
    for each of ``fields``.  Other columns of ``docs`` are neither read nor returned.  The id
    may be a struct that holds the text, as in ``row`` and ``row.text``; it is sent once then.
    """
    ship_package(docs.sparkSession)
    inside = text_col.removeprefix(id_col + ".").split(".") if text_col.startswith(id_col + ".") else []
    narrow = docs.select(F.col(id_col).alias("id"), *([] if inside else [F.col(text_col).alias("text")]))
    schema = T.StructType([T.StructField(id_col, narrow.schema["id"].dataType), *fields.fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        found = make()
        for batch in batches:
            texts = pc.struct_field(batch.column(0), inside) if inside else batch.column(1)
            for start, stop in slices(texts):
                columns = [batch.column(0).slice(start, stop - start), *found(texts.slice(start, stop - start).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)],
                    schema=arrow,
                )

    return narrow.mapInArrow(run, schema)
