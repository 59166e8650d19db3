"""Exact deduplication with a compressed exchange of fingerprints.

Every task fingerprints the texts it reads.  It sends each owner, in charge of one range of
fingerprints, its sorted distinct ones as a Golomb-Rice code of their gaps, which takes a
few bits for each.  Owners answer with one bit for each fingerprint: whether another task
has it too.  Only the texts behind such suspects are then shuffled, and compared whole.

Fingerprints have just enough bits that about one text in a thousand is suspected wrongly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import ship_package, stored

#: Rows whose fingerprints a task sends together, and those that one owner is to hold.
BLOCK_ROWS = 500_000
OWNER_ROWS = 2_000_000
FALSE_SUSPECTS = 1024

SENT = T.StructType(
    [T.StructField("block", T.StringType()), T.StructField("owner", T.IntegerType()), T.StructField("n", T.IntegerType())]
    + [T.StructField("shift", T.IntegerType()), T.StructField("code", T.BinaryType())]
)
ANSWER = T.StructType([SENT["block"], SENT["owner"], T.StructField("found", T.BinaryType())])


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Sorted distinct numbers as gaps: quotients by 2**shift in unary, then the remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rests = (gaps[:, None] >> np.arange(shift, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return np.packbits(np.concatenate((unary, rests.ravel()))).tobytes()


def golomb_decode(code: bytes, n: int, shift: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:n]
    if not n:
        return np.zeros(0, np.uint64)
    first = int(ends[-1]) + 1
    rests = bits[first : first + n * shift].reshape(n, shift).astype(np.uint64) @ (np.uint64(1) << np.arange(shift, dtype=np.uint64))
    return np.cumsum((np.diff(ends, prepend=-1) - 1).astype(np.uint64) * np.uint64(1 << shift) + rests, dtype=np.uint64)


def shared_fingerprints(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's fingerprints, whether another block has them."""
    every, counts = np.unique(np.concatenate(blocks), return_counts=True)
    twice = every[counts > 1]
    return [np.isin(b, twice, assume_unique=True) for b in blocks]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null counts as empty.  Of equal texts one row
    with the largest id stays, and ``keep_id`` names it.  Where rows repeat that id, or none
    has an id, a number written down for each row decides.  An empty table gives an empty
    result; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = stored(texts.select("id", F.monotonically_increasing_id().alias("number"), F.unhex(F.sha2("text", 256)).alias("digest")), "digests")
    rows = digests.count()
    owners = max(1, -(-rows // OWNER_ROWS), min(rows // 1000, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    space = max(1, rows) * FALSE_SUSPECTS
    width = -(-space // owners)

    def fingerprint(digest: Column) -> Column:
        """A number below ``space``."""
        return F.pmod(F.xxhash64(digest), F.lit(space))

    def send(batches):
        import uuid

        import pandas as pd

        def coded(held):
            block = uuid.uuid4().hex
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            bounds = np.searchsorted(values, np.arange(owners + 1, dtype=np.uint64) * np.uint64(width))
            out = []
            for owner in np.flatnonzero(np.diff(bounds)):
                part = slice(bounds[owner], bounds[owner + 1])
                own = values[part] - np.uint64(owner * width)
                shift = max(0, int(width // len(own)).bit_length() - 1)
                out.append((block, owner, len(own), shift, golomb_encode(own, shift), np.packbits(counts[part] > 1).tobytes()))
            return pd.DataFrame(out, columns=[*SENT.names, "repeated"])

        held, n = [], 0
        for batch in batches:
            held.append(batch["fingerprint"].to_numpy(np.uint64))
            n += len(batch)
            if n >= BLOCK_ROWS:
                yield coded(held)
                held, n = [], 0
        if n:
            yield coded(held)

    def answer(key, group):
        import pandas as pd

        blocks = [golomb_decode(c, n, s) for c, n, s in zip(group["code"], group["n"], group["shift"])]
        found = [np.packbits(f).tobytes() for f in shared_fingerprints(blocks)]
        return pd.DataFrame({"block": group["block"], "owner": group["owner"], "found": found})

    def suspects(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                marks = np.frombuffer(row.found, np.uint8) | np.frombuffer(row.repeated, np.uint8)
                values = golomb_decode(row.code, row.n, row.shift)
                out.append(values[np.unpackbits(marks, count=row.n).astype(bool)] + np.uint64(row.owner * width))
            yield pd.DataFrame({"fingerprint": np.concatenate(out).astype(np.int64) if out else []})

    blocks = stored(
        digests.select(fingerprint(F.col("digest")).alias("fingerprint")).mapInPandas(send, T.StructType([*SENT.fields, T.StructField("repeated", T.BinaryType())])), "fingerprints"
    )
    answers = blocks.select(*SENT.names).groupBy("owner").applyInPandas(answer, ANSWER)
    suspected = stored(blocks.join(answers, ["block", "owner"]).mapInPandas(suspects, "fingerprint long").distinct(), "suspects")

    digest = F.unhex(F.sha2("text", 256))
    groups = (
        texts.select("text", fingerprint(digest).alias("fingerprint"))
        .join(suspected, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(digest.alias("digest"), "group_size")
    )
    groups = digests.join(stored(groups, "equal_texts"), "digest").groupBy("digest", "group_size").agg(F.max(F.struct("id", "number")).alias("keep"))
    found = digests.join(stored(groups, "kept_rows"), "digest", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("keep.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("number") == F.col("keep.number"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
