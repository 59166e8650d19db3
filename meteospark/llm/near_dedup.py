"""Near-duplicate groups of documents by the overlap of their word shingles.

Every distinct set of shingles is named by a 64-bit hash and gets a signature of ``COORDINATES`` minimum hashes.  Two sets
with the wanted similarity agree in at least ``MATCHES`` coordinates (all but a few pairs in
a million do).  Sets are posted under their coordinate-value pairs, and merged with two
shortcuts: values that only one set has are skipped, as are sets with too few others; and a
set is posted only under the prefix of its rarest values that any match must share.

Sets that meet under a value form clusters.  Within a cluster, collisions are counted, and
pairs with enough of them are compared on the full sets.  Only links that join two parts of
a cluster are kept, so a group of n copies gives n - 1 links and not n * n.  A large cluster
is split into blocks: first each block is compared with itself and one shared block, then
what hasn't joined the largest part is compared with every block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.components import connected_components
from meteospark.llm.runtime import bounded, map_texts, ship_package, stored
from meteospark.llm.segments import Bounded

COORDINATES = 48
MATCHES = 21
WORDS = 5
#: Shingles (8 bytes each) that one block of a cluster holds, about.
BLOCK_SHINGLES = 2_000_000

SKETCH = T.StructType(
    [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("signature", T.ArrayType(T.IntegerType()))]
)
#: Lower-cases the letters A to Z and leaves all other bytes.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_hash(word: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


_hashes = Bounded(word_hash)


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes of the text's shingles, sorted."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    mixed = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


_random = np.random.default_rng(11)
MULTIPLIERS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash."""
    out = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = np.multiply.outer(MULTIPLIERS, hashes[at : at + 4096]) >> np.uint64(32)
        np.minimum(out, part.min(axis=1), out=out)
    return out.astype(np.uint32).view(np.int32)


def sketch(texts: list[str | None]) -> list[list]:
    import xxhash

    counts, ids, signatures = [], [], []
    for text in texts:
        found = shingles(text)
        counts.append(len(found))
        ids.append(int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None)
        signatures.append(signature(found) if len(found) else None)
    return [counts, ids, signatures]


def links(sets: list[np.ndarray], signatures: np.ndarray, similarity: int, first: int = 0) -> list[tuple[int, int]]:
    """Pairs that join each set to the first of its group, of those that similar pairs make.

    ``similarity`` is in hundredths.  Goes from set to set; each is compared with those not
    reached yet, so once all are reached nothing more is compared.  With ``first``, pairs
    are only looked for between the first so many sets and all.
    """
    sizes = np.array([len(s) for s in sets])
    joined = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(joined, kind="stable")
    values, owners = joined[order], owner[order]
    unreached = np.ones(len(sets), bool)
    found = []
    for seed in range(len(sets)):
        if not unreached[seed]:
            continue
        unreached[seed] = False
        queue = [seed]
        while queue and unreached.any():
            now = queue.pop()
            near = np.flatnonzero(unreached if not first or now < first else unreached[:first])
            near = near[(signatures[near] == signatures[now]).sum(axis=1) >= MATCHES]
            if not len(near):
                continue
            begin, end = np.searchsorted(values, sets[now], "left"), np.searchsorted(values, sets[now], "right")
            counts = end - begin
            at = np.repeat(begin - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
            shared = np.bincount(owners[at], minlength=len(sets))[near]
            similar = near[100 * shared >= similarity * (sizes[near] + sizes[now] - shared)]
            unreached[similar] = False
            queue += similar.tolist()
            found += [(seed, int(i)) for i in similar]
    return found


def compare(members: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between sets of the same ``task``; rows with ``query`` are compared with
    all of their task, others only with those, unless a task has no such row."""
    ship_package(members.sparkSession)

    def run(batches):
        import pandas as pd

        def linked(rows: list):
            rows.sort(key=lambda r: (not r.query, r.set_id))
            first = sum(r.query for r in rows)
            pairs = links([shingles(r.text) for r in rows], np.array([r.signature for r in rows]), similarity, first)
            return pd.DataFrame([(rows[i].set_id, rows[j].set_id) for i, j in pairs], columns=["a", "b"])

        task, held = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.task != task and held:
                    if len(held) > 1:
                        yield linked(held)
                    held = []
                task = row.task
                held.append(row)
        if len(held) > 1:
            yield linked(held)

    grouped = members.repartition("task").sortWithinPartitions("task")
    return grouped.mapInPandas(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, similarity: int = 75, block_shingles: int = BLOCK_SHINGLES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the overlap of their sets of five-word shingles is at least
    ``similarity`` hundredths; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row that has it.  A text of fewer words is one shingle.  Null, empty
    and blank texts are linked with nothing and kept.  Rows with the same id and text are
    treated alike; an empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_id")).alias("key"), F.col(text_col).alias("text"))
    sketched = stored(map_texts(texts, lambda: sketch, SKETCH, "key", "text").select("key.*", *SKETCH.names), "sketches")
    # One row for each distinct set, with one of the texts that have it.
    sets = sketched.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("text_id").alias("text_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    sets = stored(sets, "sets")

    posts = sets.select("set_id", F.posexplode("signature").alias("coordinate", "value"))
    shared = posts.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    prefixes = (
        posts.join(shared, ["coordinate", "value"])
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate", "value"))).alias("values"))
        .where(F.size("values") >= MATCHES)
        .select("set_id", F.explode(F.slice("values", F.lit(1), F.size("values") - MATCHES + 1)).alias("post"))
        .select("set_id", "post.coordinate", "post.value")
    )
    prefixes = stored(prefixes, "posts")
    leaders = prefixes.groupBy("coordinate", "value").agg(F.min("set_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    meetings = prefixes.join(leaders, ["coordinate", "value"]).where("a != set_id").select("a", F.col("set_id").alias("b")).distinct()
    clusters = connected_components(meetings)

    members = clusters.join(sets, F.col("node") == F.col("set_id")).drop("node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    members = stored(members, "clusters")
    wanted = texts.select("key.text_id", "text").join(bounded(members.select("text_id")), "text_id", "left_semi")
    members = stored(members.join(wanted.groupBy("text_id").agg(F.max("text").alias("text")), "text_id"), "members")

    # Every block with itself and with the first block of its cluster.
    all_blocks = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))).otherwise(F.array(F.col("block").cast("int") - 1))
    spread = members.select("component", F.explode(all_blocks).alias("part"), "set_id", "signature", "text", F.lit(False).alias("query"))
    tasks = spread.withColumn("task", F.xxhash64("component", "part")).drop("component", "part")
    found = stored(compare(tasks, similarity), "links")
    if members.where("blocks > 1").limit(1).count():
        found = found.unionByName(_rest(members, found, similarity))
    groups = connected_components(found)

    named = sketched.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = named.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id")
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _rest(members: DataFrame, found: DataFrame, similarity: int) -> DataFrame:
    """Links of split clusters between sets outside the largest part and all others."""
    parts = connected_components(found).select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    split = members.where("blocks > 1").join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    sizes = split.groupBy("component", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "part")).getField("part").alias("largest"))
    split = stored(split.join(largest, "component"), "split_clusters")
    others = split.where("part != largest")
    number = F.sequence(F.lit(0), F.col("blocks") - 1)
    queries = others.select("component", "set_id", "signature", "text", F.explode(number).alias("block"), F.col("block").alias("slice"), F.lit(True).alias("query"))
    rows = split.select("component", "set_id", "signature", "text", "block", F.explode(number).alias("slice"), F.lit(False).alias("query"))
    tasks = queries.unionByName(rows).select(F.xxhash64("component", "block", "slice").alias("task"), "set_id", "signature", "text", "query")
    return compare(tasks, similarity)
