"""How the word use of each source differs from other sources and from its whole language.

Term counts come from single-pass in-memory indexing.  Each task reads its documents once and
builds postings of (language, term, source) until they fill their share of memory; then they
leave as a run sorted by term, and the task starts over.  Runs are dealt out by a hash of the
term.  Every shard merges its runs in order, through Spark's external sort, which merges
spilled runs by heap, and adds up equal postings as they stream by.

Sources of a language are compared over all its terms, but most terms are missing in most
sources.  So each pair starts from the value it would have if no term were in both sources,
which follows from how many terms have which count.  Corrections for the terms that are in
both stream by, term for term, and are summed for each pair.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.runtime import ship_package, slices, stored

#: Bytes of terms as lower-case ASCII letters and non-ASCII bytes; all others become spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Postings that a task holds before it sends a run: about 100 MB in a Python process.
POSTINGS = 400_000
#: Rows of a run that leave a task together.
ROWS = 20_000
#: Pairs of sources whose corrections a task works out at once.
PAIRS = 500_000
#: What probabilities are multiplied by.
SCALE = 1_000_000_000

POSTING = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("documents", T.LongType()),
    ]
)
NAMES = POSTING.fieldNames()


def runs_of_postings(docs: DataFrame, most: int = POSTINGS) -> DataFrame:
    """Runs of postings, sorted by term, with occurrences and documents; keys may recur in other runs."""

    def flush(index):
        terms, counts, documents, groups = [], [], [], []
        for group, (occurrences, found) in enumerate(index.values()):
            terms += occurrences
            counts += occurrences.values()
            documents += map(found.__getitem__, occurrences)
            groups += [group] * len(occurrences)
        run = pa.table([pa.array(terms, pa.binary()), pa.array(groups, pa.int32()), pa.array(counts, pa.int64()), pa.array(documents, pa.int64())], names=["term", "group", "count", "documents"])
        order = pc.sort_indices(run, [("term", "ascending"), ("group", "ascending")])
        langs, sources = (pa.array(names, pa.string()) for names in zip(*index))
        for at in range(0, len(order), ROWS):
            term, group, *numbers = (c.combine_chunks() for c in run.take(order[at : at + ROWS]).columns)
            yield pa.RecordBatch.from_arrays([langs.take(group), term.cast(pa.string()), sources.take(group), *numbers], names=NAMES)

    def build(batches):
        index, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for start, stop in slices(batch.column(2)):
                for lang, source, text in zip(*(c.slice(start, stop - start).to_pylist() for c in batch.columns)):
                    terms = text.encode().translate(LETTERS).split()
                    occurrences, documents = index[lang, source]
                    held -= len(occurrences)
                    occurrences.update(terms)
                    documents.update(set(terms))
                    held += len(occurrences)
                    if held > most:
                        yield from flush(index)
                        index.clear()
                        held = 0
        if held:
            yield from flush(index)

    return docs.select("lang", "source", "text").mapInArrow(build, POSTING)


def merged(runs: DataFrame) -> DataFrame:
    """One row for each (lang, term, source), from runs that come sorted by shard."""

    def merge(batches):
        last = None  # more of it may follow
        for batch in batches:
            columns = batch.columns if last is None else [pa.concat_arrays([a.cast(b.type), b]) for a, b in zip(last.columns, batch.columns)]
            if not len(columns[0]):
                continue
            new = np.ones(len(columns[0]), bool)
            new[1:] = np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns[:3]], axis=0)
            first = np.flatnonzero(new)
            sums = [pa.array(np.add.reduceat(c.to_numpy(), first)) for c in columns[3:]]
            rows = pa.RecordBatch.from_arrays([*(c.take(pa.array(first)) for c in columns[:3]), *sums], names=NAMES)
            last = rows.slice(len(first) - 1)
            yield rows.slice(0, len(first) - 1)
        if last is not None:
            yield last

    shards = runs.repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    return shards.mapInArrow(merge, POSTING)


def probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exactly; a long."""
    return F.lit(1) + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))


def distance(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q); p and q are at most SCALE + 1, so the square fits a long."""
    return F.call_function("div", (p - q) * (p - q), q)


def shared_term_corrections(rows: DataFrame) -> DataFrame:
    """What terms in both sources of a pair add to its starting value; several partial sums a pair.

    ``rows`` has one list per term: of each source that has the term, its number, its
    probability of the term, and that of terms it doesn't have.
    """

    def f(a, b):
        return (a - b) ** 2 // b

    def correct(batches):
        for batch in batches:
            members = batch.column(0)
            number, p, absent = (members.flatten().field(i).to_numpy() for i in range(3))
            sizes = np.diff(members.offsets.to_numpy())
            # For each source in a term's list: where that list begins, and its length.
            begins, lengths = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
            done, at = np.cumsum(lengths, dtype=np.int64), 0
            while at < len(number):
                # Some sources at a time with all that share a term with them.
                stop = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS)))
                n = lengths[at:stop]
                one = np.repeat(np.arange(at, stop), n)
                other = np.repeat(begins[at:stop] - np.cumsum(n) + n, n) + np.arange(n.sum())
                one, other = one[apart := one != other], other[apart]
                value = f(p[one], p[other]) - f(p[one], absent[other]) - f(absent[one], p[other]) + f(absent[one], absent[other])
                order = np.lexsort((number[other], number[one]))
                a, b = number[one][order], number[other][order]
                first = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[: len(a)])
                sums = np.add.reduceat(value[order], first) if len(first) else value
                yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(sums)], names=["one", "other", "value"])
                at = stop

    return rows.mapInArrow(correct, "one long, other long, value long").groupBy("one", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least_documents: int = 3, top_terms: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Ranked differences of each source: ``lang, source, part, item, value, rank``.

    A term is a run of ASCII letters, in lower case, and non-ASCII characters.  A language
    keeps the terms that at least ``least_documents`` of its documents have.  Where a source
    has ``count`` of ``N`` occurrences of the ``V`` kept terms, a term's probability is
    ``p = 1 + floor(10^9 * (count + 1) / (N + V))``, and it differs from ``q`` by
    ``floor((p - q)^2 / q)``.

    * ``pair`` rows compare a source with each other one of its language, ``item``, over all
      kept terms.
    * ``term`` rows are the ``top_terms`` terms that a source uses more than its language does.

    Ranks go by value, then by item.  Null texts, languages and sources count as empty ones;
    repeated rows count each.  A source without terms is compared too, with equal
    probabilities for all.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    own = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    postings = stored(merged(runs_of_postings(own)), "postings")
    per_term = postings.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("all"))
    kept_terms = per_term.where(F.col("documents") >= least_documents).drop("documents")
    kept = stored(postings.drop("documents").join(kept_terms, ["lang", "term"]), "kept_terms")

    of_language = kept.groupBy("lang").agg(F.count_distinct("term").alias("V"), F.sum("count").alias("lang_N"))
    of_source = kept.groupBy("lang", "source").agg(F.sum("count").alias("N"))
    groups = stored(
        own.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_language, "lang", "left").fillna(0, ["N", "V", "lang_N"])
        .withColumn("absent", F.when(F.col("V") > 0, probability(F.lit(0), F.col("N"), F.col("V"))))
        .withColumn("number", F.monotonically_increasing_id()),
        "source_totals",
    )
    placed = kept.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("count"), F.col("N"), F.col("V")))
    q = probability(F.col("all"), F.col("lang_N"), F.col("V"))
    terms = placed.where(F.col("p") > q).select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), q).alias("value"))

    # How many terms of a source have which probability; those that it lacks have ``absent``.
    present = placed.groupBy("lang", "source", "p", "absent").agg(F.count("*").alias("terms"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), "V")
    pairs = groups.select("lang", "source", "absent").join(other, "lang").where(F.col("source") != F.col("item"))
    both_absent = distance(F.col("absent"), F.col("other_absent"))
    none_shared = pairs.select("lang", "source", "item", F.coalesce(F.col("V") * both_absent, F.lit(0)).alias("value"))
    counted = present.join(other, "lang").where(F.col("source") != F.col("item"))
    own_terms = counted.select("lang", "source", "item", (F.col("terms") * (distance(F.col("p"), F.col("other_absent")) - both_absent)).alias("value"))
    # The same seen from the other source: its terms are the ones compared with.
    other_terms = counted.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"),
        (F.col("terms") * (distance(F.col("other_absent"), F.col("p")) - distance(F.col("other_absent"), F.col("absent")))).alias("value"),
    )
    shared = shared_term_corrections(
        placed.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p", "absent")).alias("members")).where(F.size("members") > 1).select("members")
    )
    names = groups.select(F.col("number").alias("one"), "lang", "source"), groups.select(F.col("number").alias("other"), F.col("source").alias("item"))
    shared = shared.join(names[0], "one").join(names[1], "other").select("lang", "source", "item", "value")
    compared = none_shared.unionByName(own_terms).unionByName(other_terms).unionByName(shared).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(order).alias("rank")
    part = F.lit("pair").alias("part"), F.lit("term").alias("part")
    return compared.select("lang", "source", part[0], "item", "value", ranked).unionByName(
        terms.select("lang", "source", part[1], "item", "value", ranked).where(F.col("rank") <= top_terms)
    )
