"""Removal of lines that many sites share, with DataFrame operations only.

For every line a HyperLogLog sketch of the sites that have it is built in each task and
merged by aggregation.  Sketches settle lines on far more sites than the threshold, and equal
least and greatest site hashes settle those of one site.  Lines in between get an exact count
of distinct sites.  A shared line stays where it occurs first and goes everywhere else.

Long lines that a few sites share are copies.  Short ones, such as a closing brace or a
greeting, come up by themselves on more sites the more there are, so they only count as
shared when a large part of all sites has them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.runtime import bounded, stored

#: Relative error of the sketches: 32 registers, which fit in 32 bytes for a line.
SKETCH_ERROR = 0.2
#: A sketch is trusted from so many times the threshold on, and below that part of it.
CLEARLY = 4
#: The part of all sites that must have a line of fewer than five words.
SHORT_LINE_SITES = 0.5
#: Scripts written without spaces: two characters count as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
FIVE_WORDS = rf"^\s*+(?:(?:[{UNSPACED}]{{1,2}}+|[^\s{UNSPACED}]++)\s*+){{5}}"


def line_key(line: Column) -> Column:
    """Two independent hashes of a line: 96 bits."""
    return F.struct(F.xxhash64(line).alias("long"), F.hash(line).alias("short"))


def document_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text; rows that agree in both are treated alike."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def lines_of(docs: DataFrame, id_col: str, text_col: str, *others: Column) -> DataFrame:
    """``document``, the place ``at`` and the ``text`` of every line, after ``others``.

    All else is worked out once for each document, before its lines become rows.
    """
    whole = docs.select(*others, document_key(id_col, text_col).alias("document"), F.split(text_col, "\n").alias("_lines"))
    return whole.select(*[c for c in whole.columns if c != "_lines"], F.posexplode("_lines").alias("at", "text"))


def shared_lines(docs: DataFrame, min_sites: int = 3, site_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that at least ``min_sites`` sites have: ``line`` (its key) and ``first``, the
    document and position of the occurrence to keep.

    That is the one in the document with the smallest id.  Lines of fewer than five words
    must be on half of all sites as well.  Lines of white space and rows without a site or
    text don't count.
    """
    all_sites = docs.select(F.col(site_col).cast("string").alias("site")).where("site is not null").distinct().count()
    needed = F.when(F.col("text").rlike(FIVE_WORDS), min_sites).otherwise(max(min_sites, ceil(SHORT_LINE_SITES * all_sites)))
    lines = lines_of(docs.where(F.col(site_col).isNotNull()), id_col, text_col, F.xxhash64(F.col(site_col).cast("string")).alias("site"))
    lines = lines.where(F.col("text").rlike("[^ \\t\\x0B\\f\\r]")).select("site", "document", "at", line_key(F.col("text")).alias("line"), needed.alias("needed"))
    spread = lines.groupBy("line").agg(
        F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
        F.min("site").alias("least"),
        F.max("site").alias("greatest"),
        F.count("*").alias("n"),
        F.max("needed").alias("needed"),
    )
    possible = (F.col("least") != F.col("greatest")) & (F.col("n") >= F.col("needed")) & (CLEARLY * F.col("sites") >= F.col("needed"))
    spread = stored(spread.where(possible).select("line", "sites", "needed"), "line_spread")
    clear = spread.where(F.col("sites") >= CLEARLY * F.col("needed")).select("line")
    near = spread.where(F.col("sites") < CLEARLY * F.col("needed")).select("line")
    exact = (
        lines.join(near, "line", "left_semi").select("line", "site", "needed").distinct().groupBy("line", "needed").agg(F.count("*").alias("sites"))
    ).where(F.col("sites") >= F.col("needed"))
    boilerplate = clear.unionByName(exact.select("line"))
    found = lines.join(boilerplate, "line", "left_semi")
    return found.groupBy("line").agg(F.min(F.struct("document", "at")).alias("first"))


def remove_shared_lines(
    docs: DataFrame, min_sites: int = 3, site_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the repeats of lines that at least ``min_sites`` sites share, and half
    of all sites if the line has fewer than five words.

    Each such line stays in the document with the smallest id, at its first place there.
    All columns and rows are kept, in their order of columns; a document may be left with
    an empty text, and null texts stay null.  Rows with the same id and text are treated
    alike.  An empty table gives an empty result.
    """
    shared = stored(shared_lines(docs, min_sites, site_col, id_col, text_col), "shared_lines")
    key = document_key(id_col, text_col)
    lines = lines_of(docs, id_col, text_col).select("document", "at", line_key(F.col("text")).alias("line"))
    repeats = lines.join(shared, "line").where(~F.struct("document", "at").eqNullSafe(F.col("first")))
    removed = stored(repeats.groupBy("document").agg(F.collect_set("at").alias("removed")), "repeated_lines")
    removed = bounded(removed, "removed")

    # The whole row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), key.alias("document"))
    matched = rows.join(removed, rows["document"].eqNullSafe(removed["document"]), "left").select("row", "removed")

    def rest(lines: Column) -> Column:
        # A set difference of positions takes as long as there are lines, however many of them go.
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(places, lambda at: lines[at]), "\n")

    # The lines are bound to a name, so that they aren't split again for every place.
    kept = F.transform(F.array(F.split(F.col("row")[text_col], "\n")), rest)[0]
    text = F.when(F.col("removed").isNull(), F.col("row")[text_col]).otherwise(kept)
    return matched.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
