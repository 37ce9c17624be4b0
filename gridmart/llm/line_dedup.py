"""Removal of boilerplate lines: lines that many different sites carry.

The number of distinct sites of each line comes from HyperLogLog sketches, which
merge as the rows are aggregated, so that a line on every page costs no more
than any other. Lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import written

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 8
SKETCH_BITS = 12
#: Four standard errors of a sketch with 2^12 registers.
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Matches text that has a word: anything but ASCII white space.
WORDED = r"[^\x20\x09-\x0D]"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``line`` of the lines that ``min_sites`` or more distinct values of ``site`` carry.

    A null site counts as no site.
    """
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"))
              .select("line", F.hll_sketch_estimate("sites").alias("estimate")))
    spread = written(spread.where(F.col("estimate") >= min_sites * (1 - NEAR) - 1), "line-spread")
    near = F.col("estimate") <= min_sites * (1 + NEAR) + 1
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi")
             .groupBy("line", "site").count().groupBy("line").agg(F.count("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(~near).select("line").unionByName(exact.select("line"))


def _with_widespread(docs: DataFrame, own: DataFrame, min_sites: int, id_col: str) -> DataFrame:
    """Each row as struct ``row``, with the hashes ``lines`` of its widespread lines, null if it has none.

    ``own`` has a ``line`` hash for each line of each document, with its ``key`` and ``site``.
    """
    widespread = written(boilerplate_lines(own.select("line", "site"), min_sites), "boilerplate-lines")
    marked = written(own.join(widespread, "line").groupBy("key").agg(F.collect_set("line").alias("lines")),
                     "boilerplate-marks")
    # The text travels once, inside its row, and by the same join at every size.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(marked.hint("merge"), F.col("id").eqNullSafe(F.col("key")), "left")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """Each row as struct ``row``, with its ``clean`` text and ``n_removed`` lines.

    Lines are compared as they are; lines without a word are never removed. The others
    go however much of a text they make up. Only a text that would be left without a
    word stays whole: it is a copy of a widespread page, which near-duplicate removal
    deals with. A null text stays null. Rows with the same id are cleaned alike.
    """
    own = docs.select(F.col(id_col).alias("key"), F.col(site_col).cast("string").alias("site"),
                      F.explode(_lines(F.col(text_col))).alias("text"))
    lines = own.where(F.col("text").rlike(WORDED)).select("key", "site", F.xxhash64("text").alias("line"))
    found = _with_widespread(docs, lines, min_sites, id_col)
    text = F.col("row")[text_col]
    kept = F.filter(_lines(text), lambda x: ~F.array_contains("lines", F.xxhash64(x)))
    clean = F.when(F.col("lines").isNotNull(), F.array_join(kept, "\n"))
    removed = F.size(_lines(text)) - F.size(_lines(F.col("clean")))
    return (found.withColumn("clean", clean)
            .withColumn("clean", F.when(F.col("clean").rlike(WORDED), F.col("clean")).otherwise(text))
            .select("row", "clean", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed")))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source") -> DataFrame:
    """Each row as struct ``row``, with its ``clean`` text and ``n_removed`` lines; every shared line goes.

    Spaces, tabs and carriage returns around a line don't count when lines are compared, and
    lines of nothing else stay. A text that loses all lines is empty; a null text stays null.
    """
    def bare(line: Column) -> Column:
        return F.trim(line, F.lit(" \t\r"))

    own = docs.select(F.col(id_col).alias("key"), F.col(site_col).cast("string").alias("site"),
                      F.explode(_lines(F.col(text_col))).alias("text")).withColumn("text", bare(F.col("text")))
    lines = own.where("text != ''").select("key", "site", F.xxhash64("text").alias("line"))
    found = _with_widespread(docs, lines, min_sites, id_col)
    text = F.col("row")[text_col]
    kept = F.filter(_lines(text), lambda x: ~F.array_contains("lines", F.xxhash64(bare(x))))
    cleaned = F.when(F.col("lines").isNotNull() & text.isNotNull(), kept)
    return found.withColumn("kept", cleaned).select(
        "row", F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n")).alias("clean"),
        F.coalesce(F.when(F.col("kept").isNotNull(), F.size(_lines(text)) - F.size("kept")), F.lit(0)).cast("long")
        .alias("n_removed"))
