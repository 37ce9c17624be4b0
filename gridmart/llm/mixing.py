"""Mixing sources to target weights: documents repeat so that each source gets its share of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.components import written

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Seeds of which each source takes the one whose draws come nearest to its target.
SEEDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn, and share
    ``total_share`` of all words by weight. No target exceeds ``max_repeats`` times
    its source's size; what a capped source leaves goes to the others by weight. So
    every target is the smaller of its cap and weight times one common level. That
    level is found by going through the sources in the order in which they reach
    their caps. The windows see one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    everything = Window.partitionBy()
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = capped_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything) * F.lit(total_share)
    level = (words - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    # The first source that does not reach its cap at its own level sets the level for all.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    return (totals.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .withColumn("level", F.first(fits, ignorenulls=True).over(
                capped_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0).alias("rate")))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """Copies of a document: floor(rate), and one more with the fraction as its probability.

    The draw is a hash of the seed and the document's id, so reruns agree.
    """
    draw = F.pmod(F.xxhash64(seed, key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def best_seeds(sized: DataFrame, rates: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``rates`` with the ``seed`` whose draws take nearest to the target; the first of equals.

    Matters for small sources, in which one long document weighs much.
    """
    joined = sized.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.col("key"), F.lit(i))).alias(f"taken_{i}")
             for i in range(seeds)]
    totals = joined.groupBy("r.source", "source_size", "target", "rate").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(seeds)]
    return totals.select("source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("seed"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        **shares) -> DataFrame:
    """Each row as struct ``row``, with its ``size``, ``source_size``, ``target`` and ``copies``.

    A null text has size 0. Null is a source of its own. Rows with the same id draw alike.
    """
    columns = [F.col(id_col).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")]
    sized = written(docs.select(*columns), "document-sizes")
    rates = written(source_rates(sized, **shares), "source-rates")
    rates = written(best_seeds(sized, rates), "source-seeds")
    rows = docs.select(F.struct("*").alias("row"), *columns)
    joined = rows.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
    return joined.select("row", "size", "source_size", "target",
                         copies(F.col("rate"), F.col("key"), F.col("seed")).alias("copies"))
