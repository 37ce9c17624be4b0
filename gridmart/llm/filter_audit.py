"""How filters interact: what each would remove, in every order in which they can be applied.

A row's outcome in any order depends only on the set of filters that it fails. So rows
are counted by that set, and the few counts are spread over all orders and steps.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import written


def copies_of_earlier(rows: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``is_copy``: whether a row with a smaller id has the same digest.

    Ids and digests meet as one key, so that the copies of a frequent text stay spread out.
    A row without an id comes after all that have one.
    """
    first = rows.groupBy(F.col(digest_col).alias("digest_")).agg(F.min(id_col).alias("first_"))
    same = F.col(digest_col).eqNullSafe(F.col("digest_")) & F.col(id_col).eqNullSafe(F.col("first_"))
    return (rows.join(first.withColumn("is_first_", F.lit(True)), same, "left")
            .withColumn("is_copy", F.col("is_first_").isNull()).drop("digest_", "first_", "is_first_"))


def failed_set(failures: dict[str, Column]) -> Column:
    """The filters that a row fails as bits, in the order of ``failures``; null fails none."""
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))


def order_table(names: str) -> list[tuple]:
    """For each order, step and failed set: what happens there to a row that fails this set."""
    rows = []
    for order in permutations(range(len(names))):
        label, done = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            own = 1 << i
            for failed in range(1 << len(names)):
                fails, before = bool(failed & own), bool(failed & done)
                share = math.factorial(len(names)) // failed.bit_count() if fails else 0
                rows.append((label, step, failed, int(not failed & (done | own)), int(fails and not before),
                             int(fails and before), int(failed == own), share))
            done |= own
    return rows


def audit_filters(rows: DataFrame, names: str, part_col: str = "part", failed_col: str = "failed",
                  good_col: str = "good", toxic_col: str = "toxic") -> DataFrame:
    """Outcome of each step of each order of the filters ``names`` (one letter each), for each part.

    ``failed`` is a row's :func:`failed_set`; ``good`` and ``toxic`` are its labels, null for none.
    The number of orders is the factorial of the number of filters, so use it for a handful.
    """
    def count_if(name: str) -> Column:
        return F.count_if(F.col(name)).alias(name)

    counts = written(rows.groupBy(F.col(part_col).alias("part"), F.col(failed_col).alias("failed"))
                     .agg(F.count("*").alias("n"), count_if(good_col), count_if(toxic_col)), "failed-sets")
    flags = ["keeps", "removes", "repeats", "alone", "share"]
    steps = rows.sparkSession.createDataFrame(
        order_table(names), "filter_order string, step int, failed int, " + ", ".join(f"{f} int" for f in flags))

    def total(flag: str, of: str, name: str) -> Column:
        return F.sum(F.col(flag) * F.col(of)).cast("long").alias(name)

    return counts.join(steps, "failed").groupBy("part", "filter_order", "step").agg(
        total("keeps", "n", "kept"), total("removes", "n", "removed"), total("repeats", "n", "redundant"),
        total("alone", "n", "unique_fails"), total("removes", good_col, "good_lost"),
        total("removes", toxic_col, "toxic_lost"), total("share", "n", "shapley"))
