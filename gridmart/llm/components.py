"""Connected components of a link table, and tables written to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import fresh_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table written below the shared checkpoint folder.

    Later steps reread it, whatever executors are lost meanwhile, and the
    planner knows its size, so that it broadcasts the table only when that is small.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node, named by its smallest node.

    ``links`` has two columns of node ids; directions, repeats, self-links and
    nulls don't matter. Alternating star contraction: each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it knows, until
    all links lead straight to the smallest node of their component. The number of
    rounds grows with the logarithm of the longest chain. Returns ``node`` and
    ``component``, without nodes that have no link.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    down = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    while True:
        down = written(down, "components")
        parents = down.groupBy("node").agg(F.count("*").alias("n"))
        roots = down.select(F.col("to").alias("node")).distinct()
        unfinished = parents.where("n > 1").select("node").unionByName(parents.select("node").join(roots, "node"))
        if unfinished.isEmpty():
            return down.select("node", F.col("to").alias("component"))
        down = _hang_smaller(_hang_larger(down))


def _hang_larger(down: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest of the node and its neighbours."""
    smallest = down.groupBy("node").agg(F.min("to").alias("least"))
    larger = down.select(F.col("to").alias("node"), F.col("node").alias("other"))
    return (larger.join(smallest, "node", "left")
            .select(F.col("other").alias("node"), F.coalesce("least", "node").alias("to")).distinct())


def _hang_smaller(down: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    smallest = down.groupBy("node").agg(F.min("to").alias("least"))
    others = (down.join(smallest, "node").where("to != least")
              .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return others.unionByName(smallest.select("node", F.col("least").alias("to"))).distinct()
