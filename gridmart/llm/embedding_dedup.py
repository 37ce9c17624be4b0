"""Embedding near-duplicates: cosine links found by comparing tiles along principal components.

Vectors are scaled to length 1 and turned so that the leading dimensions carry the
most variance. A tile of pairs adds up products dimension by dimension, the leading
ones first; what the rest can still add is at most the product of the two suffix
lengths. Pairs that cannot reach the threshold any more drop out, and the few that
stay get their exact cosine in double precision.

Which vectors meet in a tile at all depends on the component in which they differ most:
the line along it is cut into slices, and slices too far apart never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import connected_components, written
from gridmart.llm.simhash import roots

#: Vectors of one label that a task compares with as many others.
TILE = 4096
#: Rows of a tile that are compared at once.
STRIP = 512
#: Leading dimensions after each of which pairs are dropped.
STEPS = (8, 16, 32)
#: Vectors that the principal components are taken from; they steer speed, not results.
BASIS_SAMPLE = 5000
_SLACK = 1e-9
#: Slices are never narrower, so that there are at most 40 of them.
LEAST_WIDTH = 0.05
#: A block's number is that of its slice times this, plus its place in the slice.
_SLICE = 1 << 40


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthonormal basis, the direction of most variance first."""
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    return np.ascontiguousarray(axes[:, ::-1])


def close_in_tile(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float,
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs with cosine at or above the threshold, strip by strip."""
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    turned = [u @ axes for u in units] if axes.shape[0] == left.shape[1] else units
    rest = [np.sqrt(np.maximum(0, 1 - np.cumsum(t * t, axis=1))) + _SLACK for t in turned]
    for low in range(0, len(left), STRIP):
        a, ra = turned[0][low:low + STRIP], rest[0][low:low + STRIP]
        steps = [*(s for s in STEPS if s < left.shape[1]), left.shape[1]]
        products = a[:, :steps[0]] @ turned[1][:, :steps[0]].T
        bound = products + ra[:, None, steps[0] - 1] * rest[1][None, :, steps[0] - 1]
        i, j = np.nonzero(bound >= threshold - _SLACK)
        products = products[i, j]
        for done, upto in zip(steps, steps[1:]):
            products = products + np.einsum("nd,nd->n", a[i, done:upto], turned[1][j, done:upto])
            open_ = products + ra[i, upto - 1] * rest[1][j, upto - 1] >= threshold - _SLACK
            i, j, products = i[open_], j[open_], products[open_]
        x, y = left[low + i], right[j]
        exact = np.einsum("nd,nd->n", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        yield low + i[exact >= threshold], j[exact >= threshold]


def place_on(axis: np.ndarray) -> Column:
    """Place of the vector ``v``, scaled to length 1, along an axis; 0 if it has another length than the axis."""
    parts = F.zip_with("v", F.array(*(F.lit(float(x)) for x in axis)), lambda x, y: F.struct(x * y, x * x))
    sums = F.aggregate(parts, F.struct(F.lit(0.0).alias("dot"), F.lit(0.0).alias("square")),
                       lambda s, p: F.struct((s["dot"] + p["col1"]).alias("dot"), (s["square"] + p["col2"]).alias("square")),
                       lambda s: s["dot"] / F.sqrt(s["square"]))
    return F.when(F.size("v") == len(axis), sums).otherwise(0.0)


def deal(vectors: DataFrame, place: Column, reach: float, tile: int = TILE) -> DataFrame:
    """Each vector once for each tile it belongs to, a pair of blocks ``low`` and ``high``, with its own ``block``.

    Places run from -1 to 1, and vectors further apart than ``reach`` need not meet. A
    label's vectors are parted into slices by place, and a crowded slice into blocks of about
    ``tile`` vectors by a hash. A vector meets the blocks of all slices within its reach. So
    a frequent label, or many copies of one vector, spread over many tasks.
    """
    width = max(reach / 2, LEAST_WIDTH)
    placed = vectors.withColumn("size", F.size("v")).withColumn("place", place)
    placed = placed.withColumn("slice", F.floor((F.col("place") + 1) / width))
    slices = (placed.groupBy("label", "size", "slice").agg(F.ceil(F.count("*") / tile).alias("blocks"))
              .groupBy("label", "size").agg(F.map_from_entries(F.collect_list(F.struct("slice", "blocks"))).alias("slices")))
    first, last = (F.floor((F.col("place") + 1 + d * (reach + _SLACK)) / width) for d in (-1, 1))
    near = F.filter(F.map_keys("slices"), lambda s: s.between(first, last))
    blocks = F.flatten(F.transform(near, lambda s: F.transform(
        F.sequence(F.lit(0).cast("long"), F.element_at("slices", s) - 1), lambda part: s * _SLICE + part)))
    own = F.col("slice") * _SLICE + F.pmod(F.xxhash64("id"), F.element_at("slices", F.col("slice")))
    return (placed.join(slices, ["label", "size"]).select("id", "v", "label", "size", own.alias("block"),
                                                          F.explode(blocks).alias("other"))
            .select("id", "v", "label", "size", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high")))


def cosine_links(vectors: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """``id``, ``n`` links found in one tile, and ``to``, the smallest id that these links connect it with.

    ``vectors`` has ``id``, ``label`` and ``v``, an array of doubles. Each pair of blocks that
    can hold links is a tile of its own.
    """
    sample = [r["v"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(BASIS_SAMPLE).select("v").collect()]
    sampled = np.array([v for v in sample if len(v) == len(sample[0])] or [[1.0]], float)
    sampled /= np.linalg.norm(sampled, axis=1, keepdims=True)
    axes = principal_axes(sampled)
    widest = axes[:, np.argmax((sampled @ axes).std(0))]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        v = np.array(rows["v"].tolist(), float)
        low, high = int(rows["low"].iat[0]), int(rows["high"].iat[0])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in close_in_tile(v[left], v[right], axes, threshold) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            new = ids[i] < ids[j] if low == high else ids[i] != ids[j]
            i, j = i[new], j[new]
            if len(i):
                links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
                root = roots(len(ids), np.r_[i, np.arange(len(ids))], np.r_[j, root])
        found = links > 0
        return pd.DataFrame({"id": ids[found], "n": links[found], "to": ids[root[found]]})

    # Vectors of length 1 with this cosine are so far apart, and no further along any axis.
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    return (deal(vectors, place_on(widest), reach, tile).groupBy("label", "size", "low", "high")
            .applyInPandas(compare, "id long, n long, to long"))


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``n_links`` and ``component`` (the smallest id reachable by links) of each row.

    Vectors link if their labels are equal and not null and their cosine reaches the
    threshold. Vectors that are null, zero, empty, of another length, or that hold nulls or
    non-finite numbers link with nothing, and rows with the same id don't link with each other.
    """
    ids = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                      F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = ids.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    found = written(cosine_links(usable, threshold), "vector-links")
    links = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select("id", "to"))
    return (ids.select("id").join(links, "id", "left")
            .join(components, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component")))
