"""Centroid clustering of embeddings in exact integers, with the threshold algorithm for nearest centroids.

For each dimension the centroids are listed by their value. A vector walks each list
outwards from its own value, nearest centroids first, and measures every centroid that it
meets for the first time. A centroid that no list has shown yet is at least as far away
as the lists' frontiers together, so the walk ends once the sum of the squared frontier
distances exceeds the best exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.llm.components import written

#: Vectors that walk the lists at once.
BLOCK = 1024
#: Steps of one unit that a component is divided into.
SCALE = 256
#: Components of this size or more would overflow exact squared distances.
TOO_LARGE = float(1 << 18)
_FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equals) and the squared distance."""
    order = np.argsort(centroids, axis=0, kind="stable")
    listed = np.take_along_axis(centroids, order, axis=0)
    parts = [_walk(vectors[low:low + BLOCK], centroids, order, listed) for low in range(0, len(vectors), BLOCK)]
    numbers, distances = zip(*parts) if parts else ([np.empty(0, np.int64)],) * 2
    return np.concatenate(numbers), np.concatenate(distances)


def _walk(vectors: np.ndarray, centroids: np.ndarray, order: np.ndarray, listed: np.ndarray):
    (n, size), k = vectors.shape, len(centroids)
    dimension = np.arange(size)
    above = np.stack([np.searchsorted(listed[:, d], vectors[:, d]) for d in dimension], axis=1)
    below = above - 1
    best, number = np.full(n, _FAR), np.full(n, k)
    seen, live = np.zeros((n, k), bool), np.arange(n)
    while len(live):
        x, low, high = vectors[live], below[live], above[live]
        down = np.where(low >= 0, x - listed[np.maximum(low, 0), dimension], _FAR)
        up = np.where(high < k, listed[np.minimum(high, k - 1), dimension] - x, _FAR)
        lower = down <= up
        met = order[np.where(lower, low, high), dimension]
        below[live], above[live] = low - lower, high + ~lower
        new = np.zeros((len(live), k), bool)
        new[np.arange(len(live))[:, None], met] = True
        new &= ~seen[live]
        seen[live] |= new
        row, centroid = np.nonzero(new)
        distances = np.full(new.shape, _FAR)
        distances[row, centroid] = np.square(x[row] - centroids[centroid]).sum(axis=1)
        closest = distances.argmin(axis=1)
        distance = distances[np.arange(len(live)), closest]
        better = (distance < best[live]) | ((distance == best[live]) & (closest < number[live]))
        best[live[better]], number[live[better]] = distance[better], closest[better]
        frontier = np.square(np.minimum(down, up)).sum(axis=1)
        live = live[(frontier <= best[live]) & ~seen[live].all(axis=1)]
    return number, best


def whole_steps(vector: Column, size: int) -> Column:
    """Array of ``floor(SCALE * x)``; null unless the vector has ``size`` components, all finite and below 2^18."""
    x = vector.cast("array<double>")
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < TOO_LARGE))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * float(SCALE))))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids come first by a seeded SHA-256; a missing id comes last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.select(draw.alias("draw"), "v").orderBy(F.col("draw").asc_nulls_last(), "v").limit(k).collect()
    return np.array([r["v"] for r in chosen], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without vectors stays.

    Tasks add up their own vectors. What reaches the driver is one number for each
    centroid and dimension.
    """
    k, size = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"].to_numpy())
                number, _ = nearest_centroids(v, centroids)
                np.add.at(sums, number, v)
                counts += np.bincount(number, minlength=k)
        yield pd.DataFrame({"cluster": np.arange(k), "n": counts, "sums": list(sums)})

    totals = (vectors.select("v").mapInPandas(add_up, "cluster int, n long, sums array<long>").where("n > 0")
              .groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(size))))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = [row[f"s{d}"] // row["n"] for d in range(size)]
    return moved


def cluster_vectors(rows: DataFrame, k: int, size: int, rounds: int = 5, seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of each usable vector.

    Vectors that are null, of another length, or that hold nulls, non-finite numbers or
    components of 2^18 or more are left out. Distances are squared, in steps of
    1 / SCALE. Rows that share an id are vectors of their own. With fewer than ``k``
    vectors each starts a cluster; without any the result is empty.
    """
    ids = rows.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), size).alias("v"))
    vectors = written(ids.where("v IS NOT NULL"), "whole-vectors")
    centroids = first_centroids(vectors, k, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)

    @F.pandas_udf("cluster int, distance long")
    def assign(v: pd.Series) -> pd.DataFrame:
        number, distance = nearest_centroids(np.stack(v.to_numpy()) if len(v) else np.empty((0, size), np.int64), centroids)
        return pd.DataFrame({"cluster": number.astype(np.int32), "distance": distance})

    assigned = written(vectors.select("id", assign("v").alias("a")).select("id", "a.*"), "clusters")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = rows.sparkSession.createDataFrame(
        [(c, s, sum(sums.values()), centroids[c].tolist()) for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(  # one row a centroid
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components as decimal integers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
