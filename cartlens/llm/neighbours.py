"""Nearest neighbours by largest inner product, with collision-counting hashing.

Each hash function is one random projection, kept as a sorted array. A query
opens a window around its own value in every array; wider windows stand for
larger radii, so nothing is hashed again (virtual rehashing). A vector found in
enough windows is verified with the exact inner product.

Vectors of any length are first lifted onto a sphere by one more coordinate,
which turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
COLLISIONS = 33
WINDOW_WIDTHS = (0.3, 0.55, 0.7, 0.85, 1.0, 1.15, 1.3, 1.6, 1e9)
SAFE_WIDTH = 0.85
SHARD_VECTORS = 8192
QUERY_BLOCK = 8192


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """The length of each vector, whatever the size of its numbers."""
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return largest[:, 0] * np.sqrt(((vectors / largest) ** 2).sum(axis=1))


def search_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query id, vector id and score of the best of a shard for each query, and how many products that took.

    A query's windows widen until a vector as far away as the last of its best
    would collide often enough with two standard deviations to spare: that is
    when the window is ``SAFE_WIDTH`` times that distance.
    """
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    longest = _lengths(vectors).max()
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    places = (scaled @ directions[:-1] + rest[:, None] * directions[-1]).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    length = _lengths(queries)
    centres = (queries / length[:, None]) @ directions[:-1]
    # A lifted vector's squared distance to its query is 2 - 2 * score / (length * longest).
    bounds = [length * longest * (1 - 0.5 * (width / SAFE_WIDTH) ** 2) for width in WINDOW_WIDTHS]
    low, high = (np.stack([[np.searchsorted(p, c) for p, c in zip(places, (centres + side * width).T)]
                           for width in WINDOW_WIDTHS]) for side in (-1, 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    products = 0
    for number, own in enumerate(query_ids):
        inner_low = inner_high = low[0, :, number]
        counts = np.zeros(len(ids), np.int64)
        near, scores = np.empty(0, np.int64), np.empty(0)
        verified = ids == own
        for width, bound in enumerate(bounds):
            outer_low, outer_high = low[width, :, number], high[width, :, number]
            new = [order[p, a:b] for p, (a, b) in enumerate(zip(outer_low, inner_low)) if a < b]
            new += [order[p, a:b] for p, (a, b) in enumerate(zip(inner_high, outer_high)) if a < b]
            inner_low, inner_high = outer_low, outer_high
            if new:
                counts += np.bincount(np.concatenate(new), minlength=len(ids))
            fresh = np.flatnonzero((counts >= COLLISIONS) & ~verified)
            verified[fresh] = True
            products += len(fresh)
            near = np.append(near, fresh)
            scores = np.append(scores, vectors[fresh] @ queries[number])
            if len(near) > neighbours and np.partition(scores, -neighbours)[-neighbours] >= bound[number]:
                break
        if len(near) > neighbours:
            last = np.partition(scores, -neighbours)[-neighbours]
            near = near[scores >= last - 1e-9 * abs(last)]
        scores = (vectors[near] * queries[number]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:neighbours]
        found.append((np.full(len(best), own), ids[near[best]], scores[best]))
    return *(np.concatenate(x) for x in zip(*found)), products


def nearest_neighbours(vectors: DataFrame, is_query: str, neighbours: int = 20,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query row.

    ``is_query`` is a SQL condition on ``vectors``. Every other row than the
    query's own is a candidate; ties go to the smaller id. Rows without an id,
    null and zero vectors, and vectors with null or non-finite numbers take no
    part. Vectors of another length than most are compared only with vectors of
    their own length. Repeated ids count once, with any of their vectors.

    Vectors and queries are dealt to shards and blocks of bounded size, and
    every query meets every shard.
    """
    numbers = F.col(vector_column).cast("array<double>")
    usable = (
        vectors.select(F.col(id_column).cast("long").alias("id"), numbers.alias("v"),
                       F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
        .where("id is not null and v is not null")
        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("v", lambda x: x != 0))
        .withColumn("size", F.size("v")).dropDuplicates(["id"])
    )
    shape = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-shape[0] // SHARD_VECTORS)), max(1, -(-shape[1] // QUERY_BLOCK))
    number = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = usable.withColumn("shard", number(shards)).withColumn("block", every(blocks))
    queries = usable.where("asks").withColumn("block", number(blocks)).withColumn("shard", every(shards))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_shard(asked["id"].to_numpy(), np.stack(asked["v"]), held["id"].to_numpy(),
                             np.stack(held["v"]), neighbours)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["size", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(
        F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
