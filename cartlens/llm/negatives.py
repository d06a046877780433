"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are integer inner products, found with Fagin's threshold algorithm. Every
shard of rows keeps one sorted list for each dimension. An anchor reads each
list from the end its own sign favours and scores the rows it meets. The
anchor's product with the values it has reached bounds the score of every row
not met yet, so reading stops once that threshold is strictly below the last
row still wanted.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD_ROWS = 8192
ANCHOR_BLOCK = 4096

_FIRST_DEPTH = 32
_LARGEST = 1 << 62


class SortedLists:
    """Rows of integer vectors with a sorted list of them for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.vectors.T, axis=1).astype(np.int32)

    @cached_property
    def values(self) -> np.ndarray:
        return np.take_along_axis(self.vectors.T, self.order, axis=1)

    @cached_property
    def factors(self) -> np.ndarray:
        """The vectors as floating-point numbers, which multiply faster, where all their products stay exact."""
        squares = (self.vectors.astype(np.float64) ** 2).sum(axis=1)
        return self.vectors.astype(np.float64) if squares.max(initial=0) < 2.0 ** 52 else self.vectors

    def of_label(self, label: int) -> SortedLists:
        chosen = self.labels == label
        return SortedLists(self.ids[chosen], self.labels[chosen], self.vectors[chosen])

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], count: int,
             allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``count`` allowed rows of each window, its ends included, highest score first."""
        size, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        exact = self.factors.dtype == np.int64 or float(anchor.astype(np.float64) @ anchor) < 2.0 ** 52
        factors, weights = (self.factors, anchor.astype(self.factors.dtype)) if exact else (self.vectors, anchor)
        met = np.zeros(size, bool)
        scores = np.zeros(size, np.int64)
        depth, reading = 0, True
        while reading and depth < size:
            reached = min(size, max(_FIRST_DEPTH, 2 * depth))
            fresh = np.zeros(size, bool)
            fresh[self.order[up, size - reached:size - depth]] = True
            fresh[self.order[down, depth:reached]] = True
            if not len(up) and not len(down):
                fresh[:] = True  # without lists to read, every row scores 0
            fresh = np.flatnonzero(fresh & ~met)
            met[fresh] = True
            scores[fresh] = factors[fresh] @ weights
            depth = reached
            threshold = int(anchor[up] @ self.values[up, size - depth] + anchor[down] @ self.values[down, depth - 1])
            above = scores[met & allowed & (scores > threshold)]
            # A window is done when no other row can enter it, or when it has enough above all rows not met yet.
            reading = not met.all() and any(
                threshold >= low and np.count_nonzero((above >= low) & (above <= high)) < count for low, high in windows)
        rows = np.flatnonzero(met & allowed)
        scores = scores[rows]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > count:
                inside = inside[scores[inside] >= np.partition(scores[inside], -count)[-count]]
            inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:count]]
            found.append((self.ids[rows[inside]], scores[inside]))
        return found


def _lists(rows: pd.DataFrame) -> SortedLists:
    return SortedLists(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["v"]))


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a SQL condition on ``vectors``. Components become
    ``floor(256 * x)``, and a row's score is its inner product with the anchor.
    An anchor's positives are the first other rows of its label, its negatives
    the first rows of other labels that score between ``least_percent`` and
    ``most_percent`` of the positive. Higher scores come first, then smaller ids.

    Rows without id, label or vector, and vectors with null or non-finite
    numbers, take no part; nor do vectors whose scores could leave 64-bit
    integers. Vectors of different length don't meet. Of rows that share an
    id, the one with the smallest label and vector counts.

    Rows and anchors are dealt to shards and blocks of bounded size, whatever
    their labels, and every anchor meets every shard.
    """
    numbers = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * SCALE))
    finite = F.forall(F.col(vector_column).cast("array<double>"),
                      lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * SCALE) < 2.0 ** 31))
    usable = (
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
        .select(F.col(id_column).cast("long").alias("id"), F.struct(
            F.col(label_column).cast("long").alias("label"), numbers.cast("array<bigint>").alias("v"),
            F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").withColumn("size", F.size("v"))
        # No product of two vectors is larger than the larger square.
        .where(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < float(_LARGEST))
    )
    total, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-asking // ANCHOR_BLOCK))
    number = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ["size", "shard", "block"]
    held = usable.drop("asks").withColumn("shard", number(shards)).withColumn("block", every(blocks)).groupBy(*keys)
    anchors = usable.where("asks").drop("asks").withColumn("block", number(blocks))

    def find_positives(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            lists = _lists(rows)
            for label, same in asked.groupby("label"):
                own = lists.of_label(label)
                for anchor, vector in zip(same["id"], same["v"]):
                    [(ids, scores)] = own.best(vector, [(-_LARGEST, _LARGEST)], positives, own.ids != anchor)
                    found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids, "positive_score": scores}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score"])

    def first(found: DataFrame, by: list[str], score: str, row: str, count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    nearest = anchors.withColumn("shard", every(shards)).groupBy(*keys).cogroup(held).applyInPandas(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    windows = first(nearest, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = anchors.join(windows, "id").select(
        *[F.col(c).alias(c) for c in ("id", "label", "v", "size", "block")],  # columns of their own for the cogroup
        F.col("positives.positive_id").alias("ids"), F.col("positives.positive_score").alias("scores"))

    def find_negatives(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            lists = _lists(rows)
            for row in asked.itertuples():
                windows = [(-(-least_percent * s // 100), most_percent * s // 100) for s in map(int, row.scores)]
                best = lists.best(row.v, windows, negatives, lists.labels != row.label)
                found += [pd.DataFrame({"anchor_id": row.id, "positive_id": p, "positive_score": s,
                                        "negative_id": ids, "negative_score": scores})
                          for p, s, (ids, scores) in zip(row.ids, row.scores, best)]
        return pd.concat(found) if found else pd.DataFrame(
            columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = known.withColumn("shard", every(shards)).groupBy(*keys).cogroup(held).applyInPandas(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
