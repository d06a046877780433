"""Product recommendations from shopper-product affinities.

Implicit feedback: how often a shopper touched a catalogued product. Spark
ML's alternating least squares learns shopper and product factors in
parallel blocks. Each shopper then gets the ``k`` best-scoring catalogued
products they have not touched, scored against every product in parallel
blocks of shoppers and products, so no shopper is cut short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.emails import canonical_email
from cartlens.operators.ranking import global_rank, top_k_per_group

USER_BLOCKS = 4
ITEM_BLOCKS = 16
BLOCK_ROWS = 1 << 20  # shoppers or products that one task may hold
SCORES_AT_ONCE = 1 << 22
STRETCH = 128


def interactions(log: DataFrame, products: DataFrame) -> DataFrame:
    """(email, product_id, touches) over catalogued products and non-null emails."""
    touched = (
        log.where(F.col("email").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(canonical_email("email").alias("email"), "product_id")
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    return touched.join(products.select("product_id"), "product_id", "left_semi")


def _dense_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """key -> 0-based dense int id, assigned by a distributed sort."""
    keys = df.select(key).distinct()
    return global_rank(keys, [F.col(key).asc()], "__r").select(key, (F.col("__r") - 1).cast("int").alias(id_col))


def train(touches: DataFrame, rank: int = 16, max_iter: int = 10, reg: float = 0.05, alpha: float = 10.0,
          seed: int = 7):
    """Fit implicit-feedback ALS; returns (model, shopper ids, product ids, indexed touches)."""
    users = _dense_ids(touches, "email", "uid")
    items = _dense_ids(touches, "product_id", "iid")
    indexed = (touches.join(users, "email").join(items, "product_id")
               .withColumn("strength", F.log1p(F.col("touches").cast("double"))))
    als = ALS(userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=rank,
              maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop",
              nonnegative=False)
    model = als.fit(indexed)
    return model, users, items, indexed


def _first_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Different places of the ``k`` highest values of each row, ties to the lower place."""
    rows, best = np.arange(len(scores)), []
    scores = np.maximum(scores, np.finfo(scores.dtype).min)  # above the mark of those already chosen
    for _ in range(min(k, scores.shape[1])):
        best.append(scores.argmax(axis=1))
        scores[rows, best[-1]] = -np.inf
    return np.stack(best, axis=1)


def _factors(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their factors."""
    ids = side["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], pc.list_flatten(side["features"]).to_numpy().reshape(len(ids), -1)[order]


def _block_scores(k: int):
    def score(cell: pa.Table) -> pa.Table:
        users, items, seen = (cell.filter(pc.equal(cell["kind"], kind)) for kind in ("user", "item", "seen"))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(users) and len(items):
            uids, uf = _factors(users)
            iids, itf = _factors(items)
            row, col = np.searchsorted(uids, seen["id"].to_numpy()), np.searchsorted(iids, seen["other"].to_numpy())
            order = np.argsort(row, kind="stable")
            row, col = row[order], col[order]
            width = -(-len(iids) // STRETCH) * STRETCH
            step = max(1, SCORES_AT_ONCE // width)
            for low in range(0, len(uids), step):
                some = uf[low:low + step]
                scores = np.full((len(some), width), -np.inf, np.float32)
                np.matmul(some, itf.T, out=scores[:, :len(iids)])
                masked = slice(*np.searchsorted(row, (low, low + step)))
                scores[row[masked] - low, col[masked]] = -np.inf
                # The best k products lie in the k stretches with the highest best scores.
                stretches = scores.reshape(len(some), -1, STRETCH)
                near = np.sort(_first_best(stretches.max(axis=2), k), axis=1)
                places = (near[:, :, None] * STRETCH + np.arange(STRETCH)).reshape(len(some), -1)
                candidates = np.take_along_axis(scores, places, axis=1)
                best = np.take_along_axis(places, _first_best(candidates, k), axis=1)
                values = np.take_along_axis(scores, best, axis=1)
                good = np.isfinite(values)
                found.append((np.repeat(uids[low:low + step], good.sum(axis=1)), iids[best[good]],
                              values[good].astype(np.float64)))
        return pa.table(dict(zip(("uid", "iid", "score"), map(np.concatenate, zip(*found)))))
    return score


def recommend(model, users: DataFrame, items: DataFrame, indexed: DataFrame, k: int,
              block_size: int = 1024) -> DataFrame:
    """Top ``k`` untouched products per shopper: email, rank, product_id, score.

    Scores are computed in parallel over (shopper block, product block)
    pairs: each task multiplies its two factor blocks with numpy, masks the
    products its shoppers touched, and keeps its best ``k`` per shopper; the
    best ``k`` of those per shopper are the answer. Every product is scored,
    so no shopper is cut short however many products they touched. Blocks hold
    at least ``block_size`` shoppers or products; they are few, so that the
    copies sent to them grow with the factors and not with their square.
    """
    n_users = model.userFactors.count()
    n_items = model.itemFactors.count()
    ub = max(1, min(USER_BLOCKS, n_users // block_size), -(-n_users // BLOCK_ROWS))
    ib = max(1, min(ITEM_BLOCKS, n_items // block_size), -(-n_items // BLOCK_ROWS))
    user_block = F.pmod(F.col("id"), F.lit(ub)).cast("int")
    item_block = F.pmod(F.col("id"), F.lit(ib)).cast("int")
    none_long = F.lit(None).cast("long")
    user_side = model.userFactors.select(
        user_block.alias("bu"), F.explode(F.sequence(F.lit(0), F.lit(ib - 1))).alias("bi"),
        F.lit("user").alias("kind"), F.col("id").cast("long").alias("id"), none_long.alias("other"), "features")
    item_side = model.itemFactors.select(
        F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("bu"), item_block.alias("bi"),
        F.lit("item").alias("kind"), F.col("id").cast("long").alias("id"), none_long.alias("other"), "features")
    seen = indexed.select(
        F.pmod(F.col("uid"), F.lit(ub)).cast("int").alias("bu"), F.pmod(F.col("iid"), F.lit(ib)).cast("int").alias("bi"),
        F.lit("seen").alias("kind"), F.col("uid").cast("long").alias("id"), F.col("iid").cast("long").alias("other"),
        F.lit(None).cast("array<float>").alias("features"))
    candidates = (user_side.unionByName(item_side).unionByName(seen)
                  .repartition(ub * ib, "bu", "bi")
                  .groupBy("bu", "bi").applyInArrow(_block_scores(k), "uid long, iid long, score double"))
    ranked = top_k_per_group(candidates, ["uid"], [F.col("score").desc(), F.col("iid").asc()], k)
    return (ranked.join(users, "uid").join(items, "iid")
            .select("email", "rank", "product_id", F.col("score").cast("double").alias("score")))


def product_recommendations(log: DataFrame, products: DataFrame, k: int = 5, **als_params) -> DataFrame:
    """Learn affinities from the log and recommend ``k`` untouched products per shopper."""
    model, users, items, indexed = train(interactions(log, products), **als_params)
    return recommend(model, users, items, indexed, k)
