"""Products touched by the same shoppers.

shared_users(a, b) counts shoppers with events for both a and b. A few
accounts touch nearly every product, so nearly every pair of products shares
some shopper, and the pairs are far too many to be written down. Instead, the
products are dealt into a fixed number of blocks, and each pair of blocks is a
task that holds the shoppers of its products. It counts one product at a time
against all products of the other block and keeps only the best. What is
shuffled grows with the shopper-product pairs, not with their square.

Inside a task, the most active shoppers are rows of bytes, one for each
product, which are added up whole; all others are lists of products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.emails import canonical_email
from cartlens.operators.ranking import global_rank, top_k_per_group

PAIR_SCHEMA = "product_id long, other_product_id long, shared_users long"
BLOCKS = 12
BLOCK_PAIRS = 1 << 23  # shopper-product pairs that one side of a task may hold
HEAVY_USERS = 255  # as many as a byte can count
LIST_SHOPPERS = 1 << 16


def shopper_products(log: DataFrame) -> DataFrame:
    """Distinct (canonical email, product_id) pairs with both non-null."""
    return (
        log.where(F.col("email").isNotNull() & F.col("product_id").isNotNull())
        .select(canonical_email("email").alias("email"), "product_id")
        .distinct()
    )


def _pairs(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Product and shopper of each pair in one side of a task."""
    sizes = pc.list_value_length(cell["shoppers"]).to_numpy()
    return np.repeat(cell["product_id"].to_numpy(), sizes), pc.list_flatten(cell["shoppers"]).to_numpy()


def _best_partners(k: int, heavy_users: int, light_limit: int):
    def best(cell: pa.Table) -> pa.Table:
        wanted, their_shoppers = _pairs(cell.filter(cell["wanted"]))
        others, shoppers = _pairs(cell.filter(pc.invert(cell["wanted"])))
        other_ids, place = np.unique(others, return_inverse=True)
        order = np.argsort(shoppers, kind="stable")
        place = place[order]
        known, first, sizes = np.unique(shoppers[order], return_index=True, return_counts=True)

        # Shoppers with few products cost less as lists.
        heavy = np.argsort(-sizes, kind="stable")[:min(heavy_users, HEAVY_USERS)]
        heavy = heavy[sizes[heavy] > max(light_limit, len(other_ids) // 64)]
        touched = np.zeros((len(heavy), len(other_ids)), np.uint8)
        row_of = np.full(len(known), -1)
        row_of[heavy] = np.arange(len(heavy))
        for row, shopper in enumerate(heavy):
            touched[row, place[first[shopper]:first[shopper] + sizes[shopper]]] = 1

        inside = np.isin(their_shoppers, known)
        wanted, theirs = wanted[inside], np.searchsorted(known, their_shoppers[inside])
        order = np.argsort(wanted, kind="stable")
        theirs = theirs[order]
        ids, begin = np.unique(wanted[order], return_index=True)
        own_place = np.searchsorted(other_ids, ids)
        found = []
        for product, own, low, high in zip(ids, own_place, begin, np.append(begin[1:], len(theirs))):
            rows = row_of[theirs[low:high]]
            shared = touched[rows[rows >= 0]].sum(axis=0, dtype=np.uint8)
            light = theirs[low:high][rows < 0]
            if len(light):
                if high - low > 255:
                    shared = shared.astype(np.int64)
                ends = np.cumsum(sizes[light])
                listed = np.arange(ends[-1]) + np.repeat(first[light] - ends + sizes[light], sizes[light])
                np.add.at(shared, place[listed], 1)
            if own < len(other_ids) and other_ids[own] == product:
                shared[own] = 0
            for _ in range(min(k, len(shared))):
                top = shared.argmax()  # the first of equal ones, so the lowest id
                if not shared[top]:
                    break
                found.append((product, other_ids[top], shared[top]))
                shared[top] = 0
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("product_id", "other_product_id", "shared_users"), columns)))
    return best


def co_touched_products(log: DataFrame, k: int = 3, heavy_users: int = HEAVY_USERS, light_limit: int = 32,
                        block_size: int = 2048) -> DataFrame:
    """For each product, the ``k`` products most often touched by the same shoppers.

    product_id, rank (1..k), other_product_id, shared_users (at least 1);
    ties go to the lower other_product_id.

    Blocks hold at least ``block_size`` products. In each task, at most
    ``heavy_users`` shoppers with more than ``light_limit`` products are rows
    of bytes. None of these changes the result.
    """
    touched = shopper_products(log)
    numbers = global_rank(touched.select("email").distinct(), [F.col("email").asc()], "shopper")
    # Long lists are split, so no row grows with the number of shoppers.
    lists = (
        touched.join(numbers.withColumn("shopper", F.col("shopper").cast("int")), "email")
        .groupBy("product_id", F.floor(F.col("shopper") / LIST_SHOPPERS)).agg(F.collect_list("shopper").alias("shoppers"))
        .select("product_id", "shoppers").checkpoint()
    )
    products, pairs = lists.agg(F.count("*"), F.coalesce(F.sum(F.size("shoppers")), F.lit(0))).first()
    blocks = max(1, min(BLOCKS, products // block_size), -(-pairs // BLOCK_PAIRS))
    block = F.pmod(F.xxhash64("product_id"), F.lit(blocks)).cast("int")
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    cells = F.concat(
        F.transform(every, lambda b: F.struct(F.lit(True).alias("wanted"), block.alias("i"), b.alias("j"))),
        F.transform(every, lambda b: F.struct(F.lit(False).alias("wanted"), b.alias("i"), block.alias("j"))))
    best = (
        lists.withColumn("cell", F.explode(cells)).select("cell.*", "product_id", "shoppers")
        .repartition(blocks * blocks, "i", "j")
        .groupBy("i", "j").applyInArrow(_best_partners(k, heavy_users, light_limit), PAIR_SCHEMA)
    )
    return top_k_per_group(best, ["product_id"], [F.col("shared_users").desc(), F.col("other_product_id").asc()], k).select(
        "product_id", "rank", "other_product_id", "shared_users")


# Reference SQL (DuckDB): the plain pair count, for tests on small tables.
CO_TOUCHED_PRODUCTS_SQL = """
WITH up AS (
    SELECT DISTINCT lower(rtrim(email)) AS email, product_id FROM tracking_log
    WHERE email IS NOT NULL AND product_id IS NOT NULL
),
pairs AS (
    SELECT x.product_id AS product_id, y.product_id AS other_product_id, count(*) AS shared_users
    FROM up x JOIN up y ON x.email = y.email AND x.product_id <> y.product_id
    GROUP BY 1, 2
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, shared_users FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_users DESC, other_product_id) AS rank
    FROM pairs)
WHERE rank <= 3"""
