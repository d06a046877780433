"""Ordering helpers: top-k with a rank column, per-group top-k, global rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import shared_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    Plans as a partial top-k per partition plus one final merge
    (``TakeOrderedAndProject``); nothing is fully sorted. The rank is numbered
    over the at most ``k`` surviving rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Spark inserts a per-partition group limit before the shuffle, so each
    group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n in ``order`` without funnelling rows into one task.

    The frame is range-partitioned and sorted in parallel, written once to the
    checkpoint folder so both passes see the same partitioning, then each row's
    rank is its position inside its partition plus the sizes of the partitions
    before it. Only one row per partition reaches the offsets table, so that
    table is bounded by the partition count and safe to broadcast.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_df.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).fillna(0, subset=["__before"])
    ranked = sorted_df.join(F.broadcast(offsets), part == F.col("__part"))
    return ranked.withColumn(rank_col, (F.col("__before") + pos + 1).cast("long")).drop(
        "__mid", "__part", "__before"
    )
