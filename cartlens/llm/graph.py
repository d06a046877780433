"""Connected components of an edge list, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import shared_dir


def saved(frame: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, with their lineage cut."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    The component is the smallest node that can be reached. Alternates two
    steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. Both keep the graph
    connected, and long chains shrink by about half each time. Minimums are
    combined before the shuffle, so a node with very many edges is no burden.
    Edges with a null end and self-links are ignored.
    """
    pairs = saved(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = (
            both.join(smallest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        pairs = saved(inward.select("e.*").where("u != v").distinct())
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
