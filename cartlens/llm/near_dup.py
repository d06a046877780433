"""Near-duplicate documents by MinHash with tensored tables.

Ordinary banding computes fresh hashes for every table. Here two small
collections of ``side`` keys each are computed, and every pair of one key from
either collection makes a table key: ``side * side`` tables for the hashes of
``2 * side`` bands. Documents that share a table key are candidates; every
candidate group is then compared on full shingle sets, so no link rests on an
estimate.

With 14 keys of 3 hashes on each side, a pair at similarity 0.75 shares a
table with probability 0.999, and a pair at 0.1 with probability 0.0002.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.graph import connected_components, saved
from cartlens.llm.text import mix, shingle_sets

SIDE_KEYS = 14
HASHES_PER_KEY = 3
SIMILAR_PERCENT = 75
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2_000_000

_ROWS = 4096


def _family() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    shape = 2 * SIDE_KEYS * HASHES_PER_KEY
    odd = rng.integers(1 << 62, size=shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return odd, rng.integers(1 << 63, size=shape, dtype=np.uint64)


def _side_keys(shingles: np.ndarray, odd: np.ndarray, flip: np.ndarray) -> np.ndarray:
    """The keys of both collections, one after the other."""
    lowest = np.full(len(odd), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _ROWS):  # very long texts stay within a small matrix
        part = shingles[start:start + _ROWS, None]
        np.minimum(lowest, ((part ^ flip) * odd).min(axis=0), out=lowest)
    keys = np.zeros(2 * SIDE_KEYS, np.uint64)
    for column in lowest.reshape(-1, HASHES_PER_KEY).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    odd, flip = _family()
    for batch in batches:
        rows = []
        for found in shingle_sets(batch["text"]):
            if len(found):
                one, two = mix(found).sum(dtype=np.uint64), mix(found ^ flip[0]).sum(dtype=np.uint64)
                rows.append((len(found), one.view(np.int64), two.view(np.int64), _side_keys(found, odd, flip)))
            else:
                rows.append((0, None, None, None))
        made = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "keys"])
        made.insert(0, "id", batch["id"].to_numpy())
        yield made.astype({"id": "Int64", "set_a": "Int64", "set_b": "Int64"})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["shingles"] = [found.tobytes() for found in shingle_sets(batch["text"])]
        yield batch.drop(columns="text")


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of a block pair: each with the smallest it reaches."""
    group = group.sort_values("id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets], np.int64)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    useful = seen[column] > 1
    row, column = row[useful], column[useful]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    cuts = np.searchsorted(column, np.arange(0, len(values) + step, step))
    for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        if high > low:
            holds = np.zeros((len(sets), step), np.float32)
            holds[row[low:high], column[low:high] - part * step] = 1
            shared += holds @ holds.T
    shared = shared.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - shared
    near = 100 * shared >= SIMILAR_PERCENT * union
    np.fill_diagonal(near, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(near, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    apart = label != np.arange(len(sets))
    ids = group["id"].to_numpy()
    return pd.DataFrame({"a": ids[label[apart]], "b": ids[apart]})


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``id, part``: documents joined, directly or not, by shared table keys."""
    sides = classes.select(
        "id", F.posexplode("keys").alias("place", "key")
    )
    common = sides.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # A table key can only be shared where both of its halves are.
    halves = sides.join(common, ["place", "key"]).groupBy("id").agg(
        F.collect_list(F.struct("place", "key")).alias("h"))
    first = F.filter("h", lambda x: x["place"] < SIDE_KEYS)
    second = F.filter("h", lambda x: x["place"] >= SIDE_KEYS)
    tables = halves.select("id", first.alias("first"), F.explode(second).alias("s")).select(
        "id", "s", F.explode("first").alias("f")
    ).select("id", F.xxhash64("f.place", "f.key", "s.place", "s.key").alias("table_key"))
    leaders = tables.groupBy("table_key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z")
    edges = tables.join(leaders, "table_key").where("a < id").select("a", F.col("id").alias("b"))
    return connected_components(edges).toDF("id", "part")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct five-word shingles have a
    similarity of at least 0.75. ``component_id`` is the smallest id that links
    lead to, and only that document is kept.

    Null, empty and blank texts have no shingles and are linked with nothing.
    A row without an id is kept and has no component. Rows that share an id
    each return a row; the links of either text count for the id.

    Identical sets are folded into one before the search, so copies cost
    nothing further. A candidate group of any size is compared in pairs of
    blocks of bounded size.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signatures = saved(texts.mapInPandas(
        _signatures, "id long, n_shingles long, set_a long, set_b long, keys array<long>"))
    # Equal sets have equal keys, so any row of a class can speak for it.
    classes = saved(
        signatures.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b").agg(F.min(F.struct("id", "n_shingles", "keys")).alias("r"))
        .select("set_a", "set_b", "r.*")
    )
    parts = saved(_candidate_groups(classes))
    sizes = parts.join(classes.select("id", "n_shingles"), "id").groupBy("part").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = parts.join(sizes.select("part", blocks.alias("blocks")), "part")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (
        texts.join(members, "id").mapInPandas(
            _shingle_sets, "id long, part long, blocks int, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "part", "shingles", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j"))
    )
    links = pairs.groupBy("part", "i", "j").applyInPandas(_linked, "a long, b long")
    same_id = signatures.where("id is not null and n_shingles > 0").join(
        classes.select("set_a", "set_b", F.col("id").alias("a")), ["set_a", "set_b"])
    twice = same_id.groupBy("id").agg(F.min("a").alias("a"), F.max("a").alias("b")).where("a < b").select("a", "b")
    components = connected_components(links.unionByName(twice))
    return (
        signatures.join(classes.select("set_a", "set_b", F.col("id").alias("node")), ["set_a", "set_b"], "left")
        .join(components, "node", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.coalesce("component", "node", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
