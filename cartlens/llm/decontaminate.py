"""Benchmark passages inside documents, found by SimHash fingerprints.

Every benchmark item is compared with the windows of a document that have as
many words as the item; a shorter document is one window. Windows and items get
64-bit SimHash fingerprints of their words. Pairs within ``RADIUS`` bits are
verified by the exact similarity of word shingles, weighted by how often each
occurs.

A window can only be similar enough if most of its shingles occur in the
benchmark, so fingerprints are made for those windows alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import SHINGLE_WORDS, window_hashes, word_hashes

SIMILARITY = 0.75
MISSED = 1e-5
ITEMS_AT_ONCE = 2_000
PAIRS_AT_ONCE = 1 << 20


def _radius(similarity: float) -> int:
    """Bits that all but a share ``MISSED`` of the pairs with this similarity stay within.

    Two texts of that similarity have a cosine of at least ``2s / (1 + s)``,
    which gives the chance that one bit of their fingerprints differs.
    """
    chance = math.acos(2 * similarity / (1 + similarity)) / math.pi
    beyond, bits = 1.0, -1
    while beyond > MISSED:
        bits += 1
        beyond -= math.comb(64, bits) * chance ** bits * (1 - chance) ** (64 - bits)
    return bits


RADIUS = _radius(SIMILARITY)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Fingerprints of some items, by number of words."""

    shingles: np.ndarray
    by_size: dict[int, tuple[np.ndarray, np.ndarray]]
    item_shingles: dict[int, np.ndarray]


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For each word and bit, the sum of +1 and -1 over the words in front of it."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0)])


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def build_index(item_ids: list[int], texts: list[str | None]) -> BenchmarkIndex:
    hashes = dict(zip(item_ids, word_hashes(texts)))
    hashes = {k: h for k, h in hashes.items() if len(h) >= SHINGLE_WORDS}
    shingles = {k: np.sort(window_hashes(h, SHINGLE_WORDS)) for k, h in hashes.items()}
    by_size = {}
    for size in sorted({len(h) for h in hashes.values()}):
        ids = np.array([k for k, h in hashes.items() if len(h) == size])
        prints = np.concatenate([_fingerprints(_bit_sums(hashes[k])[-1:]) for k in ids])
        by_size[size] = (ids, prints)
    known = np.unique(np.concatenate(list(shingles.values()))) if shingles else np.empty(0, np.uint64)
    return BenchmarkIndex(known, by_size, shingles)


def _overlap(one: np.ndarray, two: np.ndarray) -> float:
    """Weighted similarity of two shingle lists: common over all occurrences."""
    values, counts = np.unique(one, return_counts=True)
    others, other_counts = np.unique(two, return_counts=True)
    _, a, b = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    common = int(np.minimum(counts[a], other_counts[b]).sum())
    return common / (len(one) + len(two) - common)


def find_items(hashes: np.ndarray, index: BenchmarkIndex) -> dict[int, tuple[float, int, int]]:
    """Items in a text of these word hashes: similarity, first word and number of words of the best window."""
    found: dict[int, tuple[float, int, int]] = {}
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    if not len(shingles) or not len(index.shingles):
        return found
    place = np.minimum(np.searchsorted(index.shingles, shingles), len(index.shingles) - 1)
    known = np.concatenate([[0], np.cumsum(index.shingles[place] == shingles)])
    if not known[-1]:
        return found
    sums = None
    for size, (ids, prints) in index.by_size.items():
        width = min(size, len(hashes))
        count, wanted = width - SHINGLE_WORDS + 1, size - SHINGLE_WORDS + 1
        if count < SIMILARITY * wanted:
            break
        least = SIMILARITY / (1 + SIMILARITY) * (count + wanted)  # that many shingles must be common
        starts = np.flatnonzero(known[count:] - known[:-count] >= least - 1e-9)
        if not len(starts):
            continue
        sums = _bit_sums(hashes) if sums is None else sums
        for some in np.array_split(starts, -(-len(starts) * len(ids) // PAIRS_AT_ONCE)):
            windows = _fingerprints(sums[some + width] - sums[some])
            window, item = np.nonzero(np.bitwise_count(windows[:, None] ^ prints) <= RADIUS)
            for start, key in zip(some[window], ids[item]):
                score = _overlap(shingles[start:start + count], index.item_shingles[key])
                if score >= SIMILARITY and score > found.get(key, (0.0,))[0]:
                    found[int(key)] = (score, int(start), width)
    return found


def _search(index: Callable[[], BenchmarkIndex]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, item, *match)
                for doc, hashes in zip(batch["doc_id"], word_hashes(batch["text"]))
                for item, match in find_items(hashes, index()).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"]).astype(
                {"doc_id": "Int64"})
    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` for each benchmark item inside a document.

    ``documents`` holds ``doc_id, text`` and ``benchmark`` holds ``item_id,
    text``. A pair is returned once, with its most similar window; documents
    without a match return nothing. Items of fewer than five words have no
    shingle of their own and are never found; null texts hold nothing. Rows
    without an ``item_id`` are left out; of repeated ids, each text counts.

    Items are searched for in blocks of ``ITEMS_AT_ONCE``, so a benchmark of
    any size is never held whole.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    rounds = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for number in range(rounds):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == number).toArrow()
        # Texts that share an id are told apart by their place in the block.
        ids = part["item_id"].to_pylist()
        index = spark.sparkContext.broadcast((build_index(list(range(len(ids))), part["text"].to_pylist()), ids))
        leaks = texts.mapInPandas(
            _search(lambda index=index: index.value[0]),
            "doc_id long, item_id long, similarity double, first_word long, n_words long")
        names = spark.createDataFrame(list(enumerate(ids)), "place long, id long")
        leaks = leaks.join(F.broadcast(names), F.col("item_id") == F.col("place")).select(
            "doc_id", F.col("id").alias("item_id"), "similarity", "first_word", "n_words")
        found = leaks if found is None else found.unionByName(leaks)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("earlier"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.earlier")).alias("first_word"), "best.n_words")
