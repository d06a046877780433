"""Cross-entropy difference: how much a text resembles a target domain.

Two bigram models with one vocabulary and the same smoothing learn from the
target texts and from the whole corpus. A document's score is the mean
difference of its losses under both; positive means closer to the target.

The models are class based: a word's class follows from the class of the word
in front, and the word from its class. The most frequent words are classes of
their own, all others are grouped by their last letters. The table of classes
has a fixed size. The table of words holds every word of the corpus and grows
with it, so it stays in Spark: words that make up at least one in
``looked_up_words`` of the corpus, of which there can be no more than that many,
are looked up inside the tasks, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.graph import saved
from cartlens.llm.text import chunk_word_hashes, chunks, word_bounds

FREQUENT_WORDS = 1536
LOOKED_UP_WORDS = 1 << 20
ENDING_CLASSES = 512
ENDING_BYTES = 3
DISCOUNT = 0.75

_GATHERED_WORDS = 2_000_000
_SIDES = ("target", "background")


def _words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class by ending, and start of each word."""
    starts, ends = word_bounds(raw)
    ending = np.zeros(len(starts), np.int64)
    for back in range(1, ENDING_BYTES + 1):
        at = ends - back
        ending = ending * 31 + np.where(at >= starts, raw[np.maximum(at, 0)], 0)
    return chunk_word_hashes(raw, starts, ends), ending % ENDING_CLASSES, starts


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words with their class by ending and their counts, summed over a few million words at a time."""
    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        words, endings = (np.concatenate(column) for column in zip(*parts))
        found, place, counts = np.unique(words, return_index=True, return_counts=True)
        return pd.DataFrame({"word": found.view(np.int64), "ending": endings[place], "n": counts})

    parts, size = [], 0
    for batch in batches:
        for raw, _ in chunks(batch["text"]):
            parts.append(_words(raw)[:2])
            size += len(parts[-1][0])
            if size > _GATHERED_WORDS:
                yield summed(parts)
                parts, size = [], 0
    if parts:
        yield summed(parts)


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return place, sorted_values[place] == wanted


def _pairs(raw: np.ndarray, text_ends: np.ndarray, own_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of the two classes, second word, and text of each pair of neighbouring words within a text."""
    words, classes, starts = _words(raw)
    place, found = _find(own_class, words)
    classes = np.where(found, ENDING_CLASSES + place, classes)
    text = np.searchsorted(text_ends, starts, side="right")
    within = text[1:] == text[:-1]
    codes = classes[:-1] * (ENDING_CLASSES + len(own_class)) + classes[1:]
    return codes[within], words[1:][within], text[1:][within]


def _pair_counts(own_class: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((ENDING_CLASSES + len(own_class)) ** 2, np.int32)
        for batch in batches:
            for raw, text_ends in chunks(batch["text"]):
                codes, counts = np.unique(_pairs(raw, text_ends, own_class)[0], return_counts=True)
                total[codes] += counts
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"code": seen, "n": total[seen].astype(np.int64)})
    return run


def class_losses(counts: np.ndarray) -> np.ndarray:
    """Loss of the second class after the first, from pair counts.

    A fixed discount is taken from every pair seen and given to the frequency
    of the second class alone, itself smoothed by one count for each class.
    """
    single = counts.sum(axis=0) + 1.0
    single /= single.sum()
    after = counts.sum(axis=1, keepdims=True)
    total = np.maximum(after, 1)
    left = np.where(after > 0, DISCOUNT * (counts > 0).sum(axis=1, keepdims=True) / total, 1)
    return -np.log(np.maximum(counts - DISCOUNT, 0) / total + left * single).astype(np.float32)


def vocabulary(corpus: DataFrame, target: DataFrame) -> DataFrame:
    """``word, ending, target, background`` for every different word: its class by ending and both counts."""
    def counted(texts: DataFrame, side: str) -> DataFrame:
        return texts.mapInPandas(_word_counts, "word long, ending int, n long").select("word", "ending", *(
            (F.col("n") if name == side else F.lit(0).cast("long")).alias(name) for name in _SIDES))

    return counted(corpus, "background").unionByName(counted(target, "target")).groupBy("word", "ending").agg(
        *(F.sum(side).alias(side) for side in _SIDES))


def word_losses(words: DataFrame) -> DataFrame:
    """``word, n, target_loss, background_loss`` of words within their class by ending, smoothed by one count each."""
    classes = words.groupBy("ending").agg(
        F.count("*").alias("_words"), *(F.sum(side).alias(f"_{side}") for side in _SIDES))

    def loss(side: str) -> Column:
        return -F.log((F.col(side) + 1) / (F.col(f"_{side}") + F.col("_words")))
    return words.join(F.broadcast(classes), "ending").select(  # one row for each of ENDING_CLASSES
        "word", F.col("background").alias("n"), *(loss(side).alias(f"{side}_loss") for side in _SIDES))


def _text_rows(own_class: np.ndarray, model: Callable[[], tuple]):
    """For each text, one row with its losses as far as the task knows them, and one for each word to be joined."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        class_tables, known, word_tables = model()
        for batch in batches:
            keys = batch["key"].to_numpy()
            for raw, text_ends in chunks(batch["text"]):
                own, keys = keys[:len(text_ends)], keys[len(text_ends):]
                codes, words, text = _pairs(raw, text_ends, own_class)
                place, found = _find(known, words)
                rest = ~found & ~_find(own_class, words)[1]
                sums = [np.bincount(text, weights=by_class[codes], minlength=len(own))
                        + np.bincount(text[found], weights=by_word[place[found]], minlength=len(own))
                        for by_class, by_word in zip(class_tables, word_tables)]
                none = np.zeros(int(rest.sum()))
                # A text's own row joins nothing; its key spreads these rows over the tasks.
                yield pd.DataFrame({
                    "key": np.concatenate([own, own[text[rest]]]),
                    "word": np.concatenate([own, words[rest].view(np.int64)]),
                    "copies": np.repeat([1, 0], [len(own), len(none)]),
                    "n": np.concatenate([np.bincount(text, minlength=len(own)), none.astype(np.int64)]),
                    "target": np.concatenate([sums[0], none]),
                    "background": np.concatenate([sums[1], none]),
                })
    return run


def score_domain(documents: DataFrame, target: DataFrame, frequent_words: int = FREQUENT_WORDS,
                 looked_up_words: int = LOOKED_UP_WORDS) -> DataFrame:
    """``documents`` with ``n_pairs``, ``target_loss``, ``background_loss`` and ``difference``.

    ``documents`` holds ``doc_id, text``. ``target`` has a ``text`` column with
    texts of the wanted domain; the background is all of ``documents``. Losses
    are in nats for each word after the first. Texts of fewer than two words,
    and null texts, have no losses and a difference of 0. An empty target gives
    every class the same chance. ``looked_up_words`` bounds what every task
    holds and changes no score.
    """
    spark = documents.sparkSession
    corpus, wanted = (t.select(F.col("text").cast("string").alias("text")) for t in (documents, target))
    words = saved(vocabulary(corpus, wanted))
    frequent = words.orderBy(F.desc("background"), "word").limit(frequent_words).select("word")
    own_class = np.sort(frequent.toArrow()["word"].to_numpy().view(np.uint64))

    def by_class(texts: DataFrame) -> np.ndarray:
        size = ENDING_CLASSES + len(own_class)
        sums = texts.mapInPandas(_pair_counts(own_class), "code int, n long").groupBy("code").agg(
            F.sum("n").alias("n")).toArrow()  # at most size ** 2 rows
        counts = np.zeros(size ** 2)
        counts[sums["code"].to_numpy()] = sums["n"].to_numpy()
        return class_losses(counts.reshape(size, size)).ravel()

    losses = word_losses(words.join(F.broadcast(frequent), "word", "left_anti"))
    total = words.agg(F.sum("background")).first()[0] or 0
    # At most looked_up_words words can have such a share of all.
    common = losses.where(F.col("n") * F.lit(looked_up_words) >= F.lit(total)).toArrow()
    known = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    word_tables = [common[f"{side}_loss"].to_numpy()[order].astype(np.float32) for side in _SIDES]
    model = spark.sparkContext.broadcast(([by_class(wanted), by_class(corpus)], known[order], word_tables))

    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    rows = documents.select(key.alias("key"), F.col("text").cast("string").alias("text")).mapInPandas(
        _text_rows(own_class, lambda: model.value),
        "key long, word long, copies long, n long, target double, background double")
    # Repeated rows share a key: their sums are divided by the number of copies.
    sums = rows.join(losses.drop("n"), "word", "left").groupBy("key").agg(
        F.sum("copies").alias("copies"), F.sum("n").alias("n"),
        *(F.sum(F.col(side) + F.coalesce(f"{side}_loss", F.lit(0.0))).alias(side) for side in _SIDES))
    scores = sums.select(F.col("key").alias("_key"), F.struct("copies", "n", *_SIDES).alias("_sums"))
    pairs = F.nullif(F.col("_sums.n"), F.lit(0))
    return (
        documents.withColumn("_key", key).join(scores, "_key")
        .withColumn("n_pairs", (F.col("_sums.n") / F.col("_sums.copies")).cast("long"))
        .withColumn("target_loss", F.col("_sums.target") / pairs)
        .withColumn("background_loss", F.col("_sums.background") / pairs)
        .withColumn("difference", F.coalesce(F.col("background_loss") - F.col("target_loss"), F.lit(0.0)))
        .drop("_key", "_sums")
    )
