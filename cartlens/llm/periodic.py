"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal, the stretch holds at least three periods, and no word next to it
continues the pattern.

Periods are searched one octave (S to 2S-1) at a time, in overlapping tiles
whose length grows with the octave. Every run of an octave covers a multiple b
of S from which at least S words equal those one period later. So a tile
compares the S words at each such boundary with those at the next S places,
and a boundary's Z-values (how far two suffixes agree, and how far the prefixes
before them do) are only worked out where that holds. Window hashes of doubling
length make both a matter of array comparisons, in time proportional to the tile.

Tiles know nothing of each other. What they find is shuffled by document and
period and stitched there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.text import chunk_word_hashes, chunks, mix, word_bounds

MIN_WORDS = 24
MIN_PERIODS = 3
TILE_WORDS = 1 << 16

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MARK = 257  # a word of one letter is hashed from a number up to 256
_TILE_PERIODS = 16
_OVERLAP_PERIODS = 4


def tiles(words: int, longest: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[range, int, int]]:
    """Octaves, first word and end of each tile of ``words`` words whose longest text has ``longest``.

    Low octaves share tiles of ``tile_words``. Neighbouring tiles share four
    times the octave's base, so every boundary lies in one together with all
    it is compared with.
    """
    count = (longest // MIN_PERIODS).bit_length()
    shared = (tile_words // _TILE_PERIODS).bit_length()
    for octaves in [range(min(count, shared)), *(range(k, k + 1) for k in range(shared, count))]:
        if len(octaves):
            base = 1 << octaves[-1]
            length, overlap = max(tile_words, _TILE_PERIODS * base), _OVERLAP_PERIODS * base
            for start in range(0, max(1, words - overlap), length - overlap):
                yield octaves, start, min(words, start + length)


def _agree(levels: list[np.ndarray], places: np.ndarray, period: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``places`` on, or before them, equal those one period later.

    Counts below the length of the next longer window than ``levels`` holds.
    """
    count = np.zeros(len(places), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        window, size = levels[level], 1 << level
        left = places + count if forward else places - count - size
        right = left + period
        inside = (left >= 0) & (right < len(window))
        same = window[np.where(inside, left, 0)] == window[np.where(inside, right, 0)]
        count += size * (inside & same)
    return count


def tile_runs(words: np.ndarray, octaves: range, open_start: bool = False,
              open_end: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the repeating stretches of one tile of word hashes.

    A stretch that is too short for a run is only reported where it touches an
    open side, behind which the document goes on.
    """
    levels, found = [words], []
    for octave in range(octaves[-1] + 1):
        size = 1 << octave
        if octave:
            half, last = size // 2, levels[-1]
            if len(last) <= half:
                break
            levels.append(mix(last[:-half] * _STEP + last[half:]))
        window = levels[-1]
        rows = -(-len(window) // size)
        if octave not in octaves or rows < 2:
            continue
        grid = np.zeros(rows * size, np.uint64)
        grid[:len(window)] = window
        grid = grid.reshape(rows, size)
        boundary, over = np.nonzero(grid[1:] == grid[:-1, :1])
        if not len(boundary):
            continue
        order = np.lexsort((boundary, over))
        boundary, over = boundary[order], over[order]
        # Boundaries in a row with the same period belong to one stretch.
        first = np.flatnonzero(np.diff(boundary, prepend=-2) - 1 | np.diff(over, prepend=-1))
        last = np.append(first[1:], len(boundary)) - 1
        period = over[first] + size
        start, end = boundary[first] * size, (boundary[last] + 1) * size
        start = start - _agree(levels[:-1], start, period, forward=False)
        end = end + _agree(levels[:-1], end, period, forward=True) + period
        found.append((start, end, period))
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, end, period = (np.concatenate(x) for x in zip(*found))
    full = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    cut = ~full & ((open_start & (start == 0)) | (open_end & (end == len(words))))
    # A stretch of three periods that also has a shorter one is that shorter one's run.
    order = np.flatnonzero(full)[np.lexsort((period[full], end[full], start[full]))]
    new = (np.diff(start[order], prepend=-1) != 0) | (np.diff(end[order], prepend=-1) != 0)
    kept = np.concatenate([order[new], np.flatnonzero(cut)])
    return start[kept], end[kept], period[kept]


def text_stretches(texts: list[str | None], tile_words: int = TILE_WORDS) -> pd.DataFrame:
    """``text, start, stop, period`` of what the tiles of each text show; ``text`` is its place in the list."""
    found, before = [], 0
    for raw, text_ends in chunks(texts, lower=False):
        starts, ends = word_bounds(raw)
        # Short texts share tiles; the word in front of each is like no other, so no stretch spans two.
        firsts = np.searchsorted(starts, np.append(0, text_ends[:-1]))
        marks = firsts + np.arange(len(firsts))
        words = np.empty(len(starts) + len(firsts), np.uint64)
        words[marks] = mix(np.arange(_FIRST_MARK, _FIRST_MARK + len(firsts), dtype=np.uint64) * _STEP)
        words[np.delete(np.arange(len(words)), marks)] = chunk_word_hashes(raw, starts, ends)
        longest = int(np.diff(marks, append=len(words)).max()) - 1
        for octaves, low, high in tiles(len(words), longest, tile_words):
            start, stop, period = tile_runs(words[low:high], octaves, low > 0, high < len(words))
            text = np.searchsorted(marks, start + low, side="right") - 1
            shift = low - marks[text] - 1
            found.append(pd.DataFrame({"text": text + before, "start": start + shift, "stop": stop + shift,
                                       "period": period}))
        before += len(firsts)
    return pd.concat([pd.DataFrame(columns=["text", "start", "stop", "period"], dtype="int64"), *found], ignore_index=True)


def without_repeats(text: str | None, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> str:
    """The words of ``text`` joined by one space; of each run only the first period stays."""
    words = (text or "").encode("utf-8", "replace").split()
    if len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              tile_words: int = TILE_WORDS) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed_text``.

    ``runs`` lists ``start, length, period`` of every run by start, then
    period, counted in words. ``collapsed_text`` holds each run's first period
    only, with one space between words. Null and empty texts have no runs and
    an empty ``collapsed_text``. All rows stay, repeated ones and those without
    an id too, with all their other columns.

    Only stretches that repeat are shuffled, and then the texts that hold any,
    to meet their runs; all other texts are finished where they lie. The price
    is that texts are searched once for each of these steps. A document's runs
    are fewer than its words, so one row can hold them. Tiles are solved where
    their text lies: sending them elsewhere would cost more than solving them.
    """
    text = F.col(text_column).cast("string")
    # Two hashes of id and text name a row; equal rows have equal runs.
    keyed = documents.drop("runs", "collapsed_text").select(
        F.struct("*").alias("document"), text.alias("text"),
        F.xxhash64(id_column, text).alias("low"), F.xxhash64(F.lit(1), text, id_column).alias("high"))

    @F.pandas_udf("starts array<long>, stops array<long>, periods array<long>")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = text_stretches(texts.tolist(), tile_words)
        columns = {name: [np.empty(0, np.int64)] * len(texts) for name in ("starts", "stops", "periods")}
        for text, rows in found.groupby("text"):
            for name, values in zip(columns, (rows["start"], rows["stop"], rows["period"])):
                columns[name][text] = values.to_numpy()
        return pd.DataFrame(columns)

    # Called nondeterministic so that the optimizer runs it once for each step instead of copying it into filters.
    searched = keyed.withColumn("found", search.asNondeterministic()("text"))
    repeats = F.size("found.starts") > 0
    piece = F.explode(F.arrays_zip("found.starts", "found.stops", "found.periods")).alias("piece")
    pieces = searched.select("low", "high", piece).select(
        "low", "high", F.col("piece.starts").alias("start"), F.col("piece.stops").alias("stop"),
        F.col("piece.periods").alias("period"))
    by_period = Window.partitionBy("low", "high", "period").orderBy("start", "stop")
    # Stretches of one period are one where the words that equal later ones overlap or touch.
    reached = F.max(F.col("stop") - F.col("period")).over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    length = F.col("stop") - F.col("start")
    runs = (
        pieces.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("number", F.sum("apart").over(by_period))
        .groupBy("low", "high", "period", "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where((length >= MIN_WORDS) & (length >= MIN_PERIODS * F.col("period")))
        .groupBy("low", "high", "start", length.alias("length")).agg(F.min("period").alias("period"))
        .groupBy("low", "high").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, starts: pd.Series, lengths: pd.Series, periods: pd.Series) -> pd.Series:
        return pd.Series([without_repeats(*row) for row in zip(texts, starts, lengths, periods)], dtype=object)

    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    repeating = searched.where(repeats).drop("found").join(runs, ["low", "high"], "left")
    others = searched.where(~repeats).drop("found").withColumn("runs", none)
    return repeating.withColumn("runs", F.coalesce("runs", none)).unionByName(others).select(
        "document.*", "runs", collapse("text", "runs.start", "runs.length", "runs.period").alias("collapsed_text"))
