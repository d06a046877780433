"""Periodic runs against a search of every period, with tiles far shorter than the texts."""

from __future__ import annotations

import random

import pytest

from cartlens.llm.periodic import MIN_PERIODS, MIN_WORDS, find_runs, text_stretches


def all_runs(words):
    found = {}
    for period in range(1, len(words) // MIN_PERIODS + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(MIN_WORDS, MIN_PERIODS * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(count):
    rng = random.Random(7)
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 5)):
            period = [rng.choice("abcdef"[:rng.randint(1, 6)]) for _ in range(rng.randint(1, 40))]
            words += (period * 200)[:rng.randint(1, 200)]
        yield " ".join(words)


@pytest.mark.parametrize("tile_words", [16, 64, 1 << 16])
def test_runs_equal_a_search_of_every_period(spark, tile_words):
    texts = [*made_up_texts(60), None, "", " \n", "one", "w " * 23, "w " * 24, "A a " * 30, "x" * 100_000 + " y" * 50]
    rows = [(i, t, 1, "a", 2) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None)]  # a repeated row and one without an id
    frame = spark.createDataFrame(rows, "doc_id long, text string, low int, runs string, start int")
    got = find_runs(frame, tile_words=tile_words)
    assert got.columns == ["doc_id", "text", "low", "start", "runs", "collapsed_text"]
    got = got.collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").split()
        wanted = all_runs(words)
        assert [tuple(r) for r in row.runs] == wanted
        assert row.collapsed_text == collapsed(words, wanted)


def test_runs_of_one_letter_end_with_their_text():
    found = text_stretches(["a " * 30] * 500)
    assert found.to_numpy().tolist() == [[i, 0, 30, 1] for i in range(500)]


def test_an_empty_table_has_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
