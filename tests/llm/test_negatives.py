"""Hard negatives against scores of all rows."""

from __future__ import annotations

import math

import numpy as np

from cartlens.llm import negatives
from cartlens.llm.negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, shard int"


def expected(rows, is_anchor):
    usable = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in usable:
        if is_anchor(anchor):
            scored = sorted((-int(v @ vector), i, other) for i, v, other in usable if i != anchor)
            for score, positive, _ in [s for s in scored if s[2] == label][:5]:
                window = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
                found |= {(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(window, 1)}
    return found


def test_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 50)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist(), int(rng.integers(3))) for i in range(180)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(20)]  # ties
    rows += [(300, None, 1), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (302, [float("nan")] * 6, 1), (303, [0.0] * 6, 1),
             (304, rows[1][1], None), (None, rows[1][1], 1), (305, [float("inf")] * 6, 2)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[5]]], SCHEMA)
    frame = frame.union(spark.createDataFrame([(306, [1e200] * 6, 1, "x", 1), (307, [1.0], 1, "x", 1)], SCHEMA))
    got = {tuple(r) for r in hard_negatives(frame, "vec_id % 10 = 0").collect()}
    assert got == expected(rows, lambda i: i % 10 == 0)
    assert hard_negatives(frame.limit(0), "true").count() == 0


def test_reading_stops_early():
    rng = np.random.default_rng(4)
    vectors = (256 * rng.normal(size=(4000, 3))).astype(np.int64)
    lists = SortedLists(np.arange(4000), np.zeros(4000, int), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, item):
            if isinstance(item, np.ndarray):
                read.append(len(item))
            return super().__getitem__(item)

    lists.factors = vectors.astype(float).view(Counted)
    [(ids, scores)] = lists.best(vectors[0], [(-1 << 62, 1 << 62)], 5, lists.ids != 0)
    every = vectors @ vectors[0]
    assert scores.tolist() == sorted(every[1:].tolist())[:-6:-1] and sum(read) < 1000
