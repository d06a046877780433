"""Toxicity scores from a bidirectional gated recurrent network with attention.

Each word enters the network as a few numbers: how much more often the word,
and its runs of three to five characters, occur in toxic documents than in
others. The network reads windows of words in both directions, attention pools
the states, and a document scores as its most toxic window. Windows overlap and
cover the whole text. Everything is numpy; Spark spreads the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartlens.llm.text import chunk_word_hashes, chunks, word_bounds

TRAINING_DOCUMENTS = 5_000
WINDOW = 32
STRIDE = 24
HIDDEN = 8
BUCKETS = 1 << 18
CHARACTER_RUNS = (3, 4, 5)
INPUTS = 2 + len(CHARACTER_RUNS)
ROUNDS = 3
STEPS = 120

_BUCKET = np.uint64(BUCKETS - 1)
_SPREAD = np.uint32(0x9E3779B1)
_SHIFT = np.uint32(33 - BUCKETS.bit_length())


@dataclass(frozen=True)
class ToxicityModel:
    tables: np.ndarray
    weights: dict[str, np.ndarray]
    scale: tuple[float, float]


def _run_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the run of characters that starts at each byte; 0 where it leaves the word.

    A run may include the blank in front of a word and the one behind it.
    """
    padded = np.concatenate([raw, np.full(size - 1, 32, np.uint8)])
    padded[(padded <= 13) & (padded >= 9)] = 32
    blank = padded == 32
    inside = np.ones(len(raw), bool)
    code = np.full(len(raw), size, np.uint32)
    for offset in range(size):
        code *= _SPREAD
        code += padded[offset:offset + len(raw)]
        if 0 < offset < size - 1:
            inside &= ~blank[offset:offset + len(raw)]
    code *= _SPREAD
    return np.where(inside, code >> _SHIFT, 0)


def _features(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Word starts and ends, and the buckets of words and character runs.

    A word's runs start at the blank in front of it, so beginnings differ from middles.
    """
    raw = np.concatenate([np.array([10], np.uint8), raw])
    starts, ends = word_bounds(raw)
    words = (chunk_word_hashes(raw, starts, ends) & _BUCKET).astype(np.int32)
    return starts - 1, ends - 1, [_run_hashes(raw, size) for size in CHARACTER_RUNS], words


def _inputs(raw: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``INPUTS`` numbers for each word, and where each word starts."""
    starts, ends, runs, words = _features(raw)
    found = np.ones((len(starts), INPUTS), np.float32)
    if len(starts):
        found[:, 1] = tables[0][words]
        for place, run in enumerate(runs):
            found[:, 2 + place] = np.maximum.reduceat(tables[1 + place][run], starts)
    return found, starts


def _log_odds(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """For each bucket: log odds of toxic documents among those that hold it."""
    held = np.zeros((2, 1 + len(CHARACTER_RUNS), BUCKETS), np.float32)
    for text, label in zip(texts, toxic):
        for raw, _ in chunks([text]):
            _, _, runs, words = _features(raw)
            for place, buckets in enumerate([words, *runs]):
                held[int(label), place][np.unique(buckets)] += 1
    share = np.maximum(np.bincount(toxic, minlength=2), 1)
    rates = (held + 0.5) / share[:, None, None]
    seen = held.sum(axis=0)
    odds = (np.log(rates[1] / rates[0]) * seen / (seen + 3)).astype(np.float32)
    odds[:, 0] = 0
    return odds


def _windows(inputs: np.ndarray) -> np.ndarray:
    """Overlapping windows of words, shape (windows, WINDOW, INPUTS); short texts are padded with zeros."""
    if len(inputs) < WINDOW:
        inputs = np.concatenate([inputs, np.zeros((WINDOW - len(inputs), INPUTS), np.float32)])
    begins = np.arange(0, len(inputs) - WINDOW + STRIDE, STRIDE)
    begins = np.minimum(begins, len(inputs) - WINDOW)
    return inputs[begins[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _initial(rng: np.random.Generator) -> dict[str, np.ndarray]:
    made = {"v": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for way in ("forward", "backward"):
        made[f"{way}_x"] = rng.normal(0, 0.3, (3 * HIDDEN, INPUTS))
        made[f"{way}_h"] = rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN))
    return {name: value.astype(np.float32) for name, value in made.items()}


def _read(inputs: np.ndarray, w_x: np.ndarray, w_h: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer after each word: from (WINDOW, INPUTS, n) to (WINDOW, HIDDEN, n)."""
    states = np.zeros((WINDOW + 1, HIDDEN, inputs.shape[2]), np.float32)
    for t in range(WINDOW):
        before, step, inner = states[t], w_x @ inputs[t], w_h @ states[t]
        gates = _sigmoid(step[:2 * HIDDEN] + inner[:2 * HIDDEN])
        reset, update = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(step[2 * HIDDEN:] + reset * inner[2 * HIDDEN:])
        states[t + 1] = new + update * (before - new)
        if keep is not None:
            keep.append((before, inner, reset, update, new))
    return states[1:]


def _forward(windows: np.ndarray, w: dict[str, np.ndarray], keep: dict | None = None) -> np.ndarray:
    """One logit for each window."""
    inputs = np.ascontiguousarray(windows.transpose(1, 2, 0))
    kept = {way: [] if keep is not None else None for way in ("forward", "backward")}
    ahead = _read(inputs, w["forward_x"], w["forward_h"], kept["forward"])
    back = _read(inputs[::-1], w["backward_x"], w["backward_h"], kept["backward"])[::-1]
    states = np.concatenate([ahead, back], axis=1)
    energy = w["v"] @ states
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    values = w["out"] @ states
    if keep is not None:
        keep.update(kept, inputs=inputs, states=states, share=share)
    return (share * values).sum(axis=0) + w["bias"][0]


def _logits(windows: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    parts = [_forward(windows[i:i + 1024], w) for i in range(0, len(windows), 1024)]
    return np.concatenate(parts)


def _gradients(windows: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, by back-propagation through time."""
    keep: dict = {}
    slope = (_sigmoid(_forward(windows, w, keep)) - labels) / np.float32(len(labels))
    inputs, states, share = keep["inputs"], keep["states"], keep["share"]
    pooled = np.einsum("tn,thn->hn", share, states)
    found = {"out": pooled @ slope, "bias": np.array([slope.sum()], np.float32)}
    to_pooled = w["out"][:, None] * slope
    pull = np.einsum("hn,thn->tn", to_pooled, states)
    to_energy = share * (pull - (share * pull).sum(axis=0))
    found["v"] = np.einsum("tn,thn->h", to_energy, states)
    to_states = share[:, None] * to_pooled + to_energy[:, None] * w["v"][:, None]
    for way, part, order in (("forward", to_states[:, :HIDDEN], inputs),
                             ("backward", to_states[::-1, HIDDEN:], inputs[::-1])):
        w_h, later = w[f"{way}_h"], np.zeros((HIDDEN, len(labels)), np.float32)
        to_x, to_h = np.zeros_like(w[f"{way}_x"]), np.zeros_like(w_h)
        for t in reversed(range(WINDOW)):
            before, inner, reset, update, new = keep[way][t]
            total = part[t] + later
            to_new = total * (1 - update) * (1 - new * new)
            to_update = total * (before - new) * update * (1 - update)
            to_reset = to_new * inner[2 * HIDDEN:] * reset * (1 - reset)
            to_x += np.concatenate([to_reset, to_update, to_new]) @ order[t].T
            to_inner = np.concatenate([to_reset, to_update, to_new * reset])
            to_h += to_inner @ before.T
            later = total * update + w_h.T @ to_inner
        found[f"{way}_x"], found[f"{way}_h"] = to_x, to_h
    return found


def _fit(windows: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray], rng: np.random.Generator) -> None:
    """Adam on random batches; changes ``w`` in place."""
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, STEPS + 1):
        chosen = rng.integers(len(labels), size=min(256, len(labels)))
        for name, slope in _gradients(windows[chosen], labels[chosen], w).items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope * slope
            w[name] -= 0.02 * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)


def _top_windows(windows: np.ndarray, begins: np.ndarray, w: dict[str, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """The window of each text with the highest logit, at first the highest sum of inputs."""
    values = windows[:, :, 1:].max(axis=1).sum(axis=1) if w is None else _logits(windows, w)
    highest = np.maximum.reduceat(values, begins)
    owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(values))))
    at = np.flatnonzero(values == highest[owner])
    return windows[at[np.searchsorted(owner[at], np.arange(len(begins)))]], highest.astype(np.float64)


def train_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the network on texts labelled 0 or 1.

    Each half of the texts gets its inputs from the other half, so the network
    never sees how well the inputs fit texts they were made from. Training
    repeats on the window that scores highest in each text.
    """
    rng = np.random.default_rng(5)
    half = np.arange(len(texts)) % 2
    w = _initial(rng)
    if not 0 < toxic.sum() < len(toxic):  # nothing to tell apart
        return ToxicityModel(np.zeros((INPUTS - 1, BUCKETS), np.float32), w | {"out": 0 * w["out"]},
                             (0.0, 4.0 if len(toxic) and toxic.all() else -4.0))
    parts: list[np.ndarray] = [np.empty(0)] * len(texts)
    for side in (0, 1):
        tables = _log_odds([t for t, h in zip(texts, half) if h != side], toxic[half != side])
        for place in np.flatnonzero(half == side):
            raw = next(chunks([texts[place]]))[0]
            parts[place] = _windows(_inputs(raw, tables)[0])
    windows = np.concatenate(parts)
    begins = np.cumsum([0] + [len(x) for x in parts[:-1]])
    for number in range(ROUNDS):
        top, _ = _top_windows(windows, begins, w if number else None)
        _fit(top, toxic.astype(np.float32), w, rng)
    _, scores = _top_windows(windows, begins, w)
    slope, shift = 1.0, 0.0
    for _ in range(200):  # bring the highest window's logit back to a probability for the document
        error = _sigmoid(slope * scores + shift) - toxic
        slope -= 0.05 * float((error * scores).mean()) / max(1.0, float(scores.var()))
        shift -= 0.5 * float(error.mean())
    return ToxicityModel(_log_odds(texts, toxic), w, (slope, shift))


def _scores(texts: pd.Series, model: ToxicityModel) -> np.ndarray:
    found = []
    for raw, text_ends in chunks(texts):
        inputs, starts = _inputs(raw, model.tables)
        parts = [_windows(x) for x in np.split(inputs, np.searchsorted(starts, text_ends[:-1]))]
        counts = np.array([len(x) for x in parts])
        logits = _logits(np.concatenate(parts), model.weights)
        found.append(np.maximum.reduceat(logits, np.cumsum(counts) - counts))
    slope, shift = model.scale
    return _sigmoid(slope * np.concatenate(found).astype(np.float64) + shift) if found else np.empty(0)


def score_toxicity(documents: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the probability that a text is toxic.

    ``labelled`` (``doc_id, toxic``) names documents to learn from. At most
    ``TRAINING_DOCUMENTS`` are used, toxic ones first up to half of that; rows
    with a null label or id are left out. Null and empty texts get the score of
    a text without words.
    """
    spark = documents.sparkSession
    known = labelled.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = documents.select("doc_id", F.col(text_column).cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()  # at most TRAINING_DOCUMENTS
    rows = rows.sort_by("doc_id")
    trained = train_toxicity(rows["text"].to_pylist(), np.array(rows["toxic"].to_pylist(), np.int64))
    model = spark.sparkContext.broadcast(trained)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_scores(texts, model.value))

    return documents.withColumn("toxicity", score(F.col(text_column).cast("string")))
