"""Token ids against the tokenizer's library, and packing against the least possible number of sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from cartlens.llm.packing import fit_repeats, length_patterns, pack_documents, plan_sequences
from cartlens.llm.word_tokens import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = "abzAZ09'’éÉßẞİıΣςσ́  \x1c\x85\x0b\t\n .,;!<|>_-²½日本ǅ🙂​\x00\x7f"
# Made-up words, among them names of control tokens.
WORDS = ["<|endoftext|>", "<|ENDOFTEXT|>", "don't", "It's", "a" * 300, "12 km²."]


def made_up_texts(count):
    rng = random.Random(2)
    return ["".join(rng.choice(LETTERS if rng.random() < 0.95 else WORDS) for _ in range(rng.randint(0, 25)))
            for _ in range(count)]


def test_ids_equal_the_library():
    encoder = WordTokenizer.read(PATH).encoder
    texts = [*made_up_texts(5000), *WORDS, "", "word " * 5000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_patterns_and_repeats():
    assert length_patterns(6).tolist() == [[6, 0, 0], [5, 1, 0], [4, 1, 1], [4, 2, 0], [3, 2, 1], [3, 3, 0], [2, 2, 2]]
    patterns = length_patterns(12)
    used = np.zeros(len(patterns))
    used[[0, 5, 9]] = 40, 7, 13
    counts = sum(n * np.bincount(p, minlength=13) for n, p in zip(used, patterns)).astype(float)
    counts[0] = 0
    repeats = fit_repeats(patterns, counts)
    fitted = sum(n * np.bincount(p, minlength=13) for n, p in zip(repeats, patterns))
    assert (repeats >= 0).all() and np.allclose(fitted[1:], counts[1:])


@pytest.mark.parametrize("capacity", [7, 100, 300, 4096])
def test_plans_have_no_gaps_and_few_sequences(capacity):
    rng = np.random.default_rng(capacity)
    for lengths in (np.minimum(capacity, rng.geometric(6 / capacity, 3000) if capacity > 7 else rng.integers(1, 8, 3000)),
                    np.full(50, capacity), np.ones(10, int), np.array([capacity // 2 + 1] * 9), np.empty(0, int)):
        lengths = np.sort(lengths)
        plan = plan_sequences(np.bincount(lengths, minlength=capacity + 1))
        sequence, offset = plan.places(np.arange(1, len(lengths) + 1)) if len(lengths) else (lengths, lengths)
        held = {}
        for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist()):
            held.setdefault(s, []).append((o, n))
        for pieces in held.values():
            pieces.sort()
            assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
            assert sum(pieces[-1]) <= capacity
        least = max(-(-lengths.sum() // capacity), np.count_nonzero(lengths > capacity / 2))
        assert len(held) == plan.sequences <= 1.01 * least + 1


def test_packed_documents_hold_every_token(spark):
    texts = {1: None, 2: "", 3: "one two", 4: "far too long for one sequence " * 20, 5: "one two"}
    rows = [(k, t, "x", 1) for k, t in texts.items()]
    frame = spark.createDataFrame([*rows, rows[2], (None, "no id", None, None)], "doc_id long, text string, id string, number int")
    got = pack_documents(frame, PATH, sequence_tokens=32).collect()
    library = WordTokenizer.read(PATH).encoder.library
    wanted = []
    for row in frame.collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        wanted += [(row.doc_id, i // 32, i, len(ids[i:i + 32]), zlib.crc32(ids[i:i + 32].tobytes())) for i in range(0, len(ids), 32)]
    assert sorted(map(str, wanted)) == sorted(str(tuple(r)[:5]) for r in got)
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert pack_documents(frame.limit(0), PATH).count() == 0
