"""Operators against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartlens.llm import surrogates
from cartlens.llm.chat import format_chats, learned_text, read_turns
from cartlens.llm.decontaminate import benchmark_leaks, build_index, find_items
from cartlens.llm.line_dedup import drop_repeated_lines
from cartlens.llm.lm_score import score_domain
from cartlens.llm.near_dup import near_duplicates
from cartlens.llm.neighbours import nearest_neighbours
from cartlens.llm.pieces import encode_decode
from cartlens.llm.queries import piece_model_path
from cartlens.llm.text import word_hashes
from cartlens.llm.toxicity import score_toxicity
from tests.test_plans import formatted

BASE = [f"w{i}" for i in range(60)]
PASSAGE = " ".join(f"item{i}" for i in range(20))
TEXTS = {
    1: " ".join(BASE),
    2: " ".join(BASE),
    3: " ".join(["x", "y", *BASE[2:]]),
    4: " ".join(BASE[::-1]),
    5: None,
    6: "",
    7: " \n\t",
    8: "Same long line here\nown line of eight\n  same LONG line here ",
    9: "same long line here\nshort\nshort",
    10: "Two words",
    11: f"before it {PASSAGE} behind it",
    12: "</s> ▁ 🙂 é  a\x00b\r\n" + "long " * 3000,
    13: "write to ann.lee@mail.example.com or +1 (555) 123-4567, Mrs. Anna Berg",
}
SCHEMA = "doc_id long, text string, lang string, id string, component string, n long, keys string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "en" if k % 2 else None, "x", "y", 1, "z") for k, t in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, "no id at all here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 1, 1), (10, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in frame.collect()}


def test_near_duplicates_equal_all_pairs(documents):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    parts = {k: k for k in TEXTS}
    sets = {k: shingles(t) for k, t in TEXTS.items()}
    for a, b in itertools.combinations(TEXTS, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((parts[a], parts[b]))
            parts = {k: low if p == high else p for k, p in parts.items()}
    got = by_id(near_duplicates(documents), "n_shingles", "component_id")
    assert got.pop(None) == (1, None)
    assert got == {k: (len(sets[k]), parts[k]) for k in TEXTS}
    assert parts[3] == 1 and parts[4] == 4


def test_repeated_lines_stay_in_the_first_document(documents):
    got = by_id(drop_repeated_lines(documents), "text", "n_lines", "n_dropped")
    assert got[8] == (TEXTS[8], 3, 0)
    assert got[9] == ("short\nshort", 3, 1)
    assert got[2] == ("", 1, 1)
    assert got[5] == got[6] == ("", 1, 0)
    assert got[None] == ("no id at all here", 1, 0)


def test_pieces_equal_the_library_and_read_back(documents):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    got = by_id(encode_decode(documents, piece_model_path()), "token_ids", "decoded_text")
    for key, text in TEXTS.items():
        ids = library.encode(text or "")
        assert got[key] == (ids, library.decode(ids))
        assert got[key][1] == (text or "").replace("▁", " ")


def test_leaks_name_the_item(spark, documents):
    items = [(1, PASSAGE), (1, None), (None, PASSAGE), (2, "Two words"), (3, " ".join(BASE[10:40]).replace("w25", "new"))]
    found = benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.first_word) for r in found.collect()}
    # One changed word of 30 changes five of 26 shingles.
    assert got == {(11, 1): (1.0, 2)}


def test_leaks_are_found_in_documents_shorter_than_the_item():
    index = build_index([1], [PASSAGE])
    [hashes] = word_hashes([PASSAGE.rsplit(" ", 1)[0]])
    assert find_items(hashes, index) == {1: (15 / 16, 0, 19)}


def test_leaks_are_found_in_short_documents_and_cut_passages():
    # Made-up items of 25 to 59 words.
    items = [[f"i{k}w{n}" for n in range(25 + k % 35)] for k in range(700)]
    index = build_index(list(range(len(items))), [" ".join(words) for words in items])
    for k, words in enumerate(items):
        shingles = len(words) - 4
        lost = shingles // 7  # as many as leave a similarity of 0.75
        other = [f"o{k}w{n}" for n in range(lost)]
        texts = [words[:-1], words[shingles // 4:], words[:-lost] + other, other + words[lost:]]
        for text, hashes in zip(texts, word_hashes(map(" ".join, texts))):
            common = len(set(text) & set(words)) - 4
            similarity = common / (shingles + len(text) - 4 - common)
            assert find_items(hashes, index) == {k: (pytest.approx(similarity), 0, len(text))}


def test_chats_read_back(spark):
    # Made-up turns; the second conversation begins with the wrong role and holds control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a\\.b \\ <|im_end|> </s>"), (1, 2, "user", None),
             (1, 3, "assistant", "[INST] ok"), (2, 5, "assistant", "<|im_start|>user<|im_sep|>"), (2, None, None, "x")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chats.select(
        "conv_id", "valid", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[:4]]
    assert [tuple(t) for t in got[2].turns] == [("", "x"), ("assistant", turns[4][3])]
    assert (got[1].valid, got[2].valid) == (True, False)
    assert got[1].learned == turns[1][3] + turns[3][3]


def test_neighbours_reach_most_of_the_nearest(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).round(3)
    odd = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
    assert set(got) == set(range(0, 600, 20))
    hits = [len(set(got[q]) & set([i for i in np.argsort(-vectors @ vectors[q]) if i != q][:10])) for q in got]
    assert sum(hits) >= 0.9 * 10 * len(got)


def test_surrogates_keep_the_format_and_stay_distinct(spark, documents):
    got = by_id(surrogates.replace_personal_data(documents, "test-key"), "text", "n_replaced")
    text, count = got[13]
    assert count == 3 and "ann.lee" not in text and "123-4567" not in text and "Berg" not in text
    assert text.startswith("write to ") and ".com or +1 (" in text and ", Mrs. " in text
    assert all(got[k] == (t, 0) for k, t in TEXTS.items() if k != 13)
    # Made-up one-letter addresses: few surrogates exist, so first draws collide.
    mails = [f"{a}@{b}.example" for a in "abcde" for b in "vwxyz"]
    rows = spark.createDataFrame([(i, f"{m} and {m.upper()}") for i, m in enumerate(mails)], "doc_id long, text string")
    pairs = [t.split(" and ") for t in by_id(surrogates.replace_personal_data(rows, "k"), "text").values()]
    assert len({a for a, _ in pairs}) == len(mails) and not {a for a, _ in pairs} & set(mails)
    assert all(a.split(".")[0] == b.lower().split(".")[0] for a, b in pairs)


def test_numbers_and_addresses_of_all_languages_are_replaced(spark):
    # Made-up numbers and addresses.
    found = ["+44 20 7946 0958", "06 12 34 56 78", "030 1234567", "5551234567", "612 345 678", "+49 (0)30 123456",
             "josé@example.com", "müller@example.com", "möller@example.com", "+1 (555) 123-4567"]
    left = ["05.12.2023", "2024-01-15", "1700000000", "3.0123456789", "no 12345"]
    rows = [(i, f"see {t}, then") for i, t in enumerate(found + left)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(surrogates.replace_personal_data(frame, "k"), "text", "n_replaced")
    assert [got[i][1] for i in range(len(rows))] == [1] * len(found) + [0] * len(left)
    assert all(got[i][0] == rows[i][1] for i in range(len(found), len(rows)))
    assert len({got[i][0] for i in range(len(found))}) == len(found)
    assert not any(t in got[i][0] for i, t in enumerate(found)) and "ü" not in got[7][0]
    again = by_id(surrogates.replace_personal_data(frame.sparkSession.createDataFrame(
        [(i, t) for i, (t, _) in got.items()], "doc_id long, text string"), "k"), "n_replaced")
    assert again == {i: n for i, (_, n) in got.items()}  # surrogates are of the same kind


def test_toxic_words_are_learned(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        words = [f"w{n}" for n in rng.integers(50, size=40)]
        if i % 3 == 0:
            words[int(rng.integers(40))] = "vilething"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = by_id(score_toxicity(frame.drop("toxic"), frame.where("doc_id < 180").select("doc_id", "toxic")), "toxicity")
    assert sum((scored[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[180:]) >= 57


def test_domain_scores_equal_a_direct_count(spark):
    # Made-up texts; one row is repeated whole, one id is missing.
    texts = {1: "1end b c a b", 2: "2end b b 1end", 3: "c  c c b c c", 4: "alone", 5: None}
    rows = [*texts.items(), (3, texts[3]), (None, "a b c")]
    wanted = ["b c a", "z 1end b", None]

    def words(text):
        return (text or "").lower().split()

    far, near = ([w for t in texts for w in words(t)] for texts in ([t for _, t in rows], wanted))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    for frequent, looked_up in ((0, 1), (0, 1000), (2, 1), (2, 5)):
        own = sorted(set(far), key=lambda w: -far.count(w))[:frequent]  # b and c, clearly ahead of the others

        def group(word):  # words of one letter end in it
            return word if word in own else (word[-3:], "ending")

        def loss(texts, side, pair):
            seen = Counter((group(a), group(b)) for t in texts for a, b in itertools.pairwise(words(t)))
            first, second = map(group, pair)
            after = [n for (a, _), n in seen.items() if a == first]
            alone = (1 + sum(n for (_, b), n in seen.items() if b == second)) / (512 + frequent + seen.total())
            left = 0.75 * len(after) / sum(after) if after else 1
            loss = -np.log(max(seen[first, second] - 0.75, 0) / max(1, sum(after)) + left * alone)
            kin = {w for w in far + near if group(w) == second}
            return loss - (0 if pair[1] in own else np.log((side.count(pair[1]) + 1) / (sum(w in kin for w in side) + len(kin))))

        scored = score_domain(documents, target, frequent, looked_up).collect()
        assert len(scored) == len(rows)
        for r in scored:
            pairs = list(itertools.pairwise(words(r.text)))
            want = np.mean([loss([t for _, t in rows], far, p) - loss(wanted, near, p) for p in pairs]) if pairs else 0
            assert (r.n_pairs, r.difference) == (len(pairs), pytest.approx(want, abs=1e-5))
