"""Rows that look harmless and once broke an operator. All texts and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from cartlens.llm.neighbours import nearest_neighbours, search_shard
from cartlens.llm.pieces import load_pieces
from cartlens.llm.queries import piece_model_path
from cartlens.llm.surrogates import replace_personal_data


def test_pieces_equal_the_library_on_signs_and_numerals():
    import sentencepiece

    rng = random.Random(1)
    letters = "ab12 .,²³½ªºé°·'’\"()-–_▁ \n\tкм日IVⅣ٣x;:!?/&"
    texts = ["12 km².", "x²,y³.", *("".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(5000))]
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_path())
    for text, ids in zip(texts, load_pieces(piece_model_path()).coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)


def test_a_huge_vector_changes_nothing_else(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(200)]
    schema = "vec_id long, embedding array<double>"
    alone = nearest_neighbours(spark.createDataFrame(rows, schema), "vec_id % 20 = 0", 5)
    with_huge = nearest_neighbours(spark.createDataFrame([*rows, (999, [-1e200] + [0.0] * 7)], schema), "vec_id % 20 = 0", 205)
    best = lambda frame: {(r.query_id, r.vec_id): r.score for r in frame.where("vec_id <> 999").collect()}
    found, every = best(alone), best(with_huge)
    assert len(found) == 50 and len(every) == 10 * 199 and found.items() <= every.items()


def test_few_products_are_computed_where_vectors_lie_in_groups():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 32))
    vectors = np.repeat(centres, 100, axis=0) + 0.1 * rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, asked = np.arange(4000), np.arange(0, 4000, 40)
    query, found, _, products = search_shard(ids[asked], vectors[asked], ids, vectors, 20)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -2
    true = {(i, j) for i, row in zip(asked.tolist(), np.argsort(-scores, axis=1)[:, :20].tolist()) for j in row}
    assert len(true & set(zip(query.tolist(), found.tolist()))) >= 0.9 * len(true)
    assert products < 0.2 * len(asked) * len(ids)


def replaced(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.text, r.n_replaced) for r in replace_personal_data(frame, "k").orderBy("doc_id").collect()]


def test_long_words_and_addresses_are_read_once(spark):
    texts = ["x@" + "a." * 5000 + "com", "x" * 200_000 + " ann@b.example", "1 " * 50_000, "a1" * 50_000]
    got = replaced(spark, texts)
    assert [n for _, n in got] == [1, 1, 0, 1]
    assert got[1][0].startswith(texts[1][:200_001]) and "ann@" not in got[1][0] and len(got[3][0]) == 100_000


def test_surrogates_grow_when_all_short_ones_are_taken(spark):
    taken = [f"{a}@{b}.example" for a in string.ascii_lowercase for b in string.ascii_lowercase]
    new = {text for text, _ in replaced(spark, taken)}
    assert len(new) == len(taken) and not new & set(taken)


def test_names_keep_one_surrogate_throughout(spark):
    # Made-up people.
    texts = ["Mr. John Smith met Mr John Smith. Mr. Smith left, and Smith's John slept.", "Ask Ms. Smith or SMITHSON.",
             "Frau Berg-Stein, later Stein", "Anna McDonald and Mr. J. O'Brien; O'Brien wrote to Smith@b.example",
             "г-н Иван Петров, Петров", "Smith and Anna are unknown here", "Mr. and Mrs. are titles", "Mr. " + "X" * 100_000]
    got = replaced(spark, texts)
    assert [n for _, n in got] == [5, 1, 2, 4, 2, 0, 0, 1]
    given, family = re.match(r"Mr\. (\w+) (\w+) met", got[0][0]).groups()
    assert got[0][0] == texts[0].replace("John", given).replace("Smith", family)
    assert got[1][0] == f"Ask Ms. {family} or SMITHSON."
    assert re.fullmatch(r"Frau (\w+)-(?!\1)(\w+), later \2", got[2][0])
    assert re.fullmatch(r"(?!Anna)\w+ (?!Mc)\w+ and Mr\. J\. (\w+); \1 wrote to (?!Smith)\w+@\w\.example", got[3][0])
    assert re.fullmatch(r"г-н (?!Иван)[а-яА-Я]+ ([а-яА-Я]+), \1", got[4][0]) and "Петров" not in got[4][0]
    assert [text for text, _ in got[5:7]] == texts[5:7]


def test_more_given_names_than_the_list_holds_stay_distinct(spark):
    # Made-up people with forty different given names.
    names = [f"{a}{b}ro" for a in "BCDFGHKL" for b in "aeiou"]
    new = [text.split()[1] for text, _ in replaced(spark, [f"Mr. {n} Berg" for n in names])]
    assert len(set(new)) == len(names) and not set(new) & set(names)
