"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length decides how to pack, so the plan is
made from that histogram, which is as long as a sequence, however many
documents there are:

1. Patterns of few documents that fill a sequence are enumerated over classes
   of similar length.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram.
3. The counts are rounded and each pattern is filled with the longest pieces
   of its classes, the last one chosen to fit the rest of the sequence. All that
   is left over goes, longest first, where it fits best.

Spark then numbers the pieces by length, and each looks up its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.word_tokens import WordTokenizer
from cartlens.operators.ranking import global_rank
from cartlens.session import run_dir

SEQUENCE_TOKENS = 4096
PATTERN_DOCUMENTS = 3

_CLASSES = 256


def length_patterns(classes: int, documents: int = PATTERN_DOCUMENTS) -> np.ndarray:
    """All ways to add up to ``classes`` with at most ``documents`` numbers, falling; 0 stands for none."""
    rows = np.arange(classes, 0, -1)[:, None]
    for _ in range(documents - 1):
        left = np.minimum(classes - rows.sum(axis=1), rows[:, -1])
        repeats = left + 1
        smaller = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        rows = np.column_stack([np.repeat(rows, repeats, axis=0), smaller])
    return rows[rows.sum(axis=1) == classes]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern so that they come closest to ``counts``; never below zero.

    Active-set least squares. Errors weigh as much as the documents are long:
    short ones left over find a place more easily.
    """
    weights = np.arange(len(counts)) / len(counts)
    target, repeats = counts * weights, np.zeros(len(patterns))
    column = lambda rows: np.stack([np.bincount(p, minlength=len(counts)) * weights for p in patterns[rows]], axis=1)
    used: list[int] = []
    matrix = np.zeros((len(counts), 0))
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * len(counts)):
        error = (target - matrix @ repeats[used]) * weights
        gain = error[patterns].sum(axis=1)
        gain[used] = 0
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used.append(best)
        matrix = np.column_stack([matrix, column([best])])
        while True:
            wanted = np.linalg.lstsq(matrix, target, rcond=None)[0]
            low = wanted <= 0
            if not low.any():
                break
            now = repeats[used]
            share = np.min(now[low] / np.maximum(now[low] - wanted[low], 1e-300))
            moved = now + share * (wanted - now)
            stay = ~(low & (moved <= 1e-12 * max(1.0, moved.max(initial=0))))
            repeats[used] = np.where(stay, moved, 0)
            used, matrix = [u for u, s in zip(used, stay) if s], matrix[:, stay]
            if not used:
                break
        repeats[used] = wanted if used else 0
    return repeats


@dataclass(frozen=True)
class PackingPlan:
    """Where pieces go, once they are numbered from 1 by length.

    From number ``first[i]`` on, pieces go one each to the sequences from
    ``sequence[i]`` on, at ``offset[i]``.
    """

    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.first, numbers, side="right") - 1
        return self.sequence[row] + numbers - self.first[row], self.offset[row]


def plan_sequences(counts: np.ndarray) -> PackingPlan:
    """A plan for ``counts[n]`` pieces of each length ``n``; the last length is that of a sequence."""
    capacity = len(counts) - 1
    left = counts.astype(np.int64).tolist()
    width = -(-capacity // _CLASSES)
    classes = capacity // width  # what does not fill a class stays free for short pieces
    class_of = np.minimum(-(-np.arange(capacity + 1) // width), classes)
    patterns = length_patterns(classes)
    in_class = np.bincount(class_of, weights=counts, minlength=classes + 1)
    in_class[0] = 0
    repeats = np.rint(fit_repeats(patterns, in_class)).astype(np.int64)
    members = [np.flatnonzero(class_of == c)[::-1].tolist() for c in range(classes + 1)]

    #: Sequences alike: how many, and the lengths of their pieces; listed by the room they have left.
    rooms: defaultdict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for pattern in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        parts, wanted = [p for p in patterns[pattern].tolist() if p], int(repeats[pattern])
        while wanted:
            taken: list[int] = []
            for part in parts:
                # The last piece may be longer than its class, to fill the sequence.
                fitting = members[part] if len(taken) < len(parts) - 1 else range(capacity - sum(taken), 0, -1)
                taken += [n for n in islice(fitting, 2 * width) if left[n] > taken.count(n)][:1]
            if len(taken) < len(parts):
                break
            alike = min(wanted, *(left[n] // taken.count(n) for n in taken))
            for n in taken:
                left[n] -= alike
            wanted -= alike
            rooms[capacity - sum(taken)].append((alike, tuple(taken)))

    open_rooms = sorted(rooms)
    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect_left(open_rooms, length)
            room = open_rooms[at] if at < len(open_rooms) else capacity
            alike, held = rooms[room].pop() if at < len(open_rooms) else (left[length], ())
            each = min(room // length, left[length])
            filled = min(alike, left[length] // each)
            if alike > filled and held:
                rooms[room].append((alike - filled, held))
            if at < len(open_rooms) and not rooms[room]:
                del open_rooms[at]
            left[length] -= filled * each
            room -= each * length
            if not rooms[room]:
                insort(open_rooms, room)
            rooms[room].append((filled, held + (length,) * each))

    start = np.cumsum(np.append(1, counts[:-1])).astype(np.int64).tolist()
    rows, sequences = [], 0
    for alike, held in (x for room in sorted(rooms) for x in rooms[room]):
        offset = 0
        for length in held:
            rows.append((start[length], sequences, offset))
            start[length] += alike
            offset += length
        sequences += alike
    first, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    return PackingPlan(first, sequence, offset, sequences)


def cut_documents(documents: DataFrame, tokenizer_path: str, end_token: int, sequence_tokens: int = SEQUENCE_TOKENS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, piece, start, length, ids_crc32``: the tokens of each document with ``end_token`` behind them.

    Only documents longer than a sequence are cut, into pieces as long as one
    and a last one. ``start`` counts the document's tokens before the piece;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(WordTokenizer.read(tokenizer_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokenizer.value.encoder
        for batch in batches:
            rows = []
            for place, ids in enumerate(encoder.encode(batch["text"])):
                ids = np.append(ids, end_token).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start:start + sequence_tokens]
                    rows.append((place, piece, start, len(part), zlib.crc32(part.tobytes())))
            found = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
            yield found.assign(id=batch["id"].take(found["id"]).array)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_path: str, end_token: int = 1,
                   sequence_tokens: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The pieces of ``cut_documents``, each with its ``sequence_id`` and ``offset`` there.

    The pieces of a sequence follow each other without gaps from offset 0.
    Null and empty texts are packed as a lone ``end_token``; repeated rows and
    rows without an id are packed like others. The id keeps its name and type;
    further columns are left out.

    Texts are read and tokenized once. What is shuffled is one short row for
    each piece, dealt by length and id, so a length that most pieces share
    spreads over many tasks.
    """
    spark = documents.sparkSession
    path = run_dir(spark, "packing")
    cut_documents(documents, tokenizer_path, end_token, sequence_tokens, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = np.zeros(sequence_tokens + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # as many rows as a sequence has tokens, at most
        counts[length] = count
    plan = spark.sparkContext.broadcast(plan_sequences(counts))

    @F.pandas_udf("sequence_id long, offset long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.places(numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    numbered = global_rank(pieces, [F.col(c) for c in ("length", "id", "piece")], "number")
    return numbered.withColumn("place", place("number")).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "place.*")
