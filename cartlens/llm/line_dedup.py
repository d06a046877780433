"""Removal of lines that several documents share.

Line hashes are range-partitioned and sorted by document and position, so one
pass over each partition sees the first holder of a line before all others.
Ranges may cut through a line that very many documents hold; what a partition
needs to know about its predecessor is one row. The result is a compressed
bitmap of kept lines for each document, never its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from cartlens.llm.graph import saved

MIN_KEY_CHARS = 10

_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GROUP = ["hash_a", "hash_b"]


def _documents(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id, text and text hash; the hash tells apart rows that share an id."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return documents.select(
        F.col(id_column).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))


def _keyed_lines(texts: DataFrame) -> DataFrame:
    lines = texts.where("id is not null").select(
        "id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    key = F.translate(F.btrim("line", F.lit(_BLANKS)), _UPPER, _UPPER.lower())
    return lines.select("id", "version", "place", key.alias("key")).where(
        F.char_length("key") >= MIN_KEY_CHARS
    ).select(F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(7), "key").alias("hash_b"), "id", "version", "place")


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last line of a partition, and the first holder of the last one."""
    first = last = owner = part = None
    for batch in batches:
        if not len(batch):
            continue
        part = batch["part"].iat[0]
        keys = batch[_GROUP].to_numpy()
        first = tuple(keys[0]) if first is None else first
        end = tuple(keys[-1])
        same = (keys == keys[-1]).all(axis=1)
        if end != last:
            owner = batch["id"].iat[int(same.argmax())]
        last = end
    if part is not None:
        yield pd.DataFrame([(part, *first, *last, owner)],
                           columns=["part", "first_a", "first_b", "last_a", "last_b", "owner"])


def _carried(rows: list) -> dict[int, tuple[int, int, int]]:
    """For each partition that begins inside a line's group: that line and its first holder."""
    found: dict[int, tuple[int, int, int]] = {}
    last = owner = None
    for row in sorted(rows, key=lambda r: r["part"]):
        first = (row["first_a"], row["first_b"])
        end = (row["last_a"], row["last_b"])
        if first == last:
            found[row["part"]] = (*first, owner)
        if not (first == last and end == last):
            owner = row["owner"]
        last = end
    return found


def _repeats(carried: dict[int, tuple[int, int, int]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = None
        for batch in batches:
            if not len(batch):
                continue
            if group is None:
                group = carried.get(int(batch["part"].iat[0]), (None, None, None))
            keys, ids = batch[_GROUP].to_numpy(), batch["id"].to_numpy()
            starts = np.ones(len(keys), bool)
            starts[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            begin = np.flatnonzero(starts)
            owners = ids[begin]
            if (keys[0, 0], keys[0, 1]) == group[:2]:
                owners[0] = group[2]
            holder = owners[np.cumsum(starts) - 1]
            group = (keys[-1, 0], keys[-1, 1], holder[-1])
            yield batch.loc[ids != holder, ["id", "version", "place"]]
    return run


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series, lines: pd.Series) -> pd.Series:
    def pack(places: np.ndarray, count: int) -> bytes:
        keep = np.ones(-(-count // 8) * 8, bool)  # spare bits keep their lines
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return pd.Series([pack(p, n) for p, n in zip(dropped, lines)], dtype=object)


def line_bitmaps(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    r"""``id, version, n_dropped, keep`` for each document that loses lines.

    Texts are split at ``\n``. Lines are compared with ASCII white space
    stripped at both ends and A-Z lower-cased. A line of at least ten
    characters that several documents hold stays only in the one with the
    smallest id, there with all its repetitions.

    ``keep`` is a zlib-compressed bitmap, one bit for each line up to the last
    one dropped; lines behind it stay. ``version``
    is the hash of the text, for rows that share an id. Rows without an id
    neither lose lines nor make others lose them.
    """
    lines = _keyed_lines(_documents(documents, id_column, text_column))
    ordered = saved(
        lines.repartitionByRange(*_GROUP, "id", "version", "place")
        .sortWithinPartitions(*_GROUP, "id", "version", "place")
    ).withColumn("part", F.spark_partition_id())
    edges = ordered.mapInPandas(
        _edges, "part int, first_a long, first_b long, last_a long, last_b long, owner long"
    ).collect()  # one row for each partition
    dropped = ordered.mapInPandas(_repeats(_carried(edges)), "id long, version long, place int")
    places = dropped.distinct().groupBy("id", "version").agg(F.collect_list("place").alias("dropped"))
    return places.select(
        "id", "version", F.size("dropped").alias("n_dropped"),
        _bitmap("dropped", F.array_max("dropped") + 1).alias("keep"))


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(text: str, packed: bytes) -> str:
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:len(lines)]
        return "\n".join([x for x, bit in zip(lines, bits) if bit] + lines[len(bits):])
    return pd.Series([t if k is None else cut(t, k) for t, k in zip(text, keep)], dtype=object)


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with repeated lines cut from the text, plus ``n_lines`` and ``n_dropped``.

    A null text becomes the empty text, which is one empty line. Every row is
    returned; one that loses all its lines has an empty text.
    """
    original = F.col("_line_text")
    found = line_bitmaps(documents, id_column, text_column).toDF(
        "_line_id", "_line_version", "n_dropped", "_line_keep")
    return (
        documents.drop("n_lines", "n_dropped")
        .withColumn("_line_text", F.coalesce(F.col(text_column).cast("string"), F.lit("")))
        .join(found, (F.col(id_column) == F.col("_line_id")) & (F.xxhash64(original) == F.col("_line_version")), "left")
        .withColumn(text_column, _kept_text(original, "_line_keep"))
        .withColumn("n_lines", F.size(F.split(original, "\n", -1)).cast("long"))
        .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0)).cast("long"))
        .drop("_line_text", "_line_id", "_line_version", "_line_keep")
    )
