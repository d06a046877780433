"""The operators applied to whole tables of a folder: ``query(spark, tables_dir)``.

Where a result would repeat whole texts, the query returns digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.decontaminate import benchmark_leaks
from cartlens.llm.line_dedup import drop_repeated_lines
from cartlens.llm.lm_score import score_domain
from cartlens.llm.near_dup import near_duplicates
from cartlens.llm.neighbours import nearest_neighbours
from cartlens.llm.packing import pack_documents
from cartlens.llm.pieces import encode_decode
from cartlens.llm.surrogates import replace_personal_data
from cartlens.llm.toxicity import score_toxicity
from cartlens.sources.tables import read_table


TOXIC_SCORE = 0.3


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with the place of the best match."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_decode(documents, piece_model_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded_text")).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before dropping, lines dropped, and the digest of what stays of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = score_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def chat_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to the assistant's turns of chats than to the corpus."""
    target = read_table(spark, tables_dir, "conversations").where("role = 'assistant'")
    return score_domain(read_table(spark, tables_dir, "documents").select("doc_id", "text"), target).drop("text")


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "local-key") -> DataFrame:
    """Every document with personal data and secrets replaced; production runs pass their own ``key``."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, key)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def run_digests(found: DataFrame) -> DataFrame:
    """What ``find_runs`` found: number of runs, the one with most periods, digests of all and of the collapsed text."""
    # Ties go to the first run, then to the shorter period.
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"),
                                                    (-r["start"]).alias("back"), (-r["period"]).alias("shortness"), r.alias("run")))
    most = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"),
        most["length"].alias("length"), most["period"].alias("period"),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed_text")).alias("collapsed_sha256"))
