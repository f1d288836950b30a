"""Cleaning of a text corpus, stage by stage, up to token ids.

Each stage works on all rows that the stage before it kept, and keeps the
columns of the documents; the last one adds their tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import byte_pairs, decontaminate, language, near_duplicates, substring_dedup
from cadenza.llm.batches import stored
from cadenza.llm.jobs import tokenizer_file


def _key() -> Column:
    """The id of a row; without one, a number made from the text that lies above all ids."""
    return F.coalesce("doc_id", F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62)))


def _of_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], which: str, how: str = "left_semi") -> DataFrame:
    """The documents that ``judge`` returns with ``which`` true, or with ``left_anti`` all others.

    Rows without an id are judged like all others.
    """
    found = judge(docs.withColumn("doc_id", _key())).where(which).select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", _key()).join(found, "_key", how).select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language is not recognized."""
    return _of_rows(docs, language.identify, "not rejected")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, with an id if one has it."""
    return _of_rows(docs, near_duplicates.near_duplicate_groups, "component_id = doc_id").dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut word sequences that stand earlier in the corpus; texts with nothing left go."""
    cleaned = substring_dedup.remove_repeats(docs.withColumns({"doc_id": _key(), "_id": F.col("doc_id")}))
    return (cleaned.where("n_removed = 0 or n_removed < n_words")
            .withColumns({"doc_id": F.col("_id"), "n_chars": F.length("text").cast("long")}).select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _of_rows(docs, lambda rows: decontaminate.find_leaks(rows, items), "true", "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known language", known_language),
    ("one of each group", one_of_each_group),
    ("without repeats", without_repeats),
    ("without benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
