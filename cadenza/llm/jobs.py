"""Entry points ``(spark, base_dir)``: each applies one text operator to the tables of a folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    alignment,
    archives,
    byte_pairs,
    decontaminate,
    language,
    licenses,
    near_duplicates,
    page_text,
    quality,
    substring_dedup,
    token_counts,
    vector_codes,
    vector_search,
)
from cadenza.llm.batches import stored, with_small
from cadenza.session import checkpoint_root


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, marking those over 1024 tokens."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs learned from the labels."""
    return quality.judge(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; one document in five is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    documents = _table(spark, base_dir, "documents")
    found = language.identify(documents, F.coalesce(~held_out, F.lit(False)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that repeat a 20-word sequence from earlier in the corpus, removed from every document."""
    cleaned = substring_dedup.remove_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases, notices and labels of every document."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return decontaminate.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = byte_pairs.decode(byte_pairs.encode(_table(spark, base_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives, read back, and found again through the index of captures."""
    pages = _table(spark, base_dir, "pages")
    path = f"{checkpoint_root(spark)}/cadenza-archives/{uuid.uuid4().hex}"
    archives.write_archives(pages, path)
    index = archives.build_index(archives.read_captures(spark, path))
    return archives.look_up(index, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, base_dir, "pages"))


def vector_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    rows, books = vector_codes.compress(_table(spark, base_dir, "embeddings"))
    label = [F.col("label").isNull().alias("no_label"), F.coalesce("label", F.lit(0)).alias("of_label")]
    rows = rows.select("*", *label)
    errors = stored(rows.groupBy("no_label", "of_label").agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_small(rows, errors, ["no_label", "of_label"]).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary divide every document."""
    rows = alignment.align(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    rows = rows.withColumns({"n_groups": F.size("links").cast("long"), "groups_sha256": digest}).drop("groups")
    return alignment.weigh_links(rows).select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                              "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _table(spark, base_dir, "embeddings")
    return vector_search.search(vectors.where("vec_id % 100 = 0"), vectors)
