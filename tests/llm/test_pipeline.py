"""Every stage of the corpus pipeline on the smallest documents, with odd rows added: some have no id."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from cadenza.llm.batches import stored

EXTRA = 10**9


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    """Rows made up for the test: ids from ``EXTRA`` on, and rows without an id whose source says what they are."""
    table = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy(F.desc(F.length("text")), "item_id").first().text
    words = " ".join(f"river{i} stone{i * 7 % 50}" for i in range(60))
    rows = [(None, f"An opening of its own. {item} And an ending.", "leak"), (EXTRA, words, "first"), (None, words, "copy"),
            (None, f"{' '.join(f'other{i}' for i in range(60))} {words[:400]}", "quote"), (None, None, "null"), (EXTRA + 1, "", "empty")]
    extra = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return stored(table.unionByName(extra.select(*[
        F.col(c) if c in extra.columns else F.lit(None).cast(table.schema[c].dataType).alias(c) for c in table.columns])))


def sources(df):
    return {r.source for r in df.where(f"doc_id is null or doc_id >= {EXTRA}").collect()}


def test_benchmark_text_without_an_id_goes(spark, docs, folder):
    left = pipeline.without_benchmarks(spark, docs, folder)
    assert left.columns == docs.columns and sources(left) == {"first", "copy", "quote", "null", "empty"}


def test_one_copy_stays_and_has_the_id(spark, docs, folder):
    left = stored(pipeline.one_of_each_group(spark, docs, folder))
    assert left.columns == docs.columns and sources(left) == {"leak", "first", "quote", "null", "empty"}
    assert left.count() < docs.count()


def test_repeats_are_cut_from_rows_without_an_id(spark, docs, folder):
    left = stored(pipeline.without_repeats(spark, docs, folder))
    found = {r.source: r for r in left.where(f"doc_id is null or doc_id >= {EXTRA}").collect()}
    assert left.columns == docs.columns and "copy" not in found and found["quote"].doc_id is None
    assert "other59" in found["quote"].text and "river3 " not in found["quote"].text and found["quote"].n_chars == len(found["quote"].text)


def test_languages_and_tokens(spark, docs, folder):
    known = pipeline.known_language(spark, docs, folder)
    assert known.columns == docs.columns and 0.8 * docs.count() < known.count() <= docs.count()
    encoded = pipeline.tokens(spark, docs, folder)
    plain = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("d"))
    assert encoded.count() == docs.count() and encoded.select("decoded_sha256").exceptAll(plain).isEmpty()
