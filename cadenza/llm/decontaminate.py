"""Documents that contain items of a benchmark, found by the word runs they share.

Each run of five words that a document shares with an item says where the item
would stand. A window of the item's length is taken there, and the weighted
similarity of the word runs of both decides. Texts without a common run have
similarity 0, so no window that is similar enough is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import let, stored, with_small

SIZE = 5
SIMILAR = 0.75


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """All runs of five words; empty if there are fewer."""
    return let(words, lambda w: F.when(F.size(w) >= SIZE, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - SIZE + 1, F.lit(1))), lambda i: F.slice(w, i, SIZE))
    ).otherwise(F.array().cast("array<array<string>>")))


def _grams(words: Column) -> Column:
    """Hashes of all runs of five words, taken from the hashes of the words."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) >= SIZE, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - SIZE + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, SIZE)))
    ).otherwise(F.array().cast("array<long>")))


def _weight(shingles: Column) -> Column:
    """Letters in the shingles: longer words say more than short common ones."""
    return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.length(F.array_join(s, "")))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``(doc_id, item_id, start, similarity)`` for each document and benchmark item it contains.

    ``start`` is the word where the best window begins, the first of equally good ones. Texts are compared in
    lower case. NULL texts, and texts and items of fewer than five words, give
    no row; equal documents and equal items each give their own rows.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("wording")).where(F.size("wording") >= SIZE)
    items = stored(items.withColumn("item", F.md5(F.array_join("wording", " ").cast("binary"))))
    wordings = stored(items.select("item", "wording").dropDuplicates(["item"]))
    index = stored(wordings.select("item", F.size("wording").alias("length"), F.posexplode(_grams(F.col("wording"))).alias("place", "gram")))
    texts = documents.where("text is not null").select(F.md5(F.col("text").cast("binary")).alias("key"), "text")
    grams = texts.select("key", F.posexplode(_grams(_words(F.col("text")))).alias("at", "gram"))
    windows = stored(grams.join(index, "gram").select(
        "key", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "length", "item").distinct()
        .groupBy("key").agg(F.collect_list(F.struct("start", "length", "item")).alias("windows")))
    found = (with_small(texts, windows, ["key"]).where("windows is not null").dropDuplicates(["key"])
             .select("key", _words(F.col("text")).alias("words"), "windows")
             .select("key", F.explode(let(F.col("words"), lambda words: F.transform("windows", lambda w: F.struct(
                 w["start"].alias("start"), w["item"].alias("item"),
                 F.slice(words, w["start"] + 1, w["length"]).alias("words"))))).alias("w"))
             .select("key", "w.*"))
    mine, theirs = _shingles(F.col("words")), _shingles(F.col("wording"))
    similar = (with_small(found, wordings, ["item"])
               .select("key", "item", "start", F.array_distinct(mine).alias("x"), F.array_distinct(theirs).alias("y"))
               .withColumn("similarity", _weight(F.array_intersect("x", "y")) / _weight(F.array_union("x", "y")))
               .where(F.col("similarity") >= SIMILAR))
    scored = (similar.join(items.select("item", "item_id"), "item")
              .groupBy("key", "item_id").agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"), F.max("similarity").alias("similarity")))
    leaks = stored(scored.groupBy("key").agg(F.collect_list(F.struct("item_id", "start", "similarity")).alias("leaks")))
    keyed = documents.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"))
    return with_small(keyed, leaks, ["key"]).select("doc_id", F.explode("leaks").alias("l")).select("doc_id", "l.*")
