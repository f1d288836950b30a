"""Licence notices found by their rarest words and the places where these stand.

A notice counts only where its key phrase stands. Of each key phrase, the word
that is rarest in the corpus is looked up in every text, and each of its places
gives the one place where the notice would begin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Phrases that label a text wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, key phrase and wording of common licence notices.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "cc by 4", "licensed under cc by 4 0"),
]


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), lambda w: w != "")


def _stands(words: Column, at: Column, phrase: str) -> Column:
    """Whether a phrase begins at a word number."""
    return reduce(lambda a, b: a & b, (F.coalesce(F.get(words, at + i) == w, F.lit(False)) for i, w in enumerate(phrase.split())))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every whole text.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are the first and last of them, ``base_labels`` and
    ``labels`` list the labels without and with those of notices, and
    ``score`` is the largest share of a notice's words that stand in place (1
    for a base phrase). NULL and empty texts have no word and no label. One row
    per input row.
    """
    vocabulary = sorted({w for _, phrase, _ in NOTICES for w in phrase.split()})
    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    seen = dict(texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("w"))
                .groupBy("w").count().collect())  # at most one row for each licence word
    rarest = {phrase: min(phrase.split(), key=lambda w: (seen.get(w, 0), w)) for _, phrase, _ in NOTICES}
    keys = sorted({*rarest.values(), *(p.split()[0] for p in PHRASES)})
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(keys), F.struct(w.alias("w"), i.alias("i")))), lambda x: x.isNotNull())
    none = F.array().cast("array<struct<w:string,i:int>>")
    found = texts.withColumn("hits", F.when(F.arrays_overlap("words", F.array(*map(F.lit, keys))), places).otherwise(none))
    starts = {p: F.transform(F.filter("hits", lambda h: (h["w"] == p.split()[0]) & _stands(F.col("words"), h["i"], p)), lambda h: h["i"])
              for p in PHRASES}
    found = found.withColumn("base", F.array_sort(F.concat(*starts.values())))
    for n, (_, phrase, notice) in enumerate(NOTICES):
        spelled, named = notice.split(), phrase.split()
        offset = next(i for i in range(len(spelled)) if spelled[i:i + len(named)] == named)
        word, inside = rarest[phrase], named.index(rarest[phrase])
        begins = F.transform(F.filter("hits", lambda h: (h["w"] == word) & _stands(F.col("words"), h["i"] - inside, phrase)),
                             lambda h: h["i"] - inside - offset)
        share = lambda b: sum(
            F.coalesce((F.when(b + i >= 0, F.get(F.col("words"), b + i)) == w).cast("int"), F.lit(0)) for i, w in enumerate(spelled)) / len(spelled)
        found = found.withColumn(f"score_{n}", F.array_max(F.transform(begins, share)))
    base = F.array(*(F.when(F.exists("hits", lambda h: (h["w"] == p.split()[0]) & _stands(F.col("words"), h["i"], p)), F.lit(label))
                     for p, label in PHRASES.items()))
    more = F.array(*(F.when(F.col(f"score_{n}") >= 0.5, F.lit(label)) for n, (label, _, _) in enumerate(NOTICES)))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"), F.array_max("base").cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.greatest(*(F.col(f"score_{n}") for n in range(len(NOTICES)))), F.lit(0.0))).alias("score"))
