"""Fuzzy matching against a brute-force check; ranking properties."""

import math
import os
import re

from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def _toks(text):
    return TOKEN.findall((text or "").lower())


def _k(term):
    return 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2


def small_documents(spark):
    """Three tracks made up for the test; ``blue`` stands once in two of their titles."""
    rows = [(1, "Blue Moon", "Ella Red", "Night", "Jazz", 50, 1000), (2, "Blue", "Miles", "Night Songs", "Jazz", 40, 3000),
            (3, "Green Sky", "Ella", "Day", "Pop", 60, 2000)]
    return spark.createDataFrame([("track", *r[:5], "", *r[5:]) for r in rows], "entity string, entity_id long, name string, artist_name string, "
                                 "album_title string, genre_name string, bio string, popularity int, duration_ms int")


def test_items_found_twice_take_one_place(spark):
    from cadenza.functions.ranking import first_per_group
    rows = spark.createDataFrame([("q", "title", 1), ("q", "artist", 1), ("q", "title", 2), ("q", "title", 3), ("r", "title", 9)],
                                 "query string, field string, id long")
    kept = first_per_group(rows, ["query"], [F.asc("id")], 2).collect()
    assert sorted((r["query"], r["id"]) for r in kept) == [("q", 1), ("q", 1), ("q", 2), ("r", 9)]


def plan_rows(found):
    """The largest number of rows that a step of the plan made."""
    found.collect()

    def most(node):
        metrics, children = node.metrics(), node.children()
        rows = metrics.get("numOutputRows").get().value() if metrics.contains("numOutputRows") else 0
        inner = [node.executedPlan()] if "AdaptiveSparkPlan" in node.nodeName() else [node.plan()] if "QueryStage" in node.nodeName() else []
        return max([rows, *(most(c) for c in inner), *(most(children.apply(i)) for i in range(children.size()))])
    return most(found._jdf.queryExecution().executedPlan())


def tracks_of_one_artist(spark, name, tracks=2000):
    """Documents made up for the test: tracks that share the artist's name."""
    return spark.range(tracks).selectExpr(
        "'track' entity", "id entity_id", "'song' name", f"'{name}' artist_name", "'album' album_title", "'pop' genre_name", "'' bio",
        "int(id % 100) popularity", "1000 duration_ms")
