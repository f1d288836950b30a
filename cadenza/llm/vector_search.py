"""Exact search for the vectors with the highest inner product.

Every component position is a term. Candidates are kept as postings: for each
term, which candidates have it and with what weight. A query goes through its
own terms one at a time and adds the weighted postings to an array with the
score of every candidate. The highest scores of each array are selected, and
merged within a task, then over all tasks. Nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import stored
from cadenza.llm.vectors import matrix, whole

#: Below every score.
NONE = np.iinfo(np.int64).min + 1
#: Queries that go to the tasks together.
QUERIES = 4096
#: Candidates that are scored together, so that their scores stay in the processor's cache.
CANDIDATES = 8192


def postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the places of the candidates that have it, and their weights.

    A term that most candidates have lists them all, which spares the places.
    """
    found = []
    for term in np.ascontiguousarray(weights.T):
        places = np.flatnonzero(term)
        found.append((slice(None), term) if 4 * len(places) > len(term) else (places, term[places]))
    return found


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones the first, in no order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def score_block(queries: list[tuple[int, np.ndarray, np.ndarray]], ids: np.ndarray, weights: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` candidates of each query; free places have the score ``NONE``.

    A query is its id, its terms and their weights; ``ids`` ascend.
    """
    top = max((int(np.abs(w).max(initial=0)) for _, _, w in queries), default=0) * int(np.abs(weights).max(initial=0))
    kind = np.int32 if top * weights.shape[1] < 1 << 31 else np.int64
    lists = postings(weights.astype(kind))
    scores, part = np.empty(len(ids), kind), np.empty(len(ids), kind)
    best, names = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
    for row, (own, terms, values) in enumerate(queries):
        scores[:] = 0
        for term, value in zip(terms.tolist(), values.tolist(), strict=True):
            places, posting = lists[term]
            if isinstance(places, slice):
                scores += np.multiply(posting, value, out=part)
            else:
                scores[places] += posting * kind(value)
        start, end = np.searchsorted(ids, [own, own + 1])
        others = scores if start == end else np.delete(scores, slice(start, end))
        found = highest(others, k)
        best[row, :len(found)] = others[found]
        names[row, :len(found)] = ids[np.where(found < start, found, found + end - start)]
    return best, names


def _search(candidates: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], width: int, k: int) -> DataFrame:
    """The best candidates of one block of queries."""
    shared = candidates.sparkSession.sparkContext.broadcast(queries)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best, names = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES):
                block = batch.slice(start, CANDIDATES)
                ids = block.column("vec_id").to_numpy()
                order = np.argsort(ids, kind="stable")
                scores, found = score_block(queries, ids[order], matrix(block.column("parts"), width)[order], k)
                scores, found = np.hstack([best, scores]), np.hstack([names, found])
                order = np.lexsort((found, -scores))[:, :k]
                best, names = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
        query, place = np.nonzero(best > NONE)
        own = np.array([q[0] for q in queries], np.int64)[query]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(own), pa.array(names[query, place]), pa.array(best[query, place])],
                                         ["query", "query_id", "vec_id", "score"])

    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = candidates.mapInArrow(score, "query long, query_id long, vec_id long, score long")
    return (found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search(queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best candidates.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Components x count as floor(scale * x), see ``vectors.whole``. The score is
    the inner product; equal scores go to the smaller id. Candidates with the
    query's own id are passed over. A query has fewer than ``k`` rows if there
    are fewer candidates. Vectors with a missing component and rows without an id
    take no part, missing places of short vectors count as zero, a repeated
    candidate can be found twice and a repeated query is answered twice.

    Queries are read in blocks of ``QUERIES``, each of which passes over all
    candidates once, so neither the driver nor a task ever holds more of them.
    """
    queries, candidates = (whole(rows.where("vec_id is not null"), scale, "vec_id") for rows in (queries, candidates))
    width = queries.select("parts").unionAll(candidates.select("parts")).agg(F.max(F.size("parts"))).first()[0] or 0
    found = []
    for block in batched(queries.toLocalIterator(), QUERIES):
        rows = [(r.vec_id, np.array(r.parts, np.int64)) for r in block]
        sparse = [(own, np.flatnonzero(values), values[values != 0]) for own, values in rows]
        found.append(stored(_search(candidates, sparse, width, k)))
    if not found:
        return queries.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0L as score")
    return reduce(DataFrame.unionAll, found)
