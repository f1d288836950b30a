"""Compression of vectors to one code a part, with codebooks fitted by k-means on every vector.

A vector is cut into consecutive parts, and each part position has a codebook.
Between rounds each part keeps its entry and one bound: no other entry was
nearer than that in the round that the bound is stamped with. All codebooks are
retained, so a later round lowers the bound by how far an entry has really moved
since then. That is never more than the sum of its steps, which would also count
the way there and back. Only where the bound does not settle the nearest entry
are the distances to all entries worked out again, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import stored
from cadenza.llm.vectors import matrix, whole

STATE = "codes binary, bounds binary, stamps binary, error long"


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """By stamp, part and entry: how far any other entry has moved from the stamped codebook to the last."""
    moved = np.sqrt(((np.stack(history) - history[-1]) ** 2).sum(axis=3).astype(float))
    if moved.shape[2] == 1:
        return np.zeros_like(moved)
    farthest = moved.argmax(axis=2)[..., None]
    second = np.partition(moved, -2, axis=2)[..., -2:-1]
    return np.where(np.arange(moved.shape[2]) == farthest, second, np.take_along_axis(moved, farthest, 2))


def assign(vectors: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray],
           moved: np.ndarray) -> tuple[np.ndarray, int]:
    """Renew the state of ``vectors`` (row, part, place) in place for the last codebook.

    Returns each row's squared distance to its entries, and how many parts were
    compared with every entry.
    """
    now, books = len(history) - 1, history[-1]
    error, compared = np.zeros(len(vectors), np.int64), 0
    for part, book in enumerate(books):
        values, code = vectors[:, part], codes[:, part]
        nearest = ((values - book[code]) ** 2).sum(axis=1)
        stamp = stamps[:, part]
        # The slack outweighs all rounding of the square roots and of the 32-bit bounds.
        sure = np.sqrt(nearest) * (1 + 1e-6) + 1e-3 < bounds[:, part] * (1 - 1e-6) - moved[stamp, part, code]
        rest = np.flatnonzero(~sure)
        compared += len(rest)
        far = np.zeros((len(rest), len(book)), np.int64)
        for place in range(book.shape[1]):
            far += (values[rest, place, None] - book[:, place]) ** 2
        best = far.argmin(axis=1)
        row = np.arange(len(rest))
        nearest[rest] = far[row, best]
        far[row, best] = np.iinfo(np.int64).max
        codes[rest, part] = best
        bounds[rest, part] = np.sqrt(far.min(axis=1)) if len(book) > 1 else np.inf
        stamps[rest, part] = now
        error += nearest
    return error, compared


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    parts, _, places = history[0].shape
    shared = rows.sparkSession.sparkContext.broadcast((history, displacements(history)))
    columns = [c for c in rows.columns if c in ("id", "label", "parts")]

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history, moved = shared.value
        for batch in batches:
            n = batch.num_rows
            vectors = matrix(batch.column("parts"), parts * places).reshape(n, parts, places)
            if len(history) == 1:
                state = [np.zeros((n, parts), kind) for kind in (np.uint8, np.float32, np.uint8)]
            else:
                state = [np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(n, parts).copy()
                         for name, kind in (("codes", np.uint8), ("bounds", np.float32), ("stamps", np.uint8))]
            error, _ = assign(vectors, *state, history, moved)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, columns), *(pa.array([row.tobytes() for row in s], pa.binary()) for s in state), pa.array(error)],
                [*columns, "codes", "bounds", "stamps", "error"])

    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(renew, f"{kept}, {STATE}")


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts, rounded down.

    Tasks add up their own rows first; at most one row per entry and place comes back.
    """
    parts, entries, places = book.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, count = np.zeros((parts * entries, places), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            vectors = matrix(batch.column("parts"), parts * places).reshape(-1, places)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            entry = (codes + np.arange(parts) * entries).ravel()
            order = np.argsort(entry, kind="stable")
            used, first = np.unique(entry[order], return_index=True)
            totals[used] += np.add.reduceat(vectors[order], first)
            count += np.bincount(entry, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, places)), pa.array(np.tile(np.arange(places), len(used))),
             pa.array(np.repeat(count[used], places)), pa.array(totals[used].ravel())], ["entry", "place", "n", "total"])

    sums = (rows.select("parts", "codes").mapInArrow(add, "entry long, place long, n long, total long")
            .groupBy("entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    book = book.copy()
    for entry, place, n, total in sums.collect():
        book[entry // entries, entry % entries, place] = total // n
    return book


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks as an array (part, entry, place).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. The rows have ``id``, ``label``, ``codes`` (one byte a part) and
    ``error``, the squared distance between the scaled vector and its entries.

    Components x count as floor(scale * x), see ``vectors.whole``; vectors with a
    missing component are left out. Shorter vectors are filled up with zeros to
    the longest one, and that to a multiple of ``parts``. The codebooks start as the parts of the ``entries`` smallest
    ids (NULL last, equal ids by their components); with fewer vectors they are
    smaller. Equal distances go to the lower entry, repeated rows count each
    time, and an empty table gives no rows and empty codebooks.
    """
    rows = whole(vectors, scale, F.col("vec_id").alias("id"), "label")
    width = rows.agg(F.max(F.size("parts"))).first()[0] or 0
    places = -(-width // parts)
    first = [r.parts for r in rows.orderBy(F.asc_nulls_last("id"), "parts").limit(entries).collect()]
    book = np.zeros((len(first), parts * places), np.int64)
    for row, values in zip(book, first, strict=True):
        row[:len(values)] = values
    history = [book.reshape(len(first), parts, places).transpose(1, 0, 2).copy()]
    if not first:
        return stored(rows.selectExpr("id", "label", "binary('') as codes", "0L as error")), history[0]
    for _ in range(rounds):
        rows = stored(_assigned(rows, history))
        history.append(_means(rows, history[-1]))
    return stored(_assigned(rows, history).select("id", "label", "codes", "error")), history[-1]
