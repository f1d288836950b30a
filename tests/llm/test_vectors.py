"""Vector compression and exact search against plain versions on small tables with odd rows."""

import numpy as np
import pytest

from cadenza.llm import vector_codes, vector_search

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(0, 0.3, 8).astype("float32").tolist(), int(i) % 3, "x") for i in range(400)]
    rows += [(900 + i, [0.1] * 8, None, "y") for i in range(40)]  # ties
    rows += [(1000, None, 1, "z"), (1001, [None] + [0.5] * 7, 1, "z"), (1002, [NAN] * 8, 1, "z"), (1003, [INF] + [0.0] * 7, 1, "z"),
             (1004, [-0.25, 3e38], None, "short"), (1005, [], None, "empty"), (None, [0.2] * 8, None, "no id")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, row string").repartition(3)


def kept(vectors, scale):
    """Ids and whole numbers of the rows that take part, by id."""
    rows = [(r.vec_id, [np.floor(np.clip(float(x) * scale, -2**25, 2**25)) for x in r.embedding]) for r in vectors.collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0))
    return [i for i, _ in rows], np.array([v + [0] * (8 - len(v)) for _, v in rows]).astype(np.int64)


def plain_codes(values, parts, entries, rounds):
    split = values.reshape(len(values), parts, -1)
    books = split[:entries].transpose(1, 0, 2).copy()
    for last in range(rounds + 1):
        far = ((split[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]):
            members = split[codes[:, part] == entry, part]
            if last < rounds and len(members):
                books[part, entry] = members.sum(axis=0) // len(members)
    return codes, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 2), (4, 7, 6), (8, 1, 2)])
def test_codes_equal_plain_k_means(vectors, parts, entries, rounds):
    rows, books = vector_codes.compress(vectors, parts, entries, rounds)
    ids, values = kept(vectors, 256)
    codes, errors, plain = plain_codes(values, parts, entries, rounds)
    assert np.array_equal(books, plain)
    assert {r.id: (list(r.codes), r.error) for r in rows.collect()} == {i: (c.tolist(), e) for i, c, e in zip(ids, codes, errors)}


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-400, 400, (20, 1, 4))
    vectors = (centres[rng.integers(0, 20, 3000)] + rng.integers(-20, 20, (3000, 1, 4))).astype(np.int64)
    codes, bounds, stamps = np.zeros((3000, 1), np.uint8), np.zeros((3000, 1), np.float32), np.zeros((3000, 1), np.uint8)
    history, compared = [centres.transpose(1, 0, 2)], []
    for _ in range(5):
        error, n = vector_codes.assign(vectors, codes, bounds, stamps, history, vector_codes.displacements(history))
        far = ((vectors - history[-1]) ** 2).sum(axis=2)
        assert np.array_equal(codes[:, 0], far.argmin(axis=1)) and np.array_equal(error, far.min(axis=1))
        compared.append(n)
        # Entries go to and fro, so that their net displacement stays below the sum of their steps.
        history.append(history[-1] + (5 if len(history) % 2 else -5))
    assert compared[0] == 3000 and max(compared[1:]) < 1000


def test_search_equals_all_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    found = vector_search.search(vectors.where("vec_id % 100 = 0"), vectors, 10).collect()
    ids, values = kept(vectors.where("vec_id is not null"), 1024)
    ids = np.array(ids)
    want = []
    for query in np.flatnonzero(ids % 100 == 0):
        scores = values @ values[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:10]
        want += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_sparse_postings_and_few_candidates(spark):
    weights = np.zeros((50, 6), np.int64)
    weights[3, 1], weights[40, 1], weights[7, 5] = 4, 4, -2
    query = [(3, np.array([1, 5]), np.array([2, 1]))]
    scores, ids = vector_search.score_block(query, np.arange(50), weights, 3)
    assert sorted(zip(scores[0].tolist(), ids[0].tolist())) == [(0, 0), (0, 1), (8, 40)]
    two = spark.createDataFrame([(100, [1.0]), (101, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.search(two.where("vec_id = 100"), two).collect()] == [(100, 1, 101, 2 * 1024 * 1024)]


def test_empty_tables(vectors):
    none = vectors.limit(0)
    rows, books = vector_codes.compress(none)
    assert rows.isEmpty() and books.size == 0
    assert vector_search.search(none, vectors).isEmpty()
    assert vector_search.search(vectors.where("vec_id = 100"), none).isEmpty()
