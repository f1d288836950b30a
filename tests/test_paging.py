"""Paging and per-parent positions with non-default parameters agree with DuckDB."""

import os

import pytest

from cadenza.jobs import catalog as jcat
from cadenza.operators.catalog import catalog_page
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("skip,limit", [(0, 5), (790, 100), (10_000, 10)])
def test_catalog_page_positions(spark, data_root, skip, limit):
    base = os.path.join(data_root, "sf0.01")
    sql = (f"SELECT CAST(row_number() OVER (ORDER BY id) + {skip} AS BIGINT) AS position, id "
           f"FROM (SELECT id FROM artists ORDER BY id LIMIT {limit} OFFSET {skip})")
    assert_same(jcat.catalog_page(spark, base, "artists", skip, limit), duck(base), sql)


@pytest.mark.parametrize("ranges,most", [(2, 1), (3, 4), (1000, 10_000)])
def test_every_page_of_uneven_ids(spark, ranges, most):
    ids = [None, None, -70, -3, -3, 0, 1, 1, 1, 1, 1, 2, 5, 90_000_000_000, 90_000_000_001]
    table = spark.createDataFrame([(i,) for i in reversed(ids)], "id long").repartition(3).cache()
    for skip in (0, 1, 2, 4, 8, 12, 14, 15, 40):
        page = catalog_page(table, skip, 3, ranges, most).collect()
        assert [tuple(r) for r in page] == [(skip + n, i) for n, i in enumerate(ids[skip:skip + 3], 1)]
    table.unpersist()
    assert catalog_page(table.where("false"), 5, 3).count() == 0


def test_tracks_by_parent_second_page(spark, data_root):
    base = os.path.join(data_root, "odd")
    sql = """
    WITH p AS (
      SELECT 'artist' AS parent_kind, artist_id AS parent_id, id AS track_id FROM tracks
      UNION ALL SELECT 'album', album_id, id FROM tracks WHERE album_id IS NOT NULL
    ), r AS (SELECT *, row_number() OVER (PARTITION BY parent_kind, parent_id ORDER BY track_id) AS rn FROM p)
    SELECT parent_kind, parent_id, CAST(rn AS INTEGER) AS position, track_id FROM r WHERE rn > 2 AND rn <= 5
    """
    assert_same(jcat.tracks_by_parent(spark, base, skip=2, limit=3), duck(base), sql)
