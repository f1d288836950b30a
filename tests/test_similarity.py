"""The heavy/light split of similar_users gives the brute-force answer."""

import os

import pytest

from cadenza.operators import similarity
from cadenza.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("heavy,per_track", [(2, 3), (2, 200), (10, 1), (40, 20)])
def test_heavy_tracks_do_not_change_the_answer(spark, data_root, folder, heavy, per_track):
    base = os.path.join(data_root, folder)
    events = read_table(spark, base, "track_events")
    got = similarity.similar_users(events, heavy_listeners=heavy, per_track=per_track)
    assert_same(got, duck(base), similarity.SIMILAR_USERS_SQL)


@pytest.mark.parametrize("heavy_tracks", [5, 60])
def test_recommendations_with_heavy_neighbours(spark, data_root, heavy_tracks):
    base = os.path.join(data_root, "sf0.01")
    events = read_table(spark, base, "track_events")
    got = similarity.recommend_tracks(events, heavy_listeners=5, heavy_tracks=heavy_tracks)
    assert_same(got, duck(base), similarity.RECOMMEND_TRACKS_SQL)
