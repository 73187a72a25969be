"""Test that vectors too large to broadcast are not joined onto the rows that reference them."""

import re

import pytest
from pyspark.sql.functions import array, col, explode, lit

from segue.operators import embeddings
from tests.helpers import assert_same_rows, physical_plan, rows


@pytest.fixture
def tracks(spark):
    embedding_expr = "array(double(id), id % 3 - 1d, id / 4) AS embedding"
    return spark.range(60).selectExpr("concat('t', id) AS track_uri", embedding_expr)


@pytest.fixture
def interactions(spark):
    """Return interactions skewed to one playlist, with null keys, unknown tracks and duplicates."""
    return spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 299 END AS playlist_id",
        "IF(id % 50 = 7, NULL, concat('t', id % 71)) AS track_uri",
        "id % 3 + 1 AS strength",
    )


def has_track_uri_join(df, capsys):
    return re.search(r"Join \[[^]]*track_uri", physical_plan(df, capsys))


def test_playlist_sums_avoid_track_uri_join(tracks, interactions, set_limits, capsys):
    exploded_ids = explode(lit([0, 1]))
    tracks = tracks.withColumn("fold", exploded_ids).withColumn(
        "config_id", exploded_ids
    )
    tracks = tracks.withColumn(
        "factors", array("fold", "config_id").cast("array<double>")
    )
    interactions = interactions.withColumn("fold", (col("strength") % 2).cast("int"))
    expected = embeddings.sum_playlist_vectors(interactions, tracks)
    set_limits(broadcast_bytes=0, block_bytes=6000, group_rows=100)
    sums = embeddings.sum_playlist_vectors(interactions, tracks)
    assert not has_track_uri_join(sums, capsys)
    assert sums.dtypes == expected.dtypes and rows(sums) == rows(expected)


def test_pair_cosines_avoid_track_uri_join(tracks, interactions, set_limits, capsys):
    playlists = embeddings.sum_playlist_vectors(interactions, tracks)
    expected = rows(embeddings.pair_cosines(interactions, playlists, tracks))
    set_limits(broadcast_bytes=0, block_bytes=6000)
    cosines = embeddings.pair_cosines(interactions, playlists, tracks)
    assert not has_track_uri_join(cosines, capsys)
    assert_same_rows(cosines, expected)
