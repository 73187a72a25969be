"""Test holdout and k-fold splits against hand-computed cases."""

import pytest

from segue.operators import splits
from segue.sources.inputs import create_local_dataframe
from tests.helpers import rows


def interactions(spark, records):
    return create_local_dataframe(
        spark, records, "playlist_id bigint, track_uri string, strength bigint"
    )


def make_playlists_with_sizes(spark, *sizes):
    return interactions(
        spark, [(size, f"t{n}", 1) for size in sizes for n in range(size)]
    )


@pytest.mark.parametrize(
    "ratio, held_out",
    [(0.1, {1: 0, 2: 1, 10: 1, 11: 2, 50: 5}), (0.07, {100: 7}), (0.99, {1: 0, 3: 2})],
)
def test_holdout_sizes(spark, ratio, held_out):
    test_df = splits.holdout_split(
        make_playlists_with_sizes(spark, *held_out), ratio
    ).filter("split = 'test'")
    assert rows(test_df.groupBy("playlist_id").count()) == [
        item for item in held_out.items() if item[1]
    ]


def test_holdout_split_is_deterministic_per_seed(spark):
    playlist = interactions(spark, [(1, f"t{n}", 1) for n in range(11)])

    def get_test_tracks(df, **options):
        split_df = splits.holdout_split(df, **options)
        return rows(
            split_df.filter("split = 'test' AND playlist_id = 1").select("track_uri")
        )

    assert get_test_tracks(
        playlist.union(make_playlists_with_sizes(spark, 30)).repartition(5)
    ) == [("t4",), ("t8",)]
    assert get_test_tracks(playlist, seed=2) == [("t2",), ("t7",)]


def test_kfold_assigns_remainder_to_first_folds(spark):
    assignments = splits.kfold_assign(
        make_playlists_with_sizes(spark, 2, 3, 7, 11), folds=3
    )
    fold_sizes = (
        assignments.groupBy("playlist_id").pivot("fold", [0, 1, 2]).count().fillna(0)
    )
    assert rows(fold_sizes) == [(2, 0, 0, 0), (3, 1, 1, 1), (7, 3, 2, 2), (11, 4, 4, 3)]


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="test_ratio"):
        splits.holdout_split(make_playlists_with_sizes(spark, 2), 1.0)
    with pytest.raises(ValueError, match="2 folds"):
        splits.kfold_assign(make_playlists_with_sizes(spark, 2), 1)
