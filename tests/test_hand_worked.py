"""Test score operators and tuning reports against hand-computed results."""

import math

import pytest

from segue.operators import scores, trials
from segue.sources.inputs import create_local_dataframe
from segue.sources.schemas import TABLES, ddl
from tests.helpers import assert_same_rows


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, ddl(TABLES[name]))


@pytest.fixture(scope="module")
def lists(spark):
    content_ratings = [("a", 1.0), ("a", 2.0), ("b", 4.0), ("c", math.nan), (None, 9.0)]
    rows = [(1, uri, "content", rating) for uri, rating in content_ratings]
    rows += [(1, "b", "collaborative", 1000.0), (1, "c", "collaborative", 1002.0)]
    rows += [(2, "a", "content", -1.0), (2, "a", "collaborative", math.inf)]
    return scores.clean_scores(table(spark, "candidate_scores", rows))


def test_softmax_uses_max_finite_rating_and_is_numerically_stable(lists):
    low, high = 0.119203, 0.880797
    actual = scores.softmax(lists).select("playlist_id", "track_uri", "probability")
    expected = [
        (1, "a", low),
        (1, "b", high),
        (1, "b", low),
        (1, "c", high),
        (2, "a", 1.0),
    ]
    assert_same_rows(actual, expected, absolute=1e-6)


def test_missing_scores_are_imputed_with_group_mean_or_zero(lists):
    expected = [(1, "a", 2.0, 1001.0, False, True), (1, "b", 4.0, 1000.0, False, False)]
    expected += [(1, "c", 3.0, 1002.0, True, False), (2, "a", -1.0, 0.0, False, True)]
    assert_same_rows(scores.impute_missing_scores(scores.align_scores(lists)), expected)


def test_existing_playlist_tracks_count_towards_means_but_are_not_recommended(
    spark, lists
):
    blended = scores.blend_scores(
        lists, table(spark, "memberships", [(1, "b"), (3, "a")])
    )
    actual = blended.select("playlist_id", "rank", "track_uri", "combined_score")
    assert_same_rows(
        actual, [(1, 1, "c", 202.8), (1, 2, "a", 201.8), (2, 1, "a", -0.8)]
    )


@pytest.fixture(scope="module")
def results(spark):
    """Return tuning results for three content configs with accuracies 0.5, 0.3 and 0.5."""
    configs = [
        (
            config_id,
            "content",
            {"vector_size": 8, "sg": 1, "window_size": window, "epochs": epochs},
        )
        for config_id, window, epochs in [(1, 5, 10), (2, 5, 30), (3, 9, 10)]
    ]
    trial_rows = [
        (1, 0, 1, 0.0),
        (1, 0, 1, 0.0),
        (1, 0, 2, 0.4),
        (1, 1, 1, 0.8),
        (1, 1, 2, math.nan),
    ]
    trial_rows += [(2, 0, 1, 0.3), (3, 0, 1, 0.5), (3, 1, 1, None), (99, 0, 1, 1.0)]
    trials_df = table(spark, "tuning_trials", [(7, *trial) for trial in trial_rows])
    return trials.config_accuracy(trials_df, table(spark, "tuning_configs", configs))


def test_best_configs_breaks_ties_by_lowest_config_id(results):
    best = trials.best_configs(results).select("config_id", "folds", "average_accuracy")
    assert_same_rows(best, [(1, 2, 0.5)])


def test_best_fully_trained_considers_only_max_epochs_per_window_size(results):
    assert_same_rows(trials.best_fully_trained(results), [(7, 8, 1, 3, 9, 10, 0.5)])
