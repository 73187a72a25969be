"""Test recommenders against hand-computed results and their approximations against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from segue.models import scoring
from segue.models.denominators import TOLERANCE, NormShells
from segue.models.recommender import Recommender
from segue.models.svd import truncated_svd
from segue.operators.scores import BLEND_COLUMNS
from segue.plans.checkpoints import checkpoint
from segue.queries import matrix
from segue.sources.inputs import create_local_dataframe
from segue.sources.tables import Table
from tests.brute_force import BruteForce
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def interactions(spark):
    pairs = [(0, "t0"), (0, "t2"), (1, "t1"), (1, "t3"), (2, "t0"), (2, "t1")]
    schema = "playlist_id bigint, track_uri string, strength bigint"
    return create_local_dataframe(spark, [(*pair, 1) for pair in pairs], schema)


@pytest.fixture(scope="module")
def embeddings(spark):
    vectors = {"t0": [1.0, 0.0], "t1": [0.0, 1.0], "t2": [1.0, 1.0], "t3": [2.0, 1.0]}
    return create_local_dataframe(
        spark, vectors.items(), "track_uri string, embedding array<double>"
    )


@pytest.fixture(scope="module")
def recommender(interactions, embeddings):
    return Recommender.of(
        embeddings, truncated_svd(interactions, embeddings, 2).factors
    )


@pytest.mark.parametrize(
    "block_bytes", [1_000_000, 60], ids=["one block", "many blocks"]
)
def test_hybrid_scores(recommender, interactions, set_limits, block_bytes):
    set_limits(block_bytes=block_bytes)
    recommendations = recommender.recommend(interactions)
    expected = [
        (0, 1, "t3", 1.000000, 0.634782, 0.110944, 0.530014),
        (0, 2, "t1", 0.447214, 0.365218, 0.157997, 0.323774),
        (1, 1, "t2", 1.000000, 0.572704, 0.110944, 0.480352),
        (1, 2, "t0", 0.707107, 0.427296, 0.157997, 0.373436),
        (2, 1, "t2", 1.000000, 0.512826, 0.188770, 0.448015),
        (2, 2, "t3", 0.948683, 0.487174, 0.188770, 0.427493),
    ]
    actual = recommendations.select(
        "playlist_id", "rank", "track_uri", "cosine", *BLEND_COLUMNS
    )
    assert_same_rows(actual, expected, absolute=1e-6)


@pytest.mark.parametrize("weight, first", [(0, "t1"), (1, "t3")])
def test_extreme_weights_reduce_to_single_model(
    recommender, interactions, weight, first
):
    recommendations = recommender.recommend_for(interactions, 0, content_weight=weight)
    assert recommendations.first().track_uri == first


@pytest.mark.parametrize("top_k, length", [(-1, 2), (0, 0), (1, 1), (9, 2)])
def test_top_k_limits_recommendations_per_playlist(
    recommender, interactions, top_k, length
):
    assert recommender.recommend(interactions, top_k=top_k).count() == 3 * length


def test_rejects_invalid_arguments(recommender, interactions, embeddings):
    with pytest.raises(ValueError, match="Playlist 9 is unknown"):
        recommender.recommend_for(interactions, 9)
    with pytest.raises(ValueError, match="Model types"):
        recommender.recommend(interactions, "popular")
    with pytest.raises(ValueError, match="content_weight"):
        recommender.recommend(interactions, content_weight=float("nan"))
    with pytest.raises(ValueError, match="factors"):
        Recommender.of(embeddings).recommend(interactions)


def test_stored_catalog_is_reused_across_rankings(
    recommender, interactions, monkeypatch
):
    first_result = recommender.recommend(interactions).collect()
    monkeypatch.delattr(scoring.StoredBlocks, "write")
    assert_same_rows(recommender.recommend(interactions), first_result)


def test_ranking_plan_has_no_cross_join_or_window(recommender, interactions, capsys):
    plan = physical_plan(recommender.recommend(interactions), capsys)
    assert not any(
        operator in plan for operator in ["Cartesian", "NestedLoop", "Window"]
    )


def assert_near_best(actual, reference, playlists, model, score_column):
    """Assert that rankings are full-length and sorted, with at least 90% of their
    candidates reaching the exact top-10 score cutoff."""
    rankings = defaultdict(list)
    meets_cutoff = []
    within_tolerance = []
    for playlist_id, rank, uri, value in sorted(actual.collect()):
        rankings[playlist_id].append((rank, reference.column[uri], value))
    for playlist_id, uris in playlists.items():
        exact = reference.ranking(uris, model, 10)
        assert [row[0] for row in rankings[playlist_id]] == [
            row["rank"] for row in exact
        ]
        if exact:
            _, track_indices, actual_scores = map(list, zip(*rankings[playlist_id]))
            scores = reference.scores(uris, model)
            exact_scores = scores[score_column][track_indices]
            cutoff = exact[-1][score_column]
            assert (
                len(set(track_indices)) == len(track_indices)
                and not scores["held"][track_indices].any()
            )
            assert np.all(np.diff(actual_scores) <= (1e-9 if model == "content" else 0))
            meets_cutoff += list(
                exact_scores
                >= (cutoff * 0.99999 if model == "hybrid" else cutoff - 1e-9)
            )
            within_tolerance += list(
                np.isclose(
                    actual_scores, exact_scores, 0.05 if model == "hybrid" else 0, 1e-8
                )
            )
    assert set(rankings) <= set(playlists)
    assert np.mean(meets_cutoff) >= 0.9 and np.mean(within_tolerance) >= (
        0.99 if model == "hybrid" else 1
    )


@pytest.mark.parametrize("scale", [0, 0.1, 1, 30, 10_000])
@pytest.mark.parametrize("left_out_share", [0, 0.99])
def test_softmax_denominators_are_within_tolerance(scale, left_out_share):
    rng = np.random.default_rng(0)
    tracks = (rng.normal(size=(5000, 6)) + 1) * rng.pareto(2, (5000, 1)) / 20
    queries = rng.normal(size=(50, 6)) * scale
    exact = np.logaddexp.reduce(queries @ tracks.T, axis=1)
    excluded_fraction = np.where(exact < 100, left_out_share, 0)
    actual = NormShells(tracks).log_sums(
        queries, excluded_fraction * np.exp(exact.clip(max=100))
    )
    assert (
        np.abs(np.expm1(actual - exact - np.log1p(-excluded_fraction))).max()
        <= TOLERANCE
    )


def test_approximate_hybrid_scores_are_accurate_for_diffuse_softmax(spark):
    rng, num_tracks, strengths = np.random.default_rng(0), 20_000, {}
    for playlist_id in range(1500):
        frequent_tracks = playlist_id % 20 * 40 + rng.choice(40, 25, replace=False)
        strengths |= {
            (playlist_id, f"t{track}"): 1 for track in rng.integers(num_tracks, size=10)
        }
        strengths |= {
            (playlist_id, f"t{track}"): int(rng.integers(5, 15))
            for track in frequent_tracks
        }
    pairs = [(*pair, strength) for pair, strength in strengths.items()]
    pairs = create_local_dataframe(
        spark, pairs, "playlist_id bigint, track_uri string, strength bigint"
    )
    vectors = [
        (f"t{track}", rng.normal(size=8).tolist()) for track in range(num_tracks)
    ]
    vectors = create_local_dataframe(
        spark, vectors, "track_uri string, embedding array<double>"
    )
    pairs, vectors = checkpoint(pairs), checkpoint(vectors)
    model = Recommender.of(vectors, truncated_svd(pairs, vectors).factors)
    approx, exact = (
        {
            (row.playlist_id, row.track_uri): row.ranked_by
            for row in recommendations.collect()
        }
        for recommendations in (
            model.recommend(pairs, approximate=True),
            model.recommend(pairs),
        )
    )
    errors = [
        abs(approx[pair] / exact[pair] - 1) for pair in approx.keys() & exact.keys()
    ]
    assert (
        len(approx) == len(exact)
        and len(errors) > 0.9 * len(exact)
        and max(errors) < 0.025
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_matrix_shape_is_within_tolerance(spark, odd_dir, sample_dirs, data):
    data_dir = sample_dirs["0.01"] if data == "sample" else odd_dir
    reference = BruteForce(data_dir)
    cells = {
        (p, u)
        for p, uris in reference.playlists.items()
        for u in uris
        if u in reference.catalog
    }
    expected = {
        "playlists": len(reference.playlists),
        "catalog_tracks": len(reference.catalog),
        "held_tracks": len({uri for _, uri in cells}),
        "filled_cells": len(cells),
    }
    actual = dict(matrix.approx_matrix_shape(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=0.05, abs=2)
