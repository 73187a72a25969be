"""Tests for data movement in exact ranking. All vectors and playlists are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segue.defaults import MODEL_TYPES
from segue.functions.matrices import to_list_array, normalize_rows
from segue.models import scoring
from segue.plans.checkpoints import checkpoint, measure
from tests.helpers import TempFileTracker, assert_same_rows, physical_plan, rows

TRACKS = np.random.default_rng(0).normal(size=(6000, 200))
PLAYLISTS = np.random.default_rng(1).normal(size=(400, 200))
URIS = [f"t{index:04}" for index in range(7000)]
# The first playlist is a hot key, and many playlists contain tracks missing from the catalog.
KNOWN_TRACKS = [
    range(0, 7000, 2),
    *[range(start, 7000, 500) for start in range(1, len(PLAYLISTS))],
]


@pytest.fixture(scope="module")
def tracks(spark):
    table = pa.table(
        {"track_uri": URIS[: len(TRACKS)], "embedding": to_list_array(TRACKS)}
    )
    return measure(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def playlists(spark):
    ids = np.arange(len(PLAYLISTS), dtype=np.int32)
    table = pa.table({"playlist_id": ids, "embedding": to_list_array(PLAYLISTS)})
    return checkpoint(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def held(spark):
    pairs = [
        {"playlist_id": p, "track_uri": URIS[t]}
        for p, indices in enumerate(KNOWN_TRACKS)
        for t in indices
    ]
    return checkpoint(spark.createDataFrame(pa.Table.from_pylist(pairs)))


def find_nearest_tracks(playlists, tracks, known_tracks, top_k):
    requests = scoring.RankingQuery("content", top_k).for_each(playlists)
    rankings = scoring.rank_tracks(requests, tracks, known_tracks, probabilities=False)
    return rankings.select("playlist_id", "rank", "track_uri")


def brute_force_top_k(top_k, playlists=len(PLAYLISTS)):
    cosines = (normalize_rows(PLAYLISTS[:playlists]) @ normalize_rows(TRACKS).T).round(
        9
    )
    return [
        (playlist_id, rank, URIS[track])
        for playlist_id, order in enumerate(np.argsort(-cosines, kind="stable"))
        for rank, track in enumerate(
            order[~np.isin(order, KNOWN_TRACKS[playlist_id])][:top_k], 1
        )
    ]


def test_catalog_is_not_broadcast(playlists, tracks, held, set_limits, capsys):
    set_limits(group_rows=1000)
    rankings = find_nearest_tracks(playlists, tracks, held, 5)
    assert "Broadcast" not in physical_plan(rankings, capsys)
    assert rows(rankings) == brute_force_top_k(5)


def test_many_requests_are_not_shuffled_per_block(
    spark, playlists, tracks, held, set_limits, monkeypatch
):
    set_limits(group_rows=1000, block_bytes=tracks.bytes // 4 + 1)
    monkeypatch.setattr(scoring, "_MAX_TASK_PAIRS", len(PLAYLISTS) * len(TRACKS) // 16)
    rankings = find_nearest_tracks(playlists, tracks, held, 5)
    tracker = TempFileTracker(spark)
    assert rows(rankings) == brute_force_top_k(5)
    assert tracker.shuffle_bytes() < 3 * PLAYLISTS.nbytes


def test_uneven_stripes_preserve_hybrid_scores(
    playlists, tracks, held, set_limits, monkeypatch
):
    factors_expr = "slice(embedding, 1, 3) AS factors"
    requests = scoring.RankingQuery(top_k=3).for_each(
        playlists.selectExpr("*", factors_expr)
    )
    catalog = measure(tracks.frame.selectExpr("*", factors_expr))
    single_block_df = scoring.rank_tracks(requests, catalog, held)
    set_limits(group_rows=1000, block_bytes=catalog.bytes // 5 + 1)
    monkeypatch.setattr(scoring, "_MAX_TASK_PAIRS", len(PLAYLISTS) * len(TRACKS) // 16)
    striped_df = scoring.rank_tracks(requests, catalog, held).select(
        single_block_df.columns
    )
    assert_same_rows(striped_df, single_block_df.collect())


def test_repeated_playlist_requests_do_not_inflate_shuffle(spark, playlists, tracks):
    repeated = playlists.selectExpr("*", "explode(sequence(1, 20)) AS request")
    rankings = find_nearest_tracks(repeated, tracks, None, 1)
    tracker = TempFileTracker(spark)
    nearest = (PLAYLISTS @ normalize_rows(TRACKS).T).argmax(axis=1)
    assert rows(rankings) == sorted(
        [(playlist_id, 1, URIS[track]) for playlist_id, track in enumerate(nearest)]
        * 20
    )
    assert tracker.shuffle_bytes() < 3.3 * PLAYLISTS.nbytes


def test_large_top_k_is_not_fully_materialized_per_block(
    spark, playlists, tracks, held, set_limits
):
    set_limits(block_bytes=tracks.bytes // 6 + 1)
    find_nearest_tracks(playlists.limit(1), tracks, None, 1)
    tracker = TempFileTracker(spark)
    rankings = find_nearest_tracks(
        playlists.filter("playlist_id < 20"), tracks, held, 1000
    )
    assert tracker.scratch_bytes() < 20 * 1000 * 130
    assert rows(rankings) == brute_force_top_k(1000, playlists=20)


def test_ranking_is_exact_when_block_quota_is_exhausted(
    playlists, tracks, held, set_limits, monkeypatch
):
    set_limits(block_bytes=tracks.bytes // 6 + 1)
    monkeypatch.setattr(scoring, "_QUOTA_MARGIN", 0)
    rankings = find_nearest_tracks(
        playlists.filter("playlist_id < 2"), tracks, held, 1000
    )
    assert rows(rankings) == brute_force_top_k(1000, playlists=2)


def test_rankings_for_many_requests_are_not_shuffled_per_block(
    spark, playlists, tracks, held, set_limits
):
    set_limits(block_bytes=tracks.bytes // 8 + 1)
    rankings = find_nearest_tracks(playlists, tracks, held, 200)
    tracker = TempFileTracker(spark)
    assert rows(rankings) == brute_force_top_k(200)
    assert tracker.shuffle_bytes() < 1.5 * PLAYLISTS.nbytes


@pytest.mark.parametrize(
    "swept_blocks, keep_held", [(128, False), (128, True), (0, False)]
)
def test_multi_block_ranking_matches_single_block_for_mixed_requests(
    playlists, tracks, held, set_limits, monkeypatch, swept_blocks, keep_held
):
    def add_folds_and_factors(vectors):
        replicated = vectors.selectExpr("*", "explode(array(0, 1)) AS fold")
        return replicated.selectExpr("*", "slice(embedding, 1 + fold, 3) AS factors")

    requests = add_folds_and_factors(playlists).selectExpr(
        "*",
        f"array{MODEL_TYPES}[playlist_id % 3] AS model_type",
        "IF(playlist_id = 9, -1, 1 + playlist_id % 7) AS top_k",
        "playlist_id % 5 / 4 AS content_weight",
    )
    catalog = measure(add_folds_and_factors(tracks.frame))
    single_block_df = scoring.rank_tracks(requests, catalog, held, keep_held)
    set_limits(group_rows=1000, block_bytes=catalog.bytes // 4 + 1)
    monkeypatch.setattr(scoring, "_MAX_SWEPT_BLOCKS", swept_blocks)
    monkeypatch.setattr(scoring, "_MAX_TASK_PAIRS", len(PLAYLISTS) * len(TRACKS) // 4)
    multi_block_df = scoring.rank_tracks(requests, catalog, held, keep_held).select(
        single_block_df.columns
    )
    assert_same_rows(multi_block_df, single_block_df.collect())


def test_score_buffer_is_bounded_for_low_dimensional_vectors(spark):
    vectors = spark.range(400_000).selectExpr(
        "string(id) track_uri", "array(1d, id) embedding"
    )
    requests = spark.range(1).selectExpr("id playlist_id", "array(1d, 0d) embedding")
    tracker = TempFileTracker(spark)
    assert rows(find_nearest_tracks(requests, measure(vectors), None, 1)) == [
        (0, 1, "0")
    ]
    (catalog_dir,) = tracker.scratch_tables()
    max_block_rows = max(
        pq.read_metadata(file).num_rows for file in catalog_dir.rglob("*.parquet")
    )
    assert max_block_rows * 64 * 8 < 100e6
