"""Test that target track ranks match the full ranking while requiring far less computation."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from segue.defaults import CONTENT, HYBRID, MODEL_TYPES
from segue.models.catalog_block import (
    SIGNALS,
    SIMILARITY,
    CatalogBlock,
    get_scoring_vectors,
)
from segue.models.placings import TargetRanks, TargetRankSweep
from segue.plans.blocks import BLOCK_COLUMN


def make_catalog(rng, n_tracks, n_distinct):
    """Build synthetic tracks by sampling from `n_distinct` vectors, including a zero vector."""
    embeddings = rng.normal(size=(n_distinct, 6))
    factors = rng.normal(size=(n_distinct, 3)) * rng.random((n_distinct, 1)) ** 6
    embeddings[0] = factors[0] = 0
    indices = rng.integers(n_distinct, size=n_tracks)
    uris = [f"track:{number}" for number in rng.permutation(n_tracks)]
    vectors = {
        "embedding": embeddings[indices].tolist(),
        "factors": factors[indices].tolist(),
    }
    return pa.table({"track_uri": uris, **vectors})


def make_requests(rng, tracks, model_type, top_k_values, sought):
    def sample_uris(size):
        return [
            f"track:{number}" for number in rng.choice(len(tracks) + 50, size, False)
        ]

    rows = [
        {
            "number": number,
            "model_type": model_type,
            "top_k": top_k,
            "content_weight": [0.0, 0.2, 0.8, 1.0][number % 4],
            "embedding": (rng.normal(size=6) * (number % 11 > 0)).tolist(),
            "factors": (rng.normal(size=3) * [0, 0.1, 1, 5, 900][number % 5]).tolist(),
            "held": sample_uris(40),
            "sought": sample_uris(sought) * (1 + number % 2),
        }
        for number, top_k in enumerate(top_k_values)
    ]
    return pa.RecordBatch.from_pylist(rows)


def compute_target_ranks(requests, tracks, n_blocks):
    block_size = -(-len(tracks) // n_blocks)
    block_store = SimpleNamespace(
        read=lambda block: tracks[block * block_size :][:block_size]
    )
    sweep = TargetRankSweep(block_store, n_blocks, ["number"], False, False)
    batches = sweep.run(
        iter([requests.append_column(BLOCK_COLUMN, pa.array([0] * len(requests)))])
    )
    return sorted(row for batch in batches for row in zip(*batch.to_pydict().values()))


def ranks_from_full_lists(requests, tracks):
    rankings = pa.Table.from_batches(
        CatalogBlock(tracks).best_tracks(requests, ["number"], False, False)
    )
    target_uris = [set(uris) for uris in requests["sought"].to_pylist()]
    rows = zip(*rankings.select(["number", "track_uri", "rank"]).to_pydict().values())
    return sorted(row for row in rows if row[1] in target_uris[row[0]])


@pytest.mark.parametrize("model_type", MODEL_TYPES)
@pytest.mark.parametrize("different", [1, 9, 3000])
@pytest.mark.parametrize("blocks", [1, 3])
def test_target_ranks_match_full_ranking(model_type, different, blocks):
    rng = np.random.default_rng(different)
    tracks = make_catalog(rng, 3000, different)
    requests = make_requests(rng, tracks, model_type, [1, 20, 300] * 50 + [5000], 200)
    expected = ranks_from_full_lists(requests, tracks)
    assert len(expected) > 500
    assert compute_target_ranks(requests, tracks, blocks) == expected


def test_scoring_stops_early_for_resolved_requests(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_contenders = TargetRanks._contenders

    def spy_contenders(self, matrices, requests, *thresholds):
        pair_counts.append(len(requests) * len(next(iter(matrices.values()))))
        return original_contenders(self, matrices, requests, *thresholds)

    monkeypatch.setattr(TargetRanks, "_contenders", spy_contenders)
    tracks = make_catalog(rng, 20_000, 20_000)
    requests = make_requests(rng, tracks, CONTENT, [10] * 400, 10)
    assert compute_target_ranks(requests, tracks, 2) == ranks_from_full_lists(
        requests, tracks
    )
    assert sum(pair_counts) < len(requests) * len(tracks) / 10


@pytest.mark.parametrize("different", [1, 9, 3000])
@pytest.mark.parametrize("signal", SIGNALS[HYBRID])
def test_softmax_denominators_are_within_bounds(signal, different):
    rng = np.random.default_rng(different)
    tracks = make_catalog(rng, 3000, different)
    block = CatalogBlock(tracks)
    requests = make_requests(rng, tracks, HYBRID, [1] * 200, 1)
    args = signal, get_scoring_vectors(requests, signal), block.cells(requests["held"])
    (lower, upper), exact = block.log_sum_bounds(*args), block.log_sums(*args)
    assert np.all(lower < exact) and np.all(exact < upper)


def test_pruned_hybrid_requests_skip_cosine_denominators(monkeypatch):
    rng = np.random.default_rng(0)
    vector_counts = []
    original_log_sums = CatalogBlock.log_sums

    def spy_log_sums(block, signal, vectors, excluded):
        vector_counts.append(len(vectors) if signal == SIMILARITY else 0)
        return original_log_sums(block, signal, vectors, excluded)

    monkeypatch.setattr(CatalogBlock, "log_sums", spy_log_sums)
    tracks = make_catalog(rng, 20_000, 20_000)
    requests = make_requests(rng, tracks, HYBRID, [10] * 400, 10)
    assert compute_target_ranks(requests, tracks, 2) == ranks_from_full_lists(
        requests, tracks
    )
    assert max(vector_counts) < len(requests) / 3


def test_uris_are_looked_up_once_and_not_sorted_again(monkeypatch):
    rng = np.random.default_rng(0)
    lookups = []
    original_cells = CatalogBlock.cells
    monkeypatch.setattr(
        CatalogBlock, "cells", lambda *args: lookups.append(1) or original_cells(*args)
    )
    monkeypatch.delattr(CatalogBlock, "count_before")
    tracks = make_catalog(rng, 3000, 9)
    requests = make_requests(rng, tracks, CONTENT, [100] * 20, 100)
    assert compute_target_ranks(requests, tracks, 1) == ranks_from_full_lists(
        requests, tracks
    )
    assert len(lookups) == 2


def test_playlist_denominators_are_reused_across_content_weights(monkeypatch):
    rng = np.random.default_rng(0)
    vector_counts = []
    original_shift = CatalogBlock._shift

    def spy_shift(block, signal, vectors):
        vector_counts.append(len(vectors) if signal == SIMILARITY else 0)
        return original_shift(block, signal, vectors)

    tracks = make_catalog(rng, 3000, 3000)
    requests = make_requests(rng, tracks, HYBRID, [1000] * 40, 100).to_pylist()
    variants = [
        request | {"content_weight": weight}
        for weight in (0.2, 0.5, 0.8)
        for request in requests
    ]
    variants = pa.RecordBatch.from_pylist(
        [request | {"number": n} for n, request in enumerate(variants)]
    )
    expected = ranks_from_full_lists(variants, tracks)
    monkeypatch.setattr(CatalogBlock, "_shift", spy_shift)
    assert compute_target_ranks(variants, tracks, 1) == expected
    assert 0 < sum(vector_counts) <= len(requests)
