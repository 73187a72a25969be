"""Tests for top-k ranking over successive catalog blocks, using synthetic vectors and playlists."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from segue.functions.matrices import to_list_array
from segue.models import catalog_block, sweeps
from segue.models.catalog_block import CatalogBlock
from segue.plans.blocks import BLOCK_COLUMN
from tests.brute_force import MODELS
from tests.helpers import assert_same_rows


def make_catalog_and_requests(model, num_tracks, num_requests, num_distinct):
    """Build a catalog sampled from `num_distinct` vectors, and requests whose
    playlists contain anywhere from one to all of its tracks."""
    rng = np.random.default_rng(0)
    uris = np.array([f"t{n}" for n in range(num_tracks)])
    vector_ids = rng.integers(num_distinct, size=num_tracks)
    embeddings = rng.normal(size=(num_distinct, 20))[vector_ids]
    factors = (
        rng.normal(size=(num_distinct, 4))
        / np.arange(1, num_distinct + 1)[:, None] ** 0.7
    )[vector_ids]
    embeddings[0] = factors[0] = 0
    known_tracks = [np.arange(1), np.arange(num_tracks), np.arange(num_tracks - 3)][
        : num_requests // 20
    ]
    known_tracks += [
        rng.choice(num_tracks, 5, replace=False)
        for _ in range(num_requests - len(known_tracks))
    ]
    strengths = np.resize([1] * 9 + [100_000], num_requests)[:, None]
    catalog = {
        "track_uri": uris,
        "embedding": to_list_array(embeddings),
        "factors": to_list_array(factors),
    }
    requests = {
        "ask": range(num_requests),
        "model_type": [model] * num_requests,
        "top_k": np.resize([10, 1, 10, 30], num_requests),
        "content_weight": np.resize([0.8] * 8 + [0.0, 1.0, 0.2], num_requests),
        "embedding": to_list_array(
            np.array([embeddings[indices].sum(axis=0) for indices in known_tracks])
        ),
        "factors": to_list_array(
            np.array([factors[indices].sum(axis=0) for indices in known_tracks])
            * strengths
        ),
        "held": [uris[indices].tolist() for indices in known_tracks],
    }
    return pa.table(catalog), pa.record_batch(requests)


def as_rows(batches):
    table = pa.Table.from_batches(batches).drop_columns("ranked_by")
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sweep(catalog, requests, blocks, include_known=False, probabilities=False):
    block_size = len(catalog) // blocks
    block_store = SimpleNamespace(
        read=lambda block: catalog[block * block_size :][:block_size]
    )
    batch = requests.append_column(BLOCK_COLUMN, pa.repeat(0, len(requests)))
    sweep = sweeps.Sweep(block_store, blocks + 1, ["ask"], include_known, probabilities)
    return as_rows(sweep.run(iter([batch[:5], batch[5:]])))


@pytest.fixture
def scored_in_full(monkeypatch):
    original_top_cells = catalog_block._top_cells
    row_counts = []

    def spy_top_cells(scores, *args, **kwargs):
        row_counts.append(len(scores))
        return original_top_cells(scores, *args, **kwargs)

    monkeypatch.setattr(catalog_block, "_top_cells", spy_top_cells)
    return row_counts


@pytest.mark.parametrize("probabilities", [False, True])
@pytest.mark.parametrize("distinct", [7, 15_000])
@pytest.mark.parametrize("model", MODELS)
def test_sweep_matches_single_block_ranking(
    model, distinct, probabilities, monkeypatch
):
    monkeypatch.setattr(sweeps, "_LIST_ROWS", 1500)
    catalog, requests = make_catalog_and_requests(model, 15_000, 200, distinct)
    expected = as_rows(
        CatalogBlock(catalog).best_tracks(requests, ["ask"], False, probabilities)
    )
    assert_same_rows(run_sweep(catalog, requests, 3, False, probabilities), expected)


def test_content_sweep_prunes_candidates_in_later_blocks(scored_in_full):
    assert (
        len(
            run_sweep(
                *make_catalog_and_requests("content", 50_000, 8, 50_000), blocks=10
            )
        )
        == 102
    )
    assert scored_in_full[-1] <= 64


def test_hybrid_sweep_prunes_candidates_once_denominators_are_known(scored_in_full):
    assert (
        len(
            run_sweep(*make_catalog_and_requests("hybrid", 50_000, 8, 50_000), blocks=2)
        )
        == 102
    )
    assert max(scored_in_full) < 2000
