"""Tests for the eigensolver on edge-case spectra and for truncated SVD on Spark."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from segue.models.basis import StoredBasis
from segue.models.lanczos import MAX_BLOCKS, top_eigenvalues
from segue.models.svd import QUICK_TOLERANCE, Decomposition, truncated_svd
from segue.operators.interactions import build_interactions
from segue.sources.inputs import load, create_local_dataframe
from tests.brute_force import BruteForce
from tests.helpers import physical_plan


class DenseBasis:
    def __init__(self, matrix, width):
        self.matrix = matrix
        self.limit = width * MAX_BLOCKS
        self.columns = np.random.default_rng(0).normal(size=(matrix.shape[1], width))

    def extend(self, width):
        product = self.matrix.T @ (self.matrix @ self.columns[:, -width:])
        self.columns = np.hstack([self.columns, product])
        assert self.columns.shape[1] <= self.limit

    def overlaps(self, width):
        return self.columns.T @ self.columns[:, -width:]

    def recombine(self, num_retained, coefficients):
        self.columns = np.hstack(
            [self.columns[:, :num_retained], self.columns @ coefficients]
        )


def edge_case_matrices():
    rng = np.random.default_rng(1)
    flat = rng.poisson(0.05, (400, 300)).astype(float)
    yield "flat spectrum", flat
    yield "nearly as few columns as components", rng.poisson(1, (40, 13)).astype(float)
    yield "space runs out midway through a block", rng.poisson(1, (60, 37)).astype(
        float
    )
    yield "all values equal", np.eye(50)
    yield "repeated values", np.kron(np.eye(7), rng.poisson(2, (9, 8)))
    yield "lower rank than asked for", np.repeat(flat[:4], 10, axis=0)
    for scale in (1e3, 1e6, 1e9):
        yield f"one cell of {scale:g}", np.vstack(
            [flat, scale * np.eye(300)[:1] + flat[:1]]
        )
        yield f"two rows of {scale:g}", np.vstack(
            [flat, flat[:2] * [[scale], [scale**0.5]]]
        )


@pytest.mark.parametrize(
    "matrix", [pytest.param(m, id=name) for name, m in edge_case_matrices()]
)
def test_eigenpairs_match_dense_solver(matrix):
    basis = DenseBasis(matrix, 12)
    sigma = np.sqrt(top_eigenvalues(basis, 12, 10, 1e-10))
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    np.testing.assert_allclose(sigma, expected, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(basis.columns.T @ basis.columns, np.eye(10), atol=1e-12)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ basis.columns, axis=0), expected, 1e-7, 1e-9
    )


@pytest.mark.parametrize(
    "matrix", [pytest.param(m, id=name) for name, m in edge_case_matrices()]
)
def test_quick_tolerance_is_near_optimal_on_edge_case_spectra(matrix):
    basis = DenseBasis(matrix, 14)
    sigma = np.sqrt(top_eigenvalues(basis, 14, 10, QUICK_TOLERANCE))
    expected = np.linalg.svd(matrix, compute_uv=False)[:10]
    np.testing.assert_allclose(sigma, expected, rtol=0.05, atol=1e-9)
    assert np.linalg.norm(matrix @ basis.columns) ** 2 >= 0.98 * np.sum(expected**2)


def decompose(spark, matrix, rank):
    entries = [(p, f"t{t:02d}", int(n)) for (p, t), n in np.ndenumerate(matrix) if n]
    entries += [(p, None, 1) for p in range(len(matrix))]
    interactions = create_local_dataframe(
        spark, entries, "playlist_id bigint, track_uri string, strength bigint"
    )
    tracks = create_local_dataframe(
        spark, [(f"t{t:02d}",) for t in range(len(matrix[0]))], "track_uri string"
    )
    return truncated_svd(interactions, tracks, rank)


def loadings(model):
    return np.array([row.factors for row in sorted(model.factors.collect())])


def assert_matches_numpy(model, matrix):
    _, sigma, right_vectors = np.linalg.svd(matrix)
    right_vectors = right_vectors[: len(model.sigma)].T
    np.testing.assert_allclose(model.sigma, sigma[: len(model.sigma)])
    signs = np.sign(
        right_vectors[
            np.abs(right_vectors).argmax(axis=0), range(right_vectors.shape[1])
        ]
    )
    np.testing.assert_allclose(
        loadings(model.with_fixed_signs()), right_vectors * signs, atol=1e-8
    )


@pytest.mark.parametrize("shape", [(30, 20), (12, 60)], ids=["tall", "wide"])
def test_tall_and_wide_matrices(spark, shape):
    matrix = np.random.default_rng(2).poisson(0.3, shape)
    assert_matches_numpy(decompose(spark, matrix, 4), matrix)


def test_tiled_svd_matches_numpy_with_dense_row_and_column(
    spark, set_limits, monkeypatch
):
    set_limits(block_bytes=640)
    monkeypatch.setattr("segue.models.basis._FAN_IN", 3)
    matrix = np.random.default_rng(3).poisson(0.8, (14, 11))
    matrix[0], matrix[:, 0] = 5, 2
    assert_matches_numpy(decompose(spark, matrix, 2), matrix)


def test_basis_extension_does_not_shuffle(spark, monkeypatch, capsys):
    plans = []
    original_extend = StoredBasis.extend
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(physical_plan(writer._df, capsys))
        original_write(writer, path)

    def spy_extend(basis, width):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", spy_write)
            original_extend(basis, width)

    monkeypatch.setattr(StoredBasis, "extend", spy_extend)
    matrix = np.random.default_rng(4).poisson(1, (9, 6))
    assert_matches_numpy(decompose(spark, matrix, 2), matrix)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_factors_are_not_broadcast(spark, capsys):
    model = decompose(spark, np.random.default_rng(4).poisson(1, (9, 6)), 2)
    assert "Broadcast" not in physical_plan(model.factors, capsys)


@pytest.mark.parametrize("rank", [20, 100])
def test_sample_data_matches_dense_solver(spark, sample_dirs, together, rank):
    def check(rank):
        data_dir = sample_dirs["0.01"]
        reference = BruteForce(data_dir).models
        memberships, tracks = (
            load(spark, data_dir, name) for name in ("memberships", "tracks")
        )
        model = truncated_svd(build_interactions(memberships, 10), tracks, rank)
        _, sigma, right_vectors = np.linalg.svd(reference.matrix, full_matrices=False)
        np.testing.assert_allclose(model.sigma, sigma[:rank])
        np.testing.assert_allclose(
            abs(loadings(model)), abs(right_vectors[:rank].T), atol=1e-6
        )

    together(check)


def test_excess_components_are_orthonormal_and_zero_for_unused_tracks(spark):
    model = decompose(spark, np.tile([1, 2, 1, 1, 3] + [0] * 9, (6, 1)), 3)
    assert model.sigma == pytest.approx([96**0.5, 0, 0])
    np.testing.assert_allclose(
        loadings(model).T @ loadings(model), np.eye(3), atol=1e-12
    )
    assert not loadings(model)[5:].any()


def test_zero_matrix(spark):
    model = decompose(spark, np.zeros((4, 9)), 2)
    assert model.sigma == [0, 0] and not loadings(model).any()


@pytest.mark.parametrize("rank", [0, 3])
def test_rejects_out_of_range_rank(spark, rank):
    with pytest.raises(ValueError, match="3 x 4 matrix"):
        decompose(spark, np.ones((3, 4)), rank)


def test_model_save_load_round_trip(spark, tmp_path):
    model = decompose(spark, [[1, 0, 1, 0], [0, 1, 0, 1], [1, 1, 0, 0]], 2)
    model.save(str(tmp_path))
    loaded = Decomposition.load(spark, str(tmp_path))
    assert loaded.sigma == pytest.approx([1.847759, 1.414214])
    np.testing.assert_array_equal(loadings(loaded), loadings(model))
