"""Collaborative filtering model: a truncated SVD of the playlist-by-track count matrix.

Unlike in ALS, missing entries are true zeros, and the matrix is not centred. The model consists
only of the track factors V: a playlist with counts r has latent factors rV and ratings rVV^T,
whether or not it was in the training data.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    rint,
    sqrt,
    struct,
    try_divide,
    zip_with,
)

from segue.defaults import RANK, SEED, TIE_DECIMALS
from segue.functions.vectors import zeros
from segue.models.basis import StoredBasis
from segue.models.lanczos import MAX_BLOCKS, top_eigenvalues
from segue.models.tiled_matrix import Shape
from segue.operators.catalog import track_uris
from segue.operators.playlists import drop_null_playlists
from segue.plans.checkpoints import Measured, measure, stage
from segue.plans.concurrency import run_concurrently
from segue.sources.inputs import create_local_dataframe
from segue.sources.tables import Table, replace_tables

EXACT_TOLERANCE = 1e-10

# Puts every singular value within about 2% of a true one, in a few passes.
QUICK_TOLERANCE = 0.04

_OVERSAMPLING_VECTORS = 4

# Fits whose Lanczos basis may exceed this size run serially, so only one is on disk at a time.
_LARGE_BASIS_BYTES = 1 << 30
_large_fit_lock = Lock()


@dataclass(frozen=True)
class Decomposition:
    """Singular values in descending order, and the `factors` of every catalog track."""

    sigma: list[float]
    factors: DataFrame

    def with_fixed_signs(self) -> "Decomposition":
        """Resolve sign ambiguity by making each component's largest-magnitude loading positive."""
        factors = stage(self.factors).frame
        magnitude = rint(F.abs("loading") * 10**TIE_DECIMALS)
        top_loadings = (
            factors.select(
                "track_uri", posexplode("factors").alias("component", "loading")
            )
            .groupBy("component")
            .agg(min_by("loading", struct(-magnitude, "track_uri")).alias("loading"))
        )
        signs = lit(
            [-1.0 if row.loading < 0 else 1.0 for row in sorted(top_loadings.collect())]
        )
        flipped = zip_with("factors", signs, lambda loading, sign: loading * sign + 0.0)
        return Decomposition(self.sigma, factors.withColumn("factors", flipped))

    def save(self, folder: str) -> "Decomposition":
        """Write the model to a model folder and return a copy backed by the saved factors."""
        spark = self.factors.sparkSession
        singular_values = create_local_dataframe(
            spark, enumerate(self.sigma, 1), "component int, sigma double"
        )
        tables = replace_tables(
            folder, {"singular_values": singular_values, "track_factors": self.factors}
        )
        return Decomposition(self.sigma, tables["track_factors"].read())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Decomposition":
        """Read the model from a model folder."""
        singular_values = Table(spark, f"{folder}/singular_values").read().collect()
        factors = Table(spark, f"{folder}/track_factors").read()
        return cls([row.sigma for row in sorted(singular_values)], factors)


@dataclass(frozen=True)
class CountMatrix:
    """Interaction matrix with one row per playlist and one column per catalog track.

    `playlists` has each playlist's interaction `count`. `tracks` has each column's sum of squares
    in `squares`, which is null if the track appears in no playlist.
    """

    interactions: DataFrame
    playlists: Measured
    tracks: Measured

    @classmethod
    def of(cls, interactions: DataFrame, tracks: DataFrame) -> "CountMatrix":
        """Build the matrix. A playlist with no catalog tracks is a row of zeros."""
        valid_interactions = drop_null_playlists(interactions)
        track_squares = valid_interactions.groupBy("track_uri").agg(
            F.sum(col("strength") ** 2).alias("squares")
        )
        playlist_counts, track_stats = run_concurrently(
            tracks.sparkSession,
            lambda: measure(valid_interactions.groupBy("playlist_id").count()),
            lambda: measure(
                track_uris(tracks).join(
                    track_squares.hint("merge"), "track_uri", "left"
                )
            ),
        )
        return cls(valid_interactions, playlist_counts, track_stats)

    def allows(self, rank: int) -> bool:
        """Return whether `rank` is positive and below both matrix dimensions."""
        return 0 < rank < min(self.playlists.rows, self.tracks.rows)

    def is_heavy(self, rank: int) -> bool:
        """Return whether a fit needs too much scratch space to run alongside another large fit."""
        return (
            self.tracks.rows * (rank + _OVERSAMPLING_VECTORS) * MAX_BLOCKS * 8
            > _LARGE_BASIS_BYTES
        )

    def decompose(
        self, rank: int = RANK, tolerance: float = EXACT_TOLERANCE
    ) -> Decomposition:
        """Compute the top `rank` components. Tracks that appear in no playlist get zero factors."""
        if not self.allows(rank):
            raise ValueError(
                f"The rank must be positive and below both dimensions of the "
                f"{self.playlists.rows} x {self.tracks.rows} matrix, not {rank}"
            )
        with _large_fit_lock if self.is_heavy(rank) else nullcontext():
            sigma, track_vectors = self._singular_vectors(rank, tolerance)
        padded = coalesce(concat("vector", zeros(rank - len(sigma))), zeros(rank))
        factors = self.tracks.frame.join(
            track_vectors.hint("merge"), "track_uri", "left"
        )
        return Decomposition(
            np.pad(sigma, (0, rank - len(sigma))).tolist(),
            factors.select("track_uri", padded.alias("factors")),
        )

    def error_by_rank(self, ranks: Sequence[int]) -> DataFrame:
        """Return the captured energy and reconstruction RMSE per valid rank, from a single SVD."""
        valid_ranks = [rank for rank in ranks if self.allows(rank)]
        # An eigenvalue's error is about the square of its residual.
        sigma = (
            self.decompose(max(valid_ranks), EXACT_TOLERANCE**0.6).sigma
            if valid_ranks
            else []
        )
        spectrum = lit(sigma).cast("array<double>")
        k = col("k")
        energy = col("energy")
        captured = aggregate(
            F.slice(spectrum, 1, k), lit(0.0), lambda acc, s: acc + s * s
        )
        captured = least(captured, energy)
        sum_of_squares = coalesce(F.sum("squares"), lit(0.0))
        return (
            self.tracks.frame.agg(sum_of_squares.alias("energy"))
            .withColumn("k", explode(lit(valid_ranks).cast("array<int>")))
            .select(
                k,
                element_at(spectrum, k).alias("sigma_k"),
                coalesce(try_divide(captured, energy), lit(0.0)).alias("energy_share"),
                sqrt(
                    (energy - captured) / self.playlists.rows / self.tracks.rows
                ).alias("rmse"),
            )
        )

    def _singular_vectors(
        self, rank: int, tolerance: float
    ) -> tuple[np.ndarray, DataFrame]:
        """Return up to `rank` singular values and a `vector` for each track with interactions."""
        playlists = self.playlists.frame
        active_tracks = self.tracks.frame.filter("squares IS NOT NULL")
        num_tracks, (num_entries,) = run_concurrently(
            active_tracks.sparkSession,
            active_tracks.count,
            playlists.agg(F.sum("count")).first,
        )
        if not num_tracks:
            return np.empty(0), active_tracks.select(
                "track_uri", zeros(0).alias("vector")
            )
        shape = Shape(self.playlists.rows, num_tracks, num_entries)
        basis = StoredBasis(
            self.interactions,
            playlists,
            active_tracks,
            shape,
            rank + _OVERSAMPLING_VECTORS,
            SEED,
        )
        eigenvalues = top_eigenvalues(
            basis, basis.width, min(rank, basis.width), tolerance
        )
        return np.sqrt(eigenvalues), basis.finish()


def truncated_svd(
    interactions: DataFrame,
    tracks: DataFrame,
    rank: int = RANK,
    tolerance: float = EXACT_TOLERANCE,
) -> Decomposition:
    """Fit the collaborative model. Raise ValueError unless 0 < `rank` < both matrix dimensions."""
    return CountMatrix.of(interactions, tracks).decompose(rank, tolerance)
