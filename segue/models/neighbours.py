"""Approximate nearest neighbours of every track, using an inverted file (IVF) index.

Each track is stored once, in the k-means cell of its nearest centroid, and searches the `nprobe`
nearest cells for neighbours. `nprobe` is calibrated on a sample of tracks that are also ranked
against the full catalog. Tasks read the cells they need directly, so neither track-track nor
track-cell pairs are materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, lit, percentile, pmod, xxhash64

from segue.defaults import SEED, TIE_DECIMALS
from segue.functions.matrices import (
    pack_rows,
    group_indices_by_value,
    to_matrix,
    normalize_rows,
    unpack_rows,
)
from segue.functions.vectors import unit
from segue.models.scoring import RankingQuery, rank_tracks
from segue.models.shortlists import KMEANS_ITERATIONS, TARGET_RECALL
from segue.plans import limits
from segue.plans.blocks import BLOCK_COLUMN, StoredBlocks, rebatch
from segue.plans.checkpoints import Measured, checkpoint, measure
from segue.plans.joins import lookup
from segue.plans.numbering import top_rows

# Approximate k-means sample size per centroid. All tracks are still indexed and queried.
_FITTED_TRACKS_PER_CELL = 128
_PROBES = 2000
_MIN_REACH = 16

_CHUNK_RESULTS = 250_000
_SLAB_SCORES = 1 << 18


def approximate_neighbours(query: RankingQuery, tracks: Measured) -> DataFrame:
    """Return approximate `top_k` neighbours as `seed, rank, track_uri` and the exact `cosine`."""
    vectors = tracks.frame.select("track_uri", "embedding")
    if not 0 < query.top_k < tracks.rows - 1 or not tracks.widths["embedding"]:
        return exact_neighbours(query, vectors, tracks)
    # Among tracks with identical embeddings, only the first `top_k + 1` by URI can be neighbours.
    candidates = top_rows(vectors, ["embedding"], ["track_uri"], query.top_k + 1)
    indexed_tracks = measure(candidates.drop("rank"))
    index, assignments = _Index.write(indexed_tracks)

    sample = checkpoint(_sample_by_hash(vectors, tracks.rows, _PROBES, "probe"))
    # Exclude zero-cosine neighbours: any track is as good as the one chosen by the tie-breaker.
    ground_truth = exact_neighbours(query, sample, indexed_tracks).filter(
        col("ranked_by") != 0
    )
    target_cells = lookup(
        assignments, ground_truth.select("seed", "track_uri"), ["track_uri"]
    )
    calibration_df = target_cells.join(
        sample.withColumnRenamed("track_uri", "seed"), "seed"
    )
    nprobe = max(
        index.reach_for(calibration_df),
        index.reach_to_fill(query.top_k + 1),
        _MIN_REACH,
    )
    return index.search(
        vectors, tracks.rows, query.top_k, min(nprobe, len(index.centres))
    )


def exact_neighbours(
    query: RankingQuery, seeds: DataFrame, tracks: Measured
) -> DataFrame:
    """Return the exact `top_k` neighbours of `seeds` by brute-force search over `tracks`."""
    seeds = seeds.withColumn("seed", col("track_uri"))
    queries = query.for_each(seeds.select("seed", "embedding"))
    excluded = seeds.select("seed", "track_uri")
    return rank_tracks(queries, tracks, excluded, probabilities=False)


@dataclass(frozen=True)
class _Index:
    """IVF index of the non-empty cells, each stored as `parts` blocks of bounded size."""

    centres: np.ndarray
    sizes: np.ndarray
    parts: np.ndarray
    stored: StoredBlocks

    @classmethod
    def write(cls, tracks: Measured) -> tuple["_Index", DataFrame]:
        """Build the index over `tracks` and return it with each track's `cell` assignment."""
        spark = tracks.frame.sparkSession
        centroids = _fit_centroids(tracks)

        def assign_centroids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = normalize_rows(to_matrix(batch["embedding"])).astype(float)
                cols = {
                    "centre": _nearest(vectors, centroids, 1)[:, 0],
                    "unit": pack_rows(vectors),
                }
                yield pa.record_batch({"track_uri": batch["track_uri"], **cols})

        schema = "track_uri string, centre int, unit binary"
        assigned = checkpoint(tracks.frame.mapInArrow(assign_centroids, schema))
        centroid_ids, sizes = np.array(
            sorted(assigned.groupBy("centre").count().collect())
        ).T
        cell_bytes = sizes * (tracks.bytes / tracks.rows)
        parts = np.ceil(4 * cell_bytes / limits.BLOCK_BYTES(spark)).astype(int)
        cell_lookup = pa.table(
            {
                "centre": centroid_ids,
                "cell": np.arange(len(centroid_ids)),
                "parts": parts,
            }
        )
        assigned = assigned.join(
            broadcast(spark.createDataFrame(cell_lookup)), "centre"
        )
        block_id = pmod(xxhash64("track_uri"), "parts") * len(centroid_ids) + col(
            "cell"
        )
        rows = assigned.select("track_uri", "unit", block_id.alias(BLOCK_COLUMN))
        stored = StoredBlocks.write(
            rows.repartition(limits.busy_partitions(spark), BLOCK_COLUMN)
        )
        return cls(centroids[centroid_ids], sizes, parts, stored), assigned.select(
            "track_uri", "cell"
        )

    def reach_for(self, calibration_df: DataFrame) -> int:
        """Return the `nprobe` for a `TARGET_RECALL` fraction of rows to probe their `cell`."""

        def compute_cell_ranks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in _slabs(len(batch), len(self.centres)):
                    scores = (
                        normalize_rows(to_matrix(batch["embedding"][chunk]))
                        @ self.centres.T
                    )
                    target = np.take_along_axis(
                        scores, batch["cell"][chunk].to_numpy()[:, None], 1
                    )
                    yield pa.record_batch({"reach": (scores >= target).sum(axis=1)})

        cell_ranks = calibration_df.mapInArrow(compute_cell_ranks, "reach bigint")
        return cell_ranks.agg(ceil(percentile("reach", TARGET_RECALL))).first()[0] or 0

    def reach_to_fill(self, min_tracks: int) -> int:
        """Return the `nprobe` that covers `min_tracks` tracks even with the smallest cells."""
        return int(np.searchsorted(np.sort(self.sizes).cumsum(), min_tracks)) + 1

    def search(
        self, seeds: DataFrame, n_seeds: int, top_k: int, nprobe: int
    ) -> DataFrame:
        """Return each seed's `top_k` neighbours in its `nprobe` nearest cells, excluding itself."""
        batch_size = math.ceil(_CHUNK_RESULTS / top_k)
        cores = limits.parallelism(seeds.sparkSession)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, batch_size):
                vectors = normalize_rows(to_matrix(batch["embedding"]))
                hits = pa.concat_tables(self._contenders(vectors, top_k + 1, nprobe))
                hits = hits.append_column(
                    "seed", batch["track_uri"].take(hits["owner"])
                )
                hits = hits.filter(pc.not_equal(hits["seed"], hits["track_uri"]))
                order = [
                    ("owner", "ascending"),
                    ("key", "descending"),
                    ("track_uri", "ascending"),
                ]
                hits = hits.combine_chunks().sort_by(order)
                rank = _rank_within_groups(hits["owner"].to_numpy())
                hits = hits.append_column("rank", [rank]).filter(rank <= top_k)
                yield from hits.select(
                    ["seed", "rank", "track_uri", "cosine"]
                ).to_batches(10_000)

        partitioned = seeds.repartition(
            cores * math.ceil(1.1 * n_seeds / batch_size / cores), "track_uri"
        )
        return partitioned.mapInArrow(
            search_partition,
            "seed string, rank bigint, track_uri string, cosine double",
        )

    def _contenders(
        self, vectors: np.ndarray, k: int, nprobe: int
    ) -> Iterator[pa.Table]:
        """Yield the top `k` tracks per query vector (`owner`), plus some ties at the cutoff."""
        top_keys = np.full((len(vectors), k), -np.inf)
        candidates = []
        for uris, query_ids, cosines in self._scores(vectors, nprobe):
            meets_cutoff = (
                cosines.max(axis=1).round(TIE_DECIMALS) >= top_keys[query_ids, 0]
            )
            query_ids = query_ids[meets_cutoff]
            cosines = cosines[meets_cutoff]
            keys = cosines.round(TIE_DECIMALS)
            top_keys[query_ids] = np.partition(
                np.hstack([top_keys[query_ids], keys]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(keys >= top_keys[query_ids, :1])
            selected = np.lexsort((-keys[rows, columns], rows))[
                _rank_within_groups(rows) <= k
            ]
            idx = rows[selected], columns[selected]
            data = {
                "owner": query_ids[idx[0]],
                "key": keys[idx],
                "cosine": cosines[idx].clip(-1, 1),
            }
            candidates.append(pa.table({"track_uri": uris.take(idx[1]), **data}))
        for table in candidates:
            yield table.filter(
                table["key"].to_numpy() >= top_keys[table["owner"].to_numpy(), 0]
            )

    def _scores(
        self, vectors: np.ndarray, nprobe: int
    ) -> Iterator[tuple[pa.ChunkedArray, np.ndarray, np.ndarray]]:
        """Yield `(uris, query_ids, cosines)` chunks per probed block, with tracks in URI order."""
        for cell, indices in group_indices_by_value(
            _nearest(vectors, self.centres, nprobe).ravel()
        ):
            query_ids = indices // nprobe
            for part in range(self.parts[cell]):
                if block := self.stored.read(part * len(self.centres) + cell):
                    block = block.sort_by("track_uri")
                    matrix = unpack_rows(block["unit"], np.float64).T
                    for chunk in _slabs(len(query_ids), len(block)):
                        yield block["track_uri"], query_ids[chunk], vectors[
                            query_ids[chunk]
                        ] @ matrix


def _fit_centroids(tracks: Measured) -> np.ndarray:
    """Fit normalized k-means centroids, capped in number so they can be sent to every task."""
    max_k = limits.BLOCK_BYTES(tracks.frame.sparkSession) // (
        32 * tracks.widths["embedding"]
    )
    k = max(min(math.isqrt(tracks.rows), max_k), 2)
    sample = _sample_by_hash(
        tracks.frame, tracks.rows, k * _FITTED_TRACKS_PER_CELL, "centre"
    )
    k_means = KMeans(k=k, maxIter=KMEANS_ITERATIONS, initMode="random", seed=SEED)
    model = k_means.fit(
        sample.select(array_to_vector(unit("embedding")).alias("features"))
    )
    return normalize_rows(np.array(model.clusterCenters()))


def _sample_by_hash(
    tracks: DataFrame, n_rows: int, sample_size: int, salt: str
) -> DataFrame:
    return tracks.filter(pmod(xxhash64(lit(salt), "track_uri"), n_rows) < sample_size)


def _nearest(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, in arbitrary order."""
    nearest = np.empty((len(vectors), k), np.int32)
    for chunk in _slabs(len(vectors), len(centroids)):
        nearest[chunk] = np.argpartition(-vectors[chunk] @ centroids.T, k - 1, axis=1)[
            :, :k
        ]
    return nearest


def _slabs(n_rows: int, n_columns: int) -> list[slice]:
    chunk_size = math.ceil(_SLAB_SCORES / n_columns)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers within each group. `group_ids` must be sorted ascending."""
    return np.arange(1, len(group_ids) + 1) - np.searchsorted(group_ids, group_ids)
