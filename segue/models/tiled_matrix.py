"""Tiled storage for the count matrix A, and multiplication of A^T A by a batch of vectors.

The matrix is shuffled once into stored tiles. Tracks are hash-partitioned into *blocks* and
playlists into *bands*. A tile holds the entries of one band and one block, so neither a very large
playlist nor a track that appears in every playlist is ever loaded in full.

A multiplication takes two stages and no shuffle: each band sums the products of its tiles with the
blocks' vectors, then each block does the same with the bands' sums. It writes one row of sums per
playlist and one per track, regardless of the number of entries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, pmod, sort_array, xxhash64

from segue.functions.matrices import scatter_add_weighted, from_npy, to_npy
from segue.plans import limits
from segue.plans.blocks import BLOCK_COLUMN, StoredBlocks, map_groups, map_range

# Minimum number of entries that justifies a separate task.
_MIN_TASK_ENTRIES = 100_000

# Memory used per entry while its tile is being packed.
_ENTRY_BYTES = 256


class Shape(NamedTuple):
    """Counts of playlists, tracks with interactions, and matrix entries."""

    playlists: int
    tracks: int
    entries: int


@dataclass(frozen=True)
class Layout:
    """Counts of track blocks, playlist bands, multiplication tasks and tile-packing tasks."""

    blocks: int
    bands: int
    tasks: int
    packers: int

    @classmethod
    def of(
        cls, spark: SparkSession, shape: Shape, width: int, max_vectors: int
    ) -> "Layout":
        """Choose a layout that fits the block size limit.

        The limit applies to a tile, a task's sums for `width` vectors, and a block's slice of
        `max_vectors` vectors.
        """
        num_playlists, num_tracks, num_entries = shape
        block_bytes = limits.BLOCK_BYTES(spark)
        parallelism = min(num_entries / _MIN_TASK_ENTRIES, limits.parallelism(spark))
        min_tiles = num_entries * _ENTRY_BYTES / block_bytes
        num_tasks = math.ceil(
            max(
                parallelism,
                math.sqrt(min_tiles),
                max(num_playlists, num_tracks) * width * 8 / block_bytes,
            )
        )
        min_counts = (
            num_tracks * max_vectors * 8 / block_bytes,
            num_playlists * max_vectors * 8 / block_bytes,
            min_tiles,
        )
        num_blocks, num_bands, num_pack_tasks = (
            num_tasks * math.ceil(count / num_tasks) for count in min_counts
        )
        return cls(num_blocks, num_bands, num_tasks, num_pack_tasks)

    def block(self) -> Column:
        """Return the block index for a row's `track_uri`."""
        return pmod(xxhash64("track_uri"), self.blocks).cast("int")

    def band(self) -> Column:
        """Return the band index for a row's `playlist_id`."""
        return pmod(xxhash64("playlist_id"), self.bands).cast("int")


@dataclass(frozen=True)
class TiledMatrix:
    """Sparse matrix stored as tiles, with entries indexed by position within their band and block.

    Entries are sorted by row, so row indices are delta-encoded.
    """

    layout: Layout
    tiles: StoredBlocks

    @classmethod
    def write(
        cls,
        entries: DataFrame,
        playlists: DataFrame,
        layout: Layout,
        get_block_uris: Callable[[int], pa.Array | None],
    ) -> "TiledMatrix":
        """Write the `playlist_id, track_uri, strength` entries of the distinct `playlists` as tiles.

        `get_block_uris` returns a block's track URIs in order. Entries for other tracks are dropped.
        """
        playlists_by_band = playlists.repartitionById(layout.tasks, layout.band())
        sorted_ids = sort_array(collect_list("playlist_id")).alias("ids")
        stored_ids = StoredBlocks.write(
            playlists_by_band.groupBy(layout.band().alias(BLOCK_COLUMN)).agg(sorted_ids)
        )

        def pack_tile(tile: pa.Table) -> pa.Table:
            band, block = divmod(tile[BLOCK_COLUMN][0].as_py(), layout.blocks)
            playlist_ids = stored_ids.read(band)["ids"][0].values
            uris = get_block_uris(block) or pa.array([], "string")
            rows = pc.index_in(tile["playlist_id"], playlist_ids).to_numpy()
            columns = pc.index_in(tile["track_uri"], uris).fill_null(-1).to_numpy()
            order = np.argsort(rows * np.int64(len(uris)) + columns)
            order = order[columns[order] >= 0]
            packed = {
                "shape": [[len(playlist_ids), len(uris)]],
                "steps": [_pack_downcast_ints(np.diff(rows[order], prepend=0))],
                "columns": [_pack_downcast_ints(columns[order])],
                "strength": [
                    _pack_downcast_ints(
                        tile["strength"].to_numpy()[order].astype(np.int64)
                    )
                ],
            }
            return pa.table({BLOCK_COLUMN: tile[BLOCK_COLUMN][:1], **packed})[
                : len(order)
            ]

        tile_id = (layout.band() * layout.blocks + layout.block()).alias(BLOCK_COLUMN)
        tiled_entries = entries.select(
            "playlist_id", "track_uri", "strength", tile_id
        ).dropna()
        schema = f"{BLOCK_COLUMN} int, shape array<bigint>, steps binary, columns binary, strength binary"
        tiles = StoredBlocks.write(
            map_groups(tiled_entries, BLOCK_COLUMN, layout.packers, pack_tile, schema)
        )
        stored_ids.drop(entries.sparkSession)
        return cls(layout, tiles)

    def gram_product(
        self, spark: SparkSession, get_vectors: Callable[[int], np.ndarray]
    ) -> StoredBlocks:
        """Multiply A^T A by the vectors, which `get_vectors` returns as matrix rows for each block."""
        band_sums = self._product(spark, get_vectors, transposed=False)
        product = self._product(
            spark, partial(load_vectors, band_sums), transposed=True
        )
        band_sums.drop(spark)
        return product

    def _product(
        self,
        spark: SparkSession,
        get_vectors: Callable[[int], np.ndarray],
        transposed: bool,
    ) -> StoredBlocks:
        """Compute A times block vectors per band or, if `transposed`, A^T times band vectors per block."""
        layout = self.layout
        axis_order = -1 if transposed else 1
        num_targets, num_sources = (layout.bands, layout.blocks)[::axis_order]

        def multiply(task_id: int) -> Iterator[dict]:
            totals = {}
            get_cached_vectors = lru_cache(1)(get_vectors)
            for source in range(num_sources):
                for target in range(task_id, num_targets, layout.tasks):
                    band, block = (target, source)[::axis_order]
                    if tile := self.tiles.read(band * layout.blocks + block):
                        vectors = get_cached_vectors(source)
                        target_size = tile["shape"][0].as_py()[::axis_order][0]
                        if target not in totals:
                            totals[target] = np.zeros((len(vectors), target_size))
                        rows = from_npy(tile["steps"][0]).cumsum(dtype=np.intp)
                        target_idx, source_idx = (rows, from_npy(tile["columns"][0]))[
                            ::axis_order
                        ]
                        scatter_add_weighted(
                            totals[target],
                            target_idx,
                            vectors,
                            source_idx,
                            from_npy(tile["strength"][0]),
                        )
            for target in sorted(totals):
                yield {BLOCK_COLUMN: [target], "vectors": [to_npy(totals.pop(target))]}

        schema = f"{BLOCK_COLUMN} bigint, vectors binary"
        return StoredBlocks.write(map_range(spark, layout.tasks, multiply, schema))


def load_vectors(table: StoredBlocks, block: int) -> np.ndarray:
    """Load the matrix stored in `table` for one block or band."""
    return from_npy(table.read(block, ["vectors"])["vectors"][0])


def _pack_downcast_ints(values: np.ndarray) -> bytes:
    """Serialize integers to bytes using the smallest dtype that fits all values."""
    bounds = values.min(initial=0), values.max(initial=0)
    return to_npy(values.astype(np.result_type(*map(np.min_scalar_type, bounds))))
