"""The Lanczos basis for the decomposition, with one element per track, kept on shared storage.

Each pass appends one table, partitioned by track block; earlier tables are not rewritten.
Linear transforms are recorded lazily, and each task replays them on its own block until the next
pass materializes the result. Only small inner-product matrices are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, xxhash64

from segue.functions.matrices import from_npy, to_list_array, to_matrix, to_npy
from segue.models.lanczos import MAX_BLOCKS
from segue.models.tiled_matrix import Layout, Shape, TiledMatrix, load_vectors
from segue.plans.blocks import BLOCK_COLUMN, StoredBlocks, map_groups, map_range
from segue.plans.checkpoints import stage

# Number of partial inner products summed at each node of the tree aggregation.
_FAN_IN = 64

_URIS_SCHEMA = f"{BLOCK_COLUMN} bigint, uris array<string>"


@dataclass(frozen=True)
class _BlockAssemblyPlan:
    """The steps a task follows to assemble its block of the basis.

    The leading vectors of each `settled` table are stacked with the `product` of the last pass,
    then the transforms in `mixes` are applied in order. They must be applied separately: combined
    into one matrix, they would not correct each other's rounding errors.
    """

    tracks: StoredBlocks
    settled: tuple[tuple[StoredBlocks, int], ...]
    product: StoredBlocks | None = None
    mixes: tuple[tuple[int, np.ndarray], ...] = ()

    def uris(self, block: int) -> pa.Array | None:
        stored = self.tracks.read(block, ["uris"])
        return stored and stored["uris"][0].values

    def vectors(self, block: int) -> np.ndarray:
        parts = [
            load_vectors(table, block)[:num_used] for table, num_used in self.settled
        ]
        if self.product:
            parts.append(load_vectors(self.product, block))
        vectors = np.vstack(parts)
        for num_retained, transform in self.mixes:
            vectors = np.vstack([vectors[:num_retained], transform.T @ vectors])
        return vectors


class StoredBasis:
    """A `lanczos.Basis` for A^T A, with A given by `entries`: `playlist_id, track_uri, strength`.

    The rows of A are the distinct `playlists` and its columns are the distinct tracks in `held`.
    The basis starts with `width` vectors, capped at the number of tracks. These initial vectors
    depend only on the track URIs, not on how the tracks are partitioned.
    """

    def __init__(
        self,
        entries: DataFrame,
        playlists: DataFrame,
        held: DataFrame,
        shape: Shape,
        width: int,
        seed: int,
    ):
        def pack_initial_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("track_uri")
            uris = pa.ListArray.from_arrays(
                [0, len(block)], block["track_uri"].combine_chunks()
            )
            vectors = to_npy(to_matrix(block["vector"]).T)
            return pa.table(
                {
                    BLOCK_COLUMN: block[BLOCK_COLUMN][:1],
                    "uris": uris,
                    "vectors": [vectors],
                }
            )

        def read_uris(block: int) -> Iterator[dict]:
            if stored := initial_blocks.read(block, ["uris"]):
                yield {BLOCK_COLUMN: [block], "uris": stored["uris"].combine_chunks()}

        self.width = width = min(width, shape.tracks)
        layout = Layout.of(entries.sparkSession, shape, width, width * MAX_BLOCKS)
        random_vector = F.transform(
            sequence(lit(1), lit(width)),
            lambda position: xxhash64(lit(seed), "track_uri", position) / 2.0**63,
        )
        tracks = held.select(
            "track_uri",
            random_vector.alias("vector"),
            layout.block().alias(BLOCK_COLUMN),
        )
        schema = f"{BLOCK_COLUMN} int, uris array<string>, vectors binary"
        initial_blocks = StoredBlocks.write(
            map_groups(tracks, BLOCK_COLUMN, layout.blocks, pack_initial_block, schema)
        )
        self._spark = entries.sparkSession
        self._size = width
        # Store the URIs separately: they are needed throughout, the initial vectors for one pass.
        uris = map_range(self._spark, layout.blocks, read_uris, _URIS_SCHEMA)
        self._recipe = _BlockAssemblyPlan(
            StoredBlocks.write(uris), ((initial_blocks, width),)
        )
        self._matrix = TiledMatrix.write(entries, playlists, layout, self._recipe.uris)

    def extend(self, width: int) -> None:
        plan = self._recipe
        num_unchanged = min(num_retained for num_retained, _ in plan.mixes)

        def compute_changed_vectors(block: int) -> Iterator[dict]:
            yield {
                BLOCK_COLUMN: [block],
                "vectors": [to_npy(plan.vectors(block)[num_unchanged:])],
            }

        materialized = StoredBlocks.write(
            self._each_block(
                compute_changed_vectors, f"{BLOCK_COLUMN} bigint, vectors binary"
            )
        )
        tables = (
            *self._keep_leading(num_unchanged),
            (materialized, self._size - num_unchanged),
        )
        product = self._matrix.gram_product(
            self._spark, lambda block: load_vectors(materialized, block)[-width:]
        )
        self._recipe, self._size = (
            _BlockAssemblyPlan(plan.tracks, tables, product),
            self._size + width,
        )

    def overlaps(self, width: int) -> np.ndarray:
        plan = self._recipe
        num_partials = self._matrix.layout.blocks

        def compute_inner_products(block: int) -> Iterator[dict]:
            vectors = plan.vectors(block)
            yield {
                "branch": np.int32([block]),
                "terms": [to_npy(vectors @ vectors[-width:].T)],
            }

        def sum_partials(group: pa.Table) -> pa.Table:
            total = sum(map(from_npy, group["terms"]))
            return pa.table({"branch": group["branch"][:1], "terms": [to_npy(total)]})

        schema = "branch int, terms binary"
        partials = self._each_block(compute_inner_products, schema)
        while num_partials > _FAN_IN:
            num_partials = -(-num_partials // _FAN_IN)
            partials = partials.withColumn("branch", col("branch") % num_partials)
            partials = map_groups(
                partials, "branch", num_partials, sum_partials, schema
            )
        return sum(map(from_npy, partials.toArrow()["terms"]))

    def recombine(self, num_retained: int, transform: np.ndarray) -> None:
        self._recipe = replace(
            self._recipe, mixes=(*self._recipe.mixes, (num_retained, transform))
        )
        self._size = num_retained + transform.shape[1]

    def finish(self) -> DataFrame:
        """Drop the matrix and intermediate tables, and return the basis as `track_uri, vector`."""
        plan = self._recipe

        def block_to_rows(block: int) -> Iterator[dict]:
            yield {
                "track_uri": plan.uris(block),
                "vector": to_list_array(plan.vectors(block).T),
            }

        basis_df = stage(
            self._each_block(block_to_rows, "track_uri string, vector array<double>")
        ).frame
        self._keep_leading(0)
        for table in (plan.tracks, self._matrix.tiles):
            table.drop(self._spark)
        return basis_df

    def _each_block(
        self, work: Callable[[int], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Apply `work` to each non-empty block."""
        read_uris = self._recipe.uris
        num_blocks = self._matrix.layout.blocks
        return map_range(
            self._spark,
            num_blocks,
            lambda block: work(block) if read_uris(block) else (),
            schema,
        )

    def _keep_leading(self, num_vectors: int) -> list[tuple[StoredBlocks, int]]:
        """Return the tables that contain the first `num_vectors` vectors, and drop the rest."""
        if self._recipe.product:
            self._recipe.product.drop(self._spark)
        retained_tables = []
        for table, num_used in self._recipe.settled:
            if num_vectors > 0:
                retained_tables.append((table, min(num_used, num_vectors)))
            else:
                table.drop(self._spark)
            num_vectors -= num_used
        return retained_tables
