"""Arithmetic on vectors that are referenced by many rows and are too large to broadcast.

A shuffle join would copy a vector onto every matching row, and the next shuffle would move all
those copies. Instead, vectors are stored once in hash-partitioned blocks. Each task processes a
bounded chunk of narrow rows and loads the blocks they reference one at a time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, pmod, struct, when, xxhash64
from pyspark.sql.types import StructType

from segue.functions.matrices import (
    scatter_add_weighted,
    from_npy,
    group_indices_by_value,
    to_list_array,
    to_matrix,
    to_npy,
)
from segue.plans import limits
from segue.plans.blocks import BLOCK_COLUMN, StoredBlocks, rebatch, map_groups
from segue.plans.checkpoints import Measured
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import fits_broadcast
from segue.plans.numbering import large_groups

# Estimated memory per narrow row while its chunk is processed.
_ROW_BYTES = 128
# Ratio of the per-task memory budget to the block size.
_BLOCK_DIVISOR = 8
# Every chunk rereads the blocks. Above this many vectors per row, a join is cheaper.
_MAX_READS_PER_ROW = 16
# Size partitions slightly below one chunk so that few tasks need a second chunk.
_CHUNK_FILL = 0.9


@dataclass(frozen=True)
class VectorBlocks:
    """A block-partitioned table of vector columns and non-vector `labels`, keyed by `on`."""

    stored: StoredBlocks
    count: int
    on: list[str]
    labels: StructType
    widths: dict[str, int]

    @staticmethod
    def suit(vectors: Measured, df: DataFrame, on: Sequence[str]) -> bool:
        """Return whether block lookups are supported for `df` and cheaper than a join."""
        widths, vectors_df = vectors.widths, vectors.frame
        return (
            not fits_broadcast(vectors, vectors_df.columns)
            and vectors.rows
            <= _MAX_READS_PER_ROW * _chunk_rows(vectors_df.sparkSession)
            and sum(widths.values()) > 0
            and all(map(vectors.is_matrix, widths))
            and vectors_df.select(*on).dtypes == df.select(*on).dtypes
        )

    @classmethod
    def write(cls, vectors: Measured, on: Sequence[str]) -> "VectorBlocks":
        """Write `vectors` as hash-partitioned blocks, replacing null elements with zero."""
        vectors_df = vectors.frame
        total_width = sum(vectors.widths.values())
        spark = vectors_df.sparkSession
        label_schema = vectors_df.drop(*vectors.widths).schema
        num_blocks = math.ceil(
            vectors.bytes * _BLOCK_DIVISOR / limits.BLOCK_BYTES(spark)
        )

        def pack_block(block: pa.Table) -> pa.Table:
            values = pc.list_flatten(block["vector"]).fill_null(0).to_numpy()
            labels = pa.ListArray.from_arrays(
                [0, len(block)], block["label"].combine_chunks()
            )
            matrix = to_npy(values.reshape(-1, total_width).T)
            return pa.table(
                {
                    BLOCK_COLUMN: block[BLOCK_COLUMN][:1],
                    "labels": labels,
                    "vectors": [matrix],
                }
            )

        keyed_df = vectors_df.select(
            _block(on, num_blocks),
            struct(*label_schema.names).cast(label_schema.toNullable()).alias("label"),
            concat(*vectors.widths).alias("vector"),
        )
        schema = f"{BLOCK_COLUMN} int, labels array<{label_schema.simpleString()}>, vectors binary"
        packed_df = map_groups(
            keyed_df,
            BLOCK_COLUMN,
            min(num_blocks, limits.busy_partitions(spark)),
            pack_block,
            schema,
        )
        return cls(
            StoredBlocks.write(packed_df),
            num_blocks,
            list(on),
            label_schema,
            vectors.widths,
        )

    def partial_sums(
        self, df: DataFrame, keys: Sequence[str], weight_column: str
    ) -> DataFrame:
        """Compute partial sums of weights and weighted vectors by `keys`, skipping unmatched rows.

        Keys may be columns of `df` or label columns. Most keys produce one row, but a hot key
        produces several, which the caller must aggregate. `df` may be a streaming DataFrame.
        """
        spark = df.sparkSession
        total_width = sum(self.widths.values())
        input_keys = [key for key in keys if key in df.columns]
        label_keys = [key for key in keys if key not in input_keys]
        chunk_rows = _chunk_rows(spark)
        max_groups = math.ceil(limits.BLOCK_BYTES(spark) / 32 / total_width)

        def aggregate_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            block_matches = [
                *self._matches(chunk, [*input_keys, weight_column], label_keys)
            ]
            if not block_matches:
                return
            matches = pa.concat_tables(block_matches)
            group_ids, first_indices = _group_indices(matches, keys)
            block_ids = matches[BLOCK_COLUMN].to_numpy()
            offsets = matches["_place"].to_numpy()
            weights = matches[weight_column].fill_null(0).to_numpy()
            for batch_id, batch_indices in group_indices_by_value(
                group_ids // max_groups
            ):
                result = matches.select(keys).take(
                    first_indices[batch_id * max_groups :][:max_groups]
                )
                vector_sums = np.zeros((total_width, len(result)))
                weight_sums = np.zeros(len(result), weights.dtype)
                np.add.at(
                    weight_sums,
                    group_ids[batch_indices] % max_groups,
                    weights[batch_indices],
                )
                for block, local_indices in group_indices_by_value(
                    block_ids[batch_indices]
                ):
                    indices = batch_indices[local_indices]
                    vectors = self._vectors(block)
                    scatter_add_weighted(
                        vector_sums,
                        group_ids[indices] % max_groups,
                        vectors,
                        offsets[indices],
                        weights[indices],
                    )
                result = result.append_column(weight_column, [weight_sums])
                columns = np.split(vector_sums, list(accumulate(self.widths.values())))
                for name, column in zip(self.widths, columns):
                    result = result.append_column(name, to_list_array(column.T))
                yield from result.to_batches(10_000)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in map(aggregate_chunk, rebatch(batches, chunk_rows)):
                yield from results

        sum_type = df.select(F.sum(weight_column)).schema[0].dataType
        narrow_df = df.select(
            *dict.fromkeys([*input_keys, *self.on]),
            col(weight_column).cast(sum_type),
            _block(self.on, self.count),
        )
        fields = {field.name: field for field in [*self.labels, *narrow_df.schema]}
        prefix_ddl = (
            StructType([fields[name] for name in [*keys, weight_column]])
            .toNullable()
            .toDDL()
        )
        schema = ", ".join(
            [prefix_ddl, *[f"`{name}` array<double>" for name in self.widths]]
        )
        return _repartition_by_keys(narrow_df, input_keys, chunk_rows).mapInArrow(
            process_partition, schema
        )

    def inner_products(
        self, df: DataFrame, vector_column: str, output_column: str
    ) -> DataFrame:
        """Compute the dot product of each row's `vector_column` with its stored vector.

        `output_column` replaces `vector_column`. Rows without a stored vector are dropped.
        """
        passthrough_schema = df.drop(vector_column).schema
        chunk_rows = _chunk_rows(df.sparkSession, 8 * sum(self.widths.values()))

        def compute_dot_products(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            input_vectors = to_matrix(chunk[vector_column].chunk(0))
            indexed_chunk = chunk.drop_columns(vector_column).append_column(
                "_row", [np.arange(len(chunk))]
            )
            for matches in self._matches(
                indexed_chunk, [*passthrough_schema.names, "_row"], []
            ):
                stored_vectors = self._vectors(matches[BLOCK_COLUMN][0].as_py()).take(
                    matches["_place"], axis=1
                )
                products = np.einsum(
                    "ij,ji->i",
                    input_vectors[matches["_row"].to_numpy()],
                    stored_vectors,
                )
                yield from matches.select(passthrough_schema.names).append_column(
                    output_column, [products]
                ).to_batches()

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in map(compute_dot_products, rebatch(batches, chunk_rows)):
                yield from results

        keyed_df = df.select("*", _block(self.on, self.count))
        return keyed_df.mapInArrow(
            process_partition,
            f"{passthrough_schema.toNullable().toDDL()}, `{output_column}` double",
        )

    def _matches(
        self, chunk: pa.Table, input_columns: list[str], label_columns: list[str]
    ) -> Iterator[pa.Table]:
        """Join `chunk` to each block, yielding the given columns, block ID and vector offset."""
        for block, indices in group_indices_by_value(chunk[BLOCK_COLUMN].to_numpy()):
            block_table = self.stored.read(block, ["labels"])
            if block_table:
                labels = pa.Table.from_struct_array(block_table["labels"][0].values)
                labels = labels.append_column(
                    "_place", [np.arange(len(labels), dtype=np.int32)]
                )
                joined = labels.join(
                    chunk.take(indices), self.on, None, "inner", use_threads=False
                )
                if joined:
                    yield joined.select(
                        [*input_columns, *label_columns, BLOCK_COLUMN, "_place"]
                    )

    def _vectors(self, block: int) -> np.ndarray:
        """Load a block as a matrix with one vector per column."""
        return from_npy(self.stored.read(block, ["vectors"])["vectors"][0])


def _chunk_rows(spark: SparkSession, extra_bytes: int = 0) -> int:
    return math.ceil(limits.BLOCK_BYTES(spark) / (_ROW_BYTES + extra_bytes))


def _block(on: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*on), num_blocks).cast("int").alias(BLOCK_COLUMN)


def _repartition_by_keys(df: DataFrame, keys: list[str], chunk_rows: int) -> DataFrame:
    """Repartition by `keys`, salting hot keys with the block ID.

    Streaming input is not salted because its keys cannot be counted up front.
    """
    num_cores = limits.parallelism(df.sparkSession)
    if df.isStreaming:
        return df.repartition(num_cores, xxhash64(*keys))
    row_count, hot_key_hashes = run_concurrently(
        df.sparkSession, df.count, lambda: large_groups(df, keys)
    )
    num_partitions = num_cores * max(
        math.ceil(row_count / chunk_rows / _CHUNK_FILL / num_cores), 1
    )
    return df.repartition(
        num_partitions,
        *keys,
        when(xxhash64(*keys).isin(hot_key_hashes), col(BLOCK_COLUMN)),
    )


def _group_indices(
    table: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and the index of each group's first row."""
    group_ids = np.zeros(len(table), np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode("encode")
        combined_codes = (
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        _, first_indices, group_ids = np.unique(
            combined_codes, return_index=True, return_inverse=True
        )
    return group_ids, first_indices
