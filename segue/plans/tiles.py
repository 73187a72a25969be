"""A cogroup that buffers one side in memory and streams the other in batches."""

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright
from pyspark.sql.types import ArrayType, StructType

TILE_COLUMN = "_tile"

TileWork = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class _TileSegment(NamedTuple):
    tile: int
    streamed: bool
    rows: pa.RecordBatch


def map_tiles(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    num_partitions: int,
    work: TileWork,
    schema: StructType | str,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Call `work(buffered_table, streamed_batches)` for every tile that has rows on both sides.

    Both DataFrames have zero-based tile IDs in `TILE_COLUMN`, and tiles are assigned round-robin
    to `num_partitions` partitions. The caller must bound the buffered rows per tile. Unlike with
    `cogroup`, the streamed rows and the output are processed in batches and may be of any size.
    `combine` is applied to the output of all tiles in a partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, segments in groupby(_stretches(batches), lambda segment: segment.tile):
            buffered_batches = []
            for segment in segments:
                if not segment.streamed:
                    buffered_batches.append(segment.rows)
                elif buffered_batches:
                    streamed_batches = chain([segment.rows], (s.rows for s in segments))
                    yield from work(
                        pa.Table.from_batches(buffered_batches), streamed_batches
                    )

    position_sql = f"bigint({TILE_COLUMN}) * 2"
    return (
        buffered_df.selectExpr(
            position_sql,
            _pack_struct_sql(buffered_df),
            _placeholder_row_sql(streamed_df),
        )
        .union(
            streamed_df.selectExpr(
                f"{position_sql} + 1",
                _placeholder_row_sql(buffered_df),
                _pack_struct_sql(streamed_df),
            )
        )
        .toDF("position", "resident", "streamed")
        .repartitionById(
            num_partitions, pmod(shiftright("position", 1), num_partitions).cast("int")
        )
        .sortWithinPartitions("position")
        .mapInArrow(lambda batches: combine(process_partition(batches)), schema)
    )


def _pack_struct_sql(df: DataFrame) -> str:
    return f"struct({', '.join(f'`{name}`' for name in df.columns if name != TILE_COLUMN)})"


def _placeholder_row_sql(df: DataFrame) -> str:
    """Build SQL for a placeholder struct.

    Array fields are empty rather than null, as runs of null arrays convert to Arrow slowly.
    """
    fields = [
        f"cast({'array()' if isinstance(field.dataType, ArrayType) else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in df.schema.fields
        if field.name != TILE_COLUMN
    ]
    return f"struct({', '.join(fields)})"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileSegment]:
    """Split sorted batches into segments wherever the tile or input side changes."""
    for batch in batches:
        positions = batch["position"].to_numpy()
        starts = np.flatnonzero(np.diff(positions, prepend=-1))
        for start, end in pairwise([*starts, len(positions)]):
            tile_id, is_streamed = divmod(int(positions[start]), 2)
            rows = batch["streamed" if is_streamed else "resident"][start:end]
            yield _TileSegment(
                tile_id, bool(is_streamed), pa.RecordBatch.from_struct_array(rows)
            )
