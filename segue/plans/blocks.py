"""Write a side input to shared storage once, in blocks that each task reads directly."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segue.plans.checkpoints import release, scratch_folder
from segue.plans.storage import arrow_path, hadoop_path, qualified

BLOCK_COLUMN = "_block"

# Vectors do not benefit from compression or dictionary encoding.
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_READ_ROWS = 8192
_READ_BYTES = 1 << 20

Loaded = TypeVar("Loaded")


@dataclass(frozen=True)
class StoredBlocks:
    """A session-scoped temporary table on shared storage, partitioned by `BLOCK_COLUMN`."""

    _folder: str

    @classmethod
    def write(cls, df: DataFrame) -> "StoredBlocks":
        """Write `df` without repartitioning. Callers must limit the size of blocks read in full."""
        spark = df.sparkSession
        folder = qualified(spark, scratch_folder(spark))
        df.write.options(**_UNCOMPRESSED_OPTIONS).partitionBy(BLOCK_COLUMN).parquet(
            folder
        )
        filesystem, path = hadoop_path(spark, folder)
        filesystem.deleteOnExit(path)
        return cls(folder)

    def read(self, block: int, columns: list[str] | None = None) -> pa.Table | None:
        """Read one block into memory, or return `None` if it is empty. For use on executors."""
        batches = list(self.scan(block, columns))
        return pa.Table.from_batches(batches) if batches else None

    def scan(
        self, block: int, columns: list[str] | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Stream one block as record batches, so it need not fit in memory."""
        filesystem, path = arrow_path(self._folder)
        selector = fs.FileSelector(
            f"{path}/{BLOCK_COLUMN}={block}", allow_not_found=True
        )
        file_paths = sorted(
            f.path
            for f in filesystem.get_file_info(selector)
            if f.extension == "parquet"
        )
        if (
            not file_paths
            and filesystem.get_file_info(path).type == fs.FileType.NotFound
        ):
            raise FileNotFoundError(
                f"This executor cannot see the shared folder {self._folder}"
            )
        for file_path in file_paths:
            # Decoding a whole file at once uses several times its size in memory.
            options = {
                "filesystem": filesystem,
                "buffer_size": _READ_BYTES,
                "pre_buffer": False,
            }
            with pq.ParquetFile(file_path, **options) as file:
                yield from file.iter_batches(
                    _READ_ROWS, columns=columns, use_threads=False
                )

    def map(
        self,
        streamed: DataFrame,
        load: Callable[[pa.Table], Loaded],
        work: Callable[[Loaded, pa.RecordBatch], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Call `work(load(block_table), batch)` on the batches of `streamed` for each block.

        `streamed` is not repartitioned, and rows that reference an empty block are skipped.
        Each task keeps one loaded block in memory at a time and releases its source table.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, block_batches in group_by_block(batches):
                if block_table := self.read(block):
                    loaded = load(block_table)
                    del block_table
                    pa.default_memory_pool().release_unused()
                    for batch in block_batches:
                        yield from work(loaded, batch)
                    del loaded

        return streamed.sortWithinPartitions(BLOCK_COLUMN).mapInArrow(
            process_partition, schema
        )

    def drop(self, spark: SparkSession) -> None:
        """Release the table's storage before the session ends."""
        release(spark, self._folder)


def map_range(
    spark: SparkSession,
    num_tasks: int,
    work: Callable[[int], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call `work` for each index in `range(num_tasks)`, using one task per index.

    `work` yields the output batches as dictionaries of columns.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from map(pa.record_batch, work(index))

    return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        process_partition, schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    num_partitions: int,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition `df` by `key` into `num_partitions` and apply `work` to each group."""
    return (
        df.repartitionById(num_partitions, key).groupBy(key).applyInArrow(work, schema)
    )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup `batches` into contiguous tables of `batch_size` rows. The last may be shorter."""
    buffer, remaining = [], batch_size

    def flush() -> pa.Table:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        return table

    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                remaining = batch_size
                yield flush()
    if buffer:
        yield flush()


def group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each block id with its batches. The input must be sorted by `BLOCK_COLUMN`."""
    for block, slices in groupby(_stretches(batches), itemgetter(0)):
        yield block, map(itemgetter(1), slices)


def _stretches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches at block boundaries, yielding `(block, slice)` pairs."""
    for batch in batches:
        blocks, starts = np.unique(batch[BLOCK_COLUMN].to_numpy(), return_index=True)
        for block, (start, end) in zip(
            blocks.tolist(), pairwise([*starts, len(batch)])
        ):
            yield block, batch.drop_columns(BLOCK_COLUMN)[start:end]
