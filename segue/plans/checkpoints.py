"""Checkpoints and scratch directories on shared storage that survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from segue.plans.storage import hadoop_path, qualified

_FIELD_BYTES = 8
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, column byte sizes and maximum array lengths."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]
    widths: dict[str, int]

    @property
    def bytes(self) -> int:
        """Total size of all columns in bytes."""
        return sum(self.column_bytes.values())

    def is_matrix(self, column: str) -> bool:
        """Return whether all arrays in a numeric array column have the same length."""
        return (
            self.column_bytes[column]
            == self.rows * (self.widths[column] + 1) * _FIELD_BYTES
        )

    def like(self, frame: DataFrame, rows: int) -> "Measured":
        """Estimate statistics for a `frame` of at most `rows` similar rows without computing it."""
        sizes = {
            name: size * rows // max(self.rows, 1)
            for name, size in self.column_bytes.items()
        }
        return Measured(frame, rows, sizes, self.widths)


class StagedTable(NamedTuple):
    """A scratch table and its row count."""

    frame: DataFrame
    rows: int


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to one under Hadoop's temp directory.

    The fallback is on the default file system, so a cluster whose default file system is local
    must configure a checkpoint directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        folder = _default_folder(spark)
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{shared_folder(spark)}/segue-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, truncate lineage and delete shuffle files."""
    shared_folder(frame.sparkSession)
    # A query captures the cleanup setting when it is created, and no other caller runs this copy.
    with shuffle_file_cleanup(frame.sparkSession):
        copy_df = frame.select("*")
    return copy_df.checkpoint()


def stage(frame: DataFrame) -> StagedTable:
    """Truncate the lineage of a large `frame` by materializing it as a Parquet table.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown.
    Upstream shuffle files are deleted immediately. The table is kept until the innermost
    `scratch_scope` exits, or until the session ends if no scope is active.
    """
    return _stage_in_scope(_current_scope.get(), frame)


def stage_sorted(frame: DataFrame, *order: str) -> DataFrame:
    """Like `stage`, but use zstd and sort partitions by `order` to compress repeated values."""
    sorted_df = frame.sortWithinPartitions(*order) if order else frame
    return _write_scratch_table(_current_scope.get(), sorted_df, compression="zstd")


def stage_result_compressed(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Like `stage_result`, but use zstd for a higher compression ratio."""
    outer_scope = _current_scope.get()
    with scratch_scope():
        return _write_scratch_table(outer_scope, build_df(), compression="zstd")


def stage_result(build_df: Callable[[], DataFrame]) -> StagedTable:
    """Stage the result of `build_df` and delete any intermediate tables it staged."""
    outer_scope = _current_scope.get()
    with scratch_scope():
        return _stage_in_scope(outer_scope, build_df())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables this thread stages inside the block on exit, even after an error."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def register_cleanup(cleanup: Callable[[], None]) -> None:
    """Register `cleanup` to run when the innermost `scratch_scope` exits, if one is active."""
    if scope := _current_scope.get():
        scope.callback(cleanup)


def release(spark: SparkSession, folder: str) -> None:
    """Delete a scratch table before the session ends. Do nothing for any other directory."""
    filesystem, path = hadoop_path(spark, folder)
    # Only tables written by this run are registered for deletion on exit.
    if filesystem.cancelDeleteOnExit(path):
        filesystem.delete(path, True)


def measure(
    frame: DataFrame | Measured,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> Measured:
    """Materialize `frame` (as a checkpoint by default) and collect statistics in the same pass."""
    if isinstance(frame, Measured):
        return frame
    fields = frame.schema.fields
    array_columns = [
        field.name for field in fields if isinstance(field.dataType, ArrayType)
    ]
    metrics = ["count(*) AS rows"]
    metrics += [
        f"sum({_byte_size_sql(f'`{f.name}`', f.dataType)}) AS `bytes_{f.name}`"
        for f in fields
    ]
    metrics += [
        f"max(array_size(`{name}`)) AS `width_{name}`" for name in array_columns
    ]
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, *map(F.expr, metrics)))
    stats = {name: value or 0 for name, value in observation.get.items()}
    return Measured(
        materialized_df,
        stats["rows"],
        {name: stats[f"bytes_{name}"] for name in frame.columns},
        {name: stats[f"width_{name}"] for name in array_columns},
    )


def _stage_in_scope(scope: ExitStack | None, frame: DataFrame) -> StagedTable:
    observation = Observation()
    staged_df = _write_scratch_table(
        scope, frame.observe(observation, count("*").alias("rows"))
    )
    return StagedTable(staged_df, observation.get["rows"])


def _write_scratch_table(
    scope: ExitStack | None, frame: DataFrame, **options: str
) -> DataFrame:
    spark = frame.sparkSession
    folder = scratch_folder(spark)
    with shuffle_file_cleanup(spark):
        frame.write.options(**options).parquet(folder)
    filesystem, path = hadoop_path(spark, folder)
    filesystem.deleteOnExit(path)
    if scope:
        scope.callback(release, spark, folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make queries created in the block delete shuffle files on completion instead of at GC."""
    was_disabled = spark.conf.get(_DROP_SHUFFLE_FILES).lower() != "true"
    if was_disabled:
        spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        # Only the caller that enabled the setting resets it, so concurrent threads can't leak it.
        if was_disabled:
            spark.conf.set(_DROP_SHUFFLE_FILES, "false")


def _default_folder(spark: SparkSession) -> str:
    return qualified(
        spark, f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/segue"
    )


def _byte_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of `expr` in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        size_sql = " + ".join(
            _byte_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in dtype.fields
        )
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size_sql = f"array_size({expr}) * {_FIELD_BYTES}"
    elif isinstance(dtype, ArrayType):
        size_sql = f"aggregate({expr}, 0, (n, item) -> n + {_byte_size_sql('item', dtype.elementType)})"
    else:
        return str(_FIELD_BYTES)
    return f"coalesce({size_sql}, 0) + {_FIELD_BYTES}"
