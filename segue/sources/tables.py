"""Versioned output tables with atomic writes.

Each write is an ordinary Spark write to a new numbered directory, and is committed once Spark
creates its `_SUCCESS` marker. Nothing is overwritten or deleted, so readers always see a consistent
snapshot. A write may have a label, and repeating the latest label is a no-op, which makes retries
idempotent. A table supports only one writer at a time.
"""

import dataclasses
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from segue.plans import limits
from segue.plans.checkpoints import shuffle_file_cleanup
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.plans.storage import hadoop_path

_FULL = "full"
_APPEND = "append"
_MERGED = "merged"
_UPSERT = "upsert"
_APPENDS_PER_MERGE = 16
_UPSERTS_BEFORE_COMPACTION = 16
# Approximate broadcast size of one changed key.
_KEY_BYTES = 128
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    def is_merged_at(self, number: int) -> bool:
        """Return whether the compaction after write `number` includes this version."""
        span = 1
        while number % (span * _APPENDS_PER_MERGE) == 0:
            span *= _APPENDS_PER_MERGE
        return self.kind != _FULL and self.number > number - span


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table in `folder` that supports upserts if it has `keys`, and appends otherwise.

    Use `partition_by` only for tables written exclusively with `replace`. Setting `one_row_per_key`
    declares that there is no key skew, so reads after large upserts can use a single shuffle.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    schema: StructType | str | None = None
    one_row_per_key: bool = False

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        versions = self._versions()
        return versions[-1].label if versions else None

    def paths(self) -> list[str]:
        """Return the directories in the current snapshot. All others in `folder` are obsolete."""
        return [version.path for version in self._versions()]

    def read(self) -> DataFrame:
        """Read the current snapshot. Requires a declared `schema` before the first write."""
        versions = self._versions()
        if not versions and self.schema:
            return self.spark.createDataFrame([], self.schema)
        if not versions:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        base_paths = [version.path for version in versions if version.kind != _UPSERT]
        upsert_paths = [version.path for version in versions if version.kind == _UPSERT]
        if not upsert_paths:
            return self._load(base_paths)
        df = changes = self.spark.read.parquet(*upsert_paths)
        if base_paths:
            df = self._load(base_paths).unionByName(changes, allowMissingColumns=True)
        return (
            self._with_latest(df, changes)
            .filter(
                col("_version").eqNullSafe(col("_latest")) & col("_cleared").isNull()
            )
            .select(df.drop("_version", "_cleared").columns)
        )

    def replace(self, df: DataFrame, label: str = "") -> "Table":
        """Replace the table's contents with `df`."""
        self._commit(df, _FULL, label)
        return dataclasses.replace(self, schema=self.schema or df.schema)

    def append(self, df: DataFrame, label: str = "") -> "Table":
        """Append `df` to the table.

        Appends are periodically compacted in tiers, so both the number of directories to read and
        the write amplification grow logarithmically with the number of appends.
        """
        if self.keys:
            raise ValueError("A table with keys takes upserts, not appends")
        versions = self._commit(df, _APPEND, label)._versions()
        number = versions[-1].number
        paths_to_compact = [
            version.path for version in versions if version.is_merged_at(number)
        ]
        if len(paths_to_compact) > 1:
            self._save(self._load(paths_to_compact), self._path(number, _MERGED, label))
        return self

    def upsert(
        self, df: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> "Table":
        """Replace all stored rows for the keys in `df`, and delete those for the keys in `clear`.

        Only the changes are written. They are periodically compacted into a full version.
        """
        if not self.keys:
            raise ValueError("A table needs keys to take upserts")
        deleted_keys = (df.limit(0) if clear is None else clear).select(*self.keys)
        changes = df.unionByName(
            deleted_keys.withColumn("_cleared", lit(True)), allowMissingColumns=True
        )
        versions = self._commit(changes, _UPSERT, label)._versions()
        if len(versions) > _UPSERTS_BEFORE_COMPACTION:
            self._save(self.read(), self._path(versions[-1].number + 1, _FULL, label))
        return self

    def _with_latest(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        """Add a `_latest` column with the last version that changed each row's key, if any."""
        max_broadcast_keys = limits.BROADCAST_BYTES(self.spark) / _KEY_BYTES
        if self.one_row_per_key and changes.count() > max_broadcast_keys:
            key_window = Window.partitionBy(*self.keys)
            return df.withColumn("_latest", F.max("_version").over(key_window))
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*self.keys).alias("_key")
        latest_versions = changes.groupBy(join_key).agg(
            F.max("_version").alias("_latest")
        )
        return lookup(df.select("*", join_key), latest_versions, ["_key"], "left")

    def _commit(self, df: DataFrame, kind: str, label: str) -> "Table":
        if label and not label.isidentifier():
            raise ValueError(f"A label is a plain name, such as batch_7, not {label!r}")
        versions = self._versions()
        if not (label and versions and versions[-1].label == label):
            number = versions[-1].number + 1 if versions else 1
            if kind == _UPSERT:
                df = df.withColumn("_version", lit(number))
            self._save(df, self._path(number, kind, label))
        return self

    def _path(self, number: int, kind: str, label: str) -> str:
        return f"{self.folder}/{number:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"

    def _versions(self) -> list[_Version]:
        """List the active committed versions from the last full version onward, oldest first."""
        fs, pattern = hadoop_path(self.spark, f"{self.folder}/*-*-*-*/_SUCCESS")
        versions = []
        for path in sorted(
            m.getPath().getParent().toString() for m in fs.globStatus(pattern)
        ):
            number, kind, label, _ = path.rsplit("/", 1)[1].split("-")
            if kind == _FULL:
                versions.clear()
            elif kind == _MERGED:
                versions = [
                    old for old in versions if not old.is_merged_at(int(number))
                ]
            versions.append(_Version(int(number), kind, label, path))
        return versions

    def _save(self, df: DataFrame, path: str) -> None:
        with shuffle_file_cleanup(df.sparkSession):
            df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
                *self.partition_by
            ).parquet(path)

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)


class CsvTable(Table):
    """A report table with a declared `schema`, stored as CSV files with a header."""

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.hint("rebalance", *self.partition_by).write.options(
            **_SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy(*self.partition_by).csv(path, header=True, escape='"')

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.csv(paths, schema=self.schema, header=True, escape='"')


def replace_tables(folder: str, contents: Mapping[str, DataFrame]) -> dict[str, Table]:
    """Replace several tables under `folder` concurrently."""
    spark = next(iter(contents.values())).sparkSession
    tables = {name: Table(spark, f"{folder}/{name}") for name in contents}
    run_concurrently(
        spark, *[partial(tables[name].replace, df) for name, df in contents.items()]
    )
    return tables
