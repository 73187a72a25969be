"""Test helpers for order-insensitive, float-tolerant row comparison and job failure injection."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrame

from segue.plans.checkpoints import shared_folder
from segue.sources.tables import Table


def rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(df.collect())


def assert_same_rows(actual, expected, absolute=1e-12):
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=absolute)
        return left == right

    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(is_close, left, right)
        ), f"{left} is not {right}"


def saved_word_vectors(spark, model_dir) -> dict[str, np.ndarray]:
    vectors_df = Table(spark, f"{model_dir}/word_vectors").read()
    return {row.token: np.array(row.embedding) for row in vectors_df.collect()}


@contextmanager
def fail_before_write(pattern: str):
    """Inject a failure before a write to a path matching `pattern`, and assert the job raises."""
    original_path = Table._path

    def patched_path(table, *version):
        path = original_path(table, *version)
        if re.search(pattern, "/".join(path.split("/")[-2:])):
            raise RuntimeError("stopped by the test")
        return path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_path", patched_path)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


class TempFileTracker:
    """Track a local session's scratch and shuffle files that are still on disk.

    Files that existed when the tracker was created are excluded.
    """

    def __init__(self, spark):
        self._scratch = Path(urlparse(shared_folder(spark)).path)
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        self._local = [Path(folder) for folder in local_dirs]
        self._before = self._scratch_files() | self._shuffle_files()

    def scratch_bytes(self) -> int:
        return sum(file.stat().st_size for file in self._scratch_files() - self._before)

    def scratch_tables(self) -> set[Path]:
        new_files = self._scratch_files() - self._before
        return {
            self._scratch / f.relative_to(self._scratch).parts[0]
            for f in new_files
            if f.suffix
        }

    def shuffle_bytes(self) -> int:
        return sum(file.stat().st_size for file in self._shuffle_files() - self._before)

    def _scratch_files(self) -> set[Path]:
        return set(self._scratch.rglob("part-*"))

    def _shuffle_files(self) -> set[Path]:
        return {
            file for folder in self._local for file in folder.glob("*/shuffle_*.data")
        }


def _sort_rows(records) -> list[tuple]:
    def sort_key(row):
        exact = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        null_mask = [value is None for value in row]
        floats = [value for value in row if isinstance(value, float)]
        return (
            null_mask,
            exact,
            [(math.isnan(x), 0 if math.isnan(x) else x) for x in floats],
        )

    return sorted(map(tuple, records), key=sort_key)
