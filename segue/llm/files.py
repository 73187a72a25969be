"""Executor-side file I/O on shared storage, for formats that Spark does not support."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

from segue.plans.storage import arrow_path


class AtomicFileWriter:
    """Write a content-addressed file that becomes visible only when complete.

    A failed task leaves no visible file, and task retries are idempotent.
    """

    def __init__(self, folder: str):
        self._files, self._folder = arrow_path(folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._draft, buffer_size=1 << 20)
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append `data` and return its offset and length."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def publish(self, suffix: str) -> str:
        """Close the file, rename it to its content hash plus `suffix` and return the new name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def read_file(uri: str) -> bytes:
    """Read a small file fully into memory."""
    fs, path = arrow_path(uri)
    with fs.open_input_file(path) as stream:
        return stream.read()


def read_ranges(folder: str, ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """Yield the bytes of each `(name, offset, length)` range.

    Consecutive ranges in the same file share one file handle.
    """
    fs, path = arrow_path(folder)
    for name, group in groupby(ranges, lambda byte_range: byte_range[0]):
        with fs.open_input_file(f"{path}/{name}") as stream:
            for _, offset, length in group:
                yield stream.read_at(length, offset)
