"""Two-level capture index for selective lookups across billions of records using range reads.

Index lines start with a URL key whose host is reversed, so that a site's pages sort together. The
sorted lines are stored in independently compressed blocks. Each shard has a sparse index (its
`directory`) with the first line of every block, and a manifest lists the first line of every shard.
A lookup binary-searches the manifest, then the sparse index, then the matching block.
"""

import gzip
import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
)

from segue.llm import arrays, files
from segue.llm.arrays import Batches
from segue.plans import limits

BLOCK_LINES = 1000
_SHARD_LINES = 2_000_000
_ROWS_PER_BATCH = 4096
_MANIFEST_SCHEMA = "first_line binary, blocks string, directory string"
# Captures the host, port, path and query of a lowercase URL.
_URL_PARTS = r"(?s)^(?:[a-z0-9+.-]+://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(?=[/?#]|$))?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key such as `com,example,blog)/post?a=1&b=2`.

    Ignores case, scheme, user info, `www.`, default ports, query parameter order and the fragment.
    The host is empty if the URL is null or has no host.
    """
    escaped = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(escaped, _URL_PARTS, i) for i in (1, 2, 3, 4)
    )
    labels = reverse(split(regexp_replace(host, r"^www\.|\.$", ""), r"\."))
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat_ws(
        "",
        array_join(labels, ","),
        when(~port.isin(":", ":80", ":443"), port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query != "", concat(lit("?"), sorted_query)),
    )


def write_index(
    lines: DataFrame, count: int, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Sort the `line` column and write it as a sharded index. The manifest is written last.

    `count` is the approximate row count, used to choose the number of shards.
    """
    num_shards = max(
        math.ceil(count / _SHARD_LINES), limits.parallelism(lines.sparkSession)
    )
    sorted_lines = lines.repartitionByRange(num_shards, "line").sortWithinPartitions(
        "line"
    )
    write_partition = partial(_write_shard, folder=folder, block_lines=block_lines)
    sorted_lines.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def search_index(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return `prefix, line` for every index line that starts with each distinct `prefix`.

    Each block is read once, and a prefix that spans multiple blocks is distributed across tasks.
    """
    shards = prefixes.sparkSession.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{folder}/manifest"
    )
    locate = partial(
        _locate_blocks, folder=folder, manifest=sorted(map(tuple, shards.collect()))
    )
    return (
        prefixes.select("prefix")
        .dropna()
        .distinct()
        .orderBy("prefix")
        .mapInArrow(
            locate, "prefix binary, blocks string, offset bigint, length bigint"
        )
        .repartition("blocks", "offset")
        .sortWithinPartitions("blocks", "offset")
        .mapInArrow(partial(_scan_blocks, folder=folder), "prefix string, line string")
    )


def _iter_bytes(batches: Batches, column: str) -> Iterator[bytes]:
    for batch in arrays.split_batches(batches, column):
        yield from batch[column].cast(pa.binary()).to_pylist()


def _write_shard(batches: Batches, folder: str, block_lines: int) -> Batches:
    lines = _iter_bytes(batches, "line")
    block_writer = None
    entries = []
    while block := list(islice(lines, block_lines)):
        block_writer = block_writer or files.AtomicFileWriter(folder)
        byte_range = block_writer.append(
            gzip.compress(b"\n".join(block) + b"\n", 6, mtime=0)
        )
        entries.append((*byte_range, block[0]))
    if entries:
        index_writer = files.AtomicFileWriter(folder)
        index_writer.append(b"".join(b"%d %d %s\n" % entry for entry in entries))
        names = {
            "blocks": [block_writer.publish(".cdx.gz")],
            "directory": [index_writer.publish(".idx")],
        }
        yield pa.record_batch({"first_line": [entries[0][2]]} | names)


def _prefix_slice(first_lines: list[bytes], prefix: bytes) -> slice:
    """Return the slice of shards or blocks that may match `prefix`, given their first lines."""
    start = max(bisect_left(first_lines, prefix) - 1, 0)
    return slice(start, bisect_left(first_lines, prefix + b"\xff"))


def _locate_blocks(batches: Batches, folder: str, manifest: list[tuple]) -> Batches:
    @lru_cache(maxsize=4)
    def load_sparse_index(name: str) -> tuple[list[bytes], list[dict]]:
        entries = [
            line.split(b" ", 2)
            for line in files.read_file(f"{folder}/{name}").splitlines()
        ]
        ranges = [
            {"offset": int(offset), "length": int(length)}
            for offset, length, _ in entries
        ]
        return [entry[2] for entry in entries], ranges

    def iter_block_requests() -> Iterator[dict]:
        shard_starts = [shard[0] for shard in manifest]
        for prefix in _iter_bytes(batches, "prefix"):
            for _, block_file, index_file in manifest[
                _prefix_slice(shard_starts, prefix)
            ]:
                first_lines, ranges = load_sparse_index(index_file)
                for byte_range in ranges[_prefix_slice(first_lines, prefix)]:
                    yield {"prefix": prefix, "blocks": block_file, **byte_range}

    return _to_record_batches(iter_block_requests())


def _scan_blocks(batches: Batches, folder: str) -> Batches:
    def iter_matches() -> Iterator[dict]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for block_location, group in groupby(
            requests, itemgetter("blocks", "offset", "length")
        ):
            (block,) = files.read_ranges(folder, [block_location])
            lines = gzip.decompress(block).splitlines()
            for prefix in map(itemgetter("prefix"), group):
                start = bisect_left(lines, prefix)
                end = bisect_left(lines, prefix + b"\xff")
                for line in lines[start:end]:
                    yield {"prefix": prefix.decode(), "line": line.decode()}

    return _to_record_batches(iter_matches())


def _to_record_batches(rows: Iterator[dict]) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
