"""Read and write WARC 1.1 web archives with payload deduplication and a capture index.

Tasks write `.warc.gz` files with one gzip member per record, so the index can address any record
and a reader can fetch it by byte range.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from segue.llm import arrays, files
from segue.llm.arrays import Batches
from segue.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from segue.llm.documents import deduplicate_by_id, text_or_empty
from segue.plans import limits
from segue.plans.checkpoints import stage
from segue.plans.joins import lookup
from segue.plans.storage import qualified

_RECORD_LOCATION_TYPE = pa.struct(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "record": _RECORD_LOCATION_TYPE,
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP, _COMPRESSION_LEVEL = 31, 3
_READ_BYTES = 4 * limits.MIB
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 * limits.MIB,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one record per page (`page_id, url, html`) and a capture index to a new `folder`.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the smallest `page_id` gets a response record and the others get revisit records
    that refer to it. Files roll over at `archive_bytes`. `captured_at` defaults to now.

    Null HTML is treated as empty, a null URL becomes `about:blank`, and whitespace in URLs is
    escaped. Rows are deduplicated by id, keeping the HTML that sorts last. Rows with a null id are
    always written as responses. Other columns are ignored, and empty input produces an empty index.
    """
    folder = qualified(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    typed_pages = pages.selectExpr("bigint(page_id)", "string(url)", "string(html)")
    write = partial(
        _write_records,
        folder=f"{folder}/archives",
        date=date,
        archive_bytes=archive_bytes,
    )
    records = _with_originals(
        deduplicate_by_id(typed_pages, "page_id", "html"), min_revisit_bytes
    )
    captures = stage(records.mapInArrow(write, from_arrow_schema(_CAPTURE_SCHEMA)))

    responses = captures.frame.selectExpr("page_id AS refers_to", "record AS response")
    originals = responses.join(
        captures.frame.select("refers_to").distinct(), "refers_to"
    )
    locations = to_json(struct("record", "response"))
    lines = lookup(captures.frame, originals, ["refers_to"], "left").select(
        concat("key", locations)
    )
    write_index(lines.toDF("line"), captures.rows, f"{folder}/index", block_lines)


def capture_key(url: Column, page_id: Column) -> Column:
    """Build the index prefix for one capture. Its URL part alone matches all captures of the URL."""
    return concat_ws(
        " ", url_key(url), coalesce(page_id.cast("string"), lit("-")), lit("")
    )


def read_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Read the captures whose index key starts with a `prefix`, using byte-range reads.

    A prefix is a `capture_key`, a `url_key` plus a space for all captures of a URL, `com,example)`
    for a host, `com,example,` for its subdomains, or empty for all captures. Returns `page_id, url,
    record_type, refers_to, payload_digest` and `payload`. Revisits resolve to the payload of the
    original response. A payload digest mismatch fails the job.
    """
    folder = qualified(prefixes.sparkSession, folder)
    entry_schema = from_arrow_schema(
        pa.schema({"record": _RECORD_LOCATION_TYPE, "response": _RECORD_LOCATION_TYPE})
    )
    return (
        search_index(prefixes, f"{folder}/index")
        .select(
            inline(array(from_json(substring_index("line", " ", -1), entry_schema)))
        )
        .repartition(
            limits.busy_partitions(prefixes.sparkSession), *_locality_partition_keys()
        )
        .sortWithinPartitions("record")
        .mapInArrow(
            partial(_read_pages, folder=f"{folder}/archives"),
            from_arrow_schema(_PAGE_SCHEMA),
        )
    )


def _locality_partition_keys() -> list[Column]:
    """Return partition keys that assign nearby records in an archive to the same task."""
    return [col("record.archive"), expr(f"record.offset DIV {limits.MIB // 8}")]


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its key, payload and, for revisits, the `original` it refers to."""
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"))
    hashed = hashed.withColumn("sha256", unhex(sha2("payload", 256)))
    originals = (
        hashed.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("sha256")
        .agg(F.min(struct("page_id", "url")).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup(hashed, originals, ["sha256"], "left").select(
        capture_key(col("url"), col("page_id")).alias("key"),
        "page_id",
        "url",
        "payload",
        expr("if(page_id > first.page_id, first, NULL) AS original"),
    )


def _write_records(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    pages = (
        row
        for batch in arrays.split_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    for first_page in pages:
        writer = files.AtomicFileWriter(folder)
        captures = []
        for page in chain([first_page], pages):
            record = zlib.compress(
                _serialize_record(page, date), _COMPRESSION_LEVEL, _GZIP
            )
            refers_to = page["original"] and page["original"]["page_id"]
            captures.append(
                (page["key"], page["page_id"], refers_to, writer.append(record))
            )
            if writer.size >= archive_bytes:
                break
        filename = writer.publish(".warc.gz")
        *columns, byte_ranges = zip(*captures)
        yield pa.record_batch(
            [*columns, [(filename, *byte_range) for byte_range in byte_ranges]],
            _CAPTURE_SCHEMA,
        )


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, date, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), block)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(page: dict, date: str, digest: str) -> str:
    """Build a deterministic record id so that revisit records can reference it."""
    name = f"{page['url']} {page['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_records(
    folder: str, locations: list[dict]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the WARC headers and payload of the record at each location."""
    for member in files.read_ranges(
        folder, (tuple(location.values()) for location in locations)
    ):
        header_bytes, _, body = zlib.decompress(member, _GZIP).partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        yield headers, body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _read_pages(batches: Batches, folder: str) -> Batches:
    pages, buffered_bytes = [], 0
    for batch in batches:
        responses = _read_records(folder, batch["response"].drop_null().to_pylist())
        for headers, payload in _read_records(folder, batch["record"].to_pylist()):
            if headers["WARC-Type"] == "revisit":
                _, payload = next(responses)
            digest = _digest(payload)
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"The payload of {headers['WARC-Record-ID']} is damaged"
                )
            ids = [
                headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
            ]
            page_id, refers_to = (value and int(value) for value in ids)
            url = headers["WARC-Target-URI"]
            record_type = headers["WARC-Type"]
            pages.append((page_id, url, record_type, refers_to, digest, payload))
            buffered_bytes += len(payload) + len(url) + len(digest)
            if buffered_bytes >= _READ_BYTES:
                yield pa.record_batch(list(zip(*pages)), _PAGE_SCHEMA)
                pages, buffered_bytes = [], 0
    if pages:
        yield pa.record_batch(list(zip(*pages)), _PAGE_SCHEMA)
