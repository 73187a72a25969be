"""Test WARC archives through both index lookups and sequential scans."""

import gzip
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from segue.llm import queries
from segue.llm.capture_index import url_key
from segue.llm.warc import read_captures, write_archives
from segue.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    random_text,
    with_conflicting_columns,
)

# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
ROWS = [
    *[
        (n, f"https://site{n % 3}.example.com/{n}", f"<p>{random_text(n % 40, 30)}")
        for n in range(60)
    ],
    *[(n, "http://www.example.com/hot", f"version {n}") for n in range(100, 140)],
    *[(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS, 200)],
    (300, "https://example.org/é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n"),
    (-1, "no host", random_text("long", 200_000)),
]


def pages(spark, rows):
    df = create_local_dataframe(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df)


def lookup_captures(spark, folder, *prefixes):
    prefixes_df = create_local_dataframe(
        spark, [[prefix] for prefix in prefixes], "prefix string"
    )
    return read_captures(prefixes_df, str(folder)).collect()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc")
    date = datetime(2024, 5, 6, tzinfo=UTC)
    rows = [*ROWS, ROWS[0], (None, "https://example.net/", ROWS[0][2])]
    write_archives(
        pages(spark, rows), str(folder), date, archive_bytes=4000, block_lines=4
    )
    return folder


def test_all_payloads_round_trip(spark, archive):
    actual = [
        (row.page_id, bytes(row.payload)) for row in lookup_captures(spark, archive, "")
    ]
    rows = [*ROWS, (None, *ROWS[0][1:])]
    assert_same_rows(
        actual, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )


@pytest.mark.parametrize(
    "prefix, ids",
    [
        ("com,example,site1)/7 ", [7]),
        ("com,example)/hot ", range(100, 140)),
        ("com,example,site2)", range(2, 60, 3)),
        ("com,example,", range(60)),
        ("com,example,site1)/8 ", []),
        ("zz", []),
    ],
)
def test_lookup_by_url_host_and_domain(spark, archive, together, prefix, ids):
    def check(prefix, ids):
        assert sorted(
            row.page_id for row in lookup_captures(spark, archive, prefix, prefix, None)
        ) == [*ids]

    together(check)


def test_archive_files_are_valid_warc(archive):
    records = {}
    paths = list(archive.glob("archives/*"))
    for path in paths:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header_block.decode()))
            size = int(headers["Content-Length"])
            assert (
                header_block.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            records[headers["WARC-Record-ID"]], remaining = (
                headers,
                remaining[size + 4 :],
            )
    assert len(records) == len(ROWS) + 1 and len(paths) > 8
    revisits = [
        headers for headers in records.values() if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 21
    for revisit in revisits:
        response = records[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Date"] == "2024-05-06T00:00:00Z"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "a", "x"), (2, "b", "x"), (3, "c", "long"), (4, "d", "long")]
    write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    actual = {
        row.page_id: row.refers_to for row in lookup_captures(spark, tmp_path, "")
    }
    assert actual == {1: None, 2: None, 3: None, 4: 3}


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "https://me@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "not a url": ")not%20a%20url",
        None: ")/",
    }
    urls = create_local_dataframe(spark, [[url] for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


@pytest.mark.parametrize("source", ["odd", "odd, as if large", "empty", "sample"])
def test_archived_pages_query_matches_reference_sql(
    spark, as_if_large, sample_dirs, tmp_path, together, source
):
    def check(source):
        folder = (
            sample_dirs["0.01"] if source == "sample" else f"{tmp_path}/{len(source)}"
        )
        if source != "sample":
            pages(spark, [] if source == "empty" else ROWS).write.parquet(
                f"{folder}/pages.parquet"
            )
        pages_df = queries.read_table(spark, folder, "pages")
        expected = query_duckdb(queries.ARCHIVED_PAGES_SQL, pages=pages_df)
        session = as_if_large if "large" in source else spark
        assert_same_rows(queries.archived_pages(session, folder), expected)

    together(check)
