"""Entry points that run each corpus operator on a data directory, given `(spark, data_dir)`.

The directory contains `documents.parquet`, `benchmark.parquet` and `pages.parquet`. Where all or
part of a result can be expressed in SQL, the DuckDB reference query used by the tests follows the
function.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, regexp_replace, sha2, trim

from segue.llm import (
    decontamination,
    html_extraction,
    licenses,
    near_duplicates,
    pieces,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    warc,
)
from segue.llm.documents import text_or_empty
from segue.plans.checkpoints import scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, matched item count and coverage."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_table(spark, data_dir), benchmark)


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each stored document's shard and size in bytes."""
    shard_dir = f"{output_dir or scratch_folder(spark)}/shards"
    sharded_df = sharding.write_shards(read_table(spark, data_dir), shard_dir)
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return sharded_df.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(read_table(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions and the positions of the three base phrases."""
    return licenses.scan_licenses(read_table(spark, data_dir))


BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM documents
), places AS (
    SELECT row_id, start, [word, lead(word) OVER later, lead(word, 2) OVER later] AS phrase, CASE
        WHEN phrase[:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN phrase = ['general', 'public', 'license'] THEN 'gpl'
        WHEN phrase = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM (SELECT row_id, unnest(range(n_words)) AS start, unnest(words) AS word FROM split)
    WINDOW later AS (PARTITION BY row_id ORDER BY start)
)
SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (row_id)
GROUP BY row_id, doc_id, n_words
"""


def substring_dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and summarize the result.

    Returns each document's total and removed word counts and a digest of its remaining text.
    """
    deduplicated_df = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir)
    )
    normalized_text = regexp_replace(
        text_or_empty(), r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SUMMARY_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS text
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, filter decision and quality probability."""
    return quality.assess_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "n_abusive_words",
    )


BASE_QUALITY_MEASURES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, start, string_agg(word, ' ') OVER ahead AS text
    FROM (SELECT row_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM split)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), places AS (
    SELECT row_id, unnest(range(start, start + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, text) > 1)
), repeated AS (
    SELECT row_id, count(DISTINCT place) AS n FROM places GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (row_id)
"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return pieces.encode_and_verify(read_table(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back through the index and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = output_dir or scratch_folder(spark)
    warc.write_archives(pages, archive_dir)
    lookup_keys = pages.select(
        warc.capture_key(col("url"), col("page_id")).alias("prefix")
    )
    payload_bytes = length("payload").cast("bigint").alias("payload_bytes")
    captures = warc.read_captures(lookup_keys, archive_dir)
    return captures.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i + 1:i + 5])::INT + 1]
        FOR i IN range(0, 160, 5)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM hashed
"""


def suffix_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return suffix_dedup.remove_long_repeats(read_table(spark, data_dir))
