"""Test both substring deduplication methods against a brute-force lookup of all word windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from segue.llm import queries
from segue.llm.substring_dedup import apply_substring_dedup, remove_repeated_substrings
from segue.llm.suffix_dedup import remove_long_repeats, build_sparse_suffix_array
from segue.llm.words import SeedConfig, TokenizedBatch
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)

REMOVERS = [remove_repeated_substrings, remove_long_repeats]


def expected_retained_words(rows, width):
    """Return each document's words after removing windows that occur in a lower-ID document."""
    seen, retained = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = [i for i, window in enumerate(windows) if window in seen]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained[doc_id] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(windows)
    return retained


def make_overlapping_corpus():
    """Build a corpus with overlapping excerpts, near-duplicates, tiny vocabularies and repeated words."""
    rng = random.Random(1)
    passage = random_text("passage", 150).split()
    long_text = random_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 300),
        "x" * 100_000,
        "la " * 900,
        "oh " + "la " * 70,
    ]
    for seed in range(120):
        start = rng.randrange(100)
        excerpt = "\n ".join(passage[start : start + rng.randrange(5, 90)])
        texts.append(
            f"{random_text(seed, rng.randrange(20))} {excerpt} {excerpt * (seed % 7 == 0)}"
        )
    texts += [random_text(seed, 200, vocabulary=2) for seed in range(20)]
    texts += [random_text("copied", 60)] * 400 + [
        random_text("exact", size) for size in (12, 13, 49, 50)
    ] * 2
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize("remove", REMOVERS)
@pytest.mark.parametrize("width, seed_words", [(13, 6), (50, 12), (4, 1), (3, 3)])
def test_removed_windows_match_brute_force(spark, together, remove, width, seed_words):
    def check(remove, width, seed_words):
        rows = make_overlapping_corpus()
        expected, actual = expected_retained_words(rows, width), remove(
            documents(spark, rows), width, seed_words
        )
        actual = {row.doc_id: row for row in actual.collect()}
        assert {
            doc_id: split_words(row.text) for doc_id, row in actual.items()
        } == expected
        for doc_id, text in rows:
            row = actual[doc_id]
            assert (
                row.n_words
                == len(split_words(text))
                == row.n_removed + len(expected[doc_id])
            )
            assert sum(end - start for start, end in row.repeats) == row.n_removed
            assert all(end - start >= width for start, end in row.repeats)
            assert row.n_removed or row.text == text

    together(check)


@pytest.mark.parametrize("remove", REMOVERS)
@pytest.mark.parametrize("is_empty", [False, True])
def test_handles_duplicate_ids_nulls_and_empty_input(spark, together, remove, is_empty):
    def check(remove, is_empty):
        text = random_text(0, 60)
        rows = [
            (1, text),
            (1, text),
            (2, text),
            (2, "a shorter one"),
            (None, text),
            (3, None),
        ]
        expected = [
            (1, 60, 0, text),
            (2, 60, 60, ""),
            (None, 60, 0, text),
            (3, 0, 0, None),
        ]
        actual = remove(documents(spark, [] if is_empty else rows)).drop("repeats")
        assert_same_rows(actual, [] if is_empty else expected)

    together(check)


def test_dedup_preserves_schema_and_line_breaks(spark):
    passage = random_text(0, 20)
    docs = documents(
        spark, [(1, passage), (2, f"a\nb {passage} c\n\nd"), (3, passage), (4, None)]
    )
    docs = docs.withColumn("n_chars", lit(-1).cast("bigint"))
    deduplicated = apply_substring_dedup(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(1, passage, -1), (2, "a\nb c\n\nd", 8), (4, None, -1)]
    assert_same_rows(deduplicated.select("doc_id", "text", "n_chars"), expected)


def test_suffix_array_is_sorted_sparse_and_spreads_hot_keys_across_partitions(spark):
    rows = [(n, random_text("hot", 50)) for n in range(3000)] + [
        (-1, random_text("long", 10_000))
    ]
    docs = documents(spark, rows).select("doc_id", "text")
    suffix_array = build_sparse_suffix_array(docs, SeedConfig(50, 12))
    suffix_array = suffix_array.select("*", spark_partition_id()).collect()
    assert suffix_array == sorted(suffix_array)
    assert 400 < sum(row.doc_id == -1 for row in suffix_array) < 600
    assert len({row[3] for row in suffix_array if row.doc_id >= 0}) > 2


def test_dedup_summary_query_matches_reference_sql(spark, sample_dirs):
    docs = queries.read_table(spark, sample_dirs["0.01"])
    expected = query_duckdb(queries.SUBSTRING_DEDUP_SUMMARY_SQL, documents=docs)
    assert_same_rows(
        queries.substring_dedup_summary(spark, sample_dirs["0.01"]), expected
    )


@given(st.lists(st.none() | st.text("ab\x00é \t\n\xa0", max_size=40), max_size=6))
def test_tokenized_batch_splits_and_hashes_words(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert batch.strings().to_pylist() == expected
    assert (
        len(set(expected))
        == len(set(batch.hashes))
        == len(set(zip(expected, batch.hashes)))
    )
