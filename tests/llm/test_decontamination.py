"""Test the q-gram filter against brute-force alignment of every probe with every full text."""

import random
import re

import numpy as np
import pytest

from segue.llm import qgram_filter, queries
from segue.llm.decontamination import (
    drop_contaminated,
    find_passages,
    flag_contaminated,
)
from segue.llm.qgram_filter import PassageRule, QGramIndex
from segue.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def substring_edit_distance(probe, text):
    """Return the minimum edit distance between `probe` and any substring of `text`."""
    text, offsets = np.array([*map(ord, text)]), np.arange(len(text) + 1)
    row = np.zeros_like(offsets)
    for code_point in map(ord, probe):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != code_point))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def best_probe_distance(item, text, rule):
    item, text = normalize_text(item), normalize_text(text)
    if len(item) < rule.min_item_chars or not text:
        return None
    size = min(len(item), rule.probe_chars)
    stride = max(2 * rule.budget(rule.probe_chars), 1)
    starts = {*range(0, len(item) - size, stride), len(item) - size}
    distance = min(
        substring_edit_distance(item[start : start + size], text) for start in starts
    )
    return distance if distance <= rule.budget(size) else None


def with_typos(text, rng, num_typos):
    """Corrupt `text` with random character edits to produce synthetic test data."""
    for _ in range(num_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "zz"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    "rule", [PassageRule(), PassageRule(30, 0.15, 4, 8), PassageRule(120, 0.0, 12, 12)]
)
def test_qgram_filter_matches_brute_force(rule, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 500)
    rng = random.Random(0)
    items = [
        "".join(rng.choices("abcdé ", k=size)) for size in (5, 26, 45, 80, 97, 160)
    ]
    texts = ["", "?!"]
    for _ in range(80):
        num_typos = max(rng.randrange(-6, 14), 0)
        quote = with_typos(
            rng.choice(items[1:])[rng.randrange(num_typos + 1) :], rng, num_typos
        )
        padding = [
            "".join(rng.choices("abcdé ", k=rng.choice([0, 40]))) for _ in range(2)
        ]
        texts.append(quote.upper().join(padding))
    actual = {
        (hit.text, hit.item): hit.edits for hit in QGramIndex(items, rule).search(texts)
    }
    expected = {
        (text_index, item_index): distance
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (distance := best_probe_distance(item, text, rule)) is not None
    }
    assert actual == expected and 10 < len(expected) < len(texts)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(n, random_text(f"item {n}", 40)) for n in (1, 2, 2, None)]
    items += [(3, "yes"), (4, None), (5, "")]
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_edge_case_rows_are_checked_independently(spark, benchmark):
    first, second, null_id_item = (random_text(f"item {n}", 40) for n in (1, 2, None))
    rows = [
        (1, f"{random_text(0, 200_000)} {first}, {second}"),
        (2, first),
        (2, "yes"),
        (None, null_id_item),
    ]
    rows += [(3, first[:50]), (4, first[50:100]), *enumerate(EDGE_CASE_TEXTS, 5)]
    docs_df = documents(spark, rows, partitions=1)
    contaminated_rows = [(1, True, 2, 1.0), (2, True, 1, 1.0), (None, True, 1, 1.0)]
    clean_rows = [(doc_id, False, 0, 0.0) for doc_id in range(2, 10)]
    assert_same_rows(
        flag_contaminated(docs_df, benchmark), contaminated_rows + clean_rows
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(clean_rows)


def test_splitting_benchmark_into_blocks_preserves_spans(spark, benchmark):
    item = random_text("item 1", 40)
    docs_df = documents(spark, [(7, f"Ünïcode -- {item}. More")])
    expected = [(7, 1, 11, 11 + len(item), 0, 1.0)]
    assert_same_rows(find_passages(docs_df, benchmark, block_chars=300), expected)


def test_handles_empty_inputs(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark.limit(0)).count() == 1
    )


def test_query_flags_verbatim_matches_with_few_extras(spark, sample_dirs):
    data_dir = sample_dirs["0.01"]
    items = [
        normalize_text(row.text)
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize_text(row.text)
        for row in queries.read_table(spark, data_dir).collect()
    }
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    )
    assert verbatim <= {row.doc_id for row in flagged} and 10 < len(
        flagged
    ) < 1.2 * len(verbatim)
