"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from segue.llm import near_duplicates, order_minhash, queries
from segue.llm.components import connected_components
from segue.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from segue.llm.order_minhash import OrderMinHash, count_banded_matches
from segue.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)


def longest_common_subsequence(left, right):
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


def components(ids, edges):
    clusters = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if clusters[src] is not clusters[dst]:
            clusters |= dict.fromkeys(merged := clusters[src] | clusters[dst], merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def classes_of_all_pairs(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text and text.lower())
        shingles[doc_id] = [
            hash((*words[i : i + 5],)) for i in range(max(len(words) - 4, 1))
        ]
    counts = {doc_id: Counter(values) for doc_id, values in shingles.items()}

    def is_similar(left, right):
        min_matches = 0.8 * max(len(shingles[left]), len(shingles[right])) - 1e-9
        if (
            sum(counts[left][key] for key in counts[left].keys() & counts[right].keys())
            < min_matches
        ):
            return False
        return (
            longest_common_subsequence(shingles[left], shingles[right]) >= min_matches
        )

    return components(
        shingles, (pair for pair in combinations(shingles, 2) if is_similar(*pair))
    )


def classes(docs):
    return {row.doc_id: row.class_id for row in cluster_near_duplicates(docs).collect()}


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold copies, an edit chain, a shared passage and swapped halves."""
    base = random_text("base", 200)
    passage = random_text("passage", 80)
    long_text = random_text("long", 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "la " * 500,
        "la " * 450,
        "la " * 200,
    ]
    texts += [base] * 30 + [apply_random_edits(base, n, n % 14) for n in range(150)]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 200),
        random_text("chain", 150),
    ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], step, 3))
    texts += [f"{passage} {random_text(n, 5 + n)}" for n in range(80)]
    texts += [f"{random_text(a, 100)} {random_text(b, 100)}" for a, b in ("ab", "ba")]
    return list(
        zip(random.Random(2).sample(range(-(10**12), 10**12), len(texts)), texts)
    )


@pytest.mark.parametrize("source", ["mixed", "mixed, as if large", "sample"])
def test_clusters_match_brute_force(spark, as_if_large, sample_dirs, together, source):
    def check(source):
        sample = queries.read_table(spark, sample_dirs["0.001"]).select(
            "doc_id", "text"
        )
        rows = sample.collect() if source == "sample" else make_near_duplicate_corpus()
        session = as_if_large if "large" in source else spark
        assert classes(documents(session, rows)) == classes_of_all_pairs(rows)

    together(check)


def test_alignment_count_is_linear_for_large_clusters(spark, monkeypatch):
    base = random_text("base", 200)
    pair_counts = []
    original_verified = near_duplicates._verified
    partial_copy = " ".join(base.split()[:140]) + " " + random_text("cousin", 60)
    texts = [
        apply_random_edits(text, f"{text}{n}", n % 3)
        for text in (base, partial_copy)
        for n in range(600)
    ]
    texts += [f"{random_text('passage', 90)} {random_text(n, 40)}" for n in range(600)]

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    cluster_sizes = Counter(classes(documents(spark, list(enumerate(texts)))).values())
    assert Counter(cluster_sizes.values()) == {600: 2, 1: 600}
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("case", ["classes", "dropping", "empty"])
def test_handles_duplicate_ids_nulls_and_empty_input(spark, together, case):
    def check(case):
        text = random_text(0, 40)
        rows = [(1, text), (1, text), (2, text), (2, "a"), (None, text), (3, None)]
        docs = documents(spark, rows)
        if case == "classes":
            expected = [(1, 1, False), (2, 1, True), (None, None, False), (3, 3, False)]
            assert_same_rows(cluster_near_duplicates(docs), expected)
        elif case == "dropping":
            deduplicated = drop_near_duplicates(docs)
            assert deduplicated.dtypes == docs.dtypes
            assert_same_rows(
                deduplicated.select("doc_id", "text"),
                [(1, text), (None, text), (3, None)],
            )
        else:
            assert cluster_near_duplicates(documents(spark, [])).collect() == []

    together(check)


def test_sketches_are_sensitive_to_shingle_order():
    minhash = OrderMinHash()
    shingles = np.random.default_rng(0).integers(2**64, size=300, dtype="u8")
    assert (minhash.sketch(shingles) == minhash.sketch(shingles[1:])).mean() > 0.8
    assert not (minhash.sketch(shingles) == minhash.sketch(shingles[::-1])).any()


def test_sketches_collide_for_pairs_at_similarity_threshold():
    minhash, collisions = OrderMinHash(), []
    for seed in range(400):
        text = random_text(seed, 204)
        left, right = minhash.shingles(
            pa.array([text, apply_random_edits(text, seed, 8)])
        )
        if minhash.are_alike(left, right):
            collisions.append((minhash.sketch(left) == minhash.sketch(right)).any())
    assert len(collisions) > 300 and np.mean(collisions) > 0.99


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=30)] * 2, st.integers(1, 30))
def test_banded_alignment_is_exact_when_threshold_is_met(left, right, min_matches):
    min_matches = min(min_matches, len(left), len(right))
    lcs_length = longest_common_subsequence(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "_STRIP_ROWS", 4)
        actual = count_banded_matches(np.array(left), np.array(right), min_matches)
    assert actual == lcs_length if lcs_length >= min_matches else actual <= lcs_length


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *[(5000, n) for n in range(2000, 2400)],
        (7000, 7000),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
