"""Tests for Word2Vec training: embedding quality, loss and reproducibility."""

import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from segue.operators.tokens import sentences
from segue.queries import words
from segue.queries.common import catalog
from segue.sources.tables import Table
from tests.brute_force import BruteForce, tokens
from tests.helpers import rows, saved_word_vectors


def build_corpus(tables):
    return [" ".join(tokens(track)).split() for track in tables.catalog.values()]


def cosine_separation(vectors, corpus):
    """Return the mean cosine similarity gap between related and never co-occurring word pairs."""
    occurrences = np.array(
        [[word in sentence for word in vectors] for sentence in corpus], float
    )
    cooccurrence = occurrences.T @ occurrences
    expected_counts = np.outer(occurrences.sum(axis=0), occurrences.sum(axis=0)) / len(
        corpus
    )
    related_mask = (
        (cooccurrence >= 3)
        & (cooccurrence >= 2 * expected_counts)
        & ~np.eye(len(vectors), dtype=bool)
    )
    centred = np.array(list(vectors.values())) - np.mean(list(vectors.values()), axis=0)
    centred /= np.linalg.norm(centred, axis=1, keepdims=True)
    similarities = centred @ centred.T
    return similarities[related_mask].mean() - similarities[cooccurrence == 0].mean()


def test_cbow_and_skipgram_converge_and_learn_word_similarity(
    spark, sample_dirs, tmp_path
):
    loss_rows = sorted(
        words.embedding_loss(spark, sample_dirs["0.01"], str(tmp_path)).collect()
    )
    corpus = build_corpus(BruteForce(sample_dirs["0.01"]))
    for model_name, epoch_rows in [
        ("cbow", loss_rows[:30]),
        ("skipgram", loss_rows[30:]),
    ]:
        assert [row.epoch for row in epoch_rows] == list(range(1, 31))
        first_loss, last_loss = (
            row.loss / row.examples for row in (epoch_rows[0], epoch_rows[-1])
        )
        assert 0 < last_loss < 0.6 * first_loss < first_loss < 6 * np.log(2)
        assert epoch_rows[-1].cumulative_loss == pytest.approx(
            sum(row.loss for row in epoch_rows)
        )
        assert (
            cosine_separation(saved_word_vectors(spark, tmp_path / model_name), corpus)
            > 0.25
        )


@pytest.mark.parametrize(
    "query, sg", [(words.word2vec_cbow, 0), (words.word2vec_skipgram, 1)]
)
def test_every_frequent_word_gets_a_vector(
    spark, odd_dir, expected, tmp_path, query, sg
):
    result = query(
        spark, odd_dir, str(tmp_path), vector_size=7, window_size=2, epochs=3
    ).collect()
    word_counts = Counter(
        word for sentence in build_corpus(expected) for word in sentence
    )
    assert {row[:2] for row in result} == {
        item for item in word_counts.items() if item[1] >= 5
    }
    vectors = np.array([row.embedding for row in result])
    assert (
        vectors.shape[1] == 7
        and np.isfinite(vectors).all()
        and vectors.any(axis=1).all()
    )
    assert rows(Table(spark, f"{tmp_path}/word_vector_settings").read()) == [
        (7, 2, 3, sg, 5, 42)
    ]
