"""Test quality measures against SQL, and the label model against known accuracies and labels."""

import random
from collections import Counter

import pytest

from segue.llm import queries
from segue.llm.quality import (
    ABSTAIN,
    AGAINST,
    FOR,
    LabelModel,
    assess_quality,
    drop_low_quality,
)
from segue.llm.text_measures import with_measures
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, query_duckdb, documents, random_text

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_text_with_stop_word(seed, stop_word="the"):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(90)]
    return (
        " ".join(stop_word if i % 3 == 0 else word for i, word in enumerate(words))
        + "."
    )


def test_base_measures_match_reference_sql_on_edge_cases(spark):
    borderline_text = f"{random_text(1, 5)} {random_text(2, 40)} {random_text(1, 5)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx \nx\r\nx",
        "<#*$%&|>",
        borderline_text,
    ]
    texts += [
        borderline_text.replace(random_text(2, 1), ""),
        random_text(3, 20_000, 12),
        random_text(4, 10),
        random_text(4, 9),
    ]
    docs = documents(spark, [*enumerate(texts), (1, "again"), (None, "no id")])
    expected = query_duckdb(
        queries.BASE_QUALITY_MEASURES_SQL, documents=docs.select("doc_id", "text")
    )
    actual = assess_quality(docs)
    assert_same_rows(actual.select(BASE_COLUMNS), expected)
    assert actual.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    vote_pattern_counts = Counter()
    accuracy_on_good = (0.95, 0.9, 0.8, 0.7, 0.9)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.75, 0.1)
    for _ in range(30_000):
        label, accuracies = (
            (FOR, accuracy_on_good)
            if rng.random() < 0.7
            else (AGAINST, accuracy_on_bad)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        vote_pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = LabelModel.fit(vote_pattern_counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good + model.on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_filter_tolerates_one_failed_rule_but_not_several(spark):
    texts = [make_text_with_stop_word(n) for n in range(50)] + [
        make_text_with_stop_word("no stop words", "och")
    ]
    low_quality_texts = [
        make_text_with_stop_word(n).upper().replace(" ", "!! ") for n in range(5)
    ]
    docs = documents(spark, list(enumerate([*texts, *low_quality_texts, None])))
    filtered = drop_low_quality(docs)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == list(range(len(texts)))


def test_handles_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quality_scores_query_matches_reference_sql_and_held_out_labels(
    spark, sample_dirs
):
    docs = queries.read_table(spark, sample_dirs["0.01"])
    actual = queries.quality_scores(spark, sample_dirs["0.01"])
    assert_same_rows(
        actual.select(BASE_COLUMNS),
        query_duckdb(queries.BASE_QUALITY_MEASURES_SQL, documents=docs),
    )
    labels = dict(
        queries.read_table(spark, sample_dirs["0.01"], "labels").drop("toxic").collect()
    )
    labeled_rows = [
        row
        for row in actual.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.kept) for row in labeled_rows)
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    )


def test_measures_classify_whitespace_and_non_letters(spark):
    chars = [*map(chr, range(256)), "\u2028", "\u3000"]
    docs = documents(spark, [(n, f"a{char}b") for n, char in enumerate(chars)])
    actual = with_measures(docs.select("doc_id", "text"))
    expected = [
        (n, 1 + (char in " \t\n\v\f\r"), int("!" <= char <= "~" and not char.isalpha()))
        for n, char in enumerate(chars)
    ]
    assert_same_rows(actual.select("doc_id", "n_words", "n_non_letters"), expected)
