"""Detect licence notices in documents using a positional index of rare words.

The first pass computes the document frequency of each template word. Every template is then indexed
by enough of its rarest words that any match must contain at least one. The second pass looks up a
document's rare words, aligns the template at each posting, scores the words found at the expected
offsets, and verifies the key phrases. Both passes use only SQL expressions, and only the word
counts are shuffled.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from segue.llm.documents import text_or_empty
from segue.llm.license_templates import NORMALIZATION_TABLE, TEMPLATES, LicenseTemplate

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, is_base: boolean, drift: int, key_phrases: array<string>, "
    "words: array<struct<word: string, offset: int, weight: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Detect the licences mentioned in each row's text.

    A template matches where its key phrases occur and the aligned words account for at least
    `min_score` of its IDF weight. Returns `doc_id`, `n_words`, `n_base` (the number of base phrase
    matches), `first_word` and `last_word` (the start positions of the first and last of those),
    `base_labels`, all `labels` and the best `score`. Labels are distinct, sorted and
    comma-separated.

    Rows without a match have empty labels, null positions and a score of 0. Null text is treated as
    empty. Each input row produces one output row, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError("A scan needs templates and a min_score above 0 and up to 1")
    words = array_remove(
        split(translate(text_or_empty(), *NORMALIZATION_TABLE), " "), ""
    )
    tokenized_docs = docs.select("doc_id", words.alias("words"))
    idf = compute_idf(
        tokenized_docs, {word for template in templates for word in template.words}
    )
    postings = build_rare_word_postings(templates, idf, min_score)
    template_array = _typed_literal(
        [_template_to_dict(template, idf) for template in templates], _TEMPLATES_SCHEMA
    )

    candidates = _find_candidate_positions(postings, len(templates))
    scored = transform(
        candidates,
        lambda candidate: _score_match(
            template_array[candidate.template], candidate.start
        ),
    )
    matches = F.filter(
        scored, lambda match: match.is_verified & (match.score >= min_score)
    )
    base_matches = F.filter("matches", lambda match: match.is_base)
    return tokenized_docs.select(
        "doc_id", size("words").alias("size"), matches.alias("matches")
    ).select(
        "doc_id",
        col("size").cast("bigint").alias("n_words"),
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.start).cast("bigint").alias("first_word"),
        array_max(base_matches.start).cast("bigint").alias("last_word"),
        _concat_labels(base_matches.label).alias("base_labels"),
        _concat_labels(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def compute_idf(tokenized_docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in `vocabulary` from the `words` column."""
    doc_terms = array_intersect(
        "words", _typed_literal(sorted(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to every row to get the document count in the same pass.
    exploded_terms = tokenized_docs.select(
        explode(array_append(doc_terms, "")).alias("word")
    )
    counts = defaultdict(int, exploded_terms.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def build_rare_word_postings(
    templates: Sequence[LicenseTemplate], idf: dict[str, float], min_score: float
) -> dict[str, list[dict[str, int]]]:
    """Index each template by its rarest words until the remaining ones cannot reach `min_score`."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        remaining_weight = total_weight = sum(idf[word] for word in template.words)
        for offset, word in sorted(
            enumerate(template.words), key=lambda entry: -idf[entry[1]]
        ):
            if round(remaining_weight / total_weight, 9) < min_score:
                break
            postings[word].append({"template": template_id, "offset": offset})
            remaining_weight -= idf[word]
    return postings


def _find_candidate_positions(postings: dict[str, list], n_templates: int) -> Column:
    """Look up a document's rare words and return the distinct (`template`, `start`) candidates."""
    index = _typed_literal(postings, _POSTINGS_SCHEMA)

    def encode_candidates(position: Column) -> Column:
        return transform(
            index[get("words", position)],
            lambda posting: (position - posting.offset).cast("long") * n_templates
            + posting.template,
        )

    def decode_candidate(code: Column) -> Column:
        template_id = pmod(code, n_templates)
        start = floor(code / n_templates)
        return struct(
            template_id.cast("int").alias("template"), start.cast("int").alias("start")
        )

    rare_positions = array_compact(
        transform("words", lambda word, i: when(word.isin(*postings), i))
    )
    # Encode candidates as integers, since array_distinct takes quadratic time on structs.
    return transform(
        array_distinct(flatten(transform(rare_positions, encode_candidates))),
        decode_candidate,
    )


def _score_match(template: Column, start: Column) -> Column:
    """Score `template` aligned at word position `start` and verify its key phrases."""

    def slice_with_drift(first: Column, last: Column) -> Column:
        first = greatest(start + first - template.drift, lit(0))
        length = greatest(start + last + template.drift - first + 1, lit(0))
        return F.slice("words", first + 1, length)

    def add_weight(score: Column, entry: Column) -> Column:
        is_matched = array_contains(
            slice_with_drift(entry.offset, entry.offset), entry.word
        )
        return score + when(is_matched, entry.weight).otherwise(0.0)

    region = concat_ws(
        " ", lit(""), slice_with_drift(lit(0), size(template.words) - 1), lit("")
    )
    return struct(
        template.label.alias("label"),
        template.is_base.alias("is_base"),
        start.alias("start"),
        F.round(aggregate(template.words, lit(0.0), add_weight), 9).alias("score"),
        forall(template.key_phrases, lambda phrase: region.contains(phrase)).alias(
            "is_verified"
        ),
    )


def _template_to_dict(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    total_weight = sum(idf[word] for word in template.words)
    return {
        "label": template.label,
        "is_base": template.is_base,
        "drift": template.drift,
        "key_phrases": [f" {' '.join(phrase)} " for phrase in template.key_phrases],
        "words": [
            {"word": word, "offset": offset, "weight": idf[word] / total_weight}
            for offset, word in enumerate(template.words)
        ],
    }


def _typed_literal(value: list | dict, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _concat_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
