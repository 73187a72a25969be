"""Extract the main text of web pages by labelling their blocks with a minimum cut.

Each block is connected to the source or the sink by its log-odds of being content. The log-odds are
the sum of a markup score and a classifier score for the block's features; the classifier is trained
on corpus pages with explicit markup. Smoothness edges, weighted by DOM proximity, penalise giving
neighbouring blocks different labels, so a short line is kept with the surrounding paragraphs.

Pages are labelled within their input partitions, without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, pmod, xxhash64

from segue.llm import arrays
from segue.llm import html_blocks as zones
from segue.llm.arrays import Batches
from segue.llm.documents import text_or_empty
from segue.llm.html_blocks import TextBlock, Page
from segue.llm.min_cut import min_cut_source_side

BlockFeatures = tuple[int, int, int]

_MAX_SIZE, _MAX_LINKED = 7, 4
_SENTENCE_ENDS = (".", "!", "?", "\u2026", "\u3002", '."', ".\u201d")
# The classifier is regularised towards these prior weights (bias, size, link density, sentence
# end). The strength is a fixed minimum plus the equivalent of `_PRIOR_EXAMPLES` examples per class.
_PRIOR_WEIGHTS = np.array([-3.5, 0.9, -1.0, 1.0])
_MIN_PULL = 0.05
_PRIOR_EXAMPLES = 200
_NEWTON_STEPS = 25

_MAX_CLASSIFIER_LOG_ODDS = 3.0
_ZONE_LOG_ODDS = {
    zones.ASIDE: -10.0,
    zones.FORM: -10.0,
    zones.LEAD_IN: -2.0,
    zones.PLAIN: 0.0,
    zones.NAMED_CONTENT: 2.5,
    zones.MAIN: 2.8,
    zones.ARTICLE: 4.0,
}
_HEADING_LOG_ODDS = 1.5
_OUTSIDE_CONTENT_LOG_ODDS = -5.0
_MIN_CONTENT_SHARE = 0.25

# Cost of cutting between adjacent blocks, indexed by tree distance. Siblings are at distance 2.
_SMOOTHNESS = (2.0, 2.0, 2.0, 1.2, 0.5, 0.3, 0.1)
_SIBLING_SMOOTHNESS = 0.5
# Multiplier on that cost when the blocks are in different zones or differ sharply in link density.
_CONTRAST_SMOOTHNESS_FACTOR = 0.1
_CAPACITY_SCALE = 100


def extract_main_text(pages: DataFrame, sample_pages: int = 2000) -> DataFrame:
    """Extract the main text from each `page_id, url, html` row.

    Returns `page_id`, `url`, `text` and `n_chars`. The text consists of the page's content blocks
    in order, separated by blank lines, with character references decoded and whitespace collapsed.
    The classifier is trained on at most `sample_pages` pages, sampled by hash; extraction always
    processes every page in full.

    Null HTML is treated as empty, and a page without content yields an empty text. A block is
    dropped if both labels have equal cost. Each input row produces one output row, even if its id
    or URL is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    extract = partial(
        _extract_batches, classifier=fit_block_classifier(pages, sample_pages)
    )
    texts = pages.mapInArrow(extract, "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def fit_block_classifier(
    pages: DataFrame, sample_pages: int
) -> dict[BlockFeatures, float]:
    """Fit a logistic regression on sampled pages and return content log-odds per feature tuple.

    Article blocks are positive examples, and boilerplate blocks (menus, footers, etc.) are negative
    ones. Class weights are balanced. If either class has no examples, the prior weights are used.
    """
    sample_hash = xxhash64("page_id", "url")
    sample = pages.filter(pmod(sample_hash, max(pages.count(), 1)) < sample_pages)
    examples = sample.orderBy(sample_hash).limit(sample_pages).select("html")
    partition_counts = examples.mapInArrow(
        _count_examples, "cells array<array<bigint>>"
    ).collect()
    cells = np.array(
        [cell for row in partition_counts for cell in row.cells], float
    ).reshape(-1, 5)
    features = np.insert(cells[:, :3], 0, 1, axis=1)
    is_content = cells[:, 3]
    counts = cells[:, 4]
    weights = _PRIOR_WEIGHTS
    if 0 < is_content.sum() < len(cells):
        class_totals = np.where(
            is_content, counts @ is_content, counts @ (1 - is_content)
        )
        sample_weights = counts / class_totals
        reg_param = _MIN_PULL + _PRIOR_EXAMPLES / class_totals.min()
        # Use an upper bound on the Hessian so that every step decreases the loss.
        hessian_bound = features.T * sample_weights @ features / 4 + reg_param * np.eye(
            len(weights)
        )
        for _ in range(_NEWTON_STEPS):
            errors = sample_weights * (
                1 / (1 + np.exp(-features @ weights)) - is_content
            )
            gradient = errors @ features + reg_param * (weights - _PRIOR_WEIGHTS)
            weights = weights - np.linalg.solve(hessian_bound, gradient)
    return {
        block_features: float(
            np.clip(
                weights @ (1, *block_features),
                -_MAX_CLASSIFIER_LOG_ODDS,
                _MAX_CLASSIFIER_LOG_ODDS,
            )
        )
        for block_features in product(
            range(_MAX_SIZE + 1), range(_MAX_LINKED + 1), range(2)
        )
    }


def _extract_block_features(block: TextBlock) -> BlockFeatures:
    """Return the log2 word count bucket, the link density in quarters and a sentence-end flag."""
    size = min(block.words.bit_length(), _MAX_SIZE)
    return (
        size,
        round(block.link_share * _MAX_LINKED),
        int(block.text.endswith(_SENTENCE_ENDS)),
    )


def _count_examples(batches: Batches) -> Batches:
    counts = Counter(
        (*_extract_block_features(block), int(block.zone == zones.ARTICLE))
        for batch in arrays.split_batches(batches, "html")
        for markup in batch["html"].to_pylist()
        for block in Page(markup).blocks
        if block.zone in (zones.ARTICLE, zones.ASIDE)
    )
    cells = [[*cell, count] for cell, count in sorted(counts.items())]
    yield pa.record_batch({"cells": pa.array([cells], pa.list_(pa.list_(pa.int64())))})


def _extract_batches(
    batches: Batches, classifier: dict[BlockFeatures, float]
) -> Batches:
    for batch in arrays.split_batches(batches, "html"):
        texts = []
        for page in map(Page, batch["html"].to_pylist()):
            capacities = [
                round(log_odds * _CAPACITY_SCALE)
                for log_odds in _compute_log_odds(page, classifier)
            ]
            content_mask = min_cut_source_side(
                capacities, _build_smoothness_edges(page)
            )
            texts.append(
                "\n\n".join(
                    block.text for block, keep in zip(page.blocks, content_mask) if keep
                )
            )
        yield batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )


def _compute_log_odds(
    page: Page, classifier: dict[BlockFeatures, float]
) -> Iterator[float]:
    content_zone = _find_content_zone(page)
    for block in page.blocks:
        is_title = block.is_heading and block.zone == zones.LEAD_IN
        if zones.PLAIN <= block.zone < content_zone:
            zone_log_odds = _OUTSIDE_CONTENT_LOG_ODDS
        else:
            zone_log_odds = _ZONE_LOG_ODDS[zones.ARTICLE if is_title else block.zone]
        yield zone_log_odds + classifier[
            _extract_block_features(block)
        ] + block.is_heading * _HEADING_LOG_ODDS


def _find_content_zone(page: Page) -> int:
    """Return the highest-confidence zone with an `<h1>` or a large enough share of the words."""
    word_counts, title_zones = Counter(), set()
    for block in page.blocks:
        if block.zone >= zones.PLAIN:
            word_counts[block.zone] += block.words
            if page.boxes[block.box].name == "h1":
                title_zones.add(block.zone)
    large_zones = {
        zone
        for zone, count in word_counts.items()
        if count >= _MIN_CONTENT_SHARE * word_counts.total()
    }
    return max(title_zones | large_zones, default=zones.PLAIN)


def _build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield edges that connect each block to the previous block and to its previous sibling."""

    def make_edge(u: int, v: int, weight: float) -> tuple[int, int, int]:
        first, second = page.blocks[u], page.blocks[v]
        is_similar = (
            first.zone == second.zone
            and abs(first.link_share - second.link_share) < 0.5
        )
        return (
            u,
            v,
            round(
                weight
                * _CAPACITY_SCALE
                * (1 if is_similar else _CONTRAST_SMOOTHNESS_FACTOR)
            ),
        )

    last_child = {}
    for i, block in enumerate(page.blocks):
        if i:
            distance = page.distance(page.blocks[i - 1], block, len(_SMOOTHNESS) - 1)
            yield make_edge(i - 1, i, _SMOOTHNESS[distance])
        parent = page.boxes[block.box].parent
        if last_child.get(parent, i) < i - 1:
            yield make_edge(last_child[parent], i, _SIBLING_SMOOTHNESS)
        last_child[parent] = i
