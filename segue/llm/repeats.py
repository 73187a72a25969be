"""Seed extension and span removal: the final steps shared by both passage deduplicators.

A hit pairs an occurrence of a seed with its earliest occurrence, the source. The hit count is
therefore linear rather than quadratic in the number of documents that share a passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    lit,
    struct,
)

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.words import SeedConfig, TokenizedBatch
from segue.plans.checkpoints import stage
from segue.plans.joins import join_groups, salted_join

# Hits on the same diagonal share a source excerpt if they fall in one block of this many words.
_CHAIN_WORDS = 256
_EXTENDED_SCHEMA = "doc_id bigint, start int, end int, seed bigint, fingerprint bigint"
_STRIPPED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: int, end: int>>, text string"
)


def extend_hits(docs: DataFrame, hits: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return spans `doc_id, start, end` of at least `min_words` words seen in an earlier document.

    `hits` has columns `doc_id, position, source_id, source_position`. Each hit is extended in both
    directions while the document matches its source. A source may contain the seed but not the
    full passage, so unresolved windows are then matched against each other to avoid missing any
    duplicates.
    """
    chains = stage(_chain_hits(hits, seeding))
    join_keys = ["source_id", "first", "last"]
    excerpts = _extract_excerpts(docs, chains.frame.select(*join_keys))
    chains_with_excerpts = salted_join(
        chains.frame, excerpts, join_keys, fact_rows=chains.rows
    )
    chains_by_doc = chains_with_excerpts.groupBy("doc_id").agg(
        collect_list(struct("source_id", "facing", "seeds", "excerpt")).alias("chains")
    )
    extend = partial(_extend_batches, seeding=seeding)
    extended = stage(
        docs.join(chains_by_doc, "doc_id").mapInArrow(extend, _EXTENDED_SCHEMA)
    )
    window_matches = join_groups(
        extended.frame.filter("fingerprint IS NOT NULL"),
        extended.rows,
        ["seed", "fingerprint"],
        col("group_rows") > 1,
        earliest=F.min("doc_id"),
    ).filter("doc_id > earliest")
    cols = ["doc_id", "start", "end"]
    return (
        extended.frame.filter("fingerprint IS NULL")
        .select(cols)
        .union(window_matches.select(cols))
    )


def strip_repeats(
    docs: DataFrame, repeats: DataFrame, seeding: SeedConfig
) -> DataFrame:
    """Remove each document's `repeats`, including other occurrences of their windows within it.

    Returns `doc_id, n_words, n_removed`, the maximal removed word spans as `repeats`, and `text`.
    """
    spans = repeats.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    strip = partial(_strip_batches, width=seeding.min_words)
    return docs.join(spans, "doc_id", "left").mapInArrow(strip, _STRIPPED_SCHEMA)


def _chain_hits(hits: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Group nearby hits on the same diagonal into chains.

    Source position `first` aligns with document position `facing`.
    """
    diagonal = (col("position") - col("source_position")).alias("shift")
    source_block = expr(f"source_position DIV {_CHAIN_WORDS}").alias("stretch")
    return (
        hits.groupBy("doc_id", "source_id", diagonal, source_block)
        .agg(
            collect_list("position").alias("seeds"),
            greatest(F.min("source_position") - seeding.reach, lit(0)).alias("first"),
            (F.max("source_position") + seeding.min_words - 1).alias("last"),
        )
        .selectExpr(
            "doc_id", "source_id", "first", "last", "first + shift AS facing", "seeds"
        )
    )


def _extract_excerpts(docs: DataFrame, source_spans: DataFrame) -> DataFrame:
    """Extract words `first` through `last` from each source, once per distinct span."""

    def extract_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            words = TokenizedBatch(batch["text"])
            spans, row = arrays.list_items(batch["spans"])
            first, last = (spans.field(name).to_numpy() for name in ("first", "last"))
            start = words.starts[words.bounds[row] + first]
            end = words.ends[
                np.minimum(words.bounds[row] + last, words.bounds[row + 1] - 1)
            ]
            content = words.content[arrays.concat_ranges(start, end - start)]
            excerpt = arrays.to_strings(content, arrays.offsets(end - start))
            columns = [batch["doc_id"].take(row), first, last, excerpt]
            yield pa.record_batch(
                columns, names=["source_id", "first", "last", "excerpt"]
            )

    spans_by_source = source_spans.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set(struct("first", "last")).alias("spans")
    )
    schema = "source_id bigint, first int, last int, excerpt string"
    return docs.join(spans_by_source, "doc_id").mapInArrow(extract_batches, schema)


def _extend_batches(batches: Batches, seeding: SeedConfig) -> Batches:
    """Yield confirmed duplicate spans (null fingerprint) and fingerprinted unresolved windows."""
    width = seeding.min_words
    for batch in arrays.split_batches(batches):
        words = TokenizedBatch(batch["text"])
        seeds, starts, ends = _find_maximal_matches(batch, words)
        is_long = ends - starts >= width
        starts, ends = np.divmod(
            np.unique(starts[is_long] << 32 | ends[is_long]), 1 << 32
        )
        nulls = pa.nulls(len(starts), pa.int64())
        yield _build_range_batch(batch, words, starts, ends - starts, nulls, nulls)

        windows = words.windows(width)
        anchors = words.minimisers(seeding)[windows]
        is_hit = arrays.covered(seeds, seeds + 1, len(words))
        resolved = arrays.covered(starts, ends - width + 1, len(words))
        unresolved = is_hit[anchors] & ~resolved[windows]
        seed = words.seeds(seeding)[anchors[unresolved]].view(np.int64)
        fingerprint = arrays.window_hashes(words.hashes, width)[
            windows[unresolved]
        ].view(np.int64)
        yield _build_range_batch(
            batch, words, windows[unresolved], width, seed, fingerprint
        )


def _find_maximal_matches(
    batch: pa.RecordBatch, words: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hit's seed position and the surrounding span that matches an earlier document."""
    chains, row = arrays.list_items(batch["chains"])
    sources = TokenizedBatch(chains.field("excerpt"))
    lengths = np.diff(sources.bounds)
    aligned_starts = words.bounds[row] + chains.field("facing").to_numpy()
    aligned_pos = arrays.concat_ranges(aligned_starts, lengths)
    doc_idx = np.repeat(row, lengths)
    is_earlier = chains.field("source_id").to_numpy() < batch["doc_id"].to_numpy()[row]
    is_match = np.repeat(is_earlier, lengths)
    is_match &= (words.bounds[doc_idx] <= aligned_pos) & (
        aligned_pos < words.bounds[doc_idx + 1]
    )
    is_match &= words.hashes.take(aligned_pos, mode="clip") == sources.hashes

    positions, chain_idx = arrays.list_items(chains.field("seeds"))
    seeds = words.bounds[row[chain_idx]] + positions.to_numpy()
    shift = (aligned_starts - sources.bounds[:-1])[chain_idx]
    mismatches = np.concatenate([[-1], np.flatnonzero(~is_match), [len(is_match)]])
    next_mismatch = np.searchsorted(mismatches, seeds - shift)
    left = np.maximum(mismatches[next_mismatch - 1] + 1, sources.bounds[chain_idx])
    right = np.minimum(mismatches[next_mismatch], sources.bounds[chain_idx + 1])
    return seeds, left + shift, right + shift


def _build_range_batch(
    batch: pa.RecordBatch,
    words: TokenizedBatch,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    seed: pa.Array | np.ndarray,
    fingerprint: pa.Array | np.ndarray,
) -> pa.RecordBatch:
    row, start = words.locate(starts)
    end = (start + lengths).astype(np.int32)
    columns = [batch["doc_id"].take(row), start, end, seed, fingerprint]
    return pa.record_batch(
        columns, names=["doc_id", "start", "end", "seed", "fingerprint"]
    )


def _strip_batches(batches: Batches, width: int) -> Batches:
    for batch in arrays.split_batches(batches):
        has_repeats = pc.is_valid(batch["spans"])
        if len(without_repeats := batch.filter(pc.invert(has_repeats))):
            words = TokenizedBatch(without_repeats["text"])
            yield _remove_words(without_repeats, words, np.zeros(len(words), bool))
        if len(with_repeats := batch.filter(has_repeats)):
            words = TokenizedBatch(with_repeats["text"])
            spans, row = arrays.list_items(with_repeats["spans"])
            start, end = (
                words.bounds[row] + spans.field(n).to_numpy() for n in ("start", "end")
            )
            is_repeat = arrays.covered(start, end - width + 1, len(words))
            repeat_starts = words.windows(width)[
                is_repeat[words.first_occurrences(width)]
            ]
            drop_mask = arrays.covered(repeat_starts, repeat_starts + width, len(words))
            yield _remove_words(with_repeats, words, drop_mask)


def _remove_words(
    batch: pa.RecordBatch, words: TokenizedBatch, drop_mask: np.ndarray
) -> pa.RecordBatch:
    """Remove each run of words flagged in `drop_mask`, along with its trailing whitespace."""
    padded = np.pad(drop_mask, 1)
    edges = padded[:-1] != padded[1:]
    edges[words.bounds] = True
    starts = np.flatnonzero(edges & padded[1:])
    ends = np.flatnonzero(edges & padded[:-1])
    row, position = words.locate(starts)
    span_offsets = np.searchsorted(starts, words.bounds)

    next_word_start = np.append(words.starts, len(words.content))[ends]
    span_bytes = (
        np.minimum(next_word_start, words.text_bounds[row + 1]) - words.starts[starts]
    )
    content = np.delete(
        words.content, arrays.concat_ranges(words.starts[starts], span_bytes)
    )
    text = arrays.to_strings(
        content, words.text_bounds - arrays.offsets(span_bytes)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [position, (position + ends - starts).astype(np.int32)], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(arrays.offsets(ends - starts)[span_offsets]),
            "repeats": pa.ListArray.from_arrays(span_offsets, spans),
            "text": pc.if_else(pc.is_valid(batch["text"]), text, None),
        }
    )
