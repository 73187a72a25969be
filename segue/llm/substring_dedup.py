"""Cross-document substring deduplication using seed-and-extend matching.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum seed hash of each window as an
anchor, so two documents that share a window share an anchor. Documents are joined on their anchors,
matches are extended in both directions, and maximal repeats over the length threshold are removed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, octet_length, struct

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.documents import select_id_and_text, deduplicate_by_id
from segue.llm.repeats import extend_hits, strip_repeats
from segue.llm.words import SeedConfig, TokenizedBatch
from segue.plans import limits
from segue.plans.checkpoints import stage, stage_result
from segue.plans.joins import join_groups

_ANCHOR_DTYPE = np.dtype(
    [("seed", "<i8"), ("doc_id", "<i8"), ("position", "<i4"), ("shared", "?")]
)
# Target input text size per bucket. One task sorts the anchors of each bucket.
_BUCKET_TEXT_BYTES = 64 * limits.MIB


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Repeats
    are detected against the original input, so the earliest document keeps a passage; repeats
    within a single document are not removed. `seed_words` affects performance but not the result.

    Returns one row per document with `doc_id, n_words, n_removed`, the removed word ranges as
    `repeats`, and the remaining `text` with its original whitespace. Null text stays null and has
    zero words. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are excluded from matching and returned unchanged. Other columns are ignored, and empty input
    returns no rows.
    """
    return _find_and_strip_repeats(
        deduplicate_by_id(select_id_and_text(docs)), SeedConfig(min_words, seed_words)
    )


def apply_substring_dedup(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_substrings`, preserving all input columns.

    `n_chars`, if present, is recomputed for modified texts. Documents that have all their words
    removed are dropped.
    """
    unique_docs = deduplicate_by_id(docs)
    seeding = SeedConfig(min_words, seed_words)
    modified = stage_result(
        lambda: _find_and_strip_repeats(select_id_and_text(unique_docs), seeding)
        .filter("n_removed > 0")
        .drop("repeats")
    ).frame
    updates = {"text": modified["text"], "n_chars": length(modified["text"])}
    columns = [
        (
            coalesce(updates[name], unique_docs[i]).alias(name)
            if name in updates
            else unique_docs[i]
        )
        for i, name in enumerate(unique_docs.columns)
    ]
    joined = unique_docs.join(
        modified, unique_docs["doc_id"] == modified["doc_id"], "left"
    )
    should_keep = modified["doc_id"].isNull() | (
        modified["n_removed"] < modified["n_words"]
    )
    return joined.filter(should_keep).select(columns)


def _find_and_strip_repeats(texts: DataFrame, seeding: SeedConfig) -> DataFrame:
    valid_texts = texts.dropna()
    shared_anchors = stage(_find_shared_anchors(valid_texts, seeding))
    with_source = join_groups(
        shared_anchors.frame,
        shared_anchors.rows,
        ["seed"],
        col("source.doc_id") < col("latest"),
        source=F.min(struct("doc_id", "position")),
        latest=F.max("doc_id"),
    )
    hits = with_source.filter(struct("doc_id", "position") != col("source")).selectExpr(
        "doc_id",
        "position",
        "source.doc_id AS source_id",
        "source.position AS source_position",
    )
    return strip_repeats(texts, extend_hits(valid_texts, hits, seeding), seeding)


def _find_shared_anchors(texts: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return `seed, doc_id, position` for anchors that share their seed with another anchor.

    Most anchors are unique, so they are shuffled as packed binary per bucket, and only shared ones
    are expanded to rows. Each batch sends a seed to its hash bucket only once, regardless of how
    many of its texts contain it.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / _BUCKET_TEXT_BYTES),
        limits.busy_partitions(texts.sparkSession),
    )
    pack = partial(_pack_anchors, seeding=seeding, buckets=buckets)
    return (
        texts.mapInArrow(pack, "bucket int, anchors binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(_filter_shared_anchors, "seed bigint, doc_id bigint, position int")
    )


def _winnow(batch: pa.RecordBatch, seeding: SeedConfig) -> np.ndarray:
    words = TokenizedBatch(batch["text"])
    anchor_indices = words.anchors(seeding)
    anchors = np.zeros(len(anchor_indices), _ANCHOR_DTYPE)
    row_indices, anchors["position"] = words.locate(anchor_indices)
    anchors["doc_id"] = batch["doc_id"].to_numpy()[row_indices]
    # Winnowing is biased towards small hashes, so rehash to restore a uniform distribution.
    anchors["seed"] = arrays.mix64(words.seeds(seeding)[anchor_indices]).view(np.int64)
    return anchors


def _mark_shared(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return anchors sorted by seed with duplicates marked shared, and a first-occurrence mask."""
    anchors = anchors.take(np.argsort(anchors["seed"]))
    is_first = arrays.run_starts(anchors["seed"])
    anchors["shared"] |= ~(is_first & np.roll(is_first, -1))
    return anchors, is_first


def _pack_anchors(batches: Batches, seeding: SeedConfig, buckets: int) -> Batches:
    for batch in batches:
        anchor_chunks = [
            _winnow(chunk, seeding) for chunk in arrays.split_batches([batch])
        ]
        anchors, is_first = _mark_shared(np.concatenate(anchor_chunks))
        bucket_ids = (
            np.where(is_first, anchors["seed"], np.arange(len(anchors))) % buckets
        ).astype("i4")
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(arrays.run_starts(bucket_ids[order]))
        packed = [
            chunk.tobytes() for chunk in np.split(anchors.take(order), starts)[1:]
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "anchors": pa.array(packed, pa.binary()),
            }
        )


def _filter_shared_anchors(batches: Batches) -> Batches:
    packed = [arrays.to_bytes(batch["anchors"])[0] for batch in batches]
    if packed:
        anchors, _ = _mark_shared(np.concatenate(packed).view(_ANCHOR_DTYPE))
        columns = ("seed", "doc_id", "position")
        yield pa.record_batch(
            {name: anchors[name][anchors["shared"]] for name in columns}
        )
