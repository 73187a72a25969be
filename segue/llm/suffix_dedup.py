"""Cross-document deduplication of long passages using a sparse suffix array.

Only suffixes that start at a minimiser (Roberts et al., 2004) are kept, about one in twenty. The
sampling is content-defined, so every copy of a passage is sampled at the same offsets (Grabowski
and Raniszewski, 2015). Suffixes are sorted globally, adjacent ones are compared, and matches are
extended in both directions.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, struct

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.documents import select_id_and_text, deduplicate_by_id
from segue.llm.repeats import extend_hits, strip_repeats
from segue.llm.words import SeedConfig, TokenizedBatch
from segue.plans import limits
from segue.plans.checkpoints import stage

_SORT_COLUMNS = ("suffix", "doc_id", "position")
_RUN_SCHEMA = (
    "doc_id bigint, position int, source_id bigint, source_position int, border string"
)


def remove_long_repeats(
    docs: DataFrame, min_words: int = 50, sort_words: int = 12
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalisation. The earliest document
    keeps a passage, and repeats within a single document are not removed. Suffixes are sorted by
    their first `sort_words` words, which affects performance but not the result.

    Returns one row per document with `doc_id, n_words, n_removed`, the removed word ranges as
    `repeats`, and the remaining `text` with its original whitespace. Null text stays null and has
    zero words. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    are excluded from matching and returned unchanged. Other columns are ignored, and empty input
    returns no rows.
    """
    seeding = SeedConfig(min_words, sort_words)
    texts = deduplicate_by_id(select_id_and_text(docs))
    valid_texts = texts.dropna()
    hits = match_adjacent_suffixes(build_sparse_suffix_array(valid_texts, seeding))
    return strip_repeats(texts, extend_hits(valid_texts, hits, seeding), seeding)


def build_sparse_suffix_array(texts: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Return the minimiser suffixes, range-partitioned and sorted by `suffix, doc_id, position`.

    `suffix` contains only the leading words. Ties are broken by document and position, so a
    frequent suffix can span multiple partitions instead of causing skew.
    """
    extract = partial(_extract_suffixes, seeding=seeding)
    return (
        texts.mapInArrow(extract, "suffix string, doc_id bigint, position int")
        .repartitionByRange(limits.busy_partitions(texts.sparkSession), *_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )


def match_adjacent_suffixes(suffix_array: DataFrame) -> DataFrame:
    """Pair each suffix that equals its predecessor with the first suffix of their run."""
    runs = stage(suffix_array.mapInArrow(_compare_adjacent_suffixes, _RUN_SCHEMA)).frame
    source_cols = ["source_id", "source_position"]
    # Only a partition's first and last runs can cross a boundary, giving two rows per partition.
    earliest = (
        F.min(struct(*source_cols)).over(Window.partitionBy("border")).alias("earliest")
    )
    boundary_runs = (
        runs.filter("border IS NOT NULL").select(*source_cols, earliest).distinct()
    )
    return (
        runs.join(broadcast(boundary_runs), source_cols, "left")
        .withColumns({name: coalesce(f"earliest.{name}", name) for name in source_cols})
        .filter("doc_id <> source_id OR position <> source_position")
        .select("doc_id", "position", *source_cols)
    )


def _extract_suffixes(batches: Batches, seeding: SeedConfig) -> Batches:
    for batch in arrays.split_batches(batches):
        words = TokenizedBatch(batch["text"])
        starts = words.anchors(seeding)
        lengths = np.full(len(starts), seeding.seed_words)
        key_words = words.strings().take(arrays.concat_ranges(starts, lengths))
        suffixes = pc.binary_join(
            pa.ListArray.from_arrays(arrays.offsets(lengths), key_words), " "
        )
        row_indices, positions = words.locate(starts)
        yield pa.record_batch(
            [suffixes, batch["doc_id"].take(row_indices), positions],
            names=list(_SORT_COLUMNS),
        )


def _compare_adjacent_suffixes(batches: Batches) -> Batches:
    """Yield a partition's hits, plus its first and last run heads with their suffix as `border`."""
    run_head = None
    for batch in batches:
        if run_head is None:
            yield _build_hit_batch(batch[:1], batch[:1], batch["suffix"][:1])
        else:
            batch = pa.concat_batches([run_head, batch])
        suffixes = batch["suffix"]
        is_repeat = np.pad(
            pc.equal(suffixes[1:], suffixes[:-1]).to_numpy(zero_copy_only=False), (1, 0)
        )
        head_indices = np.maximum.accumulate(
            np.where(is_repeat, 0, np.arange(len(batch)))
        )
        null_border = pa.nulls(is_repeat.sum(), suffixes.type)
        yield _build_hit_batch(
            batch.filter(is_repeat), batch.take(head_indices[is_repeat]), null_border
        )
        run_head = batch.take(head_indices[-1:])
    if run_head is not None:
        yield _build_hit_batch(run_head, run_head, run_head["suffix"])


def _build_hit_batch(
    rows: pa.RecordBatch, sources: pa.RecordBatch, border: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "position": rows["position"],
            "source_id": sources["doc_id"],
            "source_position": sources["position"],
            "border": border,
        }
    )
