"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Documents that share a sketch form a bucket. The result is equivalent to aligning all pairs in every
bucket, but costs about one alignment per member regardless of bucket size:

1. Exact duplicates are collapsed, with the smallest id as their representative.
2. Every member is aligned with its bucket's most central document, and the matches form clusters.
3. Only cross-cluster pairs remain unresolved. Near duplicates differ in so few shingles that their
   rarest ones must overlap (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006), so these pairs
   are found by a join on rare shingles. This excludes documents that merely quote the same passage.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.components import connected_components
from segue.llm.documents import select_id_and_text, deduplicate_by_id
from segue.llm.order_minhash import OrderMinHash
from segue.plans.checkpoints import StagedTable, stage, stage_result
from segue.plans.joins import join_groups, salted_join

_SKETCHED = "doc_id bigint, digest binary, buckets array<bigint>"
_CANDIDATES = "doc_id bigint, buckets array<bigint>, company bigint, length int, shingles array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id` and `is_duplicate` per document.

    A cluster is a connected component of near-duplicate pairs. Its `class_id` is the smallest
    `doc_id`, and all other members are duplicates. Matching ignores case and differences in ASCII
    whitespace. Texts shorter than a shingle match only exact duplicates; null and blank texts are
    duplicates of each other. Rows are deduplicated by id, keeping the text that sorts last. A row
    with a null id has no cluster and is never a duplicate. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = deduplicate_by_id(select_id_and_text(docs))
    clusters = texts.select("doc_id").join(
        _find_duplicates(texts, method), "doc_id", "left"
    )
    return clusters.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "class_id IS NOT NULL AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Drop the rows that `cluster_near_duplicates` treats as duplicates, keeping all columns."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = _find_duplicates(select_id_and_text(unique_docs), method)
    return unique_docs.join(
        duplicates, unique_docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_duplicates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return `doc_id, class_id` for every document except each cluster's representative."""
    return stage_result(
        lambda: _build_clusters(texts.filter("doc_id IS NOT NULL"), method)
    ).frame


def _build_clusters(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    sketches = stage(
        texts.mapInArrow(partial(_sketch_batches, method=method), _SKETCHED)
    )
    digests = sketches.frame.select("doc_id", "digest")
    exact_matches = join_groups(
        digests,
        sketches.rows,
        ["digest"],
        _has_multiple_rows(),
        original=F.min("doc_id"),
    )
    exact_duplicates = stage(
        exact_matches.filter("doc_id > original").select("doc_id", "original")
    ).frame
    representatives = StagedTable(
        sketches.frame.join(exact_duplicates, "doc_id", "left_anti"), sketches.rows
    )

    candidates = _find_candidates(texts, representatives, method)
    clusters = connected_components(
        _verified(_build_star_pairs(candidates), candidates, method)
    )
    unresolved = _find_unresolved_candidates(candidates, clusters)
    cross_cluster_pairs = _verified(
        _find_unresolved_pairs(unresolved, method), unresolved, method
    )
    return connected_components(
        clusters.union(cross_cluster_pairs).union(exact_duplicates)
    )


def _find_candidates(
    texts: DataFrame, sketches: StagedTable, method: OrderMinHash
) -> StagedTable:
    """Return documents that share a bucket, with their shingles, buckets and total bucket size."""
    row_count = sketches.rows * method.sketches
    members = join_groups(
        _members(sketches.frame), row_count, ["bucket"], _has_multiple_rows()
    )
    shared_buckets = members.groupBy("doc_id").agg(
        collect_list("bucket").alias("buckets"), F.sum("group_rows").alias("company")
    )
    add_shingles = partial(_shingle_batches, method=method)
    return stage(
        texts.join(shared_buckets, "doc_id").mapInArrow(add_shingles, _CANDIDATES)
    )


def _build_star_pairs(candidates: StagedTable) -> DataFrame:
    """Pair each bucket member with the member whose total bucket size (`company`) is largest."""
    members = _members(candidates.frame)
    center_id = _star_center_value("doc_id")
    star_pairs = join_groups(
        members, candidates.rows, ["bucket"], _has_multiple_rows(), other_id=center_id
    )
    return (
        star_pairs.filter("doc_id <> other_id").select("doc_id", "other_id").distinct()
    )


def _find_unresolved_candidates(
    candidates: StagedTable, clusters: DataFrame
) -> StagedTable:
    """Return candidates in multi-cluster buckets, with their cluster id and those buckets."""
    labelled = candidates.frame.select("doc_id", "buckets").join(
        clusters, "doc_id", "left"
    )
    members = _members(labelled.withColumn("class_id", coalesce("class_id", "doc_id")))
    unresolved = _filter_multi_cluster_groups(members, candidates.rows, "bucket")
    doc_buckets = unresolved.groupBy("doc_id", "class_id").agg(
        collect_list("bucket").alias("buckets")
    )
    return stage(candidates.frame.drop("buckets").join(doc_buckets, "doc_id"))


def _find_unresolved_pairs(unresolved: StagedTable, method: OrderMinHash) -> DataFrame:
    """Return cross-cluster pairs that share a bucket and could still be near duplicates.

    At least one document in each pair is outside the group's main cluster, which avoids a self-join
    of that potentially large cluster.
    """
    rare_shingles = _select_rare_shingles(unresolved.frame, method)
    postings = stage(
        _filter_multi_cluster_groups(
            *rare_shingles, "shingle", main_class=_star_center_value("class_id")
        )
    )
    doc_struct = struct("doc_id", "class_id", "length", "buckets")
    non_main_postings = postings.frame.filter("class_id <> main_class").select(
        "shingle", doc_struct.alias("b")
    )
    all_postings = postings.frame.select("shingle", doc_struct.alias("a"))
    return (
        salted_join(
            all_postings, non_main_postings, ["shingle"], fact_rows=postings.rows
        )
        .filter("a.class_id <> b.class_id AND arrays_overlap(a.buckets, b.buckets)")
        .filter(
            f"least(a.length, b.length) >= {method.share}d * greatest(a.length, b.length)"
        )
        .selectExpr(
            "least(a.doc_id, b.doc_id) doc_id", "greatest(a.doc_id, b.doc_id) other_id"
        )
        .distinct()
    )


def _select_rare_shingles(texts: DataFrame, method: OrderMinHash) -> StagedTable:
    """Return one row for each of a document's rarest shingles, for prefix filtering.

    The prefix length is one more than the number of shingles a near duplicate may be missing.
    Shingles unique to the document's cluster count towards it first, and often fill it entirely.
    """
    shingles = texts.select("doc_id", "class_id", explode("shingles").alias("shingle"))
    shared_shingles = _filter_multi_cluster_groups(
        shingles, texts.agg(F.sum("length")).first()[0] or 0, "shingle"
    )
    by_frequency = sort_array(collect_list(struct("group_rows", "shingle"))).shingle
    ranked = shared_shingles.groupBy("doc_id").agg(by_frequency.alias("ranked"))
    max_missing = size("ranked") - ceil(method.share * col("length")).cast("int")
    prefix = array_distinct(F.slice("ranked", 1, greatest(max_missing + 1, lit(0))))
    joined = texts.drop("shingles").join(ranked, "doc_id")
    return stage(joined.withColumn("shingle", explode(prefix)).drop("ranked"))


def _verified(
    pairs: DataFrame, candidates: StagedTable, method: OrderMinHash
) -> DataFrame:
    """Filter `pairs` to those confirmed as near duplicates by alignment."""

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            match_mask = [
                method.are_alike(left.values.to_numpy(), right.values.to_numpy())
                for left, right in zip(batch["shingles"], batch["other_shingles"])
            ]
            yield batch.select(["doc_id", "other_id"]).filter(match_mask)

    staged_pairs = stage(pairs)
    if not staged_pairs.rows:
        return staged_pairs.frame
    joined = staged_pairs.frame
    for key, shingles_col in [("doc_id", "shingles"), ("other_id", "other_shingles")]:
        sequences = candidates.frame.selectExpr(
            f"doc_id AS {key}", f"shingles AS {shingles_col}"
        )
        joined = salted_join(joined, sequences, [key], fact_rows=staged_pairs.rows)
    return joined.mapInArrow(verify_batches, staged_pairs.frame.schema)


def _members(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", explode("buckets")).drop(
        "buckets", "shingles", "digest"
    )


def _filter_multi_cluster_groups(
    df: DataFrame, row_count: int, key: str, **aggregates: Column
) -> DataFrame:
    has_multiple_clusters = F.min("class_id") < F.max("class_id")
    return join_groups(
        df,
        row_count,
        [key],
        col("is_mixed"),
        is_mixed=has_multiple_clusters,
        **aggregates,
    )


def _has_multiple_rows() -> Column:
    return col("group_rows") > 1


def _star_center_value(column: str) -> Column:
    return max_by(column, struct("company", "doc_id"))


def _sketch_batches(batches: Batches, method: OrderMinHash) -> Batches:
    for batch in arrays.split_batches(batches):
        sequences = list(method.shingles(batch["text"]))
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sequences]
        buckets = _to_list_array([method.sketch(shingles) for shingles in sequences])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "buckets": buckets}
        )


def _shingle_batches(batches: Batches, method: OrderMinHash) -> Batches:
    for batch in arrays.split_batches(batches):
        shingles = _to_list_array(list(method.shingles(batch["text"])))
        with_length = batch.drop_columns("text").append_column(
            "length", shingles.value_lengths()
        )
        yield with_length.append_column("shingles", shingles)


def _to_list_array(hashes: list[np.ndarray]) -> pa.Array:
    offsets = arrays.offsets(np.array([len(values) for values in hashes]))
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))
