"""Approximate top-k ranking that avoids scoring every playlist-track pair.

Similar playlists have similar top tracks, so queries are clustered with k-means. Only the centroids
are scored against the full catalog, and each query is ranked against its cluster's shortlist.
Shortlist length is calibrated on probe queries from every cluster, which are also ranked exactly.
A query whose playlist already contains most of its shortlist falls back to the full catalog.
The softmax denominators cover all tracks and are estimated within a guaranteed error bound.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lit, xxhash64

from segue.defaults import HYBRID, SEED
from segue.functions.matrices import to_list_array
from segue.functions.vectors import divide, norm, unit
from segue.models.catalog_block import RATING, SIGNALS, SignalColumns
from segue.models.scoring import RankingQuery, rank_tracks, with_estimated_totals
from segue.plans import limits
from segue.plans.checkpoints import Measured, checkpoint, measure
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.plans.numbering import top_rows

# Shortlists are sized to contain this fraction of the exact top-k tracks.
TARGET_RECALL = 0.97

KMEANS_ITERATIONS = 4

_MIN_PROBES_PER_CLUSTER = 8
_GROWTH_FACTOR = 4


def propose_centroid_shortlists(
    centroids: DataFrame, tracks: Measured, min_length: int
) -> Iterator[DataFrame]:
    """Yield increasingly long shortlists of each centroid's top tracks.

    This works well for playlists, which all favour a small set of typical tracks.
    """
    for step in count(1):
        length = max(min_length, _GROWTH_FACTOR**step * math.isqrt(tracks.rows))
        yield rank_tracks(
            centroids.withColumn("top_k", lit(length)), tracks, probabilities=False
        )


def rank_shortlisted(
    query: RankingQuery, vectors: DataFrame, tracks: Measured, seen_tracks: DataFrame
) -> DataFrame:
    """Approximate `rank_tracks`, applying the same `query` to every row of `vectors`.

    `vectors` has one row per owner in `seen_tracks`. Rankings have the same length as the exact
    ones, and cosines and raw ratings are exact. Only the hybrid model has softmax values, which are
    within `denominators.TOLERANCE` of the true values.
    """

    def rank_exact(subset: DataFrame) -> DataFrame:
        subset_seen = lookup(
            seen_tracks, subset.select(owner_keys), owner_keys, "left_semi"
        )
        return rank_tracks(
            subset.drop("cluster", "_held"), tracks, subset_seen, probabilities=False
        )

    spark = vectors.sparkSession
    owner_keys = seen_tracks.drop("track_uri").columns
    seen_counts = seen_tracks.groupBy(owner_keys).agg(F.count("*").alias("_held"))
    queries = measure(query.for_each(vectors).join(seen_counts, owner_keys))
    if (
        not 0 < query.top_k < tracks.rows
        or queries.rows < 2
        or not all(tracks.widths.values())
    ):
        return rank_exact(queries.frame)

    clustered, centroids = _cluster_queries(query, queries, tracks)
    if query.model_type == HYBRID:
        clustered = checkpoint(with_estimated_totals(clustered, tracks, seen_tracks))
    probes_per_cluster = _MIN_PROBES_PER_CLUSTER + math.isqrt(
        queries.rows // len(centroids)
    )
    probes = top_rows(
        clustered, ["cluster"], [xxhash64(*owner_keys)], probes_per_cluster
    ).drop("rank")
    ground_truth = checkpoint(rank_exact(probes))
    # Exclude zero scores from recall: any track is as good as the one the tie-breaker chose.
    relevant = clustered.join(ground_truth.filter(col("ranked_by") != 0), owner_keys)
    # Size the shortlists so that fewer queries fall back to exact ranking than there are clusters.
    largest_counts = (
        clustered.select("_held").orderBy(desc("_held")).limit(len(centroids))
    )
    min_length = largest_counts.agg(F.min("_held")).first()[0] + query.top_k
    proposals = propose_centroid_shortlists(
        query.for_each(spark.createDataFrame(centroids)), tracks, min_length
    )
    shortlists, length = _calibrate_shortlists(
        proposals, relevant.select("cluster", "track_uri"), min_length
    )

    lengths = shortlists.groupBy("cluster").agg(F.count("*").alias("_length"))
    with_lengths = lookup(clustered, lengths, ["cluster"], "left")
    has_enough_candidates = col("_held") + query.top_k <= coalesce("_length", lit(0))
    fallback = measure(with_lengths.filter(~has_enough_candidates).drop("_length"))

    def rank_approximate() -> DataFrame:
        eligible = with_lengths.filter(has_enough_candidates).drop("_length")
        eligible_seen = lookup(seen_tracks, fallback, owner_keys, "left_anti")
        candidates = tracks.like(
            lookup(shortlists, tracks, ["track_uri"]), len(centroids) * length
        )
        return rank_tracks(
            eligible, candidates, eligible_seen, probabilities=False
        ).drop("cluster", "_held")

    if not fallback.rows:
        return rank_approximate()
    approximate, exact = run_concurrently(
        spark, rank_approximate, lambda: rank_exact(fallback.frame)
    )
    return approximate.unionByName(exact)


def _cluster_queries(
    query: RankingQuery, queries: Measured, tracks: Measured
) -> tuple[DataFrame, pa.Table]:
    """Return the queries with a `cluster` column, and a centroid table small enough to broadcast."""
    spark = queries.frame.sparkSession
    signals = SIGNALS[query.model_type]
    widths = [tracks.widths[signal.vector] for signal in signals]
    # A single model's ordering depends only on the vector's direction. In the hybrid model the norm
    # of the factors also matters, so they are scaled by their maximum effect on the combined score.
    scale = 1.0
    if query.model_type == HYBRID:
        max_norm = tracks.frame.agg(F.max(norm("factors"))).first()[0] or 1.0
        scale = (
            max(query.content_weight, 0.01)
            / max(1 - query.content_weight, 0.01)
            / max_norm
        )

    def scale_features(signal: SignalColumns) -> Column:
        is_hybrid_rating = query.model_type == HYBRID and signal == RATING
        return divide(signal.vector, scale) if is_hybrid_rating else unit(signal.vector)

    features = array_to_vector(concat(*map(scale_features, signals)))
    max_broadcast_rows = limits.BROADCAST_BYTES(spark) // (8 * sum(widths))
    num_clusters = max(min(math.isqrt(queries.rows), max_broadcast_rows), 2)
    k_means = KMeans(
        k=num_clusters, maxIter=KMEANS_ITERATIONS, initMode="random", seed=SEED
    )
    model = k_means.setPredictionCol("cluster").fit(
        queries.frame.select(features.alias("features"))
    )

    centroid_matrix = np.array(model.clusterCenters())
    centroids = {"cluster": np.arange(len(centroid_matrix), dtype=np.int32)}
    for signal, vectors in zip(signals, np.split(centroid_matrix, widths[:1], axis=1)):
        centroids[signal.vector] = to_list_array(
            vectors * scale if signal == RATING else vectors
        )
    clustered = model.transform(queries.frame.withColumn("features", features)).drop(
        "features"
    )
    return checkpoint(clustered), pa.table(centroids)


def _calibrate_shortlists(
    proposals: Iterator[DataFrame], relevant: DataFrame, min_length: int
) -> tuple[DataFrame, int]:
    """Return the shortest shortlists that reach `TARGET_RECALL` on `relevant`, and their length."""
    sample = measure(relevant)
    required_hits = math.ceil(TARGET_RECALL * sample.rows)
    while True:
        shortlists = checkpoint(next(proposals).select("cluster", "track_uri", "rank"))
        hits_by_rank = (
            lookup(shortlists, sample, ["cluster", "track_uri"])
            .groupBy("rank")
            .count()
            .toArrow()
        )
        ranks, counts = (
            column.to_numpy() for column in hits_by_rank.sort_by("rank").columns
        )
        if counts.sum() >= required_hits:
            length = int(
                ranks[counts.cumsum() - counts < required_hits].max(initial=min_length)
            )
            return shortlists.filter(col("rank") <= length).drop("rank"), length
