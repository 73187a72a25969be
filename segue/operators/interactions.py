"""Build the playlist-by-track count matrix in long, sparse indexed and dense formats.

Most of the library works on *interactions*: one row of `playlist_id, track_uri, strength` per
pair. Null and uncatalogued URIs are retained because they count towards a playlist's size.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from segue.operators.catalog import filter_to_catalog
from segue.operators.playlists import (
    PAIR_KEYS,
    filter_min_tracks,
    playlist_ids,
    drop_null_playlists,
)
from segue.plans.checkpoints import stage_sorted, measure
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.plans.numbering import number_rows

_SKETCH_BITS = 14


@dataclass(frozen=True)
class SparseMatrix:
    """The count matrix's non-zero entries, playlist and track index mappings, and shape."""

    entries: DataFrame
    playlists: DataFrame
    tracks: DataFrame
    shape: tuple[int, int]


def pair_counts(memberships: DataFrame) -> DataFrame:
    """Count the occurrences of each URI in each playlist."""
    return (
        drop_null_playlists(memberships)
        .groupBy(PAIR_KEYS)
        .agg(count("*").alias("strength"))
    )


def build_interactions(memberships: DataFrame, min_tracks: int = 1) -> DataFrame:
    """Build and materialize the interactions of playlists with at least `min_tracks` rows."""
    if min_tracks > 1:
        memberships = filter_min_tracks(memberships, min_tracks)
    return stage_sorted(pair_counts(memberships), "track_uri", "playlist_id")


def interaction_events(memberships: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one event of strength 1 per playlist row, with the catalog `id` of matched tracks."""
    catalog_ids = catalog.select("track_uri", "id", lit(True).alias("catalogued"))
    return lookup(
        drop_null_playlists(memberships), catalog_ids, ["track_uri"], "left"
    ).select(
        *PAIR_KEYS,
        "id",
        col("catalogued").isNotNull().alias("catalogued"),
        lit(1).alias("event_strength"),
    )


def playlist_index(memberships: DataFrame) -> DataFrame:
    """Assign each playlist a zero-based matrix row index, in ascending id order."""
    numbered = number_rows(playlist_ids(memberships), [], ["playlist_id"], "number")
    return numbered.select("playlist_id", (col("number") - 1).alias("playlist_index"))


def track_index(tracks: DataFrame) -> DataFrame:
    """Assign each URI a zero-based matrix column index, in order of first appearance."""
    non_null_tracks = tracks.filter(col("track_uri").isNotNull())
    first_seen = non_null_tracks.groupBy("track_uri").agg(
        F.min("row_id").alias("row_id")
    )
    numbered = number_rows(first_seen, [], ["row_id"], "number")
    return numbered.select("track_uri", (col("number") - 1).alias("track_index"))


def sparse_matrix(memberships: DataFrame, tracks: DataFrame) -> SparseMatrix:
    """Build the sparse count matrix, with a row per playlist and a column per catalog track."""
    interactions, row_index, col_index = run_concurrently(
        memberships.sparkSession,
        lambda: build_interactions(memberships),
        lambda: measure(playlist_index(memberships)),
        lambda: measure(track_index(tracks)),
    )
    indexed = lookup(
        lookup(interactions, col_index, ["track_uri"]), row_index, ["playlist_id"]
    )
    strength = col("strength").cast("double")
    entries = indexed.select("playlist_index", "track_index", *PAIR_KEYS, strength)
    return SparseMatrix(
        entries, row_index.frame, col_index.frame, (row_index.rows, col_index.rows)
    )


def dense_matrix(
    memberships: DataFrame, tracks: DataFrame, width: int
) -> tuple[DataFrame, dict[str, str]]:
    """Return zero-filled counts of the `width` most frequent tracks and a column-to-URI mapping."""
    matched = filter_to_catalog(drop_null_playlists(memberships), tracks)
    top_tracks = (
        matched.groupBy("track_uri")
        .count()
        .orderBy(desc("count"), "track_uri")
        .take(width)
    )
    col_names = [f"t{i:02d}" for i in range(1, width + 1)]
    uri_by_col = {name: row.track_uri for name, row in zip(col_names, top_tracks)}
    counts = [
        count_if(col("track_uri") == uri_by_col.get(name)).alias(name)
        for name in col_names
    ]
    return matched.groupBy("playlist_id").agg(*counts), uri_by_col


def estimate_shape(memberships: DataFrame, tracks: DataFrame) -> DataFrame:
    """Estimate the number of rows, columns, non-empty columns and non-zero entries within about 1%.

    Only theta sketches are shuffled, not the rows. They are unaffected by order and duplicates.
    """
    matched = filter_to_catalog(drop_null_playlists(memberships), tracks)
    sketch_inputs = {
        "playlists": (drop_null_playlists(memberships), ["playlist_id"]),
        "catalog_tracks": (tracks.filter(col("track_uri").isNotNull()), ["track_uri"]),
        "held_tracks": (matched, ["track_uri"]),
        "filled_cells": (matched, PAIR_KEYS),
    }
    estimates = []
    for quantity, (df, keys) in sketch_inputs.items():
        estimate = theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*keys), _SKETCH_BITS)
        )
        estimates.append(
            df.agg(lit(quantity).alias("quantity"), estimate.alias("estimate"))
        )
    return reduce(DataFrame.union, estimates)
