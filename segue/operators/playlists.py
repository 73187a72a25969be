"""Derive playlist sizes and (non-)interacted tracks from membership rows, which may repeat."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from segue.plans import limits
from segue.plans.joins import lookup

PAIR_KEYS = ["playlist_id", "track_uri"]


def drop_null_playlists(df: DataFrame) -> DataFrame:
    """Drop rows with a null `playlist_id`."""
    return df.filter(col("playlist_id").isNotNull())


def playlist_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null playlist ids."""
    return drop_null_playlists(df).select("playlist_id").distinct()


def filter_by_playlists(df: DataFrame, playlists: DataFrame) -> DataFrame:
    """Keep the rows whose `playlist_id` exists in `playlists`, which may contain duplicates."""
    return lookup(df, playlist_ids(playlists), ["playlist_id"], "left_semi").select(
        df.columns
    )


def playlist_sizes(
    memberships: DataFrame, requested: DataFrame | None = None
) -> DataFrame:
    """Count the rows per playlist as `n_tracks`. Playlists found only in `requested` get 0."""
    counts = memberships.select("playlist_id", lit(1).alias("n_tracks"))
    if requested is not None:
        counts = counts.union(requested.select("playlist_id", lit(0)))
    return (
        drop_null_playlists(counts)
        .groupBy("playlist_id")
        .agg(F.sum("n_tracks").alias("n_tracks"))
    )


def filter_min_tracks(memberships: DataFrame, min_tracks: int) -> DataFrame:
    """Keep playlists with at least `min_tracks` rows, counting null, unknown and duplicate URIs."""
    eligible_playlists = playlist_sizes(memberships).filter(
        col("n_tracks") >= min_tracks
    )
    return filter_by_playlists(memberships, eligible_playlists)


def playlist_count(memberships: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the playlists and rows that remain at each minimum size, in a single pass."""
    size = col("n_tracks")
    counts = [
        struct(
            lit(threshold).alias("min_tracks"),
            count_if(size >= threshold).alias("playlists"),
            coalesce(F.sum(when(size >= threshold, size)), lit(0)).alias(
                "membership_rows"
            ),
        )
        for threshold in thresholds
    ]
    return (
        playlist_sizes(memberships)
        .agg(array(counts).alias("rows"))
        .select(inline("rows"))
    )


def playlist_tracks(memberships: DataFrame, tracks: DataFrame) -> DataFrame:
    """Inner join playlist rows to `tracks` on URI, keeping duplicates from both sides."""
    joined = lookup(drop_null_playlists(memberships), tracks, ["track_uri"])
    return joined.select("playlist_id", *tracks.columns)


def interacted_tracks(memberships: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each playlist's distinct catalog tracks with their metadata."""
    return playlist_tracks(memberships.select(PAIR_KEYS).distinct(), catalog)


def non_interacted_tracks(
    playlists: DataFrame, memberships: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the catalog tracks missing from each playlist in a small set of `playlists`.

    This needs a cross join and yields nearly the full catalog per playlist. The catalog is
    repartitioned first so no task produces a whole list. The recommenders never build this table.
    """
    repartitioned = catalog.repartition(
        limits.busy_partitions(catalog.sparkSession), "track_uri"
    )
    candidates = repartitioned.crossJoin(playlist_ids(playlists))
    known_pairs = (
        filter_by_playlists(memberships, playlists).select(PAIR_KEYS).distinct()
    )
    return candidates.join(known_pairs, PAIR_KEYS, "left_anti").select(
        "playlist_id", *catalog.columns
    )
