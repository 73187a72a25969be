"""Deduplicate the track catalog by URI and join its metadata onto other DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from segue.plans.checkpoints import checkpoint, measure
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.plans.numbering import Order, first_rows


def dedup_tracks(tracks: DataFrame, order: Order = ("row_id",)) -> DataFrame:
    """Build the catalog by keeping the first row per non-null URI, as sorted by `order`."""
    return first_rows(tracks.filter(col("track_uri").isNotNull()), ["track_uri"], order)


def track_uris(tracks: DataFrame) -> DataFrame:
    """Return the distinct non-null track URIs."""
    return tracks.select("track_uri").filter(col("track_uri").isNotNull()).distinct()


def filter_to_catalog(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Keep the rows whose URI exists in `tracks`."""
    return lookup(df, track_uris(tracks), ["track_uri"], "left_semi").select(df.columns)


def attach_details(
    df: DataFrame, catalog: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Left join the catalog's `detail_cols` onto `df`. They are null for unmatched URIs."""
    joined = lookup(
        df, catalog.select("track_uri", *detail_cols), ["track_uri"], "left"
    )
    return joined.select(*df.columns, *detail_cols)


def ranked_with_details(
    ranked: DataFrame,
    catalog: DataFrame,
    detail_cols: Sequence[str],
    score_cols: Sequence[Column | str],
) -> DataFrame:
    """Join catalog metadata onto ranked lists for display.

    The output columns are `playlist_id, rank, track_uri`, then `detail_cols`, then `score_cols`.
    """
    base_cols = ["playlist_id", col("rank").cast("int"), "track_uri"]
    rankings, metadata = run_concurrently(
        ranked.sparkSession,
        lambda: checkpoint(ranked.select(*base_cols, *score_cols)),
        lambda: measure(catalog.select("track_uri", *detail_cols)),
    )
    joined = lookup(rankings, metadata, ["track_uri"], "left")
    return joined.select(*base_cols, *detail_cols, *rankings.columns[len(base_cols) :])
