"""Data quality checks for input rows that would break or distort the models."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from segue.functions.numbers import is_missing
from segue.functions.text import is_artist_list
from segue.operators.catalog import track_uris
from segue.operators.playlists import PAIR_KEYS
from segue.plans.checkpoints import checkpoint
from segue.plans.joins import lookup
from segue.sources.schemas import AUDIO_FEATURES, require_columns

_TRACK_COLUMNS = (
    "row_id",
    "track_uri",
    "id",
    "name",
    "artists",
    "release_date",
    *AUDIO_FEATURES,
)


@dataclass(frozen=True)
class ValidationResult:
    """A table's failure count per check, and its failing rows labelled with `check_name`."""

    summary: DataFrame
    offenders: DataFrame


def check_memberships(memberships: DataFrame, tracks: DataFrame) -> ValidationResult:
    """Check for null keys, tracks missing from the catalog and duplicate pairs.

    Identical failing rows are reported once, with a count.
    """
    require_columns(memberships, PAIR_KEYS, "memberships")
    require_columns(tracks, ["track_uri"], "tracks")
    playlist = col("playlist_id")
    uri = col("track_uri")
    row_count = col("copies")
    pair_counts = memberships.groupBy(PAIR_KEYS).agg(count("*").alias("copies"))
    catalog_uris = track_uris(tracks).withColumn("catalogued", lit(True))
    failure_counts = {
        "null_playlist_id": when(playlist.isNull(), row_count),
        "null_track_uri": when(uri.isNull(), row_count),
        "uncatalogued_track": when(
            uri.isNotNull() & col("catalogued").isNull(), row_count
        ),
        "repeated_pair": when(playlist.isNotNull() & uri.isNotNull(), row_count - 1),
    }
    return _build_validation_result(
        "memberships",
        lookup(pair_counts, catalog_uris, ["track_uri"], "left"),
        PAIR_KEYS,
        failure_counts,
    )


def check_tracks(tracks: DataFrame) -> ValidationResult:
    """Check for null keys, duplicate URIs, shared ids, malformed artists and missing attributes."""
    require_columns(tracks, _TRACK_COLUMNS, "tracks")
    duplicate_uris = (
        tracks.groupBy("track_uri")
        .agg(F.min("row_id").alias("first_row"), F.max("row_id").alias("last_row"))
        .filter(col("first_row") < col("last_row"))
    )
    shared_ids = (
        tracks.groupBy("id")
        .agg((F.min("track_uri") < F.max("track_uri")).alias("shared"))
        .filter("shared")
    )
    joined = lookup(
        lookup(tracks, duplicate_uris, ["track_uri"], "left"),
        shared_ids,
        ["id"],
        "left",
    )
    failure_conditions = {
        "null_track_uri": col("track_uri").isNull(),
        "repeated_track_uri": col("row_id") > col("first_row"),
        "null_id": col("id").isNull(),
        "shared_id": col("shared"),
        "bad_artists": ~is_artist_list(col("artists")),
        "missing_text": col("name").isNull() | col("release_date").isNull(),
        "missing_feature": reduce(
            or_, [is_missing(col(name)) for name in AUDIO_FEATURES]
        ),
    }
    failure_counts = {
        name: when(condition, 1) for name, condition in failure_conditions.items()
    }
    return _build_validation_result(
        "tracks", joined.withColumn("copies", lit(1)), tracks.columns, failure_counts
    )


def _build_validation_result(
    table_name: str,
    df: DataFrame,
    output_cols: list[str],
    failure_counts: Mapping[str, Column],
) -> ValidationResult:
    """Build the per-check summary and select the failing rows.

    Each row of `df` represents `copies` input rows. `failure_counts` maps each check name to the
    number of those rows that fail it.
    """
    counts = [
        coalesce(n, lit(0)).cast("bigint").alias(name)
        for name, n in failure_counts.items()
    ]
    checked = checkpoint(df.select(*output_cols, "copies", *counts))
    totals = checked.agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ["copies", *failure_counts]
        ]
    )
    summary = totals.unpivot(
        "copies", list(failure_counts), "check_name", "bad_rows"
    ).select(
        lit(table_name).alias("table_name"),
        "check_name",
        "bad_rows",
        col("copies").alias("total_rows"),
    )
    row_results = checked.unpivot(
        output_cols, list(failure_counts), "check_name", "bad_rows"
    )
    return ValidationResult(summary, row_results.filter(col("bad_rows") > 0))
