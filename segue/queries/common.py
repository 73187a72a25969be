"""Input loaders and output formatting helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from segue.defaults import MIN_TRACKS_TO_RECOMMEND
from segue.operators import scores
from segue.operators.catalog import dedup_tracks
from segue.operators.embeddings import track_embeddings
from segue.operators.interactions import build_interactions
from segue.sources import deliveries
from segue.sources.inputs import load


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate tracks, keeping the first row per track URI."""
    return dedup_tracks(load(spark, data_dir, "tracks"))


def stored_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embeddings for catalog tracks from the stored word vectors."""
    return track_embeddings(
        catalog(spark, data_dir), load(spark, data_dir, "word_vectors")
    )


def served_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build interactions for playlists with enough tracks to receive recommendations."""
    return build_interactions(
        load(spark, data_dir, "memberships"), MIN_TRACKS_TO_RECOMMEND
    )


def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings from external models, one per recommendation list and track."""
    return scores.clean_scores(load(spark, data_dir, "candidate_scores"))


def delivered_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived playlist files and return the valid records."""
    lines = deliveries.archive_lines(load(spark, data_dir, "membership_files"))
    return deliveries.parse_memberships(lines).accepted


def delivered_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived catalog files and return the valid records."""
    lines = deliveries.archive_lines(load(spark, data_dir, "track_files"))
    return deliveries.parse_tracks(lines).accepted


def explode_embedding(df: DataFrame) -> DataFrame:
    """Explode `embedding` into one `dim, value` row per element."""
    return df.select("*", posexplode("embedding").alias("dim", "value")).drop(
        "embedding"
    )


def ranked(df: DataFrame, score_column: str, alias: str | None = None) -> DataFrame:
    """Select `playlist_id, rank, track_uri` and `score_column`, renamed to `alias` if given."""
    rank = col("rank").cast("int")
    return df.select(
        "playlist_id", rank, "track_uri", col(score_column).alias(alias or score_column)
    )
