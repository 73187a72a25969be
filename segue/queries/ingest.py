"""Queries that ingest deliveries, validate inputs and merge deliveries into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from segue.jobs import ingest, merge
from segue.plans.checkpoints import scratch_folder
from segue.queries.common import (
    explode_embedding,
    delivered_memberships,
    delivered_tracks,
)
from segue.sources.deliveries import archive_lines
from segue.sources.inputs import load


def scan_memberships(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Parse the archived playlist files into typed records, quarantining invalid records."""
    lines = archive_lines(load(spark, data_dir, "membership_files"))
    return ingest.load_memberships(lines, output_dir or scratch_folder(spark)).drop(
        "file_name"
    )


def scan_tracks(spark: SparkSession, data_dir: str, output_dir: str = "") -> DataFrame:
    """Parse the archived catalog files into typed records, quarantining invalid records."""
    lines = archive_lines(load(spark, data_dir, "track_files"))
    records = ingest.load_tracks(lines, output_dir or scratch_folder(spark))
    return records.drop("file_name").withColumn(
        "record_no", col("record_no").cast("int")
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Count the membership and track rows that fail each data quality check."""
    memberships = load(spark, data_dir, "memberships")
    tracks = load(spark, data_dir, "tracks")
    return ingest.validate_inputs(
        memberships, tracks, output_dir or scratch_folder(spark)
    )


def merge_catalog_delivery(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert the archived catalog files into the stored catalog and return the result."""
    tracks = load(spark, data_dir, "tracks")
    updates = delivered_tracks(spark, data_dir)
    return merge.merge_catalog(tracks, updates, output_dir or scratch_folder(spark))


def merge_membership_delivery(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Merge each archived playlist file exactly once and return the playlist-track counts."""
    return merge.merge_memberships(
        load(spark, data_dir, "memberships"),
        delivered_memberships(spark, data_dir),
        output_dir or scratch_folder(spark),
    )


def refresh_track_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert track embeddings from the archived catalog files and return all stored embeddings."""
    embeddings = merge.refresh_track_embeddings(
        load(spark, data_dir, "tracks"),
        delivered_tracks(spark, data_dir),
        load(spark, data_dir, "word_vectors"),
        output_dir or scratch_folder(spark),
    )
    return explode_embedding(embeddings).select(
        "track_uri", "dim", "value", "merge_action"
    )
