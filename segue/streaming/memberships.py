"""Streaming jobs that ingest memberships and count them per playlist and playlist-track pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from segue.defaults import MIN_TRACKS_TO_EVALUATE, MIN_TRACKS_TO_RECOMMEND
from segue.operators.catalog import track_uris
from segue.operators.interactions import pair_counts
from segue.operators.playlists import PAIR_KEYS, playlist_sizes
from segue.plans.checkpoints import measure
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.sources.deliveries import folder_lines, parse_memberships
from segue.sources.schemas import MEMBERSHIP, REJECTED_RECORD, SOURCE_FILE, ddl
from segue.sources.tables import Table
from segue.streaming.batches import AVAILABLE_NOW, StreamingJob, Trigger, for_each_batch


def ingest_files(
    spark: SparkSession,
    landing_folder: str,
    folder: str,
    files_per_batch: int = 1000,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingJob:
    """Append records from incoming CSV files to `memberships` or `quarantine/memberships`."""
    accepted = Table(
        spark, f"{folder}/memberships", schema=ddl(SOURCE_FILE | MEMBERSHIP)
    )
    rejected = Table(
        spark, f"{folder}/quarantine/memberships", schema=ddl(REJECTED_RECORD)
    )

    def process_batch(lines: DataFrame, label: str) -> None:
        parsed = parse_memberships(lines)
        run_concurrently(
            spark,
            lambda: accepted.append(parsed.accepted, label),
            lambda: rejected.append(parsed.rejected, label),
        )

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = folder_lines(reader, landing_folder)
    query = for_each_batch(
        lines, f"{folder}/checkpoints/memberships", process_batch, trigger
    )
    return StreamingJob([query], accepted, rejected)


def track_playlist_sizes(
    memberships: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Upsert counts into `playlist_sizes`, with recommendation and evaluation eligibility flags."""
    table = Table(memberships.sparkSession, f"{folder}/playlist_sizes", ["playlist_id"])
    sizes = playlist_sizes(memberships).withColumns(
        {
            "can_recommend": col("n_tracks") >= MIN_TRACKS_TO_RECOMMEND,
            "can_evaluate": col("n_tracks") >= MIN_TRACKS_TO_EVALUATE,
        }
    )
    query = for_each_batch(
        sizes, f"{folder}/checkpoints/playlist_sizes", table.upsert, trigger
    )
    return StreamingJob([query], table)


def track_interaction_counts(
    memberships: DataFrame,
    tracks: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingJob:
    """Upsert playlist-track counts into `interaction_counts`.

    Rows with a null key or no matching catalog track go to `quarantine/interactions`.
    """
    spark = memberships.sparkSession
    counts = Table(
        spark, f"{folder}/interaction_counts", PAIR_KEYS, one_row_per_key=True
    )
    quarantine = Table(spark, f"{folder}/quarantine/interactions")
    catalog = measure(track_uris(tracks).withColumn("catalogued", lit(True)))

    def upsert_counts(df: DataFrame, label: str) -> None:
        counts.upsert(lookup(df, catalog, ["track_uri"]).select(df.columns), label)

    def quarantine_invalid_rows(df: DataFrame, label: str) -> None:
        reason = (
            when(col("playlist_id").isNull(), "null_playlist_id")
            .when(col("track_uri").isNull(), "null_track_uri")
            .when(col("catalogued").isNull(), "uncatalogued_track")
        )
        flagged = lookup(df, catalog, ["track_uri"], "left").select(
            *PAIR_KEYS, reason.alias("reason")
        )
        quarantine.append(flagged.filter(col("reason").isNotNull()), label)

    checkpoints = f"{folder}/checkpoints"
    queries = [
        for_each_batch(
            pair_counts(memberships),
            f"{checkpoints}/interactions",
            upsert_counts,
            trigger,
        ),
        for_each_batch(
            memberships, f"{checkpoints}/unresolved", quarantine_invalid_rows, trigger
        ),
    ]
    return StreamingJob(queries, counts, quarantine)
