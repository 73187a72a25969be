"""Queries for the playlist-track interaction matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from segue.operators import interactions
from segue.plans.checkpoints import scratch_folder
from segue.plans.concurrency import run_concurrently
from segue.queries.common import catalog
from segue.queries.common_sql import CATALOG
from segue.sources.inputs import load, create_local_dataframe
from segue.sources.tables import replace_tables

_DENSE_WIDTH = 20


def interaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert memberships to events of strength 1, flagging whether each track is in the catalog."""
    memberships = load(spark, data_dir, "memberships")
    return interactions.interaction_events(memberships, catalog(spark, data_dir))


INTERACTION_EVENTS_SQL = f"""WITH {CATALOG}
SELECT playlist_id, track_uri, id, row_id IS NOT NULL AS catalogued, 1 AS event_strength
FROM memberships LEFT JOIN catalog USING (track_uri) WHERE playlist_id IS NOT NULL"""


def dense_interactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return a zero-filled count matrix for the 20 most frequent tracks.

    The column-to-track mapping is written to the `dense_columns` table.
    """
    memberships = load(spark, data_dir, "memberships")
    tracks = load(spark, data_dir, "tracks")
    counts, mapping = interactions.dense_matrix(memberships, tracks, _DENSE_WIDTH)
    columns = create_local_dataframe(
        spark, mapping.items(), "column_name string, track_uri string"
    )
    replace_tables(output_dir or scratch_folder(spark), {"dense_columns": columns})
    return counts


DENSE_INTERACTIONS_SQL = f"""
WITH held AS (
    SELECT * FROM memberships SEMI JOIN tracks USING (track_uri) WHERE playlist_id IS NOT NULL
),
places AS (
    SELECT track_uri, row_number() OVER (ORDER BY count(*) DESC, track_uri) AS place
    FROM held GROUP BY track_uri
)
SELECT playlist_id,
       {", ".join(f"count(*) FILTER (place = {n}) AS t{n:02d}" for n in range(1, 21))}
FROM held JOIN places USING (track_uri) GROUP BY ALL"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous row indices to playlists and column indices to catalog tracks."""
    playlists, tracks = run_concurrently(
        spark,
        lambda: interactions.playlist_index(load(spark, data_dir, "memberships")),
        lambda: interactions.track_index(load(spark, data_dir, "tracks")),
    )
    return (
        playlists.select(
            lit("playlist"), col("playlist_id").cast("string"), "playlist_index"
        )
        .union(tracks.select(lit("track"), "track_uri", "track_index"))
        .toDF("kind", "entity_key", "idx")
    )


_INDEXES = f"""{CATALOG},
playlist_numbers AS (
    SELECT playlist_id, row_number() OVER (ORDER BY playlist_id) - 1 AS playlist_index
    FROM memberships WHERE playlist_id IS NOT NULL GROUP BY playlist_id
),
track_numbers AS (
    SELECT track_uri, row_number() OVER (ORDER BY row_id) - 1 AS track_index FROM catalog
)"""

DENSE_ID_INDEX_SQL = f"""WITH {_INDEXES}
SELECT 'playlist' AS kind, playlist_id::VARCHAR AS entity_key, playlist_index AS idx
FROM playlist_numbers
UNION ALL SELECT 'track', track_uri, track_index FROM track_numbers"""


def sparse_interactions(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the sparse matrix's entries, shape and both ID mappings, and return the entries."""
    memberships = load(spark, data_dir, "memberships")
    tracks = load(spark, data_dir, "tracks")
    matrix = interactions.sparse_matrix(memberships, tracks)
    tables = {
        "entries": matrix.entries,
        "shape": create_local_dataframe(
            spark, [matrix.shape], "playlists bigint, tracks bigint"
        ),
        "playlist_index": matrix.playlists,
        "track_index": matrix.tracks,
    }
    return replace_tables(output_dir or scratch_folder(spark), tables)["entries"].read()


SPARSE_INTERACTIONS_SQL = f"""WITH {_INDEXES}
SELECT playlist_index, track_index, playlist_id, track_uri, count(*)::DOUBLE AS strength
FROM memberships JOIN playlist_numbers USING (playlist_id) JOIN track_numbers USING (track_uri)
GROUP BY ALL"""


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the matrix shape cheaply, to size a training job before running it."""
    tracks = load(spark, data_dir, "tracks")
    return interactions.estimate_shape(load(spark, data_dir, "memberships"), tracks)
