"""Queries for playlists, their sizes and their tracks."""

from pyspark.sql import DataFrame, SparkSession

from segue.defaults import MIN_TRACKS_TO_RECOMMEND
from segue.operators import playlists
from segue.operators.requests import fully_ranked_playlists
from segue.queries.common import catalog
from segue.queries.common_sql import CATALOG
from segue.sources.inputs import load


def playlist_track_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memberships of playlists that have a recommendation request."""
    requests = load(spark, data_dir, "recommend_requests")
    return playlists.filter_by_playlists(load(spark, data_dir, "memberships"), requests)


PLAYLIST_TRACK_URIS_SQL = """
SELECT * FROM memberships WHERE playlist_id IN (SELECT playlist_id FROM recommend_requests)"""


def filter_min_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memberships of playlists with at least `MIN_TRACKS_TO_RECOMMEND` rows."""
    memberships = load(spark, data_dir, "memberships")
    return playlists.filter_min_tracks(memberships, MIN_TRACKS_TO_RECOMMEND)


FILTER_MIN_TRACKS_SQL = """
SELECT * FROM memberships WHERE playlist_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY playlist_id) >= 10"""


def dedup_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracks by URI, keeping the first row."""
    return catalog(spark, data_dir)


DEDUP_TRACKS_SQL = f"WITH {CATALOG} SELECT * FROM catalog"


def playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join memberships to full track details; duplicate join keys on either side fan out."""
    tracks = load(spark, data_dir, "tracks")
    return playlists.playlist_tracks(load(spark, data_dir, "memberships"), tracks)


PLAYLIST_TRACKS_SQL = """
SELECT playlist_id, tracks.* FROM memberships JOIN tracks USING (track_uri)
WHERE playlist_id IS NOT NULL"""


def interacted_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog tracks in each playlist, with their details."""
    memberships = load(spark, data_dir, "memberships")
    return playlists.interacted_tracks(memberships, catalog(spark, data_dir))


INTERACTED_TRACKS_SQL = f"""WITH {CATALOG}
SELECT playlist_id, catalog.*
FROM (SELECT DISTINCT * FROM memberships) JOIN catalog USING (track_uri)
WHERE playlist_id IS NOT NULL"""


def non_interacted_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog tracks not yet in each playlist whose full ranking was requested."""
    return playlists.non_interacted_tracks(
        fully_ranked_playlists(load(spark, data_dir, "recommend_requests")),
        load(spark, data_dir, "memberships"),
        catalog(spark, data_dir).select("track_uri", "id", "name", "artists"),
    )


NON_INTERACTED_TRACKS_SQL = f"""WITH {CATALOG},
asked AS (
    SELECT DISTINCT playlist_id FROM recommend_requests WHERE top_k < 0 AND playlist_id IS NOT NULL
)
SELECT playlist_id, track_uri, id, name, artists
FROM (SELECT * FROM asked, catalog) ANTI JOIN memberships USING (playlist_id, track_uri)"""


def playlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the playlists and memberships that remain at each minimum playlist size."""
    return playlists.playlist_count(
        load(spark, data_dir, "memberships"), [1, 10, 50, 100]
    )


PLAYLIST_COUNT_SQL = """
SELECT min_tracks, count(size) AS playlists, coalesce(sum(size), 0)::BIGINT AS membership_rows
FROM (SELECT unnest([1, 10, 50, 100]) AS min_tracks)
LEFT JOIN (SELECT count(*) AS size FROM memberships WHERE playlist_id IS NOT NULL
           GROUP BY playlist_id) ON size >= min_tracks
GROUP BY ALL"""


def playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the memberships of each known or requested playlist."""
    requests = load(spark, data_dir, "recommend_requests")
    return playlists.playlist_sizes(load(spark, data_dir, "memberships"), requests)


PLAYLIST_SIZES_SQL = """
SELECT playlist_id, coalesce(n_tracks, 0) AS n_tracks
FROM (SELECT playlist_id, count(*) AS n_tracks FROM memberships GROUP BY ALL)
FULL JOIN (SELECT DISTINCT playlist_id FROM recommend_requests) USING (playlist_id)
WHERE playlist_id IS NOT NULL"""
