"""Queries for candidate scores produced by external models."""

from pyspark.sql import DataFrame, SparkSession

from segue.operators import requests, scores
from segue.operators.catalog import attach_details, ranked_with_details
from segue.operators.playlists import PAIR_KEYS, filter_by_playlists
from segue.queries.common import catalog, clean_scores
from segue.queries.common_sql import CATALOG, SCORES
from segue.sources.inputs import load


def exclude_known_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop candidate scores for tracks that are already in the playlist."""
    memberships = load(spark, data_dir, "memberships")
    return scores.exclude_known_tracks(
        load(spark, data_dir, "candidate_scores"), memberships
    )


EXCLUDE_KNOWN_TRACKS_SQL = """
SELECT playlist_id, track_uri, model_type, predicted_rating
FROM candidate_scores ANTI JOIN memberships USING (playlist_id, track_uri)"""


def attach_track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich candidate scores with track details from the catalog."""
    df = load(spark, data_dir, "candidate_scores")
    return attach_details(
        df, catalog(spark, data_dir), ["id", "name", "artists", "album_name"]
    )


ATTACH_TRACK_DETAILS_SQL = f"""WITH {CATALOG}
SELECT playlist_id, track_uri, model_type, predicted_rating, id, name, artists, album_name
FROM candidate_scores LEFT JOIN catalog USING (track_uri)"""


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ratings to probabilities with a softmax per playlist and model type."""
    return scores.softmax(clean_scores(spark, data_dir))


SOFTMAX_SCORES_SQL = f"""WITH {SCORES}
SELECT * EXCLUDE (weight),
       weight / sum(weight) OVER (PARTITION BY playlist_id, model_type) AS probability
FROM (SELECT *, exp(predicted_rating - max(predicted_rating) OVER own_list) AS weight FROM scores
      WINDOW own_list AS (PARTITION BY playlist_id, model_type))"""


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the content and collaborative scores on playlist and track."""
    return scores.align_scores(clean_scores(spark, data_dir))


_ALIGNED = f"""{SCORES},
aligned AS (
    SELECT playlist_id, track_uri,
           a.predicted_rating AS content_score, b.predicted_rating AS collab_score
    FROM (SELECT * FROM scores WHERE model_type = 'content') a
    FULL JOIN (SELECT * FROM scores WHERE model_type = 'collaborative') b
    USING (playlist_id, track_uri)
)"""

ALIGN_SCORES_SQL = f"WITH {_ALIGNED} SELECT * FROM aligned"


def impute_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing aligned scores with each model's mean score for the playlist."""
    return scores.impute_missing_scores(align_scores(spark, data_dir))


_IMPUTED = f"""{_ALIGNED},
filled AS (
    SELECT playlist_id, track_uri,
           coalesce(a.content_score, avg(a.content_score) OVER playlist, 0) AS content_score,
           coalesce(a.collab_score, avg(a.collab_score) OVER playlist, 0) AS collab_score,
           a.content_score IS NULL AS content_imputed, a.collab_score IS NULL AS collab_imputed
    FROM aligned a WINDOW playlist AS (PARTITION BY playlist_id)
)"""

IMPUTE_MISSING_SCORES_SQL = f"WITH {_IMPUTED} SELECT * FROM filled"


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend content and collaborative scores into the top 10 recommendations per playlist."""
    ranked = scores.blend_scores(
        clean_scores(spark, data_dir), load(spark, data_dir, "memberships")
    )
    detail_cols = ["name", "artists"]
    return ranked_with_details(
        ranked, catalog(spark, data_dir), detail_cols, scores.BLEND_COLUMNS
    )


BLEND_SCORES_SQL = f"""WITH {CATALOG}, {_IMPUTED}
SELECT playlist_id,
       (row_number() OVER (
           PARTITION BY playlist_id ORDER BY round(combined_score, 9) DESC, track_uri
       ))::INTEGER AS rank,
       track_uri, name, artists, content_score, collab_score, combined_score
FROM (SELECT *, 0.8 * content_score + 0.2 * collab_score AS combined_score FROM filled)
ANTI JOIN memberships USING (playlist_id, track_uri) LEFT JOIN catalog USING (track_uri)
QUALIFY rank <= 10"""


def top_k_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `top_k` highest-scoring candidates per request, or all if `top_k` is negative."""
    requests_df = requests.with_defaults(load(spark, data_dir, "recommend_requests"))
    ranked = scores.rank_lists(
        filter_by_playlists(clean_scores(spark, data_dir), requests_df)
    )
    results = requests.cut_lists(requests_df, ranked, scores.LIST_KEYS)
    return results.selectExpr(
        "request_id", "cast(rank AS int) rank", *PAIR_KEYS, "predicted_rating"
    )


TOP_K_PER_REQUEST_SQL = f"""WITH {SCORES}
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY predicted_rating DESC, track_uri))
           ::INTEGER AS rank,
       playlist_id, track_uri, predicted_rating
FROM (SELECT DISTINCT request_id, playlist_id, coalesce(model_type, 'hybrid') AS model_type,
             coalesce(top_k, 10) AS top_k FROM recommend_requests)
JOIN scores USING (playlist_id, model_type)
QUALIFY top_k < 0 OR rank <= top_k"""
