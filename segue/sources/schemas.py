"""Schemas of the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = dict[str, str]

AUDIO_FEATURES = (
    "danceability",
    "energy",
    "tempo",
    "acousticness",
    "speechiness",
    "instrumentalness",
    "liveness",
)
OPTIONAL_AUDIO_FEATURES = ("loudness", "valence")

MEMBERSHIP: Columns = {"playlist_id": "bigint", "track_uri": "string"}
TRACK: Columns = {
    **dict.fromkeys(
        ["track_uri", "id", "name", "artists", "album_name", "release_date"], "string"
    ),
    **dict.fromkeys(AUDIO_FEATURES + OPTIONAL_AUDIO_FEATURES, "double"),
}
HYPERPARAMS: Columns = {
    **dict.fromkeys(["k", "vector_size", "window_size", "epochs", "sg"], "int"),
    "content_weight": "double",
}
SOURCE_FILE: Columns = {"file_id": "bigint", "file_name": "string"}
ARCHIVED_FILE: Columns = {**SOURCE_FILE, "csv_text": "string"}
REJECTED_RECORD: Columns = {**SOURCE_FILE, "record": "string", "reason": "string"}


def ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TABLES: Mapping[str, Columns] = {
    "memberships": MEMBERSHIP,
    "tracks": {"row_id": "bigint", **TRACK},
    "membership_files": ARCHIVED_FILE,
    "track_files": ARCHIVED_FILE,
    "word_vectors": {"token": "string", "embedding": "array<float>"},
    "candidate_scores": {
        **MEMBERSHIP,
        "model_type": "string",
        "predicted_rating": "double",
    },
    "recommend_requests": {
        "request_id": "bigint",
        "playlist_id": "bigint",
        "model_type": "string",
        "top_k": "int",
        "content_weight": "double",
        "requested_at": "timestamp",
    },
    "tuning_configs": {
        "config_id": "bigint",
        "model_type": "string",
        "hyperparams": f"struct<{ddl(HYPERPARAMS)}>",
    },
    "tuning_trials": {
        "run_id": "bigint",
        "config_id": "bigint",
        "fold": "int",
        "playlist_id": "bigint",
        "accuracy": "double",
    },
}


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise a `ValueError` listing any required columns missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks the required columns: {', '.join(missing)}")
