"""Clean, normalise, align, impute and blend score lists from any model.

A score list is the rows of `playlist_id, model_type, track_uri, predicted_rating` that share a
playlist and a model type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, exp, isnull, lit, when

from segue.defaults import COLLABORATIVE, CONTENT, CONTENT_WEIGHT, MODEL_TYPES, TOP_K
from segue.functions.numbers import desc_rounded, is_finite
from segue.operators.playlists import PAIR_KEYS, filter_by_playlists
from segue.plans.checkpoints import checkpoint
from segue.plans.joins import with_group_totals
from segue.plans.numbering import number_rows, top_rows

LIST_KEYS = ["playlist_id", "model_type"]
BLEND_COLUMNS = ["content_score", "collab_score", "combined_score"]

_SCORE_PREFIXES = {CONTENT: "content", COLLABORATIVE: "collab"}


def check_model_types(model_types: Sequence[str]) -> None:
    """Raise `ValueError` if `model_types` is empty or contains an unknown model type."""
    if not model_types or not set(model_types) <= set(MODEL_TYPES):
        raise ValueError(
            f"Model types must be among {MODEL_TYPES}, not {list(model_types)}"
        )


def check_weight(content_weight: float) -> None:
    """Raise `ValueError` if the blend weight is not in [0, 1]."""
    if not 0 <= content_weight <= 1:
        raise ValueError(
            f"content_weight must lie between 0 and 1, not {content_weight}"
        )


def clean_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate each list, keeping the highest finite rating per non-null URI."""
    return (
        scores.filter(col("track_uri").isNotNull() & is_finite(col("predicted_rating")))
        .groupBy(*LIST_KEYS, "track_uri")
        .agg(F.max("predicted_rating").alias("predicted_rating"))
    )


def rank_lists(scores: DataFrame) -> DataFrame:
    """Add each track's `rank` in its cleaned list by descending rating, breaking ties by URI."""
    return number_rows(
        checkpoint(scores), LIST_KEYS, [desc("predicted_rating"), "track_uri"], "rank"
    )


def exclude_known_tracks(scores: DataFrame, memberships: DataFrame) -> DataFrame:
    """Drop the scores of tracks that are already in the playlist."""
    known_pairs = filter_by_playlists(memberships, scores).select(PAIR_KEYS).distinct()
    return scores.join(known_pairs, PAIR_KEYS, "left_anti").select(scores.columns)


def softmax(scores: DataFrame) -> DataFrame:
    """Add `probability`, the softmax of the ratings within each cleaned list."""
    max_rating = F.max("predicted_rating").alias("peak")
    weighted = with_group_totals(checkpoint(scores), LIST_KEYS, max_rating).withColumn(
        "weight", exp(col("predicted_rating") - col("peak"))
    )
    return with_group_totals(
        weighted, LIST_KEYS, F.sum("weight").alias("total")
    ).select(*scores.columns, (col("weight") / col("total")).alias("probability"))


def align_scores(scores: DataFrame) -> DataFrame:
    """Pivot ratings into `content_score` and `collab_score`, null where a model has no rating."""
    model = col("model_type")
    rating = col("predicted_rating")
    score_cols = [
        F.max(when(model == model_type, rating)).alias(f"{prefix}_score")
        for model_type, prefix in _SCORE_PREFIXES.items()
    ]
    return (
        scores.filter(model.isin(list(_SCORE_PREFIXES)))
        .groupBy(PAIR_KEYS)
        .agg(*score_cols)
    )


def impute_missing_scores(aligned: DataFrame) -> DataFrame:
    """Fill null scores with the model's mean for the playlist, or 0, and flag them as imputed."""
    prefixes = _SCORE_PREFIXES.values()
    means = [avg(f"{prefix}_score").alias(f"{prefix}_mean") for prefix in prefixes]
    return with_group_totals(checkpoint(aligned), ["playlist_id"], *means).select(
        *PAIR_KEYS,
        *[
            coalesce(f"{prefix}_score", f"{prefix}_mean", lit(0.0)).alias(
                f"{prefix}_score"
            )
            for prefix in prefixes
        ],
        *[isnull(f"{prefix}_score").alias(f"{prefix}_imputed") for prefix in prefixes],
    )


def blend_scores(
    scores: DataFrame,
    memberships: DataFrame,
    content_weight: float = CONTENT_WEIGHT,
    top_k: int = TOP_K,
) -> DataFrame:
    """Return each playlist's `top_k` new tracks by the weighted sum of its two cleaned lists."""
    check_weight(content_weight)
    imputed = impute_missing_scores(align_scores(scores))
    content = col("content_score")
    collab = col("collab_score")
    combined = (content_weight * content + (1 - content_weight) * collab).alias(
        "combined_score"
    )
    candidates = exclude_known_tracks(
        imputed.select(*PAIR_KEYS, content, collab, combined), memberships
    )
    return top_rows(
        candidates,
        ["playlist_id"],
        [desc_rounded("combined_score"), "track_uri"],
        top_k,
    )
