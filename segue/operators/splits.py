"""Reproducible holdout and k-fold splits within each playlist.

Rows are ordered by a seeded hash of their own values, so a playlist's split is independent of
input order, partitioning and other playlists. Rows with a null URI are excluded.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    sequence,
    unhex,
    when,
)

from segue.defaults import FOLDS, SEED, TEST_RATIO
from segue.operators.playlists import PAIR_KEYS
from segue.plans import limits
from segue.plans.numbering import in_large_group, number_rows

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"


def explode_occurrences(interactions: DataFrame) -> DataFrame:
    """Explode each pair into `strength` rows, each with a one-based `occurrence` number.

    Pairs with a very high count are exploded in batches across several tasks to avoid skew.
    """
    batch_size = limits.GROUP_ROWS(interactions.sparkSession)
    strength = col("strength")
    batch_start = col("first")
    regular = interactions.filter(strength <= batch_size).withColumn("first", lit(1))
    skewed = (
        interactions.filter(strength > batch_size)
        .withColumn("first", explode(sequence(lit(1), strength, lit(batch_size))))
        .repartition(
            limits.busy_partitions(interactions.sparkSession), *PAIR_KEYS, "first"
        )
    )
    occurrence = explode(
        sequence(batch_start, least(batch_start + batch_size - 1, strength))
    )
    return (
        regular.union(skewed)
        .withColumn("occurrence", occurrence)
        .drop("strength", "first")
    )


def holdout_split(
    interactions: DataFrame, test_ratio: float = TEST_RATIO, seed: int = SEED
) -> DataFrame:
    """Assign each row a `split`, with `ceil(test_ratio * n)` of a playlist's n rows in `test`.

    At least one row stays in `train`, so a single-row playlist has no test rows.
    """
    if not 0 < test_ratio < 1:
        raise ValueError(f"test_ratio must lie between 0 and 1, not {test_ratio}")
    size = col("size")
    test_size = least(ceil(size * lit(Decimal(str(test_ratio)))), size - 1)
    split = when(col("position") <= test_size, TEST).otherwise(TRAIN).alias("split")
    return _shuffle_within_playlists(interactions, f"{seed}:holdout").select(
        *PAIR_KEYS, "occurrence", split
    )


def kfold_assign(
    interactions: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each row a zero-based `fold`, or null if its playlist has fewer rows than folds.

    A playlist's folds are equal in size, with any remainder distributed over the first folds.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    size = col("size")
    row_index = col("position") - 1
    fold_size = floor(size / folds)
    remainder = size % folds
    fold = greatest(
        floor(row_index / (fold_size + 1)), floor((row_index - remainder) / fold_size)
    )
    return _shuffle_within_playlists(interactions, f"{seed}:kfold").select(
        *PAIR_KEYS, "occurrence", when(size >= folds, fold).cast("int").alias("fold")
    )


def fold_interactions(
    interactions: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return the interactions for every `fold` and `fold_role`.

    A pair is in a fold's validation set if any occurrence is assigned to that fold, and in its
    training set if any occurrence is not. It can be in both, and keeps its full strength in each.
    """
    # Regular playlists are aggregated in the task that assigned their folds. Skewed playlists span
    # many tasks and need another shuffle, so handle them separately to avoid shuffling every row.
    is_skewed = in_large_group(explode_occurrences(interactions), ["playlist_id"])
    regular, skewed = (
        kfold_assign(interactions.filter(condition), folds, seed)
        .groupBy(PAIR_KEYS)
        .agg(
            count("*").alias("strength"),
            array([count_if(col("fold") == fold) for fold in range(folds)]).alias(
                "dealt"
            ),
        )
        for condition in (~is_skewed, is_skewed)
    )
    fold_counts = (
        regular.union(skewed)
        .select(*PAIR_KEYS, "strength", posexplode("dealt").alias("fold", "copies"))
        .withColumn("fold_role", explode(lit([TRAIN, VALIDATION])))
    )
    occurrences = col("copies")
    has_role = when(col("fold_role") == TRAIN, occurrences < col("strength")).otherwise(
        occurrences > 0
    )
    return fold_counts.filter(has_role).select(
        "fold", "fold_role", *PAIR_KEYS, "strength"
    )


def _shuffle_within_playlists(interactions: DataFrame, salt: str) -> DataFrame:
    """Return one row per occurrence, with its pseudorandom `position` and its playlist's `size`."""
    non_null_pairs = interactions.filter(col("track_uri").isNotNull())
    sort_key = unhex(md5(concat_ws(":", lit(salt), *PAIR_KEYS, "occurrence")))
    return number_rows(
        explode_occurrences(non_null_pairs),
        ["playlist_id"],
        [sort_key],
        "position",
        "size",
    )
