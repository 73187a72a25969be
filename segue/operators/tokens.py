"""Tokenize track attributes as input for the content model."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, NumericType

from segue.functions.numbers import bucketize_level
from segue.functions.text import artist_names, words
from segue.plans.checkpoints import measure
from segue.plans.joins import lookup
from segue.sources.inputs import create_local_dataframe

# Track attributes to tokenize. The order determines which words share a training context window.
DEFAULT_ATTRIBUTES = (
    "name",
    "artists",
    "danceability",
    "energy",
    "tempo",
    "release_date",
    "acousticness",
    "speechiness",
    "instrumentalness",
    "liveness",
)

MIN_WORD_COUNT = 5


def check_attributes(attributes: Sequence[str], columns: Collection[str]) -> None:
    """Raise `ValueError` unless `attributes` is a non-empty subset of the catalog `columns`."""
    if not attributes or not set(attributes) <= set(columns):
        raise ValueError(
            f"Attributes must be among {', '.join(columns)}, not {list(attributes)}"
        )


def attribute_tokens(tracks: DataFrame, attribute: str) -> Column:
    """Tokenize one column according to its data type.

    Arrays yield one token per element, numbers become `<level>_<attribute>`, and text is split
    into words. Null text is treated like a null number, so a missing value still yields a token.
    """
    value = col(attribute)
    data_type = tracks.schema[attribute].dataType
    if isinstance(data_type, ArrayType):
        return coalesce(array_compact(value.cast("array<string>")), array())
    if attribute == "artists":
        return artist_names(value)
    if isinstance(data_type, NumericType):
        return array(concat(bucketize_level(value), lit(f"_{attribute}")))
    return coalesce(words(value.cast("string")), array(lit(f"high_{attribute}")))


def all_tokens(
    tracks: DataFrame, attributes: Sequence[str] = DEFAULT_ATTRIBUTES
) -> Column:
    """Concatenate a track's tokens in attribute order, for lookup in the word vectors."""
    check_attributes(attributes, tracks.columns)
    return concat(*[attribute_tokens(tracks, attribute) for attribute in attributes])


def track_tokens(
    catalog: DataFrame, attributes: Sequence[str] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Return one row of `track_uri, pos, attribute, token` per token."""

    def label_tokens(attribute: str) -> Column:
        return transform(
            attribute_tokens(catalog, attribute),
            lambda token: struct(
                lit(attribute).alias("attribute"), token.alias("token")
            ),
        )

    tokens = posexplode(concat(*map(label_tokens, attributes)))
    return catalog.select("track_uri", tokens).select("track_uri", "pos", "col.*")


def sentences(
    catalog: DataFrame, attributes: Sequence[str] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Build the training corpus of `words` per track, also splitting artist names into words."""
    text = array_join(all_tokens(catalog, attributes), " ")
    return catalog.select("track_uri", words(text).alias("words"))


def vocabulary(corpus: DataFrame, min_count: int = MIN_WORD_COUNT) -> DataFrame:
    """Return the words that occur at least `min_count` times, with occurrence and track counts."""
    return (
        corpus.select("track_uri", explode("words").alias("token"))
        .groupBy("token")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("track_uri").alias("n_tracks"),
        )
        .filter(col("occurrences") >= min_count)
    )


def token_coverage(
    catalog: DataFrame,
    word_vectors: DataFrame,
    attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Count the catalog tokens and tracks covered by the word vectors, per attribute."""
    tracks = measure(catalog.select("track_uri", *attributes))
    vocab = word_vectors.select("token", lit(True).alias("stored"))
    is_known = col("stored").isNotNull()
    counts = (
        lookup(track_tokens(tracks.frame, attributes), vocab, ["token"], "left")
        .groupBy("attribute")
        .agg(
            count("*").alias("tokens"),
            count_if(is_known).alias("known_tokens"),
            count_distinct(when(~is_known, col("token"))).alias("distinct_unknown"),
            count_distinct(when(is_known, col("track_uri"))).alias("covered"),
        )
    )
    attributes_df = create_local_dataframe(
        catalog.sparkSession, zip(attributes), "attribute string"
    )
    return (
        attributes_df.join(counts, "attribute", "left")
        .fillna(0)
        .withColumn("uncovered_tracks", tracks.rows - col("covered"))
        .drop("covered")
    )
