"""Content embeddings: average word vectors per track, and track vectors per playlist."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from segue.functions.matrices import group_indices_by_value, to_list_array
from segue.functions.vectors import divide, dot, unit, zeros
from segue.operators.playlists import PAIR_KEYS
from segue.operators.tokens import DEFAULT_ATTRIBUTES, all_tokens
from segue.plans import limits
from segue.plans.checkpoints import Measured, register_cleanup, measure
from segue.plans.joins import fits_broadcast, lookup
from segue.plans.sums import sum_vectors
from segue.plans.tiles import TILE_COLUMN, map_tiles
from segue.plans.vector_blocks import VectorBlocks

# Tracks per chunk, sized so that their vector sums fit in the CPU cache.
_SLAB_TRACKS = 512


def track_embeddings(
    catalog: DataFrame,
    word_vectors: DataFrame | Measured,
    attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
    keep: Sequence[str] = (),
    config_ids: Sequence[int] = (),
) -> DataFrame:
    """Compute each track's `embedding` as the mean vector of its `known_tokens`, or zero if none.

    The catalog columns in `keep` are passed through. Any that also exist in `word_vectors` become
    join keys, so one call can apply several sets of vectors.

    With `config_ids`, each track is tokenized once and embedded per `config_id`, which is matched
    the same way. If each vector set fits in a task's memory, the join on tokens is skipped.
    """
    vectors = measure(word_vectors)
    # Repartition by track before exploding the tokens, so the sums need no further shuffle.
    num_partitions = limits.busy_partitions(catalog.sparkSession)
    tracks = catalog.withColumn("_task", pmod(F.hash("track_uri"), num_partitions))
    tracks = tracks.repartitionById(num_partitions, "_task")
    token_array = all_tokens(catalog, attributes)
    keys = ["_task", "track_uri", *keep]
    tokens = tracks.select(*keys, explode_outer(token_array).alias("token"))
    if config_ids:
        if set(keep).isdisjoint(vectors.frame.columns) and _word_vectors_fit_task(
            vectors
        ):
            tokenized = tracks.groupBy(keys).agg(
                flatten(collect_list(token_array)).alias("_tokens")
            )
            return _embed_in_tiles(tokenized.drop("_task"), vectors, config_ids)
        tokens = tokens.withColumn("config_id", explode(lit(list(config_ids))))
        keys.append("config_id")

    join_keys = ["token", *[name for name in keys[2:] if name in vectors.frame.columns]]
    is_known = col("embedding").isNotNull().cast("int")
    joined = lookup(tokens, vectors, join_keys, "left").withColumn(
        "known_tokens", is_known
    )
    known_count = col("known_tokens").cast("int")
    mean = divide("embedding", greatest(known_count, lit(1))).alias("embedding")
    return sum_vectors(joined, keys, vectors.widths, "known_tokens").select(
        *keys[1:], known_count, mean
    )


def sum_playlist_vectors(
    interactions: DataFrame, track_vectors: DataFrame | Measured
) -> DataFrame:
    """Sum every vector column per playlist, and count the rows that have a vector as `n_rows`.

    Extra columns on either side, such as a fold or a configuration, become grouping keys. Those on
    both sides are also join keys. Inside a `scratch_scope`, the result is valid until it exits.
    """
    vectors = measure(track_vectors)
    join_keys = [name for name in interactions.columns if name in vectors.frame.columns]
    columns = dict.fromkeys([*join_keys, *interactions.columns, *vectors.frame.columns])
    keys = [
        name
        for name in columns
        if name not in ("track_uri", "strength", *vectors.widths)
    ]
    if use_blocks := VectorBlocks.suit(vectors, interactions, join_keys):
        blocks = VectorBlocks.write(vectors, join_keys)
        register_cleanup(lambda: blocks.stored.drop(interactions.sparkSession))
        vector_rows = blocks.partial_sums(interactions, keys, "strength")
    else:
        vector_rows = lookup(interactions, vectors, join_keys)
    sums = sum_vectors(
        vector_rows, keys, vectors.widths, "strength", already_weighted=use_blocks
    )
    return sums.withColumnRenamed("strength", "n_rows")


def mean_embeddings(sums: DataFrame) -> DataFrame:
    """Convert the summed `embedding` from `sum_playlist_vectors` to a mean."""
    return sums.withColumn("embedding", divide("embedding", col("n_rows")))


def playlist_embeddings(
    interactions: DataFrame, track_vectors: DataFrame | Measured
) -> DataFrame:
    """Average the track vectors of each playlist with a catalog track, including duplicates."""
    return mean_embeddings(sum_playlist_vectors(interactions, track_vectors))


def pair_cosines(
    pairs: DataFrame, playlists: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Compute the `cosine` similarity of each distinct playlist-track pair with both embeddings."""
    playlist_vectors = measure(
        playlists.select("playlist_id", unit("embedding").alias("of_playlist"))
    )
    track_vectors = measure(
        tracks.select("track_uri", unit("embedding").alias("of_track"))
    )
    joined = lookup(
        pairs.select(PAIR_KEYS).distinct(), playlist_vectors, ["playlist_id"]
    )
    join_keys = ["track_uri"]
    same_dim = (
        playlist_vectors.widths["of_playlist"] == track_vectors.widths["of_track"]
    )
    if (
        same_dim
        and playlist_vectors.is_matrix("of_playlist")
        and VectorBlocks.suit(track_vectors, joined, join_keys)
    ):
        return VectorBlocks.write(track_vectors, join_keys).inner_products(
            joined, "of_playlist", "cosine"
        )
    joined = lookup(joined, track_vectors, join_keys)
    return joined.select(*PAIR_KEYS, dot("of_playlist", "of_track").alias("cosine"))


def _word_vectors_fit_task(words: Measured) -> bool:
    """Return whether each configuration's word vectors form a matrix that fits in task memory."""
    df = words.frame
    if not words.widths["embedding"] or not words.is_matrix("embedding"):
        return False
    if "config_id" in df.columns and not fits_broadcast(words, df.columns):
        words = words.like(
            df, df.groupBy("config_id").count().agg(F.max("count")).first()[0]
        )
    return fits_broadcast(words, df.columns)


def _embed_in_tiles(
    tracks: DataFrame, words: Measured, config_ids: Sequence[int]
) -> DataFrame:
    """Embed `_tokens`, with each task applying one configuration's vectors to a shard of tracks."""
    num_shards = math.ceil(limits.parallelism(tracks.sparkSession) / len(config_ids))
    num_tiles = len(config_ids) * num_shards
    ids = lit(list(config_ids))
    first_tile = col("_set") * num_shards
    replicated = tracks.select("*", posexplode(ids).alias("_set", "config_id"))
    replicated = replicated.withColumn(
        TILE_COLUMN, first_tile + pmod(xxhash64("track_uri"), num_shards)
    )
    vectors = words.frame.select("*", posexplode(ids).alias("_set", "_id"))
    if "config_id" in vectors.columns:
        vectors = vectors.filter(col("config_id") == col("_id"))
    tile_ids = explode(sequence(first_tile, first_tile + num_shards - 1)).alias(
        TILE_COLUMN
    )
    # Add a null-token row to every tile so configurations without vectors are not dropped.
    placeholder = lit(None), zeros(words.widths["embedding"]), col("id")
    tile_vectors = vectors.select("token", "embedding", tile_ids)
    tile_vectors = tile_vectors.union(
        tracks.sparkSession.range(num_tiles, numPartitions=1).select(*placeholder)
    )
    passthrough_ddl = (
        replicated.drop("_tokens", "_set", TILE_COLUMN).schema.toNullable().toDDL()
    )
    schema = f"{passthrough_ddl}, known_tokens int, embedding array<double>"
    return map_tiles(
        tile_vectors, replicated.drop("_set"), num_tiles, _average_token_vectors, schema
    )


def _average_token_vectors(
    words: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `_tokens` with their mean vector. A token counts once per matching row in `words`."""
    tokens = words["token"].combine_chunks().dictionary_encode("encode")
    values = (
        pc.list_flatten(words["embedding"])
        .fill_null(0)
        .to_numpy()
        .reshape(len(words), -1)
    )
    counts = np.bincount(tokens.indices)
    vectors = np.zeros((len(counts), values.shape[1]))
    np.add.at(vectors, tokens.indices.to_numpy(), values)
    del values
    for batch in batches:
        token_idx = pc.index_in(
            batch["_tokens"].flatten(), tokens.dictionary, skip_nulls=True
        )
        track_idx = (
            batch["_tokens"]
            .value_parent_indices()
            .filter(token_idx.is_valid())
            .to_numpy()
        )
        token_idx = token_idx.drop_null().to_numpy()
        known_counts = np.bincount(track_idx, counts[token_idx], len(batch)).astype(
            np.int32
        )
        # Track indices are unique per token position, so each position allows a vectorized add.
        position = np.arange(len(track_idx)) - np.searchsorted(track_idx, track_idx)
        sums = np.zeros((len(batch), vectors.shape[1]))
        for _, indices in group_indices_by_value(
            track_idx // _SLAB_TRACKS * len(track_idx) + position
        ):
            sums[track_idx[indices]] += vectors[token_idx[indices]]
        sums /= known_counts.clip(min=1)[:, None]
        output = batch.drop_columns("_tokens").append_column(
            "known_tokens", pa.array(known_counts)
        )
        yield output.append_column("embedding", to_list_array(sums))
