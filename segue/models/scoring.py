"""Exact top-k ranking of the full catalog for many playlists, without materializing a cross join.

A *query* (a row of `asks`) requests one ranked list. It has a playlist's `embedding`, `factors` or
both, plus `model_type`, `top_k` (negative for all tracks) and `content_weight`. Queries and tracks
are both hash-partitioned into blocks. A *tile* pairs a query block with a track block; a task
multiplies the two and emits only each query's top tracks. Only the queries are shuffled: each track
block is stored once and reused across tiles, passes and later calls. The catalog is never collected.
When there are enough queries to keep all cores busy, a task processes a *stripe* of several blocks
in sequence, so queries are shuffled once per stripe rather than once per block.

Per-block results are then merged. A single model's ordering does not depend on its softmax
denominator, so each block emits its partial denominator in the same pass as its top tracks. Only
hybrid queries over multiple blocks need a first pass for the denominators. A large top-k is spread
about evenly across blocks, so each block returns only a quota of candidates. If any query exhausts
a quota, all queries are ranked again without quotas.

The merge shuffles one row per query, rank and block. With many queries and few blocks, regular
queries therefore use a `Sweep`, which merges results in the task that scores them. When only the
ranks of target tracks are needed, a `TargetRankSweep` computes them without sorting the rest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    signum,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from segue.defaults import CONTENT_WEIGHT, HYBRID, TOP_K
from segue.functions.numbers import log_sum_exp
from segue.models.catalog_block import LOG_PART, QUOTA, SIGNALS, CatalogBlock
from segue.models.placings import TargetRankSweep
from segue.models.sweeps import Sweep
from segue.operators.scores import check_model_types, check_weight
from segue.plans import limits
from segue.plans.blocks import BLOCK_COLUMN, StoredBlocks
from segue.plans.checkpoints import Measured, checkpoint, measure, scratch_scope
from segue.plans.joins import lookup, salted_join
from segue.plans.numbering import in_large_group, number_rows, top_rows

_BlockFunction = Callable[[CatalogBlock, pa.RecordBatch], Iterator[pa.RecordBatch]]

_ASK = "_ask"
_LOG_TOTALS = [signal.log_total for signal in SIGNALS[HYBRID]]
_FOUND = (
    "track_uri string, rank bigint, ranked_by double, in_playlist boolean, combined_score double, "
    "cosine double, content_score double, raw_rating double, collab_score double, "
    f"{LOG_PART} double"
)

# Minimum queries per tile to amortize reading its tracks, unless that leaves too few tiles.
_MIN_TILE_ASKS = 256
_MIN_TILES = 8
# Approximate number of runs of consecutive queries per tile. A playlist's queries are adjacent, so
# they stay together and their repeated values compress well in the shuffle.
_TILE_RUNS = 128
# Sized so a task spends about a minute and a few hundred megabytes, including buffers, per block.
_MAX_TASK_PAIRS = 2_000_000_000
_MAX_BLOCK_TRACKS = 160_000
_MAX_STRIPE_BLOCKS = 12
# Maximum number of catalog blocks read by a single task.
_MAX_SWEPT_BLOCKS = 128
# Up to this `top_k`, each task truncates its results before the per-block candidates are shuffled.
_MAX_SHORT_LIST = 999
# A block's quota exceeds its expected share of the top-k by this many standard deviations.
_QUOTA_MARGIN = 7

# Cache of stored blocks for each checkpointed catalog still in use, keyed by block count.
_stored_catalogs: WeakKeyDictionary[DataFrame, dict[int, StoredBlocks]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class RankingQuery:
    """Settings for a ranking query."""

    model_type: str = HYBRID
    top_k: int = TOP_K
    content_weight: float = CONTENT_WEIGHT

    def __post_init__(self) -> None:
        check_model_types([self.model_type])
        check_weight(self.content_weight)

    def for_each(self, vectors: DataFrame) -> DataFrame:
        """Build one query per row of `vectors` by adding the settings as literal columns."""
        settings = asdict(self) | {"content_weight": float(self.content_weight)}
        return vectors.withColumns(
            {name: lit(value) for name, value in settings.items()}
        )


def rank_tracks(
    asks: DataFrame | Callable[[], DataFrame],
    tracks: Measured,
    held: DataFrame | None = None,
    keep_held: bool = False,
    probabilities: bool = True,
    sought: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top tracks: its passthrough columns, `track_uri`, `rank` and the scores.

    `tracks` has `track_uri` and the vector columns. Any other columns, such as a fold, identify
    equal-sized *variants* of the catalog, and each query is ranked against its matching variant.
    `held` lists the seen tracks as distinct `track_uri` values per owner. Its other columns form the
    owner key, which `asks` must also have. Seen tracks are excluded from the candidates unless
    `keep_held` is set, in which case `in_playlist` flags them.

    The scores are `cosine`, `content_score`, `raw_rating`, `collab_score` and `combined_score`,
    where the query's model provides them. If `probabilities` is false, only hybrid queries get
    softmax values. `ranked_by` is the sort key, rounded so floating-point noise cannot break ties.

    `sought` requires `held` and has the same columns. It lists the target tracks whose `rank` is
    needed. Targets in the top-k keep their exact rank; other rows and all scores may be omitted.

    If `asks` is a callable, its scratch tables are released before ranking starts.
    """
    with scratch_scope():
        numbered = _assign_query_ids(
            (asks() if callable(asks) else asks).filter(col("top_k") != 0)
        )
    catalog = _Catalog.of(numbered, tracks)
    has_many_queries = numbered.rows >= _MIN_TILE_ASKS * max(len(catalog.shares), 1)
    rank_fn = (
        _rank_in_sweeps
        if has_many_queries and 1 < catalog.blocks <= _MAX_SWEPT_BLOCKS
        else _rank_in_tiles
    )
    if sought is not None and not keep_held and catalog.blocks <= _MAX_SWEPT_BLOCKS:
        rank_fn = partial(_rank_in_sweeps, sought=sought)
    ranked = rank_fn(numbered, catalog, held, keep_held, probabilities)
    cosine = col("cosine")
    clipped_cosine = when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine)
    return ranked.drop(_ASK, LOG_PART).withColumn("cosine", clipped_cosine)


def with_estimated_totals(
    asks: DataFrame, tracks: Measured, held: DataFrame
) -> DataFrame:
    """Add close estimates of the softmax denominators to hybrid queries, for use by `rank_tracks`."""
    numbered = _assign_query_ids(asks)
    tiling = _Tiling.of(numbered, _Catalog.of(numbered, tracks), held)
    return _join_log_totals(
        numbered.frame, tiling, CatalogBlock.estimated_log_totals
    ).drop(_ASK)


def release_blocks(tracks: Measured) -> None:
    """Drop the stored blocks for `tracks`. This invalidates any rankings not yet materialized."""
    for stored in _stored_catalogs.pop(tracks.frame, {}).values():
        stored.drop(tracks.frame.sparkSession)


def _rank_in_sweeps(
    asks: Measured,
    catalog: "_Catalog",
    held: DataFrame | None,
    keep_held: bool,
    probabilities: bool,
    sought: DataFrame | None = None,
) -> DataFrame:
    """Rank with one shuffle. Skewed keys and results too large for one task fall back to tiles."""
    spark, owner = asks.frame.sparkSession, [_ASK]
    is_oversized = ~col("top_k").between(1, limits.GROUP_ROWS(spark))
    if held is not None:
        owner = held.drop("track_uri").columns
        key_casts = {
            key: col(key).try_cast(asks.frame.schema[key].dataType) for key in owner
        }
        held = held.withColumns(key_casts)
        is_oversized |= in_large_group(held, owner) | in_large_group(asks.frame, owner)
    if sought is not None:
        sought = sought.withColumns(key_casts)
        is_oversized |= in_large_group(sought, owner)
    regular = asks.frame.filter(~is_oversized)
    oversized = asks.frame.filter(is_oversized)

    num_cores = limits.parallelism(spark)
    num_variants = max(len(catalog.shares), 1)
    pairs_per_block = asks.rows * catalog.tracks.rows / num_variants**2 / catalog.blocks
    num_tasks = num_cores * max(
        math.ceil(pairs_per_block / _MAX_TASK_PAIRS / num_cores), 1
    )
    partitioned = _attach_uri_lists(
        regular.repartition(num_tasks, *owner), held, "held", owner, num_tasks
    )
    sweep_cls, result_ddl = Sweep, _FOUND
    if sought is not None:
        partitioned = _attach_uri_lists(partitioned, sought, "sought", owner, num_tasks)
        sweep_cls = TargetRankSweep
        result_ddl = "track_uri string, rank bigint"
    partitioned = partitioned.select("*", _block(catalog.variant, lit(0)))
    passthrough = _passthrough_schema(asks.frame)
    sweep = sweep_cls(
        catalog.stored, catalog.blocks, passthrough.names, keep_held, probabilities
    )
    sorted_queries = (
        partitioned.sortWithinPartitions(BLOCK_COLUMN)
        if catalog.variant
        else partitioned
    )
    ranked = sorted_queries.mapInArrow(
        sweep.run, f"{passthrough.toDDL()}, {result_ddl}"
    )
    if sought is not None:
        ranked = ranked.to(StructType.fromDDL(f"{passthrough.toDDL()}, {_FOUND}"))

    fallback = asks.like(oversized, oversized.count())
    if not fallback.rows:
        return ranked
    if held is not None:
        held = lookup(held, oversized.select(owner).distinct(), owner, "left_semi")
    catalog = replace(catalog, shares=_shares(fallback, catalog.variant))
    return ranked.unionByName(
        _rank_in_tiles(fallback, catalog, held, keep_held, probabilities)
    )


def _attach_uri_lists(
    asks: DataFrame,
    owner_tracks: DataFrame | None,
    name: str,
    owner: list[str],
    num_partitions: int,
) -> DataFrame:
    """Add each owner's track URIs as array column `name` to `asks`, already partitioned by `owner`."""
    empty_array = array().cast("array<string>")
    if owner_tracks is None:
        return asks.withColumn(name, empty_array)
    uri_lists = owner_tracks.repartition(num_partitions, *owner).groupBy(owner)
    uri_lists = uri_lists.agg(collect_list("track_uri").alias(name))
    return asks.join(uri_lists.hint("merge"), owner, "left").withColumn(
        name, coalesce(name, empty_array)
    )


def _rank_in_tiles(
    numbered: Measured,
    catalog: "_Catalog",
    held: DataFrame | None,
    keep_held: bool,
    probabilities: bool,
) -> DataFrame:
    """Rank against each block separately, then merge the per-block results across the cluster."""
    tiling = _Tiling.of(numbered, catalog, held)
    queries, emit_partials = numbered.frame, False
    if tiling.track_blocks > 1 and _LOG_TOTALS[0] not in queries.columns:
        if queries.filter(col("model_type") == HYBRID).isEmpty():
            emit_partials = probabilities
        else:
            queries = checkpoint(_join_log_totals(queries, tiling))
    passthrough = _passthrough_schema(queries)

    def rank_block(
        block: CatalogBlock, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return block.best_tracks(
            batch, passthrough.names, keep_held, probabilities, emit_partials
        )

    rank_per_block = partial(
        tiling.run, work=rank_block, schema=f"{passthrough.toDDL()}, {_FOUND}"
    )
    if tiling.track_blocks > 1:
        return _rank_across_blocks(
            queries, rank_per_block, tiling.track_blocks, emit_partials
        )
    return rank_per_block(queries)


def _passthrough_schema(asks: DataFrame) -> StructType:
    return asks.drop("embedding", "factors", *_LOG_TOTALS).schema.toNullable()


def _assign_query_ids(asks: DataFrame) -> Measured:
    return measure(asks.withColumn(_ASK, monotonically_increasing_id()))


def _rank_across_blocks(
    asks: DataFrame,
    rank_per_block: Callable[[DataFrame], DataFrame],
    blocks: int,
    has_partials: bool,
) -> DataFrame:
    """Rank queries across multiple blocks, taking only as many candidates per block as needed."""
    min_top_k, max_top_k = asks.agg(F.min("top_k"), F.max("top_k")).first()
    if max_top_k and max_top_k > _MAX_SHORT_LIST:
        top_k = col("top_k")
        expected_per_block = col("top_k") / blocks
        padded_quota = ceil(
            expected_per_block + _QUOTA_MARGIN * (sqrt(expected_per_block) + 1)
        )
        quota = when(top_k > _MAX_SHORT_LIST, least(padded_quota, top_k)).otherwise(
            top_k
        )
        is_at_quota = (col("rank") == quota) & (quota < top_k)
        candidates = rank_per_block(asks.withColumn(QUOTA, quota)).withColumn(
            "_last", is_at_quota
        )
        ranked = checkpoint(
            _merge_top_k(candidates.drop("rank"), min_top_k, max_top_k, has_partials)
        )
        # Tracks beyond a block's quota rank below its last candidate, so the result is exact if no
        # such candidate made the top-k.
        if ranked.filter("_last").isEmpty():
            return ranked.drop("_last")
    return _merge_top_k(
        rank_per_block(asks).drop("rank"), min_top_k, max_top_k, has_partials
    )


def _merge_top_k(
    candidates: DataFrame,
    min_top_k: int | None,
    max_top_k: int | None,
    has_partials: bool,
) -> DataFrame:
    """Merge per-block candidates into one ranking per query, given the range of `top_k` values."""
    order = [desc("ranked_by"), "track_uri"]
    is_partial = col(LOG_PART).isNotNull()
    if max_top_k and 0 < min_top_k and max_top_k <= _MAX_SHORT_LIST:
        # Put each partial denominator in its own group so that the top-k filter retains it.
        grouped = candidates.withColumn("_part", when(is_partial, col("track_uri")))
        truncated = top_rows(grouped, [_ASK, "_part"], order, max_top_k).drop("_part")
        candidates = checkpoint(truncated) if has_partials else truncated
        ranked = candidates.filter(~is_partial)
    else:
        candidates = checkpoint(candidates)
        max_top_k = math.inf
        ranked = number_rows(candidates.filter(~is_partial), [_ASK], order, "rank")
    ranked = ranked.filter((col("top_k") < 0) | (col("rank") <= col("top_k")))
    if not has_partials:
        return ranked
    log_total = log_sum_exp(collect_list(LOG_PART)).alias("_total")
    log_totals = (
        candidates.filter(is_partial).groupBy(_ASK).agg(log_total).hint("merge")
    )
    softmax_cols = {
        s.probability: exp(col(s.raw) - col("_total")) for s in SIGNALS[HYBRID]
    }
    joined = salted_join(ranked, log_totals, [_ASK], max_key_rows=max_top_k)
    return joined.withColumns(softmax_cols).drop("_total")


def _join_log_totals(
    asks: DataFrame,
    tiling: "_Tiling",
    log_totals_fn: Callable[..., Iterator[pa.RecordBatch]] = CatalogBlock.log_totals,
) -> DataFrame:
    def compute_partials(
        catalog: CatalogBlock, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return log_totals_fn(catalog, batch, [_ASK])

    schema = ", ".join([f"{_ASK} bigint", *[f"{name} double" for name in _LOG_TOTALS]])
    # Each query has one partial denominator per track block.
    aggregates = [log_sum_exp(collect_list(name)).alias(name) for name in _LOG_TOTALS]
    log_totals = (
        tiling.run(asks, compute_partials, schema).groupBy(_ASK).agg(*aggregates)
    )
    return asks.join(log_totals.hint("merge"), _ASK)


@dataclass(frozen=True)
class _Catalog:
    """Tracks stored in `blocks` blocks per variant. `shares` holds the query count per variant."""

    tracks: Measured
    stored: StoredBlocks
    blocks: int
    variant: list[str]
    shares: pa.Table

    @classmethod
    def of(cls, asks: Measured, tracks: Measured) -> "_Catalog":
        spark = asks.frame.sparkSession
        variant_cols = tracks.frame.drop("track_uri", *tracks.widths).columns
        query_counts = _shares(asks, variant_cols)
        num_variants = max(len(query_counts), 1)
        total_blocks = max(
            tracks.bytes / limits.BLOCK_BYTES(spark), tracks.rows / _MAX_BLOCK_TRACKS
        )
        num_blocks = max(math.ceil(total_blocks / num_variants), 1)
        cache = _stored_catalogs.setdefault(tracks.frame, {})
        if num_blocks not in cache:
            block_id = _block(variant_cols, col("_track_block"))
            blocked = _assign_track_blocks(tracks.frame, num_blocks)
            block_rows = blocked.select(
                *tracks.frame.drop(*variant_cols).columns, block_id
            )
            num_partitions = min(
                num_variants * num_blocks, limits.busy_partitions(spark)
            )
            cache[num_blocks] = StoredBlocks.write(
                block_rows.repartition(num_partitions, BLOCK_COLUMN)
            )
        return cls(tracks, cache[num_blocks], num_blocks, variant_cols, query_counts)


def _shares(asks: Measured, variant_cols: list[str]) -> pa.Table:
    if variant_cols:
        return asks.frame.groupBy(variant_cols).count().toArrow()
    return pa.table({"count": [asks.rows]})


@dataclass(frozen=True)
class _Tiling:
    """Partitioning of tracks and queries. `shares` holds the number of query blocks per variant.

    `is_giant` flags skewed owner keys, which have a very large number of rows in `held`.
    """

    catalog: StoredBlocks
    uris: DataFrame
    held: DataFrame | None
    is_giant: Column
    variant: list[str]
    shares: pa.Table
    track_blocks: int
    stripes: int
    tasks: int
    ask_count: int
    run_length: int

    @classmethod
    def of(cls, asks: Measured, catalog: _Catalog, held: DataFrame | None) -> "_Tiling":
        spark = asks.frame.sparkSession
        tracks = catalog.tracks
        track_blocks = catalog.blocks
        variant_counts = catalog.shares
        num_variants = max(len(catalog.shares), 1)
        num_pairs = asks.rows * tracks.rows / num_variants
        num_cores = limits.parallelism(spark)
        num_waves = max(math.ceil(num_pairs / _MAX_TASK_PAIRS / num_cores), 1)
        num_stripes = math.ceil(track_blocks / min(num_waves, _MAX_STRIPE_BLOCKS))
        num_tasks = num_cores * math.ceil(num_waves * num_stripes / track_blocks)
        min_queries = min(_MIN_TILE_ASKS, asks.rows * num_stripes / _MIN_TILES)
        queries_per_tile = math.ceil(
            max(asks.rows * num_stripes / num_tasks, min_queries, 1)
        )
        query_blocks = (
            np.ceil(variant_counts["count"].to_numpy() / queries_per_tile)
            .clip(min=1)
            .astype(int)
        )
        variant_counts = (
            variant_counts.append_column("_ask_blocks", pa.array(query_blocks))
            .append_column(
                "_blocks_before", pa.array(query_blocks.cumsum() - query_blocks)
            )
            .drop_columns("count")
        )
        num_tasks = max(min(num_tasks, int(query_blocks.sum()) * num_stripes), 1)
        uris = tracks.frame.select("track_uri").distinct()
        is_skewed = lit(False)
        if held is not None:
            is_skewed = in_large_group(held, held.drop("track_uri").columns)
        counts = (
            track_blocks,
            num_stripes,
            num_tasks,
            asks.rows,
            math.ceil(queries_per_tile / _TILE_RUNS),
        )
        return cls(
            catalog.stored,
            uris,
            held,
            is_skewed,
            catalog.variant,
            variant_counts,
            *counts,
        )

    def run(self, asks: DataFrame, work: _BlockFunction, schema: str) -> DataFrame:
        """Replicate each query to one task per stripe and apply `work` to every block in the stripe."""
        replica_id = col("_copy")
        num_replicas = self._copies()
        replica_ids = explode(sequence(lit(0), num_replicas - 1))
        replica_blocks = explode(
            sequence(replica_id, lit(self.track_blocks - 1), num_replicas)
        )
        replicated = self._with_share(asks).withColumn("_copy", replica_ids)
        run_id = expr(f"{_ASK} DIV {self.run_length}")
        query_block = col("_blocks_before") + pmod(xxhash64(run_id), "_ask_blocks")
        tile_id = query_block * self.stripes + replica_id % self.stripes
        partitioned = (
            self._with_held(replicated)
            .repartitionById(self.tasks, pmod(tile_id, self.tasks).cast("int"))
            .withColumn("_track_block", replica_blocks)
            .select(*asks.columns, "held", _block(self.variant, col("_track_block")))
        )
        return self.catalog.map(partitioned, CatalogBlock, work, schema)

    def _copies(self) -> Column:
        """Return each query's replica count. Skewed keys get one per block to bound `held` arrays."""
        return when(self.is_giant, self.track_blocks).otherwise(self.stripes)

    def _with_held(self, replicated: DataFrame) -> DataFrame:
        """Add a `held` array to each query replica, listing the seen tracks in its blocks.

        Tasks skip URIs missing from the catalog. These are filtered out here only for skewed keys,
        so that their arrays are bounded by the block size.
        """
        held = self.held
        empty_array = array().cast("array<string>")
        if held is None:
            return replicated.withColumn("held", empty_array)
        join_keys = [*held.drop("track_uri").columns, "_copy"]
        skewed = held.filter(self.is_giant)
        regular = held.filter(~self.is_giant)
        skewed_in_catalog = salted_join(
            skewed, self.uris.hint("merge"), ["track_uri"], "left_semi"
        )
        seen_tracks = _assign_track_blocks(
            regular.unionByName(skewed_in_catalog), self.track_blocks
        )
        seen_tracks = seen_tracks.withColumn(
            "_copy", col("_track_block") % self._copies()
        )
        uri_lists = seen_tracks.groupBy(join_keys).agg(
            collect_list("track_uri").alias("held")
        )
        replicated = salted_join(
            replicated,
            uri_lists.hint("merge"),
            join_keys,
            "left",
            max_key_rows=self.ask_count,
        )
        return replicated.withColumn("held", coalesce("held", empty_array))

    def _with_share(self, df: DataFrame) -> DataFrame:
        if not self.variant:
            return df.withColumns(
                {k: lit(v) for k, v in self.shares.to_pylist()[0].items()}
            )
        return df.join(
            broadcast(df.sparkSession.createDataFrame(self.shares)), self.variant
        )


def _assign_track_blocks(df: DataFrame, blocks: int) -> DataFrame:
    return df.withColumn(
        "_track_block", pmod(xxhash64("track_uri"), blocks).cast("int")
    )


def _block(variant_cols: list[str], number: Column) -> Column:
    """Return the storage ID of a track block. IDs are consecutive within a variant."""
    variant_hash = xxhash64(
        lit(""), *[col(name).cast("string") for name in variant_cols]
    )
    return (shiftright(variant_hash, 1) + number).alias(BLOCK_COLUMN)
