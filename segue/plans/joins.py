"""Joins that handle skewed keys by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from segue.plans import limits
from segue.plans.checkpoints import Measured, measure, stage

# Caps the broadcast list of hot keys. Reaching the cap raises the per-task row limit.
_MAX_HOT_KEYS = 1 << 20
_MIN_TASK_ROWS = 256
_HASH_ENTRY_BYTES = 32


def lookup(
    facts: DataFrame,
    dimension: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts`, whose keys may be skewed, to a `dimension` table with few rows per key.

    The dimension table is measured first and broadcast if it fits; otherwise the join is salted.
    Streaming joins are not salted, as keys cannot be counted up front; batch size bounds the skew.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    dimension = measure(dimension)
    required_columns = (
        on if how in ("left_semi", "left_anti") else dimension.frame.columns
    )
    if fits_broadcast(dimension, required_columns):
        return facts.join(broadcast(dimension.frame), list(on), how)
    if facts.isStreaming:
        return facts.join(dimension.frame.hint("merge"), list(on), how)
    return salted_join(facts, dimension.frame.hint("merge"), on, how)


def fits_broadcast(table: Measured, columns: Sequence[str]) -> bool:
    """Return whether the given `columns` of `table` fit within the broadcast threshold."""
    num_bytes = (
        sum(table.column_bytes[name] for name in columns)
        + table.rows * _HASH_ENTRY_BYTES
    )
    return num_bytes <= limits.BROADCAST_BYTES(table.frame.sparkSession)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_key_rows: float = math.inf,
    fact_rows: float = math.inf,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `facts` in proportion to its row count.

    Matching `dimension` rows are replicated for each salt. Detecting hot keys takes an extra pass
    over the join keys, which a low enough `max_key_rows` avoids. Given an estimated row count in
    `fact_rows`, a key is also hot if it exceeds the average number of rows per partition.
    """
    rows_per_task = _max_rows_per_task(facts.sparkSession, fact_rows)
    if min(max_key_rows, fact_rows) <= rows_per_task:
        return facts.join(dimension, list(on), how)
    key_counts = facts.groupBy(*on).agg(count("*").alias("group_rows"))
    return _join_with_salts(
        facts, dimension, on, how, _salts(key_counts, on, rows_per_task)
    )


def join_groups(
    df: DataFrame,
    estimated_rows: int,
    keys: Sequence[str],
    condition: Column,
    **aggs: Column
) -> DataFrame:
    """Return the rows of groups matching `condition`, with `group_rows` and `aggs` added.

    `estimated_rows` is the approximate row count of `df`. Groups are partially aggregated before
    the shuffle and their counts identify the keys to salt, so no large group lands in one task.
    """
    rows_per_task = _max_rows_per_task(df.sparkSession, estimated_rows)
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("group_rows"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    if estimated_rows <= rows_per_task:
        return df.join(group_stats.filter(condition), list(keys))
    group_stats = stage(
        group_stats.filter(condition | (col("group_rows") > rows_per_task))
    ).frame
    salt_counts = _salts(group_stats, keys, rows_per_task)
    return _join_with_salts(
        df, group_stats.filter(condition), keys, "inner", salt_counts
    )


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to each row, as a skew-safe alternative to a window aggregate."""
    return lookup(df, df.groupBy(*keys).agg(*aggs), keys)


def _max_rows_per_task(spark: SparkSession, total_rows: float) -> int:
    """Return the maximum number of rows a task should process for a single key."""
    rows_per_partition = max(total_rows / limits.busy_partitions(spark), _MIN_TASK_ROWS)
    return int(min(rows_per_partition, limits.GROUP_ROWS(spark)))


def _salts(
    key_counts: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hash and salt count of each key exceeding `rows_per_task`, or None if none do."""
    num_salts = ceil(col("group_rows") / rows_per_task).cast("int").alias("_salts")
    hot_keys = key_counts.filter(col("group_rows") > rows_per_task)
    salt_counts = (
        hot_keys.select(xxhash64(*keys).alias("_hash"), num_salts)
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    if len(salt_counts) == _MAX_HOT_KEYS:
        return _salts(key_counts, keys, 4 * rows_per_task)
    return (
        key_counts.sparkSession.createDataFrame(salt_counts)
        if len(salt_counts)
        else None
    )


def _join_with_salts(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    salt_counts: DataFrame | None,
) -> DataFrame:
    if salt_counts is None:
        return facts.join(dimension, list(on), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed_df = df.withColumn("_hash", xxhash64(*on))
        joined_df = hashed_df.join(broadcast(salt_counts), "_hash", "left")
        return joined_df.withColumn("_salt", salt).drop("_hash", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    salted_facts = add_salt(
        facts, pmod(F.hash(*facts.columns, spark_partition_id()), num_salts)
    )
    cast_dimension = dimension.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in on}
    )
    salted_dimension = add_salt(
        cast_dimension, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [*on, "_salt"], how).drop("_salt")
