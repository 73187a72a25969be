"""Skew-safe ranking and row numbering that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from segue.plans import limits
from segue.plans.checkpoints import checkpoint

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# With this many large groups, fall back to a distributed sort of all rows.
_MAX_LISTED_GROUPS = 4096


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    output_column: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1, or all rows if `k` is negative."""
    if k < 0:
        return number_rows(df, keys, order, output_column)
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return number_rows(df, keys, order, output_column).filter(
            col(output_column) <= k
        )
    # For a small literal k, Spark limits each group to k rows per task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= k)


def first_rows(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, keys, order, 1, "_position").drop("_position")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_column: str,
    size_column: str | None = None,
) -> DataFrame:
    """Number rows from 1 within each group, or globally if `keys` is empty.

    If given, `size_column` holds the group's row count. Small groups use a window function and
    large groups use a distributed sort. `df` is read more than once, so checkpoint it if it is
    expensive to compute. Expressions in `order` are evaluated after the shuffle.
    """
    hot_key_hashes = large_groups(df, keys) if keys else []
    if keys and not hot_key_hashes:
        numbered_df = _number_in_window(df.repartition(*keys), keys, order)
    elif keys and len(hot_key_hashes) < _MAX_LISTED_GROUPS:
        is_hot_key = xxhash64(*keys).isin(hot_key_hashes)
        small_groups_df = _number_in_window(
            df.filter(~is_hot_key).repartition(*keys), keys, order
        )
        numbered_df = small_groups_df.union(
            _number_across_tasks(df.filter(is_hot_key), keys, order)
        )
    else:
        numbered_df = _number_across_tasks(df, keys, order)
    numbered_df = numbered_df.withColumnRenamed("_number", output_column)
    return (
        numbered_df.withColumnRenamed("_size", size_column)
        if size_column
        else numbered_df.drop("_size")
    )


def large_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys, including null keys, that have too many rows for one task."""
    key_counts = df.groupBy(xxhash64(*keys).alias("hash")).count()
    hot_keys = key_counts.filter(col("count") > limits.GROUP_ROWS(df.sparkSession))
    return [row.hash for row in hot_keys.orderBy("hash").take(_MAX_LISTED_GROUPS)]


def in_large_group(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching the hot keys of `df`, or all rows if too many keys are hot."""
    hot_key_hashes = large_groups(df, keys)
    if len(hot_key_hashes) in (0, _MAX_LISTED_GROUPS):
        return lit(bool(hot_key_hashes))
    cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
    return xxhash64(*cast_keys).isin(hot_key_hashes)


def _number_in_window(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("_number"),
        count("*").over(unbounded_window).alias("_size"),
    )


def _number_across_tasks(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition the rows, number each partition and add offsets from the other partitions."""
    num_partitions = limits.busy_partitions(df.sparkSession)
    partitioned_df = checkpoint(
        df.repartitionByRange(num_partitions, *keys, *order).withColumns(
            {"_slice": spark_partition_id(), "_group": struct(lit(0), *keys)}
        )
    )
    window = Window.partitionBy("_group")
    row_count = col("count")
    preceding_rows = (
        F.sum(row_count).over(window.orderBy("_slice")) - row_count
    ).alias("_before")
    other_partition_rows = (F.sum(row_count).over(window) - row_count).alias(
        "_elsewhere"
    )
    # Only a partition's first and last groups can span partitions, so each adds at most two rows.
    offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .count()
        .select("_group", "_slice", preceding_rows, other_partition_rows)
        .filter("_elsewhere > 0")
    )
    return (
        _number_in_window(
            partitioned_df.repartitionById(num_partitions, "_slice"),
            ["_slice", *keys],
            order,
        )
        .join(broadcast(offsets), ["_group", "_slice"], "left")
        .select(
            *df.columns,
            expr("_number + coalesce(_before, 0) AS _number"),
            expr("_size + coalesce(_elsewhere, 0) AS _size"),
        )
    )
