"""Tests for the skew handling, checkpointing and concurrency helpers."""

from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from segue.plans.checkpoints import (
    checkpoint,
    measure,
    scratch_folder,
    shared_folder,
    stage,
)
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import join_groups, lookup, salted_join
from segue.plans.numbering import number_rows, top_rows
from segue.plans.tiles import TILE_COLUMN, map_tiles
from tests.helpers import physical_plan, rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, of which half have key 0 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(key_expr, "hash(id) AS value")


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and adaptive execution so they cannot mask skew."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_partition_fraction(df):
    sizes = Counter(
        row[0] for row in checkpoint(df).select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, set_limits, how):
    set_limits(group_rows=100)
    lookup_df = spark.range(600).selectExpr("id % 500 AS key", "id AS detail")
    assert rows(salted_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_spreads_hot_key_across_partitions(
    spark, skewed, set_limits, plain_shuffles
):
    set_limits(group_rows=100, broadcast_bytes=0)
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert largest_partition_fraction(lookup(skewed, lookup_df, ["key"])) < 0.25


def test_thousands_of_hot_keys_are_all_salted(spark, set_limits, plain_shuffles):
    set_limits(group_rows=2)
    facts = spark.range(200_000).selectExpr("id % 5000 AS key", "id")
    joined = checkpoint(salted_join(facts, spark.range(5000).toDF("key"), ["key"]))
    partitions_per_key = (
        joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert (
        joined.count() == 200_000
        and partitions_per_key.filter("count > 1").count() == 5000
    )


def test_join_groups_adds_aggregates_to_filtered_groups(skewed, plain_shuffles):
    condition = col("group_rows") > 2
    window = Window.partitionBy("key")
    joined = join_groups(skewed, 6000, ["key"], condition, least=F.min("value"))
    aggregates = {
        "group_rows": count("*").over(window),
        "least": F.min("value").over(window),
    }
    assert rows(joined) == rows(
        skewed.dropna().withColumns(aggregates).filter(condition)
    )
    assert largest_partition_fraction(joined) < 0.4


def test_lookup_broadcasts_only_small_tables(spark, skewed, set_limits, capsys):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text")
    assert "BroadcastHashJoin" in physical_plan(
        lookup(skewed, lookup_df, ["key"]), capsys
    )
    set_limits(broadcast_bytes=50_000)
    assert "Broadcast" not in physical_plan(lookup(skewed, lookup_df, ["key"]), capsys)


@pytest.mark.parametrize("keys", [["key"], []])
def test_number_rows_spreads_large_groups_across_partitions(
    skewed, set_limits, plain_shuffles, keys
):
    set_limits(group_rows=100)
    order = [desc("value")]
    numbered = number_rows(skewed, keys, order, "n", "size")
    window = Window.partitionBy(*keys)
    window_columns = {
        "n": row_number().over(window.orderBy(order)),
        "size": count("*").over(window),
    }
    assert rows(numbered) == rows(skewed.withColumns(window_columns))
    assert largest_partition_fraction(numbered) < 0.3


def test_number_rows_handles_too_many_hot_keys_to_collect(spark, set_limits):
    set_limits(group_rows=1)
    pairs = spark.range(10_000).selectExpr("id DIV 2 AS key", "id")
    assert (
        number_rows(pairs, ["key"], ["id"], "n").filter("n = id % 2 + 1").count()
        == 10_000
    )


def test_top_rows_applies_small_limit_before_shuffle(skewed, capsys):
    plan = physical_plan(top_rows(skewed, ["key"], ["value"], 3), capsys)
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("k, length", [(-1, 3), (0, 0), (2, 2), (9, 3), (5000, 3)])
def test_top_rows_count_per_group(spark, k, length):
    two_groups = spark.range(6).selectExpr("id % 2 AS key", "id")
    assert top_rows(two_groups, ["key"], ["id"], k).count() == 2 * length


def test_map_tiles_cogroups_both_inputs_across_batches(spark):
    buffered = spark.range(45_000).select((col("id") % 3).alias(TILE_COLUMN), "id")
    streamed = spark.range(75_000).select((col("id") % 3 + 1).alias(TILE_COLUMN), "id")

    def count_rows(table, batches):
        yield pa.record_batch(
            {"kept": [len(table)], "passed": [sum(map(len, batches))]}
        )

    counts = map_tiles(buffered, streamed, 2, count_rows, "kept bigint, passed bigint")
    assert rows(counts) == [(15_000, 25_000)] * 2


def test_measure_reports_rows_bytes_and_vector_widths(spark):
    df = spark.range(10).selectExpr("'abcd' AS text", "array(1d, 2d, 3d) AS vector")
    stats = measure(df)
    assert (stats.rows, stats.bytes, stats.widths) == (10, 440, {"vector": 3})
    assert measure(df.limit(0)).rows == 0


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(shared_folder(spark))
    assert scratch_folder(spark) != scratch_folder(spark)


def test_cluster_on_local_filesystem_requires_checkpoint_dir(spark):
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = SimpleNamespace(
        sparkContext=fake_context, conf={}, _jsc=spark._jsc, _jvm=spark._jvm
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_session)


def test_stage_preserves_rows_and_reports_row_count(skewed):
    staged = stage(skewed)
    assert staged.rows == 6000 and rows(staged.frame) == rows(skewed)
    assert stage(skewed.filter("key < 0").distinct()).rows == 0


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
