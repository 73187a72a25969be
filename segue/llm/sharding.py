"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A shard contains the documents whose id hashes share a bit prefix. Only oversized buckets are split
on an additional bit, so all other shards stay stable as the corpus grows. Splits are based on byte
totals per hash prefix, several bits per pass, and the hash directory is kept as a DataFrame.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from segue.llm.documents import text_or_empty
from segue.plans import limits
from segue.plans.checkpoints import Measured, checkpoint, measure, stage
from segue.plans.joins import lookup
from segue.plans.numbering import number_rows

SHARD_BYTES = 16 * limits.MIB
HASH_BITS = 62
_BITS_PER_PASS = 8
# Extra prefix bits in the first pass, beyond what evenly filled shards would need.
_SPARE_BITS = 3


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a `shard` column: `b` followed by the shard's hash prefix, such as `b0110`.

    Each shard holds at most `max_bytes` of UTF-8 text, except that a document over the limit gets
    its own shard. Null text counts as zero bytes. Rows with the same id, including null, share a
    hash; if they do not fit in one shard, they go to overflow shards such as `b0110-2`. Other
    columns are preserved, but an existing `shard` is replaced. Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("A shard has room for at least one byte")
    hash_and_size = [
        document_hash().alias("hash"),
        octet_length(text_or_empty()).alias("bytes"),
    ]
    df = docs.drop("shard").select(
        struct("*").alias("row"),
        *hash_and_size,
        lit(None).cast("struct<name: string, page_rows: bigint>").alias("bucket"),
    )
    has_overflow = False
    for depth, slots in _build_shard_directory(
        stage(docs.select(hash_and_size)).frame, max_bytes
    ):
        joined_df = lookup(
            df.withColumn("slot", _hash_prefix(depth)), slots, ["slot"], "left"
        )
        df = joined_df.withColumn("bucket", coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )
        has_overflow = (
            has_overflow
            or not slots.frame.filter("entry.page_rows IS NOT NULL").isEmpty()
        )
    regular_df = df.filter("bucket.page_rows IS NULL").selectExpr(
        "row.*", "bucket.name AS shard"
    )
    if not has_overflow:
        return regular_df
    overflow_df = df.filter("bucket.page_rows IS NOT NULL")
    overflow_df = stage(
        overflow_df.withColumn("serial", monotonically_increasing_id())
    ).frame
    numbered_df = number_rows(
        overflow_df, ["hash"], [xxhash64("row.text"), "serial"], "number"
    )
    overflow_shard = (
        "concat(bucket.name, '-', (number - 1) DIV bucket.page_rows) AS shard"
    )
    return regular_df.union(numbered_df.selectExpr("row.*", overflow_shard))


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file in `folder/shard=<name>` and return the written data.

    Shards are determined by `assign_shards`. The output folder must not already exist.
    """
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def document_hash() -> Column:
    """Return the `HASH_BITS`-bit hash of `doc_id` that determines a document's shard."""
    return shiftrightunsigned(xxhash64(col("doc_id").cast("bigint")), 64 - HASH_BITS)


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _build_shard_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, Measured]]:
    """Yield each pass's depth and a mapping from `slot` (a hash prefix of that length) to bucket.

    Slots without an entry are still oversized and are split further in the next pass.
    """
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = min(
        math.ceil(total_bytes / max_bytes).bit_length() + _SPARE_BITS, HASH_BITS
    )
    while True:
        buckets = checkpoint(_split_buckets(sizes, min_depth, depth, max_bytes))
        shift = f"{depth} - depth"
        slots = measure(
            buckets.filter("is_final").selectExpr(
                f"explode(sequence(prefix << {shift}, ((prefix + 1) << {shift}) - 1)) AS slot",
                "struct(concat('b', lpad(bin(prefix), depth, '0')) AS name, page_rows) AS entry",
            )
        )
        yield depth, slots
        if buckets.filter(f"depth = {depth} AND NOT is_final").isEmpty():
            return
        unassigned_df = lookup(
            sizes.withColumn("slot", _hash_prefix(depth)), slots, ["slot"], "left_anti"
        )
        sizes = stage(unassigned_df.drop("slot")).frame
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_PASS, HASH_BITS)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split oversized buckets and return the resulting buckets from `min_depth` to `max_depth`."""
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.sum("rows").alias("rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    stats = sizes.selectExpr(
        "*", "bytes AS largest", "1 AS rows", "hash AS low", "hash AS high"
    )
    buckets = (
        stats.groupBy(_hash_prefix(max_depth).alias("slot"))
        .agg(*aggregations)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", expr(f"slot >> {max_depth} - depth").alias("prefix"))
        .agg(*aggregations)
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    page_rows = f"if(bytes > {max_bytes} AND rows > 1, greatest({max_bytes} DIV largest, 1), NULL)"
    return (
        buckets.withColumn("is_reached", parent_splits | (col("depth") == 0))
        .filter("is_reached")
        .selectExpr(
            "depth",
            "prefix",
            f"bytes <= {max_bytes} OR low = high AS is_final",
            f"{page_rows} AS page_rows",
        )
    )
