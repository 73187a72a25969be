"""Size thresholds for choosing between a cheap plan and one that scales to any input."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1 << 20


@dataclass(frozen=True)
class Limit:
    """A session setting with a default; call it with the session to get its value."""

    setting: str
    default: int

    def __call__(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# A key with more rows than this is split across multiple tasks.
GROUP_ROWS = Limit("spark.segue.maxGroupRows", 100_000)

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = Limit("spark.segue.maxBroadcastBytes", 128 * MIB)

# Per-task memory budget for vectors; larger sets are split into blocks.
BLOCK_BYTES = Limit("spark.segue.maxBlockBytes", 256 * MIB)

# A CSV quote does not start a quoted field if it stays unclosed across whole blocks of more than
# this many bytes.
CELL_BYTES = Limit("spark.segue.maxCellBytes", 64 * MIB)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def busy_partitions(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages that Spark would coalesce too far."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(parallelism(spark), int(shuffle_partitions or 0))
