"""Export small reports as plain CSV files for consumers that do not use this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segue.plans.checkpoints import scratch_folder
from segue.plans.storage import hadoop_path, qualified


def export_csv(df: DataFrame, folder: str, partition_by: Sequence[str]) -> DataFrame:
    """Write `folder/<column>=<value>/.../rows.csv` for each partition, and read the files back.

    File names are fixed, so a later export overwrites a partition's file and leaves the rest of the
    folder untouched. Partitions should be few and small, as each is written to a single file.
    """
    spark = df.sparkSession
    staging_dir = qualified(spark, scratch_folder(spark))
    writer = df.repartition(*partition_by).write.option("maxRecordsPerFile", 0)
    writer.partitionBy(*partition_by).csv(staging_dir, header=True, escape='"')
    staging_fs, pattern = hadoop_path(
        spark, f"{staging_dir}{'/*' * len(partition_by)}/*.csv"
    )
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    conf = spark._jsc.hadoopConfiguration()
    output_paths = []
    for staged_file in staging_fs.globStatus(pattern):
        partition = (
            staged_file.getPath().getParent().toString().removeprefix(staging_dir)
        )
        output_paths.append(f"{folder}{partition}/rows.csv")
        copy(
            staging_fs,
            staged_file.getPath(),
            *hadoop_path(spark, output_paths[-1]),
            False,
            conf,
        )
    if not output_paths:
        return spark.createDataFrame([], df.schema)
    reader = spark.read.schema(df.schema).option("basePath", folder)
    return reader.csv(output_paths, header=True, escape='"').select(df.columns)
