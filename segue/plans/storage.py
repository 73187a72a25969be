"""Path resolution consistent with Spark's readers and writers, on any Hadoop file system."""

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    filesystem, jvm_path = hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that a task uses to access a `qualified` URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
