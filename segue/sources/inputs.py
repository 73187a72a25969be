"""Load inputs from a data directory with one Parquet table per input, named `<table>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segue.sources.schemas import OPTIONAL_AUDIO_FEATURES, TABLES, require_columns


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and cast it to its declared schema; missing optional columns are null."""
    columns = TABLES[table]
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    missing_optional = [
        name for name in OPTIONAL_AUDIO_FEATURES if name not in df.columns
    ]
    df = df.select("*", *[lit(None).alias(name) for name in missing_optional])
    require_columns(df, columns, table)
    return df.selectExpr(
        *[f"cast({name} AS {dtype}) {name}" for name, dtype in columns.items()]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a JVM-backed DataFrame from a few Python rows, such as settings or results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
