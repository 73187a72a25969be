"""Shared input normalization helpers for the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, to_json

from segue.plans.numbering import first_rows

WORD = r"[^\x20\x09-\x0D]+"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `content_col` value per ID. Rows with a null ID are all kept.

    If there are no duplicates, only the IDs are shuffled.
    """
    has_id = col(key).isNotNull()
    max_rows_per_id = (
        df.filter(has_id).groupBy(key).count().agg(F.max("count")).first()[0]
    )
    if not max_rows_per_id or max_rows_per_id == 1:
        return df
    order_by = [desc(f"row.{content_col}"), to_json("row")]
    deduped = first_rows(
        df.filter(has_id).select(key, struct("*").alias("row")), [key], order_by
    )
    return deduped.select("row.*").union(df.filter(~has_id))
