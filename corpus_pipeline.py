"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve the input columns, including
extra ones. Empty input produces empty output. Ties are broken by the lowest `doc_id`.
"""

from pyspark.sql import DataFrame, SparkSession

from segue.llm.decontamination import drop_contaminated
from segue.llm.near_duplicates import drop_near_duplicates
from segue.llm.pieces import encode_and_verify
from segue.llm.quality import drop_low_quality
from segue.llm.queries import read_table
from segue.llm.substring_dedup import apply_substring_dedup
from segue.plans.checkpoints import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID and keep the first document in each near-duplicate cluster.

    Rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop fully duplicated documents.

    Rows are deduplicated by ID. Rows with a null ID or with null or empty text pass through.
    """
    return apply_substring_dedup(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id, n_tokens, ids, round_trip`.

    `ids` is null for null text and empty for empty text.
    """
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to a new directory.

    A stage's scratch tables are cleaned up as soon as its output is written.
    """
    docs = read_table(spark, sf_dir)
    output_root = output_dir or scratch_folder(spark)
    for stage_name, transform in STAGES:
        with scratch_scope():
            result = transform(spark, docs, sf_dir)
            result.write.parquet(f"{output_root}/{stage_name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{stage_name}")
    return docs
