"""Detect and drop documents that contain exact or approximate matches of benchmark text.

The benchmark is split into size-limited blocks. Each block is broadcast and matched against all
documents, with a q-gram filter selecting candidate regions for alignment. Only the matches are
shuffled.
"""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, pmod, struct, xxhash64

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.documents import select_id_and_text
from segue.llm.qgram_filter import PassageRule, QGramIndex
from segue.plans.checkpoints import stage

_PASSAGE_SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint, coverage double"


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: PassageRule = PassageRule(),
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return one row per document row and benchmark item (`item_id, text`) that share a passage.

    `start` and `end` are code point offsets spanning the matches, accurate to within the edits.
    `edits` is the edit distance of the best probe, and `coverage` is the matched fraction of the
    item. Null and empty texts never match, null IDs are preserved, and duplicate items count once.
    The documents are scanned once per benchmark block of roughly `block_chars` characters.
    """
    texts = select_id_and_text(docs)
    spark = docs.sparkSession
    items = benchmark.selectExpr("bigint(item_id)", "string(text)").filter(
        "text IS NOT NULL"
    )
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    match_dfs = []
    for i in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == i
        ).distinct()
        block = spark.sparkContext.broadcast(block_items.toArrow())
        search = partial(_search_batches, block=block, rule=rule)
        match_dfs.append(stage(texts.mapInArrow(search, _PASSAGE_SCHEMA)).frame)
        block.destroy()
    return reduce(DataFrame.union, match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, matched item count `n_items` and max `coverage` per row.

    Each row is evaluated on its own text, even if its ID is null or duplicated. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. Other columns are ignored. Empty
    input produces empty output.
    """
    texts = select_id_and_text(docs)
    matches = _aggregate_contamination(texts, benchmark, rule)
    return texts.join(matches, _row_key(texts) == matches["key"], "left").selectExpr(
        "doc_id",
        "key IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0d) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    matches = _aggregate_contamination(docs, benchmark, rule)
    return docs.join(matches, _row_key(docs) == matches["key"], "left_anti")


def _row_key(docs: DataFrame) -> Column:
    """Hash the ID and text into a join key that distinguishes rows with null or duplicate IDs."""
    return xxhash64(docs["doc_id"], docs["text"])


def _aggregate_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: PassageRule
) -> DataFrame:
    passages = find_passages(
        docs.select(_row_key(docs).alias("doc_id"), "text"), benchmark, rule
    )
    return passages.groupBy(col("doc_id").alias("key")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("coverage").alias("coverage"),
    )


def _search_batches(batches: Batches, block: Broadcast, rule: PassageRule) -> Batches:
    index = QGramIndex(block.value["text"].to_pylist(), rule)
    item_ids = block.value["item_id"].combine_chunks()
    for batch in arrays.split_batches(batches):
        if passages := list(index.search(batch["text"].fill_null("").to_pylist())):
            matches = pa.RecordBatch.from_pylist(
                [passage._asdict() for passage in passages]
            )
            matches = matches.set_column(
                0, "doc_id", batch["doc_id"].take(matches["text"])
            )
            yield matches.set_column(1, "item_id", item_ids.take(matches["item"]))
