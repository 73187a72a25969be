"""Test shard assignment against a recursive bucket-splitting reference implementation."""

import random
from collections import Counter

import pytest

from segue.llm import queries
from segue.llm.sharding import HASH_BITS, assign_shards, document_hash, write_shards
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def split_oversized_shards(members, max_bytes, prefix="b"):
    if len(members) == 1 or sum(size for _, _, size in members) <= max_bytes:
        return {doc_id: prefix for doc_id, _, _ in members}
    shards = {}
    for bit in "01":
        child_members = [
            member for member in members if member[1].startswith(prefix + bit)
        ]
        shards |= split_oversized_shards(child_members, max_bytes, prefix + bit)
    return shards


@pytest.mark.parametrize("limit", [150, 4000, 10**6])
def test_only_oversized_buckets_are_split(spark, together, limit):
    def check(limit):
        rng = random.Random(0)
        texts = [
            *EDGE_CASE_TEXTS,
            "x" * 50_000,
            *("é" * rng.randrange(60) for _ in range(500)),
        ]
        docs = documents(spark, list(enumerate(texts)))
        members = [
            (doc_id, f"b{doc_hash:0{HASH_BITS}b}", len((text or "").encode()))
            for doc_id, doc_hash, text in docs.select(
                "doc_id", document_hash(), "text"
            ).collect()
        ]
        actual = assign_shards(docs, limit)
        assert actual.columns == [*docs.columns, "shard"]
        expected = split_oversized_shards(members, limit)
        assert rows(actual.select("doc_id", "shard")) == sorted(expected.items())

    together(check)


def test_duplicate_ids_use_overflow_shards_with_one_file_per_shard(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, "x" * 30) for doc_id in [7] * 20 + [None] * 10 + [1, 2, 3]]
    )
    written = write_shards(
        docs.withColumnRenamed("score", "shard"), f"{tmp_path}/out", 100
    )
    assert rows(written.drop("shard")) == rows(docs.drop("score"))
    rows_per_shard = Counter(row.shard for row in written.collect())
    assert max(rows_per_shard.values()) == 3
    assert len(list(tmp_path.glob("out/shard=*/*.parquet"))) == len(rows_per_shard)


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/out").collect() == []


def test_document_shards_query_lists_every_document(spark, sample_dirs):
    actual = queries.document_shards(spark, sample_dirs["0.001"]).select(
        "doc_id", "n_bytes"
    )
    docs = queries.read_table(spark, sample_dirs["0.001"])
    assert rows(actual) == rows(docs.selectExpr("doc_id", "octet_length(text)"))
