"""Synthetic test documents and reference implementations for checking the operators."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from segue.sources.inputs import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row words lines hash bytes bucket slot key seed position count class_id kept quality ids
    n_words n_removed payload score group_rows _salt
""".split()

EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "one", "a\x00b\xa0c d \U0001f600 é İK"]


def random_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = [f"x{rng.randrange(10**9)}"] * num_inserted
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, partitions: int = 3):
    """Create a repartitioned `doc_id, text` DataFrame with `CONFLICTING_COLUMNS` added."""
    df = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.repartition(partitions))


def split_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def query_duckdb(sql: str, **tables) -> list[tuple]:
    """Run a DuckDB query over DataFrames or Arrow tables and return its rows."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(
            name, table if isinstance(table, pa.Table) else table.toArrow()
        )
    return connection.sql(sql).fetchall()
