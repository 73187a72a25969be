"""Test the pipeline end to end on a corpus with one case per stage."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from segue.llm.pieces import decode_pieces
from segue.sources.inputs import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def make_sentences(seed, n_words):
    rng = random.Random(seed)
    random_words = ("".join(rng.choices("abcdefgh", k=6)) for _ in range(n_words))
    return " ".join(
        "the" if i % 3 == 1 else word for i, word in enumerate(random_words)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_every_stage(spark, tmp_path, together, is_empty):
    def check(is_empty):
        folder, (benchmark_text, passage) = f"{tmp_path}/{is_empty}", (
            make_sentences(n, 60) for n in "ab"
        )
        texts = [make_sentences(n, 150) for n in range(6)]
        rows = [
            (1, texts[0]),
            (1, texts[0]),
            (2, texts[0]),
            (3, texts[0] + " and more"),
            (None, texts[5]),
        ]
        rows += [
            (4, f"{texts[1]}\n{passage}"),
            (5, f"{passage}\n{texts[2]}"),
            (6, f"{texts[3]} {benchmark_text}"),
        ]
        rows += [
            (7, texts[4].upper().replace(" ", "$$!! ")),
            *enumerate(EDGE_CASE_TEXTS, 8),
        ]
        docs = documents(spark, [] if is_empty else rows).withColumns(
            {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
        )
        docs.write.parquet(f"{folder}/documents.parquet")
        benchmark = create_local_dataframe(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        )
        benchmark.write.parquet(f"{folder}/benchmark.parquet")

        encoded = corpus_pipeline.run(spark, folder, f"{folder}/out")
        expected = [
            (1, texts[0]),
            (4, f"{texts[1]}\n{passage}"),
            (5, texts[2]),
            (None, texts[5]),
        ]
        decoded = decode_pieces(encoded).select("doc_id", "decoded")
        assert_same_rows(decoded, [] if is_empty else expected)
        for (stage_name, _), expected_count in zip(
            corpus_pipeline.STAGES, [8, 5, 5, 4]
        ):
            stage_df = spark.read.parquet(f"{folder}/out/{stage_name}")
            assert stage_df.dtypes == docs.dtypes
            assert stage_df.filter("n_chars = length(text)").count() == (
                0 if is_empty else expected_count
            )

    together(check)
