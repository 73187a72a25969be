"""Test the approximate nearest neighbour index used to find similar tracks."""

import numpy as np
from pyspark.sql import DataFrameWriter

from segue.functions.matrices import normalize_rows
from segue.models.recommender import Recommender
from segue.sources.inputs import create_local_dataframe


def test_index_has_high_recall_without_replicating_tracks(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[:40], vectors[40:45] = vectors[0], 0
    records = [(f"{i:04d}", vector) for i, vector in enumerate(vectors.tolist())]
    tracks = create_local_dataframe(
        spark, records, "track_uri string, embedding array<double>"
    )
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_row_counts.append(writer._df.count())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    actual = sorted(Recommender.of(tracks).similar_tracks(approximate=True).collect())
    assert max(written_row_counts) <= len(vectors)

    exact_cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(exact_cosines, -np.inf)
    seeds, ranks, neighbours, cosines = np.array(actual, float).T
    assert ranks.tolist() == [*range(1, 11)] * len(vectors)
    np.testing.assert_allclose(
        cosines, exact_cosines[seeds.astype(int), neighbours.astype(int)], atol=1e-12
    )
    assert np.all(np.diff(np.lexsort((neighbours, -cosines.round(9), seeds))) == 1)
    assert np.mean(cosines >= np.sort(exact_cosines)[:, -10].repeat(10) - 1e-9) >= 0.95
