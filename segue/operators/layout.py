"""Compute 2D coordinates for plotting each playlist with its nearest tracks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from segue.functions.matrices import to_matrix


def plane_layout(neighbourhoods: DataFrame) -> DataFrame:
    """Replace the `embedding` from `Recommender.neighbourhoods` with PCA coordinates `x` and `y`.

    Each playlist's few points are projected onto their first two principal components, which best
    preserve their distances. Unlike a stochastic embedding, the result is deterministic.
    """
    points = sort_array(collect_list(struct("rank", "kind", "track_uri", "embedding")))
    grouped = neighbourhoods.groupBy("playlist_id").agg(points.alias("points"))
    schema = "playlist_id bigint, rank int, kind string, track_uri string, x double, y double"
    return grouped.mapInArrow(_project_batches, schema)


def _project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized PCA on batches of neighbourhoods. All must have the same number of points."""
    for batch in batches:
        points = pa.RecordBatch.from_struct_array(batch["points"].flatten())
        vectors = np.pad(to_matrix(points["embedding"]), ((0, 0), (0, 2)))
        vectors = vectors.reshape(len(batch), -1, vectors.shape[1])
        centred = vectors - vectors.mean(axis=1, keepdims=True)
        left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
        projected = left_vectors[:, :, :2] * singular_values[:, None, :2]
        # Flip the axis signs so each playlist's own point lies in the upper-right quadrant.
        x, y = (projected * np.where(projected[:, :1] < 0, -1, 1)).reshape(-1, 2).T
        playlist_ids = batch["playlist_id"].take(batch["points"].value_parent_indices())
        labels = {name: points[name] for name in ("rank", "kind", "track_uri")}
        yield pa.record_batch({"playlist_id": playlist_ids, **labels, "x": x, "y": y})
