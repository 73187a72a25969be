"""The content, collaborative and hybrid recommenders.

For a playlist and a track that is not already in it:

* `content_score` is the softmax, over all such tracks, of the embeddings' cosine similarity;
* `collab_score` is the softmax, over the whole catalog, of the reconstructed rating;
* `combined_score` is their weighted sum.

Recommendations are ranked by cosine similarity, raw rating or combined score, with ties broken by
URI.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    transform,
    when,
)

from segue.defaults import (
    COLLABORATIVE,
    CONTENT,
    CONTENT_WEIGHT,
    HYBRID,
    MODEL_TYPES,
    RANK,
    TOP_K,
)
from segue.functions.vectors import zeros
from segue.models.catalog_block import SIGNALS
from segue.models.neighbours import exact_neighbours, approximate_neighbours
from segue.models.scoring import RankingQuery, rank_tracks, release_blocks
from segue.models.shortlists import rank_shortlisted
from segue.models.svd import truncated_svd
from segue.operators.embeddings import (
    playlist_embeddings,
    sum_playlist_vectors,
    track_embeddings,
)
from segue.operators.playlists import playlist_ids
from segue.operators.tokens import DEFAULT_ATTRIBUTES
from segue.plans.checkpoints import (
    Measured,
    checkpoint,
    stage_sorted,
    measure,
    scratch_scope,
)
from segue.plans.concurrency import run_concurrently
from segue.plans.joins import lookup
from segue.sources.tables import Table

_VARIANT_COLUMNS = ("fold", "config_id")


@dataclass(frozen=True)
class Recommender:
    """Fitted models: one row per catalog track with its `embedding`, its `factors` or both.

    No playlist data is stored. Methods take the interactions of the playlists to score, and a
    playlist with no tracks in the catalog gets no recommendations.
    """

    tracks: Measured

    @classmethod
    def of(
        cls, embeddings: DataFrame | None = None, factors: DataFrame | None = None
    ) -> "Recommender":
        """Build a recommender from track embeddings and track factors of the same catalog.

        Either may contain multiple fitted models, identified by a `fold` or `config_id` column.
        """
        return cls(measure(_join_track_vectors(embeddings, factors)))

    @classmethod
    @contextmanager
    def temporary(
        cls, embeddings: DataFrame | None = None, factors: DataFrame | None = None
    ) -> Iterator["Recommender"]:
        """Like `of`, but within a `scratch_scope` that releases intermediate data on exit.

        Write out any recommendations before leaving the `with` block.
        """
        with scratch_scope():
            tracks = measure(_join_track_vectors(embeddings, factors), stage_sorted)
            try:
                yield cls(tracks)
            finally:
                release_blocks(tracks)

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        catalog: DataFrame,
        word_vectors: DataFrame,
        rank: int = RANK,
        attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
    ) -> "Recommender":
        """Embed the catalog with existing word vectors and fit the collaborative model."""
        embeddings, decomposition = run_concurrently(
            catalog.sparkSession,
            lambda: checkpoint(track_embeddings(catalog, word_vectors, attributes)),
            lambda: truncated_svd(interactions, catalog, rank),
        )
        return cls.of(embeddings, decomposition.factors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Recommender":
        """Load whichever of the track embedding and track factor tables exist in `folder`."""
        names = ["track_embeddings", "track_factors"]
        tables = [Table(spark, f"{folder}/{name}", ["track_uri"]) for name in names]
        return cls.of(*[table.read() if table.exists() else None for table in tables])

    def recommend(
        self,
        interactions: DataFrame,
        model_type: str = HYBRID,
        top_k: int = TOP_K,
        content_weight: float = CONTENT_WEIGHT,
        approximate: bool = False,
    ) -> DataFrame:
        """Return the `top_k` new tracks per playlist with scores, or all if `top_k` is negative.

        With `approximate`, playlists are scored against candidate shortlists instead of the full
        catalog, and the non-hybrid models return raw scores only.
        """
        query = self._ask(model_type, top_k, content_weight)
        existing = interactions.drop("strength")
        if approximate:
            return rank_shortlisted(
                query, self._profiles(interactions), self.tracks, existing
            )
        return rank_tracks(
            lambda: query.for_each(self._profiles(interactions)), self.tracks, existing
        )

    def recommend_for(
        self, interactions: DataFrame, playlist_id: int, **options
    ) -> DataFrame:
        """Return recommendations for a single playlist, ordered by rank.

        Raises `ValueError` if the playlist is unknown or has no tracks in the catalog.
        """
        playlist_df = interactions.filter(col("playlist_id") == playlist_id)
        if lookup(playlist_df, self.tracks, ["track_uri"], "left_semi").isEmpty():
            raise ValueError(
                f"Playlist {playlist_id} is unknown or holds no catalogued track"
            )
        return checkpoint(self.recommend(playlist_df, **options)).orderBy("rank")

    def answer(
        self,
        interactions: DataFrame,
        queries: DataFrame,
        probabilities: bool = True,
        sought: DataFrame | None = None,
    ) -> DataFrame:
        """Rank tracks for each query row: a playlist, `model_type`, `top_k` and `content_weight`.

        A query with a `k` column uses only the first k components of the collaborative model.
        If target interactions are given in `sought`, only their tracks' ranks are guaranteed to be
        in the result.
        """

        def attach_vectors() -> DataFrame:
            profiles = self._profiles(interactions)
            k = col("k")
            join_keys = [name for name in queries.columns if name in profiles.columns]
            joined = lookup(queries, profiles, join_keys)
            if {"k", "factors"} <= set(joined.columns):
                truncated = transform(
                    "factors", lambda x, i: when(i >= k, 0.0).otherwise(x)
                )
                return joined.withColumn("factors", truncated)
            return joined

        existing = interactions.drop("strength")
        return rank_tracks(
            attach_vectors, self.tracks, existing, False, probabilities, sought
        )

    def playlist_factors(self, interactions: DataFrame) -> DataFrame:
        """Return each playlist's latent `factors`, or zeros if it has no tracks in the catalog."""
        sums = sum_playlist_vectors(interactions, self.tracks)
        factors = coalesce("factors", zeros(self.tracks.widths["factors"])).alias(
            "factors"
        )
        playlists = playlist_ids(interactions).join(sums, "playlist_id", "left")
        return playlists.select("playlist_id", factors)

    def predicted_ratings(self, interactions: DataFrame) -> DataFrame:
        """Return `raw_rating` and `collab_score` over the full catalog, for a few playlists."""
        queries = self._ask(COLLABORATIVE, -1).for_each(
            self.playlist_factors(interactions)
        )
        return rank_tracks(
            queries, self.tracks, interactions.drop("strength"), keep_held=True
        )

    def nearest_tracks(self, interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
        """Return each playlist's `top_k` tracks by `cosine`, including those already in it."""

        def build_queries() -> DataFrame:
            return self._ask(CONTENT, top_k).for_each(self._profiles(interactions))

        existing = interactions.drop("strength")
        return rank_tracks(
            build_queries, self.tracks, existing, keep_held=True, probabilities=False
        )

    def neighbourhoods(self, interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
        """Return the `embedding` of each playlist (at rank 0) and of its nearest tracks."""
        nearest = checkpoint(self.nearest_tracks(interactions, top_k))
        tracks = lookup(nearest, self.tracks, ["track_uri"]).selectExpr(
            "playlist_id",
            "cast(rank AS int) rank",
            "'track' kind",
            "track_uri",
            "embedding",
        )
        playlists = playlist_embeddings(interactions, self.tracks)
        return tracks.union(
            playlists.selectExpr("playlist_id", "0", "'playlist'", "null", "embedding")
        )

    def similar_tracks(
        self, top_k: int = TOP_K, approximate: bool = False
    ) -> DataFrame:
        """Return each track's nearest neighbours as `track_uri, rank, neighbour_uri, cosine`."""
        query = self._ask(CONTENT, top_k)
        if approximate:
            neighbours = approximate_neighbours(query, self.tracks)
        else:
            neighbours = exact_neighbours(query, self.tracks.frame, self.tracks)
        return neighbours.selectExpr(
            "seed track_uri",
            "cast(rank AS int) rank",
            "track_uri neighbour_uri",
            "cosine",
        )

    def all_models(self, interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
        """Return every playlist's recommendations for each `model_type`, ranked in one pass."""

        def build_queries() -> DataFrame:
            queries = self._ask(HYBRID, top_k).for_each(self._profiles(interactions))
            return queries.withColumn("model_type", explode(lit(list(MODEL_TYPES))))

        return rank_tracks(
            build_queries,
            self.tracks,
            interactions.drop("strength"),
            probabilities=False,
        )

    def model_overlap(self, interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
        """Count, per playlist, the tracks shared by each model pair and the hybrid-only tracks."""
        recommendations = self.all_models(interactions, top_k)
        model_flags = recommendations.groupBy("playlist_id", "track_uri").agg(
            *[bool_or(col("model_type") == name).alias(name) for name in MODEL_TYPES]
        )
        content = col(CONTENT)
        collab = col(COLLABORATIVE)
        hybrid = col(HYBRID)
        conditions = {
            "content_collab": content & collab,
            "hybrid_content": hybrid & content,
            "hybrid_collab": hybrid & collab,
            "hybrid_only": hybrid & ~content & ~collab,
        }
        counts = [
            count_if(cond).cast("int").alias(name) for name, cond in conditions.items()
        ]
        return model_flags.groupBy("playlist_id").agg(*counts)

    def track_exposure(self, interactions: DataFrame, top_k: int = TOP_K) -> DataFrame:
        """Count the playlists containing each catalog track, and its recommendations per model."""
        occurrences = (
            self.all_models(interactions, top_k)
            .select("track_uri", "model_type")
            .union(interactions.select("track_uri", lit("held")))
        )
        kinds = {"held_by": "held", "content_lists": CONTENT}
        kinds |= {"collab_lists": COLLABORATIVE, "hybrid_lists": HYBRID}
        counts = occurrences.groupBy("track_uri").agg(
            *[
                count_if(col("model_type") == kind).alias(name)
                for name, kind in kinds.items()
            ]
        )
        return (
            self.tracks.frame.select("track_uri")
            .join(counts, "track_uri", "left")
            .fillna(0)
        )

    def _profiles(self, interactions: DataFrame) -> DataFrame:
        """Sum each playlist's track vectors. Cosine is scale-invariant, so no mean is needed."""
        return sum_playlist_vectors(interactions, self.tracks).drop("n_rows")

    def _ask(
        self, model_type: str, top_k: int, content_weight: float = CONTENT_WEIGHT
    ) -> RankingQuery:
        query = RankingQuery(model_type, top_k, content_weight)
        for signal in SIGNALS[model_type]:
            if signal.vector not in self.tracks.widths:
                raise ValueError(
                    f"A {model_type} recommender needs each track's {signal.vector}"
                )
        return query


def _join_track_vectors(
    embeddings: DataFrame | None, factors: DataFrame | None
) -> DataFrame:
    vector_dfs = [
        df.select(
            "track_uri",
            vector_col,
            *[name for name in _VARIANT_COLUMNS if name in df.columns],
        )
        for vector_col, df in [("embedding", embeddings), ("factors", factors)]
        if df is not None
    ]
    if not vector_dfs:
        raise ValueError("A recommender needs track embeddings or track factors")
    # Force a sort-merge join: both sides grow with the catalog, and Spark's size estimates for
    # vector columns are unreliable.
    return reduce(
        lambda left, right: left.join(right.hint("merge"), "track_uri"), vector_dfs
    )
