"""Compare recommenders on a shared holdout split of playlists that meet a minimum length."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from segue import defaults
from segue.defaults import COLLABORATIVE, CONTENT, MODEL_TYPES
from segue.jobs.fit import train_content_model
from segue.jobs.ingest import load_folders
from segue.models.evaluation import Config, playlist_accuracy
from segue.models.recommender import Recommender
from segue.models.svd import truncated_svd
from segue.models.word2vec import Word2VecSettings
from segue.operators.accuracy import Experiment
from segue.operators.embeddings import track_embeddings
from segue.operators.interactions import build_interactions
from segue.operators.scores import check_model_types
from segue.operators.tokens import DEFAULT_ATTRIBUTES
from segue.plans.checkpoints import checkpoint, measure
from segue.plans.concurrency import run_concurrently
from segue.sources.inputs import create_local_dataframe
from segue.sources.tables import Table


def evaluate_from_csv(
    spark: SparkSession,
    memberships_folder: str,
    tracks_folder: str,
    output_folder: str,
    model_types: Sequence[str] = MODEL_TYPES,
    test_ratio: float = defaults.TEST_RATIO,
    settings: Word2VecSettings = Word2VecSettings(),
    attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
    **options,
) -> DataFrame:
    """Load CSV files and run `compare_models` with `options`, saving word vectors to `model/`."""
    check_model_types(model_types)
    memberships, catalog = load_folders(
        spark, memberships_folder, tracks_folder, output_folder
    )
    return compare_models(
        memberships,
        catalog,
        lambda: train_content_model(
            catalog, f"{output_folder}/model", settings, attributes
        ),
        output_folder,
        model_types,
        test_ratio,
        **options,
    )


def compare_models(
    memberships: DataFrame,
    catalog: DataFrame,
    embed_catalog: Callable[[], DataFrame],
    output_folder: str,
    model_types: Sequence[str] = MODEL_TYPES,
    test_ratio: float = defaults.TEST_RATIO,
    min_tracks: int = defaults.MIN_TRACKS_TO_EVALUATE,
    rank: int = defaults.RANK,
    content_weight: float = defaults.CONTENT_WEIGHT,
) -> DataFrame:
    """Write the `playlist_accuracy` table and return mean accuracy and split sizes per model.

    `embed_catalog` returns the track embeddings. It runs concurrently with the collaborative fit,
    and only if a selected model needs it.
    """
    check_model_types(model_types)
    selected = list(dict.fromkeys(model_types))
    configs = [
        Config(i, name, content_weight=content_weight)
        for i, name in enumerate(selected)
    ]

    def split_and_fit() -> tuple[Experiment, DataFrame | None]:
        split = Experiment.holdout(
            build_interactions(memberships, min_tracks), test_ratio
        )
        if selected == [CONTENT]:
            return split, None
        return split, truncated_svd(split.train, catalog, rank).factors

    spark = catalog.sparkSession
    (experiment, factors), embeddings = run_concurrently(
        spark,
        split_and_fit,
        lambda: None if selected == [COLLABORATIVE] else embed_catalog(),
    )
    results = playlist_accuracy(
        Recommender.of(embeddings, factors), experiment, configs
    )
    table = Table(spark, f"{output_folder}/playlist_accuracy").replace(
        results.drop("config_id")
    )
    train_rows = experiment.train.agg(F.sum("strength")).first()[0]
    return (
        table.read()
        .groupBy("model_type")
        .agg(
            count("*").alias("playlists"),
            lit(train_rows).cast("bigint").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            avg("accuracy").alias("avg_accuracy"),
        )
    )


def compare_attribute_lists(
    memberships: DataFrame,
    catalog: DataFrame,
    word_vectors: DataFrame,
    attribute_lists: Mapping[str, Sequence[str]],
    min_tracks: int = defaults.MIN_TRACKS_TO_EVALUATE,
) -> DataFrame:
    """Return the content model's holdout accuracy for each named list of track attributes."""
    spark = catalog.sparkSession

    def build_embeddings() -> DataFrame:
        measured_vectors = measure(word_vectors)
        tracks = checkpoint(catalog)
        variants = [
            track_embeddings(
                tracks, measured_vectors, attributes, config_ids=[config_id]
            )
            for config_id, attributes in enumerate(attribute_lists.values())
        ]
        return checkpoint(reduce(DataFrame.union, variants))

    embeddings, experiment = run_concurrently(
        spark,
        build_embeddings,
        lambda: Experiment.holdout(build_interactions(memberships, min_tracks)),
    )
    configs = [Config(config_id, CONTENT) for config_id in range(len(attribute_lists))]
    accuracy = (
        playlist_accuracy(Recommender.of(embeddings), experiment, configs)
        .groupBy("config_id")
        .agg(count("*").alias("playlists"), avg("accuracy").alias("avg_accuracy"))
    )
    uncovered_count = count_if(col("known_tokens") == 0).alias("uncovered_tracks")
    return (
        create_local_dataframe(
            spark, enumerate(attribute_lists), "config_id int, attribute_list string"
        )
        .join(embeddings.groupBy("config_id").agg(uncovered_count), "config_id", "left")
        .join(accuracy, "config_id", "left")
        .fillna(0, ["playlists", "uncovered_tracks"])
        .select("attribute_list", "playlists", "uncovered_tracks", "avg_accuracy")
    )
