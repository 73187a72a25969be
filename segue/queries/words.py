"""Queries for track tokenization and Word2Vec training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode, size

from segue.functions.numbers import bucketize_level
from segue.functions.text import artist_names
from segue.models.word2vec import CBOW, SKIP_GRAM, Word2VecSettings, train
from segue.operators import tokens
from segue.plans.checkpoints import scratch_folder
from segue.queries.common import catalog
from segue.queries.common_sql import ARTISTS, WHITESPACE_CHARS, TOKENS, level_sql
from segue.sources.inputs import load
from segue.sources.schemas import AUDIO_FEATURES, OPTIONAL_AUDIO_FEATURES

_FEATURES = AUDIO_FEATURES + OPTIONAL_AUDIO_FEATURES


def discretize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each track row's audio features into low, medium or high."""
    levels = [bucketize_level(col(name)).alias(f"{name}_level") for name in _FEATURES]
    return load(spark, data_dir, "tracks").select("row_id", *levels)


DISCRETIZE_FEATURES_SQL = f"""
SELECT row_id, {", ".join(f"{level_sql(name)} AS {name}_level" for name in _FEATURES)} FROM tracks"""


def parse_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each track row's artists into one row per name, with its position."""
    names = posexplode(artist_names(col("artists"))).alias("pos", "artist")
    return load(spark, data_dir, "tracks").select("row_id", names)


PARSE_ARTISTS_SQL = f"WITH {ARTISTS} SELECT * FROM artist_names"


def track_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each catalog track's title, artists, release date and audio levels, in order."""
    return tokens.track_tokens(catalog(spark, data_dir))


TRACK_TOKENS_SQL = f"WITH {TOKENS} SELECT track_uri, pos, attribute, token FROM tokens"


def training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Word2Vec training corpus, with one sentence per catalog track."""
    return _corpus(spark, data_dir).select(
        "track_uri",
        array_join("words", " ").alias("sentence"),
        size("words").alias("n_words"),
    )


_SENTENCES = f"""{TOKENS},
sentences AS (
    SELECT track_uri, flatten(list(regexp_extract_all(token, '[^{WHITESPACE_CHARS}]+') ORDER BY pos)) AS words
    FROM tokens GROUP BY ALL
)"""

TRAINING_CORPUS_SQL = f"""WITH {_SENTENCES}
SELECT track_uri, array_to_string(words, ' ') AS sentence, len(words)::INTEGER AS n_words
FROM sentences"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that meet the minimum count for an embedding."""
    return tokens.vocabulary(_corpus(spark, data_dir))


VOCABULARY_SQL = f"""WITH {_SENTENCES}
SELECT token, count(*) AS occurrences, count(DISTINCT track_uri) AS n_tracks
FROM (SELECT track_uri, unnest(words) AS token FROM sentences) GROUP BY ALL HAVING count(*) >= 5"""


def token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored embeddings' token coverage per attribute, to indicate when to retrain."""
    return tokens.token_coverage(
        catalog(spark, data_dir), load(spark, data_dir, "word_vectors")
    )


TOKEN_COVERAGE_SQL = f"""WITH {TOKENS}
SELECT attribute, count(token) AS tokens, count(embedding) AS known_tokens,
       count(DISTINCT token) FILTER (embedding IS NULL) AS distinct_unknown,
       (SELECT count(*) FROM catalog) - count(DISTINCT track_uri) FILTER (embedding IS NOT NULL)
           AS uncovered_tracks
FROM (SELECT unnest({list(tokens.DEFAULT_ATTRIBUTES)}) AS attribute)
LEFT JOIN tokens USING (attribute) LEFT JOIN word_vectors USING (token) GROUP BY attribute"""


def word2vec_skipgram(
    spark: SparkSession, data_dir: str, output_dir: str = "", **settings: int
) -> DataFrame:
    """Train and save skip-gram embeddings; `settings` are passed to `Word2VecSettings`."""
    training = train(
        _corpus(spark, data_dir), Word2VecSettings(sg=SKIP_GRAM, **settings)
    )
    return training.save(output_dir or scratch_folder(spark))


def word2vec_cbow(
    spark: SparkSession, data_dir: str, output_dir: str = "", **settings: int
) -> DataFrame:
    """Train and save CBOW embeddings; `settings` are passed to `Word2VecSettings`."""
    training = train(_corpus(spark, data_dir), Word2VecSettings(sg=CBOW, **settings))
    return training.save(output_dir or scratch_folder(spark))


def embedding_loss(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Return each mode's training loss per epoch, saving embeddings to `cbow/` and `skipgram/`."""
    folder = output_dir or scratch_folder(spark)
    modes = {CBOW: "cbow", SKIP_GRAM: "skipgram"}
    training = train(
        _corpus(spark, data_dir), {sg: Word2VecSettings(sg=sg) for sg in modes}
    )
    for sg, name in modes.items():
        training.save(f"{folder}/{name}", sg)
    return training.losses.withColumnRenamed("config_id", "sg")


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.sentences(catalog(spark, data_dir))
