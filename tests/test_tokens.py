"""Tests for artist parsing, bucketing, tokenization and embeddings. All names are fictional."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from segue.functions.numbers import bucketize_level
from segue.functions.text import artist_names, is_artist_list
from segue.operators.embeddings import (
    pair_cosines,
    playlist_embeddings,
    track_embeddings,
)
from segue.operators.tokens import all_tokens, sentences
from segue.sources.inputs import create_local_dataframe
from tests.helpers import physical_plan, rows

ATTRIBUTES = ["name", "artists", "energy", "tempo"]


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


@pytest.fixture
def blue_hour(spark):
    row = ("a", "Blue  Hour", "['Ana', 'The Lanterns']", 0.7, 120.0)
    schema = (
        "track_uri string, name string, artists string, energy double, tempo double"
    )
    return create_local_dataframe(spark, [row], schema)


def test_bucketize_level(spark):
    values = [-5.0, 0.4, 0.41, 0.7, 0.71, 120.0, float("nan"), None]
    assert (
        apply_column_function(spark, bucketize_level, values, "double")
        == ["low"] * 2 + ["medium"] * 2 + ["high"] * 4
    )


def test_parses_valid_artist_lists(spark):
    cases = {
        """['Ana', "D'Or", 'Sun, Moon']""": ["Ana", "D'Or", "Sun, Moon"],
        " [\n'a' ,'a', ] ": ["a", "a"],
        "[ ]": [],
        r"['\\n', '\\\n', '\x5cn', '\'\"']": ["\\n", "\\\n", "\\n", "'\""],
        r"['\xa0﻿\U0001F600']": ["\xa0﻿\U0001f600"],
        r"['\q\x4\u12\U00110000\ud800']": [r"\q\x4\u12\U00110000\ud800"],
        repr(["x\\" * 20_000] + ["y"] * 20_000): ["x\\" * 20_000] + ["y"] * 20_000,
    }
    assert apply_column_function(spark, artist_names, cases) == list(cases.values())
    assert all(apply_column_function(spark, is_artist_list, cases))


def test_invalid_artist_lists_parse_as_empty(spark):
    invalid = [
        None,
        "",
        "oops",
        "['a'",
        "['a' 'b']",
        "[,]",
        "['a',,]",
        "[1]",
        r"['a\']",
        "['a']x",
    ]
    assert apply_column_function(spark, artist_names, invalid) == [[]] * len(invalid)
    assert not any(apply_column_function(spark, is_artist_list, invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.text(), max_size=4), min_size=30, max_size=30))
def test_serialized_artist_lists_round_trip(spark, lists):
    assert (
        apply_column_function(
            spark, artist_names, [*map(repr, lists), *map(ascii, lists)]
        )
        == lists * 2
    )


def test_artist_names_are_single_tokens_for_lookup_and_split_for_training(blue_hour):
    levels = ["medium_energy", "high_tempo"]
    tokens = blue_hour.select(all_tokens(blue_hour, ATTRIBUTES)).first()[0]
    assert tokens == ["Blue", "Hour", "Ana", "The Lanterns", *levels]
    words = sentences(blue_hour, ATTRIBUTES).first().words
    assert words == ["Blue", "Hour", "Ana", "The", "Lanterns", *levels]


def test_array_column_is_tokenized_without_parsing(blue_hour):
    array_df = blue_hour.withColumn("artists", lit(["Sun Moon", None]))
    assert array_df.select(all_tokens(array_df, ["artists"])).first()[0] == ["Sun Moon"]


def test_track_embeddings_ignore_out_of_vocabulary_tokens(spark, blue_hour):
    vocabulary = [("Blue", [1.0, 0.0]), ("Ana", [0.0, 1.0]), ("Lanterns", [9.0, 9.0])]
    vectors = create_local_dataframe(
        spark, vocabulary, "token string, embedding array<double>"
    )
    assert rows(track_embeddings(blue_hour, vectors, ATTRIBUTES)) == [
        ("a", 2, [0.5, 0.5])
    ]
    assert rows(track_embeddings(blue_hour, vectors, ["tempo"])) == [
        ("a", 0, [0.0, 0.0])
    ]


def test_playlist_embeddings_include_repeated_tracks_and_zero_vectors(spark):
    vectors = [("a", [3.0, 0.0]), ("z", [0.0, 0.0])]
    tracks = create_local_dataframe(
        spark, vectors, "track_uri string, embedding array<double>"
    )
    records = [(1, "a", 2), (1, "z", 1), (1, "unknown", 4)]
    interactions = create_local_dataframe(
        spark, records, "playlist_id bigint, track_uri string, strength bigint"
    )
    playlists = playlist_embeddings(interactions, tracks)
    assert rows(playlists) == [(1, 3, [2.0, 0.0])]
    assert rows(pair_cosines(interactions, playlists, tracks)) == [
        (1, "a", 1.0),
        (1, "z", 0.0),
    ]


def test_multi_config_embeddings_avoid_join(spark, blue_hour, set_limits, capsys):
    token_vectors = [
        ("Blue", [1.0, 0.1]),
        ("Ana", [None, 1.0]),
        ("Ana", [2.0, 4.0]),
        (None, [5.0, 5.0]),
    ]
    vocabulary = [(7, *entry) for entry in token_vectors] + [
        (3, "Ana", [0.5, 0.25]),
        (9, "Blue", [8.0, 8.0]),
    ]
    vectors = create_local_dataframe(
        spark, vocabulary, "config_id int, token string, embedding array<double>"
    )
    null_overrides = {"track_uri": lit("b"), "name": lit(None), "artists": lit(None)}
    tracks = blue_hour.union(blue_hour).union(blue_hour.withColumns(null_overrides))
    config_ids = [7, 3, 5]
    replicated = tracks.withColumn("config_id", explode(lit(config_ids)))
    expected = rows(
        track_embeddings(replicated, vectors, ATTRIBUTES, keep=["config_id"])
    )
    assert len(expected) == 6 and ("a", 3, 2, [0.5, 0.25]) in expected

    actual = track_embeddings(tracks, vectors, ATTRIBUTES, config_ids=config_ids)
    assert "Join" not in physical_plan(actual, capsys)
    assert rows(actual) == expected
    set_limits(broadcast_bytes=0)
    assert (
        rows(track_embeddings(tracks, vectors, ATTRIBUTES, config_ids=config_ids))
        == expected
    )
