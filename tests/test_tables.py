"""Tests for versioned tables and the merges and exports that rely on them."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from segue.queries import ingest, matrix
from segue.sources.inputs import load, create_local_dataframe
from segue.sources.tables import Table
from tests.helpers import assert_same_rows, physical_plan, rows, fail_before_write


def make_key_value_df(spark, *records):
    return create_local_dataframe(spark, records, "key int, value string")


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(
        make_key_value_df(spark, (1, "e"), (4, "f")),
        clear=make_key_value_df(spark, (1, ""), (2, "")),
    )
    table.upsert(make_key_value_df(spark, (4, "g"), (4, None)))
    assert rows(table.read()) == [(1, "e"), (3, "d"), (4, "g"), (4, None)]


def test_upsert_key_matching_is_null_safe(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"]).replace(
        make_key_value_df(spark, (None, "a"), (1, "b"))
    )
    assert set(rows(table.upsert(make_key_value_df(spark, (None, "c"))).read())) == {
        (None, "c"),
        (1, "b"),
    }


def test_append_with_same_label_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for label in ["first", "second", "second"]:
        table.append(make_key_value_df(spark, (1, label)), label)
    assert rows(table.read()) == [(1, "first"), (1, "second")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(assert_true(col("id") < 99).isNull()))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).read().count() == 5


def test_many_upserts_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["key"])
    for batch_id in range(18):
        table.upsert(
            make_key_value_df(spark, (batch_id % 3, str(batch_id))), f"batch_{batch_id}"
        )
    assert len(table.paths()) == 2
    assert rows(table.read()) == [(0, "15"), (1, "16"), (2, "17")]


def test_tiered_compaction_of_appends_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("segue.sources.tables._APPENDS_PER_MERGE", 3)
    table = Table(spark, str(tmp_path)).replace(spark.range(1, 2))

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            table.append(spark.range(batch_id, batch_id + 1), f"batch_{batch_id}")

    append_batches(2, 3, 4, 5)
    with fail_before_write("-merged-"):
        append_batches(6)
    assert rows(table.read()) == [(batch_id,) for batch_id in range(1, 7)]
    append_batches(6, 6, *range(7, 14))
    assert [int(Path(path).name.split("-")[0]) for path in table.paths()] == [
        1,
        9,
        12,
        13,
    ]
    assert rows(table.read()) == [(batch_id,) for batch_id in range(1, 14)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent")).read()


def test_catalog_merge_is_retryable_and_idempotent(spark, odd_dir, expected, tmp_path):
    with fail_before_write("upsert"):
        ingest.merge_catalog_delivery(spark, odd_dir, str(tmp_path))
    assert Table(spark, f"{tmp_path}/catalog").read().count() == len(expected.catalog)
    expected_rows = expected.merge_catalog_delivery()
    assert_same_rows(
        ingest.merge_catalog_delivery(spark, odd_dir, str(tmp_path)), expected_rows
    )
    rerun_df = ingest.merge_catalog_delivery(spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df.drop("merge_action"), [row[:-1] for row in expected_rows])


def test_embedding_refresh_is_retryable(spark, odd_dir, expected, tmp_path):
    with fail_before_write("upsert"):
        ingest.refresh_track_embeddings(spark, odd_dir, str(tmp_path))
    actual = ingest.refresh_track_embeddings(spark, odd_dir, str(tmp_path))
    assert_same_rows(actual, expected.refresh_track_embeddings(), absolute=1e-8)


def test_optional_catalog_columns_may_be_absent(spark, odd_dir, tmp_path):
    tracks = load(spark, odd_dir, "tracks")
    tracks.drop("loudness", "valence").write.parquet(f"{tmp_path}/tracks.parquet")
    actual = load(spark, str(tmp_path), "tracks")
    assert actual.dtypes == tracks.dtypes and rows(
        actual.select("valence").distinct()
    ) == [(None,)]


def test_invalid_row_counts_match_validation_summary(spark, odd_dir, tmp_path):
    summary = ingest.validate_inputs(spark, odd_dir, str(tmp_path))
    for name in ("memberships", "tracks"):
        violations_by_check = (
            Table(spark, f"{tmp_path}/offenders/{name}").read().groupBy("check_name")
        )
        summary_counts = summary.filter(col("table_name") == name).select(
            "check_name", "bad_rows"
        )
        assert rows(violations_by_check.sum("bad_rows")) == rows(summary_counts)


def test_validation_error_names_missing_column(spark, tmp_path):
    spark.range(1).toDF("playlist_id").write.parquet(f"{tmp_path}/memberships.parquet")
    with pytest.raises(
        ValueError, match="memberships lacks the required columns: track_uri"
    ):
        ingest.validate_inputs(spark, str(tmp_path))


def test_matrix_export_includes_shape_and_track_index(
    spark, odd_dir, expected, tmp_path
):
    matrix.sparse_interactions(spark, odd_dir, str(tmp_path))
    shape = (len(expected.playlists), len(expected.catalog))
    assert rows(Table(spark, f"{tmp_path}/shape").read()) == [shape]
    assert Table(spark, f"{tmp_path}/track_index").read().count() == shape[1]


def test_large_upserts_with_unique_keys_are_read_in_one_shuffle(
    spark, tmp_path, set_limits, capsys
):
    table = Table(spark, str(tmp_path), ["key"], one_row_per_key=True)
    table.replace(make_key_value_df(spark, (1, "a"), (None, "b"), (2, "c"), (3, "d")))
    table.upsert(
        make_key_value_df(spark, (1, "e"), (4, "f")),
        clear=make_key_value_df(spark, (1, ""), (2, "")),
    )
    table.upsert(make_key_value_df(spark, (4, None), (None, "g")))
    expected_rows = [(1, "e"), (3, "d"), (4, None), (None, "g")]
    assert rows(table.read()) == expected_rows
    set_limits(broadcast_bytes=0)
    assert rows(table.read()) == expected_rows
    assert physical_plan(table.read(), capsys).count("Exchange") == 1
