"""Test license scanning on hand-labelled notices, and check the base columns against SQL."""

import pytest

from segue.llm import queries
from segue.llm.license_templates import TEMPLATES, LicenseTemplate
from segue.llm.licenses import build_rare_word_postings, scan_licenses
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, query_duckdb, documents, random_text

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "cc cc by by, CC_BY": "cc-by",
    "cc é by, general license public, all rights": "",
    "ALL\nRIGHTS...reserved; all rights reserved": "reserved",
    "all rightſ reserved, all rİghts reserved, all\xa0rights reserved": "",
    "the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Released under the MIT License.": "mit",
    "Sie kam mit der License": "",
    "Licensed to you under the Apache License (2.0)": "apache-2.0",
    "Licensed under the Apache Foundation License, Version 2.0": "",
    "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software "
    "and its documentation files": "mit",
    f"{random_text(0, 50_000)} SPDX-License-Identifier: BSD-3-Clause": "bsd",
}


def test_labels_notices_and_edge_case_rows(spark, capsys):
    texts = [*NOTICES, *EDGE_CASE_TEXTS]
    df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "cc by")])
    actual = scan_licenses(df)
    expected = [*enumerate([*NOTICES.values()] + [""] * len(EDGE_CASE_TEXTS))]
    assert_same_rows(
        actual.select("doc_id", "labels"), [*expected, expected[0], (None, "cc-by")]
    )
    sql_rows = query_duckdb(
        queries.BASE_LICENSE_PHRASES_SQL, documents=df.select("doc_id", "text")
    )
    assert_same_rows(actual.drop("labels", "score"), sql_rows)
    assert all(
        0.6 <= row.score <= 1 if row.labels else row.score == 0
        for row in actual.collect()
    )
    plan = physical_plan(
        scan_licenses(spark.range(1).selectExpr("id doc_id", "'' text")), capsys
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_only_ascii_characters_separate_words(spark):
    code_points = [*range(256), 0x212A, 0x2028, 0x3000, 0x1F600]
    df = documents(
        spark, [(code, chr(code).join(["", "CC", "by", ""])) for code in code_points]
    )
    sql_rows = query_duckdb(
        queries.BASE_LICENSE_PHRASES_SQL, documents=df.select("doc_id", "text")
    )
    assert_same_rows(scan_licenses(df).drop("labels", "score"), sql_rows)


def test_every_template_matches_its_own_notice(spark):
    rows = [
        (n, f"{random_text(n, n)} {template.notice}")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert TEMPLATES[row.doc_id].label in row.labels.split(",") and row.score == 1


def test_template_is_indexed_by_rarest_words():
    idf = {"under": 1, "the": 1, "mit": 5, "license": 3}
    template = LicenseTemplate("mit", "under the {MIT License}")
    assert list(build_rare_word_postings([template], idf, 0.6)) == ["mit"]
    assert list(build_rare_word_postings([template], idf, 0.5)) == ["mit", "license"]
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("mit", "MIT License")


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dirs):
    df = queries.read_table(spark, sample_dirs["0.01"])
    actual = queries.license_labels(spark, sample_dirs["0.01"]).drop("labels", "score")
    assert_same_rows(
        actual, query_duckdb(queries.BASE_LICENSE_PHRASES_SQL, documents=df)
    )
