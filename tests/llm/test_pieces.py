"""Test the streaming encoder and the decoder against SentencePiece."""

import math
import struct
from itertools import cycle, islice, pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from segue.llm import queries
from segue.llm.piece_model import BYTE, PieceModel
from segue.llm.pieces import (
    decode_pieces,
    default_model_path,
    encode_and_verify,
    encode_pieces,
)
from segue.llm.viterbi import StreamingViterbi
from segue.llm.viterbi_lanes import VectorizedViterbi
from segue.sources.inputs import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

TEXTS = [*EDGE_CASE_TEXTS, "  two  spaces ", "<s> <0x41>"]
TEXTS += ["日本語のテキスト" * 500, "a" * 20_001, " " * 999]
ANY_TEXT = st.text("theranio .=-\n\té日\U0001f9ff", max_size=120) | st.text(max_size=40)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def viterbi():
    return StreamingViterbi(PieceModel.load(default_model_path()))


@pytest.fixture(scope="module")
def lanes(viterbi):
    return VectorizedViterbi(viterbi)


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, library):
    rows = [*enumerate([*TEXTS, random_text(0, 50_000)]), (1, ""), (None, "no id")]
    actual = encode_and_verify(documents(spark, rows)).collect()
    assert len(actual) == len(rows) and all(row.round_trip for row in actual)
    for row in actual:
        text = dict(rows)[row.doc_id]
        assert row.ids == (None if text is None else library.encode(text))
        assert row.n_tokens == len(row.ids or [])


@settings(max_examples=500, deadline=None)
@given(ANY_TEXT)
def test_streaming_encoder_matches_sentencepiece(library, viterbi, text):
    assert list(viterbi.encode(library.normalize(text))) == library.encode(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY_TEXT, min_size=1, max_size=6))
def test_vectorized_encoder_matches_sentencepiece(library, lanes, texts):
    ids, offsets = lanes.encode(pa.array(map(library.normalize, texts), pa.string()))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == library.encode(texts)


def test_streaming_encoder_emits_segments_with_bounded_lookahead(viterbi):
    consumed = []
    infinite_stream = (
        consumed.append(char) or char for char in cycle("unbrokenstream")
    )
    emitted = "".join(islice(viterbi.segment(infinite_stream), 1000))
    assert len(consumed) - len(emitted) <= 3 * viterbi.longest


def test_unigram_model_yields_most_probable_segmentation(spark, tmp_path):
    def encode_proto_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    # Reuse the default vocabulary with synthetic log-probabilities and no byte fallback.
    model = PieceModel.load(default_model_path())
    path = tmp_path / "unigram.model"
    entries = [
        encode_proto_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, -math.log(i + 2), 0x18, piece_type)
        for i, (piece, piece_type) in enumerate(zip(model.pieces, model.types))
        if piece_type != BYTE
    ]
    path.write_bytes(b"".join(encode_proto_field(1, entry) for entry in entries))
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    texts = [
        "Internationalisation of  unforeseeable things",
        "a \U0001f9ff\U0001f9ff b",
        "",
    ]
    for row in encode_pieces(
        documents(spark, list(enumerate(texts))), str(path)
    ).collect():
        assert row.ids == processor.encode(row.text)


def test_decode_handles_special_and_invalid_ids(spark, library):
    valid = [[1, 264, 264, 2], [28705, 28705, 264, 200, 0], [35, 264], []]
    invalid = [[-1], [32000]]
    ids_df = create_local_dataframe(
        spark, zip([*valid, *invalid, [None], None]), "ids array<int>"
    )
    decoded = [row.decoded for row in decode_pieces(ids_df).collect()]
    assert decoded == [library.decode(ids) or "" for ids in valid] + [None] * 4


def test_handles_empty_input(spark):
    assert encode_and_verify(documents(spark, [])).collect() == []


def test_piece_ids_query_matches_sentencepiece(spark, sample_dirs, library):
    docs = queries.read_table(spark, sample_dirs["0.01"]).collect()
    actual = (
        queries.piece_ids(spark, sample_dirs["0.01"]).filter("round_trip").collect()
    )
    expected = {row.doc_id: library.encode(row.text) for row in docs}
    assert {row.doc_id: row.ids for row in actual} == expected
