"""Shuffle-free SentencePiece encoding and decoding of documents."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from segue.llm import arrays
from segue.llm.arrays import Batches
from segue.llm.documents import select_id_and_text
from segue.llm.piece_model import SPACE_MARK, PieceModel
from segue.llm.viterbi import StreamingViterbi
from segue.llm.viterbi_lanes import VectorizedViterbi

# Larger batches are more efficient, since a word repeated within a batch is segmented only once.
_TEXT_BYTES_PER_BATCH = 1 << 21
_IDS_PER_BATCH = 1 << 19
_ENCODED_SCHEMA = "doc_id bigint, text string, ids array<int>"


def default_model_path() -> str:
    """Return the path of the 32,000-piece model in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row and return `doc_id`, `text` and token `ids`, without BOS or EOS tokens.

    Null text yields null ids, and empty text yields an empty array. Each row is encoded
    independently and without truncation, even if its id is null or duplicated. Other columns are
    ignored, and empty input returns no rows.
    """
    encode = partial(
        _encode_batches, model=PieceModel.load(model_path or default_model_path())
    )
    return select_id_and_text(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column, replacing any existing column of that name.

    This inverts `encode_pieces` up to the model's normalization, which treats U+2581 as a space.
    Control tokens decode to an empty string and invalid byte sequences to U+FFFD. A null array, or
    one containing a null or out-of-vocabulary id, decodes to null.
    """
    df = df.drop("decoded").withColumn("ids", col("ids").try_cast("array<int>"))
    decode = partial(
        _decode_batches, model=PieceModel.load(model_path or default_model_path())
    )
    return df.mapInArrow(decode, StructType([*df.schema]).add("decoded", "string"))


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row and check that its ids decode back to the original text.

    Returns `doc_id`, `n_tokens`, `ids` and the `round_trip` flag. Encoding and decoding run in the
    same worker, with the same edge-case handling as `encode_pieces` and `decode_pieces`.
    """
    model = PieceModel.load(model_path or default_model_path())

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(_encode_batches(batches, model), model)

    return (
        select_id_and_text(docs)
        .mapInArrow(encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string")
        .selectExpr(
            "doc_id",
            "bigint(coalesce(array_size(ids), 0)) AS n_tokens",
            "ids",
            "decoded <=> text AS round_trip",
        )
    )


def _encode_batches(batches: Batches, model: PieceModel) -> Batches:
    normalize = sentencepiece.SentencePieceProcessor(
        model_proto=model.content
    ).normalize
    viterbi = StreamingViterbi(model)
    encoder = VectorizedViterbi(viterbi)
    for batch in arrays.split_batches(batches, limit=_TEXT_BYTES_PER_BATCH):
        texts = pa.array(
            map(normalize, batch["text"].fill_null("").to_pylist()), pa.string()
        )
        ids, offsets = encoder.encode(texts)
        if not viterbi.byte_ids:
            ids, offsets = _collapse_unknown_runs(ids, offsets, viterbi.unknown)
        id_lists = pa.ListArray.from_arrays(
            offsets, ids, mask=pc.is_null(batch["text"])
        )
        yield batch.append_column("ids", id_lists)


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unk_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive unknown tokens within each text into a single token."""
    keep_mask = np.append((ids != unk_id) | arrays.run_starts(ids), True)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], arrays.offsets(keep_mask)[offsets]


def _decode_batches(batches: Batches, model: PieceModel) -> Batches:
    surfaces = pa.array(model.surfaces(), pa.binary())
    # Encoding prepends a dummy space to each text, which ends up in the first non-empty piece.
    has_prefix = np.array(
        [model.adds_space and piece[0] == SPACE_MARK for piece in model.pieces]
    )
    for batch in batches:
        token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for start, end in arrays.bounded_slices(token_counts, _IDS_PER_BATCH):
            decoded = _ids_to_texts(batch["ids"][start:end], surfaces, has_prefix)
            yield batch[start:end].append_column("decoded", decoded)


def _ids_to_texts(
    id_lists: pa.Array, surfaces: pa.Array, has_prefix: np.ndarray
) -> pa.Array:
    flat_ids, row_idx = arrays.list_items(id_lists)
    ids = flat_ids.fill_null(-1).to_numpy()
    in_vocab = (0 <= ids) & (ids < len(surfaces))
    null_mask = pc.is_null(id_lists).to_numpy(zero_copy_only=False)
    null_mask[row_idx[~in_vocab]] = True
    ids = ids * in_vocab
    content, piece_offsets = arrays.to_bytes(surfaces.take(ids))
    offsets = piece_offsets[np.searchsorted(row_idx, np.arange(len(id_lists) + 1))]
    starts = offsets[:-1].copy()
    non_empty = np.diff(offsets) > 0
    starts[non_empty] += has_prefix[
        ids[arrays.segment_indices(piece_offsets, starts[non_empty])]
    ]
    texts = [
        str(content[start:end], errors="replace")
        for start, end in zip(starts, offsets[1:])
    ]
    return pa.array(texts, pa.string(), mask=null_mask)
