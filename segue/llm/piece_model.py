"""Read the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A model's pieces, scores and types, indexed by id. `content` holds the raw file bytes."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    types: list[int]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model from a local file on the machine that submits the job."""
        with open(path, "rb") as file:
            content = file.read()
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in _iter_protobuf_fields(content)
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(dict(_iter_protobuf_fields(content)).get(n, b""))
            )
            for n in (2, 3)
        )
        types = [entry.get(3, NORMAL) for entry in entries]
        model_type = trainer_spec.get(3, UNIGRAM)
        if model_type not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(types):
            raise ValueError(
                "Expected a unigram or BPE model without user-defined or unused ids"
            )
        pieces = [entry[1].decode() for entry in entries]
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        return cls(
            content,
            pieces,
            scores,
            types,
            model_type == BPE,
            bool(normalizer_spec.get(3, True)),
        )

    def ids(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        return {
            piece: i
            for i, piece in enumerate(self.pieces)
            if self.types[i] == piece_type
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: " \u2047 ".encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if piece_type == BYTE
                else special_surfaces.get(
                    piece_type, piece.replace(SPACE_MARK, " ").encode()
                )
            )
            for piece, piece_type in zip(self.pieces, self.types)
        ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
