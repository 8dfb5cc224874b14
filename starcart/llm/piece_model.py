"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# Field numbers of the model's protocol buffer messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_IS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_RULES = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5

_UNIGRAM, _BPE = 1, 2
_VARINT = 0
_DELIMITED = 2
_FIXED_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``rules`` holds the precompiled normalisation rules, if any."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: bytes
    rules: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @property
    def unknown_id(self) -> int:
        """The id of the piece used for out-of-vocabulary input."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    @property
    def symbols(self) -> dict[str, int]:
        """The ids of user-defined pieces, such as chat turn markers, keyed by text."""
        indexed_pieces = enumerate(self.pieces)
        return {
            piece.text: piece_id
            for piece_id, piece in indexed_pieces
            if piece.kind == PieceType.USER_DEFINED
        }


def read_piece_model(content: bytes) -> PieceModel:
    """Parse a model file, raising ``ValueError`` for features that would be encoded incorrectly."""
    fields = list(_iter_protobuf_fields(content))
    specs = (
        dict(fields).get(field_number, b"")
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    trainer, normaliser, denormaliser = (
        dict(_iter_protobuf_fields(spec)) for spec in specs
    )
    pieces = tuple(
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    )
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
    piece_types = {piece.kind for piece in pieces}
    unsupported = {
        "word or character pieces": algorithm not in (_UNIGRAM, _BPE),
        "unused pieces": PieceType.UNUSED in piece_types,
        "spaces as suffixes": trainer.get(_SPACE_IS_SUFFIX),
        "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "denormalisation rules": denormaliser.get(_RULES),
    }
    if detected := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"SentencePiece models with {' or '.join(detected)} are not supported"
        )
    return PieceModel(
        pieces,
        is_bpe=algorithm == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        rules=normaliser.get(_RULES, b""),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        collapse_spaces=bool(normaliser.get(_COLLAPSE_SPACES, True)),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
        else:
            size = _FIXED_SIZES.get(wire_type)
            if wire_type == _DELIMITED:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
