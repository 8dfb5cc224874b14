"""SentencePiece encoding and decoding of text columns, using the model's own token ids.

The model file is broadcast once. Each worker compiles it into the transducers of
:mod:`starcart.llm.transducer` and processes rows within their partitions, without a shuffle.
"""

import re
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.characters import lengths_to_offsets
from starcart.llm.piece_model import PieceType, Piece, read_piece_model
from starcart.llm.tasks import add_columns, sanitise_utf8
from starcart.llm.tokenizing import broadcast_vocabulary
from starcart.llm.transducer import SPACE, Transducer

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of each ``text`` under a unigram or BPE model.

    No control pieces are added, and user-defined pieces are recognised in the text. A null text
    yields null and an empty text yields an empty array. Texts are never truncated, and duplicate
    rows get the same ids.
    """
    encode = partial(_encode_batch, _broadcast_model(docs, model_file))
    return add_columns(docs, [sanitise_utf8("text")], "ids array<int>", encode)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``.

    The result is the normalised input text, with U+2581 replaced by a space. Control pieces are
    dropped, and each invalid UTF-8 byte becomes U+FFFD. A null or out-of-range id is treated as
    the unknown piece. A null ``ids`` array yields null.
    """
    decode = partial(_decode_batch, _broadcast_model(encoded, model_file))
    return add_columns(encoded, [F.col("ids")], "decoded string", decode)


def _broadcast_model(rows: DataFrame, model_file: str) -> Broadcast:
    """Broadcast the model file, validating it on the driver to fail before any task starts."""
    model_broadcast = broadcast_vocabulary(rows.sparkSession, model_file)
    read_piece_model(model_broadcast.value)
    return model_broadcast


class _Decoder:
    """Inverts the transducer cascade by mapping each id to a fixed byte sequence."""

    def __init__(self, content: bytes) -> None:
        self._model = model = read_piece_model(content)
        self._surfaces = pa.array(map(self._surface, model.pieces), pa.large_binary())
        self._unknown = model.unknown_id

    def __call__(self, rows: pa.Array) -> list[str | None]:
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(pc.list_value_length(rows).fill_null(0).to_numpy())
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        row_bytes = pc.binary_join(
            surfaces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        per_row = zip(
            row_bytes, np.split(ids, offsets[1:-1]), rows.is_valid().to_pylist()
        )
        return [
            _decode_utf8(data[self._added_spaces(piece_ids) :]) if is_valid else None
            for data, piece_ids, is_valid in per_row
        ]

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        if piece.kind == PieceType.UNKNOWN:
            return self._model.unknown_surface
        return (
            b""
            if piece.kind == PieceType.CONTROL
            else piece.text.replace(SPACE, " ").encode()
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces inserted by the normaliser."""
        model, num_spaces = self._model, 0
        for piece in (model.pieces[piece_id] for piece_id in ids):
            if piece.kind != PieceType.CONTROL:
                num_spaces += piece.text.startswith(SPACE)
                if piece.text != SPACE or not model.collapse_spaces:
                    break
        return num_spaces if model.dummy_prefix or model.collapse_spaces else 0


@lru_cache(maxsize=1)
def _get_transducer(content: bytes) -> Transducer:
    return Transducer(read_piece_model(content))


_get_decoder = lru_cache(maxsize=1)(_Decoder)


def _encode_batch(model_file: Broadcast, texts: pa.Array) -> list[pa.Array]:
    ids, offsets = _get_transducer(model_file.value).encode(
        texts.fill_null("").to_pylist()
    )
    return [pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())]


def _decode_batch(model_file: Broadcast, ids: pa.Array) -> list[list]:
    return [_get_decoder(model_file.value)(ids)]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
