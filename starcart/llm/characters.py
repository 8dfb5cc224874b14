"""Represent a batch of texts as a flat code point array for character-level features."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

CODE_POINTS = sys.maxunicode + 1
# Cased characters and script-specific combining marks occur only in the first two Unicode planes.
_TWO_PLANES = range(0x20000)


class CodePointBatch:
    """Concatenated code points (``codes``) of a batch of texts, each followed by a line feed.

    Text ``i`` occupies ``codes[offsets[i]:offsets[i + 1]]``. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = texts.fill_null("").to_pylist()
        self.codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )

    def number(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode sorted, disjoint ranges so that equal strings share a zero-based id."""
        byte_offsets = (
            np.append(np.column_stack([starts, ends]), len(self.codes))
            * self.codes.itemsize
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.codes)]
        with_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        substrings = with_gaps.take(np.arange(0, len(with_gaps), 2))
        return substrings.dictionary_encode().indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_representative_indices(ids: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each zero-based id."""
    indices = np.zeros(ids.max(initial=-1) + 1, np.int64)
    indices[ids] = np.arange(len(ids))
    return indices


def find_runs(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of a non-zero class. The last element must be zero."""
    boundaries = np.append(0, np.flatnonzero(classes[1:] != classes[:-1]) + 1)
    is_nonzero = classes[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def all_unicode_characters() -> np.ndarray:
    """Return all Unicode characters as strings, for building tables indexed by code point."""
    return np.arange(CODE_POINTS, dtype=np.uint32).view("U1")


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table of which code points are letters."""
    return np.char.isalpha(all_unicode_characters())


def combining_mark_code_points() -> list[int]:
    """Return the code points of combining marks (accents, vowel signs) that continue a word."""
    return [
        code for code in _TWO_PLANES if unicodedata.category(chr(code)) in ("Mn", "Mc")
    ]


@cache
def lower_case_table() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form."""
    table = np.arange(CODE_POINTS, dtype=np.uint32)
    table[: len(_TWO_PLANES)] = [ord(chr(code).lower()[0]) for code in _TWO_PLANES]
    return table
