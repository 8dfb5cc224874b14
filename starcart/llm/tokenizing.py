"""Fast, corpus-scale tokenization using a ``tokenizers`` file.

``tokenizers`` spends most of its time tracking offsets, which are not needed here. Plain byte-level
BPE therefore runs on ``tiktoken``, several times faster, whenever the ids are guaranteed to match.
"""

import json
import os
import re
import unicodedata
from contextlib import suppress
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's pattern, and the bytes it maps to code points 256 and above.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE_BYTES = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 256))
# Safe split points: pre-tokens never cross from non-whitespace into whitespace, and never depend
# on the preceding text.
_SPLIT_POINT_PATTERN = re.compile(r"\S(?=[ \t\r\n])")
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file from the driver. It is a few MB regardless of corpus size."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._can_cut = _uses_plain_byte_level_splitting(config)
        self._fast = self._equal_encoding(config["model"]) if self._can_cut else None

    def encode(self, text: str) -> np.ndarray:
        """Return the text's token ids as a ``TOKEN_ID_DTYPE`` array."""
        if self._fast and self._is_ordinary(text):
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def segments(self, text: str, min_chars: int) -> list[str]:
        """Split the text at pre-token boundaries into segments that can be encoded independently.

        All but the last have at least ``min_chars`` characters. Unless the tokenizer uses plain
        byte-level pre-tokenization, the whole text is one segment.
        """
        segments, start = [], 0
        while self._can_cut and (
            split_point := _SPLIT_POINT_PATTERN.search(text, start + min_chars - 1)
        ):
            segments.append(text[start : split_point.end()])
            start = split_point.end()
        return [*segments, text[start:]] if text else []

    def _is_ordinary(self, text: str) -> bool:
        has_added_token = any(token in text for token in self._added)
        return not has_added_token and all(
            map(_has_stable_unicode_category, set(_NON_LATIN_1_PATTERN.findall(text)))
        )

    def _equal_encoding(self, model: dict) -> tiktoken.Encoding | None:
        """Build an equivalent ``tiktoken`` encoding, or return None if the model is incompatible.

        Ids must follow merge order, and each token must encode as itself.
        """
        affixes = model.get("continuing_subword_prefix") or model.get(
            "end_of_word_suffix"
        )
        if model.get("type") != "BPE" or model.get("dropout") or affixes:
            return None
        token_to_id = {
            token: i for token, i in model["vocab"].items() if token not in self._added
        }
        merged_ids = [
            token_to_id.get("".join(pair).replace(" ", ""), -1)
            for pair in model["merges"]
        ]
        has_all_bytes = sum(len(token) == 1 for token in token_to_id) == 256
        all_reachable = all(
            len(self._tokenizer.model.tokenize(token)) == 1 for token in token_to_id
        )
        if not (
            has_all_bytes and all_reachable and merged_ids == sorted(set(merged_ids))
        ):
            return None
        ranks = {
            t.translate(_UNPRINTABLE_BYTES).encode("latin-1"): i
            for t, i in token_to_id.items()
        }
        return tiktoken.Encoding(
            "", pat_str=_PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def encoder_for(content: bytes) -> TextEncoder:
    """Return the encoder for a tokenizer file, cached per worker and reused across tasks."""
    return TextEncoder(content)


def _uses_plain_byte_level_splitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    spans_split_point = any(
        token["rstrip"] or re.search(r"\s", token["content"]) for token in added_tokens
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or spans_split_point
        )
    )


@lru_cache(maxsize=1 << 16)
def _has_stable_unicode_category(character: str) -> bool:
    """Check that a character's class (letter, number, other) is stable across Unicode versions."""
    category = unicodedata.category(character)
    if category[0] in "LN":
        return unicodedata.ucd_3_2_0.category(character)[0] == category[0]
    return category != "Cn"
