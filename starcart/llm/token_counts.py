"""Incremental token counts that are updated on edit without re-encoding the whole document.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors. The root holds the total.

Trees are ordinary columns, so they can be stored alongside the texts and updated in each batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column
from starcart.llm.tasks import add_columns, compute_partition_count, sanitise_utf8
from starcart.llm.tokenizing import TextEncoder, encoder_for, broadcast_vocabulary

EDITS_SCHEMA = "array<struct<start:long,length:long,replacement:string>>"

_TREE_SCHEMA = "n_tokens long, tree_chars array<int>, tree_tokens array<int>"
_LEAF_CHARS = 256

Leaf = tuple[int, int]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens`` and the segment tree (``tree_chars``, ``tree_tokens``) for each ``text``.

    No special tokens are added. A null text is treated as empty and has 0 tokens. Texts are never
    truncated, and duplicate rows are preserved.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    return add_columns(
        docs,
        [sanitise_utf8("text")],
        _TREE_SCHEMA,
        partial(_count_tokens_batch, vocabulary),
    )


def apply_edits(
    counted_docs: DataFrame, edits: ColumnOrName, tokenizer_file: str
) -> DataFrame:
    """Apply edits to :func:`count_tokens` output, updating ``text``, ``n_tokens`` and the tree.

    ``edits`` has the type ``EDITS_SCHEMA``. Each edit replaces ``length`` code points at ``start``,
    a 0-based offset into the result of the previous edits. The new column ``reencoded_chars``
    reports how many characters were re-encoded. The tokenizer must be the one that built the trees.

    Ranges are clipped to the text. A null length is 0 and a null replacement is empty. An edit
    that is null or has no start is skipped. A null text stays null unless something is inserted.
    A tree is rebuilt if it is missing or its character count does not match the text.
    """
    vocabulary = broadcast_vocabulary(counted_docs.sparkSession, tokenizer_file)
    inputs = [sanitise_utf8("text"), F.col("tree_chars"), F.col("tree_tokens")]
    output_schema = f"text string, reencoded_chars long, {_TREE_SCHEMA}"
    edit_batch = partial(_apply_edits_batch, vocabulary)
    return add_columns(
        counted_docs,
        [*inputs, as_column(edits).cast(EDITS_SCHEMA)],
        output_schema,
        edit_batch,
    )


@dataclass
class CountTree:
    """Segment tree in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, encoder: TextEncoder, text: str) -> "CountTree":
        """Build a tree by encoding the entire text."""
        tree = cls([], [])
        tree._lay_out(_encode_leaves(encoder, text))
        return tree

    def edit(
        self, encoder: TextEncoder, text: str, start: int, length: int, replacement: str
    ) -> tuple[str, int]:
        """Update the tree for an edit. Return the new text and the re-encoded character count."""
        start, end = (
            min(max(offset, 0), len(text)) for offset in (start, start + max(length, 0))
        )
        edited = text[:start] + replacement + text[end:]
        # A split point depends on its two adjacent characters. Extending the edit by one character
        # on each side therefore gives a region whose boundaries are still valid split points.
        first_leaf, region_start = self._locate(start - 1)
        last_leaf, last_start = self._locate(min(end, len(text) - 1))
        region = edited[
            region_start : last_start + self.chars[last_leaf] + len(edited) - len(text)
        ]
        self._replace(
            first_leaf,
            last_leaf + 1,
            _encode_leaves(encoder, region, room=last_leaf + 1 - first_leaf),
        )
        return edited, len(region)

    def _lay_out(self, leaves: list[Leaf]) -> None:
        """Rebuild from ``(chars, tokens)`` leaves, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        self.chars, self.tokens = map(list, zip(*nodes))
        self._add_up(1, width)

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start

    def _replace(self, first: int, end: int, leaves: list[Leaf]) -> None:
        """Replace the nodes in ``[first, end)`` with ``leaves`` and update their ancestors.

        If the leaves do not fit, the tree is rebuilt from the existing counts without re-encoding.
        """
        if len(leaves) > end - first:
            nodes = list(zip(self.chars, self.tokens))
            spliced = nodes[len(nodes) // 2 : first] + leaves + nodes[end:]
            self._lay_out([leaf for leaf in spliced if leaf[0]])
            return
        padding = [(0, 0)] * (end - first - len(leaves))
        self.chars[first:end], self.tokens[first:end] = zip(*leaves, *padding)
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            self._add_up(first, end)

    def _add_up(self, first: int, end: int) -> None:
        for sums in (self.chars, self.tokens):
            for node in reversed(range(first, end)):
                sums[node] = sums[2 * node] + sums[2 * node + 1]


def _encode_leaves(encoder: TextEncoder, text: str, room: int = 0) -> list[Leaf]:
    """Encode a text as leaves, using up to twice the default size to fit in ``room`` leaves."""
    leaf_size = (
        compute_partition_count(len(text), room)
        if 0 < len(text) <= 2 * _LEAF_CHARS * room
        else _LEAF_CHARS
    )
    return [
        (len(segment), len(encoder.encode(segment)))
        for segment in encoder.segments(text, leaf_size)
    ]


def _count_tokens_batch(vocabulary: Broadcast, texts: pa.Array) -> Iterator[tuple]:
    encoder = encoder_for(vocabulary.value)
    trees = (CountTree.of(encoder, text or "") for text in texts.to_pylist())
    return zip(*((tree.tokens[1], tree.chars, tree.tokens) for tree in trees))


def _apply_edits_batch(vocabulary: Broadcast, *columns: pa.Array) -> Iterator[tuple]:
    encoder = encoder_for(vocabulary.value)
    results = []
    for original, chars, tokens, edits in zip(
        *(column.to_pylist() for column in columns)
    ):
        text = original or ""
        tree = CountTree(chars, tokens)
        reencoded_chars = 0
        if not (chars and tokens and chars[1] == len(text)):
            tree = CountTree.of(encoder, text)
            reencoded_chars = len(text)
        for start, length, replacement in (
            edit.values() for edit in edits or () if edit
        ):
            if start is not None:
                text, region_size = tree.edit(
                    encoder, text, start, length or 0, replacement or ""
                )
                reencoded_chars += region_size
        edited = None if original is None and not text else text
        results.append(
            (edited, reencoded_chars, tree.tokens[1], tree.chars, tree.tokens)
        )
    return zip(*results)
