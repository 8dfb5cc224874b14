"""Pack documents into fixed-length training sequences using first-fit decreasing.

Documents are hashed into groups, and each group is tokenized and packed independently. This
shuffles the texts once and never shuffles the larger token ids. Each group is a random sample of
the corpus, so it packs almost as tightly as the full corpus and its sequences mix all sources.

Identical rows hash to the same group. To avoid skew, heavily duplicated rows are pre-aggregated
and salted, so each group receives the text once along with a copy count.
"""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.tasks import (
    deal,
    compute_partition_count,
    map_sorted_groups,
    sanitise_utf8,
)
from starcart.llm.tokenizing import TOKEN_ID_DTYPE, encoder_for, broadcast_vocabulary
from starcart.sources.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCES_PER_GROUP = 1 << 32


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1_024,
    end_id: int = 0,
    group_documents: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split, into full sequences and one remainder. The result has one row per chunk,
    with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` (unique, but not consecutive) and ``offset`` (contiguous
    from 0). The chunks of a sequence are emitted consecutively, in order.

    The result depends only on the rows and ``seed``, not on partitioning. A null text is treated
    as empty and yields only the end id. Rows with a null or duplicate id are packed normally, once
    per row. Ties in length are broken by the random document order.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    num_groups = compute_partition_count(docs.count(), group_documents)
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_utf8("text").alias("text")
    )
    salted = _salt_skewed_ids(texts, num_groups, group_documents)
    hashed = salted.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    assigned = hashed.withColumn(
        "group", (F.pmod("draw", F.lit(num_groups)) + F.col("share")) % num_groups
    )
    partitioned = deal(assigned, "group", num_groups).sortWithinPartitions(
        "group", "draw"
    )
    sorted_docs = partitioned.select("group", "doc_id", "text", "copies")
    to_chunks = partial(
        _chunk_documents,
        broadcast_vocabulary(docs.sparkSession, tokenizer_file),
        capacity,
        end_id,
    )

    def pack_group(group_id: int, documents: Iterator[tuple]) -> Iterator[tuple]:
        sequences = _pack_chunks(
            to_chunks(documents), capacity, max_waiting=4 * group_documents
        )
        for sequence_id, chunks in enumerate(
            sequences, group_id * _SEQUENCES_PER_GROUP
        ):
            offsets = itertools.accumulate(
                (chunk.length for chunk in chunks), initial=0
            )
            yield from (
                (*chunk, sequence_id, offset) for chunk, offset in zip(chunks, offsets)
            )

    return map_sorted_groups(
        sorted_docs, f"{_CHUNK_SCHEMA}, sequence_id long, offset long", pack_group
    )


class TournamentTree:
    """Tracks remaining bin capacity. Each node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin that fits and return its index, in O(log n) time."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        bin_index = node - self._first_leaf
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_index


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return the indices of the ``sizes`` in each bin. No size may exceed ``capacity``."""
    tree = TournamentTree(len(sizes), capacity)
    bins: dict[int, list[int]] = {}
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bins.setdefault(tree.place(sizes[index]), []).append(index)
    return list(bins.values())


def _salt_skewed_ids(texts: DataFrame, num_groups: int, max_rows: int) -> DataFrame:
    """Add ``share``, a salt that offsets the row's group, and ``copies``, the rows it represents.

    Ids with more than ``max_rows`` rows are aggregated to at most one row per text and group.
    """
    skewed_counts = (
        texts.groupBy(F.col("doc_id").alias("flood"))
        .count()
        .filter(F.col("count") > max_rows)
    )
    skewed_ids = materialize(skewed_counts, "floods")
    is_skewed = F.col("doc_id").eqNullSafe(F.col("flood"))
    count, salt = F.col("count"), F.col("share")
    salted = (
        texts.join(skewed_ids, is_skewed, "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn(
            "share",
            F.explode(F.sequence(F.lit(0), F.least(count, F.lit(num_groups)) - 1)),
        )
        .select(
            "doc_id", "text", salt, F.ceil((count - salt) / num_groups).alias("copies")
        )
    )
    non_skewed = texts.join(skewed_ids, is_skewed, "left_anti")
    return salted.unionByName(
        non_skewed.withColumns({"share": F.lit(0), "copies": F.lit(1)})
    )


def _chunk_documents(
    vocabulary: Broadcast, capacity: int, end_id: int, documents: Iterable[tuple]
) -> Iterator[_Chunk]:
    encoder = encoder_for(vocabulary.value)
    for doc_id, text, copies in documents:
        ids = np.append(encoder.encode(text or ""), end_id).astype(TOKEN_ID_DTYPE)
        for start in range(0, len(ids), capacity):
            chunk_tokens = ids[start : start + capacity]
            chunk = _Chunk(
                doc_id, start, len(chunk_tokens), len(ids), chunk_tokens.tobytes()
            )
            yield from itertools.repeat(chunk, copies)


def _pack_chunks(
    chunks: Iterable[_Chunk], capacity: int, max_waiting: int
) -> Iterator[list[_Chunk]]:
    """Yield full-length chunks immediately and buffer the rest for bin packing.

    A group exceeds ``max_waiting`` only if several heavily duplicated rows hash to it. It is then
    packed in multiple batches to keep memory bounded.
    """
    buffer: list[_Chunk] = []

    def pack_buffer() -> list[list[_Chunk]]:
        bins = first_fit_decreasing([chunk.length for chunk in buffer], capacity)
        return [[buffer[index] for index in indices] for indices in bins]

    for chunk in chunks:
        if chunk.length == capacity:
            yield [chunk]
            continue
        buffer.append(chunk)
        if len(buffer) == max_waiting:
            yield from pack_buffer()
            buffer.clear()
    yield from pack_buffer()
