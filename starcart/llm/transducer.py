"""A SentencePiece model as a cascade of weighted finite-state transducers.

    text  ∘  normaliser  ∘  lexicon with byte fallback  ∘  merge order

The encoding of a text is the shortest path through that composition in the tropical semiring:
weights are summed along a path, and the minimum total is chosen. The transducers are compiled to
arrays, and the search is vectorised over all distinct words in a batch of texts.

A unigram model only needs its piece costs. BPE is defined by greedy merging instead, but a piece
sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own
concatenated text (Berglund et al., 2024). This defines an acceptor whose state is the previous
piece and whose arc weights are 0 or infinity, so the only finite path is the BPE encoding.

User-defined symbols pass through the normaliser unchanged. Their arcs get a score bonus in a
unigram model, and in BPE they are always emitted as single pieces.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from starcart.llm.characters import (
    CODE_POINTS,
    CodePointBatch,
    find_representative_indices,
    lengths_to_offsets,
    expand_ranges,
)
from starcart.llm.piece_model import PieceType, PieceModel

SPACE = "▁"

_UNKNOWN_PENALTY = 10.0
_SYMBOL_BONUS = 0.1
# Reserved labels that precede the piece labels: start of text and out-of-vocabulary character.
_START, _FOREIGN = 0, 1
_SLOT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Few segments are longer than this, so arcs beyond this depth are relaxed in a scalar loop.
_VECTORISED_STEPS = 64


class Normaliser:
    """Applies the longest matching rule at each position, then normalises and escapes spaces.

    It is deterministic and unweighted, so its composition with a text is simply another text.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # The rules are a double-array trie over UTF-8, followed by its null-terminated outputs.
        trie_size = int.from_bytes(model.rules[:4], "little")
        self._states = struct.unpack(
            f"<{trie_size // 4}I", model.rules[4 : 4 + trie_size]
        )
        self._outputs = model.rules[4 + trie_size :]
        self._symbols = (
            re.compile(_longest_match_pattern(model.symbols).encode())
            if model.symbols
            else None
        )

    def apply(self, text: str) -> str:
        """Normalise a text for input to the lexicon."""
        if not text:
            return text
        if self._states:
            text = b"".join(self._rewrite(text.encode())).decode()
        if self._model.collapse_spaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        text = (" " * self._model.dummy_prefix + text).replace(" ", SPACE)
        return text.rstrip(SPACE) if self._model.collapse_spaces else text

    def _rewrite(self, data: bytes) -> Iterator[bytes]:
        start, root = 0, self._arcs_of(0)
        while start < len(data):
            if self._symbols and (symbol := self._symbols.match(data, start)):
                yield symbol[0]
                start = symbol.end()
                continue
            output = data[start : start + 1]
            end = start + 1
            base = root
            for position in range(start, len(data)):
                state = base ^ data[position]
                if (
                    not data[position]
                    or self._states[state] & 0x800000FF != data[position]
                ):
                    break
                base = self._arcs_of(state)
                if self._states[state] & 0x100:
                    offset = self._states[base] & 0x7FFFFFFF
                    output = self._outputs[offset : self._outputs.index(0, offset)]
                    end = position + 1
            yield output
            start = end

    def _arcs_of(self, state: int) -> int:
        unit = self._states[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Lexicon:
    """Transducer from a piece's characters to its label. Its states are the piece prefixes.

    A unigram piece's weight is its negative log-probability. A BPE score is a merge rank, so BPE
    pieces have zero weight here. A character that is not itself a piece gets a fallback arc.
    """

    def __init__(self, model: PieceModel) -> None:
        costs = {
            piece.text: -piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        if not model.is_bpe:
            costs |= {
                text: -_SYMBOL_BONUS * (len(text.encode()) - 1)
                for text in model.symbols
            }
        alphabet = sorted(set("".join(costs)))
        texts = [
            *costs,
            *(character for character in alphabet if character not in costs),
        ]
        self.labels = {text: label for label, text in enumerate(texts, _FOREIGN + 1)}
        self.lengths = np.array([0, 1, *map(len, texts)])
        self.costs = np.array(
            [np.inf, np.inf, *(costs.get(text, np.inf) for text in texts)]
        )
        fallback_cost = max(costs.values()) + _UNKNOWN_PENALTY
        self.weights = np.minimum(self.costs, fallback_cost) * (not model.is_bpe)
        self.character_labels = np.full(CODE_POINTS, _FOREIGN, np.int32)
        self.character_labels[list(map(ord, alphabet))] = [
            self.labels[c] for c in alphabet
        ]

        # A state that completes a piece uses the piece's label as its state id.
        states = dict(self.labels)
        for prefix in (text[:size] for text in costs for size in range(2, len(text))):
            states.setdefault(prefix, len(states) + _FOREIGN + 1)
        transitions = (
            (states[t[:-1]], states[t[-1]], state)
            for t, state in states.items()
            if t[1:]
        )
        self._steps = _PairTable(transitions)

    def arcs(
        self, char_labels: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and label of each matching arc no longer than ``max_lengths[start]``."""
        start = np.arange(len(char_labels))
        state = char_labels
        length = 1
        starts, labels = [start], [state]
        while len(start):
            can_extend = max_lengths[start] > length
            start = start[can_extend]
            state = self._steps.get(state[can_extend], char_labels[start + length])
            start = start[state > 0]
            state = state[state > 0]
            length = length + 1
            is_final = state < len(self.lengths)
            starts.append(start[is_final])
            labels.append(state[is_final])
        return np.concatenate(starts), np.concatenate(labels)


class MergeOrder:
    """Acceptor for valid BPE encodings.

    It has an arc for every pair of pieces, far too many to precompute. Weights are computed
    lazily, and recent ones are kept in a fixed-size cache.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon, labels = lexicon, lexicon.labels
        splits = ((text[:i], text[i:]) for text in labels for i in range(1, len(text)))
        self._merges = _PairTable(
            (labels[a], labels[b], labels[a + b])
            for a, b in splits
            if a in labels and b in labels
        )
        self._spellings = np.array(
            [_FOREIGN, *(labels[c] for text in labels for c in text)]
        )
        self._spelt_at = lengths_to_offsets(lexicon.lengths)
        self._pairs = np.full(1 << _SLOT_BITS, -1)
        self._allowed = np.zeros(1 << _SLOT_BITS, bool)

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where label ``right`` may follow label ``left``, and infinity otherwise."""
        keys = _hash_pairs(left, right)
        slots = _hash_slots(keys)
        allowed = self._allowed[slots]
        if len(misses := np.flatnonzero(self._pairs[slots] != keys)):
            _, first, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            allowed[misses] = self._survive(left[misses[first]], right[misses[first]])[
                inverse
            ]
            self._pairs[slots[misses]], self._allowed[slots[misses]] = (
                keys[misses],
                allowed[misses],
            )
        return np.where(allowed, 0, np.inf)

    def _survive(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether greedily merging each pair's characters reproduces the same two pieces."""
        interleaved = np.column_stack([left, right]).ravel()
        lengths = self._lexicon.lengths[interleaved]
        pieces = self._spellings[expand_ranges(self._spelt_at[interleaved], lengths)]
        sizes = lengths.reshape(-1, 2).sum(axis=1)
        while True:
            offsets = lengths_to_offsets(sizes)
            pair_ids = np.repeat(np.arange(len(sizes)), sizes)
            merged = self._merges.get(pieces, np.roll(pieces, -1))
            merged[offsets[1:] - 1] = 0
            costs = self._lexicon.costs[merged]
            min_costs = np.minimum.reduceat(costs, offsets[:-1])
            best = np.flatnonzero((costs == min_costs[pair_ids]) & (merged > 0))
            if not len(best):
                return (pieces[offsets[1:] - 1] == right) & (
                    sizes == 1 + (left != _START)
                )
            active_pairs, leftmost = np.unique(pair_ids[best], return_index=True)
            pieces[best[leftmost]] = merged[best[leftmost]]
            pieces = np.delete(pieces, best[leftmost] + 1)
            sizes[active_pairs] -= 1


class Transducer:
    """The full transducer cascade.

    All paths converge between two characters that are not adjacent in any piece. A text is split
    at those points into segments, usually words, whose shortest paths are then concatenated.
    """

    def __init__(self, model: PieceModel) -> None:
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._merge_order = MergeOrder(self._lexicon) if model.is_bpe else None
        bigrams = {pair for text in self._lexicon.labels for pair in pairwise(text)}
        code_points = np.array(
            [list(map(ord, pair)) for pair in bigrams], np.int64
        ).reshape(-1, 2)
        self._may_join = np.zeros(1 << _SLOT_BITS, bool)
        self._may_join[_hash_slots(_hash_pairs(*code_points.T))] = True

        piece_to_id = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        ids_by_label = [
            -1,
            -1,
            *(piece_to_id.get(text, -1) for text in self._lexicon.labels),
        ]
        self._ids = np.where(self._lexicon.costs < np.inf, ids_by_label, -1)
        self._bytes = [
            piece_to_id[f"<0x{byte:02X}>"] for byte in range(256) if model.byte_fallback
        ]
        self._unknown = model.unknown_id
        self._forced = model.symbols if model.is_bpe else {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts, returning a flat array of token ids and the per-text offsets."""
        normalised = map(self._normaliser.apply, texts)
        if not self._forced:
            return self._encode_normalised(normalised)
        splits = list(
            map(re.compile(_longest_match_pattern(self._forced)).split, normalised)
        )
        ids, offsets = self._encode_normalised(
            part for split in splits for part in split[::2]
        )
        symbol_ids = [
            self._forced[symbol] for split in splits for symbol in split[1::2]
        ]
        symbol_offsets = lengths_to_offsets(
            np.array([len(split) // 2 for split in splits], np.int64)
        )
        part_offsets = symbol_offsets + np.arange(len(symbol_offsets))
        insert_positions = np.delete(offsets, part_offsets)
        return (
            np.insert(ids, insert_positions, symbol_ids),
            offsets[part_offsets] + symbol_offsets,
        )

    def _encode_normalised(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        batch = CodePointBatch(pa.array(texts, pa.large_string()))
        starts, ends = self._stretches(batch)
        segment_ids = batch.number(starts, ends)
        unique_indices = find_representative_indices(segment_ids)
        lengths = (ends - starts)[unique_indices]
        unique_segments = batch.codes[expand_ranges(starts[unique_indices], lengths)]
        ids, segment_offsets = self._shortest_paths(unique_segments, lengths)
        counts = np.diff(segment_offsets)[segment_ids]
        ids = ids[expand_ranges(segment_offsets[segment_ids], counts)]
        offsets = lengths_to_offsets(counts)[np.searchsorted(starts, batch.offsets)]
        # Collapse consecutive unknown characters within a text into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == self._unknown)
        duplicates = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return np.delete(ids, duplicates), offsets - np.searchsorted(
            duplicates, offsets
        )

    def _stretches(self, batch: CodePointBatch) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.append(
            True,
            ~self._may_join[
                _hash_slots(_hash_pairs(batch.codes[:-1], batch.codes[1:]))
            ],
        )
        separators = batch.offsets[1:] - 1
        is_boundary[separators] = is_boundary[batch.offsets[:-1]] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_indices = np.delete(
            np.arange(len(boundaries)), np.searchsorted(boundaries, separators)
        )
        return boundaries[segment_indices], boundaries[segment_indices + 1]

    def _shortest_paths(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode concatenated segments, returning the token ids and the per-segment offsets."""
        offsets = lengths_to_offsets(lengths)
        last_labels = self._search(self._lexicon.character_labels[code_points], offsets)
        on_path = np.zeros(len(last_labels), bool)
        starts, positions = offsets[:-1], offsets[1:]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lexicon.lengths[last_labels[positions]]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        ends = np.flatnonzero(on_path)
        ids, counts = self._write(last_labels[ends], code_points[ends - 1])
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(ends, offsets, side="right")],
        )

    def _search(self, char_labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the label of the last arc on the shortest path to each position.

        The composition is acyclic, so arcs are relaxed in order of start position. At most one
        finite path of the acceptor reaches a position, so that label is also its state there.
        """
        depth = np.arange(len(char_labels)) - np.repeat(offsets[:-1], np.diff(offsets))
        max_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(char_labels)
        )
        starts, labels = self._lexicon.arcs(char_labels, max_lengths)
        steps = np.minimum(depth[starts], _VECTORISED_STEPS).astype(np.uint8)
        arcs_by_step = np.split(
            np.argsort(steps, kind="stable"), np.cumsum(np.bincount(steps))[:-1]
        )
        distance = np.full(len(char_labels) + 1, np.inf)
        last_labels = np.zeros(len(char_labels) + 1, int)
        for step, arcs in enumerate(arcs_by_step[:_VECTORISED_STEPS]):
            start, label = starts[arcs], labels[arcs]
            prefix_cost = distance[start] if step else 0
            state = last_labels[start] if step else np.full(len(arcs), _START)
            total = prefix_cost + self._weights(state, label)
            end = start + self._lexicon.lengths[label]
            improved = np.flatnonzero(total < distance[end])
            distance[end[improved]], last_labels[end[improved]] = (
                total[improved],
                label[improved],
            )

        arc_weight = cache(
            lambda state, label: self._weights(np.array([state]), np.array([label]))[0]
        )
        for arcs in arcs_by_step[_VECTORISED_STEPS:]:
            arcs = arcs[np.argsort(starts[arcs], kind="stable")]
            ends = starts[arcs] + self._lexicon.lengths[labels[arcs]]
            for start, label, end in zip(starts[arcs], labels[arcs], ends):
                if (
                    total := distance[start] + arc_weight(last_labels[start], label)
                ) < distance[end]:
                    distance[end], last_labels[end] = total, label
        return last_labels

    def _weights(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        acceptor_weights = (
            self._merge_order.weights(states, labels) if self._merge_order else 0
        )
        return self._lexicon.weights[labels] + acceptor_weights

    def _write(
        self, labels: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output ids and their count per arc. A fallback arc may emit several bytes."""
        ids = self._ids[labels]
        counts = np.ones(len(labels), int)
        fallback_ids = [
            self._spell(code_point) for code_point in code_points[ids < 0].tolist()
        ]
        counts[ids < 0] = list(map(len, fallback_ids))
        output_ids = np.repeat(ids, counts).astype(np.int32)
        output_ids[output_ids < 0] = [
            token_id for token_ids in fallback_ids for token_id in token_ids
        ]
        return output_ids, counts

    def _spell(self, code_point: int) -> list[int]:
        return (
            [self._bytes[b] for b in chr(code_point).encode()]
            if self._bytes
            else [self._unknown]
        )


class _PairTable:
    """Vectorised lookup table keyed by pairs of small integers. Missing keys map to 0."""

    def __init__(self, entries: Iterable[tuple[int, int, int]]) -> None:
        first, second, values = np.array(list(entries), np.int32).reshape(-1, 3).T
        self._keys = pd.Index(_hash_pairs(first, second))
        self._values = np.append(values, np.int32(0))

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(_hash_pairs(first, second))]


def _longest_match_pattern(symbols: Iterable[str]) -> str:
    """Build a regex that captures the longest symbol starting at a position."""
    return f"({'|'.join(map(re.escape, sorted(symbols, key=len, reverse=True)))})"


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a collision-free, well-distributed 64-bit hash of each pair."""
    return (
        (first.astype(np.uint64) << 32 | second.astype(np.uint64)) * _HASH_MULTIPLIER
    ).view(np.int64)


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - _SLOT_BITS)).view(np.int64)
