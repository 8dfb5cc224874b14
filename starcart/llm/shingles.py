"""Word shingling, MinHash and bitmap sketches, and pairwise comparison within a small tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4
_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``words``-word shingle sets reach ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few
    words yields a single shingle containing all of them, and a text without words yields none.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of ``text``."""
        words = _words(text)
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def hashes(self, text: str) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        words = _words(text)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        combined = word_hashes
        for shift in range(1, min(self.words, len(words))):
            combined = (
                combined[:-1] ^ (combined[:-1] >> 29)
            ) * _HASH_MULTIPLIER + word_hashes[shift:]
        combined.sort()
        return np.append(combined[:1], combined[1:][combined[1:] != combined[:-1]])

    def holds(self, left: set, right: set) -> bool:
        """Return whether two full shingle sets meet the similarity threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def possible_partners(
        self, sizes: np.ndarray, bitmaps: Sequence[bytes], *groupings: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index and its candidate matches among later sets, closest first.

        Sets must be sorted by ascending size. The filter has no false negatives, since the Hamming
        distance of two bitmaps cannot exceed the size of their sets' symmetric difference (Sandes
        et al., 2020). Pairs that share a group in any of the ``groupings`` are skipped, and the
        caller may update the groupings during iteration.
        """
        widths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
        upper_bounds = np.searchsorted(sizes * self.percent, sizes * 100, side="right")
        for width in sorted(set(widths.tolist())):
            start, end = np.searchsorted(widths, [width, width + 1])
            folded = np.stack(
                [
                    _fold_bitmap(bits, width)
                    for bits in bitmaps[start : upper_bounds[end - 1]]
                ]
            )
            for index in range(start, end):
                candidates = np.arange(index + 1, upper_bounds[index])
                for grouping in groupings:
                    candidates = candidates[grouping[candidates] != grouping[index]]
                if not len(candidates):
                    continue
                differing_bits = np.bitwise_count(
                    folded[candidates - start] ^ folded[index - start]
                )
                distance = differing_bits.sum(axis=1, dtype=np.int64)
                threshold = (100 - self.percent) * (sizes[index] + sizes[candidates])
                is_close = (100 + self.percent) * distance <= threshold
                if is_close.any():
                    yield index, candidates[is_close][
                        np.argsort(distance[is_close], kind="stable")
                    ]


@dataclass(frozen=True)
class TensoredBanding:
    """Tensored MinHash LSH banding (Christiani, 2019).

    Builds two collections of ``half_bands`` keys, each over ``rows`` minhashes. Every pair of a
    left and a right key is the bucket key of one hash table. The defaults give 256 tables of
    six rows from 96 minhashes, where standard banding would compute 1,536.
    """

    half_bands: int = 16
    rows: int = 3
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity collide in no table."""
        return 1 - (1 - (1 - similarity**self.rows) ** self.half_bands) ** 2

    def halves(self, hashes: np.ndarray) -> np.ndarray:
        """Return the half-band keys of a set. Left keys are even and right keys are odd."""
        multipliers, offsets = self._permutations
        values = (hashes >> 32).astype(np.uint32)
        minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        keys = band_indices = np.arange(2 * self.half_bands, dtype=np.uint64)
        for row in minhashes.reshape(self.rows, -1):
            keys = (keys ^ (keys >> 29)) * _HASH_MULTIPLIER + row
        return (keys << 1 | band_indices & 1).view(np.int64)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, 2 * self.half_bands * self.rows, 1)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        return multipliers | 1, offsets


def bitmap(hashes: np.ndarray) -> bytes:
    """Build an XOR bitmap sketch with a few bits per shingle, rounded up to a power of two."""
    num_bits = 1 << max(len(hashes) * _BITS_PER_SHINGLE - 1, 63).bit_length()
    flip_counts = np.bincount(
        (hashes & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _fold_bitmap(bits: bytes, width: int) -> np.ndarray:
    """XOR-fold a bitmap into the ``width``-byte bitmap of the same set."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width // 8))


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()
