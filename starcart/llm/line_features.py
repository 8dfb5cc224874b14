"""Language-independent features for each line of a text."""

from functools import cache

import numpy as np
import pyarrow as pa

from starcart.llm.characters import (
    CodePointBatch,
    all_unicode_characters,
    letter_table,
    combining_mark_code_points,
    find_runs,
)

FEATURES = (
    "length",
    "word_length",
    "letters",
    "capitals",
    "digits",
    "stops",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "repeated_pairs",
    "starts_with_capital",
    "ends_with_stop",
    "repeats_a_line",
)

_SPACE, _LOWER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL = range(7)
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_PUNCTUATION_MARKS = ",;:'\"()-–—‘’“”„«»¡¿，、；：،"
_SHORT_WORD_LENGTH = 3

# Bin edges for discretising the features.
_RATIO_BIN_EDGES = (
    0.001,
    0.01,
    0.025,
    0.05,
    0.1,
    0.15,
    0.2,
    0.3,
    0.4,
    0.5,
    0.6,
    0.7,
    0.8,
    0.9,
)
_BIN_EDGES = {
    "length": (1, 4, 8, 16, 24, 40, 64, 100, 160, 256, 512, 1_024, 2_048, 4_096),
    "word_length": (1.5, 2, 3, 3.5, 4, 4.5, 5, 5.5, 6, 7, 8, 10, 14, 24),
}


class LineFeatures:
    """Binned features for every line in a batch of texts.

    Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``. ``levels[line, feature]`` is the one-based
    bin index for each of ``FEATURES``, and ``lengths`` counts each line's non-whitespace
    characters. A null or empty text has one empty line.
    """

    def __init__(self, texts: pa.Array) -> None:
        batch = CodePointBatch(texts)
        char_classes = _build_char_class_table().take(batch.codes)
        self._ends = np.flatnonzero(batch.codes == ord("\n"))
        self._starts = np.append(0, self._ends[:-1] + 1)
        self.offsets = np.searchsorted(self._starts, batch.offsets)
        word_starts, word_ends = find_runs(char_classes != _SPACE)
        self._first_word = np.searchsorted(
            word_starts, np.append(self._starts, len(char_classes))
        )
        self._words = np.diff(self._first_word)
        self._line_of_word = np.repeat(np.arange(len(self._ends)), self._words)
        self.lengths = self._sum_over_words(word_ends - word_starts)

        features = {
            **self._character_measures(char_classes),
            **self._word_measures(
                batch.number(word_starts, word_ends), word_ends - word_starts
            ),
            **self._edge_measures(
                char_classes[word_starts], char_classes[word_ends - 1]
            ),
            "repeats_a_line": self._repeats(batch.number(self._starts, self._ends)),
        }
        binned = [
            np.digitize(features[name], _BIN_EDGES.get(name, _RATIO_BIN_EDGES))
            for name in FEATURES
        ]
        self.levels = np.column_stack(binned).astype(np.uint8) + 1

    def _sum_over_words(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._line_of_word, values, len(self._ends))

    def _character_measures(self, char_classes: np.ndarray) -> dict[str, np.ndarray]:
        def count_per_line(char_class: int) -> np.ndarray:
            return np.diff(
                np.searchsorted(np.flatnonzero(char_classes == char_class), self._ends),
                prepend=0,
            )

        class_by_feature = {
            "digits": _DIGIT,
            "stops": _STOP,
            "punctuation": _PUNCTUATION,
            "symbols": _SYMBOL,
        }
        counts = {
            name: count_per_line(char_class)
            for name, char_class in class_by_feature.items()
        }
        counts["letters"] = self.lengths - sum(counts.values())
        return {
            "length": self.lengths,
            "capitals": count_per_line(_CAPITAL) / np.maximum(counts["letters"], 1),
            **{
                name: count / np.maximum(self.lengths, 1)
                for name, count in counts.items()
            },
        }

    def _word_measures(
        self, word_ids: np.ndarray, word_lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        word_counts = np.maximum(self._words, 1)
        line_idx = self._line_of_word
        bigram_starts = np.flatnonzero(line_idx[1:] == line_idx[:-1])
        bigram_keys = pa.array(
            word_ids[bigram_starts] * len(word_ids) + word_ids[bigram_starts + 1]
        )
        bigram_ids = bigram_keys.dictionary_encode().indices.to_numpy()
        return {
            "word_length": self.lengths / word_counts,
            "short_words": self._sum_over_words(word_lengths <= _SHORT_WORD_LENGTH)
            / word_counts,
            "repeated_words": self._count_repeats(line_idx, word_ids) / word_counts,
            "repeated_pairs": self._count_repeats(line_idx[bigram_starts], bigram_ids)
            / word_counts,
        }

    def _count_repeats(self, line_idx: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Count the duplicate ids in each line, excluding first occurrences."""
        keys = np.sort(line_idx << 32 | ids)
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(self._ends)
        )

    def _edge_measures(
        self, first_char_classes: np.ndarray, last_char_classes: np.ndarray
    ) -> dict[str, np.ndarray]:
        non_blank = np.flatnonzero(self._words)
        starts_with_capital, ends_with_stop = np.zeros((2, len(self._ends)))
        starts_with_capital[non_blank] = (
            first_char_classes[self._first_word[non_blank]] == _CAPITAL
        )
        ends_with_stop[non_blank] = (
            last_char_classes[self._first_word[non_blank + 1] - 1] == _STOP
        )
        return {
            "starts_with_capital": starts_with_capital,
            "ends_with_stop": ends_with_stop,
        }

    def _repeats(self, content_ids: np.ndarray) -> np.ndarray:
        """Return 1 for each line that duplicates an earlier line of the same text, otherwise 0."""
        text_idx = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        is_duplicate = np.ones(len(text_idx))
        is_duplicate[np.unique(text_idx << 32 | content_ids, return_index=True)[1]] = 0
        return is_duplicate


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_unicode_characters()
    char_classes = np.where(letter_table(), _LOWER, _SYMBOL).astype(np.uint8)
    char_classes[combining_mark_code_points()] = _LOWER
    char_classes[np.char.isupper(characters) & letter_table()] = _CAPITAL
    char_classes[np.char.isdigit(characters)] = _DIGIT
    char_classes[np.char.isspace(characters)] = _SPACE
    char_classes[list(map(ord, _SENTENCE_TERMINATORS))] = _STOP
    char_classes[list(map(ord, _PUNCTUATION_MARKS))] = _PUNCTUATION
    return char_classes
