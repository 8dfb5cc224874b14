"""Language identification for texts that may mix languages.

A word is a run of letters in one script. The script determines the candidate languages, which are
scored by a naive Bayes model over character n-grams. Viterbi decoding then labels all words of a
text jointly, with a penalty for each language switch, to produce single-language spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.llm.characters import (
    CodePointBatch,
    find_representative_indices,
    letter_table,
    lower_case_table,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
)
from starcart.llm.scripts import SCRIPTS, script_table
from starcart.llm.tasks import add_columns, prepare_workers, slices, sanitise_utf8
from starcart.llm.viterbi import decode_spans

UNDETERMINED = "und"
# Limit on languages * buckets. The model is sent to every task, so this caps it at 128 MB.
MAX_MODEL_WEIGHTS = 1 << 25

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>"
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Caps one word's evidence against a language, so names and loanwords do not trigger a switch.
_MAX_EVIDENCE = 6.0
# Interpolation weight of the background n-gram distribution, pooled over all languages.
_SMOOTHING = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and scripts per language, most frequent language first."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    docs: DataFrame, bucket_bits: int = 17, min_script_share: float = 0.02
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a ``lang``, ignoring texts without letters.

    N-grams are hashed into ``2 ** bucket_bits`` buckets and pre-aggregated in each task, so neither
    the shuffle nor the model grows with the vocabulary. A language is a candidate for each script
    that accounts for at least ``min_script_share`` of its words.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(
        F.col("lang").cast("string"), sanitise_utf8("text").alias("text")
    ).dropna()
    bucket_count = 1 << bucket_bits
    if (
        docs.select("lang").dropna().distinct().count() * bucket_count
        > MAX_MODEL_WEIGHTS
    ):
        raise ValueError(
            "too many languages for a model of this size; lower bucket_bits"
        )
    partial_counts = labelled.mapInArrow(
        partial(_count_features, bucket_bits), "lang string, slot long, n double"
    )
    totals = partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), bucket_count + len(SCRIPTS)))
    language_idx = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_idx, totals["slot"].to_numpy()] = totals["n"].to_numpy()
    order = np.argsort(-counts[:, bucket_count:].sum(axis=1), kind="stable")
    ngram_probs, script_shares = (
        _normalise_counts(part) for part in np.hsplit(counts[order], [bucket_count])
    )
    background = (ngram_probs.sum(axis=0) + 1 / bucket_count) / (len(languages) + 1)
    weights = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background).astype(
        np.float32
    )
    return LanguageModel(
        tuple(languages[i] for i in order), weights, script_shares >= min_script_share
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add each ``text``'s dominant language ``lang_pred``, a ``score`` from 0 to 1, and ``spans``.

    Spans are ``start, end, lang`` with zero-based code point offsets, and cover the text without
    gaps. The dominant language is the one with the most word characters; ties go to the more
    frequent language. The score is its share of word characters times its probability on its spans.

    Texts that are null or have no letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Words in a script that no language uses favour no language and lower
    the score. Texts are never truncated, and duplicate rows get the same result.
    """
    if switch_penalty <= 0:
        raise ValueError("switch_penalty must be positive")
    identify_fn = partial(_identify_batch, model, switch_penalty)
    return add_columns(docs, [sanitise_utf8("text")], _RESULT_SCHEMA, identify_fn)


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)


class _WordBatch:
    """The words in a batch of texts, with n-gram hashing for each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self.text = CodePointBatch(texts)
        scripts = script_table().take(self.text.codes)
        self.starts, self.ends = find_runs(scripts)
        self.spelling = self.text.number(self.starts, self.ends)
        self._example = find_representative_indices(self.spelling)
        self.script = scripts[self.starts[self._example]]

    def grams(self, bucket_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hash buckets for each n-gram length, then for whole words."""
        # Lowercase each distinct word and pad it with a zero on each side as a boundary marker.
        padded_lengths = (self.ends - self.starts)[self._example] + 2
        offsets = lengths_to_offsets(padded_lengths)
        word_ids = np.repeat(np.arange(len(padded_lengths)), padded_lengths)
        source_idx = expand_ranges(self.starts[self._example] - 1, padded_lengths)
        codes = lower_case_table()[self.text.codes[source_idx]].astype(np.uint64)
        codes[offsets[:-1]] = codes[offsets[1:] - 1] = 0
        hashes = np.ones(len(codes), np.uint64)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 32)) + np.roll(codes, -shift)
            ) * _HASH_MULTIPLIER
            ngram_starts = np.flatnonzero(
                word_ids[shift:] == word_ids[: len(word_ids) - shift]
            )
            yield word_ids[ngram_starts], (
                hashes[ngram_starts] >> (64 - bucket_bits)
            ).view(np.int64)
        word_hashes = (
            padded_lengths.astype(np.uint64)
            + codes[offsets[:-1] + 1] * _HASH_MULTIPLIER
        )
        np.add.at(word_hashes, word_ids[ngram_starts], hashes[ngram_starts])
        yield np.arange(len(padded_lengths)), (
            (word_hashes * _HASH_MULTIPLIER) >> (64 - bucket_bits)
        ).view(np.int64)


def _count_features(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language: one slot per n-gram bucket, then one per script."""
    bucket_count = 1 << bucket_bits
    counts = defaultdict(lambda: np.zeros(bucket_count + len(SCRIPTS)))
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slices(texts):
                words = _WordBatch(texts[chunk])
                word_counts = np.bincount(words.spelling).astype(np.float64)
                for word_ids, buckets in words.grams(bucket_bits):
                    counts[language][:bucket_count] += np.bincount(
                        buckets, word_counts[word_ids], bucket_count
                    )
                counts[language][bucket_count:] += np.bincount(
                    words.script, word_counts, len(SCRIPTS)
                )
    for language, feature_counts in counts.items():
        slots = np.flatnonzero(feature_counts)
        columns = {
            "lang": pa.repeat(language, len(slots)),
            "slot": slots,
            "n": feature_counts[slots],
        }
        yield pa.record_batch(columns)


def _score_words(model: LanguageModel, words: _WordBatch, penalty: float) -> np.ndarray:
    """Return log-likelihoods per language and distinct word, relative to the best candidate."""
    scores = np.zeros((len(model.languages), len(words.script)), np.float32)
    for word_ids, buckets in words.grams(model.weights.shape[1].bit_length() - 1):
        for language_scores, weights in zip(scores, model.weights):
            language_scores += np.bincount(
                word_ids, weights.take(buckets), len(language_scores)
            )
    is_candidate = (model.uses_script | ~model.uses_script.any(axis=0))[:, words.script]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=0)
    # The n-grams overlap, so each character has been counted once per n-gram length.
    scores = np.maximum(scores / _MAX_NGRAM_LENGTH, -_MAX_EVIDENCE)
    scores *= model.uses_script.any(axis=0)[words.script]
    # A script mismatch costs more than two switches, so Viterbi never selects a non-candidate.
    return np.where(is_candidate, scores, np.float32(-2 * penalty - 1))


def _identify_batch(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> Iterator[tuple]:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages:
        return zip(*results)
    words = _WordBatch(texts)
    offsets = words.text.offsets
    vocab_scores = _score_words(model, words, penalty)
    word_lengths = words.ends - words.starts
    known_script_lengths = (
        word_lengths * model.uses_script.any(axis=0)[words.script][words.spelling]
    )
    word_offsets = np.searchsorted(words.starts, offsets)
    has_letter = np.logical_or.reduceat(
        letter_table().take(words.text.codes), offsets[:-1]
    )
    for row in np.flatnonzero(has_letter):
        word_slice = slice(word_offsets[row], word_offsets[row + 1])
        scores = vocab_scores.take(words.spelling[word_slice], axis=1)
        spans = decode_spans(scores, penalty)
        dominant, weighted_chars = _select_dominant_language(
            spans, scores, known_script_lengths[word_slice]
        )
        switch_offsets = [
            words.starts[word_slice][start] - offsets[row] for start, _, _ in spans[1:]
        ]
        bounds = [0, *switch_offsets, offsets[row + 1] - offsets[row] - 1]
        char_spans = list(
            zip(bounds, bounds[1:], (model.languages[label] for _, _, label in spans))
        )
        results[row] = (
            model.languages[dominant],
            weighted_chars / word_lengths[word_slice].sum(),
            char_spans,
        )
    return zip(*results)


def _select_dominant_language(
    spans: list, scores: np.ndarray, word_lengths: np.ndarray
) -> tuple[int, float]:
    """Return the label with the most characters and its probability-weighted character count."""
    char_counts = np.zeros(len(scores))
    for start, end, label in spans:
        char_counts[label] += word_lengths[start:end].sum()
    dominant = int(char_counts.argmax())
    log_likelihoods = sum(
        scores[:, start:end].sum(axis=1)
        for start, end, label in spans
        if label == dominant
    )
    return dominant, char_counts[dominant] * float(
        np.exp(log_likelihoods[dominant] - np.logaddexp.reduce(log_likelihoods))
    )
