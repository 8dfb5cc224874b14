"""Viterbi decoding for sequence labelling with a constant penalty per label switch."""

import numpy as np

_WINDOW = 1_024
# Score gains below this are treated as rounding error and do not trigger a label switch.
_SCORE_TOLERANCE = 1e-9


def decode_spans(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the Viterbi path of ``scores[label, step]`` as ordered ``(start, end, label)`` spans.

    The path maximises the total score minus a positive ``penalty`` per switch. Ties favour the
    lower label, and keeping the current label over switching.
    """
    path_scores = _forward_pass(scores, penalty)
    # True where the best path to a label's next step switches from the highest-scoring label.
    is_switch = path_scores < path_scores.max(axis=0) - penalty - _SCORE_TOLERANCE
    next_steps = np.arange(1, scores.shape[1] + 1)
    span_starts = np.maximum.accumulate(is_switch * next_steps, axis=1)
    spans, end = [], scores.shape[1]
    while end:
        label = int(path_scores[:, end - 1].argmax())
        start = int(span_starts[label, end - 2]) if end > 1 else 0
        spans.append((start, end, label))
        end = start
    return spans[::-1]


def _forward_pass(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the best path score for each label and step, up to a constant per window.

    A path accumulates its label's scores from the step where it entered that label, so the
    recurrence is a cumulative maximum over entry points. Each iteration over a window allows one
    more switch. Switches are rare, so a few array operations replace a loop over the steps.
    """
    path_scores = np.empty(scores.shape)
    initial_scores = np.zeros(len(scores))
    for start in range(0, scores.shape[1], _WINDOW):
        cumulative_scores = np.cumsum(
            scores[:, start : start + _WINDOW], axis=1, dtype=np.float64
        )
        entry_scores = np.empty(cumulative_scores.shape)
        entry_scores[:, 0] = initial_scores
        best_scores = (cumulative_scores + initial_scores[:, None]).max(axis=0)
        while True:
            entry_scores[:, 1:] = (best_scores - penalty - cumulative_scores)[:, :-1]
            window_scores = cumulative_scores + np.maximum.accumulate(
                entry_scores, axis=1
            )
            previous_best = best_scores
            best_scores = window_scores.max(axis=0)
            if (best_scores - previous_best).max() <= _SCORE_TOLERANCE:
                break
        path_scores[:, start : start + _WINDOW] = window_scores
        initial_scores = np.maximum(window_scores[:, -1] - best_scores[-1], -penalty)
    return path_scores
