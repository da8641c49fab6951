"""Text feature hashing and cumulative-link ordinal regression, fitted on a bounded sample."""

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgemill.kernels.arrays import run_starts
from ridgemill.llm.kernels.chunks import (
    split_before,
    hash_values,
    offsets_to_group_ids,
    raw_bytes,
    fibonacci_hash,
)

BUCKET_BITS = 24

_BLANK, _WORD, _MARK = range(3)
_BYTE_KINDS = np.array(
    [
        _BLANK if b <= 32 else _WORD if b > 127 or chr(b).isalnum() else _MARK
        for b in range(256)
    ],
    np.uint8,
)
_IN_CAPITALS, _SAID_AGAIN = _STAND_INS = range(2)
# Frequency levels as (fraction, offset), reached when count >= fraction * n_tokens + offset.
_TOKEN_LEVELS = (0, 1), (1 / 16, 1), (1 / 4, 1)
_STEM_LEVELS = (0, 1), (1 / 256, 0), (1 / 256, 1)
_STEM_BYTES = 4, 6, 8
_NEW_FEATURES_PER_ROUND = 64
_TOLERANCE = 0.05


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _stem_buckets(words: pa.Array) -> list[np.ndarray]:
    """For each stem length, return the bucket of each word's prefix, or -1 for shorter words."""
    data, offsets = raw_bytes(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), "<u8", padded, strides=(1,))[offsets[:-1]]
    return [
        np.where(
            np.diff(offsets) >= n,
            _hash_to_bucket(fibonacci_hash(prefixes & np.uint64(256**n - 1))),
            -1,
        )
        for n in _STEM_BYTES
    ]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse binary features as sorted row indices and their hash buckets.

    Tokens are runs of alphanumeric characters or of punctuation. Two synthetic tokens represent
    uppercase words and consecutive repeats. Each lowercased token emits one feature per frequency
    level it reaches, which separates frequent use from incidental occurrences in long texts. Its
    stems emit features in the same way, so rare words share weights with related words.
    """
    data, offsets = raw_bytes(texts)
    kinds = _BYTE_KINDS[data]
    runs, run_offsets = split_before(data, offsets, kinds != np.roll(kinds, 1))
    is_token = kinds[raw_bytes(runs)[1][:-1]] != _BLANK
    encoded = runs.filter(is_token).dictionary_encode()
    text_ids = offsets_to_group_ids(run_offsets)[is_token]
    vocab = encoded.dictionary.view(pa.large_string())
    vocab_ids = encoded.indices.to_numpy()
    lowercased = pc.utf8_lower(vocab)

    tokens = text_ids << 32 | vocab_ids + len(_STAND_INS)
    uppercase = (
        text_ids[np.asarray(pc.utf8_is_upper(vocab), bool)[vocab_ids]] << 32
        | _IN_CAPITALS
    )
    repeats = text_ids[1:][tokens[1:] == tokens[:-1]] << 32 | _SAID_AGAIN
    unique_keys, counts = np.unique(
        np.concatenate([tokens, uppercase, repeats]), return_counts=True
    )
    rows = unique_keys >> 32
    token_ids = unique_keys & 0xFFFFFFFF
    n_tokens = np.bincount(text_ids)

    def build_level_features(
        keys: np.ndarray, key_counts: np.ndarray, levels: tuple
    ) -> list[np.ndarray]:
        lengths = n_tokens[keys >> BUCKET_BITS]
        return [
            keys[key_counts >= fraction * lengths + offset] ^ level << BUCKET_BITS - 2
            for level, (fraction, offset) in enumerate(levels)
        ]

    token_keys = (
        rows << BUCKET_BITS
        | np.append(_STAND_INS, _hash_to_bucket(hash_values(lowercased)))[token_ids]
    )
    features = build_level_features(token_keys, counts, _TOKEN_LEVELS)
    for stems in _stem_buckets(lowercased):
        buckets = np.append([-1] * len(_STAND_INS), stems)[token_ids]
        has_stem = buckets >= 0
        keys, stem_ids = np.unique(
            (rows << BUCKET_BITS | buckets)[has_stem], return_inverse=True
        )
        features += build_level_features(
            keys, np.bincount(stem_ids, counts[has_stem]), _STEM_LEVELS
        )
    features = np.sort(np.concatenate(features))
    return np.divmod(features[run_starts(features)], 1 << BUCKET_BITS)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood under P(grade > k) = sigmoid(score - thresholds[k]).

    Also return its gradients with respect to the scores and thresholds. The loss is infinite
    unless the thresholds are strictly increasing.
    """
    if np.any(np.diff(thresholds) <= 0):
        return np.inf, np.zeros_like(scores), np.zeros_like(thresholds)
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    logit_below = edges[grades] - scores
    logit_above = scores - edges[grades + 1]
    width = np.diff(edges)[grades]
    loss = (
        np.logaddexp(0, logit_below)
        + np.logaddexp(0, logit_above)
        - np.log(-np.expm1(-width))
    )
    p_below = sigmoid(logit_below)
    p_above = sigmoid(logit_above)
    width_term = np.exp(-width) / -np.expm1(-width)
    edge_grad = np.bincount(grades, p_below + width_term, len(edges))
    edge_grad -= np.bincount(grades + 1, p_above + width_term, len(edges))
    return loss.sum(), p_above - p_below, edge_grad[1:-1]


def _minimise(
    loss_fn: Callable, params: np.ndarray, penalties: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Run accelerated proximal gradient descent on ``loss_fn + penalties * |params|``.

    Stop once the subgradient is within tolerance.
    """

    def soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)

    tolerances = _TOLERANCE * np.where(penalties > 0, penalties, 1)
    previous, momentum_steps, step = params, 0, 1.0
    while True:
        lookahead = params + momentum_steps / (momentum_steps + 3) * (params - previous)
        loss, gradient = loss_fn(lookahead)
        if not np.isfinite(loss):
            momentum_steps = 0
            continue
        while True:
            trial = soft_threshold(
                lookahead - step * scales * gradient, step * scales * penalties
            )
            delta, (trial_loss, trial_grad) = trial - lookahead, loss_fn(trial)
            if (
                trial_loss
                <= loss
                + gradient @ delta
                + (delta**2 / scales).sum() / (2 * step)
                + 1e-9
            ):
                break
            step /= 2
        trial_grad = np.where(
            trial,
            trial_grad + penalties * np.sign(trial),
            soft_threshold(trial_grad, penalties),
        )
        if np.all(np.abs(trial_grad) <= tolerances):
            return trial
        should_restart = (delta / scales) @ (trial - params) < 0
        previous = params
        params = trial
        momentum_steps = 0 if should_restart else momentum_steps + 1
        step = 1.1 * step


def _repeated_buckets(buckets: np.ndarray) -> np.ndarray:
    sorted_buckets = np.sort(buckets)
    duplicates = sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]]
    return duplicates[run_starts(duplicates)]


def _score_features(
    rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discriminative buckets and their scores, ignoring those seen in only one example.

    The score is the largest log odds ratio between any two grades, minus two standard errors.
    """
    grade_counts = np.bincount(grades)
    candidates = _repeated_buckets(buckets)
    by_grade = (np.sort(buckets[(grades == k)[rows]]) for k in range(len(grade_counts)))
    doc_freqs = [
        group.searchsorted(candidates, "right") - group.searchsorted(candidates)
        for group in by_grade
    ]
    scores = np.zeros(len(candidates))
    for pair in combinations(range(len(grade_counts)), 2):
        priors = grade_counts[list(pair)] / grade_counts[list(pair)].min() / 2
        cells = [
            [doc_freqs[k] + p, grade_counts[k] - doc_freqs[k] + p]
            for k, p in zip(pair, priors)
        ]
        (a, b), (c, d) = cells
        std_error = np.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        scores = np.maximum(scores, np.abs(np.log(a * d / (b * c))) - 2 * std_error)
    return candidates[scores > 0], scores[scores > 0]


def fit(
    rows: np.ndarray,
    buckets: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit with an L1 ``penalty`` and return the selected buckets, their weights and the thresholds.

    Each feature's penalty is divided by its squared univariate score (adaptive lasso; Zou, 2006),
    so a rare predictive word outweighs many common ones. Most weights stay zero, so the solver
    optimises an active set and adds features whose gradient exceeds their penalty until none
    remain. One featureless example per grade is added to keep the thresholds finite and ordered
    even when grades are missing from the sample.
    """
    grades = np.concatenate([grades, np.arange(n_grades)])
    candidates, importance = _score_features(rows, buckets, grades)
    indices = pc.index_in(buckets, pa.array(candidates))
    rows = rows[np.asarray(indices.is_valid(), bool)]
    columns = indices.drop_null().to_numpy()
    feature_means = np.bincount(columns, minlength=len(candidates)) / len(grades)
    weights = np.zeros(len(candidates))
    thresholds = np.arange(n_grades - 1.0)
    active = np.zeros(len(candidates), bool)
    importance = importance**2

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        cutpoints, coefs = np.split(params, [n_grades - 1])
        scores = (
            np.bincount(active_rows, coefs[active_columns], len(grades)) - means @ coefs
        )
        loss, score_grad, cutpoint_grad = ordinal_loss(scores, cutpoints, grades)
        coef_grad = (
            np.bincount(active_columns, score_grad[active_rows], len(coefs))
            - means * score_grad.sum()
        )
        return loss, np.concatenate([cutpoint_grad, coef_grad])

    while True:
        entry_mask, means = active[columns], feature_means[active]
        active_rows, active_columns = (
            rows[entry_mask],
            (np.cumsum(active) - 1)[columns[entry_mask]],
        )
        initial_params = np.concatenate(
            [thresholds - means @ weights[active], weights[active]]
        )
        penalties = np.concatenate(
            [np.zeros(n_grades - 1), penalty / importance[active]]
        )
        scales = (
            1
            / len(grades)
            / np.concatenate([np.ones(n_grades - 1), means * (1 - means)])
        )
        solution = _minimise(compute_loss_and_grad, initial_params, penalties, scales)
        cutpoints, weights[active] = np.split(solution, [n_grades - 1])
        thresholds = cutpoints + means @ weights[active]

        scores = np.bincount(active_rows, weights[active][active_columns], len(grades))
        score_grad = ordinal_loss(scores, thresholds, grades)[1]
        scaled_grad = (
            np.abs(np.bincount(columns, score_grad[rows], len(candidates)))
            * importance
            * ~active
        )
        violators = np.flatnonzero(scaled_grad > penalty * (1 + _TOLERANCE))
        if not len(violators):
            return candidates[weights != 0], weights[weights != 0], thresholds
        active[
            violators[
                np.argsort(-scaled_grad[violators])[
                    : _NEW_FEATURES_PER_ROUND + len(means)
                ]
            ]
        ] = True
