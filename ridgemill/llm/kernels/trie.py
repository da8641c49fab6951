"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

For a trigram u v w, the levels store v, then its successors w, then the preceding tokens u, so one
traversal finds both the bigram v w and the trigram that extends it. Smoothing uses hierarchical
Dirichlet interpolation (MacKay and Peto, 1995):

    P(w | v)   = (count(v w)   + bigram_prior  * P(w))     / (count(v)   + bigram_prior)
    P(w | u v) = (count(u v w) + trigram_prior * P(w | v)) / (count(u v) + trigram_prior)

A bigram node stores P(w | v) and its backoff weight as a context. A trigram node stores the ratio
of its probability to the backoff probability. All values are quantised logarithms. The backoff
weight of u v is applied one token early, when u v is the current bigram. This leaves a text's total
unchanged and avoids cross-shard lookups.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from ridgemill.kernels.arrays import group_offsets, run_starts
from ridgemill.llm.kernels.bits import PackedInts
from ridgemill.llm.kernels.chunks import lengths_to_offsets, offsets_to_group_ids
from ridgemill.llm.kernels.elias_fano import EliasFano
from ridgemill.llm.kernels.files import select_by_prefix, add_key_prefix

# Token ids: left padding, start or end of text, out-of-vocabulary, and the first vocabulary word.
NOTHING, BOUNDARY, UNSEEN, FIRST_WORD = range(4)
STEPS_PER_DECADE = 256

# Trigram token id columns in trie level order: v, w, u.
Trigrams = Sequence[np.ndarray]


class Smoothing(NamedTuple):
    """Prior strengths, the unigram denominator, and run-length encoded unigram counts."""

    bigram_prior: float
    trigram_prior: float
    mass: int
    first_ids: np.ndarray
    run_counts: np.ndarray

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self.run_counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        return (self.counts(ids) + 1) / self.mass


def _domain_size(values: np.ndarray) -> int:
    return int(values.max(initial=0)) + 1


def sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack columns into one integer sort key per row. Keys are not comparable across calls.

    Values are replaced by their ranks if the composite key would overflow 63 bits.
    """
    keys = first_column.astype(np.int64, copy=False)
    for column in other_columns:
        if _domain_size(keys) * _domain_size(column) >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        if _domain_size(keys) * _domain_size(column) >= 1 << 63:
            column = np.unique(column, return_inverse=True)[1]
        keys = keys * _domain_size(column) + column
    return keys


def _factorise_sorted_rows(*sorted_columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate sorted rows and return their columns, plus each input row's group id."""
    starts = run_starts(*sorted_columns)
    group_ids = offsets_to_group_ids(np.append(starts, len(sorted_columns[0])))
    return *(column[starts] for column in sorted_columns), group_ids


def _quantise_log_factors(factors: np.ndarray) -> dict[str, np.ndarray]:
    """Pack quantised log10 magnitudes, rounding so that no probability is overestimated."""
    steps = np.floor(np.log10(factors) * STEPS_PER_DECADE + 1e-9)
    return PackedInts.encode(np.abs(steps).astype(np.int64))


class _Level:
    """A trie level: pointers from parents to their child ranges, and the child labels.

    Labels are offset by the last value of the previous range to keep the sequence non-decreasing.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._pointers, self._labels = (
            EliasFano(select_by_prefix(n, arrays)) for n in ("pointers", "labels")
        )

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, n_parents: int
    ) -> dict[str, np.ndarray]:
        gaps = np.diff(labels, prepend=0)
        starts = run_starts(parents)
        gaps[starts] = labels[starts]
        pointers = EliasFano.encode(group_offsets(parents, n_parents))
        return add_key_prefix("pointers", pointers) | add_key_prefix(
            "labels", EliasFano.encode(lengths_to_offsets(gaps))
        )

    def child(
        self, parents: np.ndarray, parent_idx: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the child of ``parents[parent_idx]`` with each label, or -1 if there is none.

        A missing parent may also be passed as -1.
        """
        clamped_parents = np.maximum(parents, 0)
        start = self._pointers[clamped_parents]
        end = self._pointers[parents + 1]
        query_idx = np.flatnonzero((start < end)[parent_idx] & (labels != NOTHING))
        parent_idx = parent_idx[query_idx]
        children = np.full(len(labels), -1)
        positions, exact = self._labels.successor(
            self._labels[start][parent_idx] + labels[query_idx]
        )
        children[query_idx] = np.where(
            exact & (positions <= end[parent_idx]), positions - 1, -1
        )
        return children


class Trie:
    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._levels = [
            _Level(select_by_prefix(f"level{order}", arrays)) for order in (1, 2, 3)
        ]
        names = "surprisal", "backoff", "gain"
        self._surprisal, self._backoff, self._gain = (
            PackedInts(select_by_prefix(n, arrays)) for n in names
        )

    @staticmethod
    def encode(
        ids: Trigrams, counts: np.ndarray, smoothing: Smoothing
    ) -> dict[str, np.ndarray]:
        """Encode sorted distinct trigrams. The input must include every trigram of each bigram."""
        bigram_prior = smoothing.bigram_prior
        trigram_prior = smoothing.trigram_prior
        v, w, u = (column.astype(np.int64, copy=False) for column in ids)
        v, w, bigram_idx = _factorise_sorted_rows(v, w)
        contexts, context_idx = _factorise_sorted_rows(v)
        bigram_counts = np.bincount(bigram_idx, counts)
        context_counts = smoothing.counts(contexts)[context_idx]
        bigram_probs = (bigram_counts + bigram_prior * smoothing.unigrams(w)) / (
            context_counts + bigram_prior
        )
        backoffs = trigram_prior / (trigram_prior + (w != BOUNDARY) * bigram_counts)

        is_trigram = u != NOTHING
        u = u[is_trigram]
        bigram_idx = bigram_idx[is_trigram]
        counts = counts[is_trigram]
        return {
            **add_key_prefix(
                "level1", _Level.encode(np.zeros_like(contexts), contexts, 1)
            ),
            **add_key_prefix("level2", _Level.encode(context_idx, w, len(contexts))),
            **add_key_prefix("level3", _Level.encode(bigram_idx, u, len(w))),
            **add_key_prefix("surprisal", _quantise_log_factors(bigram_probs)),
            **add_key_prefix("backoff", _quantise_log_factors(backoffs)),
            **add_key_prefix(
                "gain",
                _quantise_log_factors(
                    1 + counts / (trigram_prior * bigram_probs[bigram_idx])
                ),
            ),
        }

    def lifts(self, ids: Trigrams, smoothing: Smoothing) -> np.ndarray:
        """Return each sorted trigram's adjustment to a text's unigram log10 probability."""
        v, w, u = (column.astype(np.int64, copy=False) for column in ids)
        v, w, bigram_idx = _factorise_sorted_rows(v, w)
        contexts, context_idx = _factorise_sorted_rows(v)

        level1, level2, level3 = self._levels
        context_nodes = level1.child(np.array([0]), np.zeros_like(contexts), contexts)
        bigram_nodes = level2.child(context_nodes, context_idx, w)
        trigram_nodes = level3.child(bigram_nodes, bigram_idx, u)

        prior = smoothing.bigram_prior
        found = bigram_nodes >= 0
        lifts = np.log10(prior / (smoothing.counts(contexts) + prior))[context_idx]
        steps = (
            self._surprisal[bigram_nodes[found]] + self._backoff[bigram_nodes[found]]
        )
        lifts[found] = -steps / STEPS_PER_DECADE - np.log10(
            smoothing.unigrams(w[found])
        )
        lifts = lifts[bigram_idx]
        found = trigram_nodes >= 0
        lifts[found] += self._gain[trigram_nodes[found]] / STEPS_PER_DECADE
        return lifts
