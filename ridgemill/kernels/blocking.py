"""Feature blocking: count shared features per pair in a tile and score only pairs with enough.

Templates are passed as sorted lists of edge codes to avoid reparsing text. Each code holds the
edge's feature, followed by the offsets of both angles within their bins.
"""

import numpy as np
import pyarrow as pa

from ridgemill.kernels.arrays import (
    bounded_slices,
    expand_ranges,
    group_into_lists,
    run_starts,
)
from ridgemill.kernels.edges import (
    ANGLE_BINS,
    ANGLE_STEP,
    CANDIDATE_BATCH_SIZE,
    FEATURES,
    Edges,
)
from ridgemill.kernels.scoring import edge_scores_in_pairs

_CODES_PER_FEATURE = ANGLE_STEP**2
_EDGE_BATCH_SIZE = 1 << 16


def edge_codes(edges: Edges) -> pa.Array:
    bin_offsets = edges.angle_a % ANGLE_STEP * ANGLE_STEP + edges.angle_b % ANGLE_STEP
    codes = edges.features().astype(np.int64) * _CODES_PER_FEATURE + bin_offsets
    sorted_codes = np.sort(edges.owner << 32 | codes).astype(np.int32)
    return group_into_lists(sorted_codes, edges.owner, edges.templates)


def distinct_template_features(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (template index, feature) pairs as parallel arrays."""
    template_idx = codes.value_parent_indices().to_numpy()
    features = codes.flatten().to_numpy() // _CODES_PER_FEATURE
    starts = run_starts(template_idx, features)
    return template_idx[starts], features[starts]


def _decode_edges(codes: pa.Array) -> Edges:
    features, bin_offsets = np.divmod(codes.flatten().to_numpy(), _CODES_PER_FEATURE)
    angles = (
        features // ANGLE_BINS % ANGLE_BINS * ANGLE_STEP + bin_offsets // ANGLE_STEP,
        features % ANGLE_BINS * ANGLE_STEP + bin_offsets % ANGLE_STEP,
    )
    template_idx = codes.value_parent_indices().to_numpy()
    lengths = features // ANGLE_BINS**2
    return Edges(len(codes), None, template_idx, None, None, lengths, None, *angles)


def blocked_scores(
    common: np.ndarray, min_shared: int, probes: pa.Array, gallery: pa.Array
) -> list[np.ndarray]:
    """Return probe-by-gallery matrices of shared feature counts and edge scores.

    The counts exclude ``common`` features. Pairs sharing fewer than ``min_shared`` score zero.
    """
    probe_idx, features = distinct_template_features(probes)
    probe_idx = probe_idx[~common[features]]
    features = features[~common[features]]
    probe_idx = probe_idx[np.argsort(features)]
    counts = np.bincount(features, minlength=FEATURES)
    gallery_idx, gallery_features = distinct_template_features(gallery)
    starts = (np.cumsum(counts) - counts)[gallery_features]
    sizes = counts[gallery_features]

    shared = np.zeros(len(gallery) * len(probes), np.int64)
    for chunk in bounded_slices(sizes, CANDIDATE_BATCH_SIZE):
        feature_idx, pos = expand_ranges(starts[chunk], sizes[chunk])
        np.add.at(
            shared, gallery_idx[chunk][feature_idx] * len(probes) + probe_idx[pos], 1
        )

    scores = np.zeros_like(shared)
    candidates = np.flatnonzero(shared >= min_shared)
    g, p = np.divmod(candidates, len(probes))
    costs = (
        probes.value_lengths().to_numpy()[p] + gallery.value_lengths().to_numpy()[g] + 1
    )
    for chunk in bounded_slices(costs, _EDGE_BATCH_SIZE):
        pairs = _decode_edges(probes.take(p[chunk])), _decode_edges(
            gallery.take(g[chunk])
        )
        (scores[candidates[chunk]],) = edge_scores_in_pairs(*pairs)
    return [matrix.reshape(len(gallery), len(probes)).T for matrix in (shared, scores)]
