"""Template similarity metrics, computed over a whole tile or a batch of explicit pairs."""

import numpy as np
import pyarrow as pa

from ridgemill.functions.block_maps import DIRECTIONS, NO_DIRECTION
from ridgemill.kernels.edges import Edges, build_edges, hits_across, hits_in_pairs

TURN_TOLERANCE = 5
# Rotations in tie-break order: 0, 1, -1, 2, -2, ..., 180.
_ROTATIONS = np.array(
    sorted(range(-179, 181), key=lambda degrees: (abs(degrees), -degrees))
)


def edge_scores_across(
    probe_texts: pa.Array, gallery_texts: pa.Array
) -> list[np.ndarray]:
    """Count compatible edge pairs for every combination of probe and gallery template."""
    probes = build_edges(probe_texts)
    gallery = build_edges(gallery_texts)
    scores = np.zeros(gallery.templates * probes.templates, dtype=np.int64)
    for p, g in hits_across(probes, gallery):
        np.add.at(scores, gallery.owner[g] * probes.templates + probes.owner[p], 1)
    return [scores.reshape(gallery.templates, probes.templates).T]


def edge_counts_in_pairs(probes: Edges, gallery: Edges) -> list[np.ndarray]:
    return list(np.sort([probes.counts(), gallery.counts()], axis=0))


def edge_scores_in_pairs(probes: Edges, gallery: Edges) -> list[np.ndarray]:
    scores = np.zeros(gallery.templates, dtype=np.int64)
    for _, g in hits_in_pairs(probes, gallery):
        np.add.at(scores, gallery.owner[g], 1)
    return [scores]


def rotations_in_pairs(probes: Edges, gallery: Edges) -> list[np.ndarray]:
    """Return each pair's score, its dominant rotation and the count of supporting edge pairs."""
    histogram = np.zeros((360, gallery.templates), dtype=np.int64)
    for p, g in hits_in_pairs(probes, gallery):
        np.add.at(
            histogram,
            ((gallery.direction[g] - probes.direction[p]) % 360, gallery.owner[g]),
            1,
        )
    offsets = range(-TURN_TOLERANCE, TURN_TOLERANCE + 1)
    support = sum(histogram[(_ROTATIONS + offset) % 360] for offset in offsets)
    scores = histogram.sum(axis=0)
    rotation = np.ma.masked_where(scores == 0, _ROTATIONS[support.argmax(axis=0)])
    return [scores, rotation, support.max(axis=0)]


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def dot_products_across(probes: pa.Array, gallery: pa.Array) -> list[np.ndarray]:
    left, right = (as_matrix(side).astype(np.float64) for side in (probes, gallery))
    return [np.einsum("pd,gd->pg", left, right)]


def flow_likeness_across(
    probe_maps: pa.Array, gallery_maps: pa.Array
) -> list[np.ndarray]:
    """Return the negated distance between direction maps, in angular steps summed over blocks.

    A block with no direction is 4 steps from any direction and 0 from another such block. Each
    direction is encoded as 8 signs, one of which flips per step, so the sum is a matrix product.
    """
    half = DIRECTIONS // 2
    codes = np.zeros((DIRECTIONS + 1, half + 1), dtype=np.float32)
    steps = (np.arange(DIRECTIONS)[:, None] - np.arange(half)) % DIRECTIONS
    codes[:DIRECTIONS, :half] = np.where(steps < half, 1, -1)
    left, right = codes.copy(), codes.copy()
    left[NO_DIRECTION, half], right[NO_DIRECTION, half] = half, 1

    probes = as_matrix(probe_maps)
    gallery = as_matrix(gallery_maps)
    similarity = (
        left[probes].reshape(len(probes), -1)
        @ right[gallery].reshape(len(gallery), -1).T
    )
    return [(similarity.astype(np.int32) - half * probes.shape[1]) // 2]
