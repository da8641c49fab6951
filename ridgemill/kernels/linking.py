"""Score template pairs by clustering compatible edges under a single rigid transform.

Each compatible edge pair implies two correspondences between probe and gallery minutiae. Pairs
that share a correspondence form a cluster (a connected component), which implies a rotation and a
translation. Clusters consistent with a template pair's largest cluster are merged, and the score is
their total number of edge pairs. Spurious matches imply unrelated transforms and don't accumulate.

Positions are complex numbers, and an alignment maps a probe position p to ``turn * p + shift``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridgemill.kernels import edges
from ridgemill.kernels.arrays import component_roots
from ridgemill.kernels.edges import Edges

LENGTH_TOLERANCE = edges.LENGTH_STEP / 2
TURN_TOLERANCE = np.radians(15)
# Maximum residual of a cluster under the largest cluster's transform: a fixed number of pixels,
# plus a fraction of the distance between the two clusters to allow for skin stretch.
DISTANCE_TOLERANCE_PIXELS = 10
STRETCH_TOLERANCE = 0.1


class Alignments(NamedTuple):
    """Alignment results, with one entry per template pair that has a compatible edge."""

    probe: np.ndarray
    gallery: np.ndarray
    score: np.ndarray
    turn: np.ndarray
    shift: np.ndarray


def _positions(table: Edges, minutia_indices: np.ndarray) -> np.ndarray:
    return table.minutiae.x[minutia_indices] + 1j * table.minutiae.y[minutia_indices]


def _expand_edge_variants(table: Edges) -> Edges:
    """Expand each edge into its two nearest length classes and both endpoint orders.

    Both orders are needed because a rotation can swap the endpoints.
    """
    a = np.tile(np.r_[table.a, table.b], 2)
    b = np.tile(np.r_[table.b, table.a], 2)
    variants = edges.edges_between(table.templates, table.minutiae, a, b)
    lower_class = np.floor((variants.lengths() - LENGTH_TOLERANCE) / edges.LENGTH_STEP)
    classes = (lower_class + (np.arange(len(a)) >= len(a) // 2)) % edges.LENGTH_CLASSES
    return variants._replace(length_class=classes.astype(np.int16))


def _sum_by(group_ids: np.ndarray, columns: list[np.ndarray]) -> list[np.ndarray]:
    sums = np.zeros((len(columns), group_ids.max() + 1), dtype=complex)
    for total, column in zip(sums, columns):
        np.add.at(total, group_ids, column)
    return list(sums)


def _fit_rigid_transform(
    edge_counts: np.ndarray, sums: list[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Compute the least-squares rotation and the probe and gallery centroids from endpoint sums."""
    probe_sum, gallery_sum, product_sum = sums
    endpoint_weight = 0.5 / edge_counts
    probe_centroid = probe_sum * endpoint_weight
    gallery_centroid = gallery_sum * endpoint_weight
    rotation = np.sign(product_sum - gallery_sum * probe_centroid.conj())
    return np.where(rotation == 0, 1, rotation), probe_centroid, gallery_centroid


def _estimate_alignments(
    probes: Edges, gallery: Edges, p: np.ndarray, g: np.ndarray
) -> Alignments:
    probe_ends = np.r_[probes.a[p], probes.b[p]]
    gallery_ends = np.r_[gallery.a[g], gallery.b[g]]
    match_keys, match_ids = np.unique(
        gallery_ends * len(probes.minutiae.x) + probe_ends, return_inverse=True
    )
    roots = component_roots(match_ids[: len(p)], match_ids[len(p) :], len(match_keys))
    is_root = roots == np.arange(len(match_keys))
    cluster_ids = (np.cumsum(is_root) - 1)[roots[match_ids]]

    probe_pos = _positions(probes, probe_ends)
    gallery_pos = _positions(gallery, gallery_ends)
    sizes = np.bincount(cluster_ids) // 2
    sums = _sum_by(
        cluster_ids, [probe_pos, gallery_pos, gallery_pos * probe_pos.conj()]
    )
    rotation, probe_centroid, gallery_centroid = _fit_rigid_transform(sizes, sums)

    gallery_minutia, probe_minutia = np.divmod(
        match_keys[is_root], len(probes.minutiae.x)
    )
    template_ids = (
        probes.minutiae.owner[probe_minutia],
        gallery.minutiae.owner[gallery_minutia],
    )
    pair_keys = (
        template_ids[1] - template_ids[1].min()
    ) * probes.templates + template_ids[0]
    pair_ids = (np.cumsum(np.bincount(pair_keys) > 0) - 1)[pair_keys]
    max_rank_keys = np.zeros(pair_ids.max() + 1, dtype=np.int64)
    np.maximum.at(max_rank_keys, pair_ids, sizes * len(sizes) + np.arange(len(sizes)))
    largest = max_rank_keys % len(sizes)

    reference = largest[pair_ids]
    offset = probe_centroid - probe_centroid[reference]
    residual = np.abs(
        gallery_centroid[reference] + rotation[reference] * offset - gallery_centroid
    )
    same_rotation = (rotation * rotation[reference].conj()).real >= np.cos(
        TURN_TOLERANCE
    )
    inliers = np.flatnonzero(
        same_rotation
        & (residual <= DISTANCE_TOLERANCE_PIXELS + STRETCH_TOLERANCE * np.abs(offset))
    )

    score = np.bincount(pair_ids[inliers], sizes[inliers]).astype(np.int64)
    rotation, source, target = _fit_rigid_transform(
        score, _sum_by(pair_ids[inliers], [column[inliers] for column in sums])
    )
    return Alignments(
        template_ids[0][largest],
        template_ids[1][largest],
        score,
        rotation,
        target - rotation * source,
    )


def _iter_alignments(probes: Edges, gallery: Edges, find_hits):
    variants = _expand_edge_variants(probes)
    probe_lengths = variants.lengths()
    gallery_lengths = gallery.lengths()
    for p, g in find_hits(variants, gallery, whole_templates=True):
        length_matches = (
            np.abs(probe_lengths[p] - gallery_lengths[g]) < LENGTH_TOLERANCE
        )
        if length_matches.any():
            yield _estimate_alignments(
                variants, gallery, p[length_matches], g[length_matches]
            )


def linked_scores_across(
    probe_texts: pa.Array, gallery_texts: pa.Array
) -> list[np.ndarray]:
    probes = edges.build_edges(probe_texts)
    gallery = edges.build_edges(gallery_texts)
    scores = np.zeros((probes.templates, gallery.templates), dtype=np.int64)
    for alignments in _iter_alignments(probes, gallery, edges.hits_across):
        scores[alignments.probe, alignments.gallery] = alignments.score
    return [scores]


def placements_in_pairs(probes: Edges, gallery: Edges) -> list[np.ndarray]:
    """Return each pair's linked score and its probe-to-gallery transform.

    The transform is a rotation in degrees followed by an x and y translation in pixels.
    """
    scores = np.zeros(probes.templates, dtype=np.int64)
    transforms = np.zeros((3, probes.templates))
    for alignments in _iter_alignments(probes, gallery, edges.hits_in_pairs):
        scores[alignments.probe] = alignments.score
        degrees = np.angle(alignments.turn, deg=True)
        transforms[:, alignments.probe] = (
            degrees,
            alignments.shift.real,
            alignments.shift.imag,
        )
    return [scores, *transforms]
