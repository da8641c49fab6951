"""Construction and matching of edges, the pairs of nearby minutiae used to compare fingerprints.

An edge is described by its length and its angle relative to the minutia at each end, all of which
are invariant to the finger's placement on the scanner.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgemill.functions.minutiae import MINUTIA_LINE
from ridgemill.kernels.arrays import (
    bounded_slices,
    expand_ranges,
    group_offsets,
    run_starts,
)

MAX_LENGTH = 75
LENGTH_STEP = 6
ANGLE_TOLERANCE = 11
# Bins are wider than the tolerance, so compatible angles lie in equal or adjacent bins.
ANGLE_STEP = 12
ANGLE_BINS = 360 // ANGLE_STEP
LENGTH_CLASSES = MAX_LENGTH // LENGTH_STEP + 1
FEATURES = LENGTH_CLASSES * ANGLE_BINS * ANGLE_BINS

CANDIDATE_BATCH_SIZE = 1 << 17
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_TEXT_BATCH_BYTES = 1 << 18

EdgeMatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Minutiae(NamedTuple):
    """The minutiae of a batch of templates, ordered by template index (``owner``)."""

    owner: np.ndarray
    line_no: np.ndarray
    x: np.ndarray
    y: np.ndarray
    theta: np.ndarray
    quality: np.ndarray


class Edges(NamedTuple):
    """The edges of a batch of templates, ordered by template; ``a`` and ``b`` index minutiae."""

    templates: int
    minutiae: Minutiae
    owner: np.ndarray
    a: np.ndarray
    b: np.ndarray
    length_class: np.ndarray
    direction: np.ndarray
    angle_a: np.ndarray
    angle_b: np.ndarray

    def features(self, shift_a: int = 0, shift_b: int = 0) -> np.ndarray:
        """Encode the length class and both angle bins as one integer below FEATURES."""
        bin_a = (self.angle_a // ANGLE_STEP + shift_a) % ANGLE_BINS
        bin_b = (self.angle_b // ANGLE_STEP + shift_b) % ANGLE_BINS
        return (self.length_class * ANGLE_BINS + bin_a) * ANGLE_BINS + bin_b

    def lengths(self) -> np.ndarray:
        x, y = self.minutiae.x, self.minutiae.y
        return np.sqrt((x[self.b] - x[self.a]) ** 2 + (y[self.b] - y[self.a]) ** 2)

    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.templates)


def parse_minutia_lines(texts: pa.Array) -> Minutiae:
    """Parse all well-formed minutia lines, including duplicates."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    offsets = lines.offsets.to_numpy()
    well_formed = pc.match_substring_regex(lines.values, f"^{MINUTIA_LINE}$")
    tokens = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(lines.values.filter(well_formed))
    )
    numbers = tokens.flatten().cast(pa.int32()).to_numpy().reshape(-1, 4)

    line_idx = np.flatnonzero(well_formed.to_numpy(zero_copy_only=False))
    template_idx = np.searchsorted(offsets, line_idx, side="right") - 1
    return Minutiae(template_idx, line_idx - offsets[template_idx] + 1, *numbers.T)


def read_minutiae(texts: pa.Array) -> Minutiae:
    """Parse each template's distinct minutiae, keeping first occurrences, ordered by x and y."""
    lines = parse_minutia_lines(texts)
    packed = np.column_stack(lines[2:]) @ (1 << np.array([48, 32, 16, 0]))
    order = np.lexsort((packed, lines.owner))
    unique_idx = order[run_starts(lines.owner[order], packed[order])]
    return Minutiae(*(field[unique_idx] for field in lines))


def nearby_pairs(
    group_idx: np.ndarray, x: np.ndarray, y: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs of points in the same group that are at most ``radius`` apart.

    Points must be sorted by group and x. A sweep along x avoids comparing distant points.
    """
    sweep_keys = (group_idx << 32) + x
    starts = np.arange(len(sweep_keys)) + 1
    candidate_counts = (
        np.searchsorted(sweep_keys, sweep_keys + radius, side="right") - starts
    )
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for chunk in bounded_slices(candidate_counts, CANDIDATE_BATCH_SIZE):
        a, b = expand_ranges(starts[chunk], candidate_counts[chunk])
        a += chunk.start
        in_radius = np.flatnonzero((x[b] - x[a]) ** 2 + (y[b] - y[a]) ** 2 <= radius**2)
        pairs.append(np.stack([a[in_radius], b[in_radius]]))
    return np.concatenate(pairs, axis=1)


def build_edges(texts: pa.Array) -> Edges:
    points = read_minutiae(texts)
    a, b = nearby_pairs(points.owner, points.x, points.y, MAX_LENGTH)
    nonzero_length = (points.x[a] != points.x[b]) | (points.y[a] != points.y[b])
    return edges_between(len(texts), points, a[nonzero_length], b[nonzero_length])


def edges_between(
    num_templates: int, points: Minutiae, a: np.ndarray, b: np.ndarray
) -> Edges:
    dx = points.x[b] - points.x[a]
    dy = points.y[b] - points.y[a]
    length_class = (np.sqrt(dx * dx + dy * dy) / LENGTH_STEP).astype(np.int16)
    direction = np.rint(np.degrees(np.arctan2(dy, dx))).astype(np.int16)
    angle_a, angle_b = (
        ((direction - points.theta[end]) % 360).astype(np.int16) for end in (a, b)
    )
    template_idx = points.owner[a]
    return Edges(
        num_templates,
        points,
        template_idx,
        a,
        b,
        length_class,
        direction,
        angle_a,
        angle_b,
    )


def text_slices(*batches: pa.Array) -> Iterator[slice]:
    """Split equal-length batches of texts into slices small enough to fit in the CPU cache."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in batches)
    return bounded_slices(sizes, _TEXT_BATCH_BYTES)


def map_templates(texts: pa.Array, func: Callable[[Edges], pa.Array]) -> pa.Array:
    """Apply ``func`` to the templates' edges in chunks, returning one value per template."""
    return pa.concat_arrays(
        [func(build_edges(texts[chunk])) for chunk in text_slices(texts)]
    )


def distinct_features(edges: Edges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the template index, feature and edge count for each template's distinct features."""
    keys, counts = np.unique(
        edges.owner * FEATURES + edges.features(), return_counts=True
    )
    return *np.divmod(keys, FEATURES), counts


def angles_within_tolerance(
    first: np.ndarray, second: np.ndarray, tolerance: int
) -> np.ndarray:
    """Check whether angles (0 to 359) differ by at most ``tolerance`` degrees, with wraparound."""
    return np.abs(np.abs(first - second) - 180) >= 180 - tolerance


def hits_across(
    probes: Edges, gallery: Edges, whole_templates: bool = False
) -> EdgeMatches:
    """Find compatible edges between every probe and every gallery template."""
    keys = [
        probes.features(i, j) for i in _NEIGHBOUR_OFFSETS for j in _NEIGHBOUR_OFFSETS
    ]
    return _match_edges(probes, keys, gallery, gallery.features(), whole_templates)


def hits_in_pairs(
    probes: Edges, gallery: Edges, whole_templates: bool = False
) -> EdgeMatches:
    """Find compatible edges between templates at the same index in two batches."""

    def join_key(edges: Edges, shift: int) -> np.ndarray:
        return (edges.owner * FEATURES + edges.features(shift)) // ANGLE_BINS

    keys = [join_key(probes, shift) for shift in _NEIGHBOUR_OFFSETS]
    return _match_edges(probes, keys, gallery, join_key(gallery, 0), whole_templates)


def _match_edges(
    probes: Edges,
    probe_keys: list[np.ndarray],
    gallery: Edges,
    gallery_keys: np.ndarray,
    whole_templates: bool,
) -> EdgeMatches:
    """Join edges by key and yield bounded batches of pairs with both angles within tolerance."""
    keys = np.concatenate(probe_keys)
    if not len(keys) or not len(gallery_keys):
        return
    probe_idx = np.argsort(keys, kind="stable") % len(probes.owner)
    probe_a = probes.angle_a[probe_idx]
    probe_b = probes.angle_b[probe_idx]
    key_counts = np.bincount(keys, minlength=int(gallery_keys.max()) + 1)
    starts = (np.cumsum(key_counts) - key_counts)[gallery_keys]
    sizes = key_counts[gallery_keys]

    if whole_templates:
        offsets = group_offsets(gallery.owner, gallery.templates)
        costs = np.bincount(gallery.owner, sizes, gallery.templates)
        template_slices = bounded_slices(costs, CANDIDATE_BATCH_SIZE)
        chunks = (slice(offsets[s.start], offsets[s.stop]) for s in template_slices)
    else:
        chunks = bounded_slices(sizes, CANDIDATE_BATCH_SIZE)

    for chunk in chunks:
        edge, pos = expand_ranges(starts[chunk], sizes[chunk])
        matches = np.flatnonzero(
            angles_within_tolerance(
                gallery.angle_a[chunk][edge], probe_a[pos], ANGLE_TOLERANCE
            )
            & angles_within_tolerance(
                gallery.angle_b[chunk][edge], probe_b[pos], ANGLE_TOLERANCE
            )
        )
        if len(matches):
            yield probe_idx[pos[matches]], edge[matches] + chunk.start
