"""Property-based tests comparing the vectorised kernels with reference implementations."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgemill.kernels import scoring
from ridgemill.kernels.arrays import bounded_slices
from ridgemill.kernels.edges import build_edges
from tests import brute_force, invented
from tests.invented import encode_png, format_xyt

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)

# Use few distinct coordinates and angles so points coincide and edges hit the tolerance boundary.
_coordinates = st.sampled_from([0, 1, 6, 12, 45, 60, 75, 76])
_angles = st.sampled_from([0, 1, 11, 12, 23, 180, 348, 349, 359, 360, 9999])
_minutia = st.tuples(_coordinates, _coordinates, _angles, st.integers(0, 1)).map(
    "%d %d %d %d".__mod__
)
_line = st.one_of(_minutia, _minutia, _minutia, st.text("019 \t\r-x", max_size=12))
point_lists = st.none() | st.builds(
    lambda lines, suffix: "\n".join(lines) + suffix,
    st.lists(_line, max_size=16),
    st.sampled_from("\n "),
)


@st.composite
def pictures(draw) -> bytes:
    width = draw(st.integers(1, 40))
    height = draw(st.integers(1, 40))
    rng = random.Random(draw(st.integers()))
    intensities = draw(st.binary(min_size=1, max_size=4))
    return encode_png([rng.choices(intensities, k=width) for _ in range(height)])


@deterministic_settings
@given(st.lists(point_lists, min_size=1, max_size=5))
def test_all_pairs_and_elementwise_edge_scores_match_brute_force(xyt_texts):
    expected = np.array(
        [[brute_force.edge_score(p, g) for g in xyt_texts[::-1]] for p in xyt_texts]
    )
    probes = pa.array(xyt_texts, pa.string())
    gallery = pa.array(xyt_texts[::-1], pa.string())
    assert np.array_equal(scoring.edge_scores_across(probes, gallery)[0], expected)
    pair_scores = scoring.edge_scores_in_pairs(
        build_edges(probes), build_edges(gallery)
    )[0]
    assert np.array_equal(pair_scores, expected.diagonal())


def test_dense_template_is_scored_without_truncation():
    dense_xyt = format_xyt(
        [(x, 0, 0, quality) for x in (0, 9) for quality in range(40)]
    )
    xyt_texts = pa.array(
        [dense_xyt, format_xyt(invented.make_minutiae(random.Random(1)))]
    )
    assert scoring.edge_scores_across(xyt_texts, xyt_texts)[0][0, 0] == 1600**2
    assert (
        scoring.edge_scores_in_pairs(build_edges(xyt_texts), build_edges(xyt_texts))[0][
            0
        ]
        == 1600**2
    )


def _scan(positions: np.ndarray, degrees: float, rng: np.random.Generator) -> bytes:
    """Render a rotated, slightly translated whorl as a PNG, with a minutia at each position."""
    y, x = np.mgrid[-80:80, -80:80]
    finger_coords = (x + 1j * y - complex(*rng.uniform(-5, 5, 2))) * np.exp(
        -1j * np.radians(degrees)
    )
    phase = sum(
        (-1) ** n * np.angle(finger_coords - position)
        for n, position in enumerate(positions)
    )
    pixels = (
        128
        + 90 * np.cos(0.75 * np.abs(finger_coords) + phase)
        + rng.normal(0, 6, x.shape)
    )
    return encode_png(pixels.astype(int).tolist())


@deterministic_settings
@given(st.lists(st.integers(0, 30), max_size=30), st.integers(1, 40))
def test_bounded_slices_cover_all_items_within_budget(costs, budget):
    chunks = [
        costs[chunk_slice] for chunk_slice in bounded_slices(np.array(costs), budget)
    ]
    assert sum(chunks, []) == costs
    assert all(sum(chunk) <= budget or len(chunk) == 1 for chunk in chunks)
