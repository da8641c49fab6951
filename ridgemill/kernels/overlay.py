"""A strict scorer for pre-aligned prints, which also serves as an example custom tile scorer."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgemill.functions.minutiae import MINUTIA_LINE
from ridgemill.kernels.arrays import bounded_slices, expand_ranges
from ridgemill.kernels.edges import (
    CANDIDATE_BATCH_SIZE,
    Minutiae,
    parse_minutia_lines,
    angles_within_tolerance,
)

TOLERANCE_PIXELS = 20
TOLERANCE_DEGREES = 20
_LINE_PATTERN = rf"(?:{MINUTIA_LINE}|[ \t\r]*)"


def _find_template_errors(texts: pa.Array, side: str) -> np.ndarray:
    is_valid = pc.match_substring_regex(
        texts, rf"^(?:{_LINE_PATTERN}\n)*{_LINE_PATTERN}$"
    )
    format_errors = pc.if_else(
        is_valid, None, f"the {side} has a line that is not 'x y theta quality'"
    )
    errors = pc.if_else(texts.is_null(), f"the {side} has no point list", format_errors)
    return errors.to_numpy(zero_copy_only=False)


def _grid_cells(
    minutiae: Minutiae, dx: int = 0, dy: int = 0, dtheta: int = 0
) -> np.ndarray:
    """Return each minutia's (x, y, theta) grid cell key, offset by the given number of cells."""
    col = minutiae.x.astype(np.int64) // TOLERANCE_PIXELS + dx
    row = minutiae.y // TOLERANCE_PIXELS + dy
    return (
        (col << 32)
        + (row << 16)
        + (minutiae.theta + dtheta * TOLERANCE_DEGREES) % 360 // TOLERANCE_DEGREES
    )


def coinciding_across(
    probe_texts: pa.Array, gallery_texts: pa.Array
) -> list[np.ndarray]:
    """Count the probe minutiae in each pair that match a gallery minutia in position and angle.

    Both comparisons allow a tolerance. The second matrix holds an error message for each pair in
    which either template is null or malformed.
    """
    probes = parse_minutia_lines(probe_texts)
    gallery = parse_minutia_lines(gallery_texts)
    probe_cells = np.concatenate(
        [_grid_cells(probes, *offset) for offset in product((-1, 0, 1), repeat=3)]
    )
    sort_order = np.argsort(probe_cells)
    starts, stops = (
        probe_cells[sort_order].searchsorted(_grid_cells(gallery), side)
        for side in ("left", "right")
    )

    has_match = np.zeros((len(probes.x), len(gallery_texts)), dtype=bool)
    for batch in bounded_slices(stops - starts, CANDIDATE_BATCH_SIZE):
        g, sorted_idx = expand_ranges(starts[batch], stops[batch] - starts[batch])
        p = sort_order[sorted_idx] % len(probes.x)
        g = g + batch.start
        is_close = (probes.x[p] - gallery.x[g]) ** 2 + (
            probes.y[p] - gallery.y[g]
        ) ** 2 <= TOLERANCE_PIXELS**2
        is_close &= angles_within_tolerance(
            probes.theta[p] % 360, gallery.theta[g] % 360, TOLERANCE_DEGREES
        )
        has_match[p[is_close], gallery.owner[g[is_close]]] = True

    scores = np.zeros((len(probe_texts), len(gallery_texts)), dtype=np.int64)
    minutia_idx, template_idx = np.nonzero(has_match)
    np.add.at(scores, (probes.owner[minutia_idx], template_idx), 1)
    probe_errors = _find_template_errors(probe_texts, "probe")[:, None]
    gallery_errors = _find_template_errors(gallery_texts, "gallery print")
    return [scores, np.where(probe_errors.astype(bool), probe_errors, gallery_errors)]


def coinciding_if_any(
    probe_texts: pa.Array, gallery_texts: pa.Array
) -> list[np.ndarray]:
    """Like ``coinciding_across``, but report an empty text as missing instead of scoring zero."""
    sides = probe_texts, gallery_texts
    return coinciding_across(
        *(pc.if_else(pc.equal(texts, ""), None, texts) for texts in sides)
    )
