"""Block-wise ridge flow for a stack of images. Each image must contain at least one full block."""

from typing import NamedTuple

import numpy as np

from ridgemill.functions.block_maps import DIRECTIONS, NO_DIRECTION
from ridgemill.kernels.stacks import Stack, repeat_edges

BLOCK = 8
MIN_CONTRAST = 40
MIN_COHERENCE = 0.3
SHARP_TURN_STEPS = 4
_STEP_DEGREES = 180 / DIRECTIONS
_RIDGE_OFFSETS = range(-2, 3)
_THRESHOLD_RADIUS = 4


class RidgeFlow(NamedTuple):
    """Block maps indexed by ``[block row, block column, image]``."""

    direction: np.ndarray
    low_contrast: np.ndarray
    low_flow: np.ndarray


def ridge_flow(stack: Stack) -> RidgeFlow:
    """Estimate the ridge direction of each full block from its doubled-angle gradients."""
    grey = stack.grey
    rows = grey.shape[0] // BLOCK
    cols = grey.shape[1] // BLOCK
    num_images = grey.shape[2]
    blocks = grey[: rows * BLOCK, : cols * BLOCK].reshape(
        rows, BLOCK, cols, BLOCK, num_images
    )
    low_contrast = blocks.max(axis=(1, 3)) - blocks.min(axis=(1, 3)) < MIN_CONTRAST

    pixels = blocks[:, :-1, :, :-1].astype(np.int32)
    gx = blocks[:, :-1, :, 1:] - pixels
    gy = blocks[:, 1:, :, :-1] - pixels
    xx, yy, xy = ((a * b).sum(axis=(1, 3)) for a, b in ((gx, gx), (gy, gy), (gx, gy)))
    squared_grad = (xx - yy) + 2j * xy
    steps = np.rint((np.angle(squared_grad, deg=True) / 2 + 90) / _STEP_DEGREES).astype(
        np.int64
    )
    direction = np.where(
        low_contrast | (squared_grad == 0), NO_DIRECTION, steps % DIRECTIONS
    )
    low_flow = ~low_contrast & (np.abs(squared_grad) <= MIN_COHERENCE * (xx + yy))
    return RidgeFlow(
        *(
            _replicate_edge_blocks(values, stack)
            for values in (direction, low_contrast, low_flow)
        )
    )


def _replicate_edge_blocks(values: np.ndarray, stack: Stack) -> np.ndarray:
    return repeat_edges(values, stack.heights // BLOCK, stack.widths // BLOCK)


def _pad_edges(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((width, width), (width, width), (0, 0)), mode="edge")


def _neighbourhood(values: np.ndarray) -> np.ndarray:
    """Stack each block's 3 x 3 neighbourhood along a new first axis."""
    padded, (rows, cols, _) = _pad_edges(values, 1), values.shape
    return np.stack(
        [padded[r : r + rows, c : c + cols] for r in range(3) for c in range(3)]
    )


def high_curvature(stack: Stack, direction: np.ndarray) -> np.ndarray:
    """Flag blocks whose direction differs sharply from a neighbour's, as near cores and deltas."""
    neighbours = _neighbourhood(direction)
    angle_diff = DIRECTIONS // 2 - np.abs(
        np.abs(neighbours - direction) - DIRECTIONS // 2
    )
    is_sharp = (angle_diff >= SHARP_TURN_STEPS) & (neighbours != NO_DIRECTION)
    return _replicate_edge_blocks(
        (direction != NO_DIRECTION) & is_sharp.any(axis=0), stack
    )


def block_quality(flow: RidgeFlow, high_curve: np.ndarray) -> np.ndarray:
    """Assign each block a quality level from 0 to 4.

    The first matching level applies: 0 for low contrast, 1 next to a low-contrast block, 2 for low
    flow or high curvature, 3 next to such a block, and 4 otherwise.
    """
    unclear = flow.low_flow | high_curve
    near_low_contrast, near_unclear = (
        _neighbourhood(m).any(0) for m in (flow.low_contrast, unclear)
    )
    return np.select(
        [flow.low_contrast, near_low_contrast, unclear, near_unclear], range(4), 4
    )


def upsample_to_pixels(values: np.ndarray, grey: np.ndarray) -> np.ndarray:
    """Upsample a block map to image resolution; pixels past the last full block take its value."""
    for axis in (0, 1):
        block_idx = np.minimum(
            np.arange(grey.shape[axis]) // BLOCK, values.shape[axis] - 1
        )
        values = values.take(block_idx, axis=axis)
    return values


def binarise(stack: Stack, direction: np.ndarray) -> np.ndarray:
    """Mark pixels as ridges where the mean along the ridge direction is below the local mean.

    Directional smoothing fills pores and scratches, and the adaptive threshold compensates for
    uneven finger pressure.
    """
    grey = stack.grey
    height, width, _ = grey.shape
    radius = _THRESHOLD_RADIUS
    side = 2 * _THRESHOLD_RADIUS + 1
    padded = _pad_edges(grey, radius)
    column_sums = sum(padded[r : r + height] for r in range(side))
    window_sums = sum(column_sums[:, c : c + width] for c in range(side))
    threshold = (
        window_sums.astype(np.int32) * len(_RIDGE_OFFSETS) // side**2
    ).astype(grey.dtype)

    ridges = np.zeros(grey.shape, dtype=bool)
    pixel_direction = upsample_to_pixels(direction.astype(np.int8), grey)
    for step in range(DIRECTIONS):
        angle = np.radians(step * _STEP_DEGREES)
        taps = radius + np.rint(
            np.outer(_RIDGE_OFFSETS, (np.sin(angle), np.cos(angle)))
        ).astype(int)
        ridge_sums = sum(padded[r : r + height, c : c + width] for r, c in taps)
        ridges |= (pixel_direction == step) & (ridge_sums < threshold)
    return ridges & stack.inside()
