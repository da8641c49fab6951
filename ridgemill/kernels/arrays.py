"""Index arithmetic shared by the other kernels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range indices and positions."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids],
    )


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield slices with a total cost of at most ``budget``; oversized items get their own slice."""
    cumulative_costs = np.cumsum(costs)
    start = 0
    while start < len(costs):
        limit = cumulative_costs[start] - costs[start] + budget
        stop = max(
            start + 1, int(np.searchsorted(cumulative_costs, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def run_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(sorted_keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([keys[1:] != keys[:-1] for keys in sorted_keys])
    return np.flatnonzero(is_start)


def group_offsets(sorted_groups: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.searchsorted(sorted_groups, np.arange(num_groups + 1))


def group_into_lists(
    values, sorted_groups: np.ndarray, num_groups: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        group_offsets(sorted_groups, num_groups).astype(np.int32), values
    )


def component_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
