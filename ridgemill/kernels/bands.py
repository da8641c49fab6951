"""MinHash LSH bands: index keys for finding candidate matches without an exhaustive search.

A fingerprint is represented as a set of quantised edges. Each band combines three MinHash values,
so two fingerprints share a given band with probability equal to the cube of their Jaccard
similarity, regardless of edge count. Non-mated pairs have about a tenth of the similarity of mated
pairs, so they rarely share two bands.
"""

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridgemill.kernels.arrays import group_offsets
from ridgemill.kernels.edges import LENGTH_CLASSES, Edges

MIN_SHARED_BANDS = 2

_ORDERS_PER_BAND = 3
_RANK_BITS = 15
_MAX_BANDS = 20_000


class BandIndex(NamedTuple):
    """LSH index parameters: the angle quantisation step and the number of bands per template."""

    angle_step: int
    bands: int

    @staticmethod
    def finding(similarity: float, recall: float, angle_step: int) -> "BandIndex":
        """Return the smallest index that achieves ``recall`` for pairs of the given similarity."""
        prob = similarity**_ORDERS_PER_BAND
        for bands in count(MIN_SHARED_BANDS):
            if (1 - prob) ** bands + bands * prob * (1 - prob) ** (
                bands - 1
            ) <= 1 - recall:
                return BandIndex(angle_step, bands)
            if bands == _MAX_BANDS:
                raise ValueError(
                    "so low a threshold or so high a recall needs a full match"
                )

    def orders(self) -> np.ndarray:
        """Generate random ranks for every possible edge, seeded to be identical in every task."""
        shape = (
            LENGTH_CLASSES * (360 // self.angle_step) ** 2,
            self.bands * _ORDERS_PER_BAND,
        )
        return np.random.default_rng(0).integers(
            1 << _RANK_BITS, size=shape, dtype=np.uint16
        )

    def keys_of(self, edges: Edges, ranks: np.ndarray) -> pa.Array:
        """Compute each template's band keys, with the band number in the high bits."""
        num_bins = 360 // self.angle_step
        bin_a = edges.angle_a // self.angle_step
        bin_b = edges.angle_b // self.angle_step
        features = (
            edges.length_class.astype(np.int64) * num_bins + bin_a
        ) * num_bins + bin_b
        signatures = np.empty((edges.templates, ranks.shape[1]), np.uint16)
        for i, (start, stop) in enumerate(
            pairwise(group_offsets(edges.owner, len(signatures)))
        ):
            signatures[i] = ranks[features[start:stop]].min(
                axis=0, initial=(1 << _RANK_BITS) - 1
            )
        keys = np.arange(self.bands)
        for minhashes in np.split(signatures, _ORDERS_PER_BAND, axis=1):
            keys = keys << _RANK_BITS | minhashes
        offsets = np.arange(edges.templates + 1, dtype=np.int32) * self.bands
        return pa.ListArray.from_arrays(offsets, keys.ravel())
