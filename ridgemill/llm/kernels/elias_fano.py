"""Elias-Fano encoding of a non-decreasing integer sequence.

The low bits of each value are bit-packed, and the high bits are gap-encoded in a bit vector.
This takes about 2 + log2(max / length) bits per value and can be searched without decoding.
"""

from collections.abc import Mapping

import numpy as np

from ridgemill.llm.kernels.bits import BitVector, PackedInts, pack_bits
from ridgemill.llm.kernels.files import select_by_prefix, add_key_prefix


class EliasFano:
    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._low_bits, self._beyond = arrays["shape"].tolist()
        self._low = PackedInts(select_by_prefix("low", arrays))
        self._high = BitVector(arrays["high"])

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        universe_size = int(values.max(initial=0)) + 1
        low_bits = max((universe_size // max(len(values), 1)).bit_length() - 1, 0)
        # Unary-encode each high-bits bucket as a zero followed by a one per value in the bucket.
        high = np.zeros(len(values) + (universe_size >> low_bits) + 2, bool)
        high[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        low = add_key_prefix("low", PackedInts.encode(values & (1 << low_bits) - 1))
        return {
            "shape": np.array([low_bits, universe_size]),
            "high": pack_bits(high),
        } | low

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._high.select(1, indexes) - indexes - 1
        ) << self._low_bits | self._low[indexes]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high, low = np.divmod(np.minimum(targets, self._beyond), 1 << self._low_bits)
        left, bucket_end = (
            self._high.select(0, bucket) - bucket for bucket in (high, high + 1)
        )
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            too_low = self._low[middle] < low[active]
            left[active] = np.where(too_low, middle + 1, left[active])
            right[active] = np.where(too_low, right[active], middle)
            active = active.compress(left[active] < right[active])
        return left, (left < bucket_end) & (self._low[left] == low)
