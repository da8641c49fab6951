"""Rank/select bit vectors and compact integer encodings. All queries are vectorised over arrays."""

from collections.abc import Mapping

import numpy as np

from ridgemill.llm.kernels.chunks import lengths_to_offsets

_ONE = np.uint64(1)
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into little-endian 64-bit words, padded to allow reading one bit past the end."""
    words = np.zeros(len(bits) // 64 + 1, "<u8")
    packed = np.packbits(bits, bitorder="little")
    words.view(np.uint8)[: len(packed)] = packed
    return words


class BitVector:
    def __init__(self, words: np.ndarray):
        self._words = words
        cumulative_ones = lengths_to_offsets(np.bitwise_count(words))
        self._before = (
            64 * np.arange(len(cumulative_ones)) - cumulative_ones,
            cumulative_ones,
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        word_idx = positions >> 6
        return self._before[1][word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        word_idx = np.searchsorted(self._before[bit], ranks, side="right") - 1
        bits = self._words[word_idx] if bit else ~self._words[word_idx]
        local_rank = (ranks - self._before[bit][word_idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper = local_rank >= popcount
            shift = in_upper * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> shift).astype(half_dtype)
            local_rank = local_rank - in_upper * popcount
            offset = offset + shift
        return 64 * word_idx + offset + _SELECT_IN_BYTE[bits, local_rank]


class PackedInts:
    """Bit-packed integers from 0 to 2**56, stored at the bit width of the largest value."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._width = int(arrays["width"][0])
        data = arrays["data"]
        self._word_at_byte = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> dict[str, np.ndarray]:
        width = int(values.max(initial=0)).bit_length()
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        data = np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))
        return {"width": np.array([width]), "data": data}

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        return (
            self._word_at_byte[bit_offset >> 3] >> (bit_offset & 7)
            & (1 << self._width) - 1
        )


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode big-endian base-128 varints, returning the bytes and each value's encoded size."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    digits = np.empty((len(values), max_bytes), np.uint8)
    used = np.ones((len(values), max_bytes), bool)
    digits[:, -1], sizes = values & 127, np.ones(len(values), np.uint8)
    for column in range(max_bytes - 1):
        high_bits = values >> 7 * (max_bytes - 1 - column)
        digits[:, column], used[:, column] = (
            high_bits.astype(np.uint8) | 128,
            high_bits > 0,
        )
        sizes += used[:, column]
    return digits.ravel().compress(used.ravel()), sizes


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint32)
    has_more = np.ones(len(positions), bool)
    for shift in range(7, 63, 7):
        positions -= 1
        digits = data.take(positions, mode="wrap")
        has_more &= digits >= 128
        if not has_more.any():
            break
        if shift + 7 > 32:
            values = values.astype(np.int64, copy=False)
        values |= ((digits & 127) * has_more).astype(values.dtype) << shift
    return values
