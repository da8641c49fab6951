"""A wavelet matrix over one shard of token ids (Claude, Navarro and Ordóñez, 2015).

Ids are mapped to codes by frequency rank. Plane l stores bit l of every code, most significant
first, after stably partitioning the codes by each preceding bit. The upper planes are therefore
mostly zeros and compress well. Planes are block-compressed, and queries decompress only the blocks
they access.
"""

from collections.abc import Callable, Mapping

import numpy as np
import zstandard

from ridgemill.llm.kernels.bits import BitVector, pack_bits
from ridgemill.llm.kernels.chunks import lengths_to_offsets
from ridgemill.llm.kernels.files import select_by_prefix, add_key_prefix

BLOCK_BITS = 1 << 18


class _BitPlane:
    """A block-compressed bit vector that stores the number of set bits before each block."""

    def __init__(self, arrays: Mapping[str, np.ndarray], length: int):
        self._frames = arrays["frames"]
        self._offsets = arrays["offsets"]
        ones = arrays["ones"]
        self._before = BLOCK_BITS * np.arange(len(ones)) - ones, ones
        self._length, self._inflated = length, {}
        self.zeros = length - int(ones[-1])

    @staticmethod
    def encode(bits: np.ndarray) -> dict[str, np.ndarray]:
        words = pack_bits(bits)
        compressor = zstandard.ZstdCompressor(1, write_checksum=True)
        blocks = np.split(words, range(BLOCK_BITS // 64, len(words), BLOCK_BITS // 64))
        frames = [compressor.compress(block.tobytes()) for block in blocks]
        return {
            "frames": np.frombuffer(b"".join(frames), np.uint8),
            "offsets": lengths_to_offsets([len(frame) for frame in frames]),
            "ones": lengths_to_offsets(
                [np.bitwise_count(block).sum() for block in blocks]
            ),
        }

    def _inflate(self, block: int) -> bytes:
        return zstandard.decompress(
            self._frames[self._offsets[block] : self._offsets[block + 1]]
        )

    def _ask(
        self, blocks: np.ndarray, arguments: np.ndarray, query_fn: Callable
    ) -> np.ndarray:
        results = np.empty(len(blocks), np.int64)
        for block in np.unique(blocks):
            if block not in self._inflated:
                self._inflated[block] = BitVector(
                    np.frombuffer(self._inflate(block), "<u8")
                )
            in_block = blocks == block
            results[in_block] = query_fn(self._inflated[block], arguments[in_block])
        return results

    def bits(self) -> np.ndarray:
        data = np.frombuffer(
            b"".join(map(self._inflate, range(len(self._offsets) - 1))), np.uint8
        )
        return np.unpackbits(data, count=self._length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._ask(*np.divmod(positions, BLOCK_BITS), BitVector.get)

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next plane using a rank query."""
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ones = self._before[1][blocks] + self._ask(blocks, bit_offsets, BitVector.rank)
        return np.where(bits, self.zeros + ones, positions - ones)

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this plane using a select query."""
        ranks = positions - bit * self.zeros
        blocks = np.searchsorted(self._before[bit], ranks, side="right") - 1
        ranks = ranks - self._before[bit][blocks]
        return blocks * BLOCK_BITS + self._ask(
            blocks, ranks, lambda v, r: v.select(bit, r)
        )


class WaveletMatrix:
    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.length = int(arrays["length"][0])
        self._alphabet = arrays["alphabet"]
        self._planes = {
            shift: _BitPlane(select_by_prefix(f"plane{shift}", arrays), self.length)
            for shift in reversed(range((len(self._alphabet) - 1).bit_length()))
        }

    @staticmethod
    def encode(ids: np.ndarray) -> dict[str, np.ndarray]:
        counts = np.bincount(ids)
        by_frequency = np.argsort(-counts, kind="stable")
        alphabet = by_frequency[: np.count_nonzero(counts)].astype("<u4")
        codes = np.argsort(by_frequency).astype(np.min_scalar_type(len(counts)))[ids]
        arrays = {"length": np.array([len(ids)]), "alphabet": alphabet}
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            arrays |= add_key_prefix(f"plane{shift}", _BitPlane.encode(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return arrays

    def decode(self) -> np.ndarray:
        """Decode all token ids by reversing the partitioning, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in reversed(self._planes.items()):
            bits, merged = plane.bits(), np.empty_like(codes)
            merged[np.flatnonzero(~bits)] = codes[: plane.zeros]
            merged[np.flatnonzero(bits)] = codes[plane.zeros :] | 1 << shift
            codes = merged
        return self._alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for shift, plane in self._planes.items():
            bits = plane.get(positions)
            codes = codes | bits << shift
            positions = plane.down(bits, positions)
        return self._alphabet[codes]

    def _descend(self, token_id: int, positions: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the token's code and the positions mapped into its run after the last plane."""
        matches = np.flatnonzero(self._alphabet == token_id)
        if not len(matches):
            return 0, np.zeros_like(positions)
        code = int(matches[0])
        for shift, plane in self._planes.items():
            positions = plane.down(code >> shift & 1, positions)
        return code, positions

    def count(self, token_id: int, bounds: np.ndarray) -> np.ndarray:
        """Count occurrences of a token id between each pair of consecutive ``bounds``."""
        return np.diff(self._descend(token_id, bounds)[1])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        code, run_bounds = self._descend(token_id, np.array([0, self.length]))
        positions = np.arange(*run_bounds)
        for shift, plane in reversed(self._planes.items()):
            positions = plane.up(code >> shift & 1, positions)
        return positions
