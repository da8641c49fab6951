"""Succinct data structures return the same results as the plain arrays they encode."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgemill.llm.kernels import bits
from ridgemill.llm.kernels.elias_fano import EliasFano
from ridgemill.llm.kernels.files import NewFile, map_arrays, write_arrays
from ridgemill.llm.kernels.wavelet import BLOCK_BITS, WaveletMatrix
from ridgemill.sources.folders import Location

deterministic_settings = settings(deadline=None, derandomize=True)


def integers(max_value: int) -> st.SearchStrategy:
    values = st.integers(0, max_value) | st.integers(0, min(max_value, 300))
    return st.lists(values, max_size=300).map(lambda items: np.array(items, np.int64))


@deterministic_settings
@given(integers(1))
def test_rank_and_select(values):
    vector = bits.BitVector(bits.pack_bits(values))
    assert vector.rank(np.arange(len(values) + 1)).tolist() == [0, *np.cumsum(values)]
    for bit in (0, 1):
        positions = np.flatnonzero(values == bit)
        assert (
            vector.select(bit, np.arange(len(positions))).tolist() == positions.tolist()
        )


@deterministic_settings
@given(integers(2**56))
def test_packed_integers(values):
    packed = bits.PackedInts(bits.PackedInts.encode(values))
    assert packed[np.arange(len(values))].tolist() == values.tolist()


@deterministic_settings
@given(integers(2**32 - 1))
def test_varints(values):
    data, sizes = bits.encode_varints(values)
    assert bits.decode_varints(data).tolist() == values.tolist() and sizes.sum() == len(
        data
    )


@deterministic_settings
@given(integers(2**40), integers(2**41))
def test_elias_fano_access_and_successor(values, extra_targets):
    values = np.sort(values)
    encoded = EliasFano(EliasFano.encode(values))
    targets = np.concatenate([values, values + 1, extra_targets])
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    indices, is_exact = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (70, 1), (64, 2), (5000, 256), (2 * BLOCK_BITS, 70_000)],
)
def test_wavelet_matrix(length, alphabet):
    rng = np.random.default_rng(length)
    ids = (rng.zipf(1.2, length) * 7 % alphabet).astype(np.uint32)
    matrix = WaveletMatrix(WaveletMatrix.encode(ids))
    assert np.array_equal(matrix.decode(), ids)
    positions = rng.integers(0, length, 200)
    assert np.array_equal(matrix.access(positions), ids[positions])
    bounds = np.sort([0, length, *positions])
    for token in [*ids[positions[:5]], alphabet]:
        expected = np.flatnonzero(ids == token)
        assert np.array_equal(matrix.occurrences(token), expected)
        assert np.array_equal(
            matrix.count(token, bounds), np.diff(np.searchsorted(expected, bounds))
        )


def test_skewed_ids_compress_to_near_their_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 1 << 20) % 50_000
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    planes = [
        a for name, a in WaveletMatrix.encode(ids).items() if name.startswith("plane")
    ]
    assert 8 * sum(a.nbytes for a in planes) / len(ids) < 1.15 * -(
        probs @ np.log2(probs)
    )


def test_arrays_are_written_atomically_and_memory_mapped(tmp_path):
    location = Location("file", "", str(tmp_path))
    arrays = {
        "odd": np.arange(3, dtype=np.uint8),
        "wide": np.arange(5),
        "none": np.zeros(0, bool),
    }
    write_arrays(writer := NewFile(location), arrays)
    assert not list(tmp_path.glob("[!.]*"))
    mapped = map_arrays(location, writer.publish("whole"))
    assert all(np.array_equal(mapped[name], array) for name, array in arrays.items())
    assert mapped["wide"].flags.aligned and not mapped["wide"].flags.owndata
