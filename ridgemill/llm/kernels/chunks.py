"""Helpers for splitting Arrow batches into size-bounded chunks, and texts into segments."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridgemill.kernels.arrays import bounded_slices, run_starts

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Yield slices with about ``chunk_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        for row_slice in bounded_slices(lengths + _ROW_BYTES, chunk_bytes):
            yield batch[row_slice]


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Buffer rows into record batches of bounded size."""
    buffer, buffer_bytes = [], 0

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if buffer_bytes >= CHUNK_BYTES:
            yield build_batch()
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch()


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Batches]]:
    """Group by a sorted integer column, streaming each key's rows without buffering them."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, stop in pairwise([*run_starts(keys), len(keys)]):
                yield int(keys[start]), batch[start:stop]

    for key, group in groupby(iter_keyed_slices(), lambda pair: pair[0]):
        yield key, (rows for _, rows in group)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their start offsets, plus a final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts before each flagged byte, returning the segments and per-text segment offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_raw_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning words and per-text word offsets."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return parts.values.filter(is_word), offsets - n_empty_before


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each range. Empty ranges sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_values(values: pa.Array) -> np.ndarray:
    np_values = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np_values), np.uint64, len(np_values)
    )


def fibonacci_hash(keys: np.ndarray) -> np.ndarray:
    """Multiply 64-bit keys by 2**64 / golden ratio. Use the result's high bits as the hash."""
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
