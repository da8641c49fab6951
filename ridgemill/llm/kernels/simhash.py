"""SimHash fingerprinting of text batches, and count filtering over a sharded inverted index."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ridgemill.kernels.arrays import bounded_slices, expand_ranges
from ridgemill.llm.kernels.chunks import split_lowercase_words, raw_bytes

BYTES = 8
_SEED = 42
_PAIR_BATCH_SIZE = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Compute each text's SimHash as the bitwise majority of its shingles' XXH64 hashes."""
    words, word_offsets = split_lowercase_words(texts)
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    joined, byte_offsets = raw_bytes(pc.binary_join_element_wise(words, empty, space))
    n_words = np.diff(word_offsets)
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    text_ids, starts = expand_ranges(word_offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_size, word_offsets[1:][text_ids])

    spans = map(slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    digests = map(
        xxhash.xxh64_intdigest, map(joined.tobytes().__getitem__, spans), repeat(_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, BYTES)
    )

    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def close_pairs(
    hashes: np.ndarray, masks: np.ndarray, shards: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard entry pairs with a Hamming distance of at most ``max_distance``.

    Entries in a shard share their masked bytes. The other bytes are indexed by position and value,
    and each pair is counted once per posting list containing both entries. A differing bit affects
    only one byte, so only pairs with at most ``max_distance`` differing bytes are verified.
    """
    values = hashes.view(np.uint8).reshape(-1, BYTES)
    is_anchor = masks.view(np.uint8).reshape(-1, BYTES) != 0
    min_matches = BYTES - max_distance - is_anchor.sum(axis=1)

    entry, position = np.nonzero(~is_anchor)
    posting_keys = (shards[entry] * BYTES + position) * 256 + values[entry, position]
    order = np.argsort(posting_keys, kind="stable")
    sorted_entries = entry[order]
    next_slot = np.argsort(order) + 1
    n_remaining = (
        np.searchsorted(posting_keys[order], posting_keys, side="right") - next_slot
    )

    for batch in bounded_slices(
        np.bincount(entry, n_remaining, len(hashes)), _PAIR_BATCH_SIZE
    ):
        postings = slice(*np.searchsorted(entry, [batch.start, batch.stop]))
        posting, slot = expand_ranges(next_slot[postings], n_remaining[postings])
        pair_keys = entry[postings][posting] * len(hashes) + sorted_entries[slot]
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(
            pairs[match_counts >= min_matches[pairs // len(hashes)]], len(hashes)
        )
        is_close = (
            np.bitwise_count((hashes[left] ^ hashes[right]).view(np.uint64))
            <= max_distance
        )
        yield left[is_close], right[is_close]
