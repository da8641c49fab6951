"""Cached tokenization that splits texts into pieces and tokenizes each distinct piece once.

A BPE tokenizer splits a text into pre-tokens and never merges across them. This module splits only
at guaranteed pre-token boundaries, so concatenating the pieces' token ids gives the token ids of
the full text. Most pieces are a single pre-token; a few, such as "(12", contain several.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ridgemill.llm.kernels.chunks import (
    split_before,
    from_raw_bytes,
    hash_values,
    raw_bytes,
)

MAX_CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 64
_PIECE_BATCH_SIZE = 1024

# Split pattern and normalisers of word-level BPE tokenizers that drop whitespace and fold case.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# All non-ASCII characters classified as whitespace in any Unicode version.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
]
_UNICODE_SPACES += [0x3000]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(codepoint).encode()[-2:]) for codepoint in _UNICODE_SPACES
]
_LATIN_LETTERS = [
    int.from_bytes(chr(p).encode()) for p in range(0xC0, 0x100) if chr(p).isalpha()
]
_LATIN_LEAD_BYTE = 0xC3

# A piece containing only Latin letters is a single pre-token.
_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def _has_word_pretokenizer(spec: dict) -> bool:
    split, *other_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and split.get("pattern") == {"Regex": _WORD_PATTERN}
        and (split["behavior"], split["invert"]) == ("Removed", True)
        and [(step["type"], step.get("add_prefix_space")) for step in other_steps]
        == [("ByteLevel", False)]
    )


def _has_byte_level_pretokenizer(spec: dict) -> bool:
    split = spec["pre_tokenizer"] or {}
    is_plain = split.get("use_regex") and not split.get("add_prefix_space")
    return (
        spec["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and bool(is_plain)
    )


def _normalise_bytes(data: np.ndarray) -> np.ndarray:
    """Replace line feeds with spaces, and lowercase A-Z after a space.

    A letter is left unchanged if a combining mark may follow it.
    """
    data, next_bytes = data + (data == 10) * np.uint8(22), np.roll(data, -1)
    is_initial = (data - 65 < 26) & (np.roll(data, 1) == 32)
    return data + (
        is_initial & ((next_bytes < 128) | (next_bytes == _LATIN_LEAD_BYTE))
    ) * np.uint8(32)


def _is_standalone_token(added: dict) -> bool:
    """Return whether an added token is matched verbatim and never within or across words."""
    flags = ("lstrip", "rstrip", "single_word", "normalized")
    content = added["content"]
    return not (
        any(map(added.get, flags)) or content[0].isalpha() or min(content) <= " "
    )


def _make_tokenize_fn(
    definition: str, use_fast_path: bool, normalise_words: bool
) -> Callable[[bytes], bytes]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def tokenize(piece: bytes) -> bytes:
        # Plain words can skip the normaliser and pre-tokenizer, which dominate the runtime.
        if use_fast_path and _WORD.fullmatch(piece):
            word = (
                piece.lstrip().decode().lower().encode() if normalise_words else piece
            )
            tokens = model.tokenize(charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0])
            return array("I", [token.id for token in tokens]).tobytes()
        texts = [piece.decode(errors="replace")]
        (encoding,) = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    return tokenize


class _PieceCache(dict):
    """Token id cache for short pieces. Eviction is LIFO because frequent pieces appear early."""

    def __init__(self, tokenize: Callable[[bytes], bytes], capacity: int):
        super().__init__()
        self._tokenize = tokenize
        self._capacity = capacity

    def __missing__(self, piece: bytes) -> bytes:
        ids = self._tokenize(piece)
        if len(self) >= self._capacity:
            for _ in range(len(self) // 8 + 1):
                self.popitem()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


class PieceEncoder:
    """A tokenizer with a bounded cache of token ids per piece, stored as little-endian uint32.

    Unless the tokenizer uses one of the two supported pre-tokenizers, each text is a single piece.
    """

    def __init__(self, definition: str, cache_pieces: int = MAX_CACHED_PIECES):
        spec = json.loads(definition)
        reserved = "".join(token["content"] for token in spec["added_tokens"]).encode()
        is_supported = _has_word_pretokenizer(spec) or _has_byte_level_pretokenizer(
            spec
        )
        self._can_cut = is_supported and all(
            map(_is_standalone_token, spec["added_tokens"])
        )
        self._marks = [byte for byte in b".,;:!?#$%&*)" if byte not in reserved]
        self._by_word = self._can_cut and _has_word_pretokenizer(spec)
        self._cache = _PieceCache(
            _make_tokenize_fn(definition, self._can_cut, self._by_word), cache_pieces
        )

    def cut(self, texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Split texts and return the flattened pieces with each text's starting offset.

        A piece starts at a run of whitespace, or at punctuation following a Latin letter.
        """
        data, offsets = raw_bytes(texts)
        if self._by_word:
            data = _normalise_bytes(data)
        is_start = np.zeros(len(data), bool)
        if self._can_cut:
            previous, current = data[:-1], data[1:]
            is_space = (current == 32) | (current == 10)
            is_punct = np.logical_or.reduce([current == value for value in self._marks])
            is_start[1:] = is_space & (previous > 32) | is_punct & (
                (previous | 32) - 97 < 26
            )
            multibyte_ends = np.flatnonzero((is_space | is_punct) & (previous > 127))
            suffixes = (
                data[multibyte_ends - 1].astype(np.uint16) << 8 | data[multibyte_ends]
            )
            ends_word = is_space[multibyte_ends] & ~np.isin(
                suffixes, _UNICODE_SPACE_SUFFIXES
            )
            is_start[multibyte_ends + 1] = ends_word | np.isin(suffixes, _LATIN_LETTERS)
        return split_before(data, offsets, is_start)

    def encode_pieces(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids for each of the given distinct pieces."""
        batches = [pa.array([], pa.large_binary())]
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            keys = pieces.slice(start, _PIECE_BATCH_SIZE).to_numpy(zero_copy_only=False)
            batches.append(
                pa.array(list(map(self._cache.__getitem__, keys)), pa.large_binary())
            )
        return pa.concat_arrays(batches)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's starting offset."""
        pieces, piece_offsets = self.cut(texts)
        encoded = pieces.dictionary_encode()
        data, offsets = raw_bytes(
            self.encode_pieces(encoded.dictionary).take(encoded.indices)
        )
        return data.view("<u4"), offsets[piece_offsets] // 4


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(broadcast: Broadcast) -> PieceEncoder:
    """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
    state = broadcast.value
    if "encoder" not in state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["encoder"] = PieceEncoder(state["definition"])
    return state["encoder"]


class LengthTable:
    """An open-addressing hash table mapping pieces to token counts, stored in four flat arrays."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._slots = arrays["slots"]
        self._lengths = arrays["lengths"]
        self._pieces = from_raw_bytes(arrays["data"], arrays["offsets"])

    @staticmethod
    def encode(pieces: pa.Array, lengths: np.ndarray) -> dict[str, np.ndarray]:
        slots = np.full(2 * len(pieces) + 1, -1, np.int32)
        pending = np.arange(len(pieces))
        probes = hash_values(pieces) % len(slots)
        while len(pending):
            free = slots[probes] < 0
            slots[probes[free]] = pending[free]
            collided = slots[probes] != pending
            pending = pending[collided]
            probes = (probes[collided] + 1) % len(slots)
        data, offsets = raw_bytes(pieces)
        downcast = {
            "offsets": offsets.astype(np.uint32),
            "lengths": lengths.astype(np.uint16),
        }
        return {"slots": slots, "data": data.copy()} | downcast

    def look_up(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return each piece's token count, or -1 if it isn't in the table."""
        lengths = np.full(len(pieces), -1)
        pending = np.arange(len(pieces))
        probes = hash_values(pieces) % len(self._slots)
        while len(pending):
            occupied = self._slots[probes] >= 0
            pending = pending[occupied]
            probes = probes[occupied]
            entries = self._slots[probes]
            matched = np.asarray(
                pc.equal(self._pieces.take(entries), pieces.take(pending)), bool
            )
            lengths[pending[matched]] = self._lengths[entries[matched]]
            pending = pending[~matched]
            probes = (probes[~matched] + 1) % len(self._slots)
        return lengths
