"""Token counts and token shards match the tokenizers library's output for unsplit texts."""

import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridgemill.llm import jobs
from ridgemill.llm.kernels.pretokens import LengthTable, PieceEncoder
from ridgemill.llm.token_counts import count_tokens
from ridgemill.llm.token_shards import TokenShards, write_token_shards
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    plan_matches,
    generate_text,
    read_rows,
    tokenizer_path,
)
from tests.support import assert_same_rows

WORDS = jobs.TRAINING_TOKENIZER
BYTES = jobs.COUNTING_TOKENIZER
_EDGE_CASE_CHARS = [*" \n\t\r.,!?'sStJZé1(<|", " ", "\u0085", " ", "　", "́", "̌"]
_EDGE_CASE_CHARS += [
    "\x1c",
    *"Σİぁàíß×÷É",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def _make_encoder(name: str) -> PieceEncoder:
    return PieceEncoder(_load_tokenizer(name).to_str(), cache_pieces=64)


def _expected_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_CHARS), max_size=30).map("".join)
        | st.text()
    )
)
def test_piece_encoding_matches_full_text_encoding(name, texts):
    ids, bounds = _make_encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])]
    assert actual == [_expected_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_characters_at_split_boundaries_encode_correctly(name):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x20000, 31),
    ]
    texts = [f"a{c} J{c}. {c}\n\n{c}  É{c}#" for c in map(chr, code_points)]
    ids, _ = _make_encoder(name).encode(pa.array(texts))
    assert ids.tolist() == [
        token for text in texts for token in _expected_token_ids(name, text)
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    spec = json.loads(_load_tokenizer(BYTES).to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    ids, _ = PieceEncoder(json.dumps(spec)).encode(pa.array([generate_text(1)]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(json.dumps(spec)).encode(generate_text(1)).ids
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_length_table_finds_only_stored_pieces(size):
    pieces = pa.array(
        [b"piece %d" % number for number in range(1000)], pa.large_binary()
    )
    table = LengthTable(LengthTable.encode(pieces[:size], np.arange(size)))
    assert table.look_up(pieces).tolist() == [*range(size)] + [-1] * (1000 - size)


@pytest.mark.parametrize("table_pieces", [0, 50, 1 << 18])
def test_edge_case_counts_are_independent_of_length_table_size(spark, table_pieces):
    counts = count_tokens(
        make_dataframe(spark, make_edge_case_rows()),
        tokenizer_path(BYTES),
        table_pieces,
    )
    expected = [
        (i, len((t or "").encode()), len(_expected_token_ids(BYTES, t)))
        for i, t, _ in make_edge_case_rows()
    ]
    assert_same_rows(counts, expected)


def test_length_table_pieces_are_selected_from_all_texts(spark, monkeypatch):
    selected_pieces = []
    original_encode = LengthTable.encode

    def encode_spy(pieces, lengths):
        selected_pieces.extend(pieces.to_pylist())
        return original_encode(pieces, lengths)

    monkeypatch.setattr(LengthTable, "encode", encode_spy)
    words = [f" q{letter}" for letter in "abcdefghijklmnopqrst"]
    texts = [word * 50 for word in words] + [f" {n}" for n in range(40_000)]
    count_tokens(
        make_dataframe(spark, list(enumerate(texts))), tokenizer_path(BYTES), len(words)
    )
    assert sorted(selected_pieces) == [word.encode() for word in words]


def test_count_document_tokens_is_exact_and_avoids_shuffle(spark, sample_dir):
    counts = jobs.count_document_tokens(spark, sample_dir)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    lengths = [
        (i, len(text.encode()), len(_expected_token_ids(BYTES, text)))
        for i, text in rows
    ]
    assert_same_rows(counts, [(*row, row[2] > 512) for row in lengths])
    assert not plan_matches(counts, "Exchange")


def test_tokenize_documents_round_trips_every_document(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = [
        np.array(_expected_token_ids(WORDS, text) + [1], "<u4") for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (r[0], s, len(ids), zlib.crc32(ids)) for r, s, ids in zip(rows, starts, encoded)
    ]
    assert_same_rows(jobs.tokenize_documents(spark, sample_dir), expected)


@pytest.fixture(scope="module")
def shard_dir(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("shards"))
    write_token_shards(
        make_dataframe(spark, make_edge_case_rows()),
        path,
        tokenizer_path(WORDS),
        1,
        shard_tokens=500,
    )
    return path


@pytest.fixture(scope="module")
def stream(spark, shard_dir) -> list[tuple]:
    """Return (position, token ID, document ID, offset in document) for every token."""
    return [
        (row.start + offset, token, row.doc_id, offset)
        for row in TokenShards(spark, shard_dir).documents().orderBy("start").collect()
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]


def test_edge_case_rows_form_contiguous_stream_sorted_by_doc_id(
    spark, shard_dir, stream
):
    shards = TokenShards(spark, shard_dir)
    expected = [
        (i, np.array(_expected_token_ids(WORDS, t) + [1], "<u4").tobytes())
        for i, t, _ in make_edge_case_rows()
    ]
    assert_same_rows(shards.documents().select("doc_id", "ids"), expected)
    assert [position for position, *_ in stream] == list(range(len(stream)))
    sort_keys = [(doc_id is not None, doc_id or 0) for _, _, doc_id, _ in stream]
    assert sort_keys == sorted(sort_keys)
    assert 3 < shards.shards.count() == len(list(Path(shard_dir, "tokens").iterdir()))


def test_shards_support_access_rank_and_select(spark, shard_dir, stream):
    shards, (token,), absent_token = (
        TokenShards(spark, shard_dir),
        _expected_token_ids(WORDS, "the"),
        49_000,
    )
    occurrences = [
        (position, i, offset) for position, t, i, offset in stream if t == token
    ]
    assert_same_rows(shards.occurrences(token), occurrences)
    assert shards.occurrences(absent_token).isEmpty()

    counts = (
        shards.counts([token, absent_token])
        .groupBy("doc_id", "token_id")
        .sum("occurrences")
    )
    doc_ids = [doc_id for _, doc_id, _ in occurrences]
    assert_same_rows(
        counts, [(doc_id, token, doc_ids.count(doc_id)) for doc_id in set(doc_ids)]
    )

    positions_df = spark.range(-37, len(stream) + 100, 37).toDF("position")
    assert_same_rows(
        shards.tokens_at(positions_df), [entry[:2] for entry in stream[::37]]
    )


def test_empty_input_returns_no_rows(spark, out_dir):
    assert count_tokens(make_dataframe(spark, []), tokenizer_path(BYTES)).isEmpty()
    assert jobs.encode_and_verify(make_dataframe(spark, []), out_dir).isEmpty()
