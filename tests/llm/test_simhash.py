"""SimHash fingerprints match a reference implementation, and the index matches brute force."""

import random

import numpy as np
import pytest
import xxhash

from ridgemill.kernels.arrays import component_roots
from ridgemill.llm import jobs, simhash
from ridgemill.llm.kernels.simhash import close_pairs
from tests.llm.corpus import (
    make_dataframe,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows


def _compute_simhash(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def _find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(fingerprints, np.uint64)
    return np.nonzero(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    )


def _expected_rows(rows: list[tuple]) -> list[tuple]:
    doc_ids = [row[0] for row in rows]
    fingerprints = [_compute_simhash(row[1]) for row in rows]
    roots = component_roots(*_find_near_duplicate_pairs(fingerprints, 2), len(rows))

    def get_min_doc_id(root: int) -> int | None:
        return min(
            (i for i, r in zip(doc_ids, roots) if r == root and i is not None),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(root))
        for doc_id, fingerprint, root in zip(doc_ids, fingerprints, roots)
    ]


def _make_clustered_fingerprints() -> list[int]:
    """Generate random walks (1-4 bit flips per step) and a dense cluster in the low 32 bits."""
    rng, fingerprints = random.Random(3), set()
    for value in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))):
        for _ in range(25):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(32), 4)) for _ in range(400)
    }
    return sorted(fingerprints)


def test_job_matches_brute_force(spark, sample_dir):
    expected = _expected_rows(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(
        jobs.cluster_near_duplicates(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ],
    )


def test_transitive_near_duplicates_form_one_component(spark):
    rows = [(n, generate_text(8, 3000 + 2 * n)) for n in range(40)]
    expected = _expected_rows(rows)
    fingerprints = [
        fingerprint
        for _, fingerprint, component_id in expected
        if component_id == expected[20][2]
    ]
    assert (fingerprints[0] ^ fingerprints[-1]).bit_count() > 2
    components_df = simhash.find_near_duplicates(make_dataframe(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        components_df, [(doc_id, component_id) for doc_id, _, component_id in expected]
    )


def test_handles_edge_cases_and_hot_key_without_broadcasts(spark, without_broadcasts):
    rows = make_edge_case_rows() + [
        (1000 + n, generate_text(8, 5)) for n in range(1200)
    ]
    actual = simhash.find_near_duplicates(make_dataframe(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        _expected_rows(rows),
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_count_filter_matches_brute_force_pairs(max_distance):
    fingerprints = _make_clustered_fingerprints()
    values = np.array(fingerprints, np.uint64).view(np.int64)
    zeros = np.zeros(len(fingerprints), np.int64)
    blocks = close_pairs(values, zeros, zeros, max_distance)
    actual_pairs = [pair for block in blocks for pair in zip(*block)]
    assert sorted(actual_pairs) == sorted(
        zip(*_find_near_duplicate_pairs(fingerprints, max_distance))
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(0, 100), (2, 10**6), (2, 20), (3, 100)]
)
def test_sharding_preserves_connected_components(spark, max_distance, shard_size):
    fingerprints = _make_clustered_fingerprints()
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        zip(signed_fingerprints), "fingerprint long"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, shard_size
    ).collect()
    endpoints = (
        np.array([signed_fingerprints.index(edge[column]) for edge in edges], int)
        for column in "ab"
    )
    expected = component_roots(
        *_find_near_duplicate_pairs(fingerprints, max_distance), len(fingerprints)
    )
    assert component_roots(*endpoints, len(fingerprints)).tolist() == expected.tolist()


def test_deduplication_keeps_one_row_per_component(spark):
    rows = make_edge_case_rows() + [
        (900, generate_text(1, 40_000) + " and more", "web")
    ]
    docs_df = make_dataframe(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representatives = {
        (row[0], row[1])
        for row, (doc_id, _, component_id) in zip(rows, _expected_rows(rows))
        if doc_id == component_id
    }
    assert 900 not in dict(representatives) and len(representatives) == len(rows) - 6
    assert_same_rows(deduped_df.select("doc_id", "text"), representatives)


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_dataframe(spark, [])).isEmpty()
