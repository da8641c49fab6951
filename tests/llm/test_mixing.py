"""Targets, quotas and spans match reference water-filling and sequential block allocation."""

from collections import Counter, defaultdict

import pytest

from ridgemill.llm import jobs, mixing
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_tuples

BLOCK, SHARD = 16, 50


def _compute_source_sizes(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    return {
        source: sizes[source] for source in sorted(sizes, key=lambda s: (s is None, s))
    }


def _compute_target_sizes(sizes: dict) -> dict:
    weights = {
        source: (5, 2, 1)[source_no % 3] for source_no, source in enumerate(sizes)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        rate = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 2.0 * sizes[s]
            for s, weight in uncapped_weights.items()
            if rate * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped_targets.get(source, rate * weight)
                for source, weight in weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    sources = ["web", "web", "web", "Books", "ärchive", "zines", None]
    synthetic_rows = [
        (1000 + n, generate_text(n, 20 + n * 7 % 90), sources[n % 7])
        for n in range(600)
    ]
    return make_edge_case_rows() + synthetic_rows + [(3000, " ", "blank")]


@pytest.fixture(scope="module")
def mix(spark, rows) -> mixing.Mix:
    return mixing.plan_mix(make_dataframe(spark, rows), (5, 2, 1), 1.5, 2, BLOCK, SHARD)


def test_quotas_match_sequential_block_allocation(rows, mix):
    sizes = _compute_source_sizes(rows)
    targets = list(_compute_target_sizes(sizes).values())
    capacities = [2 * size for size in sizes.values()]
    allocated, expected = Counter(), Counter()
    for block_no in range(round(sum(targets) / BLOCK)):
        eligible = [
            source_no
            for source_no, capacity in enumerate(capacities)
            if allocated[source_no] * BLOCK < capacity
        ]
        selected = max(
            eligible,
            key=lambda source_no: targets[source_no] / (2 * allocated[source_no] + 1),
        )
        allocated[selected] += 1
        expected[block_no // SHARD, selected] += 1
    quotas_df = mix.quotas.select("shard", "source_no", "quota")
    assert_same_rows(quotas_df, [(*key, quota) for key, quota in expected.items()])


def test_spans_fill_quotas_without_overlap(mix):
    word_counts = Counter()
    end_offsets = defaultdict(int)
    for span in mix.spans.orderBy("first_word").collect():
        copy_key = span.source_no, span.start, span.epoch
        assert (
            span.first_word == end_offsets[copy_key]
            and span.first_word + span.n_words <= span.size
        )
        end_offsets[copy_key] += span.n_words
        word_counts[span.shard, span.source_no] += span.n_words
    underfilled = [
        q
        for q in mix.quotas.collect()
        if word_counts[q.shard, q.source_no] != q.quota * BLOCK
    ]
    # Only the last block of an exhausted source can be partial.
    assert len({quota.source_no for quota in underfilled}) == len(underfilled)
    assert all(
        0 < q.quota * BLOCK - word_counts[q.shard, q.source_no] < BLOCK
        for q in underfilled
    )


def _assert_valid_sample(
    sampled_rows: list, rows: list[tuple], block_words: int
) -> None:
    sizes = _compute_source_sizes(rows)
    targets = _compute_target_sizes(sizes)
    sampled_words = Counter()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in sampled_rows],
        [
            (doc_id, len(split_words(text)), sizes[source], targets[source])
            for doc_id, text, source in rows
        ],
    )
    for row in sampled_rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 2 * block_words
        for source, target in targets.items()
    )
    partial_doc_sources = [
        row.source for row in sampled_rows if row.size and row.taken % row.size
    ]
    assert len(partial_doc_sources) == len(set(partial_doc_sources))


def test_sample_meets_targets_with_edge_case_rows(rows, mix):
    _assert_valid_sample(mix.taken().collect(), rows, BLOCK)


def test_job_meets_source_targets(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    _assert_valid_sample(
        jobs.mix_sources(spark, sample_dir).collect(), rows, block_words=6
    )


def test_tiny_corpus_meets_targets_within_tolerance(spark):
    rows = [(n, generate_text(n, 3 + n), "abcd"[n % 4]) for n in range(9)]
    _assert_valid_sample(
        jobs.plan_training_mix(make_dataframe(spark, rows)).taken().collect(),
        rows,
        block_words=1,
    )


def test_sample_depends_on_seed_not_row_order_or_partitioning(
    spark, rows, mix, without_broadcasts
):
    def sample_with_seed(seed: int) -> list[tuple]:
        docs_df = make_dataframe(spark, rows[::-1]).repartition(5)
        return to_sorted_tuples(
            mixing.plan_mix(docs_df, (5, 2, 1), 1.5, 2, BLOCK, SHARD, seed).taken()
        )

    assert to_sorted_tuples(mix.taken()) == sample_with_seed(0) != sample_with_seed(1)


def test_resampling_repeats_whole_documents(spark, rows, mix):
    docs_df = make_dataframe(spark, rows)
    resampled_df = mixing.resample_documents(docs_df, mix)
    assert resampled_df.columns == docs_df.columns
    actual_copies = Counter(
        to_sorted_tuples(resampled_df.select("doc_id", "text", "source"))
    )
    assert set(actual_copies) <= set(rows)
    expected_copies = {
        row.doc_id: int(row.taken / max(row.size, 1) + 0.5)
        for row in mix.taken().collect()
    }
    assert all(
        actual_copies[row] == expected_copies[row[0]]
        for row in rows[len(make_edge_case_rows()) :]
    )


def test_named_weights_exclude_unlisted_sources(spark, rows):
    mix = mixing.plan_mix(
        make_dataframe(spark, rows), {"web": 3, None: 1}, budget=0.1, block_words=4
    )
    sampled_words = dict(mix.taken().groupBy("source").sum("taken").collect())
    assert sampled_words.pop("web") / sampled_words.pop(None) == pytest.approx(
        3, rel=0.01
    )
    assert set(sampled_words.values()) == {0}


@pytest.mark.parametrize("blank", [[], [(1, None, None), (2, "", "web")]])
def test_samples_nothing_from_empty_or_blank_input(spark, blank):
    sampled_df = jobs.plan_training_mix(make_dataframe(spark, blank)).taken()
    assert_same_rows(
        sampled_df.select("doc_id", "target", "taken"),
        [(row[0], 0.0, 0) for row in blank],
    )
