"""Scores from the sharded tries match a Counter-based reference n-gram model."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from ridgemill.llm import jobs, ngram_model
from ridgemill.llm.kernels.trie import FIRST_WORD, STEPS_PER_DECADE, Smoothing, Trie
from ridgemill.llm.ngram_model import NgramModel, train_ngram_model
from tests.llm.corpus import (
    make_dataframe,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples

START, END, UNSEEN = " start", " end", " unseen"


class ReferenceNgramModel:
    def __init__(self, texts: list, bigram_prior: float, trigram_prior: float):
        self.words = Counter(
            word for text in texts for word in [*split_lowercase_words(text), END]
        )
        self.mass = self.words.total() + len(self.words) + 1
        self.unigrams = {
            word: (count + 1) / self.mass for word, count in self.words.items()
        }
        self.unigrams[UNSEEN] = 1 / self.mass
        self.priors = (bigram_prior, trigram_prior)
        self.seen = Counter()
        self.followed = Counter()
        for u, v, w in (trigram for text in texts for trigram in self.trigrams(text)):
            self.seen.update([(v, w), (u, v, w)] if u else [(v, w)])
            self.followed.update([v, (u, v)] if u else [v])

    def trigrams(self, text: str | None) -> list[tuple]:
        tokens = [
            word if word in self.unigrams else UNSEEN
            for word in split_lowercase_words(text)
        ]
        padded = [None, START, *tokens, END]
        return list(zip(padded, padded[1:], padded[2:]))

    def bigram(self, v: str, w: str) -> float:
        prior = self.priors[0]
        return (self.seen[v, w] + prior * self.unigrams[w]) / (self.followed[v] + prior)

    def trigram(self, u: str | None, v: str, w: str) -> float:
        prior = self.priors[1]
        return (self.seen[u, v, w] + prior * self.bigram(v, w)) / (
            self.followed[u, v] + prior
        )

    def quantised(self, u: str | None, v: str, w: str) -> float:
        """Return the trigram log10 probability with each of its three stored factors floored."""
        prior = self.priors[1]
        bigram_prob = self.bigram(v, w)
        factors = [
            1 + self.seen[u, v, w] / (prior * bigram_prob),
            prior / (self.followed[u, v] + prior),
        ]
        factors += [bigram_prob] if self.seen[v, w] else []
        quantised_sum = sum(
            math.floor(math.log10(f) * STEPS_PER_DECADE + 1e-9) for f in factors
        )
        log_prob = quantised_sum / STEPS_PER_DECADE + (
            0 if self.seen[v, w] else math.log10(bigram_prob)
        )
        assert (
            -1e-9 < math.log10(self.trigram(u, v, w)) - log_prob <= 3 / STEPS_PER_DECADE
        )
        return log_prob

    def check(self, scored_rows: list, rows: list[tuple]) -> None:
        def compute_expected_row(doc_id: int | None, text: str | None, *_) -> tuple:
            counts = [self.words[word] for word in [*split_lowercase_words(text), END]]
            base_score = math.fsum(
                math.log10((count + 1) / self.mass) for count in counts
            )
            score = math.fsum(
                self.quantised(*trigram) for trigram in self.trigrams(text)
            )
            return str(doc_id), len(counts), sum(map(bool, counts)), base_score, score

        expected = sorted(compute_expected_row(*row) for row in rows)
        columns = "n_tokens", "n_known", "base_score", "score"
        actual = sorted(
            (str(row.doc_id), *(row[name] for name in columns)) for row in scored_rows
        )
        assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
        assert [row[4] for row in actual] == pytest.approx(
            [row[4] for row in expected], rel=1e-6
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceNgramModel([generate_text(n) for n in range(5)], 7.0, 3.0)
    for u, v, _ in [*reference.trigrams(generate_text(0))[:6], ("the", "the", None)]:
        assert math.fsum(
            reference.trigram(u, v, w) for w in reference.unigrams
        ) == pytest.approx(1)


def test_sharded_model_handles_edge_cases_and_rare_words(
    spark, out_dir, without_broadcasts
):
    train_rows = make_edge_case_rows() + [(700, "of the " * 3000)]
    rows = (
        train_rows
        + [(800 + n, generate_text(50 + n)) for n in range(5)]
        + [(900, "never seen")]
    )
    train_ngram_model(
        make_dataframe(spark, train_rows),
        out_dir,
        200,
        500,
        bigram_prior=7,
        trigram_prior=3,
    )
    model = NgramModel.load(spark, out_dir)
    assert len(list(Path(out_dir).rglob("*.trie"))) == model.design.n_shards > 80
    reference = ReferenceNgramModel([row[1] for row in train_rows], 7, 3)
    assert 100 < len(model._frequent.value) <= 200 < len(reference.words)
    reference.check(model.score(make_dataframe(spark, rows)).collect(), rows)


@pytest.mark.parametrize("rows_per_batch", [3, 10_000])
def test_scoring_during_training_gives_same_tries_and_scores(
    spark, configure, tmp_path, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    docs_df = make_dataframe(
        spark,
        make_edge_case_rows() + [(700, "of the " * 3000), (None, None), (700, "")],
    )
    baseline_model = train_ngram_model(
        docs_df.select("text"), tmp_path / "apart", 200, 4000
    )
    model_with_scores = train_ngram_model(
        docs_df, tmp_path / "at_once", 200, 4000, with_scores=True
    )

    def read_tries(subdir: str) -> dict[str, bytes]:
        return {
            path.name: path.read_bytes() for path in (tmp_path / subdir).rglob("*.trie")
        }

    assert read_tries("at_once") == read_tries("apart") and len(read_tries("apart")) > 8
    assert to_sorted_tuples(model_with_scores.training_scores) == to_sorted_tuples(
        baseline_model.score(docs_df)
    )


def test_hot_shard_mask_isolates_skew_from_frequent_bigram():
    random_ids = np.random.default_rng(0).integers(0, 5000, 80_000)
    ids = np.concatenate([random_ids, np.tile([1, 2], 10_000)]) + FIRST_WORD
    _, shards = ngram_model._shard_trigrams(ngram_model._trigrams(ids), 100)
    non_hot_shard_sizes = np.bincount(shards[~ngram_model._hot_shard_mask(shards, 100)])
    assert non_hot_shard_sizes.max() <= 2 * len(
        ids
    ) / 100 and non_hot_shard_sizes.sum() > 0.95 * len(random_ids)


def test_job_encodes_each_text_once(spark, tmp_path, monkeypatch):
    rows = make_edge_case_rows() + [(None, None), (None, generate_text(3))]
    make_dataframe(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    original_encode = NgramModel._encode
    row_counts = []

    def encode_spy(model: NgramModel, texts_df):
        row_counts.append(texts_df.count())
        return original_encode(model, texts_df)

    monkeypatch.setattr(NgramModel, "_encode", encode_spy)
    assert (
        jobs.score_with_ngrams(spark, str(tmp_path)).count()
        == sum(row_counts)
        == len(rows)
    )


def test_vocabulary_ranking_does_not_reaggregate_word_counts(spark, monkeypatch):
    original_stage, plans = ngram_model.stage, []

    def stage_spy(df):
        plans.append(get_query_plan(df))
        return original_stage(df)

    monkeypatch.setattr(ngram_model, "stage", stage_spy)
    model = train_ngram_model(
        make_dataframe(spark, [(1, "b a c B"), (1, None), (None, "")])
    )
    (ranking_plan,) = (plan for plan in plans if "rangepartitioning" in plan)
    assert "Aggregate" not in ranking_plan
    ranked_words = model.vocabulary.orderBy("id").select("word", "count").collect()
    assert ranked_words == [("", 3), ("b", 2), ("a", 1), ("c", 1)]


@pytest.mark.parametrize("frequent_words", [0, 2])
def test_non_broadcast_words_keep_distinct_ngrams(spark, configure, frequent_words):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    train_rows = [
        (1, "the red fox of the blue jay of the"),
        (2, "of the " * 5),
        (3, generate_text(1)),
    ]
    rows = [*train_rows, (4, "the red fox"), (5, "the red jay"), (6, "the red newt")]
    model = train_ngram_model(
        make_dataframe(spark, train_rows), None, frequent_words, 50, 7, 3
    )
    scored_rows = model.score(make_dataframe(spark, rows)).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[4] > scores[5]
    ReferenceNgramModel([text for _, text in train_rows], 7, 3).check(scored_rows, rows)


@pytest.mark.parametrize("first_id", [1 << 21, 1 << 32, 1 << 45])
def test_scores_are_independent_of_word_id_bit_width(first_id):
    def compute_lifts(id_offset: int) -> list[float]:
        ids = np.random.default_rng(0).integers(0, 12, 500) + id_offset
        packed = ngram_model._pack(list(ngram_model._trigrams(ids)), np.array([0]))
        trigrams, _, offsets = ngram_model._group_rows(
            ngram_model._decode_columns(packed, 3)
        )
        smoothing = Smoothing(7, 3, 513, *np.unique(ids, return_counts=True))
        trie = Trie(Trie.encode(trigrams, np.diff(offsets), smoothing))
        return trie.lifts(trigrams, smoothing).tolist()

    assert compute_lifts(first_id) == compute_lifts(FIRST_WORD)


def test_job_excludes_held_out_fold_from_training(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    reference = ReferenceNgramModel(
        train_texts, ngram_model.BIGRAM_PRIOR, ngram_model.TRIGRAM_PRIOR
    )
    scored_rows = jobs.score_with_ngrams(spark, sample_dir).collect()
    reference.check(scored_rows, rows)
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {reference.words.total()}
    assert all(row.score < 0 for row in scored_rows)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_handles_empty_input(spark):
    model = train_ngram_model(make_dataframe(spark, []))
    assert model.score(make_dataframe(spark, [])).isEmpty()
    assert_same_rows(
        model.score(make_dataframe(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_empty_training_scores(spark):
    assert train_ngram_model(
        make_dataframe(spark, []), with_scores=True
    ).training_scores.isEmpty()
