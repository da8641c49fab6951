"""The compiled rules match pure-Python reference counts and separate junk from clean text."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from ridgemill.llm import jobs, jobs_sql
from ridgemill.llm.quality_rules import Rule, evaluate_rules, filter_by_rules
from tests.llm import corpus
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    plan_matches,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (600, "a b c d a b c e b c d", None),
        (601, "a a a", None),
    ]
    counts_df = evaluate_rules(make_dataframe(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        counts_df, [(doc_id, *_expected_counts(text)) for doc_id, text, _ in rows]
    )


@pytest.mark.parametrize("which", ["sample", "odd"])
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, which):
    pq.write_table(
        corpus.make_arrow_table([*enumerate(corpus.EDGE_CASE_TEXTS)]),
        tmp_path / "documents.parquet",
    )
    data_dir = sample_dir if which == "sample" else str(tmp_path)
    expected = corpus.run_sql(data_dir, "documents", jobs_sql.APPLY_QUALITY_RULES)
    assert_same_rows(jobs.apply_quality_rules(spark, data_dir), expected)


def test_each_defect_fails_only_the_matching_rule(spark):
    clean_text = generate_text(1)
    lines = clean_text.split("\n")
    # Variants of one synthetic text, each corrupted to violate a single rule.
    corrupted_by_rule = {
        "n_words": generate_text(1, 49),
        "repeat_word_ratio": f"{clean_text} {clean_text}",
        "mean_word_length": clean_text + " " + "z" * 2000,
        "symbol_ratio": clean_text.replace(".", "###."),
        "exclamation_ratio": clean_text.replace(".", "!!!!"),
        "letter_word_ratio": clean_text + "".join(f" {n}" for n in range(1000, 1080)),
        "stop_word_ratio": clean_text.replace(" ", "s "),
        "dup_line_ratio": clean_text + "\nMenu" * 13,
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": clean_text.replace(".", "..."),
        "words_per_line": clean_text.replace(" ", "\n"),
    }
    rows = list(
        enumerate([*corrupted_by_rule.values(), clean_text, generate_text(1, 50)])
    )
    failures = dict(
        evaluate_rules(make_dataframe(spark, rows))
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert [failures[doc_id] for doc_id, _ in rows] == [
        [rule] for rule in corrupted_by_rule
    ] + [[], []]


def test_custom_rules_override_defaults_with_inclusive_bounds(spark):
    docs_df = make_dataframe(spark, [(n, "word " * n) for n in range(5)])
    filtered_df = filter_by_rules(docs_df, [Rule("n_words", 2, 3)])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(2,), (3,)])
    assert filter_by_rules(docs_df, []).count() == 5


def test_rule_results_match_quality_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet").join(
        labels_df, "doc_id", "semi"
    )
    evaluated_rows = (
        evaluate_rules(docs_df.repartition(8)).join(labels_df, "doc_id").collect()
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in evaluated_rows if row.n_words >= 50
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_handles_empty_input_and_uses_projection_only_plan(spark, sample_docs):
    assert evaluate_rules(make_dataframe(spark, [])).isEmpty()
    assert not plan_matches(
        evaluate_rules(sample_docs), "Exchange|Generate|Python|Arrow"
    )
