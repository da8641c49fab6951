"""The ordinal model recovers known parameters and grades held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridgemill.llm import jobs
from ridgemill.llm.kernels import ordinal
from ridgemill.llm.quality_model import QualityModel, fit_quality_model
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    plan_matches,
    generate_text,
)
from tests.support import assert_same_rows

RATINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "grade": pa.int32()})


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = np.append(rng.normal(size=20), [-1, 0.2, 1.5])
    grades = rng.integers(0, 4, 20)

    def loss(values: np.ndarray) -> tuple:
        return ordinal.ordinal_loss(values[:20], values[20:], grades)

    numerical_gradients = [
        (loss(params + d)[0] - loss(params - d)[0]) / 2e-6 for d in 1e-6 * np.eye(23)
    ]
    assert np.concatenate(loss(params)[1:]) == pytest.approx(
        numerical_gradients, abs=1e-5
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 4)) < 0.3
    weights = [2, -1.5, 0.7, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    buckets, fitted_weights, fitted_thresholds = ordinal.fit(
        *np.nonzero(features), grades, 4, penalty=1.0
    )
    assert np.bincount(buckets, fitted_weights, 4) == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_stem_feature_count_increases_with_relative_frequency():
    def extract_features(text: str) -> set[int]:
        return set(ordinal.text_features(pa.array([text]))[1])

    def count_shared_stem_features(n_words: int, n_variants: int) -> int:
        base_text = generate_text(1, n_words)
        features_a, features_b = (
            extract_features(
                base_text
                + "".join(f" zzyz{suffix}" for suffix in suffixes[:n_variants])
            )
            for suffixes in ("ab", "cd")
        )
        return len((features_a & features_b) - extract_features(base_text))

    cases = (2000, 2), (100, 1), (100, 2)
    assert [count_shared_stem_features(*case) for case in cases] == [1, 2, 3]


def test_held_out_predictions_match_labels(spark, large_dir):
    docs_df = spark.read.parquet(f"{large_dir}/documents.parquet")
    ratings_df = jobs.labels_to_grades(
        spark.read.parquet(f"{large_dir}/labels.parquet")
    )
    model = fit_quality_model(docs_df, ratings_df.where("doc_id % 3 > 0"), 3)
    assert np.all(np.diff(model.thresholds) > 0)
    graded_df = model.grade(docs_df, jobs.CLEAN)
    assert not plan_matches(graded_df, "Exchange")
    held_out_by_grade = (
        graded_df.join(ratings_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
        .groupby("grade")
    )
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = held_out_by_grade["kept"].mean()
    assert junk_keep_rate < 0.01 and toxic_keep_rate < 0.03 and clean_keep_rate > 0.99
    assert held_out_by_grade["expected_grade"].mean().tolist() == pytest.approx(
        [0, 1, 2], abs=0.2
    )


def test_job_grades_every_document(spark, sample_dir, sample_docs):
    graded_pdf = jobs.grade_documents(spark, sample_dir).toPandas()
    assert (
        len(graded_pdf) == sample_docs.count()
        and 0.7 < graded_pdf["kept"].mean() < 0.85
    )


def test_saved_model_grades_unlabelled_corpus(
    spark, sample_dir, sample_docs, tmp_path, out_dir
):
    sample_docs.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(FileNotFoundError):
        jobs.grade_documents(spark, str(tmp_path), model_dir=out_dir)
    expected_df = jobs.grade_documents(spark, sample_dir, out_dir)
    assert_same_rows(
        jobs.grade_documents(spark, str(tmp_path), model_dir=out_dir), expected_df
    )


def test_handles_edge_case_rows_and_ratings(spark):
    # Synthetic ratings: a single marker word gives a document the lowest grade.
    synthetic_rows = [
        (1000 + n, generate_text(n) + " zzyzx" * (n % 2)) for n in range(80)
    ]
    rows = (
        make_edge_case_rows()
        + synthetic_rows
        + [(2000, generate_text(9, 30_000) + " zzyzx")]
    )
    ratings = [(doc_id, 3 * (1 - doc_id % 2)) for doc_id, _ in synthetic_rows]
    ratings += [
        (None, 1),
        (500, None),
        (501, 9),
        (502, 3),
        (502, 3),
        (-20, 3),
        (77_777, 0),
    ]
    docs_df = make_dataframe(spark, rows)
    model = fit_quality_model(
        docs_df, make_dataframe(spark, ratings, RATINGS_SCHEMA), 4, max_examples=60
    )
    graded_rows = model.grade(docs_df, 3).collect()
    assert Counter(row.doc_id for row in graded_rows) == Counter(row[0] for row in rows)
    assert all(
        0 <= 3 * row.tail_probability <= row.expected_grade <= 3 for row in graded_rows
    )
    kept_ids = {row.doc_id for row in graded_rows if row.kept}
    assert kept_ids >= {500, 502, None, *range(1000, 1080, 2)}
    assert kept_ids.isdisjoint({-20, -13, -6, 2000, *range(1001, 1080, 2)})


def test_handles_empty_input(spark, out_dir):
    fit_quality_model(
        make_dataframe(spark, []), make_dataframe(spark, [], RATINGS_SCHEMA), 3
    ).save(spark, out_dir)
    model = QualityModel.load(spark, out_dir)
    assert model.grade(make_dataframe(spark, []), 2).isEmpty()
    (row,) = model.grade(make_dataframe(spark, [(1, generate_text(1))]), 2).collect()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 1 / 3), abs=0.05
    )
