"""Tests for model quality on held-out prints and reproducible predictions from saved models."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import raise_error

from ridgemill.operators import flow_bins, flow_classifier
from ridgemill.operators.flow_classifier import FlowClassifier, with_features
from ridgemill.operators.templates import with_directions
from ridgemill.plans import learning, learning_sql
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace
from tests import brute_force, invented
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    run_sql,
    read_output_table,
    write_tables,
)

# Maps each job to reference SQL for the output columns that don't depend on the model.
KNOWN_COLUMNS = {
    learning.learn_pattern_class: learning_sql.KNOWN_CLASSES,
    learning.learn_score_calibration: learning_sql.TRAINING_PAIRS_BY_SCORE,
    learning.learn_pair_verifier: learning_sql.LABELLED_CLAIMS,
    learning.learn_template_quality: learning_sql.MEAN_GENUINE_SCORES,
    learning.learn_gallery_bins: learning_sql.TEMPLATES_WITH_FLOW,
}


@pytest.mark.parametrize("job", KNOWN_COLUMNS)
def test_edge_cases_get_predictions_and_saved_model_reproduces_them(
    spark, awkward_dir, out_dir, job
):
    predictions = job(spark, awkward_dir, out_dir).toArrow()
    expected = run_sql(awkward_dir, KNOWN_COLUMNS[job])
    assert_same_rows(predictions.select(expected.column_names), expected)
    assert (
        predictions.drop_columns(expected.column_names)
        .to_pandas()
        .notna()
        .all(axis=None)
    )

    mtimes_before = get_file_mtimes(out_dir)
    assert_same_rows(job(spark, awkward_dir, model_dir=out_dir), predictions)
    assert get_file_mtimes(out_dir) == mtimes_before


def test_missing_model_raises_file_not_found(spark, awkward_dir, out_dir):
    with pytest.raises(FileNotFoundError):
        learning.learn_score_calibration(spark, awkward_dir, model_dir=out_dir)


@pytest.mark.parametrize("collection", ["sample_dir", "large_dir"])
def test_pattern_classifier_accuracy_on_held_out_prints(spark, collection, request):
    predictions = learning.learn_pattern_class(
        spark, request.getfixturevalue(collection)
    ).toPandas()
    held_out = predictions[predictions.held_out & predictions.known_class.notna()]
    assert (held_out.predicted_class == held_out.known_class).mean() >= 0.8


def test_each_direction_map_block_has_distinct_features(spark):
    direction_maps = [
        ([5 * (block == changed_block) for block in range(256)],)
        for changed_block in range(257)
    ]
    vectors_df = spark.createDataFrame(direction_maps, "directions array<int>").select(
        flow_bins.flow_vector("directions")
    )
    assert vectors_df.distinct().count() == 257


def test_saved_centroids_reproduce_bin_assignments(spark, large_dir, out_dir):
    assignments = learning.learn_gallery_bins(spark, large_dir, out_dir).toArrow()
    assert_same_rows(
        learning.learn_gallery_bins(spark, large_dir, model_dir=out_dir), assignments
    )


def test_imputes_missing_classes_and_preserves_other_values(
    spark, sample_dir, tmp_path, out_dir
):
    images, template_rows = (
        read_input_rows(sample_dir, name) for name in ("images", "templates")
    )
    labelled_images = [
        image for image in images if image["pattern_class"] in set("ALRTW")
    ]
    masked_classes = {
        image["image_id"]: image["pattern_class"] for image in labelled_images[::6]
    }
    for image in labelled_images[::6]:
        image["pattern_class"] = None
    data_dir = write_tables(tmp_path, images=images, templates=template_rows)

    changes = learning.fill_pattern_classes(spark, data_dir, out_dir).collect()
    assert not any(
        (row.stored_class or "").strip(" ").upper() in set("ALRTW") for row in changes
    )
    imputed_classes = {row.image_id: row.predicted_class for row in changes}
    assert len(masked_classes.items() & imputed_classes.items()) >= 0.8 * len(
        masked_classes
    )
    for image in images:
        image["pattern_class"] = imputed_classes.get(
            image["image_id"], image["pattern_class"]
        )
    assert_same_rows(
        read_output_table(spark, out_dir, "images"),
        [image.values() for image in images],
    )


@pytest.fixture(scope="module")
def classified_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("classified"), **invented.make_classified_prints(3000)
    )


@pytest.fixture
def fits(monkeypatch) -> list:
    """Record the logistic regression models fitted during a test."""
    models, original_fit = [], LogisticRegression.fit

    def fit_and_record(estimator, training_df):
        models.append(original_fit(estimator, training_df))
        return models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record)
    return models


def test_imputes_missing_classes_within_60_iterations(spark, classified_dir, fits):
    changes = learning.fill_pattern_classes(spark, classified_dir).collect()
    assert len(changes) == 300
    assert sum(row.predicted_class == row.image_id[0] for row in changes) >= 285
    assert sum(model.summary.totalIterations for model in fits) <= 60


def test_pca_model_matches_baseline_in_fewer_iterations_and_both_can_be_reloaded(
    spark, classified_dir, out_dir, fits, monkeypatch
):
    predictions = learning.learn_pattern_class(spark, classified_dir, out_dir).toArrow()
    assert_same_rows(
        learning.learn_pattern_class(spark, classified_dir, model_dir=out_dir),
        predictions,
    )
    model_table = Workspace(spark, out_dir).table("class_model")
    axes = FlowClassifier.load(model_table.path).axes
    assert np.allclose(axes @ axes.T, np.eye(flow_bins.FLOW_DIMENSIONS))

    monkeypatch.setattr(learning, "principal_axes", lambda directions_df: None)
    learning.learn_pattern_class(spark, classified_dir)
    pca_model, baseline_model = fits
    assert (
        pca_model.summary.totalIterations <= 60 < baseline_model.summary.totalIterations
    )
    assert pca_model.summary.objectiveHistory[-1] == pytest.approx(
        baseline_model.summary.objectiveHistory[-1], rel=1e-3
    )

    model_table.replace_with(baseline_model.save)
    assert_same_rows(
        learning.learn_pattern_class(spark, classified_dir, model_dir=out_dir),
        predictions,
    )


def test_transform_matches_regression_without_full_pca_projection(
    spark, classified_dir, out_dir, monkeypatch
):
    learning.learn_pattern_class(spark, classified_dir, out_dir)
    model = FlowClassifier.load(Workspace(spark, out_dir).table("class_model").path)
    directions_df = with_directions(read_table(spark, classified_dir, "templates"))
    expected_df = model.regression.transform(with_features(directions_df, model.axes))

    def fail_on_full_projection(directions, axes):
        if axes.shape[1] > model.regression.numClasses:
            return raise_error("a whole map was turned").cast("array<double>")
        return flow_bins.flow_vector(directions, axes)

    monkeypatch.setattr(flow_classifier, "flow_vector", fail_on_full_projection)
    actual_df = model.transform(directions_df)
    assert actual_df.dtypes == expected_df.dtypes

    def collect_predictions(df) -> np.ndarray:
        predictions_df = df.select(
            "template_id", "rawPrediction", "probability", "prediction"
        )
        return np.array(
            [np.hstack(row[1:]) for row in sorted(predictions_df.collect())]
        )

    assert np.allclose(
        collect_predictions(actual_df),
        collect_predictions(expected_df),
        rtol=0,
        atol=1e-7,
    )


def test_direction_maps_are_parsed_once_with_codegen_and_invalid_maps_are_dropped(
    spark, capsys
):
    # Synthetic direction maps, most with a deliberately malformed last block.
    endings = [
        "-1",
        "15\r\n",
        "\t+07",
        "16",
        "17",
        "-2",
        "x",
        "1.0",
        "4294967297",
        "",
        "1 1",
    ]
    rows = [(ending, "3 " * 255 + ending) for ending in endings] + [("missing", None)]
    directions_df = with_directions(
        spark.createDataFrame(rows, "ending string, dm string")
    )
    valid_endings = {"-1": -1, "15\r\n": 15, "\t+07": 7}
    assert dict(directions_df.collect()) == {
        ending: [3] * 255 + [last] for ending, last in valid_endings.items()
    }

    directions_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1
    assert "lambdafunction" not in plan


def test_calibration_is_monotonic_and_outperforms_base_rate(spark, large_dir):
    curve = (
        learning.learn_score_calibration(spark, large_dir)
        .toPandas()
        .sort_values("score")
    )
    assert curve.probability.is_monotonic_increasing
    assert curve.probability.between(0, 1, inclusive="neither").all()

    held_out = (
        run_sql(large_dir, learning_sql.HELD_OUT_PAIRS)
        .to_pandas()
        .merge(curve, on="score")
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(held_out.genuine, probability, 1 - probability)).mean()

    base_rate = curve.training_genuine.sum() / curve.training_pairs.sum()
    assert log_loss(held_out.probability) <= 0.6 * log_loss(base_rate)


def test_verifier_separates_held_out_pairs(spark, large_dir):
    rows = learning.learn_pair_verifier(spark, large_dir).where("held_out").collect()
    genuine_probs, impostor_probs = (
        [r.probability for r in rows if r.genuine is g] for g in (True, False)
    )
    assert brute_force.area_under_roc(genuine_probs, impostor_probs) >= 0.9


def test_predicted_quality_correlates_with_held_out_genuine_scores(spark, large_dir):
    held_out = (
        learning.learn_template_quality(spark, large_dir).where("held_out").toPandas()
    )
    assert held_out.predicted_score.corr(held_out.mean_genuine_score) >= 0.3


def test_bins_are_compact_and_independent_of_partitioning(spark, sample_dir, configure):
    assignments = learning.learn_gallery_bins(spark, sample_dir).toArrow()
    direction_maps = {
        row["template_id"]: row["dm"]
        for row in read_input_rows(sample_dir, "templates")
    }
    directions = np.array(
        [direction_maps[key].split() for key in assignments["template_id"].to_pylist()],
        dtype=int,
    )
    vectors = (directions >= 0) * np.exp(1j * np.radians(22.5 * directions))
    bins = assignments["bin_no"].to_numpy()
    assert set(bins) <= set(range(16))

    centroids = np.array([vectors[bins == bin_no].mean(axis=0) for bin_no in bins])
    squared_distances = (np.abs(vectors - centroids) ** 2).sum(axis=1)
    assert np.allclose(
        assignments["squared_distance"].to_numpy(), squared_distances, atol=1e-6
    )
    assert (
        squared_distances.sum()
        <= 0.45 * (np.abs(vectors - vectors.mean(axis=0)) ** 2).sum()
    )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(learning.learn_gallery_bins(spark, sample_dir), assignments)
