"""Model training and inference jobs for the fingerprint collection.

A quarter of the images is held out by a hash of their id and never used for training, so each
job's output also shows how its model performs on unseen prints. Every job saves its model in
``out_dir``. Pass the ``out_dir`` of an earlier run as ``model_dir`` to apply that model instead
of training a new one.
"""

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    IsotonicRegression,
    IsotonicRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    avg,
    col,
    count_if,
    inline,
    lit,
    log1p,
    nullif,
    sqrt,
)

from ridgemill.functions.keys import is_held_out
from ridgemill.functions.metadata import PATTERN_CLASSES, UNKNOWN, normalise_code
from ridgemill.operators import flow_bins, matching, upserts
from ridgemill.operators.balance import broadcast_if_small, look_up
from ridgemill.operators.flow_classifier import (
    FlowClassifier,
    principal_axes,
    with_features,
)
from ridgemill.operators.matching import CLAIM_COLUMNS
from ridgemill.operators.scores import genuine_pairs, labelled_pairs
from ridgemill.operators.templates import (
    repartition_for_parsing,
    latest_per_image,
    quality_summary,
    with_directions,
    with_pattern_class,
)
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace, stage

# Keeps calibrated probabilities strictly between 0 and 1, since no score is conclusive.
_MIN_PROBABILITY = 1e-5
_PRIOR_WEIGHT = 1e-3
_MAX_ITERATIONS = 2**31 - 1


def _load_or_train_model(
    spark: SparkSession,
    name: str,
    kind: type[Model],
    train: Callable[[], Model],
    out_dir: str | None,
    model_dir: str | None,
) -> Model:
    """Load the model from ``model_dir`` if given; otherwise train and save a new one."""
    model_store = Workspace(spark, model_dir or out_dir).table(name)
    if not model_dir:
        model_store.replace_with(train().save)
    if not model_store.exists():
        raise FileNotFoundError(f"there is no model in {model_store.path}")
    return kind.load(model_store.path)


def _training_rows(df: DataFrame, label: Column) -> DataFrame:
    return df.filter(~col("held_out") & label.isNotNull())


def _build_training_set(
    df: DataFrame, label: Column, width: int, labels: int
) -> DataFrame:
    """Build weighted training examples from the labelled rows that aren't held out.

    One zero-vector example per label is added with a very small weight as a prior, so a model can
    be fitted even if some or all labels are missing from the data.
    """
    examples = _training_rows(df, label).select(
        "features", label.cast("double").alias("label"), lit(1.0).alias("weight")
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), width))
    prior = df.sparkSession.range(labels, numPartitions=1)
    return examples.union(prior.select(zero_vector, "id", lit(_PRIOR_WEIGHT)))


def learn_pattern_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a pattern classifier on direction maps, for imputing missing classes.

    The model is a multinomial logistic regression on the ridge flow in all 256 blocks.
    """
    templates = repartition_for_parsing(
        read_table(spark, data_dir, "templates"), "image_id", "dm"
    )
    classified = with_pattern_class(templates, read_table(spark, data_dir, "images"))
    dataset = stage(
        with_directions(classified).select(
            "template_id",
            nullif("pattern_class", lit(UNKNOWN)).alias("known_class"),
            is_held_out("image_id").alias("held_out"),
            "directions",
        )
    )
    classes = lit(list(PATTERN_CLASSES))

    def train() -> Model:
        label = array_position(classes, col("known_class")) - 1
        training_rows = _training_rows(dataset, label)
        axes = principal_axes(training_rows)
        examples = _build_training_set(
            with_features(training_rows, axes),
            label,
            flow_bins.FLOW_DIMENSIONS,
            len(PATTERN_CLASSES),
        )
        regression = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=0.003,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        ).fit(examples)
        return FlowClassifier(regression, axes)

    model = _load_or_train_model(
        spark, "class_model", FlowClassifier, train, out_dir, model_dir
    )
    predicted_class = classes[col("prediction").cast("int")].alias("predicted_class")
    return model.transform(dataset).select(
        "template_id", "known_class", "held_out", predicted_class
    )


def fill_pattern_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rewrite the image table, imputing missing or invalid pattern classes from predictions.

    Each image gets the predicted class of its latest template with a valid direction map. Returns
    the changes; ``filled_classes`` keeps the latest per image to distinguish imputed classes from
    observed ones. Replaying an already applied write doesn't undo a repair, but a newer write does.
    """
    workspace = Workspace(spark, out_dir)
    images = workspace.current("images", data_dir)
    audit_table = workspace.table("filled_classes")
    predictions = learn_pattern_class(spark, data_dir, workspace.folder, model_dir)
    template_predictions = read_table(spark, data_dir, "templates").join(
        predictions, "template_id"
    )
    changes = stage(
        latest_per_image(template_predictions)
        .join(
            images.filter(normalise_code("pattern_class", PATTERN_CLASSES).isNull()),
            "image_id",
        )
        .selectExpr("image_id", "pattern_class AS stored_class", "predicted_class")
    )
    audit_table.create_if_absent(changes)
    audit_table.replace(
        audit_table.read().join(changes, "image_id", "anti").union(changes)
    )
    joined = images.join(broadcast_if_small(changes, images), "image_id", "left")
    repaired = upserts.repair(joined, "pattern_class", col("predicted_class"))
    workspace.table("images").replace(repaired.select(images.columns))
    return changes


def learn_score_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate raw scores to the probability that two prints come from the same finger.

    The model is an isotonic regression, fitted to the counts per score rather than to the pairs.
    """
    history = read_table(spark, data_dir, "score_history")
    is_training = ~is_held_out("probe_id")
    histogram = stage(
        labelled_pairs(history, read_table(spark, data_dir, "finger_labels"))
        .groupBy("score")
        .agg(
            count_if(is_training).alias("training_pairs"),
            count_if(is_training & col("genuine")).alias("training_genuine"),
        )
    )
    dataset = histogram.withColumn("features", col("score").cast("double"))

    def train() -> Model:
        examples = dataset.filter("training_pairs > 0").selectExpr(
            "features",
            "training_genuine / training_pairs AS label",
            "training_pairs AS weight",
        )
        if examples.isEmpty():
            examples = spark.sql("SELECT 0d AS features, 0.5d AS label, 1 AS weight")
        return IsotonicRegression(weightCol="weight").fit(examples)

    model = _load_or_train_model(
        spark, "calibration_model", IsotonicRegressionModel, train, out_dir, model_dir
    )
    probability = _MIN_PROBABILITY + col("prediction") * (1 - 2 * _MIN_PROBABILITY)
    return model.transform(dataset).select(
        *histogram.columns, probability.alias("probability")
    )


def learn_pair_verifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a one-to-one verifier on the labelled pairs in the verification requests.

    The model is a logistic regression on the edge score, its rotation-consistent component, and
    the edge counts, which determine the upper bound of both.
    """
    templates = read_table(spark, data_dir, "templates")
    requests = read_table(spark, data_dir, "verify_requests")
    claims = matching.measure_claims(
        requests, templates, matching.ROTATION, matching.EDGE_COUNTS
    )
    features = [
        log1p(name) for name in ("score", "consistent", "fewer_edges", "more_edges")
    ]
    labels = read_table(spark, data_dir, "finger_labels")
    dataset = matching.with_ground_truth(stage(claims), templates, labels).select(
        *CLAIM_COLUMNS,
        "genuine",
        is_held_out("claimed_template_id").alias("held_out"),
        array_to_vector(array(*features)).alias("features"),
    )

    def train() -> Model:
        examples = _build_training_set(dataset, col("genuine"), len(features), labels=2)
        return LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-4).fit(
            examples
        )

    model = _load_or_train_model(
        spark, "verifier", LogisticRegressionModel, train, out_dir, model_dir
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(dataset).select(
        *CLAIM_COLUMNS, "genuine", "held_out", probability
    )


def learn_template_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a model that predicts the mean genuine score from a single template.

    The model is a ridge regression on the metrics that ``template_quality`` reports.
    """
    history = read_table(spark, data_dir, "score_history")
    mean_scores = (
        genuine_pairs(history, read_table(spark, data_dir, "finger_labels"))
        .groupBy(col("probe_id").alias("image_id"))
        .agg(avg("score").alias("mean_genuine_score"))
    )
    summary = quality_summary(read_table(spark, data_dir, "templates"), "image_id")
    metric_columns = summary.columns[2:]
    dataset = stage(
        look_up(summary, {"image_id": mean_scores}, "left", split_by="template_id")
    )
    features = [
        feature for name in metric_columns for feature in (col(name), sqrt(name))
    ]
    dataset = dataset.fillna(0, metric_columns).select(
        "template_id",
        "mean_genuine_score",
        is_held_out("image_id").alias("held_out"),
        array_to_vector(array(*features)).alias("features"),
    )

    def train() -> Model:
        examples = _build_training_set(
            dataset, col("mean_genuine_score"), len(features), labels=2
        )
        return LinearRegression(weightCol="weight", regParam=1.0, solver="normal").fit(
            examples
        )

    model = _load_or_train_model(
        spark, "quality_model", LinearRegressionModel, train, out_dir, model_dir
    )
    return (
        model.transform(dataset)
        .drop("features")
        .withColumnRenamed("prediction", "predicted_score")
    )


def learn_gallery_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    bins: int = 16,
    tolerance: float = flow_bins.TOLERANCE,
) -> DataFrame:
    """Cluster templates into ridge-flow bins with k-means so that searches can prune bins.

    Iterates until every centroid moves less than ``tolerance`` and so has converged to the mean of
    its bin. Templates are assigned to the nearest centroid saved in ``bin_centres``; with
    ``model_dir``, templates such as new probes are assigned using an earlier run's centroids.
    """
    direction_maps = with_directions(
        repartition_for_parsing(read_table(spark, data_dir, "templates"), "dm")
    )
    centroid_table = Workspace(spark, model_dir or out_dir).table("bin_centres")
    if not model_dir:
        direction_maps = stage(direction_maps)
        centroid_table.replace(
            flow_bins.centres_to_table(
                spark, flow_bins.fit(direction_maps, bins, tolerance)
            )
        )
    nearest_bin = flow_bins.nearest_bins(
        "directions", flow_bins.centres_from_table(centroid_table.read()), 1
    )
    return direction_maps.select("template_id", inline(nearest_bin))
