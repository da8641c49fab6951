"""Logistic regression on ridge flow, fitted on the flow's principal components.

Neighbouring blocks of a map are highly correlated, so the solver needs hundreds of passes over the
training data to converge. With decorrelated features it needs a few dozen. The projection is a full
rotation with no dimensionality reduction, so margins, the L2 penalty and the optimum are unchanged.
"""

from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, exp, greatest

from ridgemill.kernels.scoring import as_matrix
from ridgemill.operators.flow_bins import FLOW_DIMENSIONS, flow_matrices, flow_vector
from ridgemill.sources.storage import Folder

_MIN_VARIANCE = 0.02
_AXES = "axes"


def _covariance(maps: DataFrame) -> np.ndarray:
    """Compute the covariance of the flow vectors. Each task emits one fixed-size matrix of sums."""
    size = FLOW_DIMENSIONS + 1
    schema = "line bigint, sums array<double>"

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            for vectors in flow_matrices(batch["directions"]):
                # Append a column of ones to also get the column sums and the row count.
                augmented = np.column_stack([vectors, np.ones(len(vectors))])
                sums += augmented.T @ augmented
        if sums.any():
            yield pa.record_batch({"line": np.arange(size), "sums": list(sums)})

    def sum_partials(partials: pa.Table) -> pa.Table:
        sums = as_matrix(partials["sums"].combine_chunks()).sum(axis=0)
        return pa.table({"line": partials["line"][:1], "sums": [sums]})

    partials = maps.select("directions").mapInArrow(compute_gram_matrix, schema)
    sums = np.zeros((size, size))
    for row in partials.groupBy("line").applyInArrow(sum_partials, schema).collect():
        sums[row.line] = row.sums
    means = sums / sums[-1, -1]
    return means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])


def principal_axes(maps: DataFrame) -> np.ndarray | None:
    """Return an orthogonal matrix whose columns approximately decorrelate the flow of ``maps``.

    MLlib scales each feature by its standard deviation, so the penalty on a near-constant feature
    becomes steep enough to stall the solver. To avoid this, a Hartley transform evenly mixes the
    lowest-variance axes with enough higher-variance ones to raise their mean to ``_MIN_VARIANCE``.

    Returns None unless there are more maps than features, since the axes would be underdetermined.
    """
    if maps.count() <= FLOW_DIMENSIONS:
        return None
    variances, axes = np.linalg.eigh(_covariance(maps))
    num_mixed = 1 + np.count_nonzero(
        variances.cumsum() < _MIN_VARIANCE * np.arange(1, FLOW_DIMENSIONS + 1)
    )
    spectrum = np.fft.fft(np.fliplr(axes[:, :num_mixed]), norm="ortho")
    return np.hstack([spectrum.real - spectrum.imag, axes[:, num_mixed:]])


def with_features(maps: DataFrame, axes: np.ndarray | None) -> DataFrame:
    return maps.withColumn("features", array_to_vector(flow_vector("directions", axes)))


class FlowClassifier(Model):
    """A logistic regression model and its projection axes. Uses raw flow if ``axes`` is None."""

    def __init__(
        self, regression: LogisticRegressionModel, axes: np.ndarray | None = None
    ):
        super().__init__()
        self.regression, self.axes = regression, axes

    def _transform(self, maps: DataFrame) -> DataFrame:
        """Add the regression's output columns, using weights rotated back to the raw flow space.

        This needs one dot product per class instead of one per axis. The maps themselves are
        projected only if ``features`` is read.
        """
        df = with_features(maps, self.axes)
        if self.axes is None:
            return self.regression.transform(df)
        weights = self.axes @ self.regression.coefficientMatrix.toArray().T
        intercepts = self.regression.interceptVector.toArray().tolist()
        margins = [
            col("_sums")[label] + intercept
            for label, intercept in enumerate(intercepts)
        ]
        max_margin = greatest(*margins)
        exp_margins = [exp(margin - max_margin) for margin in margins]
        outputs = {
            "rawPrediction": array_to_vector(array(*margins)),
            "probability": array_to_vector(
                array(*(value / sum(exp_margins) for value in exp_margins))
            ),
            "prediction": array_position(array(*margins), max_margin) - 1.0,
        }
        with_sums = df.withColumn("_sums", flow_vector("directions", weights))
        return with_sums.withColumns(outputs).drop("_sums")

    def save(self, path: str) -> None:
        self.regression.save(path)
        if self.axes is not None:
            table = pa.table(
                {"axis_no": np.arange(FLOW_DIMENSIONS), "axis": list(self.axes.T)}
            )
            axes = SparkSession.active().createDataFrame(table)
            axes.coalesce(1).write.parquet(f"{path}/{_AXES}")

    @classmethod
    def load(cls, path: str) -> Self:
        spark = SparkSession.active()
        regression = LogisticRegressionModel.load(path)
        if _AXES not in Folder(spark, path):
            return cls(regression)
        rows = sorted(spark.read.parquet(f"{path}/{_AXES}").collect())
        return cls(regression, np.column_stack([row.axis for row in rows]))
