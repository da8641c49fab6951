"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each text, and ordered thresholds convert
the score to P(grade > k) for every k (McCullagh, 1980). These tail probabilities sum to the
expected grade, and any of them can be used for filtering. The model is fitted on a bounded sample
of the ratings and then applied to every row in the same stage as the scan.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from ridgemill.kernels.arrays import group_into_lists
from ridgemill.llm.kernels import ordinal
from ridgemill.llm.kernels.chunks import Batches, text_chunks
from ridgemill.llm.saved_models import load_fields, save_fields
from ridgemill.llm.steps import bounded_sample
from ridgemill.llm.text import or_empty

MAX_EXAMPLES = 10_000
PENALTY = 2.0

_MODEL_NAME = "quality_model"


def _valid_text() -> Column:
    return make_valid_utf8(or_empty("text")).alias("text")


class QualityModel(NamedTuple):
    """A fitted model: the weighted hash buckets, their weights, and the ascending thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        fields = {name: values.tolist() for name, values in self._asdict().items()}
        save_fields(spark, folder, _MODEL_NAME, fields)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "QualityModel":
        fields = load_fields(spark, folder, _MODEL_NAME)
        return QualityModel(
            **{name: np.array(values) for name, values in fields.items()}
        )

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

        The tail probability is P(grade >= ``min_grade``), and a row is kept if it is at least
        ``min_probability``. Rows are graded independently on their full text, so null or duplicate
        ids have no effect and empty input returns an empty result. Null or blank text is graded
        without features and never kept. Other columns are ignored.
        """
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(f"min_grade must lie from 1 to {len(self.thresholds)}")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(self))

        def predict(batches: Batches) -> Batches:
            model_buckets, weights, thresholds = broadcast_model.value
            model_buckets = pa.array(model_buckets, pa.int64())
            weights = np.append(weights, 0.0)
            for chunk in text_chunks(batches):
                rows, buckets = ordinal.text_features(chunk["text"])
                weight_indices = (
                    pc.index_in(buckets, model_buckets).fill_null(-1).to_numpy()
                )
                scores = np.bincount(rows, weights[weight_indices], len(chunk))
                tail_probs = ordinal.sigmoid(scores - thresholds[:, None])
                has_text = np.bincount(rows, minlength=len(chunk)) > 0
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "expected_grade": tail_probs.sum(axis=0),
                        "tail_probability": tail_probs[min_grade - 1],
                        "kept": has_text
                        & (tail_probs[min_grade - 1] >= min_probability),
                    }
                )

        schema = (
            "doc_id long, expected_grade double, tail_probability double, kept boolean"
        )
        return docs.select(col("doc_id").cast("long"), _valid_text()).mapInArrow(
            predict, schema
        )


def _extract_features(batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        rows, buckets = ordinal.text_features(chunk["text"])
        features = group_into_lists(buckets.astype(np.int32), rows, len(chunk))
        yield pa.record_batch({"grade": chunk["grade"], "buckets": features})


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = PENALTY,
) -> QualityModel:
    """Fit a model to ``ratings`` (doc_id, grade), with grades from 0 (worst) to ``n_grades`` - 1.

    At most ``max_examples`` rated texts, sampled by id hash, are collected to the driver as feature
    lists. ``penalty`` is the L1 regularization strength relative to the summed log-likelihood.
    Ratings with a null, an out-of-range grade or no matching document are dropped, and duplicates
    are each counted. With no valid ratings, all grades are equally likely for every text.
    """
    if n_grades < 2 or penalty <= 0:
        raise ValueError("there must be two grades or more, and a penalty above zero")
    valid_ratings = ratings.select("doc_id", col("grade").cast("int")).dropna()
    valid_ratings = valid_ratings.filter(col("grade").between(0, n_grades - 1))
    sample = bounded_sample(valid_ratings, ["doc_id"], max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .orderBy(xxhash64("doc_id"), "grade", "text")
        .limit(max_examples)
        .select("grade", _valid_text())
        .mapInArrow(_extract_features, "grade int, buckets array<int>")
        .toArrow()
    )
    features = examples["buckets"].combine_chunks()
    grades = examples["grade"].to_numpy()
    rows = np.repeat(
        np.arange(len(features), dtype=np.int32), features.value_lengths().to_numpy()
    )
    return QualityModel(
        *ordinal.fit(rows, features.flatten().to_numpy(), grades, n_grades, penalty)
    )
