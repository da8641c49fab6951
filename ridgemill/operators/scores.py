"""Transformations of stored scores that are shared across analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ridgemill.functions.cells import cell_to_int
from ridgemill.functions.text import decode_utf8_strict
from ridgemill.operators.balance import look_up
from ridgemill.operators.ranking import first_per_group

# Minimum stored score at which two prints are considered to show the same finger.
MATCH_SCORE = 40
IMAGE_PAIR_COLUMNS = ["probe_id", "gallery_id"]


def is_complete() -> Column:
    return isnotnull("probe_id") & isnotnull("gallery_id") & isnotnull("score")


def is_comparison() -> Column:
    """Return a predicate for complete rows that compare two different images."""
    return is_complete() & (col("probe_id") != col("gallery_id"))


def best_per_pair(scores: DataFrame, gathered: bool = False) -> DataFrame:
    """Return the highest score for each ordered pair of different images.

    Set ``gathered`` if the scores are already partitioned by one of the ids, to deduplicate them by
    sorting within partitions. An aggregation would hold them twice in the same task, for its
    partial and final steps.
    """
    comparisons = scores.filter(is_comparison())
    if gathered:
        best = first_per_group(comparisons, IMAGE_PAIR_COLUMNS, [desc("score")])
        return best.select(*IMAGE_PAIR_COLUMNS, "score")
    return comparisons.groupBy(IMAGE_PAIR_COLUMNS).agg(F.max("score").alias("score"))


def to_undirected(scores: DataFrame) -> DataFrame:
    """Return the comparisons in canonical order, with the smaller id as the probe."""
    ordered_ids = {
        "probe_id": least(*IMAGE_PAIR_COLUMNS),
        "gallery_id": greatest(*IMAGE_PAIR_COLUMNS),
    }
    return scores.filter(is_comparison()).withColumns(ordered_ids)


def best_per_undirected_pair(scores: DataFrame) -> DataFrame:
    """Return the highest score for each unordered pair of different images."""
    return (
        to_undirected(scores)
        .groupBy(IMAGE_PAIR_COLUMNS)
        .agg(F.max("score").alias("score"))
    )


def symmetrize_pairs(pairs: DataFrame, *fields: str) -> DataFrame:
    """Explode each pair into one row per side, adding ``own_<field>`` and ``other_<field>``."""

    def build_side_struct(own: str, other: str) -> Column:
        return struct(
            lit(own).alias("side"),
            *(col(f"{own}_{field}").alias(f"own_{field}") for field in fields),
            *(col(f"{other}_{field}").alias(f"other_{field}") for field in fields),
        )

    sides = array(
        build_side_struct("probe", "gallery"), build_side_struct("gallery", "probe")
    )
    return pairs.select("*", inline(sides))


def _with_labels(pairs: DataFrame, labels: DataFrame, **skew_options) -> DataFrame:
    labels = labels.select("image_id", "finger_id", "subject_id")
    lookups = {
        f"{side}_id": labels.toDF(f"{side}_id", f"{side}_finger", f"{side}_subject")
        for side in ("probe", "gallery")
    }
    is_genuine = col("probe_finger") == col("gallery_finger")
    return look_up(pairs, lookups, **skew_options).withColumn("genuine", is_genuine)


def labelled_pairs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the highest score per pair of labelled images, with each side's finger and subject.

    A pair is ``genuine`` if both images show the same finger, and an impostor pair otherwise.
    """
    return _with_labels(
        best_per_pair(scores), labels, sample_from=scores.filter(is_comparison())
    )


def labelled_comparisons(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Like ``labelled_pairs``, but skip deduplication to avoid shuffling all scores."""
    return _with_labels(scores.filter(is_comparison()), labels, split_by="score_id")


def genuine_pairs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    return best_per_pair(labelled_comparisons(scores, labels).filter("genuine"))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Decode raw score cells into typed columns (null if undecodable) and add a ``status``."""
    decoded = cells.withColumns(
        {
            "probe_id": decode_utf8_strict(col("probe_cell")),
            "gallery_id": decode_utf8_strict(col("gallery_cell")),
            "score": cell_to_int(col("score_cell")),
        }
    )
    status = (
        when(isnull("probe_id"), "bad_probe")
        .when(isnull("gallery_id"), "bad_gallery")
        .when(isnull("score"), "bad_score")
        .otherwise("ok")
    )
    return decoded.withColumn("status", status)
