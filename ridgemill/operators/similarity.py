"""Template similarity search using MinHash LSH instead of an all-pairs comparison.

Candidates come from an equi-join on bands and are then verified exactly, so there are no false
positives. The requested recall determines the number of bands, which is the same for sparse and
dense prints.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    size,
    struct,
)

from ridgemill.kernels.arrays import group_into_lists
from ridgemill.kernels.bands import MIN_SHARED_BANDS, BandIndex
from ridgemill.kernels.edges import ANGLE_STEP, Edges, distinct_features, map_templates
from ridgemill.operators.balance import join_many_to_many, look_up
from ridgemill.operators.matching import PAIR_COLUMNS, SCORE, measure_pairs
from ridgemill.sources.workspace import stage

# Scoring tolerates some jitter, so its index quantizes angles more coarsely than the feature sets.
SCORE_ANGLE_STEP = 18


def with_index_columns(templates: DataFrame, index: BandIndex) -> DataFrame:
    """Add each template's number of ``edges``, its ``features`` and its LSH ``bands``."""

    @arrow_udf("edges int, features array<int>, bands array<bigint>")
    def index_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        permutations = index.orders()

        def build_index_struct(edges: Edges) -> pa.Array:
            template_idx, features, _ = distinct_features(edges)
            columns = {
                "edges": pa.array(edges.counts(), pa.int32()),
                "features": group_into_lists(
                    features.astype(np.int32), template_idx, edges.templates
                ),
                "bands": index.keys_of(edges, permutations),
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        return (map_templates(batch, build_index_struct) for batch in batches)

    indexed = templates.withColumn("_found", index_batches.asNondeterministic()("xyt"))
    return indexed.select(*templates.columns, "_found.*")


class Families(NamedTuple):
    """Groups of templates with identical content. Only one representative per group is searched.

    ``templates`` has a compact surrogate key, ``serial``. ``copies`` maps each duplicate to the
    serial of its representative, ``head``.
    """

    templates: DataFrame
    copies: DataFrame

    @staticmethod
    def of(templates: DataFrame, content: Column) -> "Families":
        key_columns = {"serial": monotonically_increasing_id(), "digest": md5(content)}
        templates = stage(templates.withColumns(key_columns))
        digests = templates.select(*key_columns)
        representatives = digests.groupBy("digest").agg(F.min("serial").alias("head"))
        members = look_up(digests, {"digest": representatives}, split_by="serial")
        return Families(
            templates, stage(members.filter("serial != head").drop("digest"))
        )

    def heads(self) -> DataFrame:
        return self.templates.join(self.copies, "serial", "anti")

    def between_members(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Expand representative pairs (``a``, ``b``) into member pairs (``one``, ``other``)."""
        members = self.templates.join(self.copies, "serial", "left").select(
            coalesce("head", "serial"), struct(*columns)
        )
        left_expanded = join_many_to_many(members.toDF("a", "one"), stage(pairs), "a")
        return join_many_to_many(left_expanded, members.toDF("b", "other"), "b")


def _candidate_pairs(
    left: DataFrame, right: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return pairs of serials (``a``, ``b``) that satisfy ``condition`` and share enough bands."""
    left_bands, right_bands = (
        side.select(col("serial").alias(name), explode("bands").alias("band"))
        for side, name in ((left, "a"), (right, "b"))
    )
    band_counts = (
        join_many_to_many(left_bands, right_bands, "band")
        .filter(condition)
        .groupBy("a", "b")
        .count()
    )
    return stage(band_counts.filter(col("count") >= MIN_SHARED_BANDS).drop("count"))


def find_strong_matches(
    templates: DataFrame,
    min_ratio: Fraction,
    edge_range: tuple[int, int],
    recall: float,
    jitter_degrees: float,
) -> DataFrame:
    """Find pairs whose score is at least ``min_ratio`` times the larger of their edge counts.

    ``templates`` has the columns template_id, xyt, is_probe and is_gallery. Compatible edges whose
    angles differ by ``jitter_degrees`` on average don't always fall into the same index bin. The
    probability that they do determines the expected Jaccard similarity of a pair at the threshold.
    """
    overlap = float(min_ratio) * (1 - jitter_degrees / SCORE_ANGLE_STEP) ** 2
    index = BandIndex.finding(overlap / (2 - overlap), recall, SCORE_ANGLE_STEP)
    eligible = (
        with_index_columns(templates, index)
        .filter(col("edges").between(*edge_range))
        .drop("features")
    )
    groups = Families.of(
        eligible, struct("is_probe", "is_gallery", "xyt").cast("string")
    )
    representatives = groups.heads()
    candidates = _candidate_pairs(
        representatives.filter("is_probe"), representatives.filter("is_gallery")
    )
    scored = measure_pairs(candidates, groups.templates.select("serial", "xyt"), SCORE)
    scored = scored.filter(col("score") >= float(min_ratio * edge_range[0]))
    scaled_threshold = (
        greatest("one.edges", "other.edges").cast("bigint") * min_ratio.numerator
    )
    return (
        groups.between_members(scored, "template_id", "edges")
        .filter(col("score").cast("bigint") * min_ratio.denominator >= scaled_threshold)
        .select("one.template_id", "other.template_id", "score")
        .toDF(*PAIR_COLUMNS, "score")
    )


def find_similar_templates(
    templates: DataFrame, threshold: float, min_features: int, recall: float
) -> DataFrame:
    """Find template pairs whose feature sets have a Jaccard similarity of ``threshold`` or more."""
    groups = Families.of(
        with_index_columns(templates, BandIndex.finding(threshold, recall, ANGLE_STEP))
        .filter(size("features") >= max(1, min_features))
        .drop("xyt", "edges"),
        col("features").cast("string"),
    )
    representatives = groups.heads()
    feature_sets = groups.templates.select("serial", "features")
    lookups = {side: feature_sets.toDF(side, f"features_{side}") for side in "ab"}
    intersection_size = size(array_intersect("features_a", "features_b"))
    union_size = size("features_a") + size("features_b") - intersection_size
    similar = (
        look_up(_candidate_pairs(representatives, representatives, "a < b"), lookups)
        .select("a", "b", (intersection_size / union_size).alias("similarity"))
        .filter(col("similarity") >= threshold)
        .union(groups.copies.select("head").distinct().select("head", "head", lit(1.0)))
    )
    pairs = groups.between_members(similar, "template_id", "image_id")
    return pairs.filter("a != b OR one.template_id < other.template_id").select(
        least("one.template_id", "other.template_id").alias("template_a"),
        greatest("one.template_id", "other.template_id").alias("template_b"),
        "similarity",
        (col("one.image_id") == col("other.image_id")).alias("same_image"),
    )
