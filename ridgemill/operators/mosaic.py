"""Merge the impressions of a finger into a single mosaic template."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    rint,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ridgemill.functions import minutiae
from ridgemill.kernels.arrays import component_roots, group_into_lists
from ridgemill.kernels.edges import nearby_pairs, angles_within_tolerance
from ridgemill.operators.balance import look_up
from ridgemill.operators.matching import PLACEMENT, compute_measures
from ridgemill.operators.templates import best_per_finger

# Different fingers almost never link this many edges, so this threshold excludes mislabelled prints.
MIN_LINKED = 8
DISTANCE_TOLERANCE_PIXELS = 10
ANGLE_TOLERANCE_DEGREES = 30

_CELL_PIXELS = 6
_POINT_LIST_TYPE = pa.list_(
    pa.struct(dict.fromkeys([*minutiae.FIELDS, "sightings"], pa.int64()))
)


def align_to_anchors(prints: DataFrame) -> DataFrame:
    """Add the rotation and translation that align each print with its anchor, the finger's best print.

    ``fits`` is true for anchors and for prints with a linked score of at least ``MIN_LINKED``.
    """
    anchors = best_per_finger(prints).select(
        "finger_id",
        col("template_id").alias("anchor_id"),
        col("xyt").alias("anchor_xyt"),
    )
    is_anchor = col("template_id") == col("anchor_id")
    # Pass nulls for the anchor itself so it gets the identity transform.
    xyt_cols = (when(~is_anchor, col(name)) for name in ("xyt", "anchor_xyt"))
    aligned = look_up(prints, {"finger_id": anchors}, split_by="template_id").select(
        "finger_id",
        "template_id",
        "anchor_id",
        "xyt",
        compute_measures(*xyt_cols, PLACEMENT).alias("placed"),
    )
    matches_anchor = is_anchor | (col("placed.linked") >= MIN_LINKED)
    return aligned.select("*", "placed.*", matches_anchor.alias("fits")).drop("placed")


def _average_minutiae_by_cell(aligned: DataFrame) -> DataFrame:
    """Align minutiae and average them per grid cell, bounding a finger's row count by its area."""
    x, y, theta, quality = minutiae.unpack(col("minutia"))
    cos = F.cos(radians("degrees"))
    sin = F.sin(radians("degrees"))
    points = aligned.withColumn(
        "minutia", explode(minutiae.distinct_minutiae(col("xyt")))
    )
    points = points.select(
        "finger_id",
        rint(x * cos - y * sin + col("shift_x")).alias("x"),
        rint(x * sin + y * cos + col("shift_y")).alias("y"),
        pmod(rint(theta + col("degrees")), lit(360)).alias("theta"),
        quality.alias("quality"),
    )
    cell_sizes = {
        "x": _CELL_PIXELS,
        "y": _CELL_PIXELS,
        "theta": ANGLE_TOLERANCE_DEGREES,
    }
    means = [rint(avg(name)).cast("bigint").alias(name) for name in minutiae.FIELDS]
    return points.groupBy(
        "finger_id", *(floor(col(c) / size) for c, size in cell_sizes.items())
    ).agg(struct(*means, count("*").alias("sightings")).alias("point"))


def _merge_neighbours(fingers: pa.Array) -> pa.Array:
    """Merge each point into the most frequently observed one within distance and angle tolerance."""
    finger_idx = fingers.value_parent_indices().to_numpy()
    x, y, theta, quality, counts = (
        field.to_numpy() for field in fingers.flatten().flatten()
    )
    a, b = nearby_pairs(finger_idx, x, y, DISTANCE_TOLERANCE_PIXELS)
    is_match = angles_within_tolerance(theta[a], theta[b], ANGLE_TOLERANCE_DEGREES)
    point_idx = np.arange(len(finger_idx))
    priority = counts * len(point_idx) + point_idx
    max_priority = priority.copy()
    np.maximum.at(
        max_priority,
        np.r_[a[is_match], b[is_match]],
        priority[np.r_[b[is_match], a[is_match]]],
    )
    roots = component_roots(point_idx, max_priority % len(point_idx), len(point_idx))
    unique_roots, cluster_idx = np.unique(roots, return_inverse=True)

    cluster_counts = np.bincount(cluster_idx, counts)

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.rint(
            np.bincount(cluster_idx, counts * values) / cluster_counts
        ).astype(np.int64)

    angle = (
        theta[unique_roots] + weighted_mean((theta - theta[roots] + 180) % 360 - 180)
    ) % 360
    columns = [
        weighted_mean(x),
        weighted_mean(y),
        angle,
        weighted_mean(quality),
        cluster_counts.astype(np.int64),
    ]
    merged = pa.StructArray.from_arrays(
        columns, fields=list(_POINT_LIST_TYPE.value_type)
    )
    return group_into_lists(merged, finger_idx[unique_roots], len(fingers))


def merge_impressions(aligned: DataFrame, min_support: float = 0.0) -> DataFrame:
    """Return one row per finger, merging the prints that match its anchor into a single ``xyt``.

    ``dropped`` counts the minutiae seen in less than a ``min_support`` fraction of those prints,
    plus any whose coordinates would exceed the format's four-digit limit.
    """
    fingers = aligned.groupBy(
        "finger_id", col("anchor_id").alias("anchor_template_id")
    ).agg(count("*").alias("impressions"), count_if("fits").alias("merged"))
    points = (
        _average_minutiae_by_cell(aligned.where("fits"))
        .groupBy("finger_id")
        .agg(sort_array(collect_list("point")).alias("points"))
        .withColumn(
            "points",
            arrow_udf(_merge_neighbours, from_arrow_type(_POINT_LIST_TYPE))("points"),
        )
    )
    supported = F.filter(
        "points", lambda point: point["sightings"] / col("merged") >= min_support
    )

    def translate(point: Column) -> list[Column]:
        # A mosaic may extend past the anchor's top or left border; translating it preserves all edges.
        return [point[axis] - col(f"{axis}0") for axis in "xy"]

    in_bounds = F.filter(
        "kept", lambda point: greatest(*translate(point)) <= minutiae.FIELD_MAX
    )
    mosaics = (
        fingers.join(points, "finger_id")
        .withColumn("kept", supported)
        .withColumns(
            {f"{axis}0": least(array_min(f"kept.{axis}"), lit(0)) for axis in "xy"}
        )
        .withColumn("kept", in_bounds)
    )
    packed = transform(
        "kept", lambda p: minutiae.pack(*translate(p), p["theta"], p["quality"])
    )
    return mosaics.select(
        *fingers.columns,
        F.size("kept").alias("minutiae"),
        (F.size("points") - F.size("kept")).alias("dropped"),
        minutiae.format_minutiae(packed).alias("xyt"),
    )
