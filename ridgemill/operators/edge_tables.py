"""Build DataFrames of edges and their quantised features, and equi-join them on those features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
)

from ridgemill import settings
from ridgemill.kernels import blocking
from ridgemill.kernels.arrays import group_into_lists
from ridgemill.kernels.edges import (
    ANGLE_BINS,
    ANGLE_STEP,
    ANGLE_TOLERANCE,
    FEATURES,
    Edges,
    distinct_features,
    map_templates,
)
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.operators.tiling import Grid, Sides

EDGE_COLUMNS = ("line_a", "line_b", "length_class", "direction", "angle_a", "angle_b")


def _edge_lists(edges: Edges) -> pa.Array:
    lines = edges.minutiae.line_no
    columns = [
        lines[edges.a],
        lines[edges.b],
        *(getattr(edges, c) for c in EDGE_COLUMNS[2:]),
    ]
    rows = pa.StructArray.from_arrays(
        [c.astype(np.int32) for c in columns], EDGE_COLUMNS
    )
    return group_into_lists(rows, edges.owner, edges.templates)


def _feature_lists(edges: Edges) -> pa.Array:
    template_idx, *columns = distinct_features(edges)
    lists = [
        group_into_lists(c.astype(np.int32), template_idx, edges.templates)
        for c in columns
    ]
    return pa.StructArray.from_arrays(lists, ["features", "edge_counts"])


def explode_edges(templates: DataFrame) -> DataFrame:
    """Explode each template into one row per edge and drop ``xyt``."""

    @arrow_udf(f"array<struct<{', '.join(f'{name}: int' for name in EDGE_COLUMNS)}>>")
    def extract_edges(texts: pa.Array) -> pa.Array:
        return map_templates(texts, _edge_lists)

    return templates.select(
        *templates.drop("xyt").columns, inline(extract_edges("xyt"))
    )


def with_features(templates: DataFrame) -> DataFrame:
    """Add arrays of each template's distinct ``features`` and their ``edge_counts``."""

    @arrow_udf("features array<int>, edge_counts array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_templates(texts, _feature_lists)

    return templates.withColumn("_found", extract_features("xyt")).select(
        *templates.columns, "_found.*"
    )


def with_edge_codes(templates: DataFrame) -> DataFrame:
    """Replace ``xyt`` with ``codes``, an array of the template's integer-encoded edges."""

    @arrow_udf("array<int>")
    def encode_edges(texts: pa.Array) -> pa.Array:
        return map_templates(texts, blocking.edge_codes)

    return templates.withColumn("codes", encode_edges("xyt")).drop("xyt")


def count_templates_per_feature(encoded_templates: DataFrame) -> np.ndarray:
    """Count the templates that contain each of the 11,700 features."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            counts += np.bincount(
                blocking.distinct_template_features(batch[0])[1], minlength=FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = encoded_templates.select("codes").mapInArrow(
        count_partition, "feature bigint, n bigint"
    )
    features, totals = partial_counts.groupBy("feature").sum("n").toArrow().columns
    return np.bincount(features.to_numpy(), totals.to_numpy(), FEATURES)


def encode_feature(length_class: Column, bin_a: Column, bin_b: Column) -> Column:
    return ((length_class * ANGLE_BINS + bin_a) * ANGLE_BINS + bin_b).cast("int")


def decode_feature(feature: Column) -> list[Column]:
    return [
        (feature / ANGLE_BINS**2).cast("int").alias("length_class"),
        ((feature / ANGLE_BINS).cast("int") % ANGLE_BINS).alias("bin_a"),
        (feature % ANGLE_BINS).alias("bin_b"),
    ]


def partition_by_template(gallery: DataFrame) -> DataFrame:
    """Repartition the gallery by template key so its pairs with broadcast probes need no shuffle."""
    return gallery.repartition(
        shuffle_parallelism(gallery.sparkSession), gallery.columns[0]
    )


def join_on_feature(sides: Sides, max_probe_rows: int) -> DataFrame:
    """Equi-join probes and gallery on ``feature``, prefixing the other columns by side.

    Each side has one row per template and feature, with the template key as its first column.
    The counts in ``sides`` are template counts; ``max_probe_rows`` is an upper bound on probe rows.
    The probe side is broadcast if it is within the broadcast limit. Otherwise the join is
    partitioned by tile, which avoids skew even when a feature occurs in every template.
    """

    def add_prefix(side: DataFrame, prefix: str) -> DataFrame:
        return side.toDF(
            *(c if c in ("feature", "_tile") else prefix + c for c in side.columns)
        )

    if max_probe_rows <= settings.BROADCAST_ROWS.of(sides.probes.sparkSession):
        probes = broadcast(add_prefix(sides.probes, "probe_"))
        return add_prefix(sides.gallery, "gallery_").join(probes, "feature")
    grid = Grid.fitting(sides)
    join_keys = ["_tile", "feature"]
    probes, gallery = (
        side.repartition(grid.tasks, *join_keys) for side in grid.place(sides)
    )
    return (
        add_prefix(gallery, "gallery_")
        .join(add_prefix(probes, "probe_"), join_keys)
        .drop("_tile")
    )


def join_compatible_edges(sides: Sides, max_probe_edges: int) -> DataFrame:
    """Return all compatible probe-gallery edge pairs, given sides with one row per edge.

    Each probe edge is replicated across its own and the adjacent angle bins, which turns the
    tolerance match into an equi-join that finds each compatible pair exactly once.
    """
    shifts = (-1, 0, 1)

    def shifted_feature(shift_a: int, shift_b: int) -> Column:
        bin_a, bin_b = (
            pmod(floor(col(angle) / ANGLE_STEP) + shift, lit(ANGLE_BINS))
            for angle, shift in (("angle_a", shift_a), ("angle_b", shift_b))
        )
        return encode_feature(col("length_class"), bin_a, bin_b)

    def is_within_tolerance(angle: str) -> Column:
        diff = F.abs(col(f"probe_{angle}") - col(f"gallery_{angle}"))
        return least(diff, 360 - diff) <= ANGLE_TOLERANCE

    adjacent = array(
        *(shifted_feature(shift_a, shift_b) for shift_a in shifts for shift_b in shifts)
    )
    keyed_sides = Sides(
        sides.probes.withColumn("feature", explode(adjacent)),
        sides.gallery.withColumn("feature", shifted_feature(0, 0)),
        sides.probe_count,
        sides.gallery_count,
    )
    joined = join_on_feature(keyed_sides, max_probe_edges * len(shifts) ** 2)
    return joined.filter(
        is_within_tolerance("angle_a") & is_within_tolerance("angle_b")
    )
