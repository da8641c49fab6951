"""Vectorise ridge flow and cluster similar flow vectors into bins.

Ridges are undirected, so a block's direction is encoded as the point on the unit circle at twice
its angle. A block with no direction is encoded as the origin.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit, transform

from ridgemill.functions.block_maps import DIRECTIONS, MAP_BLOCKS, NO_DIRECTION
from ridgemill.kernels.scoring import as_matrix

FLOW_DIMENSIONS = 2 * MAP_BLOCKS
MAX_BINS = 4096
TOLERANCE = 1e-5

# Cosine and sine lookup table for the map values, starting with "no direction".
_ANGLES = np.arange(DIRECTIONS) * 2 * np.pi / DIRECTIONS
_DIRECTION_VECTORS = np.array([[0, *np.cos(_ANGLES)], [0, *np.sin(_ANGLES)]])
_MAPS_PER_TASK = 20_000
_MAPS_PER_BATCH = 1024


def flow_vector(directions: Column | str, axes: np.ndarray | None = None) -> Column:
    """Concatenate all block cosines and sines, projecting onto the columns of ``axes`` if given."""
    if axes is not None:
        return _project_flow(directions, axes)

    def to_coordinates(lookup: Column) -> Column:
        return transform(directions, lambda value: lookup[value - NO_DIRECTION])

    return concat(
        *(to_coordinates(lit(lookup.tolist())) for lookup in _DIRECTION_VECTORS)
    )


def flow_matrices(maps: pa.Array) -> Iterator[np.ndarray]:
    """Yield the flow vectors of ``maps`` as matrices of bounded size, with one row per map."""
    for i in range(0, len(maps), _MAPS_PER_BATCH):
        yield np.hstack(
            _DIRECTION_VECTORS.take(
                as_matrix(maps.slice(i, _MAPS_PER_BATCH)) - NO_DIRECTION, 1
            )
        )


def _project_flow(directions: Column | str, axes: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        maps = batch.fill_null([0] * MAP_BLOCKS)
        # Round off floating-point noise, which depends on a map's position in its batch.
        projected = np.concatenate(
            [np.round(matrix @ axes, 9) for matrix in flow_matrices(maps)]
        )
        offsets = np.arange(len(maps) + 1, dtype=np.int32) * axes.shape[1]
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=batch.is_null()
        )

    return project(directions)


def fit(maps: DataFrame, num_bins: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """Run k-means on all maps until no centre moves by more than ``tolerance``; return the centres.

    The partition count depends only on the row count, so initialisation is the same on any cluster.
    """
    if not 2 <= num_bins <= MAX_BINS:
        raise ValueError(f"there can be 2 to {MAX_BINS} bins")
    if not (map_count := maps.count()):
        return np.zeros((1, FLOW_DIMENSIONS))
    partitioned = maps.repartition(2 + map_count // _MAPS_PER_TASK, "template_id")
    vectors = partitioned.sortWithinPartitions("template_id").select(
        array_to_vector(flow_vector("directions")).alias("features")
    )
    model = KMeans(k=num_bins, seed=0, tol=tolerance, maxIter=2**31 - 1).fit(vectors)
    # Round off floating-point noise, which depends on the order in which partial sums are merged.
    return np.round(model.clusterCenters(), 9)


def nearest_bins(directions: Column | str, centres: np.ndarray, k: int) -> Column:
    """Return a map's ``k`` nearest bins with their squared distances, or null for a null map."""

    def find_nearest(maps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vectors = np.hstack(_DIRECTION_VECTORS[:, as_matrix(maps) - NO_DIRECTION])
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)[:, None] + (
            centres**2
        ).sum(axis=1)
        # Round to six decimals so exact ties are broken consistently across batches.
        distances = np.round(squared_norms - 2 * vectors @ centres.T, 6)
        bins = distances.argsort(axis=1, kind="stable")[:, :k]
        return bins.astype(np.int32), np.take_along_axis(distances, bins, axis=1)

    @arrow_udf("array<struct<bin_no: int, squared_distance: double>>")
    def rank_bins(batch: pa.Array) -> pa.Array:
        maps = batch.fill_null([0] * MAP_BLOCKS)
        chunks = (
            maps.slice(i, _MAPS_PER_BATCH) for i in range(0, len(maps), _MAPS_PER_BATCH)
        )
        bins, distances = map(np.concatenate, zip(*map(find_nearest, chunks)))
        field_names = ["bin_no", "squared_distance"]
        nearest = pa.StructArray.from_arrays(
            [bins.ravel(), distances.ravel()], field_names
        )
        offsets = np.arange(len(maps) + 1, dtype=np.int32) * bins.shape[1]
        return pa.ListArray.from_arrays(offsets, nearest, mask=batch.is_null())

    return rank_bins(directions)


def centres_to_table(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    bin_numbers = np.arange(len(centres), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"bin_no": bin_numbers, "centre": centres.tolist()})
    )


def centres_from_table(df: DataFrame) -> np.ndarray:
    return np.array([row.centre for row in sorted(df.collect())])
