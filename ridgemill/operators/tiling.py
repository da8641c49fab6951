"""Tiled all-pairs comparison of probe and gallery rows, without a cross join.

Both sides are hash-partitioned into blocks, and each pair of a probe block and a gallery block
forms one tile. Tile size is fixed regardless of how large or unbalanced the sides are, and nothing
is broadcast. Pairs are only materialized within their tile, so the shuffle costs a few bytes per
pair.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ridgemill import settings
from ridgemill.kernels.arrays import run_starts
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.workspace import stage_with_metrics

_FLAGS = ("is_probe", "is_gallery")
_MIN_PAIRS_PER_TASK = 4096
_TILES_PER_TASK = 64
_MAX_TASKS = 100_000
_COPIES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Sides:
    """The two sides of a match, keyed by their first column. The counts may be upper bounds."""

    probes: DataFrame
    gallery: DataFrame
    probe_count: int
    gallery_count: int

    @staticmethod
    def flagged_in(df: DataFrame, probe_count: int, gallery_count: int) -> "Sides":
        """Build both sides from one DataFrame using its ``is_probe`` and ``is_gallery`` flags."""
        probes, gallery = (df.where(flag).drop(*_FLAGS) for flag in _FLAGS)
        return Sides(probes, gallery, probe_count, gallery_count)

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Sides":
        return replace(
            self, probes=transform(self.probes), gallery=transform(self.gallery)
        )

    def select(self, *columns: Column | str) -> "Sides":
        return self.each(lambda side: side.select(*columns))

    def either(self, *columns: str) -> DataFrame:
        """Return the distinct union of the given columns from both sides."""
        return (
            self.probes.select(*columns).union(self.gallery.select(*columns)).distinct()
        )

    def involving(self, flag: str) -> list["Sides"]:
        """Return two disjoint matches that cover all pairs with ``flag`` set on either side."""
        probes = self.probes.where(flag)
        gallery = self.gallery.where(flag)
        parts = [
            Sides(probes, self.gallery, probes.count(), self.gallery_count),
            Sides(
                self.probes.where(~F.col(flag)),
                gallery,
                self.probe_count,
                gallery.count(),
            ),
        ]
        return [part.each(lambda side: side.drop(flag)) for part in parts]


def split_sides(df: DataFrame) -> Sides:
    """Split rows by ``is_probe`` and ``is_gallery``, and count both sides in the same pass."""
    staged, counts = stage_with_metrics(
        df.where("is_probe OR is_gallery"),
        probes=count_if("is_probe"),
        gallery=count_if("is_gallery"),
    )
    return Sides.flagged_in(staged, counts["probes"], counts["gallery"])


@dataclass(frozen=True)
class Comparer:
    """A comparison function with its input column (``reads``) and output schema (``gives``).

    ``compare`` takes the input column of both blocks and returns one matrix per output column,
    with a row per probe and a column per gallery row. The first matrix holds the scores. ``name``
    lets later jobs check that stored scores were produced by this comparer.
    """

    reads: str
    gives: str
    compare: Callable[[pa.Array, pa.Array], list[np.ndarray]]
    name: str | None = None


@dataclass(frozen=True)
class PairFilter:
    """A filter applied to the pairs within each tile. Keeps all pairs by default.

    differing: keep only pairs whose two rows differ in this column.
    min_score: keep only pairs with at least this score.
    best: keep only pairs that could be among their probe's top ``best`` values of ``best_of``,
        ranked by highest score and then by value. The caller does the final ranking across tiles.
    """

    differing: str | None = None
    min_score: float | None = None
    best: int | None = None
    best_of: str = "template_id"

    def mask(
        self, probes: pa.Table, gallery: pa.Table, scores: np.ndarray
    ) -> np.ndarray:
        pair_mask = np.ones(scores.shape, dtype=bool)
        if self.differing:
            chunks = probes[self.differing].chunks + gallery[self.differing].chunks
            codes = _dense_ranks(pa.chunked_array(chunks))
            pair_mask &= codes[: len(probes), None] != codes[len(probes) :]
        if self.min_score is not None:
            pair_mask &= scores >= self.min_score
        if self.best is not None:
            pair_mask &= self._among_best(
                _dense_ranks(gallery[self.best_of]), scores, pair_mask
            )
        return pair_mask

    def _among_best(
        self, group_ids: np.ndarray, scores: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(group_ids)
        masked_scores = np.where(pair_mask, scores, -np.inf)[:, order]
        group_max = np.maximum.reduceat(
            masked_scores, run_starts(group_ids[order]), axis=1
        )
        is_top_k = np.zeros(group_max.shape, dtype=bool)
        np.put_along_axis(
            is_top_k,
            np.argsort(-group_max, kind="stable")[:, : self.best],
            True,
            axis=1,
        )
        return is_top_k[:, group_ids]


def _dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1


@dataclass(frozen=True)
class Grid:
    """The number of blocks per side and the number of tasks the tiles are distributed across."""

    probe_blocks: int
    gallery_blocks: int
    tasks: int

    @staticmethod
    def fitting(sides: Sides) -> "Grid":
        spark = sides.probes.sparkSession
        rows = max(1, math.ceil(sides.probe_count / settings.TILE_PROBES.of(spark)))
        cols = max(1, math.ceil(sides.gallery_count / settings.TILE_GALLERY.of(spark)))
        max_parallelism = math.ceil(
            sides.probe_count * sides.gallery_count / _MIN_PAIRS_PER_TASK
        )
        parallelism = max(1, min(shuffle_parallelism(spark), max_parallelism))
        num_tasks = min(
            _MAX_TASKS,
            parallelism * math.ceil(rows * cols / (parallelism * _TILES_PER_TASK)),
        )
        return Grid(rows, max(cols, math.ceil(num_tasks / rows)), num_tasks)

    def place(self, sides: Sides) -> tuple[DataFrame, DataFrame]:
        """Add ``_tile`` to both sides so that every probe-gallery pair shares exactly one tile."""
        rows = self.probe_blocks
        cols = self.gallery_blocks
        return (
            _replicate_to_tiles(
                sides.probes, sides.probe_count, (rows, cols), (cols, 1)
            ),
            _replicate_to_tiles(
                sides.gallery, sides.gallery_count, (cols, 1), (rows, cols)
            ),
        )


def _replicate_to_tiles(
    side: DataFrame, row_count: int, axis: tuple[int, int], other_axis: tuple[int, int]
) -> DataFrame:
    """Replicate each row once per block of the other side. Each axis is (blocks, tile stride)."""
    key, (num_blocks, stride), (num_copies, copy_stride) = (
        side.columns[0],
        axis,
        other_axis,
    )
    if num_copies > 1 and row_count * num_copies > _COPIES_PER_TASK:
        side = side.repartition(
            min(_MAX_TASKS, math.ceil(row_count * num_copies / _COPIES_PER_TASK)), key
        )
    first_tile = pmod(xxhash64(key), lit(num_blocks)) * stride
    tiles = sequence(
        first_tile,
        first_tile + (num_copies - 1) * copy_stride,
        lit(copy_stride).cast("bigint"),
    )
    return side.withColumn("_tile", explode(tiles))


def compare_all(
    sides: Sides,
    comparer: Comparer,
    pair_filter: PairFilter = PairFilter(),
    join_key: str | None = None,
) -> DataFrame:
    """Compare each probe with every gallery row, or only those with the same ``join_key`` value.

    The result has each side's columns, except the compared column and the join key, prefixed with
    ``probe_`` and ``gallery_``, followed by the comparer's output columns.
    """

    def get_passthrough_columns(side: DataFrame) -> list[str]:
        return [name for name in side.columns if name not in (comparer.reads, join_key)]

    def prefix_fields(side: DataFrame, prefix: str) -> list[StructField]:
        return [
            StructField(prefix + name, side.schema[name].dataType)
            for name in get_passthrough_columns(side)
        ]

    probe_columns = get_passthrough_columns(sides.probes)
    gallery_columns = get_passthrough_columns(sides.gallery)
    schema = StructType(
        prefix_fields(sides.probes, "probe_")
        + prefix_fields(sides.gallery, "gallery_")
        + StructType.fromDDL(comparer.gives).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(probes: pa.Table, gallery: pa.Table) -> pa.Table:
        if not (len(probes) and len(gallery)):
            return arrow_schema.empty_table()
        inputs = (block[comparer.reads].combine_chunks() for block in (probes, gallery))
        matrices = comparer.compare(*inputs)
        # Order pairs by gallery row: the gallery has more keys, and runs of them compress well.
        col, row = np.nonzero(pair_filter.mask(probes, gallery, matrices[0]).T)
        columns = [probes[name].take(row) for name in probe_columns]
        columns += [gallery[name].take(col) for name in gallery_columns]
        return pa.table(
            columns + [matrix[row, col] for matrix in matrices], schema=arrow_schema
        )

    if not (sides.probe_count and sides.gallery_count):
        return sides.probes.sparkSession.createDataFrame(
            arrow_schema.empty_table(), schema
        )
    if join_key:
        # Each join key value is compared separately, so size the tiles for the largest group.
        (max_group_size,) = (
            sides.gallery.groupBy(join_key).count().agg(F.max("count")).first()
        )
        sides = replace(sides, gallery_count=max_group_size or 0)
    grid = Grid.fitting(sides)
    partition_key = F.col("_tile") + (F.hash(join_key) if join_key else 0)
    task_id = pmod(partition_key, lit(grid.tasks)).cast("int").alias("_task")
    # Without fresh aliases, Spark prunes the wrong columns when cogrouping two views of one table.
    probes, gallery = (
        side.select(*(F.col(name).alias(name) for name in side.columns), task_id)
        .repartitionById(grid.tasks, "_task")
        .groupBy("_task", "_tile", *([join_key] if join_key else []))
        for side in grid.place(sides)
    )
    return probes.cogroup(gallery).applyInArrow(compare_tile, schema)
