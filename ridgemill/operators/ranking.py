"""Ranks, running totals and threshold sweeps that never sort a whole table or group in one task."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, row_number, struct

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows, ranked in ``place``. Each task emits its local top ``k``."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int | Column
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked in ``place``.

    Spark also applies a constant limit before the shuffle, so each task shuffles at most ``k``
    rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    return top_per_group(df, group_cols, order_by, 1).drop("place")


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Order,
    band: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_before``, the sum over all preceding rows of the group, and ``<value>_total``.

    ``band`` range-partitions the rows. It must be non-decreasing along ``order_by``, with at most
    65,536 distinct values in each of a small number of groups. Bands are summed in parallel; only
    their subtotals, bounded by that limit, are accumulated in a single task and broadcast.
    """
    banded = df.withColumn("_band", band)
    offsets = band_offsets(banded, value_cols, group_cols)
    window = Window.partitionBy(*group_cols, "_band").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        f"{value}_before": col(f"{value}_before")
        + F.sum(value).over(window)
        - col(value)
        for value in value_cols
    }
    return (
        banded.join(broadcast(offsets), [*group_cols, "_band"])
        .withColumns(sums)
        .drop("_band")
    )


def band_offsets(
    banded: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """For each group and ``_band``, sum each value column over the preceding bands and all bands."""
    window = Window.partitionBy(*group_cols)
    subtotals = banded.groupBy(*group_cols, "_band").agg(
        *(F.sum(v).alias(v) for v in value_cols)
    )
    return subtotals.select(
        *group_cols,
        "_band",
        *(
            (F.sum(v).over(window.orderBy("_band")) - col(v)).alias(f"{v}_before")
            for v in value_cols
        ),
        *(F.sum(v).over(window).alias(f"{v}_total") for v in value_cols),
    )


def sweep_aggregates(
    df: DataFrame,
    step_col: str,
    steps: Iterable[int],
    build_aggs: Callable[[int], dict[str, Column]],
) -> DataFrame:
    """Return one row per step with the aggregates ``build_aggs(step)``, computed in a single pass."""
    points = [
        struct(
            lit(step).alias(step_col),
            *(v.alias(k) for k, v in build_aggs(step).items()),
        )
        for step in steps
    ]
    return df.agg(array(*points).alias("points")).select(inline("points"))
