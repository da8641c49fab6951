"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ridgemill.operators.balance import (
    bitmap_bits,
    broadcast_limit,
    look_up,
    mark_possible_matches,
    estimate_row_bytes,
)
from ridgemill.operators.ranking import Order, band_offsets
from ridgemill.sources.workspace import stage_with_metrics


class SideTable:
    """A lookup table, materialized once with size metrics, for joining to a larger table."""

    def __init__(self, df: DataFrame):
        self.rows, metrics = stage_with_metrics(
            df, count=count("*"), size=F.sum(estimate_row_bytes(df))
        )
        self.count = metrics["count"]
        self.size = metrics["size"] or 0

    def join_to(
        self,
        facts: DataFrame,
        key: str,
        how: str = "inner",
        split_by: str | None = None,
    ) -> DataFrame:
        """Run an inner, left or anti join, shuffling as few rows of ``facts`` as possible.

        The table is broadcast if it fits the broadcast limit. Otherwise a bitmap of its keys is
        broadcast and only possible matches are shuffled. With too many keys for the bitmap, this
        falls back to a regular join. If the join key may be skewed, ``split_by`` names a column of
        ``facts`` to salt it with.
        """

        def shuffle_join(df: DataFrame) -> DataFrame:
            if split_by:
                return look_up(df, {key: self.rows}, how, split_by)
            return df.join(self.rows, key, how)

        if self.size <= broadcast_limit(facts.sparkSession):
            return facts.join(broadcast(self.rows), key, how)
        if 2 * self.count > bitmap_bits(facts.sparkSession):
            return shuffle_join(facts)
        marked = mark_possible_matches(facts, self.rows, [key])
        joined = shuffle_join(marked.filter("_may_match").drop("_may_match"))
        unmatched = marked.filter("NOT _may_match").drop("_may_match")
        return (
            joined
            if how == "inner"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def pack_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so temporary columns can't collide with the caller's."""
    return df.select(struct("*").alias("row"), *columns)


def bounded_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, prefiltering to about twice as many."""
    unit_hash = shiftrightunsigned(xxhash64(lit(seed), *key), 11) / 2.0**53
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash, *df.columns).limit(size)


def with_offsets(
    df: DataFrame,
    length_col: str,
    order: Order,
    band: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``start``, the sum of ``length_col`` over the preceding rows in each group.

    ``band`` splits ``order`` into a bounded number of ranges and must be non-decreasing in that
    order. Bands are summed in parallel, so only a group's subtotals are combined in a single task.
    """
    banded = df.withColumn("_band", band)
    keys = [*group, "_band"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        col(f"{length_col}_before") + F.sum(length_col).over(window) - col(length_col)
    )
    # The window needs this shuffle anyway, and Spark may underestimate and broadcast exploded rows.
    offsets = band_offsets(banded, [length_col], group).hint("shuffle_hash")
    return banded.join(offsets, keys).select(*df.columns, start.alias("start"))
