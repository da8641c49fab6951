"""Deterministic sampling. Selection depends only on row keys, never on partitioning or retries."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    localtimestamp,
    map_from_arrays,
    row_number,
    substring,
    when,
)

from ridgemill.functions.keys import exact_fraction, is_sampled, pair_key, sampling_hash
from ridgemill.operators.ranking import band_offsets

_BAND_DIGITS = 4


def bernoulli_sample(
    df: DataFrame, key: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Take an independent Bernoulli sample per group in one scan, tagging rows with ``group_name``."""
    group_names = [
        when(is_sampled(name, key, fraction), name)
        for name, fraction in fractions.items()
    ]
    return df.withColumn("group_name", explode(array(*group_names))).dropna(
        subset="group_name"
    )


def sample_by_quota(
    df: DataFrame, group_col: str, key: Column, quota: Column
) -> DataFrame:
    """Return each group's ``quota`` rows with the lowest ``ticket``, adding ``place`` and ``group_size``.

    ``ticket`` is a uniform hash, so its leading digits split a group into 65,536 evenly sized bands.
    Per-band counts identify the bands needed to fill the quota; only those are shuffled and sorted.
    """
    banded = df.withColumn("_band", substring("ticket", 1, _BAND_DIGITS))
    offsets = band_offsets(banded.withColumn("rows", lit(1)), ["rows"], [group_col])
    candidate_bands = broadcast(offsets.filter(col("rows_before") < quota))
    rank_in_band = row_number().over(
        Window.partitionBy(group_col, "_band").orderBy("ticket", key)
    )
    ranked = banded.join(candidate_bands, [group_col, "_band"]).select(
        *df.columns,
        (col("rows_before") + rank_in_band).alias("place"),
        col("rows_total").alias("group_size"),
    )
    return ranked.filter(col("place") <= quota)


def exact_sample(
    df: DataFrame, key: Column, fractions: Mapping[str, float]
) -> DataFrame:
    """Like ``bernoulli_sample``, but each group gets exactly its fraction of the rows, rounded up."""
    row_count = df.count()
    group_name = col("group_name")
    sample_sizes = [
        math.ceil(exact_fraction(fraction) * row_count)
        for fraction in fractions.values()
    ]
    quota = map_from_arrays(lit(list(fractions)), lit(sample_sizes))[group_name]
    candidates = df.withColumn("group_name", explode(lit(list(fractions))))
    candidates = candidates.withColumn("ticket", sampling_hash(group_name, key))
    return sample_by_quota(candidates, "group_name", key, quota).drop(
        "ticket", "group_size"
    )


def to_member_rows(sampled: DataFrame) -> DataFrame:
    """Build group membership rows. ``member_id`` is deterministic for a given template and group."""
    return sampled.withColumns(
        {
            "member_id": pair_key("template_id", "group_name"),
            "added_at": localtimestamp(),
        }
    )
