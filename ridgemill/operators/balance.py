"""Balance work across tasks by repartitioning small inputs and mitigating key skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ridgemill import settings
from ridgemill.sources.workspace import stage_with_count

_SPLIT_BYTES = 128 << 20
_HEAVY_WORK_BYTES_PER_TASK = 1 << 20
_BROADCAST_FACT_FRACTION = 1 / 4
_BROADCAST_HEAP_FRACTION = 1 / 32
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 8
_SALTS_PER_TASK = 16
_ROWS_PER_BLOCK = 800
_BYTES_PER_BITMAP_WORD = 32

# Column name -> hot value -> number of salt buckets.
HotKeys = dict[str, dict]


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def shuffle_parallelism(spark: SparkSession) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(
    df: DataFrame, *key: str, at_most: DataFrame | None = None
) -> DataFrame:
    """Repartition by a unique ``key`` so that expensive per-row work uses all cores.

    Large inputs already have enough splits and are returned unchanged. Size estimates for joins
    are unreliable, so ``at_most`` supplies a DataFrame whose size is an upper bound.
    """
    spark = df.sparkSession
    size_bytes = estimate_bytes(at_most or df)
    # An autoscaling cluster may have few cores so far, and scales up only when tasks are queued.
    partitions_for_size = min(
        shuffle_parallelism(spark), size_bytes // _HEAVY_WORK_BYTES_PER_TASK
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_for_size)
    return (
        df
        if size_bytes > num_partitions * _SPLIT_BYTES
        else df.repartition(num_partitions, *key)
    )


def _is_small(df: DataFrame) -> bool:
    return estimate_bytes(df) <= settings.SMALL_BYTES.of(df.sparkSession)


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Find values of ``columns`` (all of one type) that would fill at least half a partition.

    Frequencies are estimated from a sample, which affects only join partitioning, not results.
    Each column has at most twice as many hot values as there are partitions, so the result is small.
    """
    if not columns or _is_small(df):
        return {}
    num_partitions = shuffle_parallelism(df.sparkSession)
    keys = (
        struct(lit(name).alias("column"), col(name).alias("value")) for name in columns
    )
    total, *most_frequent = (
        df.select(*columns)
        .sample(_SAMPLE_FRACTION, seed=1)
        .select(explode(array(*keys)).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .orderBy(isnotnull("key"), desc("seen"))
        .take(2 * num_partitions * len(columns) + 1)
    ) or [None]
    hot_keys = defaultdict(dict)
    for key, count in most_frequent:
        load = count * len(columns) * num_partitions / total.seen
        if count >= _MIN_SAMPLE_COUNT and load >= 0.5:
            hot_keys[key.column][key.value] = math.ceil(load * _SALTS_PER_TASK)
    return dict(hot_keys)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into non-skewed rows, repartitioned by key, and hot-key rows, left unshuffled.

    Grouping the first DataFrame by ``key`` needs no further shuffle. Small inputs skip hot key
    detection and go entirely to the second. Rows with null keys are dropped from both.
    """
    spark = df.sparkSession
    non_null = df.filter(isnotnull(key))
    hot_values = list(find_hot_keys(non_null, key).get(key, ()))
    may_be_hot = lit(True) if _is_small(non_null) else col(key).isin(hot_values)
    # A non-hot key can still fill half a normal partition, so double the partitions to leave room.
    partitions_for_size = min(
        2 * shuffle_parallelism(spark),
        estimate_bytes(non_null) // _HEAVY_WORK_BYTES_PER_TASK,
    )
    num_partitions = max(spark.sparkContext.defaultParallelism, partitions_for_size)
    return non_null.filter(~may_be_hot).repartition(
        num_partitions, key
    ), non_null.filter(may_be_hot)


def look_up(
    facts: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    split_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to lookup tables, handling key skew.

    ``lookups`` maps each join key to a table that is unique on it. Lookups that pass a size check
    are broadcast. For the rest, fact rows with a hot key are salted by ``split_by``, a column that
    varies among them, and the lookup row is replicated once per salt. ``split_by`` can be omitted
    if those rows differ in their other join keys. ``how`` is inner, left, semi or anti.
    ``sample_from`` is a table upstream of ``facts`` that is cheaper to sample for hot keys.
    """
    source = sample_from or facts
    large_keys = [key for key, lookup in lookups.items() if not _is_small(lookup)]
    broadcast_keys = [
        key for key in large_keys if _should_broadcast(lookups[key], source)
    ]
    hot_keys = find_hot_keys(
        source, *(key for key in large_keys if key not in broadcast_keys)
    )
    salt_columns = [split_by] if split_by else list(lookups)
    for key, lookup in lookups.items():
        if key in hot_keys:
            num_salts = _salt_count(facts, key, hot_keys[key])
            salted = facts.withColumn("_salt", _assign_salt(num_salts, salt_columns))
            replicated = lookup.withColumn("_salt", _explode_salts(num_salts))
            facts = salted.join(replicated, [key, "_salt"], how).drop("_salt")
        else:
            facts = facts.join(
                broadcast(lookup) if key in broadcast_keys else lookup, key, how
            )
    return facts


def broadcast_if_small(lookup: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its size allows, to avoid shuffling large ``facts``."""
    if _is_small(lookup) or not _should_broadcast(lookup, facts):
        return lookup
    return broadcast(lookup)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, capped at a fraction of the driver heap."""
    heap = spark.conf.get("spark.driver.memory", "1g").lower().removesuffix("b")
    unit = heap[-1] if heap[-1].isalpha() else "m"
    heap_bytes = int(heap.removesuffix(unit)) << 10 * (1 + "kmgt".index(unit))
    return min(
        settings.BROADCAST_BYTES.of(spark), int(heap_bytes * _BROADCAST_HEAP_FRACTION)
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, for any schema."""
    return octet_length(struct(*df.columns).cast("string")) + 8 * len(df.columns)


def bitmap_bits(spark: SparkSession) -> int:
    return 64 * max(1, broadcast_limit(spark) // _BYTES_PER_BITMAP_WORD)


def mark_possible_matches(
    facts: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, true for all rows whose key is in ``keys`` and for a few false positives.

    ``facts`` isn't shuffled. The keys are hashed into a bitmap bounded by the broadcast limit;
    the false positive rate rises as the bitmap fills up.
    """
    slot = pmod(xxhash64(*key_columns), lit(bitmap_bits(facts.sparkSession)))
    word = shiftright(slot, 6)
    bit = slot.bitwiseAND(63).cast("int")
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("_bits")
    bitmap = keys.groupBy(word.alias("_word")).agg(bits)
    joined = facts.withColumn("_word", word).join(broadcast(bitmap), "_word", "left")
    return joined.select(
        *facts.columns, bit_get("_bits", bit).eqNullSafe(1).alias("_may_match")
    )


def might_be_in(column: str, keys: DataFrame) -> Column:
    """Test whether ``column`` is in the single-column ``keys``, with occasional false positives.

    Like ``mark_possible_matches``, this uses a bounded bitmap. As a filter predicate, however, it
    is pushed down to the scan of ``column``, so rejected rows are dropped before any shuffle.
    """

    def locate_bit(value: Column) -> tuple[Column, Column]:
        slot = pmod(xxhash64(value), lit(bitmap_bits(keys.sparkSession)))
        mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (slot % 64).cast("int")
        )
        return shiftright(slot, 6), mask

    word, mask = locate_bit(keys[0])
    bitmap = broadcast(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    word, mask = locate_bit(col(column).outer())
    return bitmap.filter(
        (col("_word") == word) & (col("_bits").bitwiseAND(mask) != 0)
    ).exists()


def _should_broadcast(lookup: DataFrame, facts: DataFrame) -> bool:
    """Check that ``lookup`` is much smaller than ``facts`` and its measured size fits the limit."""
    limit = broadcast_limit(lookup.sparkSession)
    if estimate_bytes(lookup) > min(
        limit, estimate_bytes(facts) * _BROADCAST_FACT_FRACTION
    ):
        return False
    return (lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0) <= limit


def _salt_count(facts: DataFrame, key: str, salt_counts: dict) -> Column:
    non_null_counts = {
        value: count for value, count in salt_counts.items() if value is not None
    }
    num_salts = when(col(key).isNull(), salt_counts.get(None, 1))
    if non_null_counts:
        values = lit(list(non_null_counts)).cast(
            f"array<{facts.schema[key].dataType.simpleString()}>"
        )
        count_map = map_from_arrays(values, lit(list(non_null_counts.values())))
        num_salts = num_salts.when(col(key).isin(*non_null_counts), count_map[col(key)])
    return num_salts.otherwise(1)


def _assign_salt(num_salts: Column, columns: list[str]) -> Column:
    return pmod(xxhash64(*columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join DataFrames of distinct rows where a key may repeat on either or both sides.

    Such a key causes large fan-out long before it counts as hot, so its rows on both sides are
    split into bounded blocks, and the block pairs are distributed across all partitions.
    """
    if _is_small(left) and _is_small(right):
        return left.join(right, key)
    sides = {"_left": left, "_right": right}
    left_keys, right_keys = (
        side.select(key, lit(name).alias("side")) for name, side in sides.items()
    )

    def estimate_block_count(side_name: str) -> Column:
        estimated_rows = count_if(col("side") == side_name) / _SAMPLE_FRACTION
        return ceil(estimated_rows / _ROWS_PER_BLOCK).cast("int").alias(side_name)

    sampled = left_keys.union(right_keys).sample(_SAMPLE_FRACTION, seed=1)
    skewed_keys, num_skewed_keys = stage_with_count(
        sampled.groupBy(key)
        .agg(*map(estimate_block_count, sides))
        .filter(greatest(*sides) > 1)
    )
    if not num_skewed_keys:
        return left.join(right, key)

    def salt_side(this_side: str, other_side: str) -> DataFrame:
        return (
            sides[this_side]
            .join(skewed_keys, key, "left")
            .withColumn(
                this_side,
                _assign_salt(greatest(this_side, lit(1)), sides[this_side].columns),
            )
            .withColumn(other_side, _explode_salts(greatest(other_side, lit(1))))
            .repartition(shuffle_parallelism(left.sparkSession), key, *sides)
        )

    return (
        salt_side(*sides).join(salt_side(*reversed(sides)), [key, *sides]).drop(*sides)
    )
