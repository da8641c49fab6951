"""Data skew: a hot key holding a third of all rows neither changes results nor overloads a task."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id

from ridgemill import settings
from ridgemill.operators.balance import (
    split_hot_keys,
    find_hot_keys,
    join_many_to_many,
    look_up,
)
from ridgemill.operators.ranking import running_totals, top_per_group
from ridgemill.operators.tiling import Grid, Sides
from tests.support import assert_same_rows, get_query_plan

ROWS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(settings.SMALL_BYTES.key, 0)
    configure(settings.BROADCAST_BYTES.key, 0)


def _make_skewed_facts(spark, hot_key: str = "7") -> DataFrame:
    return spark.range(ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )


def _max_partition_fraction(df: DataFrame) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_the_hot_key(spark):
    hot_keys = find_hot_keys(_make_skewed_facts(spark), "id", "key")
    assert {column: list(values) for column, values in hot_keys.items()} == {"key": [7]}


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_split_hot_keys_avoids_partition_skew(spark, hot_key):
    facts = _make_skewed_facts(spark, hot_key)
    regular_df, hot_df = split_hot_keys(facts, "key")
    assert _max_partition_fraction(regular_df) < 2 / regular_df.rdd.getNumPartitions()
    assert_same_rows(hot_df, facts.filter(f"key = {hot_key}"))
    assert_same_rows(regular_df.union(hot_df), facts.dropna())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = _make_skewed_facts(spark)
    lookup = spark.range(4000).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        look_up(facts, {"key": lookup}, how, "id"), facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot):
    facts = _make_skewed_facts(spark, hot)
    lookup = spark.range(5000).toDF("key")
    assert _max_partition_fraction(facts.join(lookup, "key", "left")) > 0.35
    assert _max_partition_fraction(look_up(facts, {"key": lookup}, "left", "id")) < 0.2


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 100_000)

    def is_broadcast(text_length: int) -> bool:
        lookup = spark.range(100).selectExpr(
            "id AS key", f"repeat('x', {text_length}) AS text"
        )
        return "Broadcast" in get_query_plan(
            look_up(_make_skewed_facts(spark), {"key": lookup}, split_by="id")
        )

    assert is_broadcast(900) and not is_broadcast(1100)


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(90_000, 9), (9, 90_000), (18_000, 18_000)]
)
def test_skewed_many_to_many_join_is_complete_and_balanced(
    spark, left_rows, right_rows
):
    left, right = (
        spark.range(num_rows).selectExpr(
            f"id AS {name}", "if(id % 3 = 0, -1, id) AS key"
        )
        for name, num_rows in (("a", left_rows), ("b", right_rows))
    )
    joined = join_many_to_many(left, right, "key")
    checksum_aggs = [count("*"), F.sum(F.hash("a", "b"))]
    assert_same_rows(
        joined.agg(*checksum_aggs), left.join(right, "key").agg(*checksum_aggs)
    )
    assert _max_partition_fraction(joined) < 0.3


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top = top_per_group(_make_skewed_facts(spark), ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_query_plan(top)
    assert_same_rows(top.filter("key = 7"), [(ROWS - 3, 7, 1), (ROWS - 6, 7, 2)])


def test_running_totals_accumulate_across_buckets(spark):
    totals = running_totals(spark.range(100), ["id"], ["id"], floor(col("id") / 7))
    assert_same_rows(totals, [(n, sum(range(n)), sum(range(100))) for n in range(100)])


@pytest.mark.parametrize(
    ("probes", "gallery"), [(1, 10**9), (10**6, 10**9), (10**8, 3)]
)
def test_tile_size_is_bounded_regardless_of_input_size(spark, probes, gallery):
    grid = Grid.fitting(Sides(spark.range(0), spark.range(0), probes, gallery))
    assert probes / grid.probe_blocks <= settings.TILE_PROBES.default
    assert gallery / grid.gallery_blocks <= settings.TILE_GALLERY.default
    assert 8 <= grid.tasks <= grid.probe_blocks * grid.gallery_blocks
