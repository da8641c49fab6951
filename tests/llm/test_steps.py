"""The shared steps return the same rows regardless of join strategy or partitioning."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import expr

from ridgemill import cli, settings
from ridgemill.llm.jobs import TOPICS
from ridgemill.llm.steps import SideTable, bounded_sample, with_offsets
from tests.support import assert_same_rows, get_query_plan, to_sorted_tuples


@pytest.mark.parametrize(
    ("limit", "by_bitmap"), [(1 << 20, False), (1000, True), (0, False)]
)
def test_side_table_matches_regular_join_at_any_broadcast_threshold(
    spark, configure, limit, by_bitmap
):
    configure(settings.BROADCAST_BYTES.key, limit)
    facts_df = spark.range(3000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    side_table = SideTable(
        spark.range(0, 2000, 10).selectExpr("id AS key", "-id AS value")
    )
    for how in ("inner", "left", "anti"):
        joined_df = side_table.join_to(facts_df, "key", how, split_by="id")
        assert ("bit_or" in get_query_plan(joined_df)) == by_bitmap
        assert_same_rows(joined_df, facts_df.join(side_table.rows, "key", how))


def test_offsets_accumulate_across_buckets_within_each_group(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS side", "id % 7 AS length")
    offsets_df = with_offsets(df, "length", ["id"], expr("id div 30"), ["side"])
    ids_by_group = range(0, 200, 2), range(1, 200, 2)
    expected = [
        pair
        for ids in ids_by_group
        for pair in zip(ids, [0, *accumulate(i % 7 for i in ids)])
    ]
    assert_same_rows(offsets_df.select("id", "start"), expected)
    assert "Broadcast" not in get_query_plan(offsets_df)


def test_bounded_sample_is_capped_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, n), ["id"], 40) for n in (1, 7)
    )
    assert (
        to_sorted_tuples(single_partition_df) == to_sorted_tuples(multi_partition_df)
        and single_partition_df.count() == 40
    )
    assert bounded_sample(spark.range(9), ["id"], 40).count() == 9


def test_job_runs_from_cli(spark, sample_dir, sample_docs, out_dir):
    cli.main(["count_document_tokens", sample_dir, "--save", out_dir], TOPICS)
    assert spark.read.parquet(out_dir).count() == sample_docs.count()
