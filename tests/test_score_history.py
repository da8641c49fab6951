"""Tests that score history jobs minimise shuffles and stay exact on skewed keys and edge cases."""

import random
import re

import pytest
from pyspark.sql import DataFrame

from ridgemill import settings
from ridgemill.plans.evaluation import false_match_hubs
from ridgemill.plans.evaluation_sql import FALSE_MATCH_HUBS
from ridgemill.plans.scores import candidate_lists
from ridgemill.plans.scores_sql import CANDIDATE_LISTS
from tests.support import assert_same_rows, run_sql, write_tables

SHUFFLE_BY_PAIR = r"Exchange hashpartitioning\(probe_id\S+ gallery_id"


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write synthetic scores with probe and pair skew, duplicates, ties, nulls and missing labels."""
    rng = random.Random(1)
    images = [f"image {n}" for n in range(200)]
    score_rows = [(*rng.choices(images, k=2), rng.randrange(41)) for _ in range(3000)]
    score_rows += [
        (images[0], rng.choice(images), rng.randrange(40)) for _ in range(3000)
    ]
    score_rows += [(images[1], images[9], n % 50) for n in range(2000)]
    score_rows += [(None, images[2], 90)] * 2000
    score_rows += [
        (images[2], None, 90),
        (images[3], images[8], None),
        (images[4], images[4], 99),
    ]
    score_rows += [
        ("", images[5], 2**31 - 1),
        ("", "unlabelled", -(2**31)),
        ("unlabelled", "", 70),
    ]
    labels = [(image, n // 3, n // 9) for n, image in enumerate([*images[:180], ""])]
    labels += [
        labels[9],
        (images[5], 999, 999),
        (images[190], None, None),
        (None, 1, 0),
    ]
    history = [(str(n), 1, *row) for n, row in enumerate(score_rows)]
    data_dir = tmp_path_factory.mktemp("history")
    return write_tables(data_dir, score_history=history, finger_labels=labels)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(settings.SMALL_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def get_plan_tree(df: DataFrame, capsys) -> str:
    """Return the physical plan as text, with each operator followed by its children."""
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "bitmap_bytes", [0, 1 << 20], ids=["full bitmap", "roomy bitmap"]
)
def test_hub_counts_match_reference_sql(
    spark, history_dir, as_if_large, configure, bitmap_bytes
):
    configure(settings.BROADCAST_BYTES.key, bitmap_bytes)
    expected = run_sql(history_dir, FALSE_MATCH_HUBS)
    assert 50 < len(expected) < 150
    assert_same_rows(false_match_hubs(spark, history_dir), expected)


def test_returns_no_hubs_without_false_matches(spark, history_dir):
    assert false_match_hubs(spark, history_dir, match_score=2**31).isEmpty()


def test_non_hub_scores_are_filtered_before_first_shuffle(
    spark, history_dir, as_if_large, capsys
):
    plan = get_plan_tree(false_match_hubs(spark, history_dir), capsys)
    (pre_shuffle_plan,) = re.findall(f"{SHUFFLE_BY_PAIR}(.*?)FileScan", plan, re.S)
    assert (
        pre_shuffle_plan.count("ExistenceJoin") == 2
        and "Exchange" not in pre_shuffle_plan
    )


@pytest.mark.parametrize("small_bytes", [0, 1 << 30], ids=["large", "small"])
def test_candidate_lists_match_reference_sql(
    spark, history_dir, configure, small_bytes
):
    configure(settings.SMALL_BYTES.key, small_bytes)
    assert_same_rows(
        candidate_lists(spark, history_dir), run_sql(history_dir, CANDIDATE_LISTS)
    )


def test_candidate_lists_shuffle_once_without_skew(
    spark, tmp_path, as_if_large, capsys
):
    history = [
        (str(n), 1, f"probe {n % 50}", f"image {n % 31}", n % 7) for n in range(1000)
    ]
    candidates_df = candidate_lists(
        spark, write_tables(tmp_path, score_history=history)
    )
    assert get_plan_tree(candidates_df, capsys).count("Exchange") == 1


def test_candidate_lists_partition_skewed_probes_by_pair(
    spark, history_dir, as_if_large, capsys
):
    assert re.search(
        SHUFFLE_BY_PAIR, get_plan_tree(candidate_lists(spark, history_dir), capsys)
    )
