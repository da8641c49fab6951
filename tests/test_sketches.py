"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ridgemill.plans import scores, scores_sql
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_dir"])
def history_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_per_mille(spark, history_dir):
    scores_by_run = dict(
        to_sorted_tuples(run_sql(history_dir, scores_sql.SORTED_SCORES_BY_RUN))
    )
    actual = to_sorted_tuples(scores.score_quantiles_approximate(spark, history_dir))
    assert len(actual) == 4 * len(scores_by_run)
    for run, per_mille, score_count, quantile in actual:
        assert score_count == len(scores_by_run[run]) and quantile in scores_by_run[run]
        assert (
            bisect_left(scores_by_run[run], quantile)
            <= (per_mille + 0.5) / 1000 * score_count + 1
        )
        assert (
            bisect_right(scores_by_run[run], quantile)
            >= (per_mille - 0.5) / 1000 * score_count - 1
        )


def test_approximate_coverage_is_within_five_percent(spark, history_dir):
    actual = sorted(
        to_sorted_tuples(scores.comparison_coverage_approximate(spark, history_dir))
    )
    expected = sorted(to_sorted_tuples(run_sql(history_dir, scores_sql.EXACT_COVERAGE)))
    for estimates, exact_counts in zip(actual, expected, strict=True):
        assert estimates[:2] == exact_counts[:2]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
