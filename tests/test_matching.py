"""Tests for scorers, output score tables and searches that prune candidate pairs."""

import math
import random
import re
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from ridgemill.plans import (
    evaluation,
    learning,
    learning_sql,
    matching,
    matching_sql,
    search,
    search_sql,
    templates,
)
from tests import brute_force, invented
from tests.invented import make_timestamp, format_xyt
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    get_query_plan,
    run_sql,
    read_output_table,
    to_sorted_tuples,
    write_tables,
)


def _write_dataset(data_dir, **groups: dict[str, invented.Points]) -> str:
    """Write input tables for the given groups of templates, with one image ID per template."""
    points_by_id = {
        key: points for group in groups.values() for key, points in group.items()
    }
    return write_tables(
        data_dir,
        templates=[
            {
                "template_id": key,
                "image_id": key,
                "xyt": format_xyt(points),
                "extracted_at": make_timestamp(),
            }
            for key, points in points_by_id.items()
        ],
        group_members=[
            (f"{name} {key}", key, name, None, make_timestamp())
            for name in groups
            for key in groups[name]
        ],
        finger_labels=[(key, int(key.split("-")[0]), 1) for key in points_by_id],
    )


def test_edge_scores_match_brute_force_and_are_symmetric(spark, awkward_dir, out_dir):
    xyt_by_id = {
        row["template_id"]: row["xyt"]
        for row in read_input_rows(awkward_dir, "templates")
    }
    members = read_input_rows(awkward_dir, "group_members")
    audit_ids = {
        row["template_id"] for row in members if row["group_name"] == "audit"
    } & set(xyt_by_id)
    matching.match_probe_gallery(
        spark, awkward_dir, out_dir, "audit", "audit", exclude_self=True
    )

    scores_df = read_output_table(spark, out_dir, "scores")
    expected = [
        (a, b, brute_force.edge_score(xyt_by_id[min(a, b)], xyt_by_id[max(a, b)]))
        for a, b in product(audit_ids, repeat=2)
        if a != b
    ]
    assert_same_rows(
        scores_df.select("probe_template_id", "gallery_template_id", "score"), expected
    )


def test_unknown_group_overwrites_scores_with_empty_table(spark, awkward_dir, out_dir):
    full_df = matching.match_probe_gallery(spark, awkward_dir, out_dir)
    assert not full_df.isEmpty()
    empty_df = matching.match_probe_gallery(
        spark, awkward_dir, out_dir, probe_name="nobody"
    )
    assert empty_df.dtypes == full_df.dtypes
    assert read_output_table(spark, out_dir, "scores").isEmpty()


@pytest.mark.parametrize("job", [matching.match_within_class, search.identify_probes])
def test_pair_generation_avoids_cross_join(spark, awkward_dir, job):
    plan = get_query_plan(job(spark, awkward_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_precomputed_edge_table_produces_same_scores(spark, awkward_dir, out_dir):
    templates.minutia_edges(spark, awkward_dir, out_dir)
    actual_df = matching.match_edge_tables(
        spark, awkward_dir, edges_dir=out_dir, min_score=1
    )
    assert "Python" not in get_query_plan(actual_df)
    assert_same_rows(actual_df, run_sql(awkward_dir, matching_sql.PAIRS_WITH_EVIDENCE))


def test_default_custom_scorer_matches_reference_sql(spark, data_dir):
    actual = matching.match_custom_scorer(spark, data_dir).toArrow()
    expected = run_sql(data_dir, matching_sql.OVERLAY_SCORES)
    assert_same_rows(actual.drop_columns("failure_reason"), expected)
    assert all(
        bool(row["failure_reason"]) == row["failed"] for row in actual.to_pylist()
    )


def test_custom_scorer_failures_are_isolated_per_pair(spark, tmp_path):
    def score_by_line_count_diff(probe: str, gallery: str) -> int:
        return {0: 0, 1: -7, 2: 2.5, 3: 2**40}[gallery.count("\n") - probe.count("\n")]

    gallery = {f"{size}-g": [(1, 1, 1, 1)] * size for size in range(1, 6)}
    data_dir = _write_dataset(tmp_path, probe={"1-p": [(1, 1, 1, 1)]}, gallery=gallery)
    actual_df = matching.match_custom_scorer(
        spark, data_dir, scorer=score_by_line_count_diff
    )
    expected_failures = [(key, None, True) for key in ("3-g", "4-g", "5-g")]
    assert_same_rows(
        actual_df.select("gallery_template_id", "score", "failed"),
        [("1-g", 0, False), ("2-g", -7, False), *expected_failures],
    )


def test_incremental_match_adds_missing_scores_idempotently(
    spark, awkward_dir, out_dir
):
    new_scores = matching.match_new_members(spark, awkward_dir, out_dir).toArrow()
    all_scores = run_sql(awkward_dir, matching_sql.MATCH_PROBE_GALLERY)
    assert 0 < len(new_scores) < len(all_scores)
    mtimes_before = get_file_mtimes(out_dir)

    assert_same_rows(
        matching.match_new_members(spark, awkward_dir, out_dir), new_scores
    )
    assert_same_rows(
        read_output_table(spark, out_dir, "scores").select(all_scores.column_names),
        all_scores,
    )
    assert mtimes_before.items() <= get_file_mtimes(out_dir).items()


def test_incremental_match_extends_existing_score_table(
    spark, awkward_dir, tmp_path, out_dir
):
    template_rows, members = (
        read_input_rows(awkward_dir, name) for name in ("templates", "group_members")
    )
    initial_dir = write_tables(
        tmp_path, templates=template_rows, group_members=members[20:70]
    )
    matching.match_probe_gallery(spark, initial_dir, out_dir)
    matching.match_new_members(spark, awkward_dir, out_dir)
    all_scores = run_sql(awkward_dir, matching_sql.MATCH_PROBE_GALLERY)
    assert_same_rows(
        read_output_table(spark, out_dir, "scores").select(all_scores.column_names),
        all_scores,
    )


def test_linked_score_finds_mates_at_any_rotation_and_ignores_noise(spark, tmp_path):
    rng = random.Random(2)
    fingers = [invented.make_minutiae(rng) for _ in range(12)]
    probes = {
        f"{finger_id}-probe": invented.rotate_and_translate(
            invented.make_impression(rng, points), 30 * finger_id
        )
        for finger_id, points in enumerate(fingers)
    }
    gallery = {f"{finger_id}-mate": points for finger_id, points in enumerate(fingers)}
    gallery |= {"98-empty": [], "99-noise": invented.make_minutiae(rng, 300)}
    rows = to_sorted_tuples(
        matching.match_linked_edges(
            spark, _write_dataset(tmp_path, probe=probes, gallery=gallery)
        )
    )

    assert len(rows) == len(probes) * len(gallery)
    genuine_scores = [
        score for p, g, *_, score in rows if p.split("-")[0] == g.split("-")[0]
    ]
    impostor_scores = [
        score for p, g, *_, score in rows if p.split("-")[0] != g.split("-")[0]
    ]
    assert min(genuine_scores) >= 40 and max(impostor_scores) <= 20


def test_linked_scores_match_brute_force(spark, sample_dir):
    xyt_by_id = {
        row["template_id"]: row["xyt"]
        for row in read_input_rows(sample_dir, "templates")
    }
    actual = matching.match_linked_edges(spark, sample_dir).toArrow()
    expected_pairs = run_sql(sample_dir, matching_sql.MATCH_PROBE_GALLERY).drop_columns(
        "score"
    )
    assert_same_rows(actual.drop_columns("score"), expected_pairs)
    for probe_id, gallery_id, *_, score in to_sorted_tuples(actual):
        assert score == brute_force.compute_match_score(
            xyt_by_id[probe_id], xyt_by_id[gallery_id]
        )


def test_linked_self_match_score_is_at_least_edge_count(spark, awkward_dir):
    xyt_by_id = {
        row["template_id"]: row["xyt"]
        for row in read_input_rows(awkward_dir, "templates")
    }
    actual = matching.match_linked_edges(spark, awkward_dir).toArrow()
    expected_pairs = run_sql(
        awkward_dir, matching_sql.MATCH_PROBE_GALLERY
    ).drop_columns("score")
    assert_same_rows(actual.drop_columns("score"), expected_pairs)
    for probe_id, gallery_id, *_, score in to_sorted_tuples(actual):
        edge_counts = [
            len(brute_force.edges(xyt_by_id[key])) for key in (probe_id, gallery_id)
        ]
        assert (
            score >= edge_counts[0]
            if probe_id == gallery_id
            else score == 0 or all(edge_counts)
        )


def test_searching_all_saved_bins_matches_exhaustive_search(
    spark, awkward_dir, out_dir
):
    learning.learn_gallery_bins(spark, awkward_dir, out_dir, bins=3)
    search.store_binned_gallery(spark, awkward_dir, out_dir, model_dir=out_dir)
    with pytest.raises(ValueError, match="audit"):
        search.identify_in_bins(
            spark, awkward_dir, gallery_name="audit", gallery_dir=out_dir
        )
    actual_df = search.identify_in_bins(
        spark, awkward_dir, visited=3, gallery_dir=out_dir
    )
    assert re.search(r"PartitionFilters: .*bin_no", get_query_plan(actual_df))
    assert_same_rows(actual_df, run_sql(awkward_dir, search_sql.IDENTIFY_PROBES))


def test_searching_nearest_bins_finds_most_mates(spark, large_dir):
    labels = {
        row["image_id"]: row["finger_id"]
        for row in read_input_rows(large_dir, "finger_labels")
    }
    template_rows = read_input_rows(large_dir, "templates")
    finger_by_template = {
        row["template_id"]: labels.get(row["image_id"]) for row in template_rows
    }

    def find_mates(job) -> set[tuple]:
        rows = to_sorted_tuples(job(spark, large_dir, "audit").drop("place"))
        return {
            row
            for row in rows
            if row[1] in labels and labels[row[1]] == finger_by_template[row[0]]
        }

    exhaustive_mates = find_mates(search.identify_probes)
    binned_mates = find_mates(search.identify_in_bins)
    assert len(exhaustive_mates & binned_mates) >= 0.9 * len(exhaustive_mates) > 20


def test_binned_search_maintains_recall_with_many_bins(spark, large_dir, out_dir):
    assert search.store_binned_gallery(spark, large_dir, out_dir, bins=96).count() >= 80
    exhaustive_rows = to_sorted_tuples(
        search.identify_probes(spark, large_dir, "audit")
    )
    candidates_df = search.identify_in_bins(
        spark, large_dir, "audit", gallery_dir=out_dir, trial_probes=30
    )
    actual = set(to_sorted_tuples(candidates_df.drop("place")))
    for top_k in (1, 5):
        expected = {
            (probe, image, score)
            for probe, rank, image, score in exhaustive_rows
            if rank <= top_k
        }
        assert len(actual & expected) >= 0.9 * len(expected) > 100


def test_compare_scorers_computes_metrics_on_labelled_claims(spark, data_dir):
    labels = {
        row[:2]: row[2]
        for row in to_sorted_tuples(run_sql(data_dir, learning_sql.LABELLED_CLAIMS))
    }
    aligned = to_sorted_tuples(run_sql(data_dir, search_sql.ALIGN_PAIRS))
    actual = {
        row[0]: row[1:]
        for row in to_sorted_tuples(evaluation.compare_scorers(spark, data_dir))
    }
    xyt_by_id = {
        row["template_id"]: row["xyt"] for row in read_input_rows(data_dir, "templates")
    }
    labelled = (row for row in aligned if labels[row[:2]] is not None)
    aligned = [
        (*row, brute_force.compute_match_score(xyt_by_id[row[0]], xyt_by_id[row[1]]))
        for row in labelled
    ]
    for scorer, column in (("edge_count", 2), ("consistent", 4), ("linked", 5)):
        genuine_scores, impostor_scores = (
            [r[column] for r in aligned if labels[r[:2]] is g] for g in (True, False)
        )
        error_rates = {
            threshold: (
                Fraction(
                    sum(score >= threshold for score in impostor_scores),
                    len(impostor_scores),
                ),
                Fraction(
                    sum(score < threshold for score in genuine_scores),
                    len(genuine_scores),
                ),
            )
            for threshold in sorted({*genuine_scores, *impostor_scores})
        }
        eer_threshold = min(
            error_rates, key=lambda t: abs(error_rates[t][0] - error_rates[t][1])
        )
        auc = brute_force.area_under_roc(genuine_scores, impostor_scores)
        expected = (
            len(genuine_scores),
            len(impostor_scores),
            auc,
            eer_threshold,
            *map(float, error_rates[eer_threshold]),
        )
        assert_same_rows([actual[scorer]], [expected])


def _assert_precision_and_recall(
    actual, expected, is_required, max_miss_rate: float
) -> None:
    """Assert no false positives, no missed required pairs and a bounded miss rate for the rest."""
    actual, expected = (
        {row[:2]: row for row in to_sorted_tuples(rows)} for rows in (actual, expected)
    )
    assert_same_rows(actual.values(), [expected[pair] for pair in actual])
    missing_rows = [row for pair, row in expected.items() if pair not in actual]
    optional_rows = [row for row in expected.values() if not is_required(row)]
    assert optional_rows and not any(map(is_required, missing_rows))
    assert len(missing_rows) <= math.ceil(max_miss_rate * len(optional_rows))


@pytest.mark.parametrize("collection", ["awkward_dir", "large_dir"])
def test_approximate_identification_misses_few_strong_matches(
    spark, collection, request
):
    data_dir = request.getfixturevalue(collection)
    actual = search.identify_approximate(spark, data_dir).toArrow()
    assert len({row[:2] for row in to_sorted_tuples(actual)}) == len(actual)
    expected = run_sql(data_dir, search_sql.ALL_STRONG_MATCHES)
    _assert_precision_and_recall(actual, expected, lambda row: row[0] == row[1], 0.2)


@pytest.mark.parametrize("collection", ["awkward_dir", "large_dir"])
def test_duplicate_search_misses_few_similar_pairs(spark, collection, request):
    data_dir = request.getfixturevalue(collection)
    actual = search.find_duplicate_enrolments(spark, data_dir).toArrow()
    assert len({row[:2] for row in to_sorted_tuples(actual)}) == len(actual)
    expected = run_sql(data_dir, search_sql.ALL_SIMILAR_TEMPLATES)
    _assert_precision_and_recall(actual, expected, lambda row: row[2] == 1, 0.1)


def test_approximate_and_duplicate_searches_handle_sparse_and_dense_templates(
    spark, tmp_path
):
    rng = random.Random(8)

    def make_sparse_minutia_pairs() -> invented.Points:
        grid_points = product(range(0, 1200, 200), repeat=2)
        return [
            (x + rng.randrange(50), y + rng.randrange(50), rng.randrange(360), 50)
            for x, y in grid_points
            for _ in range(2)
        ]

    factories = [
        make_sparse_minutia_pairs,
        lambda: invented.make_minutiae(rng, 80),
        lambda: invented.make_minutiae(rng, 150),
    ]
    fingers = [factory() for factory in factories for _ in range(8)]
    audit = {f"{finger_id}-whole": points for finger_id, points in enumerate(fingers)}
    gallery = {
        f"{finger_id}-part": points[: len(points) * 3 // 4]
        for finger_id, points in enumerate(fingers)
    }
    data_dir = _write_dataset(tmp_path, audit=audit, gallery=gallery)
    for job, reference_sql, expected_count in (
        (search.identify_approximate, search_sql.ALL_STRONG_MATCHES, 16),
        (search.find_duplicate_enrolments, search_sql.ALL_SIMILAR_TEMPLATES, 24),
    ):
        assert len(expected := run_sql(data_dir, reference_sql)) == expected_count
        assert_same_rows(job(spark, data_dir), expected)


def test_mosaic_drops_and_counts_minutiae_below_min_share(spark, tmp_path):
    shared_points = [
        (x, y, (x * y) % 360, 70) for x, y in product(range(20, 260, 47), repeat=2)
    ]
    gallery = {f"1-{i}": [*shared_points, (400, 30 * i, 0, 10)] for i in range(8)}
    data_dir = _write_dataset(tmp_path, gallery=gallery)
    for min_share, expected in ((0.0, (44, 0)), (0.2, (36, 8))):
        mosaics_df = templates.mosaic_finger_templates(
            spark, data_dir, min_share=min_share
        )
        assert mosaics_df.select("minutiae", "dropped").collect() == [expected]


def test_mosaic_reconstructs_template_from_partial_impressions(spark, tmp_path):
    rng = random.Random(4)
    all_points = invented.make_minutiae(rng, 60)
    gallery = {
        f"1-{i}": invented.make_impression(rng, rng.sample(all_points, 42))
        for i in range(4)
    }
    gallery |= {
        "1-mislabelled": invented.make_minutiae(rng, 25),
        "2-alone": all_points[:5],
        "3-empty": [],
    }
    mosaics_df = templates.mosaic_finger_templates(
        spark, _write_dataset(tmp_path, gallery=gallery)
    )
    merged_row, single_impression_row = mosaics_df.orderBy("finger_id").collect()

    assert (merged_row.impressions, merged_row.merged) == (5, 4)
    assert 55 <= merged_row.minutiae == len(brute_force.minutiae(merged_row.xyt)) <= 60
    probe_xyt = format_xyt(invented.make_impression(rng, all_points))
    best_single_score = max(
        brute_force.edge_score(probe_xyt, format_xyt(points))
        for points in gallery.values()
    )
    assert brute_force.edge_score(probe_xyt, merged_row.xyt) > 1.3 * best_single_score
    assert brute_force.minutiae(single_impression_row.xyt) == set(all_points[:5])


def test_builds_mosaic_for_every_labelled_finger_with_minutiae(spark, data_dir):
    finger_by_image = {
        row["image_id"]: row["finger_id"]
        for row in read_input_rows(data_dir, "finger_labels")
    }
    eligible_image_ids = {
        template["image_id"]
        for template in read_input_rows(data_dir, "templates")
        if template["image_id"] in finger_by_image
        and brute_force.minutiae(template["xyt"])
    }
    finger_ids = [finger_by_image[image_id] for image_id in eligible_image_ids]
    mosaics_df = templates.mosaic_finger_templates(spark, data_dir)
    is_valid = col("merged").between(1, col("impressions")) & (col("minutiae") > 0)
    assert_same_rows(
        mosaics_df.select("finger_id", "impressions", is_valid),
        [
            (finger_id, finger_ids.count(finger_id), True)
            for finger_id in set(finger_ids)
        ],
    )
