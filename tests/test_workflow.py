"""Tests for the end-to-end pipeline, recovery from interrupted runs, and the CLI."""

import logging
import math
import random
from itertools import count, islice
from pathlib import Path

import pytest

from ridgemill import cli
from ridgemill.jobs import JOBS
from ridgemill.plans import intake_sql, matching, reports, workflow
from tests import brute_force
from tests.invented import make_timestamp, encode_png, make_ridge_image, make_sidecar
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    run_sql,
    read_output_table,
    to_sorted_tuples,
    write_rows,
    write_tables,
)

SAMPLE_FRACTIONS = {"probe": 0.001, "gallery": 0.01}


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory) -> str:
    """Write input images, most with sampled paths; one is corrupt and one has no sidecar."""
    rng, paths = random.Random(6), [f"/v/cards/other{i}.png" for i in range(3)]
    for (name, fraction), size in zip(SAMPLE_FRACTIONS.items(), (4, 8)):
        candidates = (f"/v/cards/{name}{i}.png" for i in count())
        paths += islice(
            (p for p in candidates if brute_force.is_sampled(name, p, fraction)), size
        )
    images = [encode_png(make_ridge_image(rng, breaks=12)) for _ in range(5)]
    files = {path: rng.choice(images) for path in paths} | {paths[3]: b"not a picture"}
    files |= {path.replace(".png", ".txt"): make_sidecar() for path in paths[:-1]}
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        manifest_lines=[
            ("/v/cards/x.lst", n, path[3:]) for n, path in enumerate(files, 1)
        ],
        scan_files=[
            (path, make_timestamp(), content) for path, content in files.items()
        ],
    )


def _expected_stage_outputs(data_dir: str) -> dict[str, list]:
    """Return the expected output rows for each stage."""
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(data_dir, "scan_files")
    }
    loaded = run_sql(data_dir, intake_sql.LOAD_IMAGES)["png_path"].to_pylist()
    extracted = [path for path in loaded if brute_force.decode(files[path])]
    probes, gallery = (
        [path for path in extracted if brute_force.is_sampled(name, path, fraction)]
        for name, fraction in SAMPLE_FRACTIONS.items()
    )
    xyt = {path: brute_force.extract(files[path])[2] for path in probes + gallery}
    scores = [
        (p, g, brute_force.edge_score(xyt[p], xyt[g])) for p in probes for g in gallery
    ]
    return {
        "load": loaded,
        "extract": extracted,
        "draw": probes + gallery,
        "match": scores,
    }


def _expected_report(scores: list[tuple]) -> list[tuple]:
    top_scores = sorted(scores, key=lambda row: (-row[2], row))[:10]
    return [(rank, *row) for rank, row in enumerate(top_scores, 1)]


def test_pipeline_matches_brute_force(spark, sample_dir):
    expected = _expected_report(_expected_stage_outputs(sample_dir)["match"])
    assert expected
    assert_same_rows(workflow.run_all_stages(spark, sample_dir), expected)


def test_skips_completed_stages_after_partial_or_full_run(spark, delivery_dir, out_dir):
    expected = _expected_report(_expected_stage_outputs(delivery_dir)["match"])
    assert expected[0][3] > 0 and len(expected) == 10

    assert workflow.run_all_stages(spark, delivery_dir, out_dir, "load").count() == 14
    load_mtimes = get_file_mtimes(out_dir)
    assert_same_rows(workflow.run_all_stages(spark, delivery_dir, out_dir), expected)
    full_run_mtimes = get_file_mtimes(out_dir)
    assert load_mtimes.items() < full_run_mtimes.items()
    assert_same_rows(workflow.run_all_stages(spark, delivery_dir, out_dir), expected)
    assert get_file_mtimes(out_dir) == full_run_mtimes


def test_default_plugins_filter_minutiae_by_quality_and_score_overlap(
    spark, delivery_dir
):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(delivery_dir, "scan_files")
    }

    def extract_reliable_minutiae(path: str) -> list[tuple]:
        return [
            m
            for m in brute_force.minutiae(brute_force.extract(files[path])[2])
            if m[3] >= 60
        ]

    def is_within_tolerance(a: tuple, b: tuple) -> bool:
        return (
            math.dist(a[:2], b[:2]) <= 20
            and brute_force.angular_distance(a[2], b[2]) <= 20
        )

    def build_row(*paths: str) -> tuple:
        probe, gallery = map(extract_reliable_minutiae, paths)
        score = sum(any(is_within_tolerance(a, b) for b in gallery) for a in probe)
        outcome = (score, False) if probe and gallery else (None, True)
        return *paths, *map(brute_force.md5, paths), *outcome

    expected = [
        build_row(probe, gallery)
        for probe, gallery, _ in _expected_stage_outputs(delivery_dir)["match"]
    ]
    assert_same_rows(workflow.run_custom_stages(spark, delivery_dir), expected)


def test_failed_stage_is_not_marked_complete(spark, delivery_dir, out_dir):
    with pytest.raises(ValueError, match="usage.*load.*extract.*draw.*match"):
        workflow.run_all_stages(spark, delivery_dir, out_dir, "polish")
    with pytest.raises(FileNotFoundError):
        workflow.run_all_stages(spark, delivery_dir, out_dir, "extract")
    assert not get_file_mtimes(out_dir)


def test_run_resumes_from_interrupted_stage(spark, delivery_dir):
    stage_outputs = _expected_stage_outputs(delivery_dir)
    outcomes = {
        1: ["ran", "stopped", "not_reached", "not_reached"],
        2: ["skipped", "ran", "ran", "ran"],
        3: ["skipped"] * 4,
    }
    expected = [
        (attempt, stage, outcome, len(rows) if outcome in ("ran", "skipped") else None)
        for attempt in outcomes
        for (stage, rows), outcome in zip(stage_outputs.items(), outcomes[attempt])
    ]
    assert_same_rows(workflow.resume_stopped_run(spark, delivery_dir), expected)


def test_cli_chains_jobs_through_shared_output_dir(
    spark, delivery_dir, out_dir, caplog
):
    caplog.set_level(logging.INFO, "ridgemill")
    name_args = ["--probe-name", "few", "--gallery-name", "all"]
    out_args = ["--out-dir", out_dir]
    fraction_args = ["--probe-fraction", "0.3", "--gallery-fraction", "1"]
    cli.main(["load_images", delivery_dir, *out_args])
    cli.main(["extract_templates", out_dir, *out_args])
    cli.main(["draw_groups", out_dir, *out_args, *name_args, *fraction_args])
    cli.main(
        [
            "match_probe_gallery",
            out_dir,
            *out_args,
            *name_args,
            "--save",
            f"{out_dir}/result",
        ]
    )

    template_ids = [
        row.template_id
        for row in read_output_table(spark, out_dir, "templates").collect()
    ]
    probe_count = sum(brute_force.is_sampled("few", key, 0.3) for key in template_ids)
    assert spark.read.parquet(f"{out_dir}/result").count() == probe_count * 13 > 0
    assert caplog.messages == [
        "loaded 14 images and set 1 records aside",
        "extracted 13 templates from 14 images",
        f"drew groups of {dict(few=probe_count, all=13)} from 13 templates",
        f"scored {probe_count * 13} pairs of {probe_count} probes and 13 gallery templates",
    ]


def test_match_results_can_be_reported_queried_and_recorded(
    spark, awkward_dir, out_dir
):
    scores = to_sorted_tuples(matching.match_probe_gallery(spark, awkward_dir, out_dir))
    top_scores = sorted(scores, key=lambda row: (-row[4], row))[:3]
    report_df = reports.report_matches(spark, out_dir, top=3)
    assert_same_rows(
        report_df, [(rank, *row) for rank, row in enumerate(top_scores, 1)]
    )

    existing_history = [("s", 1, "a", "b", 9, make_timestamp())]
    write_rows(
        Path(out_dir, "score_history.parquet"), "score_history", existing_history
    )
    for run_id in (2, 2, 3):
        recorded_df = reports.record_match_run(spark, out_dir, run_id)
    assert_same_rows(
        recorded_df.select("probe_id", "gallery_id", "score"), [r[2:] for r in scores]
    )
    statement = (
        "SELECT count(*), count(DISTINCT score_id), max(run_id) FROM score_history"
    )
    row_count = 1 + 2 * len(scores)
    assert_same_rows(
        reports.query_tables(spark, out_dir, statement), [(row_count, row_count, 3)]
    )


def test_cli_lists_all_jobs_and_rejects_unknown_job(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    with pytest.raises(SystemExit):
        parser.parse_args(["polish_images", "folder"])
    assert "usage:" in capsys.readouterr().err
