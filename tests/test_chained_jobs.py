"""Batch and streaming jobs chained in one directory can read each other's output tables."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException
from ridgemill.operators.publishing import write_chunk_file
from ridgemill.plans import (
    cells,
    cells_sql,
    learning,
    matching,
    reports,
    upserts,
)
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace
from ridgemill.streaming import monitoring, monitoring_sql
from tests.brute_force import md5
from tests.invented import make_timestamp
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    run_sql,
    read_output_table,
    to_sorted_tuples,
    write_tables,
)


def _expected_final_pngs(data_dir: str) -> dict[str, bytes | None]:
    images = read_input_rows(data_dir, "images")
    writes = [
        (image["loaded_at"], 0, 0, image["image_id"], image["png"]) for image in images
    ]
    default_pngs = dict.fromkeys(write[3] for write in writes)
    writes += [
        (put["put_at"], 1, put["put_id"], put["image_id"], cell["cell_value"])
        for put in read_input_rows(data_dir, "image_puts")
        for cell in put["cells"] or []
        if (cell["qualifier"] or "").lower() == "png"
    ]
    sorted_writes = sorted(writes, key=lambda write: write[:3])
    return default_pngs | {
        image_id: png for *_, image_id, png in sorted_writes if png is not None
    }


def test_stream_reads_saved_table(spark, sample_dir, out_dir):
    for name in ("templates", "group_members"):
        Workspace(spark, out_dir).save(name, read_table(spark, sample_dir, name))
    expected = run_sql(sample_dir, monitoring_sql.STREAM_WATCHLIST_HITS)
    assert len(expected)
    assert_same_rows(
        monitoring.stream_watchlist_hits(spark, out_dir, out_dir), expected
    )


def test_score_streams_consume_recorded_runs(spark, awkward_dir, out_dir):
    scores = to_sorted_tuples(matching.match_probe_gallery(spark, awkward_dir, out_dir))
    for run_number in (1, 2):
        reports.record_match_run(spark, out_dir, run_number)
        windows = monitoring.stream_score_windows(spark, out_dir, out_dir)
        assert_same_rows(windows.select("comparisons"), [(len(scores),)] * run_number)
    best_candidates = monitoring.stream_best_candidates(spark, out_dir, out_dir, top=1)
    sorted_scores = sorted(scores, key=lambda row: row[-1])
    expected = {
        probe: score for *_, probe, gallery, score in sorted_scores if probe != gallery
    }
    assert_same_rows(best_candidates.select("probe_id", "score"), expected.items())

    Workspace(spark, out_dir).save(
        "score_history", read_output_table(spark, out_dir, "score_history")
    )
    with pytest.raises(ValueError, match="replaced"):
        monitoring.stream_score_windows(spark, out_dir, out_dir)


@pytest.fixture(scope="module")
def class_model(spark, sample_dir, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("model"))
    learning.learn_pattern_class(spark, sample_dir, model_dir)
    return model_dir


@pytest.mark.parametrize(
    "upsert", [upserts.upsert_image_cells, upserts.upsert_image_rows]
)
def test_imputed_classes_are_overwritten_only_by_newer_upserts(
    spark, sample_dir, tmp_path, out_dir, class_model, upsert
):
    upsert(spark, sample_dir, out_dir)
    changes = learning.fill_pattern_classes(
        spark, sample_dir, out_dir, class_model
    ).collect()
    class_by_image = dict(
        to_sorted_tuples(
            read_output_table(spark, out_dir, "images").select(
                "image_id", "pattern_class"
            )
        )
    )
    assert changes and all(
        class_by_image[row.image_id] == row.predicted_class for row in changes
    )
    rerun_df = upsert(spark, sample_dir, out_dir)
    assert_same_rows(
        rerun_df.select("image_id", "pattern_class"), class_by_image.items()
    )
    assert learning.fill_pattern_classes(
        spark, sample_dir, out_dir, class_model
    ).isEmpty()
    assert_same_rows(read_output_table(spark, out_dir, "filled_classes"), changes)

    put = (
        1,
        changes[0].image_id,
        make_timestamp(days=999),
        [{"qualifier": "class", "cell_value": b"seen"}],
    )
    updated_df = upsert(
        spark, write_tables(tmp_path / "later", image_puts=[put]), out_dir
    )
    assert_same_rows(
        updated_df.filter("pattern_class = 'seen'").select("image_id"), [put[1:2]]
    )


def test_incremental_matching_reuses_score_table_options(
    spark, awkward_dir, tmp_path, out_dir
):
    templates, members = (
        read_input_rows(awkward_dir, name) for name in ("templates", "group_members")
    )
    initial_dir = write_tables(
        tmp_path, templates=templates, group_members=members[20:70]
    )
    for job, options in (
        (matching.match_linked_edges, {}),
        (matching.match_probe_gallery, {"exclude_self": True}),
    ):
        job(spark, initial_dir, out_dir, **options)
        matching.match_new_members(spark, awkward_dir, out_dir)
        expected = job(spark, awkward_dir, **options)
        assert_same_rows(
            spark.read.parquet(f"{out_dir}/scores").select(expected.columns), expected
        )
    with pytest.raises(ValueError, match="other groups"):
        matching.match_new_members(spark, awkward_dir, out_dir, gallery_name="audit")
    matching.match_custom_scorer(
        spark, initial_dir, scorer=lambda probe, gallery: 7, out_dir=out_dir
    )
    assert reports.report_matches(spark, out_dir).first().score == 7
    with pytest.raises(ValueError, match="scorer"):
        matching.match_new_members(spark, awkward_dir, out_dir)


def test_cells_are_sent_once_and_failed_send_preserves_existing_output(
    spark, awkward_dir, tmp_path, out_dir
):
    def send(chunk, store) -> None:
        assert 0 < len(chunk) <= 7
        for key in chunk["row_key"].to_pylist():
            (tmp_path / key.hex()).touch(exist_ok=False)
        write_chunk_file(chunk, store)

    expected = run_sql(awkward_dir, cells_sql.PUBLISH_MATCH_CELLS)
    options = {"sender": send, "chunk_size": 7}
    assert_same_rows(
        cells.publish_match_cells(spark, awkward_dir, out_dir, **options), expected
    )
    published_mtimes = get_file_mtimes(f"{out_dir}/score_cells")
    with pytest.raises(PythonException, match="FileExistsError"):
        cells.publish_match_cells(spark, awkward_dir, out_dir, **options)
    assert get_file_mtimes(f"{out_dir}/score_cells") == published_mtimes
    assert_same_rows(cells.publish_match_cells(spark, awkward_dir, out_dir), expected)
    assert_same_rows(cells.report_top_scores(spark, out_dir), expected.select(range(4)))
