"""Tests for job output tables and idempotent reruns."""

import pytest
from ridgemill.plans import cells, groups, templates, upserts, upserts_sql
from tests import brute_force
from tests.brute_force import md5
from tests.support import (
    assert_same_rows,
    read_input_rows,
    run_sql,
    read_output_table,
    to_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (upserts.upsert_image_cells, upserts_sql.UPSERT_IMAGE_CELLS),
        (upserts.upsert_image_rows, upserts_sql.UPSERT_IMAGE_ROWS),
    ],
    ids=["cells", "rows"],
)
def test_upsert_handles_overlapping_batches(
    spark, awkward_dir, tmp_path, job, statement
):
    images, puts = (
        read_input_rows(awkward_dir, name) for name in ("images", "image_puts")
    )
    out_dir = str(tmp_path / "out")
    job(
        spark,
        write_tables(tmp_path / "first", images=images, image_puts=puts[60:]),
        out_dir,
    )
    merged_df = job(
        spark, write_tables(tmp_path / "second", image_puts=puts[:90]), out_dir
    )
    assert_same_rows(merged_df, run_sql(awkward_dir, statement))


def test_chunks_are_disjoint_and_every_put_is_sent_once(
    spark, awkward_dir, out_dir, tmp_path
):
    put_ids = sorted(
        {put["put_id"] for put in read_input_rows(awkward_dir, "image_puts")}
    )
    chunks = {
        start // 7: put_ids[start : start + 7] for start in range(0, len(put_ids), 7)
    }

    def send(chunk_no: int, puts: list) -> None:
        with open(tmp_path / f"{chunk_no}.sent", "x") as out_file:
            out_file.write(repr([put.put_id for put in puts]))

    summary_df = upserts.write_put_chunks(
        spark, awkward_dir, out_dir, chunk_size=7, sender=send
    )
    assert_same_rows(
        summary_df.drop("images", "cells"),
        [(n, c[0], c[-1], len(c)) for n, c in chunks.items()],
    )
    sent_chunks = {int(path.stem): path.read_text() for path in tmp_path.glob("*.sent")}
    assert sent_chunks == {chunk_no: repr(chunk) for chunk_no, chunk in chunks.items()}


def test_undecodable_cells_are_quarantined_with_raw_bytes(spark, awkward_dir, out_dir):
    decoded = {
        row[0]: row
        for row in to_sorted_tuples(
            cells.decode_score_cells(spark, awkward_dir, out_dir)
        )
    }
    valid_rows, invalid_rows = [], []
    for raw_cell in read_input_rows(awkward_dir, "score_cells"):
        _, *values, status = decoded[raw_cell["row_key"].hex()]
        if status == "ok":
            valid_rows.append((raw_cell["row_key"], *values, raw_cell["written_at"]))
        else:
            invalid_rows.append((*raw_cell.values(), status))
    assert valid_rows and invalid_rows
    assert_same_rows(read_output_table(spark, out_dir, "decoded_scores"), valid_rows)
    assert_same_rows(
        read_output_table(spark, out_dir, "undecodable_cells"), invalid_rows
    )


def test_merge_latest_scores_is_idempotent(spark, awkward_dir, out_dir):
    initial_rows = to_sorted_tuples(
        cells.merge_latest_scores(spark, awkward_dir, out_dir).drop("outcome")
    )
    rerun_df = cells.merge_latest_scores(spark, awkward_dir, out_dir)
    assert_same_rows(rerun_df.drop("outcome"), initial_rows)
    assert_same_rows(rerun_df.select("outcome").distinct(), [("confirmed",), ("kept",)])


def test_append_mated_groups_is_idempotent_and_keeps_existing_members(
    spark, awkward_dir, out_dir
):
    for _ in range(2):
        mated_df = groups.append_mated_groups(spark, awkward_dir, out_dir)
    members_df = read_output_table(spark, out_dir, "group_members")
    is_mated = "group_name LIKE 'mated%'"
    key_columns = ["template_id", "group_name"]
    assert_same_rows(
        members_df.filter(is_mated).select(key_columns), mated_df.select(key_columns)
    )
    original = run_sql(awkward_dir, "FROM group_members")
    assert_same_rows(
        members_df.filter(f"NOT {is_mated}").select(original.column_names), original
    )


@pytest.mark.parametrize("job", [groups.draw_groups, groups.draw_exact_groups])
def test_larger_sample_fraction_yields_superset(spark, sample_dir, job):
    small_sample, large_sample = (
        set(
            to_sorted_tuples(
                job(
                    spark,
                    sample_dir,
                    probe_fraction=fraction,
                    gallery_fraction=2 * fraction,
                )
            )
        )
        for fraction in (0.1, 0.5)
    )
    assert small_sample and small_sample < large_sample
    assert sum(row[0] == "gallery" for row in large_sample) == len(
        read_input_rows(sample_dir, "templates")
    )


def test_different_seeds_yield_different_samples(spark, sample_dir):
    first_sample, second_sample = (
        set(
            to_sorted_tuples(
                groups.draw_groups(spark, sample_dir, gallery_fraction=0.5, seed=seed)
            )
        )
        for seed in ("one", "two")
    )
    assert 0.35 < len(first_sample & second_sample) / len(first_sample) < 0.65


@pytest.mark.parametrize("wrong", [{"probe_fraction": 1.5}, {"probe_name": "gallery"}])
def test_draw_groups_rejects_invalid_arguments(spark, empty_dir, wrong):
    with pytest.raises(ValueError):
        groups.draw_groups(spark, empty_dir, **wrong)


def test_malformed_lines_are_quarantined(spark, awkward_dir, out_dir):
    templates.parse_minutiae(spark, awkward_dir, out_dir)
    expected = [
        (template["template_id"], line_no, line)
        for template in read_input_rows(awkward_dir, "templates")
        for line_no, line in enumerate((template["xyt"] or "").split("\n"), 1)
        if line.strip(" \t\r") and not brute_force.minutiae(line)
    ]
    assert_same_rows(read_output_table(spark, out_dir, "malformed_lines"), expected)


def test_template_cleaning_is_idempotent(spark, awkward_dir, tmp_path):
    cleaned_df = templates.render_clean_templates(spark, awkward_dir).select(
        "template_id", "xyt"
    )
    xyt_by_id = dict(to_sorted_tuples(cleaned_df))
    cleaned_rows = [
        t | {"xyt": xyt_by_id[t["template_id"]]}
        for t in read_input_rows(awkward_dir, "templates")
    ]
    rerun_df = templates.render_clean_templates(
        spark, write_tables(tmp_path, templates=cleaned_rows)
    )
    assert_same_rows(rerun_df.drop("kept"), [(*row, 0) for row in xyt_by_id.items()])


def test_edge_index_contains_all_template_features(spark, awkward_dir, out_dir):
    templates.edge_feature_index(spark, awkward_dir, out_dir)
    expected = {
        (template["template_id"], (length * 30 + a % 360 // 12) * 30 + b % 360 // 12)
        for template in read_input_rows(awkward_dir, "templates")
        for length, a, b in brute_force.edges(template["xyt"])
    }
    index_df, templates_df = (
        read_output_table(spark, out_dir, name)
        for name in ("edge_index", "template_features")
    )
    assert_same_rows(
        index_df.join(templates_df, "serial").select("template_id", "feature"), expected
    )
