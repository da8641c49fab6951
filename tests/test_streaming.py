"""Tests that final stream output is independent of order, batching, restarts and interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from ridgemill.sources.tables import Table
from ridgemill.streaming import (
    folds,
    monitoring,
    verification,
)
from tests import brute_force
from tests.invented import make_timestamp
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    get_query_plan,
    run_sql,
    write_rows,
)


def expected_latest_templates(data_dir: str) -> list[tuple]:
    latest_by_image = {}
    for put in sorted(
        read_input_rows(data_dir, "image_puts"),
        key=lambda p: (p["put_at"], p["put_id"]),
    ):
        for cell in put["cells"] or []:
            if (cell["qualifier"] or "").lower() == "png" and cell[
                "cell_value"
            ] is not None:
                latest_by_image[put["image_id"]] = put["put_id"], cell["cell_value"]
    return [
        (image_id, put_id, *brute_force.extract(png))
        for image_id, (put_id, png) in latest_by_image.items()
    ]


def _split_into_batches(table_name: str, tables: dict[str, list]) -> list[list]:
    """Randomly split a table's rows into three batches, with watchlist templates in the first."""
    watchlist_ids = {
        member[1] for member in tables["group_members"] if member[2] == "probe"
    }
    rng, batches = random.Random(7), [[], [], []]
    for row in tables[table_name]:
        is_watchlisted = (
            table_name == "templates" and row["template_id"] in watchlist_ids
        )
        batches[0 if is_watchlisted else rng.randrange(3)].append(row)
    return batches


def _fail_after_first_write(monkeypatch: pytest.MonkeyPatch) -> None:
    original_finish_write = Table.finish_write

    def finish_write_and_fail(table: Table) -> None:
        original_finish_write(table)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(Table, "finish_write", finish_write_and_fail)


def test_output_table_is_readable_while_stream_runs(spark, tmp_path, out_dir):
    def append_score(gallery_id: str, score: int) -> None:
        staging_path = tmp_path / "score_history.parquet/_draft"
        write_rows(
            staging_path,
            "score_history",
            [(gallery_id, 1, "probe", gallery_id, score, make_timestamp())],
        )
        staging_path.rename(staging_path.with_name(f"{gallery_id}.parquet"))

    append_score("first", 5)
    job = partial(monitoring.stream_best_candidates, every="200 milliseconds", top=2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, str(tmp_path), out_dir)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_score("best", 9)
            append_score("worst", 1)
            query.processAllAvailable()
            candidates_df = spark.read.parquet(f"{out_dir}/best_candidates")
            assert_same_rows(
                candidates_df.select("place", "gallery_id"), [(1, "best"), (2, "first")]
            )
        finally:
            query.stop()


def test_best_candidates_applies_partial_top_k_before_shuffle(spark):
    columns = [
        "id % 2 AS probe_id",
        "id AS gallery_id",
        "id AS score",
        "id AS reached_at",
    ]
    batch_df = spark.range(9).selectExpr(*columns)
    assert "row_number(), 3, Partial" in get_query_plan(
        folds.best_candidates(batch_df, 3)
    )


def _corrupt_files(paths) -> None:
    """Overwrite Parquet files with zeros so that any job that still reads them fails."""
    for path in paths:
        if path.suffix == ".parquet":
            path.write_bytes(bytes(path.stat().st_size))


def test_sessions_read_only_days_affected_by_batch(spark, tmp_path, out_dir):
    def process_batch(*minutes: int) -> list[tuple]:
        rows = [
            (minute, 1, make_timestamp(minutes=minute), "shown", "claimed")
            for minute in minutes
        ]
        path = tmp_path / f"verify_requests.parquet/{minutes[0]}.parquet"
        write_rows(path, "verify_requests", rows)
        sessions_df = verification.stream_attempt_sessions(
            spark, str(tmp_path), out_dir
        )
        return sorted(row.attempts for row in sessions_df.collect())

    assert process_batch(60, 61, 62) == [3]
    _corrupt_files(get_file_mtimes(Path(out_dir, "attempts")))
    midnight = 10 * 24 * 60
    assert process_batch(midnight - 6, midnight - 3, midnight + 4) == [3]
    assert process_batch(midnight + 1) == [3, 4]
