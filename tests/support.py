"""Helpers for writing small test tables and comparing results regardless of row order."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridgemill.sources.inputs import open_table

TEXT = pa.string()
BYTES = pa.binary()
LONG = pa.int64()
TIME = pa.timestamp("us")
_IMAGE_COLUMNS = dict.fromkeys(["image_id", "gender", "pattern_class", "history"], TEXT)

COLUMNS = {
    "delivery_archives": {
        "archive_name": TEXT,
        "expected_sha512": TEXT,
        "archive_bytes": BYTES,
    },
    "manifest_lines": {"manifest_path": TEXT, "line_no": LONG, "line_text": TEXT},
    "scan_files": {"file_path": TEXT, "modified_at": TIME, "file_bytes": BYTES},
    "images": _IMAGE_COLUMNS | {"png": BYTES, "loaded_at": TIME},
    "templates": {
        "template_id": TEXT,
        "image_id": TEXT,
        "brw": BYTES,
        **dict.fromkeys(["dm", "hcm", "lcm", "lfm", "min_text", "qm", "xyt"], TEXT),
        "extracted_at": TIME,
    },
    "group_members": {
        **dict.fromkeys(["member_id", "template_id", "group_name"], TEXT),
        "template_copy": pa.struct(
            {"template_id": TEXT, "xyt": TEXT, "image": pa.struct(_IMAGE_COLUMNS)}
        ),
        "added_at": TIME,
    },
    "image_puts": {
        "put_id": LONG,
        "image_id": TEXT,
        "put_at": TIME,
        "cells": pa.list_(pa.struct({"qualifier": TEXT, "cell_value": BYTES})),
    },
    "score_history": {
        "score_id": TEXT,
        "run_id": LONG,
        "probe_id": TEXT,
        "gallery_id": TEXT,
        "score": pa.int32(),
        "scored_at": TIME,
    },
    "score_cells": {
        **dict.fromkeys(["row_key", "probe_cell", "gallery_cell", "score_cell"], BYTES),
        "written_at": TIME,
    },
    "verify_requests": {
        "request_id": LONG,
        "station_id": LONG,
        "requested_at": TIME,
        "probe_template_id": TEXT,
        "claimed_template_id": TEXT,
    },
    "finger_labels": {"image_id": TEXT, "finger_id": LONG, "subject_id": LONG},
    "match_runs": {
        "run_id": LONG,
        "started_at": TIME,
        "probe_name": TEXT,
        "gallery_name": TEXT,
    },
    "embeddings": {
        "vec_id": LONG,
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write rows to Parquet, given as tuples in column order or dicts (missing keys are null)."""
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[table_name], row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in COLUMNS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_output_table(spark, out_dir: str, table_name: str) -> DataFrame:
    return open_table(spark, out_dir, table_name).read()


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB"}) as db:
        for table_name in COLUMNS:
            db.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return db.sql(statement).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to deterministically sorted tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(tuple, rows), key=sort_key)


def _equal(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    found = to_sorted_tuples(found)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
