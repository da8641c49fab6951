"""Tests for atomic table writes and staging data in the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col
from ridgemill.sources import tables
from ridgemill.sources.inputs import read_stream, read_table
from ridgemill.sources.storage import Folder
from ridgemill.sources.tables import Table
from ridgemill.sources.workspace import (
    Workspace,
    drop_staged,
    scratch_scope,
    get_checkpoint_dir,
    stage,
)
from tests.support import assert_same_rows, get_file_mtimes, get_query_plan


def test_table_create_append_replace_and_drop(spark, out_dir):
    table = Table(spark, out_dir)
    assert not table.exists()
    table.create_if_absent(spark.range(9))
    assert table.read().isEmpty() and table.read().columns == ["id"]

    assert table.append(spark.range(3)) == 3
    table.create_if_absent(spark.range(9))
    assert table.replace(table.read().select((col("id") * 2).alias("id"))) == 3
    assert_same_rows(Table(spark, out_dir).read(), [(0,), (2,), (4,)])

    assert_same_rows(spark.read.parquet(out_dir), [(0,), (2,), (4,)])
    assert get_file_mtimes(Path(out_dir).parent) == get_file_mtimes(out_dir)

    table.drop_if_exists()
    table.drop_if_exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert not get_file_mtimes(Path(out_dir).parent)


def test_append_supports_schema_evolution(spark, out_dir):
    Table(spark, out_dir).replace(spark.sql("SELECT 1 AS id, 'a' AS old"))
    Table(spark, out_dir).append(spark.sql("SELECT 'b' AS new, 2 AS id"), "later")
    df = Table(spark, out_dir).read().select("id", "old", "new")
    assert_same_rows(df, [(1, "a", None), (2, None, "b")])


def test_preserves_files_not_written_by_current_run(spark, tmp_path, monkeypatch):
    Table(spark, f"{tmp_path}/t").replace(spark.range(3))
    previous_files = {path.name for path in get_file_mtimes(tmp_path)}
    monkeypatch.setattr(tables, "_made_in_this_run", set())
    Table(spark, f"{tmp_path}/t").replace(spark.range(1))
    assert spark.read.parquet(f"{tmp_path}/t").count() == 1
    assert {
        path.name for path in get_file_mtimes(tmp_path / tables.RETIRED)
    } == previous_files

    (tmp_path / "other").mkdir()
    (tmp_path / "other/notes.txt").write_text("no table")
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/other").replace(spark.range(1))
    Table(spark, f"{tmp_path}/other").drop_if_exists()
    assert (tmp_path / "other/notes.txt").exists()


@pytest.mark.parametrize("write", ["replace", "rewrite"])
def test_recovers_from_interrupted_commit(spark, out_dir, write):
    table = Workspace(spark, out_dir).table("t")
    original_move = Folder.move_to
    table.replace(spark.range(3))

    def fail_on_pending_move(source: Folder, target: Folder) -> None:
        if tables.PENDING in source.path:
            raise RuntimeError("stopped on purpose")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Folder, "move_to", fail_on_pending_move)
        extra_args = [table.files()] if write == "rewrite" else []
        getattr(table, write)(*extra_args, spark.range(7, 9))
    with pytest.raises(OSError, match="being written"):
        read_table(spark, out_dir, "t")
    assert_same_rows(Workspace(spark, out_dir).table("t").read(), [(7,), (8,)])


def _max_value_per_id(df):
    return df.groupBy("id").agg(F.max("value").alias("value"))


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stream(spark, str(tmp_path), "templates")


def test_failed_write_preserves_existing_rows(spark, out_dir):
    table = Table(spark, out_dir)
    table.replace(spark.range(2))
    failing_df = spark.range(4).filter(assert_true(col("id") < 3).isNull())
    for write in (table.replace, table.append, partial(table.append, tag="retried")):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert table.append(spark.range(7, 8), "retried") == 1
    assert table.append(spark.range(7, 8), "retried") == 0
    assert_same_rows(table.read(), [(0,), (1,), (7,)])


def test_group_filter_is_pushed_down_to_scan(spark, awkward_dir, out_dir):
    members_df = read_table(spark, awkward_dir, "group_members")
    Workspace(spark, out_dir).save("group_members", members_df)
    written_df = read_table(spark, out_dir, "group_members")
    assert_same_rows(written_df.select(members_df.columns), members_df)
    filters = get_query_plan(written_df.filter("group_name = 'probe'")).split(
        "Filters: ", 1
    )[1]
    assert "probe" in filters.splitlines()[0]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path for path in stage(spark.range(3)).inputFiles()
    )


def test_staged_tables_are_dropped_explicitly_or_on_scope_exit(spark):
    def exists(path: str) -> bool:
        return Folder(spark, path).exists()

    (unscoped_path,) = stage(spark.range(1, numPartitions=1)).inputFiles()
    with scratch_scope(spark):
        staged_dfs = [stage(spark.range(1, numPartitions=1)) for _ in range(2)]
        (first_path,), (second_path,) = (df.inputFiles() for df in staged_dfs)
        drop_staged(staged_dfs[0])
        assert exists(second_path) and not exists(first_path)
    assert exists(unscoped_path) and not exists(second_path)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
