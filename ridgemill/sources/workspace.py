"""Job output directories, and scratch tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ridgemill.sources.inputs import read_table, open_table
from ridgemill.sources.storage import Folder
from ridgemill.sources.tables import PENDING, Table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[str]] = ContextVar(
    "scratch tables of the innermost scope"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridgemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ridgemill/{app_id}/{uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write ends, rather than on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    _scratch_scope.get([]).append(path)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _scratch_paths[staged] = path
    return staged


def drop_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        Folder(df.sparkSession, _scratch_paths.pop(df)).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within the block on exit. Results must be saved before then."""
    token = _scratch_scope.set(paths := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in paths:
            Folder(spark, path).remove()


def stage_with_metrics(rows: DataFrame, **aggs: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(observation, *(expr.alias(name) for name, expr in aggs.items()))
    )
    return staged, observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    staged, metrics = stage_with_metrics(rows, rows_written=count("*"))
    return staged, metrics["rows_written"]


class Workspace:
    """A job's output directory. Defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self._tables: dict[str, Table] = {}
        for name in self.markers(PENDING).names() if folder else ():
            self.table(name).finish_write()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = open_table(self.spark, self.folder, name)
        return self._tables[name]

    def current(self, name: str, data_dir: str) -> DataFrame:
        """Read all columns of a table from this workspace, falling back to ``data_dir``."""
        table = self.table(name)
        return (
            table.read()
            if table.exists()
            else read_table(self.spark, data_dir, name, False)
        )

    def markers(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table, then read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()
