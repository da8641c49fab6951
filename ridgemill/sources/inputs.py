"""Batch and streaming readers for stored tables. Both resolve a table name to the same data."""

from pyspark.sql import DataFrame, SparkSession

from ridgemill.sources.schemas import PARTITIONING, SCHEMAS
from ridgemill.sources.storage import Folder
from ridgemill.sources.tables import Table


def list_table_names(spark: SparkSession, data_dir: str) -> set[str]:
    return {
        name.removesuffix(".parquet")
        for name in Folder(spark, data_dir).names()
        if name.endswith(".parquet") or Table(spark, f"{data_dir}/{name}").exists()
    }


def open_table(
    spark: SparkSession, folder: str, name: str, declared: bool = False
) -> Table:
    """Open a table, applying its declared schema if ``declared`` is set or it is partitioned."""
    partition_by = PARTITIONING.get(name, ())
    schema = SCHEMAS.get(name) if declared or partition_by else None
    return Table(spark, f"{folder}/{name}", schema, partition_by)


def _open_table_if_exists(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> Table | None:
    table = open_table(spark, data_dir, name, declared)
    if table.is_half_written():
        raise OSError(
            f"{table.path} is being written; if that job has stopped, start it again"
        )
    return table if table.exists() else None


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table an earlier job wrote to ``data_dir``, falling back to ``<name>.parquet`` there.

    Pass ``declared=False`` to include a job-written table's undeclared columns.
    """
    if table := _open_table_if_exists(spark, data_dir, name, declared):
        return table.read()
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def get_table_generation(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's generation ID, which changes on a full overwrite but not on append."""
    table = _open_table_if_exists(spark, data_dir, name)
    return table.about()["generation"] if table else "delivered"


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and newly arriving files of the table that ``read_table`` reads."""
    # By default, the file source ignores late files more than a week older than the newest one.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table := _open_table_if_exists(spark, data_dir, name):
        # A file may be superseded before it is read. Its current rows then arrive in a later file.
        return reader.option("ignoreMissingFiles", True).parquet(table.path)
    if f"{name}.parquet" not in Folder(spark, data_dir):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
