"""Upserting puts (keyed writes) into the image table and exporting them in chunks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, count_distinct, lit

from ridgemill.operators import upserts
from ridgemill.operators.merging import Fold, merge_into, merged
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace


def _upsert(
    workspace: Workspace,
    data_dir: str,
    puts: DataFrame,
    convert_schema: Fold,
    merge_fn: Fold,
) -> DataFrame:
    """Upsert puts into the workspace image table, creating it or migrating its schema if needed."""
    table = workspace.table("images")
    existing_df = workspace.current("images", data_dir)
    if table.exists() and set(existing_df.columns) == set(puts.columns):
        merge_into(table, puts, ["image_id"], merge_fn)
    else:
        table.replace(merged(convert_schema(existing_df), puts, ["image_id"], merge_fn))
    return table.read()


def upsert_image_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert puts into the image table at cell level, preserving cells that a put doesn't set.

    If ``out_dir`` holds a table from a previous run, the puts are merged into it. Only the
    affected images are shuffled, and only their files are rewritten.
    """
    puts = upserts.as_cells(
        upserts.put_versions(read_table(spark, data_dir, "image_puts"))
    )
    workspace = Workspace(spark, out_dir)
    images = _upsert(workspace, data_dir, puts, upserts.in_cells, upserts.latest_cells)
    return upserts.summarise(images)


def upsert_image_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert puts into the image table as whole rows, with last-write-wins semantics.

    If ``out_dir`` holds a table from a previous run, the puts are merged into it. Only the
    affected images are shuffled, and only their files are rewritten.
    """
    puts = upserts.as_rows(
        upserts.put_versions(read_table(spark, data_dir, "image_puts"))
    )
    workspace = Workspace(spark, out_dir)
    images = _upsert(workspace, data_dir, puts, upserts.in_rows, upserts.latest_rows)
    return upserts.summarise(images, "version.put_id")


def write_put_chunks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chunk_size: int = upserts.CHUNK_SIZE,
    sender: upserts.PutSender | None = None,
) -> DataFrame:
    """Write every put exactly once, in disjoint chunks, and return per-chunk statistics.

    If ``sender`` is given, each chunk is then passed to ``sender(chunk_no, puts)`` on an executor.
    """
    chunks = upserts.in_chunks(read_table(spark, data_dir, "image_puts"), chunk_size)
    saved_chunks = Workspace(spark, out_dir).save("put_chunks", chunks)
    if sender:
        upserts.send_chunks(saved_chunks, sender)
    return saved_chunks.groupBy("chunk_no").agg(
        F.min("put_id").alias("first_put_id"),
        F.max("put_id").alias("last_put_id"),
        count("*").cast("int").alias("puts"),
        count_distinct("image_id").cast("int").alias("images"),
        F.sum(coalesce(array_size("cells.qualifier"), lit(0))).alias("cells"),
    )
