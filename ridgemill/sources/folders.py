"""Readers that load delivery directories into DataFrames matching the intake table schemas."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridgemill.functions.text import decode_utf8_lenient
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.storage import Folder
from ridgemill.sources.workspace import stage_with_metrics

MANIFEST_EXTENSION = ".lst"
_FILES_PER_BATCH = 64
_MAX_CONCURRENT_REQUESTS = 16
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


class Location(NamedTuple):
    """A serializable reference to an absolute path and its file system, for use on executors."""

    scheme: str
    authority: str
    path: str

    @staticmethod
    def of(spark: SparkSession, path: str) -> "Location":
        return Location(*Folder(spark, path).address())

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and its prefix for absolute paths (a bucket name, or empty)."""
        scheme = "s3" if self.scheme == "s3a" else self.scheme
        filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{self.authority}/")
        return filesystem, root.rstrip("/")


def _source_path() -> Column:
    encoded = regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def read_manifests(spark: SparkSession, pattern: str) -> DataFrame:
    """Read checksum manifest lines from a path or glob. Large manifests are read in splits."""
    return spark.read.text(str(pattern)).select(
        _source_path().alias("manifest_path"), col("value").alias("line_text")
    )


def fetch_files(
    paths: DataFrame, location: Location, read_bytes: Column | bool = True
) -> DataFrame:
    """Load ``file_bytes`` from the location's file system, dropping rows whose file is missing.

    Tasks open each ``file_path`` directly, so a large delivery's listing is never collected on one
    node. Where ``read_bytes`` is false, only existence is checked and ``file_bytes`` is empty.
    """
    requests = paths.drop("file_bytes").withColumn("_wanted", lit(read_bytes))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = location.open()

        def read(path: str, should_read: bool) -> bytes | None:
            if "\0" in path or not filesystem.get_file_info(root + path).is_file:
                return None
            if not should_read:
                return b""
            with filesystem.open_input_stream(root + path, compression=None) as stream:
                return stream.readall()

        # Remote storage has high per-request latency, so issue requests concurrently.
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_fn = map if isinstance(filesystem, fs.LocalFileSystem) else pool.map
            for batch in batches:
                for start in range(0, len(batch), _FILES_PER_BATCH):
                    rows = batch.slice(start, _FILES_PER_BATCH)
                    blobs = map_fn(
                        read, rows["file_path"].to_pylist(), rows["_wanted"].to_pylist()
                    )
                    yield rows.append_column("file_bytes", pa.array(blobs, pa.binary()))

    schema = requests.withColumn("file_bytes", lit(None).cast("binary")).schema
    return (
        requests.mapInArrow(fetch_partition, schema)
        .drop("_wanted")
        .dropna(subset="file_bytes")
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files recursively, including the empty and hidden ones Spark's file source skips.

    Tasks list the directory tree one level at a time, so it is never collected on one node.
    """
    location = Location.of(spark, folder)
    num_tasks = shuffle_parallelism(spark)

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = location.open()
        for path in (path for batch in batches for path in batch[0].to_pylist()):
            entries = filesystem.get_file_info(fs.FileSelector(root + path))
            columns = [
                [entry.path.removeprefix(root) for entry in entries],
                [entry.mtime for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
            ]
            yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)

    pending_dirs = spark.range(1).select(lit(location.path).alias("file_path"))
    levels = []
    while True:
        entries = pending_dirs.repartition(num_tasks).mapInArrow(
            list_dirs, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries, metrics = stage_with_metrics(entries, folders=count_if("is_folder"))
        levels.append(entries.where("NOT is_folder"))
        pending_dirs = entries.where("is_folder").select("file_path")
        if not metrics["folders"]:
            break
    listing = reduce(DataFrame.union, levels).repartition(num_tasks, "file_path")
    return fetch_files(
        listing.selectExpr("file_path", "modified_at::timestamp_ntz"), location
    )


def extract_manifest_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the checksum manifests in ``files`` into one row per line, numbered from 1."""
    text = regexp_replace(decode_utf8_lenient(col("file_bytes")), r"\r?\n\z", "")
    lines = files.where(col("file_path").endswith(MANIFEST_EXTENSION)).select(
        col("file_path").alias("manifest_path"),
        posexplode(split(text, r"\r?\n")).alias("line_no", "line_text"),
        *passthrough_cols,
    )
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)
