"""Publish rows of binary cells to a store in disjoint chunks, directly from the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ridgemill.sources.folders import Location

Sender = Callable[[pa.Table, Location], None]


def write_chunk_file(chunk: pa.Table, store: Location) -> None:
    """Write a chunk to a Parquet file named after its first row key, so retries are idempotent."""
    filesystem, root = store.open()
    first_key = chunk["row_key"][0].as_py().hex()
    pq.write_table(
        chunk, f"{root}{store.path}/chunk-{first_key}.parquet", filesystem=filesystem
    )


def send_cells(
    cells: DataFrame, store: Location, sender: Sender, chunk_size: int
) -> None:
    """Pass all rows to ``sender`` in disjoint chunks of at most ``chunk_size`` rows.

    Each partition is sorted by ``row_key`` before chunking, so a retried task sends identical chunks.
    """
    if chunk_size < 1:
        raise ValueError("a chunk holds at least one row")

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending, batch])
            full_chunk_rows = len(rows) - len(rows) % chunk_size
            for start in range(0, full_chunk_rows, chunk_size):
                sender(rows.slice(start, chunk_size), store)
            pending = rows.slice(full_chunk_rows).to_batches()
        if sum(map(len, pending)):
            sender(pa.Table.from_batches(pending), store)
        yield from ()

    sorted_cells = cells.repartition("row_key").sortWithinPartitions("row_key")
    sorted_cells.mapInArrow(send_partition, cells.schema).write.format("noop").mode(
        "append"
    ).save()
