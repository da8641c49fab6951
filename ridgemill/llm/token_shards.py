"""A tokenized corpus stored in shards, each a compressed file containing a wavelet matrix.

In order, the shards form a single token stream of all documents sorted by id. A shard supports
three queries without decompression: the token at a position, a token's count per document, and a
token's positions. The ``shards`` table is the manifest, so files from failed attempts are ignored.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, shiftright, xxhash64

from ridgemill.kernels.arrays import bounded_slices
from ridgemill.llm.kernels.chunks import (
    Batches,
    from_raw_bytes,
    lengths_to_offsets,
    group_sorted_batches,
    text_chunks,
)
from ridgemill.llm.kernels.files import NewFile, map_arrays, write_arrays
from ridgemill.llm.kernels.pretokens import broadcast_tokenizer, get_worker_encoder
from ridgemill.llm.kernels.wavelet import WaveletMatrix
from ridgemill.llm.steps import SideTable, with_offsets
from ridgemill.llm.text import or_empty
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.folders import Location
from ridgemill.sources.workspace import Workspace, stage

SHARD_TOKENS = 1 << 21

_CHUNK_BYTES = 4 << 20
_TASKS_PER_BAND = 256
_TOKENS_PER_BATCH = 1 << 19
_RANGE_BITS = 21


class Shard:
    """A memory-mapped shard file with its ``matrix``, ``doc_ids`` and document ``bounds``."""

    def __init__(self, folder: Location, name: str, start: int):
        arrays = map_arrays(folder, name)
        self.matrix = WaveletMatrix(arrays)
        self.bounds = arrays["bounds"]
        self.start = start
        self.doc_ids = pa.array(arrays["doc_ids"], mask=arrays["unnamed"])

    @staticmethod
    def write(
        folder: Location, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
    ) -> str:
        doc_arrays = {
            "doc_ids": doc_ids.fill_null(0).to_numpy(),
            "unnamed": np.asarray(doc_ids.is_null()),
            "bounds": lengths_to_offsets(lengths),
        }
        write_arrays(writer := NewFile(folder), doc_arrays | WaveletMatrix.encode(ids))
        return writer.publish(f"{writer.digest}.wavelet")


class TokenShards:
    """Reader for the shards written by ``write_token_shards``. Every query covers all shards."""

    def __init__(self, spark: SparkSession, folder: str):
        workspace = Workspace(spark, folder)
        self.shards = workspace.table("shards").read()
        self._files = Location.of(spark, workspace.path("tokens"))

    def _scan(
        self, read_shard: Callable[[Shard], Iterator[dict]], schema: str
    ) -> DataFrame:
        shard_folder = self._files

        def scan_partition(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from map(
                        pa.record_batch,
                        read_shard(Shard(shard_folder, row["file"], row["start"])),
                    )

        num_partitions = shuffle_parallelism(self.shards.sparkSession)
        return self.shards.repartition(num_partitions).mapInArrow(
            scan_partition, schema
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id``, its stream offset ``start`` and little-endian uint32 ``ids``."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            ids = shard.matrix.decode()
            for doc_slice in bounded_slices(np.diff(shard.bounds), _TOKENS_PER_BATCH):
                bounds = shard.bounds[doc_slice.start : doc_slice.stop + 1]
                data = ids[bounds[0] : bounds[-1]].view(np.uint8)
                yield {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard.start + bounds[:-1],
                    "ids": from_raw_bytes(data, 4 * (bounds - bounds[0])).cast(
                        pa.binary()
                    ),
                }

        return self._scan(read_shard, "doc_id long, start long, ids binary")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return nonzero ``occurrences`` per ``doc_id`` and ``token_id`` (rank query)."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            for token_id in set(token_ids):
                counts = shard.matrix.count(token_id, shard.bounds)
                doc_indices = np.flatnonzero(counts)
                keys = {
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "token_id": np.full(len(doc_indices), token_id),
                }
                yield keys | {"occurrences": counts[doc_indices]}

        return self._scan(read_shard, "doc_id long, token_id long, occurrences long")

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token with its ``doc_id`` and ``offset`` (select query)."""

        def read_shard(shard: Shard) -> Iterator[dict]:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            doc_columns = {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
            }
            yield {"position": shard.start + positions} | doc_columns

        return self._scan(read_shard, "position long, doc_id long, offset long")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct in-range ``position`` (access query)."""
        shard_folder = self._files
        last_position = col("start") + col("n_tokens") - 1

        def read_tokens(batches: Batches) -> Batches:
            for start, shard_batches in group_sorted_batches(batches, "start"):
                for batch in shard_batches:
                    matrix = Shard(shard_folder, batch["file"][0].as_py(), start).matrix
                    ids = matrix.access(batch["position"].to_numpy() - start).astype(
                        np.int64
                    )
                    yield pa.record_batch(
                        {"position": batch["position"], "token_id": ids}
                    )

        buckets = sequence(
            *(shiftright(bound, _RANGE_BITS) for bound in ("start", last_position))
        )
        shards = SideTable(self.shards.withColumn("stretch", explode(buckets)))
        requested = positions.select(col("position").cast("long")).distinct()
        requested = requested.withColumn("stretch", shiftright("position", _RANGE_BITS))
        return (
            shards.join_to(requested, "stretch")
            .filter(col("position").between(col("start"), last_position))
            .select("start", "file", "position")
            .repartition("start")
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position long, token_id long")
        )


def write_token_shards(
    docs: DataFrame,
    folder: str | None,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending doc_id order.

    ``tokenizer_path`` is a JSON file from the tokenizers library; no special tokens are added. A
    shard is closed once it reaches ``shard_tokens`` tokens, and documents never span shards. If
    ``folder`` is None, a new one is created under the shared folder.

    Null or empty text is encoded as just ``end_id``. Rows with a null id come first. Rows with
    duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces no shards.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, folder)
    shard_folder = Location.of(spark, workspace.path("tokens"))
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize_into_shards(batches: Batches) -> Iterator[list[tuple]]:
        pending, num_tokens = [], 0
        for chunk in text_chunks(batches, min(_CHUNK_BYTES, 2 * shard_tokens)):
            ids, bounds = get_worker_encoder(tokenizer).encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            pending.append((chunk["doc_id"], np.diff(bounds) + 1, ids))
            if (num_tokens := num_tokens + len(ids)) >= shard_tokens:
                yield pending
                pending, num_tokens = [], 0
        if pending:
            yield pending

    def write_partition(batches: Batches) -> Batches:
        for shard_index, chunks in enumerate(tokenize_into_shards(batches)):
            doc_ids, *arrays = zip(*chunks)
            lengths, ids = map(np.concatenate, arrays)
            name = Shard.write(shard_folder, pa.concat_arrays(doc_ids), lengths, ids)
            sort_key = {"task": TaskContext.get().partitionId(), "number": shard_index}
            sizes = {"n_documents": len(lengths), "n_tokens": len(ids)}
            yield pa.RecordBatch.from_pylist([sort_key | {"file": name} | sizes])

    order = ["doc_id", xxhash64("text")]
    written = stage(
        docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            write_partition,
            "task long, number long, file string, n_documents long, n_tokens long",
        )
    )
    band = floor(col("task") / _TASKS_PER_BAND)
    manifest = with_offsets(written, "n_tokens", ["task", "number"], band)
    workspace.save(
        "shards", manifest.select("file", "start", "n_documents", "n_tokens")
    )
    return TokenShards(spark, workspace.folder)
