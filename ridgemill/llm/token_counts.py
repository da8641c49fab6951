"""Exact token counts, computed in the scan stage with a two-tier pre-token cache.

The first tier is a broadcast hash table of token counts for the most frequent pre-tokens. Misses
fall back to the worker's cache, and then to the tokenizer. Only each task's most frequent
pre-tokens are shuffled to build the table. Both tiers are purely optimizations: their contents
never affect the counts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ridgemill.llm.kernels.chunks import Batches, range_sums, text_chunks
from ridgemill.llm.kernels.pretokens import (
    MAX_CACHED_PIECE_LENGTH,
    LengthTable,
    PieceEncoder,
    broadcast_tokenizer,
    get_worker_encoder,
)
from ridgemill.llm.text import or_empty

DEFAULT_TABLE_PIECES = 1 << 18

_COUNT_BATCH_SIZE = 1 << 20


def _lengths(encoder: PieceEncoder, pieces: pa.Array) -> np.ndarray:
    return pc.binary_length(encoder.encode_pieces(pieces)).to_numpy() // 4


def _most_frequent_pieces(partial_counts: list[pa.Table], limit: int) -> pa.Table:
    counts = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
    counts = counts.aggregate([("counts", "sum")]).rename_columns(["values", "counts"])
    return counts.sort_by([("counts", "descending")])[:limit]


def _build_length_table(
    texts: DataFrame, tokenizer: Broadcast, size: int
) -> dict[str, np.ndarray]:
    """Build a length table of the top ``size`` pieces (up to 64 bytes) from per-task top counts."""

    def count_pieces(batches: Batches) -> Batches:
        encoder = get_worker_encoder(tokenizer)
        partial_counts = []
        for chunk in text_chunks(batches):
            pieces, _ = encoder.cut(chunk["text"])
            cacheable = pieces.filter(
                pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_LENGTH)
            )
            partial_counts.append(pa.Table.from_struct_array(cacheable.value_counts()))
            if sum(map(len, partial_counts)) > 2 * size + _COUNT_BATCH_SIZE:
                partial_counts = [_most_frequent_pieces(partial_counts, 2 * size)]
        for top in (
            _most_frequent_pieces(partial_counts, size).to_batches()
            if partial_counts
            else ()
        ):
            pieces = top["values"].cast(pa.binary())
            yield pa.record_batch({"piece": pieces, "count": top["counts"]})

    def compute_lengths(batches: Batches) -> Batches:
        encoder = get_worker_encoder(tokenizer)
        for pieces in (batch["piece"] for batch in batches):
            yield pa.record_batch(
                {"piece": pieces, "length": _lengths(encoder, pieces)}
            )

    top_pieces = (
        texts.select("text")
        .mapInArrow(count_pieces, "piece binary, count long")
        .groupBy("piece")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "piece")
        .limit(size)
        .mapInArrow(compute_lengths, "piece binary, length long")
        .toArrow()
    )
    return LengthTable.encode(
        top_pieces["piece"].combine_chunks(), top_pieces["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_pieces: int = DEFAULT_TABLE_PIECES
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    ``tokenizer_path`` is a JSON file from the tokenizers library. No special tokens are added, and
    any that appear in the text count as one token each. The broadcast table has at most
    ``table_pieces`` entries, chosen in a first pass over all texts.

    Null text has zero counts. Rows are counted independently, so null or duplicate ids have no
    effect, and empty input gives empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", or_empty("text").alias("text"))
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    broadcast_table = spark.sparkContext.broadcast(
        _build_length_table(texts, tokenizer, table_pieces)
    )

    def count_partition(batches: Batches) -> Batches:
        encoder = get_worker_encoder(tokenizer)
        table = LengthTable(broadcast_table.value)
        for chunk in text_chunks(batches):
            pieces, piece_offsets = encoder.cut(chunk["text"])
            encoded = pieces.dictionary_encode()
            lengths = table.look_up(encoded.dictionary)
            is_miss = lengths < 0
            lengths[is_miss] = _lengths(encoder, encoded.dictionary.filter(is_miss))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                    "n_tokens": range_sums(
                        lengths[encoded.indices.to_numpy()], piece_offsets
                    ),
                }
            )

    schema = (
        texts.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long")
    )
    return texts.mapInArrow(count_partition, schema)
