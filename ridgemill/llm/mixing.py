"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source gets a target: its weighted share of the budget, capped at a number of epochs.
2. The mix consists of equal-sized blocks. A source's block k (zero-based) has the quotient
   target / (2k + 1), and the blocks with the highest quotients are selected. They fill the shards
   in that order, so every shard has integer quotas and every prefix of the shards is a
   proportional mix.
3. Each source's documents are shuffled by the seed and concatenated into a word stream, repeated
   once per epoch. The stream is split into blocks, which the quotas consume in order. No document
   repeats until all from its source have been used, and at most one per source is truncated.

All steps use built-in functions on ids and sizes. Only the table with one row per source is
sorted in a single task; blocks and documents are ranked in parallel within range buckets.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ridgemill.llm.steps import SideTable, pack_rows, with_offsets
from ridgemill.llm.text import word_count
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.workspace import stage

Weights = Sequence[float] | Mapping[str | None, float]

_BAND_BITS = 12
_BLOCKS_PER_ROOT = 128
_BLOCKS_PER_RANGE_BIN = 64
_CLAIMS_PER_ROW = 4096


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(k), float(v)) for k, v in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(value) for value in values])[col("source_no") % len(values)]


def _source_join_key() -> Column:
    """Build a null-safe join key that treats null as a distinct source."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit(""))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_no``, ``source_size``, ``weight`` and ``target`` word count per ``source``.

    Uses water-filling: sources saturate in order of capacity per unit of weight. For each source,
    assuming that all earlier ones are saturated gives a candidate rate of words per unit of weight
    for the rest. The highest candidate is the actual rate.
    """
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    global_window = Window.partitionBy()
    name_window = Window.orderBy(asc_nulls_last("source"))
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source_no"
    )
    saturated_words = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    rate = try_divide(
        budget * F.sum("source_size").over(global_window) - saturated_words,
        remaining_weight,
    )
    target = least(capacity, weight * zeroifnull(F.max("rate").over(global_window)))
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", _weight(weights))
        .withColumn("rate", when(weight > 0, rate))
        .select("source", "source_no", "source_size", "weight", target.alias("target"))
    )


def _total_target(targets: DataFrame) -> float:
    return targets.agg(F.sum("target")).first()[0] or 0.0


def apportion(
    targets: DataFrame, max_epochs: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """Compute the block ``quota`` and its ``first_block`` per ``shard`` and ``source_no``.

    Ties go to the lower ``source_no``. No source gets more blocks than its word stream contains.
    """
    total_blocks = int(_total_target(targets) / block_words + 0.5)
    last_block = _div(max_epochs * col("source_size") - 1, block_words)
    batch_starts = sequence(lit(0).cast("long"), last_block, lit(_CLAIMS_PER_ROW))
    batch_blocks = sequence(
        "first", least(col("first") + _CLAIMS_PER_ROW - 1, last_block)
    )
    candidate_blocks = (
        targets.filter("target > 0")
        .withColumn("first", explode(batch_starts))
        .repartition(shuffle_parallelism(targets.sparkSession), "source_no", "first")
        .select("source_no", "target", explode(batch_blocks).alias("block"))
        .selectExpr(
            "source_no", "block", "target / (2 * block + 1) AS quotient", "1 AS seats"
        )
    )
    range_bucket = floor(2**_BAND_BITS * (1 - 2 / (2 + block_words / col("quotient"))))
    return (
        with_offsets(
            candidate_blocks, "seats", [desc("quotient"), "source_no"], range_bucket
        )
        .filter(col("start") < total_blocks)
        .groupBy(_div(col("start"), blocks_per_shard).alias("shard"), "source_no")
        .agg(count("*").alias("quota"), F.min("block").alias("first_block"))
    )


def _select_blocks(
    doc_offsets: DataFrame, quotas: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Find the overlaps between document and quota word ranges using a binned range join."""
    bin_size = _BLOCKS_PER_RANGE_BIN * block_words

    def split_into_bins(
        df: DataFrame, start: Column, length: Column, prefix: str
    ) -> DataFrame:
        bin_ids = sequence(_div(start, bin_size), _div(start + length - 1, bin_size))
        bin_start = col("stretch") * bin_size
        return df.withColumn("stretch", explode(bin_ids)).withColumns(
            {
                f"{prefix}_from": greatest(start, bin_start),
                f"{prefix}_to": least(start + length, bin_start + bin_size),
            }
        )

    doc_epochs = doc_offsets.filter("size > 0").withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    )
    doc_start = col("epoch") * col("source_size") + col("start")
    doc_ranges = split_into_bins(doc_epochs, doc_start, col("size"), "text")
    quota_ranges = split_into_bins(
        quotas, *(col(c) * block_words for c in ("first_block", "quota")), "run"
    )
    start = greatest("text_from", "run_from")
    end = least("text_to", "run_to")
    return (
        doc_ranges.join(quota_ranges.hint("merge"), ["source_no", "stretch"])
        .filter(start < end)
        .groupBy("shard", "doc_id", "source", "source_no", "start", "size", "epoch")
        .agg(
            F.min(start - doc_start).alias("first_word"),
            F.sum(end - start).alias("n_words"),
        )
    )


class Mix(NamedTuple):
    """A sampling plan for a mix of sources.

    tape: each document's ``size``, ``start`` offset in the word stream, and source statistics.
    quotas: the blocks allocated to each source in each shard.
    spans: the ``n_words`` selected starting at ``first_word``, per ``shard``, document and ``epoch``.
    """

    tape: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``tape`` with each document's sampled word count, repeats included, as ``taken``."""
        join_keys = ["source_no", "start", "size"]
        totals = self.spans.groupBy(join_keys).agg(F.sum("n_words").alias("taken"))
        return self.tape.join(totals.hint("merge"), join_keys, "left").fillna(
            0, "taken"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    blocks_per_shard: int = 1 << 16,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the corpus word count, capped at ``max_epochs`` per document.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order. Null is a distinct source and sorts last. Text
    that is null or has no words has size zero and is never sampled. Every row counts as a document,
    even with a null or duplicate id. Other columns are ignored; empty input gives an empty plan.

    The default block size grows with the square root of the mix size, so larger mixes get
    relatively finer quotas while needing fewer blocks per document.
    """
    if min(max_epochs, block_words or 1, blocks_per_shard) < 1:
        raise ValueError(
            "epochs, words per block and blocks per shard must be at least 1"
        )
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    targets = source_targets(doc_sizes, weights, budget, max_epochs)
    sources = SideTable(targets.withColumn("key", _source_join_key()).drop("source"))
    block_words = (
        block_words
        or 1 + math.isqrt(int(_total_target(sources.rows))) // _BLOCKS_PER_ROOT
    )
    quotas = stage(apportion(sources.rows, max_epochs, block_words, blocks_per_shard))

    hashed_docs = doc_sizes.withColumns(
        {"key": _source_join_key(), "draw": xxhash64(lit(seed), "doc_id")}
    )
    hashed_docs = sources.join_to(hashed_docs, "key", split_by="draw")
    range_bucket = shiftright("draw", 64 - _BAND_BITS)
    doc_offsets = with_offsets(
        hashed_docs, "size", ["draw", "doc_id", "size"], range_bucket, ["source_no"]
    )
    doc_offsets = stage(doc_offsets.drop("key", "draw"))
    return Mix(
        doc_offsets,
        quotas,
        _select_blocks(doc_offsets, quotas, max_epochs, block_words),
    )


def resample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row as many times as the mix samples it, with all columns unchanged.

    A source's truncated document is included in full if at least half of it is sampled.
    Rows with the same id and source get the same number of copies, based on their combined
    sampling ratio.
    """
    join_key = struct("doc_id", "source").alias("key")
    copies = (
        F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")
    )
    copy_counts = SideTable(
        mix.taken().groupBy(join_key).agg(copies).filter("copies > 0")
    )
    sampled_docs = copy_counts.join_to(pack_rows(docs, join_key), "key")
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
