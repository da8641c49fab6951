"""A trigram language model that is trained on a full corpus and scales with its size.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
Every training word has a unique id based on its frequency rank. Ids of frequent words are
broadcast, and the rest are resolved by a join with the vocabulary; this does not affect scores.

N-grams are not pruned. They are hash-partitioned by their last two tokens into shards of bounded
size, each a memory-mapped trie (``kernels.trie``). No task loads the full model: n-grams are packed
per chunk of texts and shuffled to their shard, which returns only per-document sums. The training
texts can be scored in the same shuffle that builds the tries.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from ridgemill.kernels.arrays import bounded_slices, run_starts
from ridgemill.llm.kernels import chunks
from ridgemill.llm.kernels.bits import decode_varints, encode_varints
from ridgemill.llm.kernels.chunks import (
    Batches,
    split_lowercase_words,
    offsets_to_group_ids,
    group_sorted_batches,
    text_chunks,
)
from ridgemill.llm.kernels.files import NewFile, map_arrays, write_arrays
from ridgemill.llm.kernels.trie import (
    BOUNDARY,
    FIRST_WORD,
    NOTHING,
    UNSEEN,
    Smoothing,
    Trie,
    Trigrams,
    sort_keys,
)
from ridgemill.llm.text import or_empty
from ridgemill.operators.balance import shuffle_parallelism
from ridgemill.sources.folders import Location
from ridgemill.sources.workspace import Workspace, drop_staged, stage, stage_with_count

FREQUENT_WORDS = 1 << 18
SHARD_TOKENS = 1 << 20
BIGRAM_PRIOR = 1000.0
TRIGRAM_PRIOR = 100.0

_END_TOKEN = ""
_MAX_FREQUENT_WORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_LOOKUP = 4
_PACKED_BATCH_BYTES = 2 << 20
_SHARDS_PER_TASK_SLOT = 8
# A shard is hot for a chunk if it gets more than this multiple of the mean trigrams per shard.
_MAX_SKEW_FACTOR = 2
_DOCUMENTS_PER_TASK = 1 << 19
_ENTRY_BATCH_SIZE = 1 << 20
# Lifts use fixed point with a power-of-two scale, so sums do not depend on the order of addition.
_LIFT_SCALE = 1 << 30
# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_POSITION_BITS = 33
_ENCODED_SCHEMA = "first_key long, doc_ids array<long>, packed binary"
_LOOKUP_REQUEST_SCHEMA = (
    "shard int, packed binary, first_key long, n_texts long, texts binary"
)
_LOOKUP_RESULT_SCHEMA = "group int, keys array<long>, lifts array<long>"


class ModelMetadata(NamedTuple):
    """Trie location, corpus statistics and hyperparameters of a saved model."""

    tries: str
    n_shards: int
    n_tokens: int
    n_distinct: int
    frequent_words: int
    bigram_prior: float
    trigram_prior: float

    @property
    def mass(self) -> int:
        """The add-one smoothing denominator, including one extra type for all unseen words."""
        return self.n_tokens + self.n_distinct + 1


def _count_words(batches: Batches) -> Batches:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        word_counts = (
            split_lowercase_words(chunk["text"])[0].cast(pa.string()).value_counts()
        )
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(chunk)]})


def _save_vocabulary(workspace: Workspace, texts: DataFrame) -> DataFrame:
    """Save each ``word`` with its ``count`` and ``id``. Ids are assigned in parallel."""
    partial_counts = texts.mapInArrow(_count_words, "word string, count long").groupBy(
        "word"
    )
    # A global sort reads its input twice, so stage the totals, far fewer than the partial counts.
    totals = stage(partial_counts.agg(F.sum("count").alias("count")))
    by_rank = when(col("word") != _END_TOKEN, -col("count")).asc_nulls_first(), "word"
    ranked = stage(
        totals.orderBy(*by_rank).withColumn("number", monotonically_increasing_id())
    )
    partition_id = shiftright("number", _POSITION_BITS)
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = chunks.lengths_to_offsets(
        [sizes.get(n, 0) for n in range(max(sizes, default=0))]
    )
    rank = lit(offsets.tolist())[partition_id] + col("number") % (1 << _POSITION_BITS)
    ids = when(col("word") == _END_TOKEN, BOUNDARY).otherwise(rank - 1 + FIRST_WORD)
    vocabulary = workspace.save(
        "vocabulary", ranked.select("word", "count", ids.alias("id"))
    )
    drop_staged(totals, ranked)
    return vocabulary


def _tokenize_chunks(
    batches: Batches, frequent: pa.RecordBatch, first_temp_id: int
) -> Batches:
    """Yield one row per chunk, giving distinct ``rare`` words temporary ids from ``first_temp_id``.

    Arrow rehashes the frequent words on every lookup, so several chunks are looked up together.
    """
    single_run = np.zeros(1, np.int64)
    for group in text_chunks(batches, _CHUNKS_PER_LOOKUP * _CHUNK_BYTES):
        tokenized = [
            (rows, *split_lowercase_words(rows["text"]))
            for rows in text_chunks([group], _CHUNK_BYTES)
        ]
        all_words = pa.chunked_array([words for _, words, _ in tokenized])
        matches = pc.index_in(
            all_words, frequent["word"].cast(all_words.type)
        ).combine_chunks()
        for chunk, words, offsets in tokenized:
            indices = matches[: len(words)]
            matches = matches[len(words) :]
            ids = frequent["id"].take(indices).fill_null(UNSEEN).to_numpy().copy()
            rare = words.filter(indices.is_null()).dictionary_encode()
            ids[ids == UNSEEN] = (
                rare.indices.to_numpy().astype(np.int64) + first_temp_id
            )
            yield pa.record_batch(
                {
                    "first_key": chunk["key"][:1],
                    "doc_ids": _to_list_array(single_run, chunk["doc_id"]),
                    "packed": _pack(
                        [np.insert(ids, offsets[1:], BOUNDARY)], single_run
                    ),
                    "rare": _to_list_array(
                        single_run, rare.dictionary.cast(pa.string())
                    ),
                }
            )


def _decode_chunks(
    batches: Batches,
) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Yield each chunk's first key, ``doc_id`` values, token ids and text offsets."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            (ids,) = _decode_columns(row["packed"], 1)
            offsets = np.append(0, np.flatnonzero(ids == BOUNDARY) + 1)
            yield row["first_key"][0].as_py(), row["doc_ids"].flatten(), ids, offsets


def _trigrams(ids: np.ndarray) -> Trigrams:
    """Return the trigram ending at each token. A text's end token also starts the next text."""
    previous = np.roll(ids, 1)
    return previous, ids, np.where(previous == BOUNDARY, NOTHING, np.roll(ids, 2))


def _hash_partition(
    keys: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition keys. Return a stable argsort by partition and the sorted partition ids."""
    hashes = chunks.fibonacci_hash(keys) >> np.uint64(32)
    partition_ids = (hashes * np.uint64(n_partitions) >> np.uint64(32)).astype(
        np.min_scalar_type(n_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    return order, partition_ids[order].astype(np.int32)


def _shard_trigrams(trigrams: Trigrams, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition trigrams into shards by their last two tokens."""
    return _hash_partition((trigrams[0].astype(np.int64) << 32) + trigrams[1], n_shards)


def _pack(columns: list[np.ndarray], starts: np.ndarray) -> pa.Array:
    """Varint-encode rows of integers into one binary value per run of rows."""
    dtype = np.min_scalar_type(max(column.max() for column in columns))
    data, sizes = encode_varints(
        np.stack(columns, 1, dtype=dtype, casting="unsafe").ravel()
    )
    lengths = np.add.reduceat(sizes, starts * len(columns), dtype=np.int64)
    return chunks.from_raw_bytes(data, chunks.lengths_to_offsets(lengths)).cast(
        pa.binary()
    )


def _decode_columns(packed: pa.Array, n_columns: int) -> np.ndarray:
    return decode_varints(chunks.raw_bytes(packed)[0]).reshape(-1, n_columns).T


def _unpack(
    batches: Batches, n_columns: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield size-bounded slices of a shard's rows, each with its decoded columns."""
    for batch in batches:
        sizes = pc.binary_length(batch["packed"]).to_numpy()
        for rows in bounded_slices(sizes, _PACKED_BATCH_BYTES):
            yield batch[rows], _decode_columns(batch["packed"][rows], n_columns)


def _group_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, the argsort of all rows, and the group offsets into it."""
    keys = sort_keys(*columns)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    first_indices = order[starts]
    return (
        [column[first_indices] for column in columns],
        order,
        np.append(starts, len(keys)),
    )


def _sum_by_key(parts: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    *columns, values = map(np.concatenate, zip(*parts))
    distinct, order, offsets = _group_rows(columns)
    return [*distinct, chunks.range_sums(values[order], offsets)]


def _sum_stream_by_key(
    parts: Iterable[Sequence[np.ndarray]], n_key_columns: int = 1
) -> list[np.ndarray]:
    """Sum a stream of values by key and return the sorted distinct keys with their sums.

    Aggregation is incremental, so memory scales with the distinct keys, not the stream length.
    """
    buffer = [[np.zeros(0, np.uint32)] * (n_key_columns + 1)]
    n_pending = 0
    for part in parts:
        buffer.append(part)
        if (n_pending := n_pending + len(part[0])) > max(
            _ENTRY_BATCH_SIZE, len(buffer[0][0])
        ):
            buffer, n_pending = [_sum_by_key(buffer)], 0
    return _sum_by_key(buffer)


def _to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def _hot_shard_mask(shards: np.ndarray, n_shards: int) -> np.ndarray:
    """Return a mask of the chunk's trigrams that fall in hot shards. ``shards`` must be sorted.

    Across all chunks, the remaining trigrams in any shard total at most ``_MAX_SKEW_FACTOR`` times
    the average shard size.
    """
    sizes = np.diff(run_starts(shards), append=len(shards))
    return np.repeat(sizes * n_shards > _MAX_SKEW_FACTOR * len(shards), sizes)


def _count_trigrams_by_shard(trigrams: Trigrams, n_shards: int) -> pa.RecordBatch:
    """Return one row per shard with its distinct trigrams and counts. Text references are null."""
    trigrams, _, offsets = _group_rows(trigrams)
    order, shards = _shard_trigrams(trigrams, n_shards)
    starts = run_starts(shards)
    return pa.record_batch(
        {
            "shard": shards[starts],
            "packed": _pack(
                [column[order] for column in (*trigrams, np.diff(offsets))], starts
            ),
            "first_key": pa.nulls(len(starts), pa.int64()),
            "n_texts": pa.nulls(len(starts), pa.int64()),
            "texts": pa.nulls(len(starts), pa.binary()),
        }
    )


def _build_lookup_requests(
    first_key: int,
    offsets: np.ndarray,
    trigrams: Trigrams,
    order: np.ndarray,
    shards: np.ndarray,
) -> pa.RecordBatch:
    """Return one row per shard with the chunk's trigrams in ``order`` and their count per text."""
    text_ids = offsets_to_group_ids(offsets)[order]
    starts = run_starts(shards)
    runs = run_starts(shards, text_ids)
    first_run = np.searchsorted(runs, starts)
    return pa.record_batch(
        {
            "shard": shards[starts],
            "packed": _pack([column[order] for column in trigrams], starts),
            "first_key": np.full(len(starts), first_key),
            "n_texts": np.diff(first_run, append=len(runs)),
            "texts": _pack(
                [text_ids[runs], np.diff(runs, append=len(order))], first_run
            ),
        }
    )


def _iter_trigram_counts(
    batches: Batches, requests: list[pa.RecordBatch]
) -> Iterator[Sequence[np.ndarray]]:
    """Yield trigram counts from a shard's pre-aggregated rows, then from its lookup requests.

    The lookup requests are also appended to ``requests`` for later use.
    """
    for batch in batches:
        n_count_rows = batch["first_key"].null_count
        yield from (columns for _, columns in _unpack([batch[:n_count_rows]], 4))
        if n_count_rows < len(batch):
            requests.append(batch[n_count_rows:])
    for _, trigrams in _unpack(requests, 3):
        yield *trigrams, np.ones(len(trigrams[0]), np.uint8)


def _lift_sums(
    requests: Batches, folder: Location, smoothing: Smoothing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for shard, shard_batches in group_sorted_batches(requests, "shard"):
        trie = Trie(map_arrays(folder, f"{shard}.trie"))
        for rows, ids in _unpack(shard_batches, 3):
            trigrams, order, offsets = _group_rows(ids)
            scaled_lifts = np.rint(trie.lifts(trigrams, smoothing) * _LIFT_SCALE)
            lifts = np.empty(len(order), np.int64)
            lifts[order] = np.repeat(scaled_lifts.astype(np.int64), np.diff(offsets))
            text_ids, lengths = _decode_columns(rows["texts"], 2)
            first_keys = np.repeat(
                rows["first_key"].to_numpy(), rows["n_texts"].to_numpy()
            )
            yield first_keys + text_ids, chunks.range_sums(
                lifts, chunks.lengths_to_offsets(lengths)
            )


def _run_lookups(
    requests: Batches, folder: Location, smoothing: Smoothing, n_groups: int
) -> pa.RecordBatch:
    """Run lookup requests against the tries. Return one row of per-text sums per reduce group."""
    totals = _sum_stream_by_key(_lift_sums(requests, folder, smoothing))
    keys, sums = (column.astype(np.int64) for column in totals)
    order, groups = _hash_partition(keys, n_groups)
    starts = run_starts(groups)
    lists = [_to_list_array(starts, values[order]) for values in (keys, sums)]
    return pa.record_batch([groups[starts], *lists], ["group", "keys", "lifts"])


def _num_reduce_groups(spark: SparkSession, n_texts: int, n_shards: int) -> int:
    """Return the number of reduce tasks for aggregating lookup results.

    Each task holds one sum per text and may read a partial sum per text from every shard.
    """
    n_read_tasks = min(
        shuffle_parallelism(spark), n_texts * n_shards // _ENTRY_BATCH_SIZE
    )
    return (
        spark.sparkContext.defaultParallelism
        + n_texts // _DOCUMENTS_PER_TASK
        + n_read_tasks
    )


def _aggregate_lifts(results: DataFrame, n_groups: int) -> DataFrame:
    """Sum ``lift`` per ``key`` across all shards. Groups are hashes of keys, which avoids skew."""

    def sum_lifts(batches: Batches) -> Batches:
        parts = (
            [batch[c].flatten().to_numpy() for c in ("keys", "lifts")]
            for batch in batches
        )
        keys, sums = _sum_stream_by_key(parts)
        yield pa.record_batch(
            {"key": keys.astype(np.int64), "lift": sums / _LIFT_SCALE}
        )

    return results.repartitionById(n_groups, "group").mapInArrow(
        sum_lifts, "key long, lift double"
    )


class NgramModel:
    """A trained model, consisting of a vocabulary table and tries on the shared file system.

    After training with ``with_scores=True``, ``training_scores`` holds the result of ``score`` for
    the training rows. It is not restored by ``load``.
    """

    def __init__(
        self, workspace: Workspace, vocabulary: DataFrame, metadata: ModelMetadata
    ):
        spark = workspace.spark
        self.vocabulary = vocabulary
        self.design = metadata
        self.training_scores: DataFrame | None = None
        self._tries = Location.of(spark, workspace.path(metadata.tries))

        words = vocabulary.filter(col("id") >= FIRST_WORD)
        is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
        frequent = words.filter(
            is_short & (col("id") < FIRST_WORD + metadata.frequent_words)
        )
        frequent = frequent.select("word", "id").toArrow().sort_by("id")
        frequent = {
            name: frequent[name].combine_chunks() for name in frequent.column_names
        }
        # Safe to collect: n tokens have fewer than sqrt(2 n) distinct word counts.
        runs = (
            words.groupBy("count").agg(F.min("id").alias("id")).toArrow().sort_by("id")
        )
        n_texts = (
            vocabulary.filter(col("id") == BOUNDARY).agg(F.sum("count")).first()[0] or 0
        )
        first_ids = np.concatenate([[NOTHING, BOUNDARY, UNSEEN], runs["id"].to_numpy()])
        counts = np.concatenate([[0, n_texts, 0], runs["count"].to_numpy()])
        smoothing = (
            metadata.bigram_prior,
            metadata.trigram_prior,
            metadata.mass,
            first_ids,
            counts,
        )
        self._n_texts = n_texts
        self._frequent = spark.sparkContext.broadcast(pa.record_batch(frequent))
        self._smoothing = spark.sparkContext.broadcast(smoothing)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "NgramModel":
        workspace = Workspace(spark, folder)
        metadata = ModelMetadata(**workspace.table("design").read().first().asDict())
        return NgramModel(workspace, workspace.table("vocabulary").read(), metadata)

    def _encode(self, texts: DataFrame) -> DataFrame:
        """Stage the token ids, one row per chunk. Text keys are consecutive from ``first_key``."""
        frequent = self._frequent
        first_temp_id = FIRST_WORD + self.design.frequent_words

        def tokenize(batches: Batches) -> Batches:
            return _tokenize_chunks(batches, frequent.value, first_temp_id)

        def resolve_rare_ids(chunk: pa.Table, matches: pa.Table) -> pa.Table:
            (ids,) = _decode_columns(chunk["packed"].combine_chunks(), 1).astype(
                np.int64
            )
            rare_positions = np.flatnonzero(ids >= first_temp_id)
            indices = ids[rare_positions] - first_temp_id
            vocab_ids = np.full(indices.max(initial=0) + 1, UNSEEN)
            vocab_ids[matches["place"].to_numpy()] = matches["id"].to_numpy()
            ids[rare_positions] = vocab_ids[indices]
            packed = _pack([ids], np.zeros(1, np.int64))
            return chunk.drop_columns("packed").append_column("packed", packed)

        keyed = texts.withColumn("key", monotonically_increasing_id())
        tokenized = stage(
            keyed.mapInArrow(tokenize, f"{_ENCODED_SCHEMA}, rare array<string>")
        )
        # Rare words are deduplicated within each chunk, so no word becomes a hot join key.
        rare_words = tokenized.select("first_key", posexplode("rare")).toDF(
            "asker", "place", "word"
        )
        matches = (
            rare_words.hint("merge")
            .join(self.vocabulary, "word")
            .select("asker", "place", "id")
        )
        by_chunk = (
            tokenized.drop("rare")
            .groupBy("first_key")
            .cogroup(matches.groupBy("asker"))
        )
        encoded = stage(by_chunk.applyInArrow(resolve_rare_ids, _ENCODED_SCHEMA))
        drop_staged(tokenized)
        return encoded

    def _write_tries(self, texts: DataFrame, with_scores: bool) -> None:
        """Build the tries and, if ``with_scores``, look up trigrams in the tasks that count them.

        Hot shards receive only counts. Their lookups run later, when they can be split over tasks.
        """
        spark = texts.sparkSession
        smoothing = self._smoothing
        folder = self._tries
        n_shards = self.design.n_shards
        n_groups = _num_reduce_groups(spark, self._n_texts, n_shards)

        def emit_counts(batches: Batches) -> Batches:
            for _, _, ids, _ in _decode_chunks(batches):
                yield _count_trigrams_by_shard(_trigrams(ids), n_shards)

        def emit_counts_or_requests(batches: Batches) -> Batches:
            for first_key, _, ids, offsets in _decode_chunks(batches):
                trigrams = _trigrams(ids)
                order, shards = _shard_trigrams(trigrams, n_shards)
                if (is_hot := _hot_shard_mask(shards, n_shards)).any():
                    yield _count_trigrams_by_shard(
                        [column[order[is_hot]] for column in trigrams], n_shards
                    )
                    order, shards = order[~is_hot], shards[~is_hot]
                if len(order):
                    yield _build_lookup_requests(
                        first_key, offsets, trigrams, order, shards
                    )

        def write_trie(
            shard: int, partial_counts: Iterable[Sequence[np.ndarray]]
        ) -> None:
            *trigrams, counts = _sum_stream_by_key(partial_counts, 3)
            file = NewFile(folder)
            write_arrays(
                file, Trie.encode(trigrams, counts, Smoothing(*smoothing.value))
            )
            file.publish(f"{shard}.trie")

        def build_and_query_tries(batches: Batches) -> Batches:
            for shard, shard_batches in group_sorted_batches(batches, "shard"):
                requests = []
                write_trie(shard, _iter_trigram_counts(shard_batches, requests))
                yield _run_lookups(
                    requests, folder, Smoothing(*smoothing.value), n_groups
                )

        encoded = self._encode(texts)
        all_shards = spark.range(n_shards).selectExpr(
            "int(id) AS shard", "binary('') AS packed"
        )
        n_partitions = min(n_shards, _SHARDS_PER_TASK_SLOT * shuffle_parallelism(spark))
        results = (
            encoded.mapInArrow(
                emit_counts_or_requests if with_scores else emit_counts,
                _LOOKUP_REQUEST_SCHEMA,
            )
            .unionByName(all_shards, allowMissingColumns=True)
            .repartitionById(n_partitions, "shard")
            .sortWithinPartitions("shard", asc_nulls_first("first_key"))
            .mapInArrow(build_and_query_tries, _LOOKUP_RESULT_SCHEMA)
        )
        lifts = stage(_aggregate_lifts(results, n_groups))
        if with_scores:
            self.training_scores = self._scores(encoded, uncrowded_lifts=lifts)
        drop_staged(encoded)

    def _context_lifts(
        self, encoded: DataFrame, n_texts: int, hot_shards_only: bool
    ) -> DataFrame:
        """Return the lift per ``key``: the amount the tries add to the text's unigram score."""
        smoothing, folder = self._smoothing, self._tries
        n_shards = self.design.n_shards
        n_groups = _num_reduce_groups(encoded.sparkSession, n_texts, n_shards)

        def emit_requests(batches: Batches) -> Batches:
            for first_key, _, ids, offsets in _decode_chunks(batches):
                trigrams = _trigrams(ids)
                order, shards = _shard_trigrams(trigrams, n_shards)
                if hot_shards_only:
                    is_hot = _hot_shard_mask(shards, n_shards)
                    order, shards = order[is_hot], shards[is_hot]
                if len(order):
                    yield _build_lookup_requests(
                        first_key, offsets, trigrams, order, shards
                    )

        def query_tries(batches: Batches) -> Batches:
            yield _run_lookups(batches, folder, Smoothing(*smoothing.value), n_groups)

        # Any task can memory-map any shard, so Spark may split a shard skewed by a frequent bigram.
        results = (
            encoded.mapInArrow(emit_requests, _LOOKUP_REQUEST_SCHEMA)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(query_tries, _LOOKUP_RESULT_SCHEMA)
        )
        return _aggregate_lifts(results, n_groups)

    def _base_scores(self, encoded: DataFrame) -> DataFrame:
        """Return each text's token count, in-vocabulary token count and add-one unigram score."""
        smoothing = self._smoothing
        log_mass = math.log10(self.design.mass)

        def score_unigrams(batches: Batches) -> Batches:
            for first_key, doc_ids, ids, offsets in _decode_chunks(batches):
                counts = Smoothing(*smoothing.value).counts(ids)
                n_tokens = np.diff(offsets)
                log_sums = np.add.reduceat(np.log10(counts + 1), offsets[:-1])
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "key": first_key + np.arange(len(doc_ids)),
                        "n_tokens": n_tokens,
                        "n_known": chunks.range_sums(counts > 0, offsets),
                        "base_score": log_sums - n_tokens * log_mass,
                    }
                )

        score_fields = "n_tokens long, n_known long, base_score double"
        return encoded.mapInArrow(
            score_unigrams, f"doc_id long, key long, {score_fields}"
        )

    def _scores(
        self, encoded: DataFrame, uncrowded_lifts: DataFrame | None = None
    ) -> DataFrame:
        """Return the unigram and trigram scores of each text.

        If ``uncrowded_lifts`` supplies the lifts from non-hot shards, only hot shards are queried.
        """
        hot_shards_only = uncrowded_lifts is not None
        base_scores, n_texts = stage_with_count(self._base_scores(encoded))
        lifts = stage(self._context_lifts(encoded, n_texts, hot_shards_only))
        if hot_shards_only:
            lifts = lifts.union(uncrowded_lifts)
        scored = base_scores.join(
            lifts.groupBy("key").agg(F.sum("lift").alias("lift")), "key"
        )
        return scored.withColumn("score", expr("base_score + lift")).drop("key", "lift")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 text probabilities per row.

        ``base_score`` uses add-one unigrams and ``score`` uses the trigram model. A null or empty
        text consists of just the end token. Every row is scored, including those with null or
        duplicate ids. Other columns are ignored, and empty input returns an empty result.
        """
        texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
        encoded = self._encode(texts)
        scores = self._scores(encoded)
        drop_staged(encoded)
        return scores


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    frequent_words: int = FREQUENT_WORDS,
    shard_tokens: int = SHARD_TOKENS,
    bigram_prior: float = BIGRAM_PRIOR,
    trigram_prior: float = TRIGRAM_PRIOR,
    with_scores: bool = False,
) -> NgramModel:
    """Train on the full ``text`` of every row and save the model to ``folder``.

    The ids of at most ``frequent_words`` words, of up to 64 bytes each, are broadcast purely as an
    optimization. There is one shard per ``shard_tokens`` tokens. Null text is treated as empty,
    duplicate rows are each counted, and empty input gives a model where every token is unknown.

    If ``with_scores`` is set, the rows must have a ``doc_id`` and are also scored into
    ``training_scores``. This avoids the second encoding and trigram shuffle that ``score`` needs.
    """
    workspace = Workspace(docs.sparkSession, folder)
    # The metadata is written last, so a model whose training was interrupted can't be loaded.
    workspace.table("design").drop_if_exists()
    texts = docs.select(or_empty("text").alias("text"))
    vocabulary = _save_vocabulary(workspace, texts)
    n_tokens, n_distinct = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    metadata = ModelMetadata(
        tries=f"tries/{uuid4().hex}",
        n_shards=n_tokens // shard_tokens + 1,
        n_tokens=n_tokens,
        n_distinct=n_distinct,
        frequent_words=frequent_words,
        bigram_prior=float(bigram_prior),
        trigram_prior=float(trigram_prior),
    )
    model = NgramModel(workspace, vocabulary, metadata)
    doc_id = (col("doc_id") if with_scores else lit(None)).cast("long").alias("doc_id")
    model._write_tries(docs.select(doc_id, or_empty("text").alias("text")), with_scores)
    fields = (lit(value).alias(name) for name, value in metadata._asdict().items())
    workspace.save(
        "design", docs.sparkSession.range(1, numPartitions=1).select(*fields)
    )
    return model
