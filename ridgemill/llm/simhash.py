"""Near-duplicate detection using SimHash, with an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index keeps a
posting list per byte position and value, counts the lists that each pair shares, and verifies the
candidate pairs that reach that minimum.

Those 2,048 posting lists alone would make 1 in 32 pairs of a corpus collide, so the index is
sharded by anchors: sets of byte positions, chosen so that every close pair matches on at least one.
Only distinct fingerprints are indexed, so exact duplicates add no cost. Texts are never shuffled.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    to_json,
    transform,
    when,
    xxhash64,
)

from ridgemill.kernels.arrays import component_roots, run_starts
from ridgemill.llm.kernels import simhash
from ridgemill.llm.kernels.chunks import Batches, offsets_to_group_ids, text_chunks
from ridgemill.llm.kernels.simhash import BYTES
from ridgemill.llm.steps import SideTable, pack_rows
from ridgemill.llm.text import document_key, or_empty
from ridgemill.operators.balance import look_up
from ridgemill.operators.graph import connected_components
from ridgemill.operators.ranking import first_per_group
from ridgemill.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 50_000

_BYTE_MASKS = (np.uint64(0xFF) << np.arange(0, 64, 8, dtype=np.uint64)).view(np.int64)


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``document`` key and the 64-bit ``fingerprint`` of its full text."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            fingerprints = simhash.fingerprints(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"document": chunk["document"], "fingerprint": fingerprints}
            )

    texts = docs.select(document_key(), or_empty("text").alias("text"))
    return texts.mapInArrow(
        compute_fingerprints, texts.select("document").schema.add("fingerprint", "long")
    )


def _index_entries(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and anchor, with the anchor's ``mask`` and its ``shard``.

    A close pair matches on at least two of d + 2 byte groups, so each pair of groups is an anchor.
    A shard larger than ``shard_size`` is split on one more byte, in d + 1 ways, because a close
    pair matches on at least one of any d + 1 bytes. Splitting stops at d + 1 unmasked bytes, which
    already bound the shard size.
    """
    groups = np.array_split(_BYTE_MASKS, max_distance + 2)
    anchors = [int(a.sum() | b.sum()) for a, b in combinations(groups, 2)]
    mask = col("mask")
    unmasked = F.filter(
        lit(_BYTE_MASKS.tolist()), lambda byte: byte.bitwiseAND(mask) == 0
    )
    extended_masks = transform(
        F.slice(unmasked, 1, max_distance + 1), lambda byte: byte.bitwiseOR(mask)
    )
    shard = xxhash64(mask, col("fingerprint").bitwiseAND(mask))
    can_split = bit_count(mask) < 8 * (BYTES - max_distance - 1)

    entries = fingerprints.select(
        "fingerprint", explode(lit(anchors).cast("array<long>"))
    )
    while True:
        entries = entries.toDF("fingerprint", "mask").withColumn("shard", shard)
        sizes = entries.filter(can_split).groupBy("shard").count()
        oversized_shards = SideTable(sizes.filter(col("count") > shard_size))
        if not oversized_shards.count:
            return entries
        masks = when(isnotnull("count") & can_split, extended_masks).otherwise(
            array(mask)
        )
        flagged = oversized_shards.join_to(
            entries, "shard", "left", split_by="fingerprint"
        )
        entries = stage(flagged.select("fingerprint", explode(masks)).distinct())


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect distinct near-duplicate fingerprints.

    The edges form the same connected components as the full set of close pairs. Each shard emits a
    spanning forest of its verified pairs, so a dense cluster has no more edges than index entries.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("eight bytes can index distances of 0 to 3 bits")

    def find_shard_starts(entries: pa.RecordBatch) -> np.ndarray:
        return run_starts(entries["mask"].to_numpy(), entries["anchor"].to_numpy())

    def build_spanning_forest(entries: pa.RecordBatch) -> pa.RecordBatch:
        values = entries["fingerprint"].to_numpy()
        masks = entries["mask"].to_numpy()
        shards = offsets_to_group_ids(
            np.append(find_shard_starts(entries), len(values))
        )
        roots = nodes = np.arange(len(values))
        for left, right in simhash.close_pairs(values, masks, shards, max_distance):
            roots = component_roots(roots[left], roots[right], len(roots))[roots]
        non_root = roots != nodes
        return pa.record_batch({"a": values[roots[non_root]], "b": values[non_root]})

    def emit_edges(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            entries = pa.concat_batches([*pending, batch])
            last_start = find_shard_starts(entries)[-1]
            yield build_spanning_forest(entries[:last_start])
            pending = [entries[last_start:]]
        yield from map(build_spanning_forest, pending)

    return (
        _index_entries(fingerprints, max_distance, shard_size)
        .selectExpr("mask", "fingerprint & mask AS anchor", "fingerprint")
        .repartition("mask", "anchor")
        .sortWithinPartitions("mask", "anchor", "fingerprint")
        .mapInArrow(emit_edges, "a long, b long")
        .distinct()
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and cluster's minimum key (``first``)."""
    fingerprints = stage(fingerprint_documents(docs, shingle_words))
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("own"), count("*").alias("n")
        )
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    duplicates = stage(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR root IS NOT NULL")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = duplicates.groupBy("root").agg(F.min("own").alias("first"))
    labeled = look_up(duplicates, {"root": representatives}, split_by="fingerprint")
    return (
        SideTable(labeled.select("fingerprint", "first"))
        .join_to(fingerprints, "fingerprint", "left", split_by="document")
        .withColumn("first", coalesce("first", "document"))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Texts without words,
    including nulls, have fingerprint zero and are clustered like any other. Rows with duplicate ids
    each get a result. Rows with null ids are clustered too, but ``component_id`` is null only if
    no member has an id. Other columns are ignored, and empty input returns an empty result.
    """
    return _assign_clusters(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns.

    Ties on id are broken by row content, so the result is deterministic.
    """
    keep_flags = SideTable(
        _assign_clusters(docs, shingle_words, max_distance)
        .groupBy("document", (col("document") == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    flagged = keep_flags.join_to(pack_rows(docs, document_key()), "document", "left")
    deduplicated = flagged.filter(isnull("stays"))
    if not keep_flags.rows.filter("stays").isEmpty():
        deduplicated = deduplicated.union(
            first_per_group(flagged.filter("stays"), ["document"], [to_json("row")])
        )
    return deduplicated.select("row.*")
