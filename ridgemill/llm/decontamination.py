"""Finding benchmark items inside documents, by MinHash containment search over size partitions.

An item's containment in a document is the share of its distinct shingles that the document has.
Their Jaccard similarity is near zero when the document is long, so signatures of equal length
would miss it. Instead, only the item is cut down to its k smallest shingle hashes, and the document
shows every hash in that range (containment MinHash; Koslicki and Zabeti, 2019). Items are
partitioned by size, and a partition's upper bound sets its k (as in LSH Ensemble; Zhu et al.,
2016). Candidates are then verified on the shingles themselves.

Everything is built-in functions. Sketches and candidates are broadcast if they measure small
enough, and else a bitmap of their keys is, so clean texts and unmatched hashes aren't shuffled.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ridgemill.llm.steps import SideTable, pack_rows
from ridgemill.llm.text import document_key, bind_once, shingles, terms
from ridgemill.sources.workspace import stage_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-12

# Two of an item's minima must turn up, so that one stock phrase doesn't make a candidate.
_MIN_SKETCH_MATCHES = 2
_PARTITIONS = 32
_ITEMS_PER_ROW = 64


def sketch_lengths(threshold: float, miss_rate: float) -> list[int]:
    """How many minima an item keeps in partition p, whose items have at most 2**p shingles.

    A small partition keeps two more than a contained item may lack, and so misses nothing. A large
    one keeps just enough that an item right at the threshold is missed with ``miss_rate``.
    """
    if not 0 < threshold <= 1 or not miss_rate > 0:
        raise ValueError("the threshold must lie in (0, 1] and the miss rate above 0")
    absent = 1 - threshold

    def missed(k: int) -> float:
        return sum(
            math.comb(k, i) * threshold**i * absent ** (k - i)
            for i in range(_MIN_SKETCH_MATCHES)
        )

    enough = next(k for k in count(_MIN_SKETCH_MATCHES) if missed(k) <= miss_rate)
    return [
        min(enough, math.ceil(absent * 2**p) + _MIN_SKETCH_MATCHES)
        for p in range(_PARTITIONS)
    ]


def _shingle_hashes(width: int) -> Column:
    return shingles(terms("text"), width, xxhash64)


def _sketch_items(
    items: DataFrame, width: int, threshold: float, miss_rate: float
) -> DataFrame:
    size = F.size("shingles")
    length = lit(sketch_lengths(threshold, miss_rate))[col("size_partition")]
    return (
        items.select("item_id", "text")
        .distinct()
        .withColumn("shingles", array_distinct(shingles(terms("text"), width)))
        .filter(size > 0)
        .withColumn("size_partition", ceil(log2(size)).cast("int"))
        .select(
            xxhash64("item_id", "text").alias("item"),
            "item_id",
            "shingles",
            F.slice(
                sort_array(array_distinct(_shingle_hashes(width))), 1, length
            ).alias("sketch"),
            when(1 / size >= threshold, 1)
            .otherwise(_MIN_SKETCH_MATCHES)
            .alias("needed"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, width: int, ceiling: int | None
) -> DataFrame:
    """The pairs of a document and an item with enough of the item's minima in the document."""
    index = SideTable(items.select(explode("sketch").alias("hash"), "item", "needed"))
    sketch = array_distinct(
        F.filter(_shingle_hashes(width), lambda value: value <= lit(ceiling))
    )
    shown = docs.select(document_key(), "text").select(
        "document", explode(sketch).alias("hash")
    )
    return (
        index.join_to(shown, "hash", split_by="document")
        .groupBy("document", "item", "needed")
        .count()
        .filter("count >= needed")
        .select("document", "item")
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    miss_rate: float,
) -> DataFrame:
    items, measured = stage_with_metrics(
        _sketch_items(benchmark, width, threshold, miss_rate),
        ceiling=F.max(array_max("sketch")),
    )
    candidates = _find_candidate_pairs(docs, items, width, measured["ceiling"])

    # A document that quotes a whole benchmark meets its candidates in rows of bounded size.
    place = row_number().over(Window.partitionBy("document").orderBy("item"))
    suspects = SideTable(
        SideTable(items.select("item", "item_id", "shingles"))
        .join_to(candidates, "item", split_by="document")
        .withColumn("part", floor(place / _ITEMS_PER_ROW))
        .groupBy("document", "part")
        .agg(collect_list(struct("item_id", "shingles")).alias("items"))
    )

    def containments(present: Column) -> Column:
        def measure(item: Column) -> Column:
            share = F.size(array_intersect(present, item["shingles"])) / F.size(
                item["shingles"]
            )
            return struct(item["item_id"].alias("item_id"), share.alias("containment"))

        return transform("items", measure)

    present = array_intersect(shingles(terms("text"), width), flatten("items.shingles"))
    return (
        suspects.join_to(docs.select(document_key(), "text"), "document")
        .select("document", inline(bind_once(present, containments)))
        .filter(col("containment") >= threshold)
        .groupBy("document", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Each ``doc_id`` and ``item_id`` whose exact ``containment`` is ``threshold`` or more.

    Case, spacing and punctuation are ignored. An item with fewer words than a shingle matches only
    a document of just those words, and one without words, or null, matches nothing. Null ids are
    reported as they are, and repeated rows of either table once. Other columns are ignored, and
    an empty table on either side gives no rows.
    """
    leaks = _find_contaminated_pairs(
        docs, benchmark, shingle_words, threshold, miss_rate
    )
    return leaks.select("document.doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """``find_leaks`` for every row: ``contaminated``, ``n_items`` and the highest ``containment``.

    ``item_id`` is the best contained item, the smallest among equals. It is null in a clean row,
    whose containment is given as zero.
    """
    found = SideTable(
        _find_contaminated_pairs(docs, benchmark, shingle_words, threshold, miss_rate)
        .groupBy("document")
        .agg(
            F.count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        )
    )
    return found.join_to(docs.select(document_key()), "document", "left").select(
        "document.doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("containment").alias("containment"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns as they are."""
    leaks = _find_contaminated_pairs(
        docs, benchmark, shingle_words, threshold, miss_rate
    )
    leaked = SideTable(leaks.select("document").distinct())
    return leaked.join_to(pack_rows(docs, document_key()), "document", "anti").select(
        "row.*"
    )
