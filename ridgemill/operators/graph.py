"""Iterative graph algorithms on a DataFrame of links between nodes ``a`` and ``b``.

Each runs distributed iterations until no links remain, regardless of graph size. Every iteration
is checkpointed to shared storage, so losing an executor recomputes at most part of one iteration.
"""

import logging
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from ridgemill.operators.balance import look_up
from ridgemill.operators.ranking import first_per_group
from ridgemill.sources.workspace import drop_staged, stage, stage_with_count

log = logging.getLogger(__name__)


def symmetrize_links(links: DataFrame) -> DataFrame:
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return links.select(inline(both_directions))


def _checkpoint_iteration(
    previous: DataFrame, remaining: DataFrame, iteration: int
) -> tuple[DataFrame, int]:
    """Stage and count the links remaining after an iteration, then drop the previous checkpoint."""
    remaining, remaining_count = stage_with_count(remaining)
    drop_staged(previous)
    log.info("pass %d leaves %d links open", iteration, remaining_count)
    return remaining, remaining_count


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with a ``root`` that identifies its connected component.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Ranks are
    rehashed every iteration, so even a long chain shrinks by a constant fraction each time
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    links, root_mappings = stage(links), []
    for iteration in count(1):
        ranked = [
            struct(xxhash64(end, lit(iteration)), col(end).alias("id")) for end in "ab"
        ]
        lowest_ranked = F.min(least(*ranked))["id"].alias("root")
        roots = stage(
            symmetrize_links(links).groupBy(col("a").alias("node")).agg(lowest_ranked)
        )
        root_mappings.append(roots)
        contracted = (
            look_up(links, {end: roots.toDF(end, f"root_{end}") for end in "ab"})
            .filter("root_a != root_b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
            .distinct()
        )
        links, remaining_count = _checkpoint_iteration(links, contracted, iteration)
        if not remaining_count:
            break

    def resolve_roots(final_roots: DataFrame, earlier_roots: DataFrame) -> DataFrame:
        joined = look_up(
            earlier_roots,
            {"root": final_roots.toDF("root", "final")},
            "left",
            split_by="node",
        )
        resolved = stage(joined.select("node", coalesce("final", "root").alias("root")))
        drop_staged(final_roots, earlier_roots)
        return resolved

    return reduce(resolve_roots, reversed(root_mappings))


def nearest_labels(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``seeds`` (node, label), one iteration per hop.

    Returns each reachable non-seed ``node``, the ``hops`` to its nearest seeds, and the ``lowest``
    and ``highest`` label among those seeds. Each iteration drops the links into visited nodes.
    """
    frontier = seeds.selectExpr(
        "node", "0 AS hops", "label AS lowest", "label AS highest"
    )

    def exclude_visited(arcs: DataFrame) -> DataFrame:
        visited = frontier.select(col("node").alias("b"))
        return look_up(arcs, {"b": visited}, "anti", split_by="a").select("a", "b")

    arcs, levels = stage(exclude_visited(symmetrize_links(stage(links)))), []
    for iteration in count(1):
        frontier, frontier_size = stage_with_count(
            look_up(arcs, {"a": frontier.withColumnRenamed("node", "a")}, split_by="b")
            .groupBy(col("b").alias("node"), (col("hops") + 1).alias("hops"))
            .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
        )
        levels.append(frontier)
        if not frontier_size:
            break
        arcs, remaining_count = _checkpoint_iteration(
            arcs, exclude_visited(arcs), iteration
        )
        if not remaining_count:
            break
    return reduce(DataFrame.union, levels)


def greedy_matching(links: DataFrame) -> DataFrame:
    """Return the greedy matching of links (a, b, weight) by descending weight, then a, then b.

    A link that ranks first at both endpoints is always in the matching, so each iteration selects
    all such links and drops those that share an endpoint with them. The iteration count is at most
    half the length of the longest path of decreasing weights, rounded up.
    """
    columns = ["a", "b", "weight"]
    order_by = [desc("weight"), "a", "b"]
    links, matches = stage(links.select(columns)), []
    for iteration in count(1):
        best_per_a, best_per_b = (
            first_per_group(links, [end], order_by) for end in "ab"
        )
        selected = stage(best_per_a.join(best_per_b, columns))
        matches.append(selected)
        remaining = look_up(links, {end: selected.select(end) for end in "ab"}, "anti")
        links, remaining_count = _checkpoint_iteration(
            links, remaining.select(columns), iteration
        )
        if not remaining_count:
            return reduce(DataFrame.union, matches)
