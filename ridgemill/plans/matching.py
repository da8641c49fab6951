"""Matching jobs that score a probe set against a gallery."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    create_map,
    explode,
    forall,
    hypot,
    isnotnull,
    isnull,
    lit,
    radians,
    sin,
    size,
    when,
)

from ridgemill.functions.keys import is_sampled
from ridgemill.functions.metadata import PATTERN_CLASSES, UNKNOWN
from ridgemill.operators import edge_tables, matching
from ridgemill.operators.balance import (
    broadcast_if_small,
    look_up,
    repartition_for_parallelism,
)
from ridgemill.operators.matching import (
    PAIR_COLUMNS,
    SCORE_COLUMNS,
    group_roles,
    filter_to_groups,
    match,
)
from ridgemill.operators.templates import with_pattern_class
from ridgemill.operators.tiling import (
    Comparer,
    PairFilter,
    Sides,
    compare_all,
    split_sides,
)
from ridgemill.plans.groups import GALLERY, PROBE
from ridgemill.sources.inputs import read_table
from ridgemill.sources.tables import Table
from ridgemill.sources.workspace import (
    Workspace,
    stage,
    stage_with_count,
    stage_with_metrics,
)

log = logging.getLogger(__name__)


def read_point_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "templates").select(
        "template_id", "image_id", "xyt"
    )


def read_sides(
    spark: SparkSession, data_dir: str, probe_name: str, gallery_name: str
) -> Sides:
    """Read the minutiae of the probe and gallery groups; an unknown group gives an empty side."""
    members = read_table(spark, data_dir, "group_members")
    return split_sides(
        filter_to_groups(
            members, read_point_lists(spark, data_dir), probe_name, gallery_name
        )
    )


def read_groups_for_parsing(
    spark: SparkSession,
    data_dir: str,
    probe_name: str,
    gallery_name: str,
    *columns: str,
) -> DataFrame:
    """Read the given template columns and roles of both groups, repartitioned across all cores."""
    templates = read_table(spark, data_dir, "templates").select("template_id", *columns)
    members = read_table(spark, data_dir, "group_members")
    group_templates = filter_to_groups(members, templates, probe_name, gallery_name)
    return repartition_for_parallelism(
        group_templates, "template_id", at_most=templates
    )


def write_scores(
    workspace: Workspace,
    sides: Sides,
    groups: Sequence[str],
    comparer: Comparer = matching.EDGE_SCORE,
    differing: str | None = None,
) -> DataFrame:
    """Match the probes against the gallery, overwrite the ``scores`` table and return its rows.

    The table metadata records ``groups``, the scorer and ``differing`` (the column whose values
    must differ within a pair), so that later appends can use the same settings.
    """
    table = workspace.table("scores")
    metadata = {"groups": list(groups), "scorer": comparer.name, "differing": differing}
    pair_count = table.replace(match(sides, comparer, PairFilter(differing)), metadata)
    counts = pair_count, sides.probe_count, sides.gallery_count
    log.info("scored %d pairs of %d probes and %d gallery templates", *counts)
    return table.read()


def match_probe_gallery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    exclude_self: bool = False,
) -> DataFrame:
    """Score every probe against every gallery template and write the score table.

    The score counts the probe-gallery edge pairs with the same length class and both angles within
    11 degrees. Every template pair gets a row, including zero scores. A template in both groups is
    matched with itself unless ``exclude_self`` is set. An empty group gives an empty table.
    """
    sides = read_sides(spark, data_dir, probe_name, gallery_name)
    groups = (probe_name, gallery_name)
    differing = "template_id" if exclude_self else None
    scores = write_scores(Workspace(spark, out_dir), sides, groups, differing=differing)
    return scores.select(SCORE_COLUMNS)


def match_linked_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
) -> DataFrame:
    """Score every pair by the connected compatible edges that form one consistent alignment.

    This is slower than counting edges, but chance matches don't accumulate, so impostor scores
    stay near zero even for noisy prints. The score is rotation-invariant.
    """
    sides = read_sides(spark, data_dir, probe_name, gallery_name)
    workspace = Workspace(spark, out_dir)
    groups = (probe_name, gallery_name)
    return write_scores(workspace, sides, groups, matching.LINKED_SCORE).select(
        SCORE_COLUMNS
    )


def match_edge_tables(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    edges_dir: str | None = None,
    min_score: int = matching.ACCEPT_SCORE,
) -> DataFrame:
    """Score by a binned equi-join of edge rows, returning only the pairs that reach ``min_score``.

    Scores equal those of ``match_probe_gallery``. ``turn_agreement`` is the mean resultant length
    of the rotations between compatible edges: near 1 for a consistent rotation, lower for chance
    matches. With ``edges_dir``, the table that ``minutia_edges`` wrote there is read, not rebuilt.
    """
    templates, counts = stage_with_metrics(
        read_groups_for_parsing(spark, data_dir, probe_name, gallery_name, "xyt"),
        probes=count_if("is_probe"),
        gallery=count_if("is_gallery"),
    )

    def get_edges(side: DataFrame) -> DataFrame:
        if edges_dir:
            return read_table(spark, edges_dir, "edges").join(
                side, "template_id", "semi"
            )
        return edge_tables.explode_edges(side)

    sides = Sides.flagged_in(templates, counts["probes"], counts["gallery"]).each(
        get_edges
    )
    probe_edges, edge_count = stage_with_count(sides.probes)
    sides = replace(
        sides,
        probes=probe_edges,
        gallery=edge_tables.partition_by_template(sides.gallery),
    )
    rotation = radians(col("gallery_direction") - col("probe_direction"))
    return (
        edge_tables.join_compatible_edges(sides, edge_count)
        .groupBy(PAIR_COLUMNS)
        .agg(
            count("*").cast("int").alias("score"),
            hypot(avg(cos(rotation)), avg(sin(rotation))).alias("turn_agreement"),
        )
        .filter(col("score") >= min_score)
    )


def match_within_class(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
) -> DataFrame:
    """Score only the pairs whose pattern classes are equal, or where either is unknown."""
    members = read_table(spark, data_dir, "group_members")
    group_templates = filter_to_groups(
        members, read_point_lists(spark, data_dir), probe_name, gallery_name
    )
    sides = split_sides(
        with_pattern_class(group_templates, read_table(spark, data_dir, "images"))
    )
    sides = sides.select("template_id", "xyt", col("pattern_class").alias("class"))
    candidate_classes = when(
        col("class") == UNKNOWN, lit([*PATTERN_CLASSES, UNKNOWN])
    ).otherwise(array("class", lit(UNKNOWN)))
    sides = replace(
        sides,
        probes=sides.probes.withColumn("lane", explode(candidate_classes)),
        gallery=sides.gallery.withColumn("lane", col("class")),
    )
    return match(sides, lane="lane").select(
        *PAIR_COLUMNS, "probe_class", "gallery_class", "score"
    )


def match_custom_scorer(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    scorer: matching.Scorer | Comparer = matching.OVERLAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the score table using a custom scorer, recording the pairs that it fails on.

    ``scorer`` takes two ``xyt`` strings and returns an integer or raises. For speed it may instead
    be a ``Comparer`` that returns the scores and failure reasons for a whole tile. The default
    counts the minutiae that coincide when the prints are overlaid without alignment.
    """
    sides = read_sides(spark, data_dir, probe_name, gallery_name)
    workspace = Workspace(spark, out_dir)
    groups = (probe_name, gallery_name)
    scores = write_scores(workspace, sides, groups, matching.as_comparer(scorer))
    failed = isnotnull("failure_reason").alias("failed")
    return scores.select(*PAIR_COLUMNS, "score", failed, "failure_reason")


def append_missing_scores(table: Table, sides: Sides, groups: Sequence[str]) -> int:
    """Append scores for pairs involving new group members to a previously complete score table."""
    metadata = table.about()
    if (
        metadata.get("groups") != list(groups)
        or metadata.get("scorer") not in matching.SCORERS
    ):
        raise ValueError(
            f"{table.path} holds other groups, or scores by a scorer of the caller's"
        )
    comparer = matching.SCORERS[metadata["scorer"]]
    pair_filter = PairFilter(metadata["differing"])
    roles = create_map(*(item for key in PAIR_COLUMNS for item in (lit(key), key)))
    scored_ids = stage(
        table.read().select(explode(roles).alias("role", "template_id")).distinct()
    )

    def flag_unscored(side: DataFrame, role: str) -> DataFrame:
        joined = side.join(
            scored_ids.filter(col("role") == role), "template_id", "left"
        )
        return joined.withColumn("unscored", isnull("role")).drop("role")

    probes, gallery = map(flag_unscored, (sides.probes, sides.gallery), PAIR_COLUMNS)
    subsets = replace(sides, probes=probes, gallery=gallery).involving("unscored")
    new_probe_scores, new_gallery_scores = (
        match(subset, comparer, pair_filter) for subset in subsets
    )
    return table.append(new_probe_scores.unionByName(new_gallery_scores))


def match_new_members(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    since: str = "2025-11-01",
) -> DataFrame:
    """Update a score table incrementally, scoring only the pairs that involve a new member.

    If ``out_dir`` has no score table, one is first built from the members added before ``since``.
    Returns the rows for members added on or after that date, indicating which side is new. New rows
    use the table's existing scoring settings, and a table built for other groups is rejected.
    """
    roles = group_roles(
        read_table(spark, data_dir, "group_members"), probe_name, gallery_name
    )
    templates = read_point_lists(spark, data_dir)
    sides = split_sides(
        templates.join(broadcast_if_small(roles, templates), "template_id")
    )

    def is_new(side: str) -> Column:
        return col(f"{side}_since") >= lit(since).cast("timestamp_ntz")

    workspace = Workspace(spark, out_dir)
    groups = (probe_name, gallery_name)
    table = workspace.table("scores")
    if not table.exists():
        probes = sides.probes.filter(~is_new(PROBE))
        gallery = sides.gallery.filter(~is_new(GALLERY))
        baseline = replace(sides, probes=probes, gallery=gallery)
        write_scores(workspace, baseline.select(*templates.columns), groups)
    added_count = append_missing_scores(table, sides.select(*templates.columns), groups)
    log.info("added %d pairs", added_count)

    membership_lookups = {
        key: df.select(col("template_id").alias(key), f"{side}_since")
        for key, side, df in zip(
            PAIR_COLUMNS, (PROBE, GALLERY), (sides.probes, sides.gallery)
        )
    }
    cause = when(~is_new(GALLERY), "new_probe").when(~is_new(PROBE), "new_gallery")
    new_scores = look_up(table.read(), membership_lookups).filter(
        is_new(PROBE) | is_new(GALLERY)
    )
    return new_scores.select(
        *PAIR_COLUMNS, cause.otherwise("both").alias("cause"), "score"
    )


def match_dense_vectors(
    spark: SparkSession,
    data_dir: str,
    probe_fraction: float = 0.01,
    gallery_fraction: float = 0.1,
    dimensions: int = 64,
) -> DataFrame:
    """Sample probe and gallery sets from fixed-length embeddings and score by dot product."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        "embedding",
        is_sampled(PROBE, col("vec_id"), probe_fraction).alias("is_probe"),
        is_sampled(GALLERY, col("vec_id"), gallery_fraction).alias("is_gallery"),
    )
    valid_vectors = vectors.filter((size("embedding") == dimensions) & is_finite)
    return compare_all(split_sides(valid_vectors), matching.DOT_PRODUCT)
