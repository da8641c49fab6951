"""Sample probe and gallery groups, and compute statistics on stored groups."""

import logging
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    least,
    lit,
    when,
)

from ridgemill.functions.keys import exact_fraction, sampling_hash
from ridgemill.functions.metadata import PATTERN_CLASSES, UNKNOWN
from ridgemill.operators import sampling
from ridgemill.operators.balance import join_many_to_many
from ridgemill.operators.templates import (
    best_per_finger,
    labelled_prints,
    with_pattern_class,
)
from ridgemill.operators.tiling import Grid, Sides
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace, stage, stage_with_count

log = logging.getLogger(__name__)

PROBE, GALLERY = "probe", "gallery"
PROBE_FRACTION, GALLERY_FRACTION = 0.001, 0.01
MATED_PROBE = "mated_probe"
MATED_GALLERY = "mated_gallery"


def build_group_fractions(
    probe_name: str, probe_fraction: float, gallery_name: str, gallery_fraction: float
) -> dict[str, float]:
    if probe_name == gallery_name or not (probe_name and gallery_name):
        raise ValueError("the two groups to draw need two different names")
    return {probe_name: probe_fraction, gallery_name: gallery_fraction}


def seeded_key(seed: str) -> Column:
    return concat(lit(seed), "template_id")


def write_groups(
    workspace: Workspace,
    templates: DataFrame,
    fractions: Mapping[str, float],
    key: Column,
) -> DataFrame:
    """Sample templates by hashing ``key``, overwrite the group table and return its rows."""
    table = workspace.table("group_members")
    input_metrics = Observation()
    sample_metrics = Observation()
    sampled = sampling.bernoulli_sample(
        templates.observe(input_metrics, count("*").alias("rows")), key, fractions
    )
    counts = (count_if(col("group_name") == name).alias(name) for name in fractions)
    table.replace(sampling.to_member_rows(sampled.observe(sample_metrics, *counts)))
    log.info(
        "drew groups of %s from %d templates",
        sample_metrics.get,
        input_metrics.get["rows"],
    )
    return table.read()


def draw_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    probe_fraction: float = PROBE_FRACTION,
    gallery_name: str = GALLERY,
    gallery_fraction: float = GALLERY_FRACTION,
    seed: str = "",
) -> DataFrame:
    """Randomly sample probe and gallery groups from the templates and store them by name.

    The samples are independent, so the groups may overlap, and their sizes only approximate the
    requested fractions. The same name and ``seed`` always select the same templates.
    """
    fractions = build_group_fractions(
        probe_name, probe_fraction, gallery_name, gallery_fraction
    )
    templates = read_table(spark, data_dir, "templates").select(
        "template_id", "image_id"
    )
    members = write_groups(
        Workspace(spark, out_dir), templates, fractions, seeded_key(seed)
    )
    return members.select("group_name", "template_id", "image_id", "member_id")


def draw_exact_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    probe_fraction: float = PROBE_FRACTION,
    gallery_name: str = GALLERY,
    gallery_fraction: float = GALLERY_FRACTION,
    seed: str = "",
) -> DataFrame:
    """Sample and store probe and gallery groups with the exact sizes given by their fractions."""
    fractions = build_group_fractions(
        probe_name, probe_fraction, gallery_name, gallery_fraction
    )
    templates = read_table(spark, data_dir, "templates").select(
        "template_id", "image_id"
    )
    table = Workspace(spark, out_dir).table("group_members")
    sampled = sampling.exact_sample(templates, seeded_key(seed), fractions)
    table.replace(sampling.to_member_rows(sampled))
    return table.read().select("group_name", "template_id", "image_id", "place")


def draw_balanced_gallery(
    spark: SparkSession,
    data_dir: str,
    gallery_name: str = GALLERY,
    gallery_fraction: float = GALLERY_FRACTION,
) -> DataFrame:
    """Sample a gallery stratified by pattern class, with equal quotas so rare classes get tested.

    ``weight`` is the number of templates that each sampled template represents. Use it to
    extrapolate results on this gallery to the whole collection.
    """
    templates = read_table(spark, data_dir, "templates").select(
        "template_id", "image_id"
    )
    quota = math.ceil(
        exact_fraction(gallery_fraction) * templates.count() / len(PATTERN_CLASSES)
    )
    classified = stage(
        with_pattern_class(templates, read_table(spark, data_dir, "images"))
        .filter(col("pattern_class") != UNKNOWN)
        .select("template_id", "pattern_class")
    )
    key = col("template_id")
    candidates = classified.withColumn("ticket", sampling_hash(lit(gallery_name), key))
    sampled = sampling.sample_by_quota(candidates, "pattern_class", key, lit(quota))
    weight = col("group_size") / least("group_size", lit(quota))
    return sampled.select("template_id", "pattern_class", weight.alias("weight"))


def append_mated_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrol each finger's best print in a gallery and use its remaining prints as probes.

    Every probe then has exactly one mate. The best print has the most reliable minutiae. Both
    groups are appended to a copy of the group table, skipping existing members.
    """
    templates = read_table(spark, data_dir, "templates")
    prints = stage(
        labelled_prints(templates, read_table(spark, data_dir, "finger_labels")).drop(
            "xyt"
        )
    )
    enrolled = best_per_finger(prints).select(
        "template_id", lit(MATED_GALLERY).alias("group_name")
    )
    mated_members = prints.join(enrolled, "template_id", "left").fillna(
        {"group_name": MATED_PROBE}
    )

    table = Workspace(spark, out_dir).table("group_members")
    if not table.exists():
        table.replace(read_table(spark, data_dir, "group_members"))
    join_keys = ["template_id", "group_name"]
    existing_members = table.read().filter(
        col("group_name").isin(MATED_PROBE, MATED_GALLERY)
    )
    new_members = mated_members.select(join_keys).join(
        existing_members.select(join_keys).distinct(), join_keys, "anti"
    )
    log.info("added %d members", table.append(sampling.to_member_rows(new_members)))
    return mated_members.select("template_id", "group_name", "image_id", "finger_id")


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of each pair of groups, since shared templates produce self-matches.

    Only group names are paired; the members of a group are never cross-joined.
    """
    members = read_table(spark, data_dir, "group_members").select(
        "group_name", "template_id"
    )
    members = stage(members.distinct())
    group_sizes, group_count = stage_with_count(members.groupBy("group_name").count())
    sides = Sides(group_sizes, group_sizes, group_count, group_count)
    left_tiles, right_tiles = Grid.fitting(sides).place(sides)
    is_ordered = col("group_a") < col("group_b")
    pairs = left_tiles.toDF("group_a", "size_a", "tile").join(
        right_tiles.toDF("group_b", "size_b", "tile"), "tile"
    )
    members_a, members_b = (
        members.toDF(group_col, "template_id") for group_col in ("group_a", "group_b")
    )
    shared_members = join_many_to_many(members_a, members_b, "template_id")
    shared_counts = (
        shared_members.filter(is_ordered)
        .groupBy("group_a", "group_b")
        .agg(count("*").alias("shared"))
    )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return (
        pairs.filter(is_ordered)
        .join(shared_counts, ["group_a", "group_b"], "left")
        .fillna({"shared": 0})
        .select(
            "group_a",
            "group_b",
            "size_a",
            "size_b",
            "shared",
            jaccard.alias("overlap_share"),
        )
    )


def plan_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured match run's pairs for the current groups without materializing them."""
    runs = read_table(spark, data_dir, "match_runs")
    group_cols = ["probe_name", "gallery_name"]
    members = stage(
        read_table(spark, data_dir, "group_members")
        .select("group_name", "template_id")
        .distinct()
        .join(read_table(spark, data_dir, "templates"), "template_id")
        .select("group_name", "template_id", "image_id")
    )
    group_sizes = members.groupBy("group_name").count()

    # A pair can share a template id or an image id; count both cases in a single join.
    ids_by_kind = create_map(lit("template"), "template_id", lit("image"), "image_id")
    member_keys = members.select(
        "group_name", explode(ids_by_kind).alias("kind", "unit")
    )
    member_keys = member_keys.groupBy("group_name", "kind", "unit").count()
    pairs_per_key = col("in_probe") * col("in_gallery")
    overlap_counts = (
        member_keys.toDF("probe_name", "kind", "unit", "in_probe")
        .join(runs.select(group_cols).distinct(), "probe_name")
        .join(
            member_keys.toDF("gallery_name", "kind", "unit", "in_gallery"),
            [group_cols[1], "kind", "unit"],
        )
        .groupBy(group_cols)
        .agg(
            F.sum(when(col("kind") == "template", pairs_per_key)).alias("self_pairs"),
            F.sum(when(col("kind") == "image", pairs_per_key)).alias(
                "same_image_pairs"
            ),
        )
    )
    run_counts = (
        runs.join(
            group_sizes.toDF("probe_name", "probe_templates"), "probe_name", "left"
        )
        .join(
            group_sizes.toDF("gallery_name", "gallery_templates"),
            "gallery_name",
            "left",
        )
        .join(overlap_counts, group_cols, "left")
        .fillna(0)
    )
    pair_count = (col("probe_templates") * col("gallery_templates")).alias("pairs")
    return run_counts.select(
        "run_id",
        "probe_templates",
        "gallery_templates",
        pair_count,
        "self_pairs",
        "same_image_pairs",
    )
