"""One-to-one verification and one-to-many gallery search."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ridgemill.functions.block_maps import map_values
from ridgemill.functions.keys import exact_fraction
from ridgemill.kernels import blocking
from ridgemill.operators import edge_tables, flow_bins, matching, similarity
from ridgemill.operators.balance import repartition_for_parallelism
from ridgemill.operators.matching import (
    CLAIM_COLUMNS,
    PAIR_COLUMNS,
    SCORE,
    match,
    measure_pairs,
)
from ridgemill.operators.ranking import top_per_group
from ridgemill.operators.templates import with_directions
from ridgemill.operators.tiling import Comparer, PairFilter, Sides, split_sides
from ridgemill.plans.groups import GALLERY, PROBE
from ridgemill.plans.matching import (
    read_groups_for_parsing,
    read_point_lists,
    read_sides,
)
from ridgemill.sources.inputs import read_table, open_table
from ridgemill.sources.workspace import Workspace, stage, stage_with_count

# Fallback bin for templates without a valid direction map. Every search scans it.
UNBINNED = -1


def verify_pairs(
    spark: SparkSession, data_dir: str, accept_score: int = matching.ACCEPT_SCORE
) -> DataFrame:
    """Decide each verification request by scoring the probe against the claimed template.

    Redelivered requests are deduplicated. The decision is 'unknown' if a request references a
    missing template.
    """
    requests = read_table(spark, data_dir, "verify_requests").select(
        "request_id", *CLAIM_COLUMNS
    )
    decisions = matching.verify_claims(
        requests, read_point_lists(spark, data_dir), accept_score
    )
    return decisions.select("request_id", "score", "decision")


def align_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rotation between the prints of each requested pair, with its vote count.

    Each compatible edge pair votes for its relative rotation. ``consistent`` counts the votes
    within 5 degrees of the winner, and separates genuine from impostor pairs better than ``score``.
    """
    requests = read_table(spark, data_dir, "verify_requests")
    return matching.measure_claims(
        requests, read_point_lists(spark, data_dir), matching.ROTATION
    )


def identify_probes(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    top: int = 5,
) -> DataFrame:
    """Return each probe's top gallery images by exhaustive search, excluding its own image."""
    return matching.top_gallery_images(
        read_sides(spark, data_dir, probe_name, gallery_name), top
    )


def _read_group_with_flow(
    spark: SparkSession, data_dir: str, group_name: str
) -> DataFrame:
    templates = read_groups_for_parsing(
        spark, data_dir, group_name, group_name, "image_id", "dm", "xyt"
    )
    return templates.select(
        "template_id", "image_id", "xyt", map_values("dm").alias("directions")
    )


def store_binned_gallery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gallery_name: str = GALLERY,
    bins: int | None = None,
    tolerance: float = flow_bins.TOLERANCE,
    model_dir: str | None = None,
) -> DataFrame:
    """Write a gallery partitioned into bins of similar ridge flow, for reuse across searches.

    By default the bin count grows with the square root of the gallery size, and the centroids are
    fitted on the gallery until they converge within ``tolerance``. Set ``model_dir`` to load
    centroids from ``learn_gallery_bins`` instead.
    Returns the size of each bin; bin -1 holds the templates without a valid direction map.
    """
    workspace = Workspace(spark, out_dir)
    gallery, gallery_count = stage_with_count(
        _read_group_with_flow(spark, data_dir, gallery_name)
    )
    if model_dir:
        centroids = flow_bins.centres_from_table(
            read_table(spark, model_dir, "bin_centres")
        )
    else:
        bins = bins or min(flow_bins.MAX_BINS, 4 + math.isqrt(gallery_count) // 2)
        centroids = flow_bins.fit(gallery.dropna(subset="directions"), bins, tolerance)
    bin_no = coalesce(
        flow_bins.nearest_bins("directions", centroids, 1)[0]["bin_no"], lit(UNBINNED)
    )
    binned_df = (
        gallery.withColumn("bin_no", bin_no)
        .drop("directions")
        .hint("rebalance", "bin_no")
    )
    gallery_table = workspace.table("binned_gallery")
    centroid_table = workspace.table("gallery_centres")
    centroid_table.replace(flow_bins.centres_to_table(spark, centroids))
    metadata = {
        "gallery": gallery_name,
        "templates": gallery_count,
        "centres": centroid_table.about()["generation"],
    }
    gallery_table.replace(binned_df, metadata)
    return gallery_table.read().groupBy("bin_no").agg(count("*").alias("templates"))


def _top_images_with_lanes(sides: Sides, top: int) -> DataFrame:
    """Return each probe's exact top images, with the ``lane`` (bin) of their best templates."""
    lane = max_by("gallery_lane", struct("score", "gallery_lane"))
    image_scores = (
        match(
            sides, keep=PairFilter(differing="image_id", best=top, best_of="image_id")
        )
        .groupBy("probe_template_id", "gallery_id")
        .agg(F.max("score").alias("score"), lane.alias("lane"))
    )
    return top_per_group(
        image_scores, ["probe_template_id"], [desc("score"), "gallery_id"], top
    )


def _min_bins_for_recall(
    exact_results: DataFrame, probes: DataFrame, centroids: np.ndarray, recall: float
) -> int:
    """Return the minimum number of nearest bins that achieves both top-k and rank-1 ``recall``.

    Two standard errors are subtracted from each recall estimate to allow for sampling error.
    """
    bin_order = flow_bins.nearest_bins("directions", centroids, len(centroids))[
        "bin_no"
    ]
    probe_bins = probes.select("template_id", bin_order).toDF(
        "probe_template_id", "order"
    )
    bin_rank = array_position("order", col("lane"))
    by_probe = exact_results.join(probe_bins, "probe_template_id").groupBy(
        "probe_template_id"
    )
    bin_ranks = by_probe.agg(
        collect_list(bin_rank), min_by(bin_rank, "place")
    ).collect()
    if len(bin_ranks) < 2 or recall == 1:
        return len(centroids)
    bin_counts = np.arange(1, len(centroids) + 1)
    recalls = np.array(
        [
            [(bin_counts[:, None] >= top_k_ranks).mean(1), bin_counts >= top_1_rank]
            for _, top_k_ranks, top_1_rank in bin_ranks
        ]
    )
    lower_bounds = recalls.mean(0) - 2 * recalls.std(0, ddof=1) / math.sqrt(
        len(recalls)
    )
    return int(bin_counts[(lower_bounds >= recall).all(0)][0])


def identify_in_bins(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    top: int = 5,
    visited: int | None = None,
    gallery_dir: str | None = None,
    recall: float = 0.95,
    trial_probes: int = 128,
) -> DataFrame:
    """Return each probe's top gallery images, searching only its nearest ridge flow bins.

    ``gallery_dir`` holds the output of ``store_binned_gallery``; if omitted, that job runs first.
    Only the searched bins are read. A template without a valid direction map can't be pruned, so
    it is compared with every template on the other side.

    Unless ``visited`` sets the number of bins, it is calibrated on ``trial_probes`` random probes,
    which search the whole gallery and return exact results. The remaining probes search as many
    bins as the sample needs to reach both top-k and rank-1 ``recall``. A recall of 1 searches
    every bin.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    if not gallery_dir:
        gallery_dir = Workspace(spark).folder
        store_binned_gallery(spark, data_dir, gallery_dir, gallery_name)
    gallery = read_table(spark, gallery_dir, "binned_gallery").withColumnRenamed(
        "bin_no", "lane"
    )
    centroid_table = open_table(spark, gallery_dir, "gallery_centres")
    metadata = open_table(spark, gallery_dir, "binned_gallery").about()
    if (metadata["gallery"], metadata["centres"]) != (
        gallery_name,
        centroid_table.about()["generation"],
    ):
        raise ValueError(
            f"{gallery_dir} doesn't hold the bins of the group {gallery_name!r}"
        )

    centroids = flow_bins.centres_from_table(centroid_table.read())
    pending_probes = _read_group_with_flow(spark, data_dir, probe_name)
    exact_results = None
    if not visited:
        pending_probes = stage(pending_probes)
        hash_ordered_probes = pending_probes.dropna(subset="directions").orderBy(
            xxhash64("template_id")
        )
        sample, sample_count = stage_with_count(hash_ordered_probes.limit(trial_probes))
        sample_sides = Sides(
            sample.drop("directions"), gallery, sample_count, metadata["templates"]
        )
        exact_results = stage(_top_images_with_lanes(sample_sides, top))
        visited = _min_bins_for_recall(exact_results, sample, centroids, recall)
        pending_probes = pending_probes.join(sample, "template_id", "anti")
    nearest_bins = flow_bins.nearest_bins("directions", centroids, visited)
    lanes = coalesce(nearest_bins["bin_no"], sequence(lit(0), lit(len(centroids) - 1)))
    lane = explode(array_append(lanes, UNBINNED))
    probes = stage(pending_probes.withColumn("lane", lane).drop("directions"))
    probes_per_bin = dict(probes.groupBy("lane").count().collect())
    gallery = gallery.filter(col("lane").isin(list(probes_per_bin)))
    sides = Sides(
        probes, gallery, probes_per_bin.get(UNBINNED, 0), metadata["templates"]
    )
    results = matching.top_gallery_images(sides, top, "lane")
    return (
        results
        if exact_results is None
        else results.unionByName(exact_results.drop("lane"))
    )


def cascade_identify(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    shortlist: int = 20,
) -> DataFrame:
    """Search in two stages: shortlist candidates by ridge flow, then rerank them by minutiae.

    Templates without a valid direction map and pairs from the same image are excluded.
    """
    templates = read_groups_for_parsing(
        spark, data_dir, probe_name, gallery_name, "image_id", "dm", "xyt"
    )
    sides = split_sides(with_directions(templates))
    distances = match(
        sides.select("template_id", "image_id", "directions"),
        matching.FLOW_SIMILARITY,
        PairFilter(differing="image_id", best=shortlist),
    ).select(*PAIR_COLUMNS, (-col("likeness")).alias("map_distance"))
    distance_order = ["map_distance", "gallery_template_id"]
    candidates = top_per_group(
        distances, ["probe_template_id"], distance_order, shortlist
    )
    scored_df = measure_pairs(
        stage(candidates.drop("place")), sides.either("template_id", "xyt"), SCORE
    )
    rank_window = Window.partitionBy("probe_template_id").orderBy(
        desc("score"), *distance_order
    )
    return scored_df.withColumn("place", row_number().over(rank_window))


def match_blocked(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    min_shared: int = 6,
    common_holders: int = 5,
    common_share: float = 0.03,
) -> DataFrame:
    """Speed up matching with blocking: score only pairs that share enough uncommon features.

    A feature is a quantised edge. It is ignored as non-discriminative if it occurs in more than
    ``common_holders`` templates and more than ``common_share`` of the gallery. Candidate pairs
    get their full score, the same as in ``match_probe_gallery``. Counting and scoring happen
    within each tile, so only candidate pairs are materialised as rows.
    """
    templates = read_groups_for_parsing(
        spark, data_dir, probe_name, gallery_name, "xyt"
    )
    sides = split_sides(edge_tables.with_edge_codes(templates))
    max_frequency = max(
        common_holders, int(exact_fraction(common_share) * sides.gallery_count)
    )
    is_common = edge_tables.count_templates_per_feature(sides.gallery) > max_frequency
    compare = partial(blocking.blocked_scores, is_common, min_shared)
    comparer = Comparer("codes", "shared_features int, score int", compare)
    return match(sides, comparer, PairFilter(min_score=min_shared))


def identify_approximate(
    spark: SparkSession,
    data_dir: str,
    probe_name: str = "audit",
    gallery_name: str = GALLERY,
    min_share: float = 0.4,
    min_edges: int = 20,
    max_edges: int = 500,
    recall: float = 0.85,
    jitter_degrees: float = 4.0,
) -> DataFrame:
    """Find the strong matches of a large probe set in a large gallery without scoring every pair.

    A match is strong if its score reaches ``min_share`` of the larger edge count. Prints outside
    the edge count range are excluded because they match by chance. Scores are exact and self pairs
    are always found. A pair at the threshold is found with probability of about ``recall`` if its
    edge angles differ by ``jitter_degrees`` on average; recall is higher for stronger matches.
    """
    templates = read_groups_for_parsing(
        spark, data_dir, probe_name, gallery_name, "xyt"
    )
    min_score_ratio = exact_fraction(min_share)
    edge_range = (min_edges, max_edges)
    return similarity.find_strong_matches(
        templates, min_score_ratio, edge_range, recall, jitter_degrees
    )


def find_duplicate_enrolments(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.2,
    min_features: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find fingers enrolled more than once, using an approximate similarity self-join.

    ``similarity`` is the exact Jaccard similarity of two templates' edge features. Templates with
    identical features are always paired. A pair at ``threshold`` is found with probability
    ``recall``; recall is higher for more similar pairs.
    """
    templates = repartition_for_parallelism(
        read_point_lists(spark, data_dir), "template_id"
    )
    return similarity.find_similar_templates(templates, threshold, min_features, recall)
