"""Clustering, label propagation and one-to-one assignment on the image match graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ridgemill.operators import graph, scores
from ridgemill.operators.balance import look_up
from ridgemill.operators.scores import IMAGE_PAIR_COLUMNS, MATCH_SCORE
from ridgemill.sources.inputs import read_table


def _read_matches(spark: SparkSession, data_dir: str, match_score: int) -> DataFrame:
    return read_table(spark, data_dir, "score_history").filter(
        col("score") >= match_score
    )


def _build_links(matches: DataFrame, images: DataFrame) -> DataFrame:
    """Return distinct edges ``a`` < ``b`` between stored images that match in either direction."""
    edges = scores.best_per_undirected_pair(matches)
    image_lookups = {key: images.toDF(key) for key in IMAGE_PAIR_COLUMNS}
    valid_edges = look_up(
        edges, image_lookups, sample_from=scores.to_undirected(matches)
    )
    return valid_edges.select(IMAGE_PAIR_COLUMNS).toDF("a", "b")


def identity_clusters(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Cluster images by presumed finger using the connected components of the match graph.

    The cluster id is the smallest image id in the cluster. Unmatched images form singletons.
    """
    images = read_table(spark, data_dir, "images").select("image_id")
    components = graph.connected_components(
        _build_links(_read_matches(spark, data_dir, match_score), images)
    )
    clusters = components.groupBy("root").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    clustered_nodes = look_up(components, {"root": clusters}, split_by="node")
    return images.join(
        clustered_nodes.withColumnRenamed("node", "image_id"), "image_id", "left"
    ).select(
        "image_id",
        coalesce("first", "image_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def propagate_finger_labels(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Propose a finger for each unlabelled image from the nearest labelled image in the graph.

    If equidistant images have different labels, the smallest is used and the proposal is marked
    ``contested``. The proposal is null if no labelled image is reachable.
    """
    images = read_table(spark, data_dir, "images").select("image_id")
    labels = read_table(spark, data_dir, "finger_labels").select(
        "image_id", "finger_id"
    )
    edges = _build_links(_read_matches(spark, data_dir, match_score), images)
    proposals = graph.nearest_labels(edges, labels.toDF("node", "label")).selectExpr(
        "node AS image_id",
        "lowest AS finger_id",
        "hops",
        "lowest != highest AS contested",
    )
    return images.join(labels, "image_id", "anti").join(proposals, "image_id", "left")


def assign_one_to_one(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Greedily match probes to gallery images one-to-one by score, e.g. to merge collections."""
    pairs = scores.best_per_pair(_read_matches(spark, data_dir, match_score))
    return graph.greedy_matching(pairs.toDF("a", "b", "weight")).toDF(*pairs.columns)
