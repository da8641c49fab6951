"""Streaming jobs that monitor incoming templates and match scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window

from ridgemill.operators import matching
from ridgemill.operators.merging import merge_into
from ridgemill.operators.scores import (
    IMAGE_PAIR_COLUMNS,
    MATCH_SCORE,
    is_comparison,
    is_complete,
)
from ridgemill.operators.tiling import PairFilter, Sides
from ridgemill.plans.groups import PROBE
from ridgemill.plans.matching import read_point_lists
from ridgemill.sources.inputs import read_stream, read_table
from ridgemill.sources.workspace import Workspace
from ridgemill.streaming import folds
from ridgemill.streaming.sinks import Batch, require_same_source, run_stream


def stream_watchlist_hits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    probe_name: str = PROBE,
    accept_score: int = matching.ACCEPT_SCORE,
) -> DataFrame:
    """Compare each new template against the probe watchlist and record a hit for every match.

    The watchlist is snapshotted on the first run and stored alongside the hits. Templates are not
    compared with watchlist templates from the same image, and re-extracting a template does not
    produce duplicate hits.
    """
    workspace = Workspace(spark, out_dir)
    watchlist_table = workspace.table("watch_list")
    hits_table = workspace.table("watchlist_hits")
    if not watchlist_table.exists():
        members_df = read_table(spark, data_dir, "group_members")
        probe_ids_df = (
            members_df.filter(col("group_name") == probe_name)
            .select("template_id")
            .distinct()
        )
        watchlist_table.replace(
            read_point_lists(spark, data_dir).join(probe_ids_df, "template_id")
        )
    watchlist_df = watchlist_table.read()
    watchlist_count = watchlist_df.count()

    def process_batch(batch: Batch) -> None:
        sides = Sides(watchlist_df, batch.rows, watchlist_count, batch.rows.count())
        matches_df = matching.match(
            sides, keep=PairFilter(differing="image_id", min_score=accept_score)
        )
        hits_df = matches_df.selectExpr(
            "gallery_template_id AS template_id",
            "probe_template_id",
            "gallery_id AS image_id",
            "gallery_extracted_at AS extracted_at",
            "score",
        )
        merge_into(hits_table, hits_df, ["template_id"], folds.latest_hits)

    templates_df = read_stream(spark, data_dir, "templates", files_per_batch)
    templates_df = templates_df.select("template_id", "image_id", "extracted_at", "xyt")
    run_stream(templates_df, workspace, "watchlist_hits", process_batch, every)
    return hits_table.read()


def stream_best_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    top: int = 3,
) -> DataFrame:
    """Maintain the top candidates per probe, with the time each first reached its best score."""
    workspace = Workspace(spark, out_dir)
    candidates_table = workspace.table("best_candidates")

    def process_batch(batch: Batch) -> None:
        merge_into(
            candidates_table,
            batch.rows,
            ["probe_id"],
            partial(folds.best_candidates, top=top),
        )

    scores_df = read_stream(spark, data_dir, "score_history", files_per_batch).filter(
        is_comparison()
    )
    scores_df = scores_df.select(
        *IMAGE_PAIR_COLUMNS, "score", col("scored_at").alias("reached_at")
    )
    run_stream(scores_df, workspace, "best_candidates", process_batch, every)
    return candidates_table.read().select(
        "probe_id", "place", "gallery_id", "score", "reached_at"
    )


def stream_score_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    match_score: int = MATCH_SCORE,
) -> DataFrame:
    """Aggregate hourly metrics per match run: throughput, failures, hits and score statistics."""
    workspace = Workspace(spark, out_dir)
    metrics_table = workspace.table("hourly_figures")
    score = when(is_comparison(), col("score"))
    metrics_df = (
        read_stream(spark, data_dir, "score_history", files_per_batch)
        .groupBy("run_id", window("scored_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("comparisons"),
            count_if(~is_complete()).alias("failures"),
            count_if(score >= match_score).alias("hits"),
            avg(score).alias("mean_score"),
            F.max(score).alias("max_score"),
        )
    )

    def process_batch(batch: Batch) -> None:
        merge_into(metrics_table, batch.rows, folds.RUN_HOUR_KEYS, folds.fullest_hours)

    require_same_source(workspace, "score_windows", data_dir, "score_history")
    run_stream(
        metrics_df, workspace, "score_windows", process_batch, every, mode="update"
    )
    return metrics_table.read()
