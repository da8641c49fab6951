"""Analytics on stored scores: candidate lists, mutual best matches, drift and coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from ridgemill.operators import scores
from ridgemill.operators.balance import split_hot_keys, look_up
from ridgemill.operators.ranking import top_per_group
from ridgemill.operators.scores import IMAGE_PAIR_COLUMNS, MATCH_SCORE
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import stage

QUANTILES_PER_MILLE = (500, 900, 990, 999)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def _read_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_history")


def candidate_lists(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each probe's top candidates, with each one's score ``margin`` over the next.

    All steps reuse a single shuffle by probe. Only hot keys (probes with too many scores for one
    task, such as calibration prints) are partitioned by pair, with each task emitting its partial
    top candidates and count.
    """
    regular_df, hot_df = split_hot_keys(
        _read_score_history(spark, data_dir), "probe_id"
    )
    regular_df = scores.best_per_pair(regular_df, gathered=True)
    hot_df = scores.best_per_pair(hot_df)
    rank_order = [desc("score"), "gallery_id"]
    rank_window = Window.partitionBy("probe_id").orderBy(rank_order)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rank_candidates(pairs: DataFrame) -> DataFrame:
        return (
            top_per_group(pairs, ["probe_id"], rank_order, top + 1)
            .withColumn(
                "margin", col("score").cast("bigint") - lead("score").over(rank_window)
            )
            .filter(col("place") <= top)
        )

    hot_counts = hot_df.groupBy("probe_id").agg(count("score").alias("candidates"))
    return (
        rank_candidates(
            regular_df.withColumn("candidates", count("score").over(full_window))
        )
        .unionByName(rank_candidates(hot_df).join(hot_counts, "probe_id"))
        .select("probe_id", "place", "gallery_id", "score", "margin", "candidates")
    )


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's z-scores relative to its probe and to its gallery image.

    Some prints score high against everything; z-scores make them comparable with the rest. A
    z-score is null when all scores in its group are equal.
    """
    pairs = stage(scores.best_per_pair(_read_score_history(spark, data_dir)))
    sides = ("probe", "gallery")
    score_stats = struct(
        count("*").alias("pairs"),
        F.sum("score").alias("total"),
        when(F.min("score") < F.max("score"), stddev_pop("score")).alias("spread"),
    )

    def z_score(side: str) -> Column:
        stats = col(side)
        # Subtract in integer arithmetic so that a score equal to the mean gives exactly 0.
        deviation = (col("score") * stats["pairs"] - stats["total"]) / stats["pairs"]
        return (deviation / stats["spread"]).alias(f"{side}_z")

    stats_by_join_key = {
        f"{side}_id": stage(pairs.groupBy(f"{side}_id").agg(score_stats.alias(side)))
        for side in sides
    }
    return look_up(pairs, stats_by_join_key).select(
        *pairs.columns, *map(z_score, sides)
    )


def mutual_best_matches(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Find pairs of images that reach ``match_score`` and are each other's best match.

    ``runner_up`` is the highest score that either has with a third image.
    """
    symmetric_pairs = scores.symmetrize_pairs(
        scores.best_per_undirected_pair(_read_score_history(spark, data_dir)), "id"
    )
    rank_order = [desc("score"), "other_id"]
    next_score = lead("score").over(Window.partitionBy("own_id").orderBy(rank_order))
    return (
        top_per_group(symmetric_pairs, ["own_id"], rank_order, 2)
        .withColumn("second", next_score)
        .filter((col("place") == 1) & (col("score") >= match_score))
        .groupBy(
            least("own_id", "other_id").alias("image_a"),
            greatest("own_id", "other_id").alias("image_b"),
            "score",
        )
        .agg(F.max("second").alias("runner_up"), count("*").alias("ends"))
        .filter(col("ends") == 2)
        .drop("ends")
    )


def run_score_drift(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Compare each run's scores and decisions with the previous run that scored the same pair."""
    runs = read_table(spark, data_dir, "match_runs").select("run_id", "started_at")
    # A pair has at most one row per run here, however often it was scored.
    pair_window = Window.partitionBy(IMAGE_PAIR_COLUMNS).orderBy("started_at", "run_id")
    score = col("score").cast("bigint")
    prev_score = col("before")
    count_exprs = {
        "pairs": count("*"),
        "rescored": count(prev_score),
        "changed": count_if(score != prev_score),
        "flipped": count_if((score >= match_score) != (prev_score >= match_score)),
    }
    drift = (
        _read_score_history(spark, data_dir)
        .filter(scores.is_complete())
        .groupBy(*IMAGE_PAIR_COLUMNS, "run_id")
        .agg(F.max("score").alias("score"))
        .join(runs, "run_id")
        .withColumn("before", lag("score").over(pair_window))
        .groupBy("run_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg(F.abs(score - prev_score)).alias("mean_abs_change"),
        )
    )
    return (
        runs.select("run_id").join(drift, "run_id", "left").fillna(0, list(count_exprs))
    )


def fuse_subject_scores(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Rank gallery subjects per probe subject by the sum of each probe finger's best score."""
    labels = read_table(spark, data_dir, "finger_labels")
    fused_scores = (
        scores.labelled_comparisons(_read_score_history(spark, data_dir), labels)
        .groupBy("probe_subject", "gallery_subject", "probe_finger")
        .agg(F.max("score").alias("score"))
        .groupBy(
            col("probe_subject").alias("probe_subject_id"),
            col("gallery_subject").alias("gallery_subject_id"),
        )
        .agg(count("*").alias("fingers"), F.sum("score").alias("fused_score"))
    )
    rank_order = [desc("fused_score"), "gallery_subject_id"]
    return top_per_group(fused_scores, ["probe_subject_id"], rank_order, top).select(
        "probe_subject_id", "place", "gallery_subject_id", "fingers", "fused_score"
    )


def score_quantiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper tail of each run's scores, to set thresholds without labels."""
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    return (
        _read_score_history(spark, data_dir)
        .filter(scores.is_comparison())
        .groupBy("run_id")
        .agg(
            lit(list(QUANTILES_PER_MILLE)).alias("per_mille"),
            count("*").alias("scores"),
            percentile_approx("score", probabilities, _QUANTILE_ACCURACY).alias(
                "quantile"
            ),
        )
        .select("run_id", "scores", inline(arrays_zip("per_mille", "quantile")))
        .select("run_id", "per_mille", "scores", "quantile")
    )


def comparison_coverage_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct probes and pairs per run, and cumulative distinct pairs across runs.

    The difference between ``comparisons`` and ``pairs`` is duplicate work. Only HyperLogLog
    sketches are shuffled, and the cumulative union processes one sketch per run.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)

    run_stats = (
        _read_score_history(spark, data_dir)
        .filter(scores.is_complete())
        .groupBy("run_id")
        .agg(
            count("*").alias("comparisons"),
            hll_sketch_estimate(build_sketch("probe_id")).alias("probes"),
            build_sketch(*IMAGE_PAIR_COLUMNS).alias("pair_sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("pair_sketch").over(Window.orderBy("run_id"))
    return run_stats.withColumns(
        {
            "pairs": hll_sketch_estimate("pair_sketch"),
            "pairs_so_far": hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("pair_sketch")
