"""Evaluate matcher accuracy against ground-truth finger labels.

A pair of labelled images is genuine if both show the same finger, and an impostor pair otherwise.
A false match is an impostor pair scoring at or above the threshold; a false non-match is a genuine
pair scoring below it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    min_by,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from ridgemill.functions.metadata import (
    GENDERS,
    PATTERN_CLASSES,
    UNKNOWN,
    code_or_unknown,
)
from ridgemill.functions.minutiae import count_reliable, distinct_minutiae
from ridgemill.operators import matching, scores
from ridgemill.operators.balance import (
    broadcast_if_small,
    look_up,
    might_be_in,
    repartition_for_parallelism,
)
from ridgemill.operators.extraction import POINT_LIST, Extractor, extract
from ridgemill.operators.matching import CLAIM_COLUMNS
from ridgemill.operators.ranking import running_totals, sweep_aggregates, top_per_group
from ridgemill.operators.scores import MATCH_SCORE, symmetrize_pairs
from ridgemill.operators.templates import repartition_for_parsing, latest_per_image
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import stage, stage_with_metrics

FALSE_MATCH_ODDS = (100, 1000, 10_000)
_KINDS = ("genuine", "impostor")


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("score_history", "finger_labels")
    ]


def _read_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.labelled_pairs(*_read_inputs(spark, data_dir))


def _is_genuine() -> Column:
    return col("genuine")


def _score_histogram(pairs: DataFrame, *group_cols: str) -> DataFrame:
    return pairs.groupBy(*group_cols, col("score").alias("threshold")).agg(
        count_if(_is_genuine()).alias("genuine_at"),
        count_if(~_is_genuine()).alias("impostor_at"),
    )


def _with_errors(histogram: DataFrame, *group_cols: str) -> DataFrame:
    """Add false match and false non-match counts and rates at each threshold."""
    # Bucket by the upper 16 bits of the 32-bit score, so both the number of buckets and the
    # rows per bucket are bounded by 65,536.
    bucket = shiftright("threshold", 16)
    totals = running_totals(
        histogram, ["genuine_at", "impostor_at"], ["threshold"], bucket, group_cols
    )
    return totals.selectExpr(
        *histogram.columns,
        "genuine_at_total AS genuine_pairs",
        "impostor_at_total AS impostor_pairs",
        "impostor_at_total - impostor_at_before AS false_matches",
        "genuine_at_before AS false_non_matches",
    ).withColumns(_error_rates())


def _error_rates() -> dict[str, Column]:
    return {
        "false_match_rate": try_divide("false_matches", "impostor_pairs"),
        "false_non_match_rate": try_divide("false_non_matches", "genuine_pairs"),
    }


def _rate_gap() -> Column:
    """Return the absolute error rate difference, scaled to an integer by the common denominator."""
    genuine_count, impostor_count = (
        col(f"{kind}_pairs").cast("decimal(18)") for kind in _KINDS
    )
    return F.abs(
        col("false_matches") * genuine_count - col("false_non_matches") * impostor_count
    )


def error_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both error rates per threshold, with the genuine and impostor score histograms."""
    histogram = stage(_score_histogram(_read_labelled_pairs(spark, data_dir)))
    return _with_errors(histogram).select(*histogram.columns, *_error_rates())


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest threshold meeting each false match rate target, and the equal error point.

    Rates are compared as exact fractions. The result is empty unless there are both genuine and
    impostor pairs.
    """
    histogram, metrics = stage_with_metrics(
        _score_histogram(_read_labelled_pairs(spark, data_dir)), top=F.max("threshold")
    )
    reject_all_threshold = (metrics["top"] or 0) + 1
    reject_all_row = spark.range(reject_all_threshold, reject_all_threshold + 1).select(
        "id", lit(0), lit(0)
    )
    candidates = _with_errors(histogram.union(reject_all_row))

    gaps = {
        f"fmr_{odds}": when(col("false_matches") * odds <= col("impostor_pairs"), 0)
        for odds in FALSE_MATCH_ODDS
    } | {"equal_error": _rate_gap()}
    gap_by_goal = map_from_arrays(lit(list(gaps)), array(*gaps.values()))
    operating_point = min_by(
        struct("threshold", *_error_rates()), struct("gap", "threshold")
    )
    return (
        candidates.filter("genuine_pairs > 0 AND impostor_pairs > 0")
        .select("*", explode(gap_by_goal).alias("goal", "gap"))
        .dropna(subset="gap")
        .groupBy("goal")
        .agg(operating_point.alias("chosen"))
        .select("goal", "chosen.*")
    )


def _compute_roc_metrics(scored_pairs: DataFrame, group_col: str) -> DataFrame:
    """Compute ROC AUC and the equal error point for each group with genuine and impostor pairs."""
    curves = _with_errors(stage(_score_histogram(scored_pairs, group_col)), group_col)
    impostor_fraction_below = expr(
        "(impostor_pairs - false_matches + impostor_at / 2) / impostor_pairs"
    )
    equal_error_point = min_by(
        struct("threshold", *_error_rates()), struct(_rate_gap(), "threshold")
    )
    group_keys = [group_col, "genuine_pairs", "impostor_pairs"]
    return (
        curves.filter("genuine_pairs > 0 AND impostor_pairs > 0")
        .groupBy(group_keys)
        .agg(
            F.sum(
                impostor_fraction_below * col("genuine_at") / col("genuine_pairs")
            ).alias("area_under_roc"),
            equal_error_point.alias("balanced"),
        )
        .select(*group_keys, "area_under_roc", "balanced.*")
    )


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the built-in scorers on the labelled pairs among the verification requests.

    Returns the ROC AUC and the threshold at which the two error rates are closest for the raw
    edge count, the rotation-consistent edge count and the linked score.
    """
    templates = read_table(spark, data_dir, "templates")
    requests = read_table(spark, data_dir, "verify_requests")
    claims = matching.measure_claims(
        requests, templates, matching.ROTATION, matching.PLACEMENT
    )
    scored_pairs = (
        matching.with_ground_truth(
            stage(claims), templates, read_table(spark, data_dir, "finger_labels")
        )
        .dropna(subset="genuine")
        .withColumnRenamed("score", "edge_count")
        .unpivot("genuine", ["edge_count", "consistent", "linked"], "scorer", "score")
    )
    return _compute_roc_metrics(scored_pairs, "scorer")


def evaluate_extraction(
    spark: SparkSession, data_dir: str, extractor: Extractor = POINT_LIST
) -> DataFrame:
    """Evaluate extraction and matching end to end, using the stored templates as a baseline.

    Labelled verification pairs of two different images are scored twice: on the stored minutiae
    (source 'stored') and on those produced by ``extractor`` (source 'picture'). A pair missing a
    minutiae list counts as failed and is excluded from that source's rates. No table is modified.
    """
    templates, images = (
        read_table(spark, data_dir, name) for name in ("templates", "images")
    )
    labels = read_table(spark, data_dir, "finger_labels").join(
        images, "image_id", "semi"
    )
    labelled = look_up(templates, {"image_id": labels}, split_by="template_id")
    labelled = stage(labelled.select("template_id", "image_id", "finger_id"))
    label_lookups = {
        key: labelled.toDF(key, side, f"{side}_finger")
        for key, side in zip(CLAIM_COLUMNS, "ab")
    }
    pairs = stage(
        look_up(
            read_table(spark, data_dir, "verify_requests")
            .select(CLAIM_COLUMNS)
            .distinct(),
            label_lookups,
        )
        .filter("a != b")
        .selectExpr(*CLAIM_COLUMNS, "a", "b", "a_finger = b_finger AS genuine")
    )
    image_ids = stage(
        pairs.select(explode(array("a", "b")).alias("image_id")).distinct()
    )
    pair_images = images.join(broadcast_if_small(image_ids, images), "image_id")
    pair_images = repartition_for_parallelism(
        pair_images.select("image_id", "png"), "image_id", at_most=images
    )
    extracted = stage(extract(pair_images, extractor).select("image_id", "xyt"))
    sources = {"stored": (CLAIM_COLUMNS, templates), "picture": ("ab", extracted)}

    def score_source(source: str) -> DataFrame:
        key_cols, source_templates = sources[source]
        valid_templates = source_templates.dropna(subset="xyt")
        pair_scores = matching.measure_pairs(
            pairs.select(*key_cols, "genuine"), valid_templates, matching.SCORE
        )
        return pair_scores.select(lit(source).alias("source"), "genuine", "score")

    scored_pairs = stage(score_source("stored").union(score_source("picture")))
    all_sources = spark.range(1).select(explode(lit(list(sources))).alias("source"))
    pair_counts = (
        scored_pairs.unionByName(all_sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            (pairs.count() - F.count("score")).alias("failed_pairs"),
            count_if(_is_genuine()).alias("genuine_pairs"),
            count_if(~_is_genuine()).alias("impostor_pairs"),
        )
    )
    roc_metrics = _compute_roc_metrics(scored_pairs, "source").selectExpr(
        "source",
        "area_under_roc AS auc",
        "bigint(threshold) AS threshold",
        *_error_rates(),
    )
    return pair_counts.join(roc_metrics, "source", "left")


def rank_accuracy_curve(
    spark: SparkSession, data_dir: str, max_rank: int = 20
) -> DataFrame:
    """Compute the fraction of searches with the correct finger among the top k candidates.

    Only probes with a genuine pair are counted. On tied scores, the impostor ranks first.
    """
    pairs = _read_labelled_pairs(spark, data_dir).select("probe_id", "genuine", "score")
    # Bound the rows per probe; lower-scoring candidates cannot affect ranks up to max_rank.
    top_candidates = top_per_group(
        pairs, ["probe_id", "genuine"], [desc("score")], max_rank
    )
    mate_score = F.max(when(_is_genuine(), col("score"))).over(
        Window.partitionBy("probe_id")
    )
    ranks = (
        top_candidates.withColumn("mate", mate_score)
        .dropna(subset="mate")
        .groupBy("probe_id")
        .agg(
            (1 + count_if(~_is_genuine() & (col("score") >= col("mate")))).alias("rank")
        )
    )
    return sweep_aggregates(
        ranks,
        "k",
        range(1, max_rank + 1),
        lambda k: {"probes": F.count("*"), "hits": count_if(col("rank") <= k)},
    ).withColumn("hit_rate", try_divide("hits", "probes"))


def open_set_error_curve(
    spark: SparkSession, data_dir: str, max_threshold: int = 200, step: int = 10
) -> DataFrame:
    """Compute miss and false alarm rates for searches whose finger may not be in the gallery.

    A mated probe is a miss unless its mate ranks strictly first and meets the threshold.
    A non-mated probe is a false alarm if any candidate meets the threshold.
    """
    searches = (
        scores.labelled_comparisons(*_read_inputs(spark, data_dir))
        .groupBy("probe_id")
        .agg(
            F.max(when(_is_genuine(), col("score"))).alias("mate"),
            F.max(when(~_is_genuine(), col("score"))).alias("stranger"),
        )
    )
    mate_score = col("mate")
    impostor_score = col("stranger")

    def build_aggregates(threshold: int) -> dict[str, Column]:
        misses = count_if((mate_score < threshold) | (mate_score <= impostor_score))
        false_alarms = count_if(mate_score.isNull() & (impostor_score >= threshold))
        return {
            "misses": misses,
            "false_alarms": false_alarms,
            "miss_rate": try_divide(misses, F.count(mate_score)),
            "false_alarm_rate": try_divide(false_alarms, count_if(mate_score.isNull())),
        }

    return sweep_aggregates(
        searches, "threshold", range(0, max_threshold + 1, step), build_aggregates
    )


def error_rates_by_cohort(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Compute error rates by probe gender and pattern class, with subtotals and a grand total."""
    is_match = col("score") >= match_score
    count_conditions = {
        "genuine_pairs": _is_genuine(),
        "impostor_pairs": ~_is_genuine(),
        "false_matches": ~_is_genuine() & is_match,
        "false_non_matches": _is_genuine() & ~is_match,
    }
    cohort_codes = {"gender": GENDERS, "pattern_class": PATTERN_CLASSES}
    return (
        _read_labelled_pairs(spark, data_dir)
        .groupBy(col("probe_id").alias("image_id"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(read_table(spark, data_dir, "images"), "image_id", "left")
        .withColumns(
            {name: code_or_unknown(name, codes) for name, codes in cohort_codes.items()}
        )
        .cube(*cohort_codes)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
        .fillna("all", list(cohort_codes))
        .withColumns(_error_rates())
        .drop("false_matches", "false_non_matches")
    )


def error_rate_uncertainty(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Compute both error rates with standard errors clustered by subject.

    Pairs from the same subject aren't independent, so variance is estimated between subjects.
    """
    error_type = (
        when(_is_genuine(), "false_non_match").otherwise("false_match").alias("measure")
    )
    is_error = _is_genuine() != (col("score") >= match_score)
    subject_counts = stage(
        _read_labelled_pairs(spark, data_dir)
        .groupBy(error_type, "probe_subject")
        .agg(F.count("*").alias("own_pairs"), count_if(is_error).alias("own_errors"))
    )
    totals = subject_counts.groupBy("measure").agg(
        F.count("*").alias("subjects"),
        F.sum("own_pairs").alias("pairs"),
        F.sum("own_errors").alias("errors"),
        (F.sum("own_errors") / F.sum("own_pairs")).alias("rate"),
    )
    residual = col("own_errors") - col("rate") * col("own_pairs")
    return (
        subject_counts.join(broadcast(totals), "measure")
        .groupBy(totals.columns)
        .agg((sqrt(F.sum(residual * residual)) / col("pairs")).alias("standard_error"))
    )


def false_match_hubs(
    spark: SparkSession, data_dir: str, match_score: int = MATCH_SCORE
) -> DataFrame:
    """Find images involved in false matches and count the distinct other fingers each matches.

    The images are first identified from the small set of matching scores, so that only their
    pairs need to be aggregated.
    """
    is_match = col("score") >= match_score
    false_matches = scores.labelled_comparisons(*_read_inputs(spark, data_dir)).filter(
        ~_is_genuine() & is_match
    )
    hub_ids = stage(symmetrize_pairs(false_matches, "id").select("own_id"))
    may_include_hub = might_be_in("probe_id", hub_ids) | might_be_in(
        "gallery_id", hub_ids
    )
    symmetric_pairs = symmetrize_pairs(
        _read_labelled_pairs(spark, data_dir).filter(~_is_genuine() & may_include_hub),
        "id",
        "finger",
    )
    counts = {
        "impostor_pairs": F.count("*"),
        "false_as_probe": count_if(is_match & (col("side") == "probe")),
        "false_as_gallery": count_if(is_match & (col("side") == "gallery")),
    }
    false_match_count = col("false_as_probe") + col("false_as_gallery")
    return (
        symmetric_pairs.groupBy(
            "own_id", when(is_match, col("other_finger")).alias("confused_with")
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(col("own_id").alias("image_id"))
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("confused_with").alias("other_fingers"),
        )
        .filter(false_match_count > 0)
        .withColumn("false_match_rate", false_match_count / col("impostor_pairs"))
    )


def label_conflicts(
    spark: SparkSession, data_dir: str, conflict_score: int = 60
) -> DataFrame:
    """List likely mislabels: images whose top impostor score is over twice the top genuine one."""
    comparisons = scores.labelled_comparisons(*_read_inputs(spark, data_dir))
    relevant_pairs = comparisons.filter(
        _is_genuine() | (col("score") >= conflict_score)
    )
    sort_key = struct(-col("score").cast("bigint"), "other_id", "other_finger", "score")
    return (
        symmetrize_pairs(relevant_pairs, "id", "finger")
        .groupBy(col("own_id").alias("image_id"), col("own_finger").alias("finger_id"))
        .agg(
            F.max(when(_is_genuine(), col("score"))).alias("own_score"),
            F.min(when(~_is_genuine(), sort_key)).alias("rival"),
        )
        .filter(
            "rival IS NOT NULL AND (own_score IS NULL OR own_score < rival.score / 2)"
        )
        .selectExpr(
            "image_id",
            "finger_id",
            "own_score",
            "rival.other_id AS other_image_id",
            "rival.other_finger AS other_finger_id",
            "rival.score AS other_score",
        )
    )


def class_filter_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comparisons saved and the genuine pairs lost by filtering on pattern class.

    The metrics cover all ordered pairs of labelled images, but are derived from counts per finger
    and class without materializing the pairs.
    """
    classes = (*PATTERN_CLASSES, UNKNOWN)
    counts_per_finger = (
        read_table(spark, data_dir, "images")
        .select(
            "image_id", code_or_unknown("pattern_class", PATTERN_CLASSES).alias("class")
        )
        .join(read_table(spark, data_dir, "finger_labels"), "image_id")
        .groupBy("finger_id")
        .agg(
            F.count("*").alias("prints"),
            *(count_if(col("class") == name).alias(name) for name in classes),
        )
    )

    def build_aggregates(pattern_class: str) -> dict[str, Column]:
        class_count = col(pattern_class)
        total_count = col("prints")
        searched_count = (
            total_count if pattern_class == UNKNOWN else class_count + col(UNKNOWN)
        )
        return {
            "images": F.sum(class_count),
            "pairs": F.sum(class_count) * (F.sum(total_count) - 1),
            "searched_pairs": F.sum(class_count) * (F.sum(searched_count) - 1),
            "genuine_pairs": F.sum(class_count * (total_count - 1)),
            "lost_pairs": F.sum(class_count * (total_count - searched_count)),
        }

    return sweep_aggregates(
        counts_per_finger, "pattern_class", classes, build_aggregates
    ).filter(col("images") > 0)


def quality_reject_curve(
    spark: SparkSession,
    data_dir: str,
    match_score: int = MATCH_SCORE,
    max_grade: int = 50,
    step: int = 5,
) -> DataFrame:
    """Measure how rejecting low-quality prints reduces the false non-match rate.

    An image's grade is the number of reliable minutiae in its latest template. A genuine pair is
    rejected if either image is below ``min_grade``.
    """
    graded_templates = repartition_for_parsing(
        read_table(spark, data_dir, "templates"), "image_id", "extracted_at", "xyt"
    ).withColumn("grade", count_reliable(distinct_minutiae(col("xyt"))))
    grades = stage(latest_per_image(graded_templates).select("image_id", "grade"))
    grade_lookups = {
        f"{side}_id": grades.toDF(f"{side}_id", side) for side in ("probe", "gallery")
    }
    pairs = look_up(
        stage(scores.genuine_pairs(*_read_inputs(spark, data_dir))),
        grade_lookups,
        "left",
    )
    pairs = pairs.fillna(0).withColumn("grade", least("probe", "gallery"))

    def build_aggregates(min_grade: int) -> dict[str, Column]:
        meets_min_grade = col("grade") >= min_grade
        false_non_matches = count_if(meets_min_grade & (col("score") < match_score))
        return {
            "kept_pairs": count_if(meets_min_grade),
            "refused_pairs": count_if(~meets_min_grade),
            "false_non_match_rate": try_divide(
                false_non_matches, count_if(meets_min_grade)
            ),
        }

    return sweep_aggregates(
        pairs, "min_grade", range(0, max_grade + 1, step), build_aggregates
    )
