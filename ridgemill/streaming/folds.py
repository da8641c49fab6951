"""Merge functions that combine a micro-batch with the existing rows of a keyed table.

Each function is idempotent, so a replayed batch is counted only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rank

from ridgemill.operators.ranking import first_per_group, top_per_group
from ridgemill.operators.scores import IMAGE_PAIR_COLUMNS

RUN_HOUR_KEYS = ["run_id", "hour_start"]
STATION_DAY_KEYS = ["station_id", "request_day"]


def get_latest_per_image(df: DataFrame) -> DataFrame:
    return first_per_group(df, ["image_id"], [desc("version")])


def get_latest_templates(templates: DataFrame) -> DataFrame:
    """Return the templates from each image's latest put.

    Templates written by batch jobs have no version and are kept until a put supersedes them.
    """
    latest_first = Window.partitionBy("image_id").orderBy(desc("version"))
    ranked = templates.withColumn("place", rank().over(latest_first))
    return (
        ranked.filter("place = 1")
        .drop("place")
        .dropDuplicates(["image_id", "template_id"])
    )


def latest_hits(hits: DataFrame) -> DataFrame:
    return first_per_group(
        hits, ["template_id", "probe_template_id"], [desc("extracted_at")]
    )


def best_candidates(scores: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` pairs per probe. An evicted pair can re-enter only with a higher score."""
    pairs = first_per_group(scores, IMAGE_PAIR_COLUMNS, [desc("score"), "reached_at"])
    return top_per_group(pairs, ["probe_id"], [desc("score"), "gallery_id"], top)


def fullest_hours(figures: DataFrame) -> DataFrame:
    """Return the latest metrics per run and hour. Counts only grow, so the highest is latest."""
    return first_per_group(figures, RUN_HOUR_KEYS, [desc("comparisons")])


def add_up_days(totals: DataFrame) -> DataFrame:
    """Add a batch's counts to the daily totals, unless ``last_batch`` shows it was applied."""
    deduped = first_per_group(
        totals, [*STATION_DAY_KEYS, "last_batch"], [desc("requests")]
    )
    sums = (
        F.sum(name).alias(name)
        for name in totals.drop(*STATION_DAY_KEYS, "last_batch").columns
    )
    return deduped.groupBy(STATION_DAY_KEYS).agg(
        *sums, F.max("last_batch").alias("last_batch")
    )
