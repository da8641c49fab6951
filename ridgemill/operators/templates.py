"""Transformations of the template table that are shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from ridgemill.functions import block_maps
from ridgemill.functions.metadata import PATTERN_CLASSES, UNKNOWN, normalise_code
from ridgemill.functions.minutiae import (
    count_reliable,
    distinct_minutiae,
    minutia_quality,
)
from ridgemill.operators.balance import look_up, repartition_for_parallelism
from ridgemill.operators.ranking import first_per_group


def repartition_for_parsing(templates: DataFrame, *columns: str) -> DataFrame:
    """Select ``template_id`` and the given columns, and repartition so parsing uses every core."""
    return repartition_for_parallelism(
        templates.select("template_id", *columns), "template_id"
    )


def with_pattern_class(templates: DataFrame, images: DataFrame) -> DataFrame:
    """Add the ``pattern_class`` of each template's image, defaulting to 'unknown'."""
    classes = images.select(
        "image_id",
        normalise_code("pattern_class", PATTERN_CLASSES).alias("pattern_class"),
    )
    joined = look_up(templates, {"image_id": classes}, "left", split_by="template_id")
    return joined.select(*templates.columns, "pattern_class").fillna(
        {"pattern_class": UNKNOWN}
    )


def with_directions(templates: DataFrame) -> DataFrame:
    """Keep templates with a valid direction map, replacing its text with a ``directions`` array."""
    # The explode blocks filter pushdown, which would parse each map a second time.
    parsed = templates.withColumn(
        "directions", explode(array(block_maps.parse_map("dm")))
    )
    return parsed.filter(block_maps.is_valid("dm", col("directions"))).drop("dm")


def latest_per_image(templates: DataFrame, *priority: Column) -> DataFrame:
    """Return each image's first template, ordered by ``priority``, then recency, then id."""
    order = [*priority, desc("extracted_at"), "template_id"]
    return first_per_group(templates, ["image_id"], order)


def labelled_prints(templates: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the best template for each labelled image, with ``finger_id`` and ``grade``.

    The grade is the number of reliable minutiae. Templates without any minutiae are excluded.
    """
    parsed = repartition_for_parsing(
        templates, "image_id", "extracted_at", "xyt"
    ).withColumn("minutiae", distinct_minutiae(col("xyt")))
    grade = when(size("minutiae") > 0, count_reliable(col("minutiae")))
    return (
        latest_per_image(
            parsed.withColumn("grade", grade).drop("minutiae"), desc("grade")
        )
        .filter(col("grade").isNotNull())
        .join(labels.select("image_id", "finger_id"), "image_id")
    )


def best_per_finger(prints: DataFrame) -> DataFrame:
    order = [desc("grade"), desc("extracted_at"), "template_id"]
    return first_per_group(prints, ["finger_id"], order)


def quality_summary(templates: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Count each template's minutiae and its good and poor blocks (null for an invalid map)."""
    block_thresholds = {
        "good_blocks": ("qm", 3),
        "low_contrast_blocks": ("lcm", 1),
        "low_flow_blocks": ("lfm", 1),
        "high_curve_blocks": ("hcm", 1),
    }
    map_columns = [name for name, _ in block_thresholds.values()]
    parsed = repartition_for_parsing(
        templates, *passthrough_columns, "xyt", *map_columns
    ).withColumn("points", distinct_minutiae(col("xyt")))
    quality_sum = aggregate(
        "points", lit(0).cast("bigint"), lambda acc, m: acc + minutia_quality(m)
    )
    return parsed.select(
        "template_id",
        *passthrough_columns,
        size("points").alias("minutiae"),
        try_divide(quality_sum, size("points")).alias("mean_quality"),
        *(
            block_maps.count_blocks_at_least(name, threshold).alias(column)
            for column, (name, threshold) in block_thresholds.items()
        ),
    )
