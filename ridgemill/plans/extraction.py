"""Extract fingerprint templates from stored images."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    localtimestamp,
    when,
)

from ridgemill.functions.keys import template_key
from ridgemill.operators import extraction
from ridgemill.operators.balance import (
    broadcast_if_small,
    look_up,
    repartition_for_parallelism,
)
from ridgemill.operators.extraction import Extractor, extract
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace, stage

log = logging.getLogger(__name__)


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images").select("image_id", "png")


def write_templates(
    workspace: Workspace, images: DataFrame, extractor: Extractor
) -> DataFrame:
    """Overwrite ``templates`` and ``extraction_failures``; return the result for each image."""
    results = extract(repartition_for_parallelism(images, "image_id"), extractor)
    observation = Observation()
    results = results.select(
        "image_id", template_key("image_id").alias("template_id"), *results.columns[1:]
    )
    observed_results = results.observe(
        observation, count_if("ok").alias("made"), count("*").alias("tried")
    )
    templates = workspace.table("templates")
    failures = workspace.table("extraction_failures")
    templates.replace_where(
        observed_results.withColumn("extracted_at", localtimestamp()),
        "ok",
        lambda failed_rows: failures.replace(
            failed_rows.select("image_id", "failure_reason")
        ),
    )
    log.info("extracted %(made)d templates from %(tried)d images", observation.get)
    failed_rows = failures.read().withColumn("template_id", template_key("image_id"))
    stored_results = templates.read().unionByName(failed_rows, allowMissingColumns=True)
    return stored_results.withColumn("ok", isnull("failure_reason")).select(
        results.columns
    )


def extract_templates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: Extractor = extraction.POINT_LIST,
) -> DataFrame:
    """Extract ridge endings and bifurcations from every stored image and write the template table.

    An unreadable image produces a row in ``extraction_failures`` instead of a template. Pass
    ``extractor=per_picture(...)`` to use a custom detector.
    """
    results = write_templates(
        Workspace(spark, out_dir), _read_images(spark, data_dir), extractor
    )
    return results.drop("failure_reason")


def extract_full_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write templates with all eight fields: binarised image, five maps and two minutiae lists.

    ``brw`` is a 1-bit PBM image. The maps have one value per 8 x 8 pixel block: ridge direction
    (``dm``), high curvature (``hcm``), low contrast (``lcm``), low flow (``lfm``) and quality
    (``qm``). ``min_text`` distinguishes ridge endings from bifurcations, and ``xyt`` is the list
    used for matching.
    """
    images = _read_images(spark, data_dir)
    return write_templates(Workspace(spark, out_dir), images, extraction.FULL_TEMPLATE)


def extract_missing_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally extract templates that are missing, failed or older than their image.

    A successful extraction replaces all earlier templates for that image; other templates are
    unchanged. If ``out_dir`` contains a table from a previous run, that table is updated, so only
    failed images are retried. Returns one row per extraction attempt.
    """
    workspace = Workspace(spark, out_dir)
    table = workspace.table("templates")
    templates = workspace.current("templates", data_dir)
    template_status = templates.groupBy("image_id").agg(
        count("*").alias("stored"),
        F.max(when(col("xyt").isNotNull(), col("extracted_at"))).alias("usable_since"),
    )
    reason = (
        when(isnull("stored"), "missing")
        .when(isnull("usable_since"), "failed")
        .when(col("usable_since") < col("loaded_at"), "stale")
    )
    images = read_table(spark, data_dir, "images")
    # Stage the list so its size is known; broadcasting a small one avoids shuffling the images.
    pending = stage(
        images.join(template_status, "image_id", "left")
        .select("image_id", reason.alias("reason"), "loaded_at")
        .filter(col("reason").isNotNull())
    )
    pending_images = images.select("image_id", "png").join(
        broadcast_if_small(pending, images), "image_id"
    )
    attempts = stage(
        extract(repartition_for_parallelism(pending_images, "image_id", at_most=images))
    )

    new_templates = attempts.filter("ok").select(
        template_key("image_id").alias("template_id"),
        "image_id",
        "xyt",
        greatest(localtimestamp(), "loaded_at").alias("extracted_at"),
    )
    unchanged_templates = look_up(
        templates, {"image_id": new_templates.select("image_id")}, "anti", "template_id"
    )
    table.replace(
        unchanged_templates.select(*templates.columns).unionByName(
            new_templates, allowMissingColumns=True
        )
    )
    return attempts.select("image_id", "reason", "ok", "minutiae", "xyt")


def image_block_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge direction and low-contrast maps of every readable image."""
    maps = extract(
        repartition_for_parallelism(_read_images(spark, data_dir), "image_id"),
        extraction.FLOW_MAPS,
    )
    return maps.filter("ok").select("image_id", "dm", "lcm")


def picture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored image's format and chunk checksums without decoding its pixels."""
    images = _read_images(spark, data_dir).withColumn(
        "size_bytes", length("png").cast("bigint")
    )
    status = coalesce(
        "failure_reason", when(col("supported"), "ok"), lit("unsupported")
    )
    header_cols = ["width", "height", "bit_depth", "colour_type"]
    return extract(images, extraction.HEADER).select(
        "image_id", status.alias("status"), *header_cols, "size_bytes"
    )
