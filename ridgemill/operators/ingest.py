"""Ingest images from checksum manifests and delivered files.

A record consists of an image and a sidecar whose paths differ only by extension. The path without
the extension is the record's stem.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    localtimestamp,
    md5,
    rtrim,
    when,
)

from ridgemill.functions import manifests
from ridgemill.functions.keys import image_key
from ridgemill.functions.manifests import IMAGE_EXTENSION, SIDECAR_EXTENSION
from ridgemill.functions.metadata import (
    SIDECAR_FIELDS,
    has_all_values,
    parse_sidecar_values,
)
from ridgemill.operators.balance import broadcast_if_small


def parse_listed_files(manifest_lines: DataFrame) -> DataFrame:
    """Parse non-blank manifest lines into a full ``file_path`` and the expected ``digest``."""
    entries = manifest_lines.withColumns(
        {
            "file_path": manifests.parse_manifest_path("manifest_path", "line_text"),
            "digest": manifests.parse_manifest_digest("line_text"),
        }
    )
    return entries.filter(rtrim("line_text") != "").drop("line_text")


def filter_by_extension(files: DataFrame, extension: str) -> DataFrame:
    """Filter ``files`` to those with the given extension and add their ``stem``."""
    path = col("file_path")
    return files.filter(path.endswith(extension)).withColumn(
        "stem", manifests.strip_extension(path)
    )


def listed_records(manifest_lines: DataFrame) -> DataFrame:
    """Return one row per listed stem, flagging whether its image and sidecar are in any manifest."""
    path = col("file_path")
    is_image = path.endswith(IMAGE_EXTENSION)
    is_sidecar = path.endswith(SIDECAR_EXTENSION)
    return (
        parse_listed_files(manifest_lines)
        .groupBy(manifests.strip_extension(path).alias("stem"))
        .agg(
            bool_or(is_image).alias("picture_listed"),
            bool_or(is_sidecar).alias("sidecar_listed"),
        )
        .filter("picture_listed OR sidecar_listed")
    )


def validate_records(manifest_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each listed record's metadata and rejection ``reason``, which is null if it is valid.

    Only the image paths are joined, to avoid shuffling the image bytes.
    """
    images = filter_by_extension(files, IMAGE_EXTENSION).select(
        "stem", lit(True).alias("has_picture")
    )
    sidecars = filter_by_extension(files, SIDECAR_EXTENSION).select(
        "stem", lit(True).alias("has_sidecar"), *parse_sidecar_values(col("file_bytes"))
    )
    reason = (
        when(~col("picture_listed"), "picture_not_listed")
        .when(~col("sidecar_listed"), "sidecar_not_listed")
        .when(isnull("has_picture"), "picture_missing")
        .when(isnull("has_sidecar"), "sidecar_missing")
        .when(~has_all_values(), "bad_sidecar")
    )
    records = manifest_records.join(images, "stem", "left").join(
        sidecars, "stem", "left"
    )
    return records.select("stem", *SIDECAR_FIELDS, reason.alias("reason"))


def rejected_records(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter(col("reason").isNotNull()).select("stem", "reason")


def to_image_rows(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert image file rows, already joined with their metadata, to the image table schema."""
    return records.select(
        image_key("file_path").alias("image_id"),
        *SIDECAR_FIELDS,
        col("file_bytes").alias("png"),
        localtimestamp().alias("loaded_at"),
        col("file_path").alias("png_path"),
        md5("file_bytes").alias("png_md5"),
        *extra_cols,
    )


def accepted_image_files(validation_results: DataFrame, files: DataFrame) -> DataFrame:
    """Return the image file rows of valid records, joined with their metadata."""
    accepted = broadcast_if_small(validation_results.filter(isnull("reason")), files)
    return filter_by_extension(files, IMAGE_EXTENSION).join(accepted, "stem")
