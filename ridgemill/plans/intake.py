"""Ingestion jobs: extract delivered archives, validate files against manifests, and load images."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    is_valid_utf8,
    isnull,
    length,
    lit,
    md5,
    when,
    xxhash64,
)

from ridgemill.functions import metadata
from ridgemill.functions.manifests import (
    IMAGE_EXTENSION,
    SIDECAR_EXTENSION,
    parse_manifest_path,
    strip_extension,
)
from ridgemill.functions.metadata import SIDECAR_FIELDS
from ridgemill.operators import archives, ingest
from ridgemill.operators.balance import (
    look_up,
    shuffle_parallelism,
    repartition_for_parallelism,
)
from ridgemill.sources import folders
from ridgemill.sources.folders import Location
from ridgemill.sources.inputs import read_table
from ridgemill.sources.tables import Table
from ridgemill.sources.workspace import Workspace, stage

log = logging.getLogger(__name__)

MONTH_STARTS = ("2025-08-01", "2025-09-01", "2025-10-01")


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify delivered archives and extract each valid one into its own intake folder.

    Returns one row per extracted file, and one for each archive that is unsigned, fails its
    checksum or can't be read. These rows are also saved in ``unpacked_files``, so later runs skip
    archives that are already extracted and retry the rejected ones.
    """
    workspace = Workspace(spark, out_dir)
    status_table = workspace.table("unpacked_files")
    intake = Location.of(spark, workspace.path("intake"))
    delivered = read_table(spark, data_dir, "delivery_archives")
    if status_table.exists():
        extracted = status_table.read().filter(col("status") == "ok")
        pending = delivered.join(
            extracted.select("archive_name").distinct(), "archive_name", "anti"
        )
        status_table.replace(
            extracted.unionByName(
                archives.unpack(
                    repartition_for_parallelism(pending, "archive_name"), intake
                )
            )
        )
    else:
        status_table.replace(
            archives.unpack(
                repartition_for_parallelism(delivered, "archive_name"), intake
            )
        )
    return status_table.read().drop(*archives.LOCATION_COLUMNS)


def _fetch_in_parallel(
    paths: DataFrame, location: Location, wanted: Column | bool = True
) -> DataFrame:
    repartitioned = paths.repartition(
        shuffle_parallelism(paths.sparkSession), "file_path"
    )
    return folders.fetch_files(repartitioned, location, wanted)


def write_images(
    workspace: Workspace,
    manifest_lines: DataFrame,
    files: DataFrame,
    strict: bool = False,
    pictures_in: Location | None = None,
    set_aside: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``images`` and ``load_rejects``; return the image rows without their PNG bytes.

    If ``pictures_in`` is set, each image is read from that location by the task that writes its
    row, so its bytes are never shuffled. ``set_aside`` holds upstream rejects (stem, reason).
    """
    validated = stage(
        ingest.validate_records(ingest.listed_records(manifest_lines), files)
    )
    images = workspace.table("images")
    rejects = ingest.rejected_records(validated)
    rejected_count = workspace.table("load_rejects").replace(
        rejects.union(set_aside) if set_aside else rejects
    )
    if strict and rejected_count:
        raise ValueError(
            f"{rejected_count} records can't be loaded; see {workspace.path('load_rejects')}"
        )
    image_files = ingest.accepted_image_files(validated, files)
    if pictures_in:
        image_files = _fetch_in_parallel(image_files, pictures_in)
    loaded_count = images.replace(ingest.to_image_rows(image_files))
    log.info("loaded %d images and set %d records aside", loaded_count, rejected_count)
    return images.read().select("png_path", "image_id", *SIDECAR_FIELDS, "png_md5")


def load_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the images and sidecars listed in checksum manifests into the image table.

    Manifests and files come from the intake tables; ``manifest`` restricts the load to one manifest
    path. A record is loaded if both its files are listed and delivered and its sidecar has all
    three values. Other records go to ``load_rejects`` with a reason; with ``strict``, any rejected
    record fails the load and leaves the image table unchanged.
    """
    manifest_lines = read_table(spark, data_dir, "manifest_lines")
    if manifest:
        manifest_lines = manifest_lines.filter(col("manifest_path") == manifest)
    files = read_table(spark, data_dir, "scan_files")
    return write_images(Workspace(spark, out_dir), manifest_lines, files, strict)


def _load_listed(
    workspace: Workspace,
    manifest_lines: DataFrame,
    location: Location,
    set_aside: DataFrame | None = None,
) -> DataFrame:
    paths = ingest.parse_listed_files(manifest_lines).select("file_path").distinct()
    files = stage(
        _fetch_in_parallel(
            paths, location, wanted=col("file_path").endswith(SIDECAR_EXTENSION)
        )
    )
    return write_images(
        workspace, manifest_lines, files, pictures_in=location, set_aside=set_aside
    )


def load_folder(
    spark: SparkSession, manifest: str, out_dir: str | None = None
) -> DataFrame:
    """Load images directly from folders, given the path or glob pattern of their manifests."""
    manifest_lines = folders.read_manifests(spark, manifest)
    return _load_listed(
        Workspace(spark, out_dir), manifest_lines, Location.of(spark, manifest)
    )


def load_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the delivered archives and load the images listed in their manifests.

    Every listed file is loaded or has a row in ``load_rejects``. Paths are untrusted and must not
    escape the archive's extraction folder. Additional reject reasons are 'outside_parcel' for path
    traversal, 'unsafe_list' for a manifest that couldn't be stored at its original path, and
    'no_record' for a listed file that is neither an image nor a sidecar.
    """
    workspace = Workspace(spark, out_dir)
    intake = Location.of(spark, workspace.path("intake"))
    path = col("file_path")
    unpack_archives(spark, data_dir, workspace.folder)
    manifests = (
        read_table(spark, workspace.folder, "unpacked_files")
        .filter(col("member_path").endswith(folders.MANIFEST_EXTENSION))
        .withColumn("file_path", concat_ws("/", *archives.LOCATION_COLUMNS))
    )
    safe_manifests = manifests.filter("stored_as = member_path").select(
        "file_path", "parcel_folder"
    )
    manifest_files = folders.fetch_files(
        repartition_for_parallelism(safe_manifests, "file_path"), intake
    )
    is_safe_path = path.startswith(concat("parcel_folder", lit("/"))) & ~path.rlike(
        r"/\.\.(/|\z)"
    )
    is_record = path.endswith(IMAGE_EXTENSION) | path.endswith(SIDECAR_EXTENSION)
    manifest_lines = stage(
        folders.extract_manifest_lines(manifest_files, "parcel_folder")
        .withColumn("file_path", parse_manifest_path("manifest_path", "line_text"))
        .withColumn(
            "reason",
            when(~is_safe_path, "outside_parcel").when(~is_record, "no_record"),
        )
    )
    rejects = manifest_lines.select("file_path", "reason").dropna().distinct()
    unsafe_manifests = manifests.filter("stored_as != member_path").select(
        "file_path", lit("unsafe_list")
    )
    return _load_listed(
        workspace,
        manifest_lines.filter(isnull("reason")),
        intake,
        rejects.union(unsafe_manifests),
    )


def catalog_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Build the two intake tables from a delivery folder so that every job can run on it."""
    workspace = Workspace(spark, out_dir)
    files = workspace.save("scan_files", folders.scan_folder(spark, folder))
    workspace.table("manifest_lines").replace(folders.extract_manifest_lines(files))
    return files.select("file_path", "modified_at")


def append_complete_records(
    images: Table, listed_records: DataFrame, files: DataFrame, load_round: int
) -> int:
    """Append listed records that are complete in ``files`` and not yet in ``images``."""
    if images.exists():
        loaded_stems = images.read().select(
            strip_extension(col("png_path")).alias("stem")
        )
        listed_records = listed_records.join(loaded_stems, "stem", "anti")
    new_images = ingest.to_image_rows(
        ingest.accepted_image_files(
            ingest.validate_records(listed_records, files), files
        )
    )
    return images.append(new_images.withColumn("load_round", lit(load_round)))


def load_late_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[str] = MONTH_STARTS,
) -> DataFrame:
    """Load deliveries incrementally, appending only the records that have become complete.

    Each cutoff runs one load of the files modified before it, and a final load covers all files.
    ``load_round`` identifies the load that added an image. Existing rows are never rewritten.
    """
    images = Workspace(spark, out_dir).table("images")
    listed_records = stage(
        ingest.listed_records(read_table(spark, data_dir, "manifest_lines"))
    )
    files = read_table(spark, data_dir, "scan_files")
    snapshots = [
        files.filter(col("modified_at") < lit(cutoff).cast("timestamp_ntz"))
        for cutoff in cutoffs
    ]
    for load_round, snapshot in enumerate([*snapshots, files], 1):
        added_count = append_complete_records(
            images, listed_records, snapshot, load_round
        )
        log.info("load %d added %d images", load_round, added_count)
    return images.read().select("png_path", *SIDECAR_FIELDS, "load_round")


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listed records that can't be loaded, each with its first reject reason."""
    listed_records = ingest.listed_records(
        read_table(spark, data_dir, "manifest_lines")
    )
    return ingest.rejected_records(
        ingest.validate_records(
            listed_records, read_table(spark, data_dir, "scan_files")
        )
    )


def manifest_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest entry against its delivered file: ok, mismatch, no_digest or missing."""
    entries = ingest.parse_listed_files(read_table(spark, data_dir, "manifest_lines"))
    entries = entries.withColumn("line", xxhash64("manifest_path", "line_no"))
    digests = read_table(spark, data_dir, "scan_files").select(
        "file_path", md5("file_bytes").alias("actual_md5")
    )
    status = (
        when(isnull("actual_md5"), "missing")
        .when(isnull("digest"), "no_digest")
        .when(col("digest") == col("actual_md5"), "ok")
        .otherwise("mismatch")
    )
    return look_up(entries, {"file_path": digests}, "left", split_by="line").select(
        "manifest_path", "line_no", "file_path", status.alias("status"), "actual_md5"
    )


def unlisted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that are not in any manifest, which a load would silently skip."""
    entries = ingest.parse_listed_files(read_table(spark, data_dir, "manifest_lines"))
    files = read_table(spark, data_dir, "scan_files")
    unlisted_paths = files.select("file_path").join(
        entries.select("file_path").distinct(), "file_path", "anti"
    )
    file_metadata = files.select(
        "file_path",
        length("file_bytes").cast("bigint").alias("size_bytes"),
        md5("file_bytes").alias("file_md5"),
        "modified_at",
    )
    # Spark would push a direct anti join below the MD5 projection and shuffle the file contents.
    return file_metadata.join(unlisted_paths, "file_path")


def sidecar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sidecar leniently and report its available values and first validation error."""
    content = col("file_bytes")
    parsed = ingest.filter_by_extension(
        read_table(spark, data_dir, "scan_files"), SIDECAR_EXTENSION
    ).select(
        "file_path",
        *metadata.parse_sidecar_values(content),
        is_valid_utf8(content.cast("string")).alias("decodes"),
    )
    status = (
        when(~col("decodes"), "bad_encoding")
        .when(~metadata.has_all_values(), "incomplete")
        .when(
            metadata.normalise_code("gender", metadata.GENDERS).isNull(), "bad_gender"
        )
        .when(
            metadata.normalise_code("pattern_class", metadata.PATTERN_CLASSES).isNull(),
            "bad_class",
        )
        .otherwise("ok")
    )
    return parsed.select("file_path", *SIDECAR_FIELDS, status.alias("status"))
