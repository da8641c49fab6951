"""Data quality checks on stored tables: row counts, duplicates and referential integrity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    md5,
    sha2,
    struct,
    when,
)

from ridgemill.operators.balance import look_up
from ridgemill.operators.ranking import top_rows
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import stage

# Maps each primary key to the foreign keys that reference it.
FOREIGN_KEYS = {
    "images.image_id": (
        "templates.image_id",
        "score_history.probe_id",
        "score_history.gallery_id",
        "finger_labels.image_id",
    ),
    "templates.template_id": ("group_members.template_id",),
}


def inspect_image_table(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the image table's first keys and total row count, to sanity-check a load."""
    keys = read_table(spark, data_dir, "images").select("image_id")
    total = lit(keys.count()).cast("bigint")
    return top_rows(keys, ["image_id"], top).withColumn("total_images", total)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pipeline stage's row count and how many of the stored images reached it."""
    names = ("images", "templates", "group_members", "score_history")
    tables = images, templates, members, scores = [
        read_table(spark, data_dir, n) for n in names
    ]
    grouped = templates.join(members.select("template_id").distinct(), "template_id")
    scored = scores.filter(col("score").isNotNull()).select(
        explode(array("probe_id", "gallery_id")).alias("image_id")
    )
    stage_flags = (
        df.select("image_id", lit(1 << bit).alias("stages"))
        for bit, df in enumerate((images, templates, grouped, scored))
    )
    image_counts = [
        count_if(bit_get("stages", lit(bit)) == 1) for bit in range(len(names))
    ]
    report = (
        struct(
            lit(name), lit(table.count()).cast("bigint"), count, image_counts[0] - count
        )
        for name, table, count in zip(names, tables, image_counts)
    )
    return (
        reduce(DataFrame.union, stage_flags)
        .groupBy("image_id")
        .agg(bit_or("stages").alias("stages"))
        .filter(bit_get("stages", lit(0)) == 1)
        .agg(array(*report).alias("report"))
        .select(inline("report"))
        .toDF("stage", "table_rows", "images_reached", "images_left")
    )


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, such as those left when a table is rewritten with new keys."""

    def read_key_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return read_table(spark, data_dir, table).select(
            col(column).alias("missing_id")
        )

    def find_orphans(primary_key: str, foreign_keys: tuple[str, ...]) -> DataFrame:
        references = (
            read_key_column(fk).select(lit(fk).alias("link_name"), "*")
            for fk in foreign_keys
        )
        counts = (
            reduce(DataFrame.union, references)
            .dropna()
            .groupBy("link_name", "missing_id")
            .agg(F.count("*").alias("referring_rows"))
        )
        return counts.join(read_key_column(primary_key), "missing_id", "anti").select(
            counts.columns
        )

    return reduce(
        DataFrame.union, (find_orphans(pk, fks) for pk, fks in FOREIGN_KEYS.items())
    )


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images delivered or enrolled more than once, which would look like genuine matches.

    Images are compared by SHA-256, since a sender could craft an MD5 collision. Only the digests
    are shuffled, not the image bytes. ``first_image_id`` identifies the earliest stored copy.
    """
    files = read_table(spark, data_dir, "scan_files").filter(
        col("file_path").rlike(r"(?i)\.png\z")
    )
    images = (
        read_table(spark, data_dir, "images")
        .selectExpr("'stored' AS origin", "image_id AS picture_key", "png", "loaded_at")
        .union(files.select(lit("file"), "file_path", "file_bytes", lit(None)))
    )
    digests = stage(
        images.filter(length("png") > 0)
        .withColumns({"content": sha2("png", 256), "png_md5": md5("png")})
        .drop("png")
    )
    load_order = when(col("origin") == "stored", struct("loaded_at", "picture_key"))
    duplicates = (
        digests.groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.min(load_order)["picture_key"].alias("first_image_id"),
        )
        .filter(col("copies") > 1)
    )
    return look_up(digests, {"content": duplicates}, split_by="picture_key").select(
        "origin", "picture_key", "png_md5", "copies", "first_image_id"
    )
