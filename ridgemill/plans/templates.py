"""Parsing, cleaning, indexing and profiling stored templates."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from ridgemill.functions import block_maps, minutiae
from ridgemill.functions.block_maps import DIRECTIONS, MAP_SIDE, NO_DIRECTION
from ridgemill.operators import edge_tables, mosaic
from ridgemill.operators.balance import repartition_for_parallelism
from ridgemill.operators.templates import (
    repartition_for_parsing,
    labelled_prints,
    quality_summary,
    with_directions,
    with_pattern_class,
)
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace, stage

# Matches a line of min_text: "x,y:E" for a ridge ending or "x,y:B" for a bifurcation.
_TYPED_MINUTIA_PATTERN = r"(?md)^[ \t\r]*([0-9]{1,4},[0-9]{1,4}:[EB])[ \t\r]*$"


def _read_template_texts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "templates"), *columns)


def parse_minutiae(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the templates' point lists into a typed table and quarantine malformed lines.

    Minutiae are deduplicated within each template, keeping the first occurrence. Non-blank lines
    that fail to parse are written to ``malformed_lines``.
    """
    workspace = Workspace(spark, out_dir)
    templates = _read_template_texts(spark, data_dir, "xyt")
    xyt = col("xyt")
    line_no = (col("pos") + 1).alias("line_no")
    malformed_df = (
        templates.filter(~minutiae.is_canonical(xyt))
        .select("template_id", posexplode(split(xyt, "\n")))
        .filter(~minutiae.is_minutia(col("col")) & (btrim("col", lit(" \t\r")) != ""))
        .select("template_id", line_no, col("col").alias("line_text"))
    )
    workspace.table("malformed_lines").replace(malformed_df)

    fields = [
        c.alias(name) for c, name in zip(minutiae.unpack(col("col")), minutiae.FIELDS)
    ]
    parsed_df = (
        templates.withColumn("lines", minutiae.minutiae_by_line(xyt))
        .select("template_id", "lines", posexplode_outer("lines"))
        .filter(array_position("lines", col("col")) == col("pos") + 1)
        .select("template_id", line_no, *fields)
    )
    return workspace.save("minutiae", parsed_df)


def render_clean_templates(
    spark: SparkSession,
    data_dir: str,
    min_quality: int = 20,
    min_block_quality: int = 2,
    best: int = 40,
) -> DataFrame:
    """Keep each template's most reliable minutiae and format them as canonical text.

    A minutia is dropped if its quality is below ``min_quality``, or if a valid quality map rates
    its block below ``min_block_quality``. Of the rest, the top ``best`` by quality are kept.
    """

    def is_reliable(minutia: Column) -> Column:
        x, y, _, quality = minutiae.unpack(minutia)
        in_good_block = block_maps.value_at(col("blocks"), x, y) >= min_block_quality
        return (quality >= min_quality) & coalesce(in_good_block, lit(True))

    return (
        _read_template_texts(spark, data_dir, "xyt", "qm")
        .withColumn("found", minutiae.distinct_minutiae(col("xyt")))
        .withColumn("blocks", explode_outer(block_maps.parse_map_if_valid("qm")))
        .withColumn(
            "clean",
            minutiae.top_minutiae_by_quality(F.filter("found", is_reliable), best),
        )
        .select(
            "template_id",
            minutiae.format_minutiae(col("clean")).alias("xyt"),
            size("clean").alias("kept"),
            (size("found") - size("clean")).alias("dropped"),
        )
    )


def minutia_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table of each template's edges (pairs of minutiae at most 75 pixels apart)."""
    edges = edge_tables.explode_edges(_read_template_texts(spark, data_dir, "xyt"))
    return Workspace(spark, out_dir).save("edges", edges)


def edge_feature_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an inverted index from quantised edge features to templates; return feature weights.

    ``template_features`` assigns each template a compact surrogate key, ``serial``, which the
    postings in ``edge_index`` reference. The weight is the inverse document frequency, since rare
    features are more discriminative.
    """
    workspace = Workspace(spark, out_dir)
    observation = Observation()
    template_features = workspace.save(
        "template_features",
        edge_tables.with_features(_read_template_texts(spark, data_dir, "xyt"))
        .drop("xyt")
        .withColumn("serial", monotonically_increasing_id())
        .observe(observation, count_if(size("features") > 0).alias("templates")),
    )
    postings = template_features.select(
        "serial", inline(arrays_zip("features", "edge_counts"))
    )
    postings = postings.toDF("serial", "feature", "edges")
    # Sorting within partitions lets feature lookups skip pages, and needs no shuffle.
    index = workspace.save("edge_index", postings.sortWithinPartitions("feature"))
    return (
        index.groupBy("feature")
        .agg(F.sum("edges").alias("edges"), count("*").alias("holders"))
        .select(
            *edge_tables.decode_feature(col("feature")),
            "edges",
            "holders",
            log(observation.get["templates"] / col("holders")).alias("weight"),
        )
    )


def template_quality(
    spark: SparkSession,
    data_dir: str,
    min_minutiae: int = 30,
    min_good_blocks: int = 90,
) -> DataFrame:
    """Summarise each template's minutiae and maps, and flag prints that need rescanning."""
    too_few_good_blocks = isnull("good_blocks") | (col("good_blocks") < min_good_blocks)
    return quality_summary(read_table(spark, data_dir, "templates")).withColumn(
        "rescan", (col("minutiae") < min_minutiae) | too_few_good_blocks
    )


def singular_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each print's cores and deltas in its direction map using the Poincare index.

    Along a closed path around a 2x2 neighbourhood of blocks, the ridge direction rotates by +180
    degrees at a core, -180 degrees at a delta, and 0 elsewhere.
    """
    block_indices = sequence(lit(0), lit(MAP_SIDE - 2))
    top_left = col("block_row") * MAP_SIDE + col("block_col")
    corners = [
        col("directions")[top_left + offset]
        for offset in (0, 1, MAP_SIDE + 1, MAP_SIDE)
    ]
    rotation = sum(map(block_maps.direction_step, corners, corners[1:] + corners[:1]))
    kind = when(rotation > 0, "core").otherwise("delta")
    return (
        with_directions(_read_template_texts(spark, data_dir, "dm"))
        .withColumn("block_row", explode(block_indices))
        .withColumn("block_col", explode(block_indices))
        .filter((least(*corners) != NO_DIRECTION) & (F.abs(rotation) == DIRECTIONS))
        .select("template_id", "block_row", "block_col", kind.alias("kind"))
    )


def minutia_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ridge endings and bifurcations per block for each pattern class."""

    def parse_line(line: Column) -> Column:
        x = substring_index(line, ",", 1)
        y = substring_index(substring_index(line, ":", 1), ",", -1)
        return minutiae.pack(x, y, line.endswith("B"), lit(0))

    lines = regexp_extract_all("min_text", lit(_TYPED_MINUTIA_PATTERN), 1)
    x, y, is_bifurcation, _ = minutiae.unpack(col("minutia"))
    templates = _read_template_texts(spark, data_dir, "image_id", "min_text")
    block_counts = (
        with_pattern_class(templates, read_table(spark, data_dir, "images"))
        .select("pattern_class", explode(array_distinct(transform(lines, parse_line))))
        .toDF("pattern_class", "minutia")
        .groupBy(
            "pattern_class",
            block_maps.block_index(y).alias("block_row"),
            block_maps.block_index(x).alias("block_col"),
        )
        .agg(
            count_if(is_bifurcation == 0).alias("endings"),
            count_if(is_bifurcation == 1).alias("forks"),
        )
    )
    # Window partitions stay small: four-digit coordinates limit a class to under 100,000 blocks.
    minutia_count = col("endings") + col("forks")
    return block_counts.withColumn(
        "class_share",
        minutia_count / F.sum(minutia_count).over(Window.partitionBy("pattern_class")),
    )


def mosaic_finger_templates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = 0.0,
) -> DataFrame:
    """Merge the impressions of each labelled finger into a single composite gallery template.

    Each impression is rotated and translated onto the finger's best print. Overlapping minutiae
    are averaged, and those present in only some impressions are added. An impression that can't be
    aligned, such as a mislabelled one, counts in ``impressions`` but not in ``merged``. Minutiae
    present in less than ``min_share`` of the merged prints are ``dropped`` as noise.
    """
    templates = read_table(spark, data_dir, "templates")
    prints = stage(
        labelled_prints(templates, read_table(spark, data_dir, "finger_labels"))
    )
    aligned_df = stage(
        mosaic.align_to_anchors(repartition_for_parallelism(prints, "template_id"))
    )
    return Workspace(spark, out_dir).save(
        "mosaics", mosaic.merge_impressions(aligned_df, min_share)
    )
