"""Jobs that report, decode, merge and export scores as binary cells of a wide-column store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    localtimestamp,
    struct,
    when,
)

from ridgemill.functions.cells import hex_text, int_to_cell
from ridgemill.functions.keys import pair_key
from ridgemill.operators import publishing
from ridgemill.operators.matching import PAIR_COLUMNS, match
from ridgemill.operators.scores import IMAGE_PAIR_COLUMNS, decode_cells, is_complete
from ridgemill.operators.upserts import CHUNK_SIZE
from ridgemill.plans.groups import GALLERY, PROBE
from ridgemill.plans.matching import read_sides
from ridgemill.sources.folders import Location
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace

# Runs in any Spark SQL client after replacing {cells} with a table name and {top} with a number.
TOP_SCORES_STATEMENT = """
WITH decoded AS (
    SELECT try_validate_utf8(CAST(probe_cell AS string)) AS probe,
           try_validate_utf8(CAST(gallery_cell AS string)) AS gallery,
           CAST(CAST(conv(hex(score_cell), 16, 10) AS bigint) << 32 >> 32 AS int) AS score
    FROM {cells}
    WHERE length(score_cell) = 4
), best AS (
    SELECT * FROM decoded
    WHERE probe IS NOT NULL AND gallery IS NOT NULL
    ORDER BY score DESC, probe, gallery
    LIMIT {top}
)
SELECT row_number() OVER (ORDER BY score DESC, probe, gallery) AS place, * FROM best
"""


def report_top_scores(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report the latest run's top scores directly from its raw cells with a single SQL query."""
    cells = read_table(spark, data_dir, "score_cells")
    return spark.sql(TOP_SCORES_STATEMENT, cells=cells, top=top)


def publish_match_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    sender: publishing.Sender = publishing.write_chunk_file,
    chunk_size: int = CHUNK_SIZE,
    top: int = 10,
) -> DataFrame:
    """Match two groups, publish the scores as binary cells in chunks, and report on stored rows.

    ``sender(chunk, store)`` receives each chunk as an Arrow table, along with a new directory that
    becomes the ``score_cells`` table once all chunks are sent. If the sender fails, the job fails
    and the existing table is left unchanged.
    """
    cells = match(read_sides(spark, data_dir, probe_name, gallery_name)).select(
        pair_key(*PAIR_COLUMNS).cast("binary").alias("row_key"),
        col("probe_id").cast("binary").alias("probe_cell"),
        col("gallery_id").cast("binary").alias("gallery_cell"),
        int_to_cell(col("score")).alias("score_cell"),
        localtimestamp().alias("written_at"),
    )

    def write_cells(path: str) -> None:
        cells.limit(0).write.parquet(path)
        publishing.send_cells(cells, Location.of(spark, path), sender, chunk_size)

    workspace = Workspace(spark, out_dir)
    workspace.table("score_cells").replace_with(write_cells)
    stored = decode_cells(read_table(spark, workspace.folder, "score_cells"))
    totals = stored.agg(
        count("*").alias("stored_rows"), F.sum("score").alias("score_sum")
    )
    return report_top_scores(spark, workspace.folder, top).withColumns(
        {
            name: lit(total).cast("bigint")
            for name, total in totals.first().asDict().items()
        }
    )


def decode_score_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode score cells into a typed table, quarantining undecodable rows with their raw bytes."""
    workspace = Workspace(spark, out_dir)
    cells = read_table(spark, data_dir, "score_cells")
    decoded = decode_cells(cells)
    typed_columns = [*IMAGE_PAIR_COLUMNS, "score"]
    valid_rows = decoded.filter(is_complete()).select(
        "row_key", *typed_columns, "written_at"
    )
    workspace.table("decoded_scores").replace(valid_rows)
    workspace.table("undecodable_cells").replace(
        decoded.filter(~is_complete()).drop(*typed_columns)
    )
    return decoded.select(
        hex_text("row_key").alias("row_key_hex"), *typed_columns, "status"
    )


def encode_score_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export typed scores as a table of binary cells, skipping null values."""
    values = {
        "probeId": col("probe_id").cast("binary"),
        "galleryId": col("gallery_id").cast("binary"),
        "score": int_to_cell(col("score")),
    }
    cells = array(
        *(struct(lit(qualifier), value) for qualifier, value in values.items())
    )
    encoded = read_table(spark, data_dir, "score_history").select(
        col("score_id").cast("binary").alias("row_key"),
        inline(cells).alias("qualifier", "cell_value"),
        col("scored_at").alias("written_at"),
    )
    stored = Workspace(spark, out_dir).save(
        "exported_cells", encoded.dropna(subset="cell_value")
    )
    return stored.select(
        col("row_key").cast("string"),
        "qualifier",
        hex_text("cell_value").alias("value_hex"),
        "written_at",
    )


def _latest_per_pair(scores: DataFrame) -> DataFrame:
    latest = F.max(struct("scored_at", "score")).alias("latest")
    pairs = scores.filter(is_complete()).groupBy(IMAGE_PAIR_COLUMNS).agg(latest)
    return pairs.select(*IMAGE_PAIR_COLUMNS, "latest.score", "latest.scored_at")


def merge_latest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest run into a table with one current score per pair.

    The table is initialized from the score history if it doesn't exist in ``out_dir``. An incoming
    score replaces the existing one unless the existing one is more recent. ``outcome`` records the
    result of this merge for each pair: inserted, updated, confirmed or kept.
    """
    table = Workspace(spark, out_dir).table("current_scores")
    if not table.exists():
        table.replace(_latest_per_pair(read_table(spark, data_dir, "score_history")))
    existing = table.read().selectExpr(
        *IMAGE_PAIR_COLUMNS, "score AS old_score", "scored_at AS old_at"
    )
    cells = decode_cells(read_table(spark, data_dir, "score_cells"))
    incoming = _latest_per_pair(cells.withColumnRenamed("written_at", "scored_at"))

    use_incoming = isnull("old_at") | (col("scored_at") >= col("old_at"))
    outcome = (
        when(isnull("old_at"), "inserted")
        .when(use_incoming & (col("score") != col("old_score")), "updated")
        .when(use_incoming, "confirmed")
        .otherwise("kept")
    )
    merged = existing.join(incoming, IMAGE_PAIR_COLUMNS, "full").select(
        *IMAGE_PAIR_COLUMNS,
        when(use_incoming, col("score")).otherwise(col("old_score")).alias("score"),
        greatest("scored_at", "old_at").alias("scored_at"),
        outcome.alias("outcome"),
    )
    table.replace(merged)
    return table.read()
