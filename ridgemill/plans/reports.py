"""Reporting jobs: query output tables and record match scores for analysis."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, localtimestamp

from ridgemill.functions.keys import pair_key
from ridgemill.operators.matching import PAIR_COLUMNS, SCORE_COLUMNS
from ridgemill.operators.ranking import top_rows
from ridgemill.sources.inputs import read_table, list_table_names
from ridgemill.sources.workspace import Workspace

log = logging.getLogger(__name__)


def report_matches(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the highest-scoring pairs from the score table written by a matching job."""
    scores = read_table(spark, data_dir, "scores").select(SCORE_COLUMNS)
    return top_rows(scores, [desc("score"), *PAIR_COLUMNS], top)


def query_tables(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over a folder's tables, referenced by their stored names."""
    for name in list_table_names(spark, data_dir) & set(
        re.findall(r"\w+", statement.lower())
    ):
        read_table(spark, data_dir, name, declared=False).createOrReplaceTempView(name)
    return spark.sql(statement)


def record_match_run(spark: SparkSession, data_dir: str, run_id: int) -> DataFrame:
    """Append the folder's ``scores`` table to ``score_history`` for the score analysis jobs.

    Idempotent: calling it again with the same ``run_id`` appends nothing.
    """
    history = Workspace(spark, data_dir).table("score_history")
    if not history.exists() and "score_history" in list_table_names(spark, data_dir):
        history.replace(read_table(spark, data_dir, "score_history"))
    run_scores = read_table(spark, data_dir, "scores").select(
        pair_key(pair_key(*PAIR_COLUMNS), lit(str(run_id))).alias("score_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        "probe_id",
        "gallery_id",
        "score",
        localtimestamp().alias("scored_at"),
    )
    log.info("recorded %d scores", history.append(run_scores, f"run-{run_id}"))
    return history.read(history.files(f"run-{run_id}"))
