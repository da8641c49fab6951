"""Streaming jobs that process and monitor verification requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    to_date,
)

from ridgemill.operators import matching, sessions
from ridgemill.operators.balance import broadcast_if_small
from ridgemill.operators.matching import CLAIM_COLUMNS
from ridgemill.operators.merging import append_batch, merge_into
from ridgemill.sources.inputs import read_stream, read_table
from ridgemill.sources.workspace import Workspace, stage, stage_with_metrics
from ridgemill.streaming import folds
from ridgemill.streaming.sinks import Batch, run_stream

_DECISION_COUNTS = {"accepted": "accept", "rejected": "reject", "unresolved": "unknown"}


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


def _read_deduplicated_requests(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream requests deduplicated by ID. The distributed state store holds only the IDs seen.

    Each Arrow batch is deduplicated before the shuffle to avoid skew: otherwise every copy of a
    heavily repeated request would go to a single task.
    """
    requests_df = read_stream(spark, data_dir, "verify_requests", files_per_batch)
    locally_deduplicated_df = requests_df.mapInArrow(
        _deduplicate_within_batches, requests_df.schema
    )
    return locally_deduplicated_df.dropDuplicates(["request_id"])


def stream_verify_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    accept_score: int = matching.ACCEPT_SCORE,
) -> DataFrame:
    """Record one decision per verification request and maintain daily totals per station."""
    workspace = Workspace(spark, out_dir)
    decisions_table = workspace.table("decisions")
    totals_table = workspace.table("daily_totals")

    def process_batch(batch: Batch) -> None:
        batch_df = stage(batch.rows)
        templates_df = read_table(spark, data_dir, "templates")
        template_ids_df = stage(
            batch_df.select(
                explode(array(*CLAIM_COLUMNS)).alias("template_id")
            ).distinct()
        )
        referenced_df = templates_df.join(
            broadcast_if_small(template_ids_df, templates_df), "template_id"
        )
        referenced_df = stage(referenced_df.select("template_id", "xyt"))
        append_batch(
            decisions_table,
            matching.verify_claims(batch_df, referenced_df, accept_score),
            batch.tag,
        )
        daily_counts_df = (
            decisions_table.read(decisions_table.files(batch.tag))
            .groupBy(
                "station_id", col("requested_at").cast("date").alias("request_day")
            )
            .agg(
                count("*").alias("requests"),
                *(
                    count_if(col("decision") == value).alias(name)
                    for name, value in _DECISION_COUNTS.items()
                ),
                lit(batch.number).cast("bigint").alias("last_batch"),
            )
        )
        merge_into(
            totals_table, daily_counts_df, folds.STATION_DAY_KEYS, folds.add_up_days
        )

    requests_df = _read_deduplicated_requests(spark, data_dir, files_per_batch)
    run_stream(requests_df, workspace, "verify_requests", process_batch, every)
    return totals_table.read().drop("last_batch")


def stream_attempt_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    gap_seconds: int = 300,
    min_attempts: int = 3,
) -> DataFrame:
    """Sessionize verification attempts to detect bursts against the same enrolled template.

    Consecutive attempts less than ``gap_seconds`` apart belong to the same session. A late attempt
    may extend a session or merge two, so each micro-batch recomputes the sessions it affects.
    It reads only the attempts from those sessions' days, however long the stream has run.
    """
    workspace = Workspace(spark, out_dir)
    attempts_table = workspace.table("attempts")
    sessions_table = workspace.table("sessions")

    def process_batch(batch: Batch) -> None:
        batch_df, time_range = stage_with_metrics(
            batch.rows.distinct(),
            earliest=F.min("requested_at"),
            latest=F.max("requested_at"),
        )
        attempts_table.append(
            batch_df.withColumn("day", to_date("requested_at")).hint("rebalance", "day")
        )
        if not sessions_table.exists():
            sessions_table.replace(sessions.sessionize(batch_df, gap_seconds))
            return
        within_gap = sessions.is_within_gap(
            time_range["earliest"], time_range["latest"], gap_seconds
        )
        spans_df = stage(
            sessions.affected_spans(
                batch_df, sessions_table.read().filter(within_gap), gap_seconds
            )
        )
        affected_attempts_df = stage(
            sessions.attempts_in_spans(attempts_table.read(), spans_df)
        )
        updated_sessions_df = sessions.sessionize(affected_attempts_df, gap_seconds)
        merge_into(
            sessions_table,
            updated_sessions_df,
            [sessions.KEY],
            sessions.outermost,
            among=within_gap,
        )

    requests_df = read_stream(spark, data_dir, "verify_requests", files_per_batch)
    requests_df = requests_df.filter(isnotnull(sessions.KEY)).select(
        sessions.ATTEMPT_COLUMNS
    )
    run_stream(requests_df, workspace, "attempt_sessions", process_batch, every)
    return sessions_table.read().filter(col("attempts") >= min_attempts)
