"""Sessionization of verification attempts by claimed template."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    lag,
    lit,
    make_dt_interval,
    timestamp_diff,
    when,
)

from ridgemill.operators.balance import look_up

KEY = "claimed_template_id"
ATTEMPT_COLUMNS = ["request_id", KEY, "probe_template_id", "requested_at"]


def _gap_interval(seconds: int) -> Column:
    return make_dt_interval(secs=lit(seconds))


def sessionize(attempts: DataFrame, gap_seconds: int) -> DataFrame:
    """Group consecutive attempts less than ``gap_seconds`` apart into sessions.

    Each session has ``first_at``, ``last_at`` and counts of attempts and distinct probes. Attempts
    in the same gap-sized time bucket always share a session, so the per-template window only sorts
    buckets. Their number is bounded by the time range, even for a hot key.
    """
    seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '0001-01-01'"), "requested_at"
    )
    bucket_key = concat_ws(" ", floor(seconds / gap_seconds).cast("string"), KEY)
    bucketed = attempts.withColumn("slot", bucket_key)
    window = Window.partitionBy(KEY).orderBy("first_at")
    same_session = col("first_at") < lag("last_at").over(window) + _gap_interval(
        gap_seconds
    )
    session_starts = (
        bucketed.groupBy(KEY, "slot")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .withColumn("opens_at", when(same_session, None).otherwise(col("first_at")))
        .select("slot", F.max("opens_at").over(window).alias("first_at"))
    )
    return (
        look_up(bucketed, {"slot": session_starts}, split_by="request_id")
        .groupBy(KEY, "first_at")
        .agg(
            F.max("requested_at").alias("last_at"),
            count("*").alias("attempts"),
            count_distinct("probe_template_id").alias("probes"),
        )
    )


def affected_spans(
    new_attempts: DataFrame, sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return each template's range, ``since`` to ``until``, where new attempts may alter sessions."""

    def aggregate_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return df.groupBy(KEY).agg(
            F.min(start_col).alias("since"), F.max(end_col).alias("until")
        )

    new_spans = aggregate_spans(new_attempts, "requested_at", "requested_at")
    gap = _gap_interval(gap_seconds)
    affected = sessions.join(new_spans, KEY).filter(
        (col("last_at") + gap > col("since")) & (col("first_at") - gap < col("until"))
    )
    return aggregate_spans(
        new_spans.union(affected.select(KEY, "first_at", "last_at")), "since", "until"
    )


def _timestamp_literal(ts: datetime | None) -> Column:
    return lit(ts and ts.isoformat()).cast("timestamp_ntz")


def is_within_gap(
    earliest: datetime | None, latest: datetime | None, gap_seconds: int
) -> Column:
    """Return a predicate for sessions within the gap of a time range; it allows file skipping."""
    gap = _gap_interval(gap_seconds)
    return (col("last_at") > _timestamp_literal(earliest) - gap) & (
        col("first_at") < _timestamp_literal(latest) + gap
    )


def attempts_in_spans(attempts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the distinct attempts within the spans, pruning earlier and later day partitions."""
    date_bounds = (
        _timestamp_literal(ts).cast("date")
        for ts in spans.agg(F.min("since"), F.max("until")).first()
    )
    pruned = attempts.filter(col("day").between(*date_bounds))
    joined = look_up(pruned, {KEY: spans}, split_by="request_id")
    return (
        joined.filter("requested_at BETWEEN since AND until")
        .select(ATTEMPT_COLUMNS)
        .distinct()
    )


def outermost(sessions: DataFrame) -> DataFrame:
    """Drop sessions superseded by a version that is longer or has more attempts."""
    preceding_window = (
        Window.partitionBy(KEY)
        .orderBy("first_at", desc("last_at"), desc("attempts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = sessions.withColumn(
        "covered_until", F.max("last_at").over(preceding_window)
    )
    return marked.filter("covered_until IS NULL OR covered_until < first_at").drop(
        "covered_until"
    )
