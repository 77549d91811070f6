"""Parsing queries: typed events, rejected input and feed health.

Landed lines and stream messages share one parser; a line is either an event or a
reject, never both and never neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators.ingest import parse_error_count as _error_count
from scorewright.operators.ingest import parse_rejects as _rejects
from scorewright.plans.inputs import line_events, message_events, parsed_lines, parsed_messages
from scorewright.sources import tables


def parse_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed event per valid landed line: path, line_no, user, team, score, event_time."""
    return line_events(spark, folder)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that fails parsing, with path, line_no and the line unchanged."""
    return _rejects(tables.score_lines(spark, folder), "line", ["path", "line_no", "line"])


def parse_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of invalid landed lines."""
    return _error_count(tables.score_lines(spark, folder), "line")


def file_parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, valid lines and rejected lines; files without lines get zeros.

    Lines are counted per path before the join, so only one row per file is shuffled.
    """
    counts = (
        parsed_lines(spark, folder, ["path"])
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        tables.score_files(spark, folder)
        .select("path", "landed_at")
        .join(counts, "path", "left")
        .select(
            "path",
            "landed_at",
            F.coalesce("lines", zero).alias("lines"),
            F.coalesce("valid_lines", zero).alias("valid_lines"),
            (F.coalesce("lines", zero) - F.coalesce("valid_lines", zero)).alias("rejected_lines"),
        )
    )


def parse_score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One typed event per valid message, once per message id."""
    return message_events(spark, folder)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload fails parsing: message_id, publish_time, data unchanged."""
    return _rejects(tables.score_messages(spark, folder), "data", ["message_id", "publish_time", "data"])


def message_parse_error_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of messages whose payload fails parsing."""
    return _error_count(tables.score_messages(spark, folder), "data")


def message_reject_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC publish hour: messages and rejected messages, to watch feed health."""
    return (
        parsed_messages(spark, folder, ["publish_time"])
        .groupBy(F.date_trunc("hour", "publish_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("rejected"))
    )
