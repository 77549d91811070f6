"""Typed events from the two raw inputs, shared by every query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewright.operators.ingest import parse_events, with_parsed
from scorewright.sources import tables


def line_events(spark: SparkSession, folder: str, keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Valid landed lines: ``keep`` columns plus user, team, score, event_time.

    Pass only the columns a query uses: they travel through the parse, so unused ones
    would still be read from the scan.
    """
    return parse_events(tables.score_lines(spark, folder), "line", list(keep))


def message_events(
    spark: SparkSession, folder: str, keep: tuple[str, ...] = ("message_id", "publish_time")
) -> DataFrame:
    """Valid stream messages: ``keep`` columns plus user, team, score, event_time."""
    return parse_events(tables.score_messages(spark, folder), "data", list(keep))


def parsed_lines(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    """Every landed line with ``keep`` columns and its parse (valid, user, team, score, event_time)."""
    return with_parsed(tables.score_lines(spark, folder), "line", keep)


def parsed_messages(spark: SparkSession, folder: str, keep: list[str]) -> DataFrame:
    """Every message with ``keep`` columns and its parse."""
    return with_parsed(tables.score_messages(spark, folder), "data", keep)
