"""Event ingestion: typed events, rejected lines and parse-error counts.

A line is parsed once per row by :func:`scorewright.functions.parsing.parse_lines`;
filters and aggregates then work on its typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.functions.parsing import parse_lines

EVENT_COLUMNS = ["user", "team", "score", "event_time"]


def with_parsed(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus valid, user, team, score and event_time, parsed from ``line``."""
    return parse_lines(df, line, keep)


def parse_events(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Valid lines only: ``keep`` columns plus user, team, score, event_time."""
    return with_parsed(df, line, keep).filter("valid").select(*keep, *EVENT_COLUMNS)


def parse_rejects(df: DataFrame, line: str, keep: list[str]) -> DataFrame:
    """Invalid lines only, with ``keep`` columns copied unchanged."""
    return with_parsed(df, line, keep).filter(~F.col("valid")).select(*keep)


def parse_error_count(df: DataFrame, line: str) -> DataFrame:
    """One row: ``parse_errors``, the number of invalid lines, each repeat counted."""
    flagged = with_parsed(df, line, [])
    return flagged.agg(F.count_if(~F.col("valid")).cast("bigint").alias("parse_errors"))
