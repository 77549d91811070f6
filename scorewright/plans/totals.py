"""Score totals over landed lines and stream messages: per user, per team, per window.

Every total is a keyed ``sum`` with a map-side partial aggregate, so a hot key (the bot
user holds about a tenth of all lines) is combined inside each scan task before the
shuffle and costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.timefmt import minute_bound, window_end, window_label, window_start
from scorewright.operators.ingest import parse_events
from scorewright.plans.inputs import line_events, message_events
from scorewright.sources import tables


def keyed_sum(events: DataFrame, *keys) -> DataFrame:
    """Total score per key, repeated events counted each time."""
    return events.groupBy(*keys).agg(F.sum("score").alias("total_score"))


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per user (exact text) over valid landed lines."""
    return keyed_sum(line_events(spark, folder, ()), "user")


def team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per team (exact text) over valid landed lines."""
    return keyed_sum(line_events(spark, folder, ()), "team")


def user_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Events and total per (user, team): how a player's score splits across teams."""
    return (
        line_events(spark, folder, ())
        .groupBy("user", "team")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("score").alias("total_score"))
        .select("user", "team", "events", "total_score")
    )


def team_totals_7min(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals per 7-minute epoch-aligned window, which does not divide an hour."""
    ev = line_events(spark, folder, ())
    return (
        ev.groupBy("team", window_start(F.col("event_time"), 7).alias("window_start"))
        .agg(F.sum("score").alias("total_score"))
        .select(
            "team",
            "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(7 * 60_000_000)).alias("window_end"),
            "total_score",
        )
    )


def team_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals per UTC day, any year."""
    ev = line_events(spark, folder, ())
    return keyed_sum(ev, "team", window_start(F.col("event_time"), 1440).alias("window_start"))


def user_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total per user per 60-minute window, over all of the user's teams."""
    ev = line_events(spark, folder, ())
    return keyed_sum(ev, "user", window_start(F.col("event_time"), 60).alias("window_start"))


def message_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time total per user over every valid message, once per message id, however late."""
    return keyed_sum(message_events(spark, folder, ()), "user")


def message_team_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Team totals and event counts per 60-minute event-time window over valid messages."""
    ev = message_events(spark, folder, ())
    return (
        ev.groupBy("team", window_start(F.col("event_time"), 60).alias("ws"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum("score").alias("total_score"))
        .select("team", window_label(F.col("ws")).alias("window_start"), "events", "total_score")
    )


def top_users(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest totals, ties by user text in code point order.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once, so only k rows
    per task move; the final ranking runs over those k rows.
    """
    ranked = user_totals(spark, folder).orderBy(F.col("total_score").desc(), F.col("user").asc()).limit(k)
    order = Window.orderBy(F.col("total_score").desc(), F.col("user").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "user", "total_score")


def time_range_filter(
    spark: SparkSession, folder: str, start_min: str = "2025-06-04-06-30", stop_min: str = "2025-06-11-18-45"
) -> DataFrame:
    """Valid events strictly between two minute bounds (UTC text)."""
    ev = line_events(spark, folder)
    start, stop = minute_bound(F.lit(start_min)), minute_bound(F.lit(stop_min))
    return ev.filter((F.col("event_time") > start) & (F.col("event_time") < stop))


def event_window_assignment(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """Each valid event with its epoch-aligned window bounds and printed window start."""
    ev = line_events(spark, folder)
    return ev.select(
        "path",
        "line_no",
        "event_time",
        window_start(F.col("event_time"), minutes).alias("window_start"),
        window_end(F.col("event_time"), minutes).alias("window_end"),
    ).withColumn("window_label", window_label(F.col("window_start")))


def user_score_daily_landed(spark: SparkSession, folder: str, day: str = "2025-06-09") -> DataFrame:
    """User totals over the lines of files that landed on one UTC day, whatever their event time.

    The day's files are a semi-join filter on ``path``; with adaptive execution the file
    list is broadcast when its measured size is under the broadcast threshold and
    shuffled otherwise.
    """
    start = F.to_timestamp(F.lit(day))
    files = tables.score_files(spark, folder).filter(
        (F.col("landed_at") >= start) & (F.col("landed_at") < start + F.expr("INTERVAL 1 DAY"))
    )
    lines = tables.score_lines(spark, folder).join(files.select("path"), "path", "left_semi")
    return keyed_sum(parse_events(lines, "line", []), "user")
