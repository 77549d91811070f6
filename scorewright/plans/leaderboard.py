"""Leaderboard panes computed over a whole table at once.

These answer what the streaming leaderboard emits (or drops) for a given arrival order,
without running a stream: the pane operators in :mod:`scorewright.operators.panes` are
the same ones each micro-batch of the streaming job runs, here over all input with
the end of input closing every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.timefmt import processing_time_label, window_label
from scorewright.operators import panes as P
from scorewright.plans.inputs import line_events, message_events
from scorewright.plans.totals import message_team_hourly_totals, message_user_totals
from scorewright.session import materialize, work_dir

TEAM_PANE_COLUMNS = ["team", "window_start", "timing", "pane_index", "total_score"]


def _labelled(panes: DataFrame) -> DataFrame:
    return panes.select(
        "team", window_label(F.col("window_start")).alias("window_start"), "timing", "pane_index", "total_score"
    )


def message_team_panes(
    spark: SparkSession, folder: str, window_minutes: int = 60, lateness_minutes: int = 120
) -> P.TeamPanes:
    """Team panes of the message stream in publish-time order, end of input closing all windows."""
    ev = message_events(spark, folder)
    return P.team_panes(ev, P.message_arrival(), window_minutes, lateness_minutes)


def message_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Every message event with its hourly window and whether it is on time, late or dropped."""
    return P.classify(message_events(spark, folder), P.message_arrival(), 60, 120)


def leader_board_team_panes(spark: SparkSession, folder: str) -> DataFrame:
    """EARLY, ON_TIME and LATE team panes (60-minute windows, 120 minutes of lateness)."""
    return _labelled(message_team_panes(spark, folder).panes).withColumn("processing_time", processing_time_label())


def leader_board_user_panes(spark: SparkSession, folder: str, every: int = 10) -> DataFrame:
    """A user's running total at every 10th message in publish-time order."""
    return P.user_panes(materialize(message_events(spark, folder, ("publish_time",)).drop("team")), P.message_arrival(), every)


def stream_team_panes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Team panes with one-day windows and seven days of lateness."""
    return _labelled(message_team_panes(spark, folder, 1440, 7 * 1440).panes)


def stream_team_panes_zero_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Team panes with no lateness: an event arriving after its window closed is dropped."""
    return _labelled(message_team_panes(spark, folder, 60, 0).panes)


def stream_team_early_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the speculative EARLY panes, numbered among themselves."""
    panes = _labelled(message_team_panes(spark, folder).panes).filter("timing = 'EARLY'")
    return panes.select("team", "window_start", F.col("pane_index").alias("early_index"), "total_score")


def stream_team_late_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the LATE panes, numbered among themselves."""
    panes = _labelled(message_team_panes(spark, folder).panes).filter("timing = 'LATE'")
    order = Window.partitionBy("team", "window_start").orderBy("pane_index")
    return panes.select(
        "team", "window_start", (F.row_number().over(order) - 1).cast("bigint").alias("late_index"), "total_score"
    )


def stream_team_on_time_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per team window, the total of its on-time events: the ON_TIME panes."""
    panes = _labelled(message_team_panes(spark, folder).panes).filter("timing = 'ON_TIME'")
    return panes.select("team", "window_start", "total_score")


def stream_team_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per team window, the total of all kept (on-time and late) events."""
    kept = message_statuses(spark, folder).filter(F.col("status") != P.DROPPED)
    return kept.groupBy("team", window_label(F.col("window_start")).alias("window_start")).agg(
        F.sum("score").alias("total_score")
    )


def stream_dropped_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events the team leaderboard drops as too late, with the clock that dropped them."""
    clocked = P.add_clock(message_events(spark, folder), P.message_arrival())
    dropped = P.classify(clocked, P.message_arrival(), 60, 120).filter(F.col("status") == P.DROPPED)
    return dropped.select(
        "message_id",
        "team",
        "event_time",
        "publish_time",
        window_label(F.col("window_start")).alias("window_start"),
        "clock",
    )


def stream_late_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per team window: on-time, late and dropped event counts and the dropped score."""
    return message_statuses(spark, folder).groupBy("team", window_label(F.col("window_start")).alias("window_start")).agg(
        F.count_if(F.col("status") == P.ON_TIME).alias("on_time"),
        F.count_if(F.col("status") == P.LATE).alias("late"),
        F.count_if(F.col("status") == P.DROPPED).alias("dropped"),
        F.coalesce(F.sum(F.when(F.col("status") == P.DROPPED, F.col("score"))), F.lit(0)).alias("dropped_score"),
    )


def stream_user_score_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a user's running total: the user panes with a threshold of 1."""
    return leader_board_user_panes(spark, folder, every=1)


def stream_user_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current total per user over every message: the last row of the changelog."""
    return message_events(spark, folder, ()).groupBy("user").agg(F.sum("score").alias("total_score"))


def team_window_latest_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per team window, the latest pane's timing and total and how many panes it emitted."""
    panes = _labelled(message_team_panes(spark, folder).panes)
    latest = F.max_by(F.struct("timing", "total_score"), "pane_index")
    return (
        panes.groupBy("team", "window_start")
        .agg(latest.alias("p"), F.count(F.lit(1)).alias("panes"))
        .select("team", "window_start", "p.timing", "panes", "p.total_score")
    )


def user_latest_pane_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the latest pane's total and the number of panes."""
    panes = leader_board_user_panes(spark, folder)
    return panes.groupBy("user").agg(
        F.count(F.lit(1)).alias("panes"), F.max_by("total_score", "pane_index").alias("total_score")
    )


def user_panes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of the user leaderboard over landed lines in event-time order."""
    return P.user_panes(materialize(line_events(spark, folder, ()).drop("team")), P.event_time_arrival())


def team_panes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of the team leaderboard over landed lines in event-time order: nothing is late,
    so each window has its EARLY panes and one ON_TIME pane."""
    ev = line_events(spark, folder, ())
    # In event-time order the clock never passes a window before its last event arrives,
    # so every event is on time and no clock is needed.
    return _labelled(P.team_panes(ev, P.event_time_arrival(), 60, 0, with_clock=False).panes)


def leader_board_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far each live total is from the full total of the same messages.

    A live total is that of the latest pane. It misses events after that pane and, for teams, those
    that came too late. Every key with an event has a row.
    """
    users = message_user_totals(spark, folder).join(
        user_latest_pane_total(spark, folder).select("user", F.col("total_score").alias("live_total")), "user", "left"
    )
    key = ["team", "window_start"]
    teams = message_team_hourly_totals(spark, folder).join(
        team_window_latest_total(spark, folder).select(*key, F.col("total_score").alias("live_total")), key, "left"
    )

    def rows(totals: DataFrame, target: str) -> DataFrame:
        names = [F.col(name) if name in totals.columns else F.lit(None).cast("string").alias(name) for name in ("team", "user", "window_start")]
        missing = F.col("total_score") - F.coalesce("live_total", F.lit(0))
        return totals.select(F.lit(target).alias("target"), *names, "live_total", F.col("total_score").alias("full_total"), missing.alias("missing_score"))

    return rows(users, "users").union(rows(teams, "teams"))


def leader_board_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit of the live totals and return it."""
    table = work_dir(spark, "leader_board_audit")
    leader_board_audit(spark, folder).write.parquet(table)
    return spark.read.parquet(table)
