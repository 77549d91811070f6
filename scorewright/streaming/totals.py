"""Streaming totals kept current in a table with one row per key.

The running sum is Spark's own streaming aggregation: its state store holds one total
per key, checkpointed with the query, so a restart neither loses nor double-counts a
file or message. In update mode each micro-batch hands over only the keys whose total
changed, and their rows in the table are replaced. A repeated micro-batch hands over the same
totals, so it leaves the table as it was.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorewright.functions.timefmt import window_label, window_start
from scorewright.operators.ingest import with_parsed
from scorewright.operators.panes import FEW_WINDOWS
from scorewright.session import materialize
from scorewright.sources.sinks import CurrentTable
from scorewright.streaming.state import BATCH, read_all_with_batch, write_batch


def _start(totals: DataFrame, process, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = totals.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


@dataclass
class UpsertTotals:
    """Current total of ``score`` per key over a stream of event lines."""

    path: str
    keys: list[str]

    @cached_property
    def table(self) -> CurrentTable:
        return CurrentTable(self.path, self.keys)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        totals = events.groupBy(*self.keys).agg(F.sum("score").alias("total_score"))
        return _start(totals, lambda batch, _: self.table.put(batch), checkpoint, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: its total after the latest micro-batch that changed it."""
        return self.table.read(spark)


USER_TEAM_KEY = ["window_start", "user", "team"]


def without_suspects(totals: DataFrame, limit: Decimal = Decimal("2.5")) -> DataFrame:
    """Team totals per window from totals per (window_start, user, team), without suspect users.

    A user is suspect in a window with a total above 0 and above ``limit`` times the mean of all users
    there. One row per team and window: total_score of the others, removed_score and suspects.
    """
    users = totals.groupBy("window_start", "user").agg(F.sum("score").alias("own"))
    means = users.groupBy("window_start").agg(F.count(F.lit(1)).alias("users"), F.sum("own").alias("all"))
    # Compared as own * users > limit * all, which is exact, and not by a rounded mean.
    above = F.col("own").cast("decimal(19,0)") * F.col("users").cast("decimal(12,0)") > F.lit(limit) * F.col("all").cast("decimal(31,0)")
    flagged = users.join(means, "window_start").select("window_start", "user", ((F.col("own") > 0) & above).alias("suspect"))
    marked = totals.join(flagged, ["window_start", "user"])
    zero = F.lit(0).cast("bigint")
    return marked.groupBy("team", "window_start").agg(
        F.coalesce(F.sum(F.when(~F.col("suspect"), F.col("score"))), zero).alias("total_score"),
        F.coalesce(F.sum(F.when(F.col("suspect"), F.col("score"))), zero).alias("removed_score"),
        F.count_if("suspect").alias("suspects"),
    )


@dataclass
class BotFreeTotals:
    """Hourly team totals without suspect users, kept current over a stream of typed events.

    Who is suspect can change with every event of the window: a user who crosses the limit takes
    scores back out of totals that were already shown, and they return if the mean rises. So each
    micro-batch notes the new totals of the users it has events of, and all rows of their windows are
    worked out again from the latest totals of every user there.
    """

    root: str
    table_name: str = "leader_board_bot_free"
    window_minutes: int = 60
    limit: Decimal = Decimal("2.5")

    @cached_property
    def table(self) -> CurrentTable:
        return CurrentTable(os.path.join(self.root, self.table_name), ["team", "window_start"])

    @property
    def totals_path(self) -> str:
        return os.path.join(self.root, "_state", f"{self.table_name}_user_totals")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, self.totals_path, batch_id)
        noted = read_all_with_batch(spark, self.totals_path, batch.schema.simpleString())
        changed = materialize(noted.filter(F.col(BATCH) == batch_id).select("window_start").distinct())
        windows = F.broadcast(changed) if changed.count() <= FEW_WINDOWS else changed
        latest = noted.join(windows, "window_start", "left_semi").groupBy(*USER_TEAM_KEY).agg(F.max_by("score", BATCH).alias("score"))
        self.table.put(without_suspects(materialize(latest), self.limit), gone=changed)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        window = window_label(window_start(F.col("event_time"), self.window_minutes))
        totals = events.groupBy(window.alias("window_start"), "user", "team").agg(F.sum("score").alias("score"))
        return _start(totals, self.process, checkpoint, available_now)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("team", "window_start", "total_score", "removed_score", "suspects")


def valid_events(lines: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Valid events of a stream of raw lines or messages."""
    return with_parsed(lines, text, keep).filter("valid").drop("valid")


def hourly_team_keys(events: DataFrame, minutes: int = 60) -> DataFrame:
    """Events with a printed ``window_start`` for team-window totals."""
    return events.withColumn("window_start", window_label(window_start(F.col("event_time"), minutes)))
