"""Leaderboard panes: count-triggered running totals per user and per team window.

A pane is one emitted total for a key; a key can emit several, numbered by
``pane_index`` from 0. Totals accumulate: each pane holds everything counted so far.

**Users.** No window and no lateness. Each user's events are taken in arrival order;
at every ``every``-th event (10 by default) the running total is emitted. A remainder
short of the threshold is never emitted.

**Teams.** Epoch-aligned windows of ``window_minutes``. An event's clock ``L`` is the
latest event time among events that arrived strictly earlier. Per (team, window):

* on time when ``L`` is unset or ``L < end``: an ``EARLY`` pane at every 10th on-time
  event with the on-time total so far, then one ``ON_TIME`` pane with the on-time
  total once the clock passes the window end (or the input ends);
* late when ``end <= L < end + lateness``: a ``LATE`` pane at every 20th late event
  with the total of all kept events so far;
* dropped otherwise.

Because the clock only moves forward, a key's on-time events all arrive before its
late ones, so pane indexes follow from counts alone: EARLY panes first, then ON_TIME,
then LATE.

The same functions run over a whole table (batch replay) and over one micro-batch of
a stream. In the stream, ``clock_start`` and ``state`` carry what earlier micro-batches
saw, so the panes do not depend on how the input was cut into micro-batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.timefmt import window_end, window_start
from scorewright.session import materialize
from scorewright.operators.running import prior_max, running_totals

TEAM_KEY = ["team", "window_start"]
ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"
TEAM_STATE_COLUMNS = ["team", "window_start", "window_end", "on_n", "on_sum", "late_n", "late_sum", "on_time_done"]
#: A table with one row per window is sent to all tasks up to this many rows, some tens of MB.
FEW_WINDOWS = 200_000


@dataclass(frozen=True)
class Arrival:
    """How events arrive: the columns that order arrival (equal values arrive together),
    a coarse chunk of them for splitting scans, and the full per-key event order."""

    columns: list[str]
    chunk: Column
    order: list[str]
    clock_chunk: Column | None = None


def message_arrival(chunk_seconds: int = 60) -> Arrival:
    """Messages arrive in publish-time order; within a key, ties go by event time and score."""
    chunk = F.floor(F.unix_micros("publish_time") / F.lit(chunk_seconds * 1_000_000))
    return Arrival(["publish_time"], chunk, ["publish_time", "event_time", "score"])


def event_time_arrival(chunk_seconds: int = 60) -> Arrival:
    """Replay in event-time order, ties by score: nothing is ever late."""
    chunk = F.floor(F.unix_micros("event_time") / F.lit(chunk_seconds * 1_000_000))
    return Arrival(["event_time"], chunk, ["event_time", "score"])


def file_arrival() -> Arrival:
    """Landed files arrive in (landed_at, path) order, one file as one step; lines in file order."""
    return Arrival(
        ["landed_at", "path"],
        F.struct("landed_at", "path"),
        ["landed_at", "path", "line_no"],
        F.floor(F.unix_micros("landed_at") / F.lit(3_600_000_000)),
    )


def add_clock(events: DataFrame, arrival: Arrival, clock_start: Column | None = None) -> DataFrame:
    """Add ``clock``: the latest event time among events that arrived strictly earlier."""
    coarse = arrival.clock_chunk if arrival.clock_chunk is not None else arrival.chunk
    return prior_max(events, arrival.columns, coarse, "event_time", "clock", clock_start)


def in_windows(events: DataFrame, window_minutes: int) -> DataFrame:
    """Add window_start and window_end."""
    time = F.col("event_time")
    return events.withColumns({"window_start": window_start(time, window_minutes), "window_end": window_end(time, window_minutes)})


def classify(
    events: DataFrame, arrival: Arrival, window_minutes: int, lateness_minutes: int, clock_start: Column | None = None
) -> DataFrame:
    """Add window_start, window_end and ``status`` (on_time, late or dropped).

    For an event, the clock has passed a mark when some event at or past the mark arrived
    strictly earlier. So no clock is computed per event: each is compared with the first
    arrival past the end of its window and the first past the allowed lateness. That table
    has one row per window; it comes from one aggregate over the events, and its rows are counted:
    while they are few, events stay where they are. ``clock_start`` is the clock before this input.
    """
    staged = in_windows(events, window_minutes)
    late_end = F.timestamp_micros(F.unix_micros("window_end") + F.lit(lateness_minutes * 60_000_000))
    # Every mark is a multiple of this step, so events of one step are past the same marks.
    step = window_start(F.col("event_time"), math.gcd(window_minutes, lateness_minutes))
    arrived = F.struct(*arrival.columns)
    marked = staged.select("window_end", step.alias("mark"), *arrival.columns)
    if len(arrival.columns) == 1:
        first = F.struct(F.min(arrival.columns[0]).alias(arrival.columns[0]))
    else:  # Spark sorts all rows for the least of several columns, so what arrived together is folded first
        marked, first = marked.distinct(), F.min(arrived)
    firsts = materialize(marked.groupBy("window_end", "mark").agg(first.alias("first")))
    none = F.lit(None).cast(firsts.schema["first"].dataType)
    marks = firsts.select("mark", "first").union(firsts.select(F.explode(F.array("window_end", late_end)), none))
    onwards = Window.orderBy(F.col("mark").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passed = marks.groupBy("mark").agg(F.min("first").alias("first")).select("mark", F.min("first").over(onwards).alias("at"))
    windows = (
        firsts.select("window_end", late_end.alias("_late_end")).distinct()
        .join(passed.select(F.col("mark").alias("window_end"), F.col("at").alias("_closed")), "window_end")
        .join(passed.select(F.col("mark").alias("_late_end"), F.col("at").alias("_expired")), "_late_end")
    )

    if firsts.count() <= FEW_WINDOWS:
        windows = F.broadcast(windows)

    def past(mark: str, first: str) -> Column:
        seen = F.coalesce(arrived > F.col(first), F.lit(False))
        return seen if clock_start is None else seen | F.coalesce(clock_start >= F.col(mark), F.lit(False))

    status = F.when(past("_late_end", "_expired"), DROPPED).when(past("window_end", "_closed"), LATE).otherwise(ON_TIME)
    return staged.join(windows, "window_end").withColumn("status", status).drop("_late_end", "_closed", "_expired")


@dataclass(frozen=True)
class TeamPanes:
    panes: DataFrame  # team, window_start, timing, pane_index, total_score
    state: DataFrame  # TEAM_STATE_COLUMNS, after this input
    classified: DataFrame  # events with window_start, window_end and status


def team_panes(
    events: DataFrame,
    arrival: Arrival,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    early_every: int = 10,
    late_every: int = 20,
    clock_start: Column | None = None,
    clock_end: Column | None = None,
    state: DataFrame | None = None,
    close_all: bool = True,
    with_clock: bool = True,
) -> TeamPanes:
    """Team panes of ``events`` (team, score, event_time and the arrival columns).

    ``state`` and ``clock_start`` carry counts and the clock from earlier input.
    ``close_all`` emits the ON_TIME pane of every open window (end of input); otherwise
    only windows whose end the clock ``clock_end`` has reached are closed. Without
    ``with_clock`` (input replayed in event-time order) every event is on time.
    """
    classified = materialize(
        classify(events, arrival, window_minutes, lateness_minutes, clock_start)
        if with_clock
        else in_windows(events, window_minutes).withColumn("status", F.lit(ON_TIME))
    )
    batch = classified.groupBy(*TEAM_KEY).agg(
        F.max("window_end").alias("window_end"),
        F.count_if(F.col("status") == ON_TIME).alias("b_on_n"),
        F.coalesce(F.sum(F.when(F.col("status") == ON_TIME, F.col("score"))), F.lit(0)).alias("b_on_sum"),
        F.count_if(F.col("status") == LATE).alias("b_late_n"),
        F.coalesce(F.sum(F.when(F.col("status") == LATE, F.col("score"))), F.lit(0)).alias("b_late_sum"),
    )
    if state is None:
        merged = batch.select(
            *TEAM_KEY,
            "window_end",
            F.col("b_on_n").alias("on_n"),
            F.col("b_on_sum").alias("on_sum"),
            F.col("b_late_n").alias("late_n"),
            F.col("b_late_sum").alias("late_sum"),
            F.lit(False).alias("on_time_done"),
            F.lit(0).cast("bigint").alias("on_n0"),
            F.lit(0).cast("bigint").alias("on_sum0"),
            F.lit(0).cast("bigint").alias("late_n0"),
            F.lit(0).cast("bigint").alias("late_sum0"),
        )
    else:
        old = state.select(
            *TEAM_KEY,
            F.col("window_end").alias("o_end"),
            F.col("on_n").alias("on_n0"),
            F.col("on_sum").alias("on_sum0"),
            F.col("late_n").alias("late_n0"),
            F.col("late_sum").alias("late_sum0"),
            F.col("on_time_done").alias("o_done"),
        )
        zero = F.lit(0).cast("bigint")
        joined = old.join(batch, TEAM_KEY, "full_outer")
        merged = joined.select(
            *TEAM_KEY,
            F.coalesce("window_end", "o_end").alias("window_end"),
            (F.coalesce("on_n0", zero) + F.coalesce("b_on_n", zero)).alias("on_n"),
            (F.coalesce("on_sum0", zero) + F.coalesce("b_on_sum", zero)).alias("on_sum"),
            (F.coalesce("late_n0", zero) + F.coalesce("b_late_n", zero)).alias("late_n"),
            (F.coalesce("late_sum0", zero) + F.coalesce("b_late_sum", zero)).alias("late_sum"),
            F.coalesce("o_done", F.lit(False)).alias("on_time_done"),
            F.coalesce("on_n0", zero).alias("on_n0"),
            F.coalesce("on_sum0", zero).alias("on_sum0"),
            F.coalesce("late_n0", zero).alias("late_n0"),
            F.coalesce("late_sum0", zero).alias("late_sum0"),
        )

    merged = materialize(merged)  # one row per team and window, which panes and state use several times

    # One scan numbers on-time and late events separately: status is part of the key.
    # A late event's running total starts from every on-time event of its window.
    offsets = merged.select(
        *TEAM_KEY,
        F.explode(
            F.array(
                F.struct(F.lit(ON_TIME).alias("status"), F.col("on_n0").alias("n0"), F.col("on_sum0").alias("sum0")),
                F.struct(
                    F.lit(LATE).alias("status"),
                    F.col("late_n0").alias("n0"),
                    (F.col("on_sum") + F.col("late_sum0")).alias("sum0"),
                ),
            )
        ).alias("o"),
        F.col("on_n").alias("_on_total"),
    ).select(*TEAM_KEY, "o.*", "_on_total")
    kept = classified.filter(F.col("status") != DROPPED)
    scanned = running_totals(kept, [*TEAM_KEY, "status"], arrival.chunk, arrival.order, "score", offsets)
    every = F.when(F.col("status") == ON_TIME, early_every).otherwise(late_every)
    fired = scanned.filter(F.col("_n") % every == 0).join(offsets.select(*TEAM_KEY, "status", "_on_total"), [*TEAM_KEY, "status"])
    on_time_slots = F.floor(F.col("_on_total") / early_every) + F.when(F.col("_on_total") > 0, 1).otherwise(0)
    count_panes = fired.select(
        *TEAM_KEY,
        F.when(F.col("status") == ON_TIME, F.lit("EARLY")).otherwise(F.lit("LATE")).alias("timing"),
        F.when(F.col("status") == ON_TIME, F.col("_n") / early_every - 1)
        .otherwise(on_time_slots + F.col("_n") / late_every - 1)
        .cast("bigint")
        .alias("pane_index"),
        F.col("_run").alias("total_score"),
    )

    closing = ~F.col("on_time_done") & (F.col("on_n") > 0)
    if not close_all:
        closing = closing & (F.unix_micros(clock_end) >= F.unix_micros("window_end"))
    on_time_panes = merged.filter(closing).select(
        *TEAM_KEY,
        F.lit("ON_TIME").alias("timing"),
        F.floor(F.col("on_n") / early_every).cast("bigint").alias("pane_index"),
        F.col("on_sum").alias("total_score"),
    )
    new_state = merged.select(
        *TEAM_KEY,
        "window_end",
        "on_n",
        "on_sum",
        "late_n",
        "late_sum",
        (F.col("on_time_done") | closing).alias("on_time_done"),
    )
    panes = count_panes.unionByName(on_time_panes)
    return TeamPanes(panes, new_state, classified)


def prune_team_state(state: DataFrame, clock: Column, lateness_minutes: int) -> DataFrame:
    """Drop windows that can take no more events: those past their allowed lateness."""
    expired = F.unix_micros(clock) >= F.unix_micros("window_end") + F.lit(lateness_minutes * 60_000_000)
    return state.filter(~expired | clock.isNull())


def user_panes(events: DataFrame, arrival: Arrival, every: int = 10, state: DataFrame | None = None) -> DataFrame:
    """A user's running total at every ``every``-th event in arrival order: user, pane_index, total_score.

    The events are read more than once. ``state`` carries the users (user, n, total, panes) of earlier
    input: how many events they had, their total, and the panes they had beside those of events.
    """
    offsets = None if state is None else state.select("user", F.col("n").alias("n0"), F.col("total").alias("sum0"))
    running = running_totals(events, ["user"], arrival.chunk, arrival.order, "score", offsets)
    fired = running.filter(F.col("_n") % every == 0)
    more = F.lit(0)
    if state is not None:
        fired, more = fired.join(state.filter("panes > 0").select("user", "panes"), "user", "left"), F.coalesce("panes", F.lit(0))
    return fired.select("user", (F.col("_n") / every - 1 + more).cast("bigint").alias("pane_index"), F.col("_run").alias("total_score"))
