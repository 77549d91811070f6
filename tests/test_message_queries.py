"""Leaderboard queries over a small hand-worked message table, and event status by definition.

The messages are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest

from scorewright.operators import panes as P
from scorewright.plans import leaderboard

DAY = dt.datetime(2025, 6, 2)
TEN, ELEVEN, ONE = (f"2025-06-02 {hour}:00:00.000" for hour in (10, 11, 13))


def _at(hour, minute):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Team a fills the window of 10:00 while team b moves the clock; one event of a comes too late."""
    arrivals = [
        [("a", score, _at(10, score)) for score in range(1, 26)],
        [("b", 1, _at(11, 5))],
        [("a", 1, _at(10, 30))] * 20,
        [("a", 1, _at(10, 31))] * 19 + [("b", 1, _at(13, 10))],
        [("a", 1, _at(10, 50))],
    ]
    rows = []
    for number, events in enumerate(arrivals):
        for team, score, time in events:
            ms = int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            rows.append((len(rows) + 1, _at(20, number), f"{team}1,{team},{score},{ms}"))
    path = str(tmp_path_factory.mktemp("tables"))
    table = spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, data STRING")
    table.write.parquet(os.path.join(path, "score_messages.parquet"))
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_early_and_late_panes(spark, folder):
    assert _rows(leaderboard.stream_team_early_panes(spark, folder)) == [("a", TEN, 0, 55), ("a", TEN, 1, 210)]
    assert _rows(leaderboard.stream_team_late_panes(spark, folder)) == [("a", TEN, 0, 345)]


def test_dropped_event_names_the_clock(spark, folder):
    assert _rows(leaderboard.stream_dropped_late_events(spark, folder)) == [(67, "a", _at(10, 50), _at(20, 4), TEN, _at(13, 10))]


def test_late_event_summary(spark, folder):
    assert _rows(leaderboard.stream_late_event_summary(spark, folder)) == [
        ("a", TEN, 25, 39, 1, 1), ("b", ELEVEN, 1, 0, 0, 0), ("b", ONE, 1, 0, 0, 0),
    ]


def test_panes_of_other_windows_and_lateness(spark, folder):
    day = "2025-06-02 00:00:00.000"
    early = [("a", day, "EARLY", k, total) for k, total in enumerate([55, 210, 330, 340, 350, 360])]
    assert _rows(leaderboard.stream_team_panes_daily(spark, folder)) == [*early, ("a", day, "ON_TIME", 6, 365), ("b", day, "ON_TIME", 0, 2)]
    assert _rows(leaderboard.stream_team_panes_zero_lateness(spark, folder)) == [
        ("a", TEN, "EARLY", 0, 55), ("a", TEN, "EARLY", 1, 210), ("a", TEN, "ON_TIME", 2, 325),
        ("b", ELEVEN, "ON_TIME", 0, 1), ("b", ONE, "ON_TIME", 0, 1),
    ]


def test_latest_panes(spark, folder):
    assert _rows(leaderboard.team_window_latest_total(spark, folder)) == [
        ("a", TEN, "LATE", 4, 345), ("b", ELEVEN, "ON_TIME", 1, 1), ("b", ONE, "ON_TIME", 1, 1),
    ]
    assert _rows(leaderboard.user_latest_pane_total(spark, folder)) == [("a1", 6, 360)]


@pytest.mark.parametrize(("window", "lateness", "carried"), [(60, 120, None), (60, 90, _at(9, 30)), (7, 0, None)])
def test_status_by_definition(spark, window, lateness, carried):
    """The clock of an event is the latest event time that arrived strictly earlier."""
    draw = random.Random(window + lateness)
    events = [(i, _at(20, draw.randrange(40)), _at(5, draw.randrange(500))) for i in range(300)]
    expected = {}
    for i, arrived, time in events:
        clock = max([other for _, earlier, other in events if earlier < arrived] + ([carried] if carried else []), default=None)
        minutes = (time - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=1)
        end = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=(minutes // window + 1) * window)
        late, dropped = clock and clock >= end, clock and clock >= end + dt.timedelta(minutes=lateness)
        expected[i] = P.DROPPED if dropped else P.LATE if late else P.ON_TIME
    table = spark.createDataFrame(events, "id INT, publish_time TIMESTAMP, event_time TIMESTAMP")
    start = None
    if carried:
        start = spark.createDataFrame([(carried,)], "t TIMESTAMP").selectExpr("unix_micros(t)").first()[0]
        start = P.F.timestamp_micros(P.F.lit(start))
    got = P.classify(table, P.message_arrival(), window, lateness, start).select("id", "status").collect()
    assert len(got) == len(events) and dict(map(tuple, got)) == expected
