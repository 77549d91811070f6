"""A six-event example with known totals per user, team, window and pane; window-edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from scorewright.operators import panes as P
from scorewright.operators.ingest import parse_events
from scorewright.plans.jobs import hourly_team_scores, request_bounds, request_team_scores, user_report_lines

SIX_EVENTS = [
    "user1_team1,team1,18,1447686663000,2015-11-16 15:11:03.921",
    "user1_team1,team1,18,1447690263000,2015-11-16 16:11:03.921",
    "user2_team2,team2,2,1447690263000,2015-11-16 16:11:03.955",
    "user3_team3,team3,8,1447690263000,2015-11-16 16:11:03.955",
    "user4_team3,team3,5,1447690263000,2015-11-16 16:11:03.959",
    "user1_team1,team1,14,1447697463000,2015-11-16 18:11:03.955",
]


def _events(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no BIGINT, line STRING")
    return parse_events(df, "line", ["line_no"])


def test_user_score(spark):
    got = {r.value for r in user_report_lines(_events(spark, SIX_EVENTS)).collect()}
    assert got == {
        "user: user1_team1, total_score: 50",
        "user: user2_team2, total_score: 2",
        "user: user3_team3, total_score: 8",
        "user: user4_team3, total_score: 5",
    }


def test_hourly_team_score(spark):
    rows = hourly_team_scores(_events(spark, SIX_EVENTS), "2015-11-16-15-20", "2015-11-16-17-20", 60).collect()
    assert sorted((r.team, r.total_score, r.window_start) for r in rows) == [
        ("team1", 18, "2015-11-16 16:00:00.000"),
        ("team2", 2, "2015-11-16 16:00:00.000"),
        ("team3", 13, "2015-11-16 16:00:00.000"),
    ]


def test_leader_board_teams_and_users(spark):
    ev = _events(spark, SIX_EVENTS)
    teams = P.team_panes(ev, P.event_time_arrival(), 60, 120).panes.collect()
    assert sorted((r.team, r.total_score, r.timing) for r in teams) == [
        ("team1", 14, "ON_TIME"),
        ("team1", 18, "ON_TIME"),
        ("team1", 18, "ON_TIME"),
        ("team2", 2, "ON_TIME"),
        ("team3", 13, "ON_TIME"),
    ]
    assert P.user_panes(ev, P.event_time_arrival()).count() == 0


def _at(ts):
    epoch = dt.datetime(1970, 1, 1)
    return int((ts - epoch).total_seconds() * 1000)


def test_bounds_are_exclusive_and_windows_align_to_the_epoch(spark):
    day = dt.datetime(2025, 6, 4)
    rows = [
        (dt.timedelta(hours=10, minutes=20), 1),
        (dt.timedelta(hours=10, minutes=20, milliseconds=1), 2),
        (dt.timedelta(hours=10, minutes=59, seconds=59, milliseconds=999), 4),
        (dt.timedelta(hours=11), 8),
        (dt.timedelta(hours=12, minutes=19, seconds=59, milliseconds=999), 16),
        (dt.timedelta(hours=12, minutes=20), 32),
    ]
    lines = [f"u,t,{score},{_at(day + off)}" for off, score in rows]
    got = hourly_team_scores(_events(spark, lines), "2025-06-04-10-20", "2025-06-04-12-20", 60).collect()
    assert sorted((r.window_start, r.total_score) for r in got) == [
        ("2025-06-04 10:00:00.000", 6),
        ("2025-06-04 11:00:00.000", 8),
        ("2025-06-04 12:00:00.000", 16),
    ]
    requests = spark.createDataFrame(
        [(1, "2025-6-4-10-20", "2025-06-04-12-20", 60, None), (2, "2025-06-04 10:20", None, 60, None), (3, None, None, 0, None)],
        "request_id BIGINT, start_min STRING, stop_min STRING, window_duration INT, table_name STRING",
    )
    bounds = request_bounds(requests)
    assert [r.valid for r in bounds.orderBy("request_id").collect()] == [True, False, False]
    per_request = request_team_scores(_events(spark, lines), bounds).collect()
    assert sorted((r.request_id, r.window_start, r.total_score) for r in per_request) == [
        (1, "2025-06-04 10:00:00.000", 6),
        (1, "2025-06-04 11:00:00.000", 8),
        (1, "2025-06-04 12:00:00.000", 16),
    ]


def test_request_bounds_defaults_and_calendar(spark):
    requests = spark.createDataFrame(
        [
            (1, None, None, None),
            (2, "2025-02-29-00-00", "2025-03-01-00-00", 60),
            (3, " 2025-06-01-00-00", "2025-06-02-00-00", 60),
            (4, "2025-06-03-00-00", "2025-06-02-00-00", 7),
        ],
        "request_id BIGINT, start_min STRING, stop_min STRING, window_duration INT",
    ).withColumn("table_name", F.lit(None).cast("string"))
    got = {r.request_id: r for r in request_bounds(requests).collect()}
    assert got[1].valid and got[1].window_minutes == 60
    assert got[1].start_time == dt.datetime(1970, 1, 1) and got[1].stop_time == dt.datetime(2100, 1, 1)
    assert not got[2].valid and got[2].start_time is None
    assert not got[3].valid
    assert got[4].valid and got[4].window_minutes == 7
