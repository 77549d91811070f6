"""Repaired events, versions and audits of totals, and the forecast of returning players."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scorewright.plans import ingest, jobs, leaderboard, players, totals
from scorewright.plans.inputs import line_events
from scorewright.sources import tables

TEN = 1_748_858_400_000  # 2025-06-02 10:00 UTC in milliseconds


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_only_separators_and_seconds_are_repaired(spark, scratch):
    """The lines are made up; the expected values are user, team, separator_fixed and seconds_fixed."""
    script = {
        f"a,b,1,{TEN}": ("a", "b", False, False), f"a,b,1,{TEN // 1000}": ("a", "b", False, True), f"a\tb,c\t1\t{TEN}": ("a", "b,c", True, False),
        f"a;b;1;{TEN // 1000}": ("a", "b", True, True), f'"a\tx"\tb\t1\t{TEN};5': None, f'"a""\tx"\tb\t1\t{TEN}': ('a"\tx', "b", True, False),
        f"a;b\t1;2\t3\t{TEN}": ("a;b", "1;2", True, False), f"a;\tb;\t3;\t{TEN};": ("a", "\tb", True, False), f"x\ty;z\t3\t{TEN}\t;;": ("x", "y;z", True, False), f"a\tb\t5,\t{TEN}": None,
        "a,b,1,999999999": ("a", "b", False, False), "a,b,1,9999999999": ("a", "b", False, True), "a,b,1,10000000000": ("a", "b", False, False), "": None,
    }
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(script)], "path STRING, line_no BIGINT, line STRING")
    jobs.run_ingest_lines(spark, lines, os.path.join(scratch, "ingested"))
    jobs.run_repair(spark, os.path.join(scratch, "ingested"), scratch)
    rows = spark.read.parquet(os.path.join(scratch, "events")).collect()
    assert {r.line_no: (r.user, r.team, r.separator_fixed, r.seconds_fixed) for r in rows} == {i: want for i, want in enumerate(script.values()) if want}
    assert {r.event_time for r in rows if r.line_no < 3} == {dt.datetime(2025, 6, 2, 10)}
    assert {r.line for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()} == {line for line, want in script.items() if not want}


def test_repair_keeps_all_lines(spark, folder):
    repaired = jobs.repair_events_job(spark, folder)
    untouched = repaired.filter("NOT separator_fixed AND NOT seconds_fixed").drop("separator_fixed", "seconds_fixed")
    assert untouched.exceptAll(ingest.parse_score_lines(spark, folder)).isEmpty()
    assert repaired.filter("separator_fixed").count() and repaired.filter("seconds_fixed").count()


def test_versions_of_team_totals(spark, folder):
    landed = {r.path: r.landed_at.date() for r in tables.score_files(spark, folder).collect()}
    added = defaultdict(Counter)
    for r in line_events(spark, folder).collect():
        if r.path in landed:
            hour = r.event_time.replace(minute=0, second=0, microsecond=0).strftime("%Y-%m-%d %H:%M:%S.000")
            added[r.team, hour][landed[r.path]] += r.score
    expected = set()
    for key, days in added.items():
        versions, total = [], 0
        for day in sorted(days):
            total += days[day]
            if not versions or versions[-1][1] != total:
                versions.append((day, total))
        ends = [day for day, _ in versions[1:]] + [None]
        expected |= {(*key, day, end, total) for (day, total), end in zip(versions, ends, strict=True)}
    assert {tuple(r) for r in jobs.team_table_versions_job(spark, folder).collect()} == expected


def test_audit_covers_every_live_total(spark, folder):
    rows = leaderboard.leader_board_audit_job(spark, folder).collect()
    full = {r.user: r.total_score for r in totals.message_user_totals(spark, folder).collect()}
    live = {r.user: r.total_score for r in leaderboard.user_latest_pane_total(spark, folder).collect()}
    assert {r.user: (r.live_total, r.full_total) for r in rows if r.target == "users"} == {user: (live.get(user), total) for user, total in full.items()}
    windows = {(r.team, r.window_start): r.total_score for r in leaderboard.team_window_latest_total(spark, folder).collect()}
    teams = {(r.team, r.window_start): r for r in rows if r.target == "teams"}
    assert windows == {key: r.live_total for key, r in teams.items() if r.live_total is not None}
    assert len(teams) == totals.message_team_hourly_totals(spark, folder).count()
    assert all(r.missing_score == r.full_total - (r.live_total or 0) for r in rows)


def test_forecast_is_better_than_the_base_rate(spark, data_dir):
    folder, today, end = os.path.join(data_dir, "sf0.01"), dt.datetime(2025, 6, 12), dt.datetime(2025, 6, 16)
    events = line_events(spark, folder, ())
    forecast = {r.user: r.return_probability for r in players.returning_players_forecast_job(spark, folder).collect()}
    back = {r.user for r in events.filter((F.col("event_time") >= today) & (F.col("event_time") < end)).select("user").distinct().collect()}
    yes, no = [p for user, p in forecast.items() if user in back], [p for user, p in forecast.items() if user not in back]
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
    error = (sum((1 - p) ** 2 for p in yes) + sum(p**2 for p in no)) / len(forecast)
    share = len(yes) / len(forecast)
    assert better >= 0.75 and error < share * (1 - share), (better, error, share * (1 - share))
    early = players.returning_players(events.filter(F.col("event_time") < today), today.date())
    assert {r.user: pytest.approx(r.return_probability, abs=1e-6) for r in early.collect()} == forecast
