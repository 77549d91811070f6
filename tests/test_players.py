"""Sessions, retention, standings and profiles: against SQL over the tables, and on their edges."""

import datetime as dt
import os

import duckdb
import pytest

from scorewright.operators.ranking import with_rank
from scorewright.operators.sessions import sessions
from scorewright.plans import players, players_sql

PAIRS = {
    "sessions": (players.user_sessions, players_sql.USER_SESSIONS_SQL),
    "retention": (players.user_retention, players_sql.USER_RETENTION_SQL),
    "standings": (players.team_standings_daily, players_sql.TEAM_STANDINGS_DAILY_SQL),
    "profiles": (players.player_profiles_job, players_sql.PLAYER_PROFILES_SQL),
}


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", PAIRS)
def test_reports_equal_their_sql(spark, data_dir, name, table):
    query, sql = PAIRS[name]
    folder = os.path.join(data_dir, table)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW score_lines AS SELECT * FROM read_parquet('{folder}/score_lines.parquet')")
    got = sorted(map(tuple, query(spark, folder).collect()), key=repr)
    assert got and got == sorted(con.execute(sql).fetchall(), key=repr)


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    """Times on both sides of piece borders, a session over midnight and one before 1970."""
    day, minute = dt.datetime(2025, 6, 2), 60
    scripts = {
        "exact": [0, 30 * minute, 60 * minute],
        "just under": [0, 30 * minute - 1, 60 * minute - 2],
        "midnight": [-10 * minute, 5 * minute, 34 * minute],
        "repeats": [7, 7, 7],
        "early": [-(60 * 365 * 24 * 60) * minute, 0],
    }
    rows = [(user, day + dt.timedelta(seconds=second), 1) for user, seconds in scripts.items() for second in reversed(seconds)]
    found = sessions(spark.createDataFrame(rows, "user STRING, event_time TIMESTAMP, score BIGINT"), ["user"]).collect()
    assert sorted((row.user, row.events) for row in found) == [
        ("early", 1), ("early", 1), ("exact", 1), ("exact", 1), ("exact", 1), ("just under", 3), ("midnight", 3), ("repeats", 3),
    ]
    midnight = next(row for row in found if row.user == "midnight")
    assert (midnight.session_start, midnight.session_end) == (day - dt.timedelta(minutes=10), day + dt.timedelta(minutes=34))


def test_ranks_over_several_chunks(spark):
    values = [5, 5, -70_000, 70_000, 70_000, 10**12, 65_536, 65_535, 0, -1]
    rows = [(value, "ab"[i % 2]) for i, value in enumerate(values)]
    df = spark.createDataFrame(rows, "v BIGINT, side STRING")
    assert sorted((row.v, row.place) for row in with_rank(df, "v", "place").collect()) == sorted((v, 1 + sum(w > v for w in values)) for v in values)
    expected = sorted((side, v, 1 + sum(w > v and s == side for w, s in rows)) for v, side in rows)
    assert sorted((row.side, row.v, row.place) for row in with_rank(df, "v", "place", ["side"]).collect()) == expected
