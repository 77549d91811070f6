"""Count-triggered panes: hand-worked scripts, and a stream cut into micro-batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from scorewright.operators import panes as P
from scorewright.operators.ingest import parse_events
from scorewright.operators.running import running_totals

SCHEMA = "message_id BIGINT, publish_time TIMESTAMP, data STRING"


def _ms(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _user_events(spark, n):
    base = dt.datetime(2025, 6, 2, 10)
    rows = [(i, base + dt.timedelta(seconds=i), i + 1, base + dt.timedelta(seconds=i)) for i in range(n)]
    return spark.createDataFrame(rows, "message_id BIGINT, publish_time TIMESTAMP, score BIGINT, event_time TIMESTAMP").withColumn(
        "user", F.lit("u")
    )


def test_user_panes_every_tenth_event(spark):
    for n, expected in [(9, []), (10, [55]), (25, [55, 210])]:
        got = P.user_panes(_user_events(spark, n), P.message_arrival()).orderBy("pane_index").collect()
        assert [r.total_score for r in got] == expected
        assert [r.pane_index for r in got] == list(range(len(expected)))


def test_running_totals_do_not_depend_on_chunks(spark):
    """One user with most events, cut into minutes or not, after earlier input."""
    rows = spark.range(2000).selectExpr("if(id % 5 = 0, concat('u', id % 7), 'busy') AS user", "id % 13 - 4 AS score", "timestamp_seconds(id * 7919 % 2000) AS publish_time")
    before = spark.createDataFrame([("busy", 3, 100), ("u1", 1, 5)], "user STRING, n0 BIGINT, sum0 BIGINT")
    minute = P.message_arrival().chunk
    whole, cut = (
        sorted(running_totals(rows, ["user"], minute, ["publish_time"], "score", before, crowd).select("user", "publish_time", "_n", "_run").collect())
        for crowd in (5000, 100)
    )
    assert whole == cut and len(cut) == 2000
    assert max(row._n for row in cut if row.user == "busy") == 1603


def _script(spark):
    """Five arrivals: team a fills window 10:00, team b moves the clock."""
    day = dt.datetime(2025, 6, 2)

    def at(h, m):
        return day + dt.timedelta(hours=h, minutes=m)
    batches = [
        [("a", s, at(10, s)) for s in range(1, 26)],
        [("b", 1, at(11, 5))],
        [("a", 1, at(10, 30))] * 20,
        [("a", 1, at(10, 31))] * 19 + [("b", 1, at(13, 10))],
        [("a", 1, at(10, 50))],
    ]
    rows, mid = [], 0
    for b, batch in enumerate(batches):
        for team, score, t in batch:
            mid += 1
            rows.append((mid, at(20, b), f"p{mid},{team},{score},{_ms(t)}"))
    return rows


EXPECTED_A = [("EARLY", 0, 55), ("EARLY", 1, 210), ("ON_TIME", 2, 325), ("LATE", 3, 345)]


def test_team_script_in_batch(spark):
    msgs = spark.createDataFrame(_script(spark), SCHEMA)
    ev = parse_events(msgs, "data", ["message_id", "publish_time"])
    result = P.team_panes(ev, P.message_arrival(), 60, 120)
    got = result.panes.filter("team = 'a'").orderBy("pane_index").collect()
    assert [(r.timing, r.pane_index, r.total_score) for r in got] == EXPECTED_A
    status = {r.status: r.n for r in result.classified.filter("team = 'a'").groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert status == {"on_time": 25, "late": 39, "dropped": 1}


def test_counts_of_windows_are_worked_out_once(spark):
    """Panes and state share the counts, so reading the state adds up no events again."""
    events = parse_events(spark.createDataFrame(_script(spark), SCHEMA), "data", ["message_id", "publish_time"])
    state = P.team_panes(events, P.message_arrival()).state
    assert "Aggregate" not in state._jdf.queryExecution().executedPlan().toString()
    assert {(r.on_n, r.late_n) for r in state.filter("team = 'a' AND on_n > 0").collect()} == {(25, 39)}
