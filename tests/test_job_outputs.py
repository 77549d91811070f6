"""What jobs write and stamp: quarantine, window labels, processing times and requested tables."""

import datetime as dt
import os
from collections import Counter

import pytest

from scorewright.plans import ingest, jobs, leaderboard, totals
from scorewright.plans.inputs import line_events
from scorewright.sources import tables

EPOCH = dt.datetime(1970, 1, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _label(time):
    return (EPOCH + (time - EPOCH) // HOUR * HOUR).strftime("%Y-%m-%d %H:%M:%S.000")


def test_messages_are_events_or_rejects(spark, folder):
    events = {r.message_id for r in ingest.parse_score_messages(spark, folder).collect()}
    messages = tables.score_messages(spark, folder).select("message_id", "publish_time", "data").collect()
    assert _rows(ingest.message_rejects(spark, folder)) == Counter(tuple(r) for r in messages if r.message_id not in events)


def test_windows_hold_their_events(spark, folder):
    rows = totals.event_window_assignment(spark, folder).collect()
    assert len(rows) == line_events(spark, folder).count()
    assert all(r.window_start <= r.event_time < r.window_end == r.window_start + HOUR and r.window_label == _label(r.event_time) for r in rows)


def test_team_rows_carry_their_window_and_the_time_of_the_run(spark, folder):
    expected = Counter()
    for r in line_events(spark, folder, ()).collect():
        expected[r.team, _label(r.event_time)] += r.score
    before = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = jobs.team_score_rows_with_processing_time(spark, folder).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert {(r.team, r.window_start): r.total_score for r in rows} == dict(expected)
    assert all(before <= dt.datetime.strptime(r.processing_time, "%Y-%m-%d %H:%M:%S.000") <= after for r in rows)


def test_ingest_writes_events_rejects_and_their_count(spark, folder, scratch):
    run = jobs.run_ingest_lines(spark, tables.score_lines(spark, folder), scratch)
    assert _rows(jobs.ingested_events(spark, scratch)) == _rows(ingest.parse_score_lines(spark, folder))
    rejects = _rows(jobs.ingested_rejects(spark, scratch))
    assert rejects == _rows(ingest.parse_rejects(spark, folder))
    assert run.parse_errors == jobs.recorded_parse_errors(spark, scratch) == rejects.total() > 0


def test_batch_team_panes_by_definition(spark, folder):
    windows, expected = {}, Counter()
    for r in sorted(line_events(spark, folder, ()).collect(), key=lambda r: (r.event_time, r.score)):
        windows.setdefault((r.team, _label(r.event_time)), []).append(r.score)
    for key, scores in windows.items():
        sums = [("EARLY", sum(scores[:n])) for n in range(10, len(scores) + 1, 10)] + [("ON_TIME", sum(scores))]
        expected.update((*key, timing, i, total) for i, (timing, total) in enumerate(sums))
    assert _rows(leaderboard.team_panes_batch(spark, folder)) == expected


def test_requests_write_to_the_tables_they_name(spark, folder, scratch):
    rows = jobs.run_requested_reports(spark, tables.score_lines(spark, folder), tables.run_requests(spark, folder), scratch).collect()
    targets = {r.request_id: r.table_name or "leader_board" for r in tables.run_requests(spark, folder).collect()}
    for target in set(targets[r.request_id] for r in rows):
        table = spark.read.parquet(os.path.join(scratch, target))
        assert table.columns == ["team", "total_score", "window_start"]
        assert _rows(table) == Counter((r.team, r.total_score, r.window_start) for r in rows if targets[r.request_id] == target)
