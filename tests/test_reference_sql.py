"""Spark queries against their DuckDB reference SQL on the small and odd tables."""

import math
import os

import duckdb
import pytest

from scorewright.plans import ingest, jobs, leaderboard, quality, reference_sql as R, totals

TABLES = ["score_lines", "score_files", "score_messages", "run_requests", "team_score_history"]

PAIRS = {
    "parse_score_lines": (ingest.parse_score_lines, R.PARSE_SCORE_LINES_SQL),
    "parse_rejects": (ingest.parse_rejects, R.PARSE_REJECTS_SQL),
    "parse_error_count": (ingest.parse_error_count, R.PARSE_ERROR_COUNT_SQL),
    "parse_score_messages": (ingest.parse_score_messages, R.PARSE_SCORE_MESSAGES_SQL),
    "message_parse_error_count": (ingest.message_parse_error_count, R.MESSAGE_PARSE_ERROR_COUNT_SQL),
    "message_reject_rate_hourly": (ingest.message_reject_rate_hourly, R.MESSAGE_REJECT_RATE_HOURLY_SQL),
    "file_parse_summary": (ingest.file_parse_summary, R.FILE_PARSE_SUMMARY_SQL),
    "user_totals": (totals.user_totals, R.USER_TOTALS_SQL),
    "team_totals": (totals.team_totals, R.TEAM_TOTALS_SQL),
    "user_team_totals": (totals.user_team_totals, R.USER_TEAM_TOTALS_SQL),
    "team_totals_7min": (totals.team_totals_7min, R.TEAM_TOTALS_7MIN_SQL),
    "team_daily_totals": (totals.team_daily_totals, R.TEAM_DAILY_TOTALS_SQL),
    "user_hourly_totals": (totals.user_hourly_totals, R.USER_HOURLY_TOTALS_SQL),
    "message_user_totals": (totals.message_user_totals, R.MESSAGE_USER_TOTALS_SQL),
    "message_team_hourly_totals": (totals.message_team_hourly_totals, R.MESSAGE_TEAM_HOURLY_TOTALS_SQL),
    "top_users": (totals.top_users, R.TOP_USERS_SQL),
    "time_range_filter": (totals.time_range_filter, R.TIME_RANGE_FILTER_SQL),
    "user_score_daily_landed": (totals.user_score_daily_landed, R.USER_SCORE_DAILY_LANDED_SQL),
    "hourly_team_score_job": (jobs.hourly_team_score_job, R.HOURLY_TEAM_SCORE_JOB_SQL),
    "hourly_team_score_all_time": (jobs.hourly_team_score_all_time, R.HOURLY_TEAM_SCORE_ALL_TIME_SQL),
    "team_rank_per_hour": (jobs.team_rank_per_hour, R.TEAM_RANK_PER_HOUR_SQL),
    "duplicate_lines": (quality.duplicate_lines, R.DUPLICATE_LINES_SQL),
    "republished_messages": (quality.republished_messages, R.REPUBLISHED_MESSAGES_SQL),
    "team_table_duplicates": (quality.team_table_duplicates, R.TEAM_TABLE_DUPLICATES_SQL),
    "retry_copies": (quality.retry_copies, R.RETRY_COPIES_SQL),
    "active_users_per_team_day": (quality.active_users_per_team_day, R.ACTIVE_USERS_PER_TEAM_DAY_SQL),
    "clock_skewed_messages": (quality.clock_skewed_messages, R.CLOCK_SKEWED_MESSAGES_SQL),
    "user_panes_batch": (leaderboard.user_panes_batch, R.USER_PANES_BATCH_SQL),
    "stream_user_score_changelog": (leaderboard.stream_user_score_changelog, R.STREAM_USER_SCORE_CHANGELOG_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, duck, name):
    query, sql = PAIRS[name]
    df = query(spark, folder)
    got = _rows(df.collect())
    expected = _rows(duck.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
