"""Both batch jobs over raw CSV files, judged by what they write.

The event lines are made up for the tests.
"""

import os

import pytest

from scorewright.plans import jobs
from scorewright.sources.tables import read_text_lines

#: 2025-06-02 10:00 UTC in milliseconds.
TEN = 1_748_858_400_000
MINUTE = 60_000


@pytest.fixture
def lines(spark, scratch):
    files = {
        "one.csv": [f"ann,red,5,{TEN}", f"bob,blue,7,{TEN + MINUTE},10:01", "not an event", f'"ann",red,-2,{TEN + 59 * MINUTE}'],
        "two.csv": [f"ann,blue,1,{TEN + 60 * MINUTE}", f"bob,blue,many,{TEN}", ""],
    }
    for name, content in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write("\n".join(content) + "\n")
    return read_text_lines(spark, os.path.join(scratch, "*.csv"))


def test_user_report_of_text_files(spark, lines, scratch):
    run = jobs.run_user_score(spark, lines, os.path.join(scratch, "report"))
    assert sorted(row.value for row in spark.read.text(run.output).collect()) == ["user: ann, total_score: 4", "user: bob, total_score: 7"]
    assert run.parse_errors == 3


def test_team_table_of_text_files(spark, lines, scratch):
    """The start bound is exclusive, so the event at 10:00 sharp is left out; runs append."""
    table = os.path.join(scratch, "teams")
    for _ in range(2):
        run = jobs.run_hourly_team_score(spark, lines, table, "2025-06-02-10-00", "2025-06-02-12-00")
    written = spark.read.parquet(table)
    assert sorted(written.columns) == ["team", "total_score", "window_start"]
    once = [("blue", 1, "2025-06-02 11:00:00.000"), ("blue", 7, "2025-06-02 10:00:00.000"), ("red", -2, "2025-06-02 10:00:00.000")]
    assert sorted(map(tuple, written.select("team", "total_score", "window_start").collect())) == sorted(once * 2)
    assert run.parse_errors == 3


def test_lines_stay_where_they_are_when_few_files_have_a_mark(spark, scratch):
    """The marked files are sent to the lines, whatever size Spark takes them for."""
    with open(os.path.join(scratch, "marked.csv"), "w", encoding="utf-8-sig") as file:
        file.write("a,b\nc,d\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_text_lines(spark, os.path.join(scratch, "*.csv"))
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.line for row in lines.collect()) == ["c,d", "\ufeffa,b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_both_reports_from_one_parse(spark, scratch, monkeypatch):
    """Marked files, repeated first lines, empty lines and times on or outside the default bounds."""
    files = {
        "marked.csv": ("utf-8-sig", [f"ann,red,5,{TEN}", f"ann,red,5,{TEN}", f"bob,red,1,{TEN + 59 * MINUTE}", ""]),
        "plain.csv": ("utf-8", ["ann,red,7,0", f"ann,red,2,{MINUTE}", f"bob,red,{2**62},-1", f"bob,blue,-9,{2**42}", "no event", f"cat,red,1,{TEN}"]),
        "empty.csv": ("utf-8", []),
    }
    for name, (encoding, content) in files.items():
        with open(os.path.join(scratch, name), "w", encoding=encoding) as file:
            file.write("".join(line + "\n" for line in content))
    parses, parse = [], jobs.parse_lines
    monkeypatch.setattr(jobs, "parse_lines", lambda *given: parses.append(given) or parse(*given))
    report, table = (os.path.join(scratch, name) for name in ("report", "teams"))
    run = jobs.run_text_reports(spark, os.path.join(scratch, "*.csv"), report, table)
    assert len(parses) == 1 and run.parse_errors == 2
    totals = {"ann": 14, "\ufeffann": 5, "bob": 2**62 - 8, "cat": 1}
    assert sorted(row.value for row in spark.read.text(report).collect()) == sorted(f"user: {user}, total_score: {n}" for user, n in totals.items())
    rows = spark.read.parquet(table).select("team", "total_score", "window_start").collect()
    assert sorted(map(tuple, rows)) == [("red", 2, "1970-01-01 00:00:00.000"), ("red", 12, "2025-06-02 10:00:00.000")]


def test_lines_of_marked_files_are_scanned_once(spark, scratch):
    for name, encoding in (("marked.csv", "utf-8-sig"), ("plain.csv", "utf-8")):
        with open(os.path.join(scratch, name), "w", encoding=encoding) as file:
            file.write("a,b\na,b\n")
    lines = read_text_lines(spark, os.path.join(scratch, "*.csv"))
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 1
    assert sorted(row.line for row in lines.collect()) == ["a,b", "a,b", "a,b", "\ufeffa,b"]
