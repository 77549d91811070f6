"""Jobs that merge into a table, count landed files once or read raw text. Event lines are made up."""

import os
from collections import Counter

import duckdb
import pytest

from scorewright.plans import jobs, reference_sql
from scorewright.sources import sinks, tables

TEN = 1_748_858_400_000  # 2025-06-02 10:00 UTC in milliseconds
HOUR = "2025-06-02 10:00:00.000"
TEAM_ROWS = "team STRING, total_score BIGINT, window_start STRING"
MARK = b"\xef\xbb\xbf"


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in ("score_lines", "team_score_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/odd/{table}.parquet')")
    return con


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_events_without_retries_equal_their_sql(spark, data_dir, duck):
    got = _rows(jobs.events_without_retries_job(spark, os.path.join(data_dir, "odd")))
    assert got == Counter(duck.execute(reference_sql.EVENTS_WITHOUT_RETRIES_SQL).fetchall())


def test_a_line_counts_as_in_the_landing_that_has_it_most(spark):
    landings = {
        "a.csv": "xxyz", "a-retry.csv": "xyyw", "a-retry-retry.csv": "", "b-retry.csv": "xx", "c.csv": "xx",
        "d-retry.csv.csv": "x", "d.csv.csv": "x", "e.csv\n": "x", "e-retry.csv\n": "x",
    }
    lines = spark.createDataFrame([(path, line) for path, text in landings.items() for line in text], "path STRING, line STRING")
    expected = {"a.csv": "xxyyzw", "b.csv": "xx", "c.csv": "xx", "d-retry.csv.csv": "x", "d.csv.csv": "x", "e.csv\n": "x", "e-retry.csv\n": "x"}
    assert _rows(jobs.lines_without_retries(lines)) == Counter((file, line) for file, text in expected.items() for line in text)


def test_merged_team_table_equals_its_sql(spark, data_dir, duck, scratch):
    folder, table = os.path.join(data_dir, "odd"), os.path.join(scratch, "teams")
    sinks.replace_table(sinks.project_schema(tables.team_score_history(spark, folder), sinks.TEAM_TABLE_SCHEMA), table)
    run = jobs.run_team_table_merge(spark, tables.score_lines(spark, folder), table, os.path.join(scratch, "conflicts"))
    assert _rows(sinks.replaced_table(spark, table)) == Counter(duck.execute(reference_sql.TEAM_TABLE_MERGE_SQL).fetchall())
    assert run.parse_errors == duck.execute(reference_sql.PARSE_ERROR_COUNT_SQL).fetchone()[0]


def test_conflicting_history_leaves_the_table(spark, scratch):
    history = [("red", 5, HOUR), ("red", 5, HOUR), ("blue", 1, HOUR), ("blue", 2, HOUR), ("Red", 7, HOUR)]
    table, conflicts = os.path.join(scratch, "teams"), os.path.join(scratch, "conflicts")
    sinks.replace_table(spark.createDataFrame(history, TEAM_ROWS), table)
    lines = spark.createDataFrame([(f"u,{team},10,{TEN}",) for team in ("red", "blue", "green")], "line STRING")
    jobs.run_team_table_merge(spark, lines, table, conflicts)
    assert _rows(sinks.replaced_table(spark, table)) == Counter([("red", 15, HOUR), ("Red", 7, HOUR), ("green", 10, HOUR)])
    assert _rows(spark.read.parquet(conflicts)) == Counter([("blue", 1, HOUR, "history"), ("blue", 2, HOUR, "history"), ("blue", 10, HOUR, "new")])


def test_a_crash_while_replacing_leaves_the_old_table(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "teams")
    with pytest.raises(FileNotFoundError):
        sinks.replaced_table(spark, table)
    sinks.replace_table(spark.range(3), table)
    crashing = sinks.replaced_table(spark, table).selectExpr("id", "raise_error('crash') AS more")
    with pytest.raises(Exception, match="crash"):
        sinks.replace_table(crashing, table)
    assert sinks.replaced_table(spark, table).count() == 3
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("crash before the version is named")))
    with pytest.raises(OSError, match="named"):
        sinks.replace_table(spark.range(9), table)
    monkeypatch.undo()
    assert sinks.replaced_table(spark, table).count() == 3
    sinks.replace_table(sinks.replaced_table(spark, table).filter("id > 0"), table)
    assert sinks.replaced_table(spark, table).count() == 2


def test_raw_lines_keep_their_text(spark, scratch):
    files = {
        "a.csv": MARK + b"x,1\r\nx,1\nb\rc\n\xe2\x80\xa8d\r\n\n", "b.csv": MARK + b"y", "c.csv": b"z\n", "d e.csv": MARK + b"\nq", "empty.csv": b"",
    }
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    got = Counter(row.line for row in tables.read_text_lines(spark, os.path.join(scratch, "*.csv")).collect())
    assert got == Counter(["\ufeffx,1", "x,1", "b\rc", "\u2028d", "", "\ufeffy", "z", "\ufeff", "q"])


def test_text_reports_keep_the_mark_in_the_first_name(spark, scratch):
    with open(os.path.join(scratch, "one.csv"), "wb") as file:
        file.write(MARK + f"ann,red,5,{TEN}\r\nann,red,7,{TEN}\nno event\n".encode())
    run = jobs.run_text_reports(spark, os.path.join(scratch, "*.csv"), os.path.join(scratch, "users"), os.path.join(scratch, "teams"))
    assert sorted(row.value for row in spark.read.text(run.output).collect()) == ["user: ann, total_score: 7", "user: \ufeffann, total_score: 5"]
    assert _rows(spark.read.parquet(os.path.join(scratch, "teams"))) == Counter([("red", 12, HOUR)]) and run.parse_errors == 1
