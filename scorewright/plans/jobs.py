"""Batch jobs: the user score report, the hourly team score table and run requests.

Each job reads every landed line, sets aside and counts the lines that do not parse,
and writes its output: text report lines for users, appended rows for the team table.
The parse-error count is collected with ``observe`` during the job's own scan, so
counting costs no extra pass over the input.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.timefmt import (
    DEFAULT_START_MIN,
    DEFAULT_STOP_MIN,
    DEFAULT_WINDOW_MINUTES,
    minute_bound,
    parse_minute_bound,
    processing_time_label,
    window_label,
    window_start,
)
from scorewright.functions.parsing import parse_lines
from scorewright.session import materialize, work_dir
from scorewright.sources import sinks, tables
from scorewright.sources.tables import read_text_lines

USER_REPORT_FORMAT = "user: %s, total_score: %d"


@dataclass
class JobRun:
    """What a batch job wrote, and how many input lines it rejected."""

    output: str
    parse_errors: int | None


def _observed_events(lines: DataFrame, line: str, keep: list[str], name: str) -> tuple[DataFrame, Observation]:
    """Valid events plus an observation that counts rejected lines during the same scan."""
    obs = Observation(name)
    parsed = parse_lines(lines, line, keep).observe(obs, F.count_if(~F.col("valid")).alias("parse_errors"))
    return parsed.filter("valid").select(*keep, "user", "team", "score", "event_time"), obs


def user_report_lines(events: DataFrame) -> DataFrame:
    """``user: <user>, total_score: <n>`` per user, summed over all teams and times."""
    totals = events.groupBy("user").agg(F.sum("score").alias("total_score"))
    return totals.select(F.format_string(USER_REPORT_FORMAT, "user", "total_score").alias("value"))


def run_user_score(spark: SparkSession, lines: DataFrame, output: str, parsed: tuple[DataFrame, Observation] | None = None) -> JobRun:
    """All-time total per user from every landed line, written as text report lines.

    ``parsed`` has the events of the lines and their observation, if the lines were parsed before.
    """
    events, obs = parsed or _observed_events(lines, "line", [], "user_score")
    sinks.write_text(user_report_lines(events), output)
    return JobRun(output, obs.get.get("parse_errors"))


def user_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the user score report over the landed lines and return the lines written."""
    out = work_dir(spark, "user_score")
    run_user_score(spark, tables.score_lines(spark, folder), out)
    return spark.read.text(out)


def _between(start_min: str, stop_min: str) -> Column:
    """Whether an event is strictly between two minute bounds; a malformed bound raises."""
    start = parse_minute_bound(start_min)
    stop = parse_minute_bound(stop_min)
    return (F.col("event_time") > F.lit(start)) & (F.col("event_time") < F.lit(stop))


def hourly_team_scores(
    events: DataFrame,
    start_min: str = DEFAULT_START_MIN,
    stop_min: str = DEFAULT_STOP_MIN,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
) -> DataFrame:
    """Team totals per epoch-aligned window for events strictly between two minute bounds.

    Bounds are checked before the job starts; a malformed one raises. Events exactly on a
    bound are dropped, and edge windows are partial: windows align to the epoch, not to
    the start bound.
    """
    between = _between(start_min, stop_min)
    if window_minutes <= 0:
        raise ValueError("window_minutes must be positive")
    kept = events.filter(between)
    return (
        kept.groupBy("team", window_start(F.col("event_time"), window_minutes).alias("ws"))
        .agg(F.sum("score").alias("total_score"))
        .select("team", "total_score", window_label(F.col("ws")).alias("window_start"))
    )


def run_hourly_team_score(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    start_min: str = DEFAULT_START_MIN,
    stop_min: str = DEFAULT_STOP_MIN,
    window_minutes: int = DEFAULT_WINDOW_MINUTES,
    parsed: tuple[DataFrame, Observation] | None = None,
) -> JobRun:
    """Append one run's team totals to the team table at ``table`` (created if missing).

    ``parsed`` is as in :func:`run_user_score`.
    """
    events, obs = parsed or _observed_events(lines, "line", [], "hourly_team_score")
    rows = hourly_team_scores(events, start_min, stop_min, window_minutes)
    sinks.append_table(rows, table, sinks.TEAM_TABLE_SCHEMA)
    return JobRun(table, obs.get.get("parse_errors"))


def hourly_team_score_job(
    spark: SparkSession,
    folder: str,
    start_min: str = "2025-06-04-06-30",
    stop_min: str = "2025-06-11-18-45",
    window_minutes: int = 60,
) -> DataFrame:
    """Run the hourly team job into a fresh team table and return the rows it appended."""
    table = work_dir(spark, "team_table")
    run_hourly_team_score(spark, tables.score_lines(spark, folder), table, start_min, stop_min, window_minutes)
    return spark.read.parquet(table)


def hourly_team_score_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly team job with its default bounds (1970 to 2100, exclusive) and window."""
    return hourly_team_score_job(spark, folder, DEFAULT_START_MIN, DEFAULT_STOP_MIN, DEFAULT_WINDOW_MINUTES)


def team_rank_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams within each 60-minute window by total: ties share a rank, the next skips."""
    rows = hourly_team_scores(_events(spark, folder))
    order = Window.partitionBy("window_start").orderBy(F.col("total_score").desc())
    return rows.select("window_start", "team", "total_score", F.rank().over(order).cast("int").alias("rank"))


def team_score_rows_with_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly team rows as the streaming team table formats them, with the processing time."""
    rows = hourly_team_scores(_events(spark, folder))
    return rows.select("team", "total_score", "window_start", processing_time_label().alias("processing_time"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.score_lines(spark, folder)
    return parse_lines(lines, "line", []).filter("valid")


def request_bounds(requests: DataFrame) -> DataFrame:
    """Per run request: valid, start_time, stop_time and window_minutes, defaults applied.

    A bound must be ``year-month-day-hour-minute`` (four-digit year, one- or two-digit
    fields, single dashes, nothing around it) naming a real UTC minute; the window must
    be positive. An invalid request gets NULL bounds and window.
    """
    start = minute_bound(F.coalesce("start_min", F.lit(DEFAULT_START_MIN)))
    stop = minute_bound(F.coalesce("stop_min", F.lit(DEFAULT_STOP_MIN)))
    window = F.coalesce(F.col("window_duration"), F.lit(DEFAULT_WINDOW_MINUTES)).cast("int")
    valid = start.isNotNull() & stop.isNotNull() & (window > 0)
    return requests.select(
        "request_id",
        F.col("table_name"),
        valid.alias("valid"),
        F.when(valid, start).alias("start_time"),
        F.when(valid, stop).alias("stop_time"),
        F.when(valid, window).alias("window_minutes"),
    )


def run_request_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each run request's parsed bounds and window, and whether the job would accept it."""
    return request_bounds(tables.run_requests(spark, folder)).drop("table_name")


def request_team_scores(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Team window totals for every valid run request, each with its own bounds and window.

    Events are first reduced to one row per (team, minute), keeping apart the events that
    fall exactly on the minute, since bounds are exclusive minute marks. That table is
    bounded by teams times minutes, whatever the event volume. Requests are spread over
    the UTC days they cover and joined on the day, an equi-join instead of a range join,
    then filtered to their exact minutes.
    """
    minute = window_start(F.col("event_time"), 1)
    on_mark = F.col("event_time") == minute
    minutes = events.groupBy("team", minute.alias("m")).agg(
        F.coalesce(F.sum(F.when(on_mark, F.col("score"))), F.lit(0)).alias("at_sum"),
        F.count_if(on_mark).alias("at_n"),
        F.coalesce(F.sum(F.when(~on_mark, F.col("score"))), F.lit(0)).alias("in_sum"),
        F.count_if(~on_mark).alias("in_n"),
    )
    minutes = minutes.withColumn("day", window_start(F.col("m"), 1440))
    days = F.sequence(window_start(F.col("start_time"), 1440), F.col("stop_time"), F.expr("INTERVAL 1 DAY"))
    spans = (
        requests.filter("valid AND start_time < stop_time")
        .select("request_id", "start_time", "stop_time", "window_minutes", F.explode(days).alias("day"))
    )
    matched = minutes.join(spans, "day").filter((F.col("m") >= F.col("start_time")) & (F.col("m") < F.col("stop_time")))
    after_start = F.col("m") > F.col("start_time")
    kept = matched.select(
        "request_id",
        "team",
        window_start(F.col("m"), F.col("window_minutes")).alias("ws"),
        (F.col("in_sum") + F.when(after_start, F.col("at_sum")).otherwise(0)).alias("s"),
        (F.col("in_n") + F.when(after_start, F.col("at_n")).otherwise(0)).alias("n"),
    )
    return (
        kept.groupBy("request_id", "team", "ws")
        .agg(F.sum("s").alias("total_score"), F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
        .select("request_id", "team", window_label(F.col("ws")).alias("window_start"), "total_score")
    )


def run_requested_reports(spark: SparkSession, lines: DataFrame, requests: DataFrame, tables_root: str) -> DataFrame:
    """Run every valid request and append its rows to the table it names, a folder in ``tables_root``.

    Requests without a table name go to ``leader_board``. All requests share one pass over the lines.
    Returns all rows written, with their request.
    """
    bounds = request_bounds(requests).withColumn("table_name", F.coalesce("table_name", F.lit("leader_board")))
    rows = request_team_scores(parse_lines(lines, "line", []).filter("valid"), bounds)
    targeted = materialize(rows.join(bounds.select("request_id", "table_name"), "request_id"))
    for target in bounds.filter("valid").select("table_name").distinct().collect():  # as many as there are requests at most
        sinks.append_table(targeted.filter(F.col("table_name") == target.table_name), os.path.join(tables_root, target.table_name), sinks.TEAM_TABLE_SCHEMA)
    return targeted.select("request_id", "team", "window_start", "total_score")


def hourly_team_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly team job run once per valid run request; rows tagged by request id."""
    root = work_dir(spark, "requested_tables")
    return run_requested_reports(spark, tables.score_lines(spark, folder), tables.run_requests(spark, folder), root)


def run_ingest_lines(spark: SparkSession, lines: DataFrame, root: str) -> JobRun:
    """Validate landed lines in one pass into a typed events table and a quarantine table.

    Both are partitions of one write (``kind=events`` and ``kind=rejects``) so the input
    is scanned once; the parse-error count is observed during that write and recorded
    as ``parse_errors.json`` beside them.
    """
    obs = Observation("ingest_lines")
    parsed = parse_lines(lines, "line", ["path", "line_no", "line"]).observe(
        obs, F.count_if(~F.col("valid")).alias("parse_errors")
    )
    out = parsed.select(
        "path",
        "line_no",
        "user",
        "team",
        "score",
        "event_time",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        F.when(F.col("valid"), F.lit("events")).otherwise(F.lit("rejects")).alias("kind"),
    )
    out.write.mode("errorifexists").partitionBy("kind").parquet(os.path.join(root, "lines"))
    errors = obs.get.get("parse_errors")
    spark.createDataFrame([(errors,)], "parse_errors BIGINT").coalesce(1).write.json(os.path.join(root, "parse_errors"))
    return JobRun(root, errors)


def ingested_events(spark: SparkSession, root: str) -> DataFrame:
    """The typed events table written by :func:`run_ingest_lines`."""
    return spark.read.parquet(os.path.join(root, "lines")).filter("kind = 'events'").select(
        "path", "line_no", "user", "team", "score", "event_time"
    )


def ingested_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written by :func:`run_ingest_lines`."""
    return spark.read.parquet(os.path.join(root, "lines")).filter("kind = 'rejects'").select("path", "line_no", "line")


def recorded_parse_errors(spark: SparkSession, root: str) -> int:
    row = spark.read.json(os.path.join(root, "parse_errors")).first()
    return int(row["parse_errors"]) if row else 0


def ingest_score_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed lines into events and quarantine tables; return the events table."""
    root = work_dir(spark, "ingest_lines")
    run_ingest_lines(spark, tables.score_lines(spark, folder), root)
    return ingested_events(spark, root)


LANDED_AGAIN = r"(-retry)+\.csv\z"


def lines_without_retries(lines: DataFrame) -> DataFrame:
    """Lines (path, line) as (file, line), where several landings of a file count once.

    A path ending in ``-retry.csv`` is another landing of the file without that mark. A line counts
    as often as in the landing that has it most, so a partial or a longer copy loses nothing. Only
    the lines of files that landed several times are grouped; all others pass as they are.
    """
    file = F.regexp_replace("path", LANDED_AGAIN, ".csv")
    several = lines.select("path").distinct().groupBy(file.alias("file")).agg(F.count(F.lit(1)).alias("landings")).filter("landings > 1")
    named = lines.select(file.alias("file"), "path", "line")
    per_landing = named.join(several, "file", "left_semi").groupBy("file", "line", "path").agg(F.count(F.lit(1)).alias("n"))
    most = per_landing.groupBy("file", "line").agg(F.max("n").cast("int").alias("n"))
    merged = most.select("file", "line", F.explode(F.sequence(F.lit(1), "n"))).select("file", "line")
    return named.join(several, "file", "left_anti").select("file", "line").union(merged)


def run_events_without_retries(lines: DataFrame, table: str) -> JobRun:
    """Write the typed events of all files, each landed file once, to a new table."""
    events, obs = _observed_events(lines_without_retries(lines), "line", ["file"], "events_without_retries")
    events.write.parquet(table)
    return JobRun(table, obs.get.get("parse_errors"))


def events_without_retries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events in which files that landed twice count once."""
    run = run_events_without_retries(tables.score_lines(spark, folder), work_dir(spark, "events_without_retries"))
    return spark.read.parquet(run.output)


def merged_team_table(history: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The team table after new totals came in, and the rows it can't take.

    History rows that a re-run repeated in full count once, and a new total is added to the one that
    the table has. If rows of a team's window disagree on the total, it has no row in the table. Its
    history rows and new row are in the second result, with ``source`` history or new.
    """
    key = ["team", "window_start"]
    rows = history.select(*key, "total_score").distinct().withColumn("source", F.lit("history"))
    rows = rows.unionByName(new.select(*key, "total_score", F.lit("new").alias("source")))
    disagree = rows.groupBy(*key).agg(F.count_if(F.col("source") == "history").alias("totals"), F.sum("total_score").alias("total_score"))
    merged = disagree.filter("totals < 2").select("team", "total_score", "window_start")
    return merged, rows.join(disagree.filter("totals > 1"), key, "left_semi").select("team", "total_score", "window_start", "source")


def run_team_table_merge(spark: SparkSession, lines: DataFrame, table: str, conflicts: str) -> JobRun:
    """Add the hourly totals of ``lines`` to the team table at ``table`` and replace its content.

    Team windows whose rows disagree leave the table and go to ``conflicts``.
    """
    events, obs = _observed_events(lines, "line", [], "team_table_merge")
    new = materialize(hourly_team_scores(events))
    merged, disagreeing = merged_team_table(sinks.replaced_table(spark, table), new)
    disagreeing.write.mode("append").parquet(conflicts)
    sinks.replace_table(merged, table)
    return JobRun(table, obs.get.get("parse_errors"))


def summed_events(events: DataFrame) -> DataFrame:
    """Events added up in one pass: a row per user, with no ``hour``, and a row per team and hour.

    ``name`` is the user or the team. Both reports have the same totals over these rows as over the
    events. Team rows hold only events between the default bounds of the team report, with the latest
    time among them.
    """
    hour, no_time = window_start(F.col("event_time"), DEFAULT_WINDOW_MINUTES), F.lit(None).cast("timestamp")
    of_user = F.struct(F.col("user").alias("name"), no_time.alias("hour"), no_time.alias("event_time"), "score")
    of_team = F.struct(F.col("team").alias("name"), hour.alias("hour"), "event_time", "score")
    rows = events.select(F.inline(F.array(of_user, of_team)))
    kept = rows.filter(F.col("hour").isNull() | _between(DEFAULT_START_MIN, DEFAULT_STOP_MIN))
    return kept.groupBy("name", "hour").agg(F.sum("score").alias("score"), F.max("event_time").alias("event_time"))


def run_text_reports(spark: SparkSession, pattern: str, report: str, team_table: str) -> JobRun:
    """Both reports from the raw CSV files that match ``pattern``: the user report as text files at
    ``report``, and the hourly team rows appended to ``team_table``. The lines are parsed once for both."""
    lines = read_text_lines(spark, pattern)
    events, obs = _observed_events(lines, "line", [], "text_reports")
    sums = materialize(summed_events(events))
    users = sums.filter("hour IS NULL").withColumnRenamed("name", "user")
    teams = sums.filter("hour IS NOT NULL").withColumnRenamed("name", "team")
    run = run_user_score(spark, lines, report, parsed=(users, obs))
    run_hourly_team_score(spark, lines, team_table, parsed=(teams, obs))
    return run


def team_total_versions(events: DataFrame) -> DataFrame:
    """Every version of the hourly team totals of ``events`` (team, score, event_time, known_on).

    A total starts on the first day that an event of its window is known. It has a new version on each
    later day that changes it, and the old one is valid until then.
    """
    key = ["team", "window_start"]
    by_day = Window.partitionBy(*key).orderBy("valid_from")
    daily = events.groupBy("team", window_start(F.col("event_time"), 60).alias("window_start"), F.col("known_on").alias("valid_from")).agg(F.sum("score").alias("added"))
    totals = daily.withColumn("total_score", F.sum("added").over(by_day))
    changed = totals.withColumn("before", F.lag("total_score").over(by_day)).filter("before IS NULL OR before <> total_score")
    return changed.select("team", window_label(F.col("window_start")).alias("window_start"), "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "total_score")


def team_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all versions of the hourly team totals as files landed, and return them."""
    landed = tables.score_files(spark, folder).select("path", F.to_date("landed_at").alias("known_on"))
    events = parse_lines(tables.score_lines(spark, folder), "line", ["path"]).filter("valid").join(landed, "path")
    table = work_dir(spark, "team_table_versions")
    team_total_versions(events).write.parquet(table)
    return spark.read.parquet(table)


#: Epoch times in this range are seconds: as milliseconds they would fall in early 1970.
SECONDS = (1_000_000_000, 9_999_999_999)


def run_repair(spark: SparkSession, ingested: str, root: str) -> str:
    """Recover events from the tables that :func:`run_ingest_lines` wrote to ``ingested``.

    Quarantined lines are read again with tabs, or else with semicolons, between their fields. Times
    in seconds, in these lines and in those that were valid at once, become milliseconds. Writes
    ``events`` and, for lines that stay invalid, ``quarantine`` under ``root``.
    """
    place = ["path", "line_no"]
    found = [ingested_events(spark, ingested).withColumn("separator_fixed", F.lit(False))]
    rejects = ingested_rejects(spark, ingested)
    for separator in ("\t", ";"):
        parsed = materialize(parse_lines(rejects, "line", [*place, "line"], separator))
        found.append(parsed.filter("valid").drop("valid", "line").withColumn("separator_fixed", F.lit(True)))
        rejects = parsed.filter("NOT valid").select(*place, "line")
    number = F.unix_millis("event_time")
    events = reduce(DataFrame.unionByName, found).withColumn("seconds_fixed", number.between(*SECONDS))
    events = events.withColumn("event_time", F.when(F.col("seconds_fixed"), F.timestamp_millis(number * 1000)).otherwise(F.col("event_time")))
    events.select(*place, "user", "team", "score", "event_time", "separator_fixed", "seconds_fixed").write.parquet(os.path.join(root, "events"))
    rejects.write.parquet(os.path.join(root, "quarantine"))
    return root


def repair_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed lines, repair what can be repaired and return all events."""
    root = work_dir(spark, "repaired")
    run_ingest_lines(spark, tables.score_lines(spark, folder), os.path.join(root, "ingested"))
    return spark.read.parquet(os.path.join(run_repair(spark, os.path.join(root, "ingested"), root), "events"))
