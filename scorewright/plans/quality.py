"""Data-quality and feed-health reports over the raw inputs.

Repeated lines and republished messages count twice in every total; look-alike names
and multi-team users split or mix totals; device clock skew and delivery delay decide
how much lateness the streaming leaderboard should allow.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewright.functions.timefmt import window_start
from scorewright.operators.ingest import with_parsed
from scorewright.plans.inputs import line_events, message_events
from scorewright.sources import tables


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts (valid or not) occurring in two or more rows, with their row and file counts."""
    return (
        tables.score_lines(spark, folder)
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


def republished_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads carried by two or more message ids, with first and last publish time."""
    return (
        tables.score_messages(spark, folder)
        .groupBy("data")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .filter(F.col("messages") >= 2)
    )


def users_on_several_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose events name two or more teams, with the sorted team list.

    Events are first reduced to distinct (user, team) pairs with counts, so the per-user
    list is built from a handful of pairs, never from the user's events.
    """
    pairs = line_events(spark, folder, ()).groupBy("user", "team").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("user")
        .agg(F.array_sort(F.collect_list("team")).alias("teams"), F.sum("n").alias("events"))
        .filter(F.size("teams") >= 2)
        .select("user", F.size("teams").cast("bigint").alias("team_count"), "teams", "events")
    )


def fold_names(names: pd.Series) -> pd.Series:
    """Strip surrounding white space, NFC-normalise, then apply full Unicode case folding."""
    return names.map(lambda s: unicodedata.normalize("NFC", s.strip()).casefold())


def user_name_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of distinct user names equal after folding (spaces, case, Unicode form).

    Folding needs Unicode normalisation and full case folding, which Spark lacks; it runs
    as an Arrow-batched pandas UDF over distinct names only, never per event.
    """
    names = line_events(spark, folder, ()).groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    folded = names.withColumn("folded", pandas_udf(fold_names, "string")(F.col("user")))
    return (
        folded.groupBy("folded")
        .agg(F.array_sort(F.collect_list("user")).alias("names"), F.sum("n").alias("events"))
        .filter(F.size("names") >= 2)
    )


def clock_skewed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events stamped after the broker accepted them, with the lead in milliseconds."""
    ev = message_events(spark, folder)
    lead_us = F.unix_micros("event_time") - F.unix_micros("publish_time")
    return ev.withColumn("lead_us", lead_us).filter("lead_us > 0").select(
        "message_id",
        "user",
        "event_time",
        "publish_time",
        F.expr("lead_us div 1000").alias("lead_ms"),
    )


def team_table_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Team-table keys written more than once, and how many distinct totals they carry."""
    return (
        tables.team_score_history(spark, folder)
        .groupBy("team", "window_start")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("total_score").alias("distinct_totals"))
        .filter(F.col("rows") >= 2)
    )


def active_users_per_team_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users and events per (team, UTC day)."""
    ev = line_events(spark, folder, ())
    return ev.groupBy("team", F.to_date(window_start(F.col("event_time"), 1440)).alias("day")).agg(
        F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("events")
    )


def approx_active_users_per_team_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (team, UTC day): fixed memory per group,
    no shuffle of distinct pairs."""
    ev = line_events(spark, folder, ())
    return ev.groupBy("team", F.to_date(window_start(F.col("event_time"), 1440)).alias("day")).agg(
        F.approx_count_distinct("user", rsd).alias("users_estimate")
    )


def event_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per team: events and approximate p50, p90, p99 of publish delay in seconds.

    ``percentile_approx`` keeps a bounded sketch per team and merges partial sketches,
    so a hot team costs no more memory than any other.
    """
    ev = message_events(spark, folder, ("publish_time",))
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        ev.groupBy("team")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select(
            "team",
            "events",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def retry_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-landed file (path ending ``-retry.csv``): its original, landing times, line
    counts, how many lines repeat the original word for word at the same line number, and
    the valid score the copy adds a second time to every total.

    Only the retry files' lines and their originals' lines meet, in an equi-join on
    (original path, line number); the rest of the table is filtered out at the scan.
    """
    files = tables.score_files(spark, folder).select("path", "landed_at")
    retries = files.filter(F.col("path").endswith("-retry.csv")).select(
        "path",
        F.regexp_replace("path", r"-retry\.csv$", ".csv").alias("original_path"),
        F.col("landed_at").alias("retry_landed_at"),
    )
    lines = tables.score_lines(spark, folder)
    copy = parsed_copy_lines(lines.join(retries.select("path"), "path", "left_semi"))
    originals = lines.join(retries.select(F.col("original_path").alias("path")), "path", "left_semi")
    matched = copy.join(
        originals.select(F.col("path").alias("original_path"), "line_no", F.col("line").alias("original_line")),
        ["original_path", "line_no"],
        "left",
    )
    per_copy = matched.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == F.col("original_line")).alias("matching_lines"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("score"))), F.lit(0)).alias("repeated_score"),
    )
    original_counts = originals.groupBy(F.col("path").alias("original_path")).agg(
        F.count(F.lit(1)).alias("original_lines")
    )
    zero = F.lit(0).cast("bigint")
    return (
        retries.join(files.select(F.col("path").alias("original_path"), F.col("landed_at").alias("original_landed_at")), "original_path", "left")
        .join(per_copy, "path", "left")
        .join(original_counts, "original_path", "left")
        .select(
            "path",
            "original_path",
            "original_landed_at",
            "retry_landed_at",
            F.coalesce("original_lines", zero).alias("original_lines"),
            F.coalesce("lines", zero).alias("lines"),
            F.coalesce("matching_lines", zero).alias("matching_lines"),
            F.coalesce("repeated_score", zero).alias("repeated_score"),
        )
    )


def parsed_copy_lines(lines: DataFrame) -> DataFrame:
    """Lines of retry copies with their original path and parse."""
    parsed = with_parsed(lines, "line", ["path", "line_no", "line"])
    return parsed.withColumn("original_path", F.regexp_replace("path", r"-retry\.csv$", ".csv"))
