"""Batch and streaming readers of the game-score inputs.

The inputs are Parquet tables in one folder (a path taken as an argument):

* ``score_lines``: one row per physical line of a landed CSV file (path, line_no, line).
* ``score_files``: one row per landed file (path, landed_at, ingest_node).
* ``score_messages``: one row per message of the live score topic (message_id, publish_time, data).
* ``run_requests``: requested runs of the hourly team report.
* ``team_score_history``: rows already in the hourly team table.

Raw landed CSV files can also be read directly with :func:`read_text_lines`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.session import ensure_utc, materialize


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; column pruning and filters reach the Parquet scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines."""
    return read_table(spark, folder, "score_lines")


def score_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_files")


def score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages."""
    return read_table(spark, folder, "score_messages")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_requests")


def team_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_score_history")


BYTE_ORDER_MARK = "\ufeff"
#: A list of marked files is sent to all tasks up to this many files, some tens of MB.
FEW_FILES = 100_000
#: Up to this many marked files are named in the filter of a scan, which then opens no others.
FEW_NAMES = 1_000
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of every file matching ``pattern`` as (path, line); no header is skipped.

    A line ends at a line feed, with or without a carriage return before it; any other separator is
    ordinary text. Spark's text reader drops a byte-order mark at the start of a file. Files that
    had one are told by their size, which exceeds that of their lines, and their first line gets it
    back; compressed files don't. The rows have no order, so any line of such a file with the same
    text will do.
    """
    ensure_utc(spark)
    raw = spark.read.option("lineSep", "\n").text(pattern).select(
        F.col("_metadata.file_path").alias("path"),
        "value",
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    lines = raw.select("path", text.alias("line"))
    # Lines and their feeds fill the file, but for a last line without one; a mark adds three bytes.
    unread = F.max("size") - F.sum(F.octet_length("value") + 1)
    sizes = raw.filter(~F.col("path").rlike(COMPRESSED)).groupBy("path").agg(unread.alias("unread"))
    longer = materialize(sizes.filter("unread > 0").select("path"))
    files = longer.count()
    if not files:
        return lines
    to_tasks = F.broadcast if files <= FEW_FILES else lambda table: table
    # Spark sorts all rows to find first lines, so only files with a mark are read for them.
    if files <= FEW_NAMES:
        of_marked = raw.filter(F.col("path").isin([row.path for row in longer.collect()]))
    else:
        of_marked = raw.join(to_tasks(longer), "path", "left_semi")
    in_order = of_marked.withColumns({"line": text, "place": F.monotonically_increasing_id()})
    first = F.min_by("line", F.when(F.col("block") == 0, F.col("place")))
    marked = to_tasks(materialize(in_order.groupBy("path").agg(first.alias("line"))))
    like_first = of_marked.select("path", text.alias("line")).join(marked, ["path", "line"], "left_semi")
    # One row per marked file, kept so that the lines can be used again without another search for it.
    counted = materialize(like_first.groupBy("path", "line").agg(F.count(F.lit(1)).alias("n")))
    copies = counted.select("path", "line", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    restored = copies.select("path", F.when(F.col("copy") == 1, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("line"))
    return lines.join(marked, ["path", "line"], "left_anti").union(restored)
