"""Sessions: a key's events split wherever it pauses.

Time is cut into pieces as long as the pause that ends a session. Two events of one piece are
then always closer than that, so a piece never has a split inside, and events can be added up
by key and piece before anything moves. Only these sums, at most one for each key and piece,
are put in order per key. A key with a third of all events is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.timefmt import window_start


def sessions(events: DataFrame, keys: list[str], gap_minutes: int = 30) -> DataFrame:
    """One row per session of ``events`` (``keys``, event_time, score): ``keys``, session_start,
    session_end, events and total_score.

    An event that comes ``gap_minutes`` or more after the one before it starts a new session.
    """
    pieces = events.groupBy(*keys, window_start(F.col("event_time"), gap_minutes).alias("_piece")).agg(
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("score").alias("_score"),
    )
    in_order = Window.partitionBy(*keys).orderBy("_piece")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    split = (pause >= gap_minutes * 60_000_000).cast("bigint")
    numbered = pieces.withColumn("_split", F.coalesce(split, F.lit(0))).withColumn("_session", F.sum("_split").over(in_order))
    return (
        numbered.groupBy(*keys, "_session")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_n").alias("events"),
            F.sum("_score").alias("total_score"),
        )
        .drop("_session")
    )
