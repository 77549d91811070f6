"""Running aggregates over an ordered key, split into chunks so hot keys stay parallel.

A running count and sum per key (a user, or a team and window) is a prefix scan.
Written as one ``Window.partitionBy(key).orderBy(...)`` it sends each key to one task,
and one key may hold a third of all rows. Here every key with many rows is cut into chunks
of its ordering (a minute of publish time, a landed file, ...); any other key is one chunk:

1. per (key, chunk): count and sum, with a map-side partial aggregate;
2. per key: the totals of all earlier chunks, a window over those small aggregates;
3. per (key, chunk): the local running count and sum, added to the chunk's offset.

Step 3 partitions by (key, chunk), so a hot key is spread over as many tasks as it has
chunks. The chunk column must be monotone in the ordering: rows of an earlier chunk
always come first.

The same idea gives the clock of the streaming leaderboard: for every row, the latest
event time among rows strictly earlier in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task sorts at once; a key with more is cut into chunks.
CROWD = 100_000


def running_totals(
    df: DataFrame,
    keys: list[str],
    chunk: Column,
    order: list[str],
    value: str,
    offsets: DataFrame | None = None,
    crowd: int = CROWD,
) -> DataFrame:
    """Add ``_n`` (1-based position of the row within its key) and ``_run`` (sum of
    ``value`` over the key's rows up to and including this one).

    ``offsets``, if given, has ``keys`` plus ``n0`` and ``sum0``: counts and sums carried
    from earlier input (streaming state), added to every row of that key. Keys with more than
    ``crowd`` rows are cut into chunks. They are sent to all tasks, as there is at most one for
    each ``crowd`` rows of the input.
    """
    crowded = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") > crowd)
    staged = df.join(F.broadcast(crowded), keys, "left")
    staged = staged.withColumn("_chunk", F.when(F.col("_size").isNotNull(), F.array(chunk)).otherwise(F.array())).drop("_size")
    stats = staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cn"), F.sum(value).alias("_cs"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_offsets = stats.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_cs").over(earlier), F.lit(0)).alias("_os"),
    )
    if offsets is not None:
        chunk_offsets = (
            chunk_offsets.join(offsets.select(*keys, "n0", "sum0"), keys, "left")
            .select(
                *keys,
                "_chunk",
                (F.col("_on") + F.coalesce("n0", F.lit(0))).alias("_on"),
                (F.col("_os") + F.coalesce("sum0", F.lit(0))).alias("_os"),
            )
        )
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        staged.join(chunk_offsets, [*keys, "_chunk"])
        .withColumn("_n", F.col("_on") + F.row_number().over(local))
        .withColumn("_run", F.col("_os") + F.sum(value).over(running))
        .drop("_chunk", "_on", "_os")
    )


def prior_max(
    df: DataFrame,
    arrival: list[str],
    chunk: Column,
    value: str,
    name: str,
    start: Column | None = None,
) -> DataFrame:
    """Add column ``name``: the greatest ``value`` among rows that arrived strictly earlier.

    Arrival order is given by the ``arrival`` columns; rows with equal arrival values
    arrived together and do not see each other. ``chunk`` is a coarse function of the
    arrival columns (for example the minute of a publish time). ``start`` is a value seen
    before this input (streaming state), or NULL.

    Two passes: the per-chunk maxima (a small aggregate whose prefix maximum runs over
    one row per chunk), and one window pass partitioned by chunk that ranks arrivals and
    takes the maximum over strictly lower ranks.
    """
    staged = df.withColumn("_chunk", chunk)
    per_chunk = staged.groupBy("_chunk").agg(F.max(value).alias("_cm"))
    # One row per chunk, ordered globally: its size grows with the time span, not the data.
    chunk_prior = per_chunk.select(
        "_chunk", F.max("_cm").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_pc")
    )
    by_arrival = Window.partitionBy("_chunk").orderBy(*arrival)
    earlier = Window.partitionBy("_chunk").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    ranked = staged.withColumn("_r", F.dense_rank().over(by_arrival))
    local = ranked.withColumn("_lm", F.max(value).over(earlier))
    seen = [F.col("_pc"), F.col("_lm")]
    if start is not None:
        seen.append(start)
    return local.join(chunk_prior, "_chunk").withColumn(name, F.greatest(*seen)).drop("_chunk", "_r", "_lm", "_pc")
