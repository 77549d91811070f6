"""Ranks over many rows without sorting them all in one task.

Rows are first reduced to their distinct values, and values are cut into chunks of equal width. As
values are whole numbers, a chunk has a bounded number of them whatever the number of rows. A
value's rank is what the higher chunks hold plus its place within its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 16


def with_rank(df: DataFrame, value: str, name: str, within: list[str] | None = None) -> DataFrame:
    """Add ``name``: 1 plus the number of rows with a strictly greater whole-number ``value``, among
    all rows or among those equal in the ``within`` columns. Equal values share a rank."""
    keys = within or []
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_chunk", F.floor(F.col(value) / CHUNK))
    # One row per chunk: their number grows with the range of values, not with the rows.
    higher = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = counts.groupBy(*keys, "_chunk").agg(F.sum("_n").alias("_cn"))
    chunks = chunks.select(*keys, "_chunk", F.coalesce(F.sum("_cn").over(higher), F.lit(0)).alias("_above"))
    greater = Window.partitionBy(*keys, "_chunk").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("_before", F.coalesce(F.sum("_n").over(greater), F.lit(0))).join(chunks, [*keys, "_chunk"])
    return df.join(ranks.select(*keys, value, (F.col("_above") + F.col("_before") + 1).alias(name)), [*keys, value])
