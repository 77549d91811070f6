"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order. Serving a document takes
its words, and its virtual finish time is the source's words so far divided by the source's
target. Sorting all documents by that time interleaves the sources in proportion to their
targets from the first document to the last, and cutting at time 1 ends the mix when the
total budget is spent.

A source may be served up to ``max_repeats`` times over; its second pass follows its first.
Running totals are taken inside slices of a source and added up over slices, so that a
source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.text import only_columns, word_count
from scorewright.session import materialize
from scorewright.sources.tables import read_table

SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target) from the words of each source.

    ``weights`` go to the sources in code-point order, null last, and start over when they
    run out. The sources share ``share`` times all words by weight. A target stops at
    ``max_repeats`` times its source's words; what is over goes to the others by weight
    until none is above. The sources that stop are those with the least room for their
    weight, so one pass in that order finds them all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    weighted = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    filled = (
        weighted.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("left_budget", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left_budget") / F.col("left_weight"))
    )
    level = F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(everything)
    target = F.when(level.isNull(), F.col("most")).otherwise(F.least(F.col("most"), level * F.col("weight")))
    return filled.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken, first_finish.

    ``taken`` is how many of its words the mix takes, repeats counted; the document at the
    cut is taken in part, so each source's words meet its target to within one word a pass.
    ``first_finish`` is the virtual time at which its first copy ends.

    Null texts and texts of blanks have no words: they are listed, and nothing is taken.
    A null source is a source. Rows that repeat a doc_id are served one after the other.
    The order depends only on the rows and ``seed``, so reruns agree.
    """
    rows = materialize(
        only_columns(docs, "doc_id", "source", "text").select(
            "doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"), F.xxhash64("text").alias("tie")
        )
    ).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    starts = starts.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    starts = starts.withColumnRenamed("source", "of").withColumnRenamed("slice", "in_slice")

    inside = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size", "tie").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("served", F.sum("size").over(inside))
    queued = queued.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in_slice")))
    begin = F.col("slice_start") + F.col("served") - F.col("size")
    taken = sum((_part(F.round("target").cast("long") - F.col("source_size") * turn - begin) for turn in range(max_repeats)), F.lit(0))
    finish = F.when(F.col("target") > 0, (begin + F.col("size")) / F.col("target"))
    return queued.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("first_finish"))


def _part(room: Column) -> Column:
    """How much of a document fits into ``room`` words."""
    return F.greatest(F.lit(0), F.least(F.col("size"), room))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, each with ``repeats`` (passes that reach it),
    ``taken`` and ``finish``, in the order in which they are served."""
    chosen = mix(docs, **options).filter("taken > 0")
    chosen = chosen.groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max(F.ceil(F.col("taken") / F.col("size"))).alias("repeats"), F.sum("taken").alias("taken"), F.min("first_finish").alias("finish")
    )
    own = docs.drop("taken_id", "repeats", "taken", "finish")
    return own.join(chosen, F.col("doc_id").eqNullSafe(F.col("taken_id"))).drop("taken_id").orderBy("finish", "doc_id")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_finish").repartitionByRange("first_finish").sortWithinPartitions("first_finish", "doc_id")
