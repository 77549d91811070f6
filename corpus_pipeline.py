"""A training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before kept, and is written and read again
before the next, so a lost executor costs at most one stage.

A row without doc_id counts as a document of its own text. Rows that repeat a doc_id with the
same text are copies, of which one stays; with other texts, they are parts of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import decontamination, exact_dedup, mixing, ngram_join, toxicity
from scorewright.llm.text import one_spaced
from scorewright.session import work_dir
from scorewright.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the models find likelier ordinary than toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def _row_id() -> Column:
    """The doc_id or, for a row without one, a number made from its text, above all others."""
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2) + F.lit(1 << 62)
    return F.coalesce("doc_id", made)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = docs.withColumns({"_row_id": _row_id(), "_row_text": F.sha2(one_spaced("text"), 256)})
    copies = exact_dedup.exact_copies(rows.select(F.col("_row_id").alias("doc_id"), "text")).filter("kept")
    kept = copies.select(F.col("doc_id").alias("_row_id"), F.col("text_sha256").alias("_row_text"))
    same = ["_row_id", "_row_text"]
    return rows.join(kept, same, "left_semi").dropDuplicates(same).drop(*same)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that five-word shingles link at a similarity of 0.8."""
    rows = docs.withColumn("_row_id", _row_id())
    groups = ngram_join.similar_groups(rows.select(F.col("_row_id").alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row_id"))
    return rows.join(kept, "_row_id", "left_semi").drop("_row_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a test item."""
    return docs.filter(F.size(decontamination.leaks(spark, read_table(spark, sf_dir, "benchmark"), "text")) == 0)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, with how often and how far each is read."""
    served = mixing.mixed_documents(docs.withColumns({"_own_id": F.col("doc_id"), "doc_id": _row_id()}))
    return served.withColumn("doc_id", F.col("_own_id")).drop("_own_id")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("finish", "doc_id")
