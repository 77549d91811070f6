"""Exact duplicates of texts, found through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of blanks becomes one space. The
index has one entry per distinct text. Its directory starts as one bucket over all hash
keys and doubles where a bucket holds more keys than its capacity, so buckets stay even
however many texts there are. It is built from the keys alone. Every text is then dealt to
the bucket that owns its range of keys, and compared with the texts there. Copies are folded
into their entry before anything is shuffled, which keeps a text that fills a third of the
corpus from loading one task.

Bytes decide, not hashes: two texts with one key form a chain of two entries in their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.text import one_spaced, only_columns
from scorewright.session import work_dir
from scorewright.sources.tables import read_table

BUCKET_ENTRIES = 1_000_000
#: Bits of a key that choose its cell: at most 65,536 cells, enough for 65 billion texts in
#: buckets within their capacity. Beyond that, buckets grow and results stay the same.
MAX_DEPTH = 16

EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY body) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept,
       sha256(body) AS text_sha256
FROM texts
"""


def directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """(cell, bucket) for every cell of the key space that holds any of ``keys`` (key).

    A cell is the first ``max_depth`` bits of a key. Each cell points to the widest bucket
    around it that holds at most ``capacity`` keys: a bucket over capacity is split in
    two by one more bit of the key until all fit or ``max_depth`` is reached. The directory
    has at most ``2 ** max_depth`` rows at any size of the corpus.
    """
    cells = keys.groupBy(_cell(max_depth)).agg(F.count("*").alias("n"))
    depths = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr(f"shiftright(cell, {max_depth} - depth)"))
    fill = depths.groupBy("depth", "prefix").agg(F.sum("n").alias("fill"), F.collect_list("cell").alias("cells"))
    fits = fill.filter((F.col("fill") <= capacity) | (F.col("depth") == max_depth))
    return (
        fits.select("depth", "prefix", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.min(F.struct("depth", "prefix")).alias("widest"))
        .select("cell", F.format_string("%d-%d", "widest.depth", "widest.prefix").alias("bucket"))
    )


def _cell(max_depth: int):
    return F.shiftrightunsigned("key", 64 - max_depth).cast("int").alias("cell")


def build_index(docs: DataFrame, path: str, capacity: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> tuple[DataFrame, DataFrame]:
    """Write the index of ``docs`` (doc_id, text) under ``path``; return it and the keyed rows.

    The index has one row per distinct text: bucket, key, text_sha256, keep_id (smallest
    doc_id) and group_size (rows with that text). The files are in one folder for each
    bucket, so a later lookup reads only the buckets that its keys fall into. The keyed rows
    have doc_id, key and text_sha256 for each row of ``docs``.
    """
    spark = docs.sparkSession
    texts = only_columns(docs, "doc_id", "text").select("doc_id", one_spaced("text").alias("body"))
    texts = texts.select("doc_id", F.xxhash64("body").alias("key"), "body")
    rows = texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/rows")

    cells = directory(rows.select("key").distinct(), capacity, max_depth)
    dealt = texts.withColumn("cell", _cell(max_depth)).join(F.broadcast(cells), "cell")
    chains = dealt.groupBy("bucket", "key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index = chains.select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size", "bucket")
    index.repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/buckets")
    return spark.read.schema(index.schema).parquet(f"{path}/buckets"), rows


def exact_copies(docs: DataFrame, path: str | None = None, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Null texts equal empty ones. A null doc_id never names the row that stays unless all
    of the group are null. Rows that repeat both doc_id and text are the same document and
    are marked alike. An empty table gives an empty result. Other columns are ignored.

    ``path`` is where the index goes; without it, a new folder in the session's shared
    checkpoint folder. A bucket of it holds at most ``capacity`` distinct texts.
    """
    index, rows = build_index(docs, path or work_dir(docs.sparkSession, "text-index"), capacity)
    repeated = index.filter("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    found = rows.join(repeated, ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(read_table(spark, folder, "documents"))
