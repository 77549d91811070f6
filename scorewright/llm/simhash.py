"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit for each bit that is set in more than half of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.

Pairs of close fingerprints are found by multi-index hashing. The fingerprint is cut into two
segments. If two fingerprints differ in at most four bits, they differ in at most two bits of one
segment, and then some value lies within one bit of both. So every fingerprint is listed under all
values that are within one bit of either segment, and only those listed together are compared.

Equal fingerprints take part once. Those listed under one value are first compared with the
smallest of them; after that only those not yet connected are. Large groups of those are listed anew by
values of the other segment, so only small ones are compared pair by pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.graph import components
from scorewright.llm.text import only_columns
from scorewright.session import materialize, work_dir
from scorewright.sources.tables import read_table

SEED = 42
#: Bytes of a text that are split into words at a time.
BLOCK = 1 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")
SEGMENT_BITS = 32


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``width`` words joined by single spaces, repeats included; for fewer
    words, of all of them. A long text comes in blocks."""
    carried: list[bytes] = []
    at, done = 0, False
    while at < len(text):
        blank = BLANK.search(text, at + BLOCK)
        end = blank.start() if blank else len(text)
        # On bytes, lower() changes A-Z alone and split() cuts at the six ASCII blanks.
        words = carried + text[at:end].lower().split()
        at = end
        if len(words) >= width:
            joined, done = b" ".join(words), True
            ends = np.cumsum([len(word) + 1 for word in words])
            begins = [0, *ends[:-width].tolist()]
            yield np.array([xxhash.xxh64_intdigest(joined[begin : end - 1], SEED) for begin, end in zip(begins, ends[width - 1 :].tolist(), strict=True)], np.uint64)
        carried = words[-(width - 1) :] if width > 1 else []
    if carried and not done:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), SEED)], np.uint64)


def fingerprint(text: bytes, width: int) -> int:
    """A bit is set if it is in more than half of the shingle hashes; 0 for a text without words."""
    counts, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, width):
        n += len(hashes)
        for at in range(0, len(hashes), 1 << 14):
            some = hashes[at : at + (1 << 14)]
            counts += np.unpackbits(some.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def _fingerprints(width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            found = np.array([fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", width) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])

    return add


def _listed(segments: list[Column], bits: int) -> Column:
    """Every value within one bit of a segment, for all segments; the number of the segment is
    kept above its ``bits``."""
    masks = [0, *(1 << bit for bit in range(bits))]
    return F.array(*(segment.bitwiseXOR(F.lit(mask + (at << bits)).cast("long")) for at, segment in enumerate(segments) for mask in masks))


def _cut(number: Column, bits: int) -> list[Column]:
    """The upper and the lower half of the lowest ``2 * bits`` bits."""
    mask = F.lit((1 << bits) - 1).cast("long")
    return [F.shiftrightunsigned(number, bits).bitwiseAND(mask), number.bitwiseAND(mask)]


def close_links(prints: DataFrame, most: int = 4) -> DataFrame:
    """Enough pairs (a, b) of the distinct ``print`` values to connect all that pairs with at most
    ``most`` differing bits (up to 5) connect."""
    if most > 5:
        raise ValueError("two segments find pairs that differ in at most 5 bits")
    spark = prints.sparkSession
    near = F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= most

    listed = prints.select("print", F.explode(_listed(_cut(F.col("print"), SEGMENT_BITS), SEGMENT_BITS)).alias("key")).repartition("key")
    shared = listed.groupBy("key").agg(F.count("*").alias("n"), F.min("print").alias("hub")).filter("n > 1").drop("n")
    path = work_dir(spark, "listed-prints")
    listed.join(shared, "key").write.parquet(path)
    listed = spark.read.schema("key long, print long, hub long").parquet(path)

    hubs = F.bit_count(F.col("print").bitwiseXOR(F.col("hub"))) <= most
    first = materialize(listed.filter((F.col("print") != F.col("hub")) & hubs).select(F.col("hub").alias("a"), F.col("print").alias("b")).distinct())
    groups = components(first).select(F.col("node").alias("print"), "component")
    grouped = listed.drop("hub").join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    apart = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key", "n")
    # The key holds one segment; the bits of the other tell apart what is listed under it.
    other = F.when(F.col("key") < F.lit(1 << SEGMENT_BITS), _cut(F.col("print"), SEGMENT_BITS)[1]).otherwise(_cut(F.col("print"), SEGMENT_BITS)[0])
    half = SEGMENT_BITS // 2
    # Up to this size, comparing a group as it is takes no more rows than listing it anew.
    parts = F.when(F.col("n") <= 4 * (half + 1), F.array(F.lit(-1).cast("long"))).otherwise(_listed(_cut(other, half), half))
    again = materialize(grouped.join(apart, "key").select("key", "print", "component", F.explode(parts).alias("part")))
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.component") < F.col("y.component"))
    across = again.alias("x").join(again.alias("y"), met & near).select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))
    return first.union(across.distinct())


def fingerprint_groups(docs: DataFrame, width: int = 5, most: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, print (the fingerprint as a signed number)
    and component_id, the smallest doc_id that links lead to, the document's own included.

    Null texts and texts of blanks have fingerprint 0 and are linked like any other. Rows that share
    a doc_id may have several fingerprints, and each keeps the component of its own. A row without
    doc_id belongs to the component of its fingerprint.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = work_dir(docs.sparkSession, "fingerprints")
    only_columns(docs, "doc_id", "text").mapInArrow(_fingerprints(width), f"doc_id {kind}, print long").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    prints = materialize(found.groupBy("print").agg(F.min("doc_id").alias("first")))
    groups = components(materialize(close_links(prints.select("print"), most))).withColumnRenamed("node", "print")
    named = materialize(prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return found.join(named.join(smallest, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most 4 bits."""
    found = fingerprint_groups(read_table(spark, folder, "documents"), width=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
