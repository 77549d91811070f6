"""Near-duplicate documents: those whose sets of word shingles reach a Jaccard similarity.

The join finds every such pair without comparing all documents:

* Shingles that many documents share are put last in each set. Two similar sets then meet
  in their first few shingles, the prefix, and the prefixes are joined shingle by shingle.
* A pair is dropped early when the sizes differ too much (length filter), when too little is
  left after the common shingle (positional filter), or when bitmaps of the sets differ in
  too many bits to share enough of the rest (suffix filter). No filter drops a true pair.
* What is left is verified once per pair on the whole sets.

Documents with equal sets are one class and take part once. The classes of each prefix
shingle are first compared with the smallest of them; after that only classes that are not
yet connected are, so a large group of near copies isn't spelled out pair by pair.

How common a shingle is comes from counts of all documents in a fixed number of cells. They
only order the sets, so cells shared by chance cost time and never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.graph import components
from scorewright.llm.shingles import arrays, mix_bits, shingle_set, to_lists, utf8
from scorewright.llm.text import only_columns
from scorewright.session import materialize, work_dir
from scorewright.sources.tables import read_table

CELLS = 16
BITMAP_WORDS = 8


def _count_cells(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held, n = np.zeros(1 << CELLS, np.int64), [], 0
        for batch in batches:
            for text in utf8(batch.column("text")):
                held.append((shingle_set(text, width) >> np.uint64(64 - CELLS)).astype(np.int64))
                n += len(held[-1])
                if n > len(cells) * 16:
                    cells += np.bincount(np.concatenate(held), minlength=len(cells))
                    held, n = [], 0
        if held:
            cells += np.bincount(np.concatenate(held), minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    return count


def _common_cells(texts: DataFrame, width: int) -> np.ndarray:
    """For each cell, by how much it exceeds what chance gives it; 0 for most."""
    rows = texts.select("text").mapInArrow(_count_cells(width), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(1 << CELLS)
    cells[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    usual = np.median(cells)
    return np.maximum(cells - usual - 5 * np.sqrt(usual) - 1, 0)


def _bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bit for the lowest part of each shingle; halves of a longer one fold into a shorter."""
    found = np.zeros(bits, np.bool_)
    found[(shingles & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(found)


def _profile(width: int, percent: int, common):
    """Size, fingerprint, prefix and bitmap of each document's set of shingles."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        excess = common.value
        for batch in batches:
            sizes, prints, prefixes, bitmaps, fingerprints = [], ([], []), [], [], []
            for text in utf8(batch.column("text")):
                shingles = shingle_set(text, width)
                n = len(shingles)
                sizes.append(n)
                prints[0].append(np.bitwise_xor.reduce(shingles, initial=np.uint64(0)))
                prints[1].append(np.add.reduce(mix_bits(shingles + np.uint64(1)), initial=np.uint64(0)))
                prefix = n - -(-percent * n // 100) + 1 if n else 0
                over = excess[(shingles >> np.uint64(64 - CELLS)).astype(np.int64)]
                prefixes.append(shingles[np.argsort(over, kind="stable")[:prefix]] if over.any() else shingles[:prefix])
                bitmaps.append(_bitmap(shingles, 64 * BITMAP_WORDS).view(np.int64))
                fingerprints.append(_bitmap(shingles, 1 << max((2 * n).bit_length(), 6)).tobytes())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(np.array(found, np.uint64).view(np.int64)) for found in prints)]
            columns += [to_lists(prefixes), pa.array(fingerprints, pa.binary())]
            columns += [pa.array(column) for column in np.array(bitmaps, np.int64).reshape(-1, BITMAP_WORDS).T]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "print_a", "print_b", "prefix", "bitmap", *BITMAP])

    return profile


BITMAP = [f"bits_{k}" for k in range(BITMAP_WORDS)]


def _needed(percent: int) -> Column:
    """How many shingles ``x`` and ``y`` must share at least."""
    return F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent) - 1e-6)


def _sizes_allow(percent: int) -> Column:
    """The length and positional filters, for entries ``x`` and ``y`` of one shingle."""
    x, y = F.col("x.size"), F.col("y.size")
    left = F.least(x - F.col("x.place"), y - F.col("y.place"))
    return (F.least(x, y) * 100 >= F.greatest(x, y) * percent) & (F.least("x.place", "y.place") + left >= _needed(percent))


def _bitmaps_allow(percent: int) -> Column:
    """The suffix filter: each differing bit stands for a shingle that only one of them has."""
    differing = sum((F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}"))) for bits in BITMAP), F.lit(0))
    return F.col("x.size") + F.col("y.size") - differing >= 2 * _needed(percent)


def _filter(percent: int):
    """The suffix filter once more, with bitmaps that are as long as the sets are large."""

    def fits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, size_a, size_b in zip(*(batch.column(name).to_pylist() for name in ("bitmap_a", "bitmap_b", "size_a", "size_b")), strict=True):
                short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
                long = np.bitwise_or.reduce(long.reshape(-1, len(short)))
                differing = int(np.bitwise_count(short ^ long).sum())
                keep.append((100 + percent) * (size_a + size_b - differing) >= 2 * percent * (size_a + size_b))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return fits


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(arrays(batch.column("set_a")), arrays(batch.column("set_b")), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when ``percent`` of the distinct shingles of ``width`` words in
    either are in both. ``component_id`` is the smallest doc_id that links lead to, the
    document's own included. A text with fewer words is one shingle. Null texts and texts
    of blanks have no shingle and no link. Rows that share a doc_id are one document with the
    links of either text. A row without doc_id belongs to the component of its text.
    """
    spark = docs.sparkSession
    texts = only_columns(docs, "doc_id", "text")
    common = spark.sparkContext.broadcast(_common_cells(texts, width))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, size long, print_a long, print_b long, prefix array<long>, bitmap binary, {', '.join(f'{bits} long' for bits in BITMAP)}"
    path = work_dir(spark, "shingle-profiles")
    texts.mapInArrow(_profile(width, percent, common), schema).write.parquet(path)
    profiles = spark.read.schema(schema).parquet(path)

    same = ["print_a", "print_b", "size"]
    firsts = profiles.filter("size > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first"))
    links = materialize(_links(texts, profiles, firsts.select(F.col("first").alias("doc_id")), width, percent))
    found = components(links)
    named = firsts.join(found, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("found"))
    return profiles.select("doc_id", *same).join(named, same, "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("found", "doc_id").alias("component_id"))


def _links(texts: DataFrame, profiles: DataFrame, firsts: DataFrame, width: int, percent: int) -> DataFrame:
    """Enough verified pairs (a, b) of ``firsts`` to connect all that similar pairs connect."""
    met = F.col("x.shingle") == F.col("y.shingle")
    other = F.col("x.doc_id") != F.col("y.doc_id")
    placed = profiles.select("doc_id", F.col("size").cast("int"), F.posexplode("prefix").alias("place", "shingle")).repartition("shingle")
    shared = placed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).filter("n > 1").drop("n")
    entries = _stored(placed.join(shared, "shingle").join(firsts, "doc_id", "left_semi"), "shared-shingles")
    partners = entries.alias("x").join(entries.alias("y"), met & other & _sizes_allow(percent), "left_semi")
    entries = _stored(partners.join(profiles.select("doc_id", *BITMAP), "doc_id"), "shared-shingles")

    x, y = entries.alias("x"), entries.alias("y")
    similar = _sizes_allow(percent) & _bitmaps_allow(percent)
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles array<long>"
    bitmaps = profiles.select("doc_id", "size", "bitmap")

    def verified(pairs: DataFrame) -> DataFrame:
        of_a, of_b = (bitmaps.select(*(F.col(name).alias(to) for name, to in zip(bitmaps.columns, (side, f"size_{side}", f"bitmap_{side}"), strict=True))) for side in "ab")
        pairs = _stored(pairs.distinct().join(of_a, "a").join(of_b, "b").mapInArrow(_filter(percent), pairs.schema), "similar-pairs")
        needed = _stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "similar-documents")
        sets = _stored(texts.join(needed, "doc_id").mapInArrow(_sets(width), schema), "shingle-sets")
        of_a, of_b = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
        return pairs.join(of_a, "a").join(of_b, "b").mapInArrow(_verify(percent), pairs.schema)

    hubs = entries.filter("doc_id = hub").alias("y")
    near_hub = x.join(hubs, met & other & similar).select(F.col("y.doc_id").alias("a"), F.col("x.doc_id").alias("b"))
    first = materialize(verified(near_hub))
    groups = components(first).withColumnRenamed("node", "doc_id")
    grouped = entries.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.doc_id") != F.col("x.hub"))
    across = grouped.alias("x").join(grouped.alias("y"), met & apart & similar).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    return first.union(verified(across))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), to_lists(sets)], names=["doc_id", "shingles"])

    return build


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)
