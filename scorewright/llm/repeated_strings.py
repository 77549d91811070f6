"""Removal of long strings that occur more than once in a corpus, to the byte.

Every string of ``LENGTH`` bytes has an anchor: the short run of bytes in it with the lowest
hash. Equal strings have equal anchors, so only strings with one anchor need comparing, and
neighbouring strings mostly have one anchor at one place. The corpus is thereby cut into
pieces, about one for each 200 bytes, of which all but the repeated ones, and those that repeat
themselves, drop out by their anchor alone. The others are dealt out by anchor and read in sorted order, one block of
anchors at a time, so memory is bounded by a block. Copies of a piece are folded before that.

An anchor in a frequent line can have more pieces than a block holds. Their strings are hashed
one by one and counted by hash, which spreads such an anchor over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.shingles import BASE, mix_bits, powers, utf8
from scorewright.llm.text import only_columns
from scorewright.session import work_dir
from scorewright.sources.tables import read_table

LENGTH = 400
GRAM = 32
SEGMENT = 1 << 20
BLOCK = 1 << 21
#: Pieces of one anchor that surely fit a block; a piece has less than two lengths.
CROWD = BLOCK // (2 * LENGTH)
#: Pieces of a text that are passed on at a time.
PIECES = 50_000


def string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash for the ``width`` bytes from each position on."""
    up, down = powers(1 << max(len(data), 1 << 16).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(BASE >> 32)) * up[: len(data)], out=sums[1:])
    return mix_bits((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def pieces(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, begin, end, moves) arrays: strings that start in [begin, end) share that anchor.

    A piece has at most ``LENGTH`` strings. In a text that repeats itself, as one of a single
    letter does, the anchor stays the same while its place moves on; that is no new piece, but
    it ``moves``, and only then can a string occur twice in the piece.
    """
    spot = np.uint64(2 * SEGMENT - 1)
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        grams = string_hashes(data[at : at + SEGMENT + LENGTH - 1], GRAM)
        lowest, width = (grams & ~spot) | np.arange(len(grams), dtype=np.uint64), 1
        while width < LENGTH - GRAM + 1:
            step = min(width, LENGTH - GRAM + 1 - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        places = (lowest & spot).astype(np.int64)
        anchors = grams[places]
        changes = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        strings = np.diff(np.append(changes, len(anchors)))
        parts = -(-strings // LENGTH)
        begins = np.repeat(changes, parts) + LENGTH * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        ends = np.append(begins[1:], len(anchors))
        yield anchors[begins].view(np.int64), begins + at, ends + at, places[begins] != places[ends - 1]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(*(np.empty(0, np.int64),) * 4, np.empty(0, bool))]
        for row, data in zip(batch.column("row").to_pylist(), utf8(batch.column("text")), strict=True):
            found += [(anchor, np.full(len(anchor), row), begin, end, moves) for anchor, begin, end, moves in pieces(data)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found, strict=True)], names=["anchor", "row", "begin", "end", "moves"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted piece."""
    for batch in batches:
        for row, data, wanted in zip(batch.column("row").to_pylist(), utf8(batch.column("text")), batch.column("wanted").to_pylist(), strict=True):
            for at in range(0, len(wanted), PIECES):
                part = wanted[at : at + PIECES]
                columns = [pa.array([piece["anchor"] for piece in part], pa.int64()), pa.array([row] * len(part), pa.int64()), pa.array([piece["begin"] for piece in part], pa.int64())]
                columns.append(pa.array([piece["crowded"] for piece in part], pa.bool_()))
                columns.append(pa.array([data[piece["begin"] : piece["end"] + LENGTH - 1].tobytes() for piece in part], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["anchor", "row", "begin", "crowded", "piece"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which strings of each piece occur again; pieces come sorted by anchor."""
    held: list[tuple[int, int, int, np.ndarray]] = []
    size = 0
    for batch in batches:
        columns = (batch.column("anchor").to_pylist(), batch.column("key").to_pylist(), batch.column("n").to_pylist(), utf8(batch.column("piece")))
        for anchor, key, n, piece in zip(*columns, strict=True):
            if size > BLOCK and anchor != held[-1][0]:
                yield _repeats_of(held)
                held, size = [], 0
            held.append((anchor, key, n, piece))
            size += len(piece)
    if held:
        yield _repeats_of(held)


def _repeats_of(held: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
    hashes = [string_hashes(piece, LENGTH) for *_, piece in held]
    every = np.concatenate(hashes)
    kept, times = np.unique(every, return_counts=True)
    again = times[np.searchsorted(kept, every)] > 1
    rows, at = [], 0
    for (anchor, key, n, _), own in zip(held, hashes, strict=True):
        edges = np.flatnonzero(np.diff(np.pad((again[at : at + len(own)] | (n > 1)).astype(np.int8), 1)))
        rows += [(anchor, key, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        at += len(own)
    columns = zip(*rows, strict=True) if rows else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(list(column), pa.int64()) for column in columns], names=["anchor", "key", "from", "to"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each string of each piece: where it starts in the piece, and its hash."""
    for batch in batches:
        for begin in range(0, len(batch), 1000):
            part = batch.slice(begin, 1000)
            hashes = [string_hashes(piece, LENGTH) for piece in utf8(part.column("piece"))]
            rows = pa.array(np.repeat(np.arange(len(part)), [len(own) for own in hashes]))
            columns = [part.column(name).take(rows) for name in ("anchor", "key", "n")]
            columns += [pa.array(np.concatenate([np.arange(len(own)) for own in hashes])), pa.array(np.concatenate(hashes).view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "key", "n", "at", "string"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings that start side by side in a piece, as one run."""
    for batch in batches:
        rows = []
        for anchor, key, places in zip(*(batch.column(name).to_pylist() for name in ("anchor", "key", "places")), strict=True):
            at = np.sort(places)
            rows += [(anchor, key, int(run[0]), int(run[-1]) + 1) for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)]
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(column), pa.int64()) for column in columns], names=["anchor", "key", "from", "to"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, data, starts in zip(batch.column("row").to_pylist(), utf8(batch.column("text")), batch.column("starts").to_pylist(), strict=True):
            change = np.zeros(len(data) + 1, np.int64)
            for start in starts:
                change[start["from"]] += 1
                change[start["to"] + LENGTH - 1] -= 1
            covered = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
            rows.append((row, int(covered.sum()), spans, hashlib.sha256(data[~covered].tobytes()).hexdigest()))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["row", "n_removed", "n_spans", "kept_sha256"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Removed is each byte of a string of ``LENGTH`` bytes that also starts elsewhere, in the
    same text or another, judged on the texts as they are given. ``n_spans`` counts maximal
    removed runs; the digest is of the bytes that remain. Null texts are empty, and shorter
    texts keep all. Repeated rows repeat each other and lose whatever is long enough. Anchors
    with more than ``crowd`` pieces are spread over tasks; the result is the same.
    """
    spark = docs.sparkSession
    texts = only_columns(docs, "doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    anchors = _stored(texts.select("row", "text").mapInArrow(_anchors, "anchor long, row long, begin long, end long, moves boolean"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("moves").alias("moves")).filter("n > 1 OR moves").select("anchor", (F.col("n") > crowd).alias("crowded"))
    wanted = anchors.join(shared, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "begin", "end", "crowded")).alias("wanted"))
    cut = texts.select("row", "text").join(_stored(wanted, "wanted-pieces"), "row").mapInArrow(_cut_out, "anchor long, row long, begin long, crowded boolean, piece binary")
    cut = _stored(cut.withColumn("key", F.xxhash64("piece")), "pieces")
    distinct = cut.groupBy("crowded", "anchor", "key", "piece").agg(F.count("*").alias("n"))
    runs = "anchor long, key long, from long, to long"
    found = distinct.filter("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeats, runs)
    strings = distinct.filter("crowded").drop("crowded").mapInArrow(_strings, "anchor long, key long, n long, at long, string long")
    again = strings.groupBy("anchor", "string").agg(F.sum("n").alias("times")).filter("times > 1").drop("times")
    places = strings.join(again, ["anchor", "string"]).groupBy("anchor", "key").agg(F.collect_list("at").alias("places"))
    found = found.union(places.mapInArrow(_runs, runs))
    starts = cut.select("anchor", "key", "row", "begin").join(found, ["anchor", "key"]).groupBy("row")
    starts = starts.agg(F.collect_set(F.struct((F.col("begin") + F.col("from")).alias("from"), (F.col("begin") + F.col("to")).alias("to"))).alias("starts"))
    removed = texts.select("row", "text").join(_stored(starts, "repeated-strings"), "row").mapInArrow(_remove, "row long, n_removed long, n_spans long, kept_sha256 string")
    body = F.coalesce("text", F.lit(""))
    whole = texts.select("doc_id", "row", F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("own_sha256"))
    return whole.join(removed.dropDuplicates(["row"]), "row", "left").select(
        "doc_id", "n_bytes", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_removed", "n_spans")), F.coalesce("kept_sha256", "own_sha256").alias("kept_sha256")
    )


def document_remains(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that repeat."""
    return without_repeats(read_table(spark, folder, "documents"))
