"""Short codes for vectors: each vector is cut into parts, and each part is replaced by the number
of the nearest entry in the codebook of its position.

Distances are compared between Walsh-Hadamard transforms, which consist of additions only and
scale every squared distance by the same factor, so everything stays in whole numbers. The
coefficients are taken from few changes of sign to many. An entry is given up as soon as its
sum so far exceeds the whole distance to another one.

The transform is linear. New entries are found from the sums of transformed parts, so vectors are
transformed once, and a round of fitting moves only sums and counts for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.text import only_columns
from scorewright.llm.vectors import lists, matrix, summed, usable_vectors
from scorewright.session import work_dir
from scorewright.sources.tables import read_table

#: Squared distances between transforms stay within 64 bits while components, times the size of
#: the transform, stay below this.
LARGEST = 1 << 30


def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for a power of two, its rows ordered by changes of sign."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort(np.count_nonzero(np.diff(rows, axis=1), axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of transformed ``parts``, the nearest of the transformed ``entries`` (the first
    of equally near ones) and the squared distance between the transforms."""
    n, size = parts.shape
    step = max(size // 4, 1)
    so_far = np.square(parts[:, None, :step] - entries[None, :, :step]).sum(axis=2)
    bound = np.square(parts - entries[so_far.argmin(axis=1)]).sum(axis=1)
    row, entry = np.divmod(np.arange(so_far.size), len(entries))
    so_far = so_far.ravel()
    for at in range(step, size, step):
        open_ = so_far <= bound[row]
        row, entry = row[open_], entry[open_]
        so_far = so_far[open_] + np.square(parts[row, at : at + step] - entries[entry, at : at + step]).sum(axis=1)
    least = np.minimum.reduceat(so_far, np.searchsorted(row, np.arange(n)))
    reached = so_far == least[row]
    return entry[reached][np.searchsorted(row[reached], np.arange(n))], least


@dataclass(frozen=True)
class Codebooks:
    """``entries`` holds whole numbers by part, entry and position within the part."""

    entries: np.ndarray

    @property
    def size(self) -> int:
        """How many coefficients the transform of a part has."""
        return 1 << (self.entries.shape[2] - 1).bit_length()

    def transformed(self) -> np.ndarray:
        return _padded(self.entries, self.size) @ walsh(self.size).T

    def sha256(self) -> str:
        """Digest of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _padded(parts: np.ndarray, size: int) -> np.ndarray:
    return np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])])


def transformed_parts(vectors: DataFrame, n_parts: int = 8, scale: int = 4096) -> tuple[DataFrame, int]:
    """Rows (vec_id, label, embedding) as (vec_id, label, parts), written once, and the width of a part.

    A component x becomes floor(scale * x). Left out are vectors that are null, empty or of another
    length than that of the smallest vec_id, and those with a component that is null, not finite or
    too large for distances of 64 bits. A length that the parts don't divide is filled up with zeros.
    """
    spark = vectors.sparkSession
    rows, length = usable_vectors(only_columns(vectors, "vec_id", "label", "embedding"))
    width = max(-(-length // n_parts), 1)
    size = 1 << (width - 1).bit_length()
    limit = LARGEST / size / scale
    rows = rows.filter(F.forall("embedding", lambda x: (x > -limit) & (x < limit)))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = walsh(size).T.astype(np.float64)
        for batch in batches:
            whole = _padded(np.floor(matrix(batch.column("embedding"), length) * scale), width * n_parts) if length else np.empty((0, width * n_parts))
            parts = _padded(whole.reshape(-1, n_parts, width), size) @ signs
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label"]).columns, lists(parts.reshape(len(parts), -1).astype(np.int32))], names=["vec_id", "label", "parts"])

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, parts array<int>"
    path = work_dir(spark, "vector-parts")
    rows.mapInArrow(transform, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path), width


def _rows(batch: pa.RecordBatch, entries: np.ndarray) -> np.ndarray:
    """Transformed parts by row, part and coefficient."""
    n_parts, _, size = entries.shape
    return batch.column("parts").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, n_parts, size)


def fit(parts: DataFrame, width: int, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks for ``parts``, which start as the vectors with the smallest vec_ids.

    A round replaces each entry by the mean, rounded down, of the parts nearest to it. An entry that
    no part is nearest to stays. With fewer vectors than entries there is an entry for each.
    """
    size = 1 << (width - 1).bit_length()
    signs = walsh(size)
    first = parts.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(n_entries).select("parts").collect()
    start = np.array([row.parts for row in first], np.int64).reshape(len(first), n_parts, size).swapaxes(0, 1)
    books = Codebooks((start @ signs // size)[:, :, :width])
    for _ in range(rounds if first else 0):
        entries = books.transformed()

        def tally(batch: pa.RecordBatch, entries: np.ndarray = entries) -> np.ndarray:
            sums = np.zeros((*entries.shape[:2], size + 1), np.int64)
            for part, values in enumerate(_rows(batch, entries).swapaxes(0, 1)):
                entry, _ = nearest(values, entries[part])
                np.add.at(sums[part, :, :size], entry, values)
                sums[part, :, size] = np.bincount(entry, minlength=len(sums[part]))
            return sums.ravel()

        sums = np.array(summed(parts, tally, entries.size // size * (size + 1)), object).reshape(*entries.shape[:2], size + 1)
        counts = sums[:, :, size:]
        totals = (sums[:, :, :size] @ signs.astype(object) // size)[:, :, :width]
        means = totals // np.where(counts > 0, counts, 1)
        books = Codebooks(np.where(counts > 0, means, books.entries).astype(np.int64))
    return books


def encode(parts: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared distance between
    the vector and what its code stands for."""
    entries = books.transformed()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [nearest(values, entries[part]) for part, values in enumerate(_rows(batch, entries).swapaxes(0, 1))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance // books.size for _, distance in found)
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label"]).columns, pa.array([row.tobytes().hex() for row in codes]), pa.array(error)], names=["vec_id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in parts.schema}
    return parts.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of eight parts for all embeddings, with the error of each vector and of each label."""
    parts, width = transformed_parts(read_table(spark, folder, "embeddings"))
    books = fit(parts, width)
    path = work_dir(spark, "vector-codes")
    encode(parts, books).write.parquet(path)
    codes = spark.read.parquet(path)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
