"""Vectors that can be computed with, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(vector: Column, limit: float) -> Column:
    # NaN is greater than every number, so the bounds rule it out along with the infinities.
    inside = F.forall(vector, lambda x: x.isNotNull() & (x > -limit) & (x < limit))
    return vector.isNotNull() & (F.size(vector) > 0) & inside


def usable_vectors(rows: DataFrame, limit: float = float("inf")) -> tuple[DataFrame, int]:
    """Rows (vec_id, embedding, ...) with a vector that is neither null nor empty and has only
    components between ``-limit`` and ``limit``, and how long these vectors are. The row with
    the smallest vec_id sets the length; vectors of another length are left out. Without any
    such row the length is 0."""
    found = rows.filter(_usable(F.col("embedding"), limit))
    length = found.agg(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id"))).first()[0] or 0
    return found.filter(F.size("embedding") == length), length


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def lists(rows: np.ndarray) -> pa.ListArray:
    """Equally long rows as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))


def summed(rows: DataFrame, parts_of: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str = "decimal(38,0)") -> list:
    """The sum over all rows of ``size`` numbers that ``parts_of`` gives for a batch of them.

    A task adds up its own batches, so one row per task and number is shuffled, and only the
    ``size`` totals reach the driver. Whole numbers are added exactly.
    """
    whole = kind.startswith("decimal")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object if whole else np.float64)
        for batch in batches:
            if batch.num_rows:
                total = total + parts_of(batch)
        numbers = pa.array([str(number) for number in total]) if whole else pa.array(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), numbers], names=["place", "number"])

    parts = rows.mapInArrow(add, f"place long, number {'string' if whole else 'double'}")
    found = parts.groupBy("place").agg(F.sum(F.col("number").cast(kind)).alias("number")).collect()
    totals = [0 if whole else 0.0] * size
    for row in found:
        totals[row.place] = int(row.number) if whole else row.number
    return totals
