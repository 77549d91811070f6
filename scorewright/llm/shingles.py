"""Hashes of the words of a text and of runs of words, computed on Arrow batches in numpy.

Words are split and lower-cased as in :mod:`scorewright.llm.text`. A word's hash depends on
its bytes alone, so it is the same in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time; a longer text is cut at a blank.
BLOCK = 1 << 20

_BYTES = np.arange(256)
IS_BLANK = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
FOLDED = (np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES) + 1).astype(np.uint64)


def arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of a list column, without copying their values."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
    for begin, end in pairwise(offsets):
        yield values[begin:end]


def to_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """A list column of 64-bit integers."""
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)]).astype(np.int32)
    values = np.concatenate([np.empty(0, np.int64), *(row.view(np.int64) for row in rows)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def utf8(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text; none for null."""
    for text in column.cast(pa.large_binary()):
        yield np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)


@cache
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word of a text given as bytes."""
    parts = []
    while len(text) > BLOCK:
        blanks = np.flatnonzero(IS_BLANK[text[:BLOCK]])
        cut = int(blanks[-1]) + 1 if len(blanks) else BLOCK + int(np.argmax(np.append(IS_BLANK[text[BLOCK:]], True)))
        parts.append(_hash_block(text[:cut]))
        text = text[cut:]
    parts.append(_hash_block(text))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _hash_block(text: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~IS_BLANK[text]
    edges = np.flatnonzero(np.diff(inside))
    begins, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(len(text), 1 << 16).bit_length())
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(FOLDED[text] * up[: len(text)], out=sums[1:])
    return mix_bits((sums[ends] - sums[begins]) * down[begins])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; for fewer words, one for all of them."""
    width = min(width, len(words))
    if not width:
        return words
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out += words[k : k + n] * np.uint64(pow(BASE, k + 2, 1 << 64))
    return mix_bits(out)


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text), width))
