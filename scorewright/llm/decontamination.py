"""Passages of test items inside training documents, copied word for word or edited.

Each item is indexed by its rarest runs of three words, its seeds. A document is compared
with an item only where it has one of the item's seeds, and there the two are aligned word by
word (Smith-Waterman), which tolerates changed, missing and added words. How rare a seed is
comes from the items themselves: a passage copied into many documents stays as easy to find.

The index of a block of items goes to all tasks, so the corpus is read once for each block
and never shuffled. A block holds at most ``BLOCK_WORDS`` words, or a single longer item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.llm.shingles import shingles, word_hashes
from scorewright.llm.text import word_count
from scorewright.sources.tables import read_table

BLOCK_WORDS = 1_000_000
SEED_WORDS = 3
#: Share of an item's word triples that are its seeds, the rarest first.
SEED_SHARE = 0.7
MATCH, MISMATCH, GAP = 2, -1, -1
LEAK = "array<struct<item_id: {item}, score: double, first_word: int, last_word: int>>"


def _hashes(text: str | None) -> np.ndarray:
    """Word hashes that ignore case and the punctuation that ends or begins a word."""
    bare = (text or "").translate(PUNCTUATION).encode("utf-8", "replace")
    return word_hashes(np.frombuffer(bare, np.uint8))


PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}", " "))


@dataclass
class ItemIndex:
    ids: list
    items: list[np.ndarray]
    seeds: np.ndarray
    places: dict[int, list[tuple[int, int]]]


def index_items(ids: list, texts: list[str]) -> ItemIndex:
    """Seeds of each item; every item with a word keeps at least one."""
    items = [_hashes(text) for text in texts]
    words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *items]), return_counts=True)
    places = defaultdict(list)
    for number, item in enumerate(items):
        if not len(item):
            continue
        common = np.log(counts[np.searchsorted(words, item)])
        width = min(SEED_WORDS, len(item))
        weight = sum(common[k : len(item) - width + 1 + k] for k in range(width))
        runs = shingles(item, SEED_WORDS)
        for place in np.argsort(weight, kind="stable")[: max(1, int(np.ceil(len(runs) * SEED_SHARE)))]:
            places[int(runs[place])].append((number, int(place)))
    return ItemIndex(ids, items, np.sort(np.fromiter(places, np.uint64, len(places))), dict(places))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: its score, and where it starts and ends
    in ``passage``."""
    n = len(passage)
    steps = np.arange(n + 1)
    scores = np.zeros(n + 1, np.int64)
    begins = steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = np.concatenate([[0], scores[:-1] + np.where(passage == word, MATCH, MISMATCH)])
        above = scores + GAP
        row = np.maximum(np.maximum(diagonal, above), 0)
        begin = np.where(row == 0, steps, np.where(row == diagonal, np.concatenate([[0], begins[:-1]]), begins))
        reach = row - GAP * steps
        source = np.maximum.accumulate(np.where(reach == np.maximum.accumulate(reach), steps, 0))
        through = reach[source] + GAP * steps
        begins = np.where(through > row, begin[source], begin)
        scores = np.maximum(row, through)
        top = int(scores.argmax())
        if scores[top] > best[0]:
            best = (int(scores[top]), int(begins[top]), top)
    return best


def find_leaks(text: str | None, index: ItemIndex, least: float) -> list[tuple]:
    """(item_id, score, first_word, last_word) for each item that the text holds a copy of."""
    words = _hashes(text)
    runs = shingles(words, SEED_WORDS)
    if not len(runs) or not len(index.seeds):
        return []
    near = np.searchsorted(index.seeds, runs)
    near[near == len(index.seeds)] = 0
    offsets = defaultdict(set)
    for place in np.flatnonzero(index.seeds[near] == runs):
        for number, start in index.places[int(runs[place])]:
            offsets[number].add(int(place) - start)
    leaks = []
    for number, found in offsets.items():
        item = index.items[number]
        slack = 4 + len(item) // 4
        best, done = (0, 0, 0), None
        for offset in sorted(found):
            if done is not None and offset - done <= slack // 2:
                continue
            done = offset
            begin = max(offset - slack, 0)
            score, first, last = align(item, words[begin : offset + len(item) + slack])
            best = max(best, (score, begin + first, begin + last - 1))
        if best[0] >= least * MATCH * len(item):
            leaks.append((index.ids[number], best[0] / (MATCH * len(item)), best[1], best[2]))
    return sorted(leaks, key=lambda leak: (-leak[1], str(leak[0])))


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[ItemIndex]:
    """Indexes of ``items`` (item_id, text), of at most ``block_words`` words each."""
    sized = items.select("item_id", "text").filter("text IS NOT NULL").withColumn("words", word_count("text")).filter("words > 0")
    through = F.sum("words").over(Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    blocks = sized.withColumn("block", F.floor((through - 1) / block_words))
    for (block,) in blocks.select("block").distinct().orderBy("block").toLocalIterator():
        rows = blocks.filter(F.col("block") == block).orderBy("item_id", "text").collect()
        yield index_items([row["item_id"] for row in rows], [row["text"] for row in rows])


def _finder(index: Broadcast, least: float):
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([find_leaks(text, index.value, least) for text in texts], dtype=object)

    return find


def leaks(spark: SparkSession, items: DataFrame, text: str | Column, least: float = 0.6) -> Column:
    """An array of the items of which a text holds a copy, best first, empty for most texts.

    ``score`` is the alignment's share of what a perfect copy scores; ``least`` of it makes
    a leak. Words are numbered from 0, with punctuation left out. Null and empty texts leak
    nothing, and null or empty items are never found. An item of one or two words is found only
    in a text that has no others. Repeated items are each reported.
    """
    kind = LEAK.format(item=items.schema["item_id"].dataType.simpleString())
    found = F.array().cast(kind)
    for index in item_blocks(items):
        find = _finder(spark.sparkContext.broadcast(index), least)
        found = F.concat(found, F.pandas_udf(find, kind)(text))
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which test items, one row for each document and item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", F.explode(leaks(spark, read_table(spark, folder, "benchmark"), "text")).alias("leak"))
    return found.select("doc_id", "leak.*")
