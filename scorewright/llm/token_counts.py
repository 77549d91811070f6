"""Token counts of whole texts, exactly as a tokenizer gives them.

A long text is encoded in overlapping pieces, so the encoder never holds the tokens of a
whole book. Two neighbouring pieces are joined at a place in their overlap that is proven
stable: a blank, next to which both encodings have a token boundary, and after which both
agree on the next tokens. Tokens before it count for the left piece, tokens after it for
the right one. Where the overlap has no such place, it is doubled until there is one or the
text ends; a text without any blank is then encoded in one piece.

Some tokenizers drop blanks before they look for tokens, so no token depends on what stands
beyond one. For these, shorter texts are counted word by word, and each word is encoded once.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.text import only_columns
from scorewright.sources.tables import read_table

PIECE = 200_000
OVERLAP = 2_000
AGREE = 8
BLANK = " \t\n\v\f\r"
#: Words that a task remembers the counts of, before it starts anew.
REMEMBERED = 500_000


def count_long(tokenizer, text: str, piece: int = PIECE, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoded in pieces of about ``piece`` characters."""
    total, begin = 0, 0
    while len(text) - begin > piece + overlap:
        width = overlap
        while True:
            end = begin + piece + width
            left = _starts(tokenizer, text[begin:end], begin)
            if end >= len(text):
                return total + len(left)
            right = _starts(tokenizer, text[begin + piece : end + width], begin + piece)
            cut = _stable(text, left, right, begin + piece, end)
            if cut is not None:
                break
            width *= 2
        total += bisect_left(left, cut)
        begin = cut
    return total + len(_starts(tokenizer, text[begin:], begin))


def _starts(tokenizer, text: str, offset: int) -> list[int]:
    """Where each token starts in the whole text."""
    return [offset + start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets]


def _stable(text: str, left: list[int], right: list[int], low: int, high: int) -> int | None:
    """The first token start in [low, high) after a blank from which both encodings agree."""
    i = bisect_left(left, low + 1)
    while i + AGREE < len(left) and left[i] < high:
        if text[left[i] - 1] in BLANK:
            j = bisect_left(right, left[i])
            if left[i : i + AGREE] == right[j : j + AGREE]:
                return left[i]
        i += 1
    return None


class WordCounts(dict):
    """Tokens of each word, encoded when it is first met."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return count

    def of_text(self, text: str) -> int:
        for blank in BLANK[1:]:
            text = text.replace(blank, " ")
        return sum(map(self.__getitem__, text.split(" ")))


def _counter(vocabulary: Broadcast, drops_blanks: bool):
    """Count tokens batch by batch, with the tokenizer built once per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        words = WordCounts(tokenizer)
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if len(text) > PIECE + OVERLAP:
                    counts.append(count_long(tokenizer, text))
                elif drops_blanks:
                    counts.append(words.of_text(text))
                else:
                    counts.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 2048, drops_blanks: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Null texts are empty. No begin, end or other special token is added. The vocabulary
    (a few megabytes) is read on the driver and sent to the tasks, so executors need no copy.
    Set ``drops_blanks`` only for a tokenizer that removes blanks before it looks for tokens.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = only_columns(docs, "doc_id", "text").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(_counter(vocabulary, drops_blanks), f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and which exceed a context of 2,048."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), drops_blanks=True)
