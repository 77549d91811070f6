"""Text units that the corpus operators share.

A blank is a space or one of the characters U+0009 to U+000D; a word is a maximal run of
other characters. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def one_spaced(text: str | Column) -> Column:
    """The text with every run of blanks replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def word_count(text: str | Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def words(text: str | Column) -> Column:
    """The words in order, A-Z lower-cased and other letters as they are."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, BLANKS), lambda word: word != "")


def only_columns(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that others can't clash with those an operator adds."""
    return docs.select(*(F.col(f"`{name}`") for name in names))
