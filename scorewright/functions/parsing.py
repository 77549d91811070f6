"""Column expressions that turn one CSV event line into typed fields.

An event line is headerless CSV: ``user,team,score,epoch_ms[,readable_time[,...]]``.
Only the first four fields matter. The rules, applied per line inside the JVM:

* Fields are split at commas outside double quotes. A field that starts with a
  quote runs to the next quote that is not doubled; a doubled quote inside
  stands for one quote; text after the closing quote up to the next comma is
  kept as is. Any other field is taken literally, quotes included.
* A line that ends inside an open quote is invalid, whatever field it is in.
* A valid line has at least four fields; fields 3 and 4 are integers written
  with optional surrounding white space, an optional sign, Unicode decimal
  digits and single underscores between digits. The score must fit 64 bits;
  the time is epoch milliseconds and must fall in the years 1 to 9999.
* User and team are kept exactly as split: never trimmed, folded or null.

Everything here is a built-in Spark expression (regex, split, translate,
try_cast), so parsing stays inside whole-stage code generation and scales
with the scan; no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def _white_space() -> str:
    """Every character that counts as white space around an integer, by the Unicode rule."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_map()
WHITE_SPACE = _white_space()

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

INTEGER_TEXT = r"^[+-]?[0-9]+(?:_[0-9]+)*$"


def _field(separator: str) -> str:
    """One field: quoted (with an optional literal tail), unquoted, or empty."""
    return f'(?:"(?:[^"]++|"")*+"[^{separator}]*+|[^{separator}"][^{separator}]*+|)'


def _nth_field(line: Column, n: int, separator: str) -> Column:
    """Raw text of the n-th (0-based) field of a line that has quotes in it."""
    return F.regexp_extract(line, f"^(?:{_field(separator)}{separator}){{{n}}}({_field(separator)})", 1)


def _unquote(raw: Column) -> Column:
    """Value of one raw field: strip the quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_extract(raw, r'^"((?:[^"]++|"")*+)"', 1)
    tail = F.regexp_extract(raw, r'(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(raw)


def split_fields(line: Column, separator: str = ",") -> Column:
    """First four field values of a line as ARRAY<STRING>, or NULL when the line is not
    four or more well-formed fields.

    Lines without any quote (nearly all of them) take a plain ``split``; the regex path
    runs only for lines that contain a quote.
    """
    field = _field(separator)
    plain = F.split(line, separator, 5)
    plain_ok = F.size(plain) >= 4
    # The whole line must be four or more well-formed fields, with no quote left open.
    quoted_ok = line.rlike(f"^(?:{field}{separator}){{3}}{field}(?:{separator}{field})*+$")
    quoted = F.array(*[_unquote(_nth_field(line, n, separator)) for n in range(4)])
    return (
        F.when(~line.contains('"'), F.when(plain_ok, F.slice(plain, 1, 4)))
        .when(quoted_ok, quoted)
    )


def integer_text(text: Column) -> Column:
    """An integer field with Unicode digits made ASCII and surrounding white space removed."""
    return F.btrim(F.translate(text, UNICODE_DIGITS, ASCII_DIGITS), F.lit(WHITE_SPACE))


def integer_value(ascii_text: Column) -> Column:
    """BIGINT value of text from :func:`integer_text`, or NULL if not an integer within 64 bits."""
    return F.when(ascii_text.rlike(INTEGER_TEXT), F.replace(ascii_text, F.lit("_"), F.lit("")).try_cast("bigint"))


def epoch_millis_to_time(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds, or NULL outside the years 1 to 9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def parse_lines(df: DataFrame, line: str, keep: list[str], separator: str = ",") -> DataFrame:
    """``keep`` columns plus ``valid`` (never null), user, team, score and event_time. Fields may be
    separated by a tab or a semicolon instead; commas are then ordinary text.

    The steps are separate projections so that each sub-expression is evaluated once
    per row, and the result comes out of a Generate so that Catalyst cannot copy the
    parse into a filter pushed below it.
    """
    kept = [F.col(c) for c in keep]
    fields = df.select(*kept, split_fields(F.col(line), separator).alias("_f"))
    texts = fields.select(
        *kept,
        F.col("_f"),
        integer_text(F.col("_f")[2]).alias("_st"),
        integer_text(F.col("_f")[3]).alias("_mt"),
    )
    values = texts.select(*kept, "_f", integer_value(F.col("_st")).alias("_s"), integer_value(F.col("_mt")).alias("_ms"))
    typed = values.select(*kept, "_f", "_s", epoch_millis_to_time(F.col("_ms")).alias("_t"))
    valid = F.col("_f").isNotNull() & F.col("_s").isNotNull() & F.col("_t").isNotNull()
    result = F.struct(
        *kept,
        valid.alias("valid"),
        F.when(valid, F.col("_f")[0]).alias("user"),
        F.when(valid, F.col("_f")[1]).alias("team"),
        F.when(valid, F.col("_s")).alias("score"),
        F.when(valid, F.col("_t")).alias("event_time"),
    )
    # A one-row Generate: later filters on `valid` stay above it instead of being
    # rewritten in terms of the parse expressions below.
    return typed.select(F.inline(F.array(result)))
