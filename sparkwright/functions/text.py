"""String expressions shared by the readers and the word statistics.

All of them are built-in Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character at or below U+0020: what a plain-text number parser strips from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with the column ``name``, computed once per row however often later expressions use it.

    The text of a plain column is copied into every expression that names it, so a parser of several steps would
    split and match each line dozens of times. Unpacking an array of one element keeps the steps apart.
    """
    return rows.select("*", F.explode_outer(F.array(value)).alias(name))


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return: a landed file line that ended in CR LF."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line)


def trim_control(col: Column) -> Column:
    """Strip characters at or below U+0020 from both ends (tabs and control characters too)."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text holds only characters at or below U+0020 (or nothing at all)."""
    return trim_control(col) == F.lit("")


def split_dropping_trailing(text: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` (one character), keeping leading and inner empty fields, dropping trailing ones.

    This is the classic line-splitting rule of plain-text record formats: ``"a,,b,,"`` has the
    fields ``a``, ``""``, ``b``; an empty text is one empty field; a text made only of
    delimiters has no field at all.
    """
    # Trimming walks through the whole text, so only texts that need it are trimmed.
    stripped = F.when(text.endswith(delimiter), F.rtrim(text, F.lit(delimiter))).otherwise(text)
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(delimiter), -1)))


def word_tokens(text: Column) -> Column:
    """Tokens of a document: split at single spaces (U+0020 only), trailing spaces ignored.

    Empty text gives one empty token, text of spaces only gives none, two spaces in a row give
    an empty token, a leading space gives a leading empty token. Tabs do not separate tokens,
    and case, punctuation and Unicode form are kept.
    """
    trimmed = F.rtrim(text)
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def utf16_length(word: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2, a combining mark 1."""
    return (F.octet_length(F.encode(word, "UTF-16BE")) / F.lit(2)).cast("long")
