"""Documents: one text line is one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.text import strip_cr
from sparkwright.sources.lines import read_lines


def parse_documents(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """``(doc_id, text)`` for every line, none dropped or merged.

    ``doc_id`` is the landing ``line_id``; ``text`` is the line minus one trailing carriage return.
    Empty lines, lines of spaces and repeated lines are all documents. With ``keep_source`` the
    ``file_name`` and ``line_no`` of each document are kept too.
    """
    cols = [F.col("line_id").alias("doc_id")]
    if keep_source:
        cols += [F.col("file_name"), F.col("line_no")]
    cols.append(strip_cr(F.col("line")).alias("text"))
    return lines.select(*cols)


def read_documents(spark: SparkSession, path: str, partitions: int | None = None,
                   keep_source: bool = False) -> DataFrame:
    """Documents of a landed text table; ``partitions`` spreads them over that many tasks."""
    return parse_documents(read_lines(spark, path, partitions), keep_source=keep_source)
