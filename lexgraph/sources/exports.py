"""Readers for the two text exports: the inverted index and the ranks.

Each reader splits its input into valid and malformed lines.  Valid lines give
rows; malformed non-empty lines are set aside by the matching ``quarantine_*``
function so that nothing is lost silently.  Empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexgraph.functions.patterns import DECIMAL, INDEX_LINE, RANK_LINE


def _parse_rank_lines(lines: DataFrame) -> DataFrame:
    title = F.regexp_extract("line", RANK_LINE, 1)
    text = F.regexp_extract("line", RANK_LINE, 2)
    valid = F.col("line").rlike(RANK_LINE) & text.rlike(DECIMAL)
    return lines.where(F.col("line") != "").select(
        "file",
        "line",
        valid.alias("valid"),
        title.alias("title"),
        text.alias("rank_text"),
        F.when(valid, text.cast("double")).alias("rank"),
    )


def read_rank_rows(lines: DataFrame) -> DataFrame:
    """One row per title of the rank export: its smallest rank and the text of
    the line that gave it (the smallest text on equal ranks).  Columns: title,
    rank, rank_text."""
    parsed = _parse_rank_lines(lines).where("valid")
    best = parsed.groupBy("title").agg(
        F.min(F.struct("rank", "rank_text")).alias("best")
    )
    return best.select("title", "best.rank", "best.rank_text")


def read_ranks_text(lines: DataFrame) -> DataFrame:
    """Rank export lines '(title,rank)' to one (title, rank) per title.

    The rank is the text after the last comma, so titles may hold commas and
    brackets; a title on several valid lines keeps its smallest rank."""
    return read_rank_rows(lines).select("title", "rank")


def quarantine_rank_lines(lines: DataFrame) -> DataFrame:
    """Non-empty rank export lines that do not parse, verbatim with their file."""
    return _parse_rank_lines(lines).where(~F.col("valid")).select("file", "line")


def _parse_index_lines(lines: DataFrame) -> DataFrame:
    valid = F.col("line").rlike(INDEX_LINE)
    return lines.where(F.col("line") != "").select(
        "file",
        "line",
        valid.alias("valid"),
        F.regexp_extract("line", INDEX_LINE, 1).alias("word"),
        F.regexp_extract("line", INDEX_LINE, 2).alias("rest"),
    )


def read_index_text(lines: DataFrame) -> DataFrame:
    """Index export lines 'word<TAB>t1#t2#' to distinct (word, title) postings.

    Titles are the non-empty pieces of the text after the first tab split on
    '#'; a title that held '#' arrives in pieces.  A word on several lines gets
    the union of their titles."""
    parsed = _parse_index_lines(lines).where("valid")
    pieces = F.explode(F.array_distinct(F.array_remove(F.split("rest", "#"), "")))
    return parsed.select("word", pieces.alias("title")).distinct()


def quarantine_index_lines(lines: DataFrame) -> DataFrame:
    """Non-empty index export lines without a tab or without a word before it."""
    return _parse_index_lines(lines).where(~F.col("valid")).select("file", "line")
